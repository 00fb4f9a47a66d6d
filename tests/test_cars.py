"""Car exploration queries on made-up rows with nulls, repeats, gear 6 and tied counts."""

from textsift.operators import explore

ROWS = [
    ("Alpha 1", 21.0, 6, 160.0, 110, 3.9, 2.62, 16.5, 0, 1, 4, 4),
    ("Alpha 1", 21.0, 6, 160.0, 110, 3.9, 2.62, 16.5, 0, 1, 4, 4),
    ("Beta 2", 18.0, 4, 108.0, 93, 3.85, None, 18.6, 1, 1, 4, 1),
    ("Gamma 3", 14.3, 8, 360.0, 245, 3.21, 3.57, 15.8, 0, 0, 3, 4),
    ("Gamma 3 ", 10.4, 8, 472.0, 205, 2.93, 5.25, 18.0, 0, 0, 3, 4),
    ("Delta 4", 30.4, 4, 75.7, 52, 4.93, 1.615, 18.5, 1, 55, 6, 2),
    ("Eps 5", None, None, 100.0, 90, 3.0, 2.0, 17.0, 1, 0, 5, 2),
]
SCHEMA = (
    "car string, mpg double, cyl int, disp double, hp int, drat double, "
    "wt double, qsec double, vs int, am int, gear int, carb int"
)


def cars(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_filters(spark):
    low = explore.filter_below(cars(spark), "mpg", 18.0).collect()
    assert sorted(r.car for r in low) == ["Gamma 3", "Gamma 3 "]
    gears = explore.sql_gear_filter(spark, cars(spark), 5).collect()
    assert len(gears) == 6 and all(r.gear <= 5 for r in gears)


def test_group_mean_and_count(spark):
    means = {r.cyl: r.avg_wt for r in explore.group_mean(cars(spark), "cyl", "wt", "avg_wt").collect()}
    assert means == {6: 2.62, 4: 1.615, 8: (3.57 + 5.25) / 2, None: 2.0}
    counts = {r.cyl: r.n_wt for r in explore.group_count(cars(spark), "cyl", "wt", "n_wt").collect()}
    assert counts == {6: 2, 4: 1, 8: 2, None: 1}


def test_frequency_rank(spark):
    counts = explore.group_count(cars(spark), "cyl", "wt", "n_wt")
    ranked = explore.frequency_rank(counts, "cyl", "n_wt").orderBy("position").collect()
    assert [r.position for r in ranked] == [1, 2, 3, 4]
    ns = [r.n_wt for r in ranked]
    assert ns == sorted(ns, reverse=True)


def test_car_cyl_means_and_tons(spark):
    means = {(r.car, r.cyl): (r.avg_mpg, r.avg_wt) for r in explore.car_cyl_means(spark, cars(spark)).collect()}
    assert len(means) == 6
    assert means[("Alpha 1", 6)] == (21.0, 2.62)
    assert means[("Beta 2", 4)] == (18.0, None)
    tons = explore.weight_in_tons(cars(spark)).collect()
    assert len(tons) == 7
    assert [r.wt_ton for r in tons if r.car == "Beta 2"] == [None]
    assert abs([r.wt_ton for r in tons if r.car == "Delta 4"][0] - 1.615 * 0.45) < 1e-12


def test_first_rows(spark):
    got = explore.first_rows(cars(spark), 5).collect()
    assert len(got) == 5
    assert all(tuple(r) in ROWS for r in got)
