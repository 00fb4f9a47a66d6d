"""AUC and recall on hand-made scored rows, plus laws on the filter scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import duck_rows
from textsift.operators import metrics
from textsift.plans import filters

# Made-up scored rows: one tie between a positive and a negative at 0.8.
SCORED = [
    (0.9, 1.0, 1.0),
    (0.8, 0.0, 1.0),
    (0.8, 1.0, 1.0),
    (0.7, 0.0, 1.0),
    (0.4, 1.0, 0.0),
    (0.3, 0.0, 0.0),
    (0.1, 0.0, 0.0),
]


def scored(spark):
    return spark.createDataFrame(SCORED, "score double, label double, prediction double")


@pytest.mark.parametrize("ranges", [1, 2, 64])
def test_exact_auc_with_tie(spark, ranges):
    row = metrics.exact_auc(scored(spark), "score", "label", ranges=ranges).first()
    assert row.auc == pytest.approx(9.5 / 12)
    assert (row.n_pos, row.n_neg) == (3, 4)


def test_recall_not_precision(spark):
    got = {r.label: (r.n_rows, r.n_correct, r.recall) for r in metrics.class_recall(scored(spark)).collect()}
    assert got[1.0] == (3, 2, pytest.approx(2 / 3))
    assert got[0.0] == (4, 2, pytest.approx(1 / 2))


def test_groups_without_scored_rows_are_kept(spark):
    rows = [("a", 0.9, 1.0), ("a", 0.1, 0.0), ("b", None, 1.0), ("c", 0.5, None), (None, 0.2, 1.0), (None, 0.7, 0.0)]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    for ranges in (1, 5):
        got = {r.g: (r.auc, r.n_pos, r.n_neg) for r in metrics.exact_auc(df, "score", "label", ["g"], ranges=ranges).collect()}
        assert got == {"a": (1.0, 1, 1), "b": (None, 0, 0), "c": (None, 0, 0), None: (0.0, 1, 1)}


def test_one_class_and_empty(spark):
    one = scored(spark).where(F.col("label") == 1.0)
    row = metrics.exact_auc(one, "score", "label").first()
    assert row.auc is None and row.n_neg == 0
    empty = scored(spark).where(F.lit(False))
    row = metrics.exact_auc(empty, "score", "label").first()
    assert row.auc is None and (row.n_pos, row.n_neg) == (0, 0)


def test_reversed_scores_give_complement(spark, sf001):
    fs = filters.filter_scores(spark, sf001)
    a = {r.filter_version: r.auc for r in metrics.exact_auc(fs, "score", "label", ["filter_version"]).collect()}
    rev = fs.withColumn("score", -F.col("score"))
    b = {r.filter_version: r.auc for r in metrics.exact_auc(rev, "score", "label", ["filter_version"]).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] + b[k] == pytest.approx(1.0)


def test_binned_auc_within_one_percent(spark, sf001):
    exact = {r.filter_version: r for r in filters.roc_auc_by_filter_version(spark, sf001).collect()}
    binned = {r.filter_version: r for r in filters.roc_auc_binned(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for k, e in exact.items():
        b = binned[k]
        assert (b.n_pos, b.n_neg) == (e.n_pos, e.n_neg)
        assert abs(b.auc - e.auc) <= 0.01 * e.auc


def test_binned_auc_of_uneven_scores(spark):
    """One outlier, scores crowded near zero, many ties, and few spam rows."""
    draw = np.random.default_rng(4)
    rows = []
    for group, score in {
        "outlier": lambda spam, i: 1e9 if i == 5 else draw.normal(2.0 * spam),
        "crowded": lambda spam, i: float(np.exp(-draw.exponential(8 - 3 * spam) * 5)),
        "tied": lambda spam, i: float(draw.choice([0.0, 0.5, 1.0], p=[0.2, 0.3, 0.5] if spam else [0.7, 0.2, 0.1])),
        "rare": lambda spam, i: draw.normal(1.0 * spam),
    }.items():
        for i in range(20_000):
            spam = i % (500 if group == "rare" else 5) == 0
            rows.append((group, float(score(spam, i)), float(spam)))
    df = spark.createDataFrame(rows, "g string, score double, label double")
    exact = {r.g: r for r in metrics.exact_auc(df, "score", "label", ["g"]).collect()}
    binned = {r.g: r for r in metrics.binned_auc(df, "score", "label", ["g"]).collect()}
    for g, e in exact.items():
        assert binned[g].auc == pytest.approx(e.auc, rel=0.01)
        assert (binned[g].n_pos, binned[g].n_neg) == (e.n_pos, e.n_neg)


def test_binned_auc_of_groups_without_a_class(spark):
    rows = [("a", 0.9, 1.0), ("a", 0.1, 0.0), ("b", None, 1.0), ("c", 0.5, None), (None, 0.2, 1.0), (None, 0.7, 0.0), ("d", 0.3, 1.0)]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    got = {r.g: (r.auc, r.n_pos, r.n_neg) for r in metrics.binned_auc(df, "score", "label", ["g"]).collect()}
    assert got == {"a": (1.0, 1, 1), "b": (None, 0, 0), "c": (None, 0, 0), None: (0.0, 1, 1), "d": (None, 1, 0)}
    row = metrics.binned_auc(df.limit(0), "score", "label").first()
    assert tuple(row) == (None, 0, 0)


def test_range_count_does_not_change_exact_auc(spark, sf001):
    fs = filters.filter_scores(spark, sf001)
    one = {r.filter_version: r.auc for r in metrics.exact_auc(fs, "score", "label", ["filter_version"], ranges=1).collect()}
    many = {
        r.filter_version: r.auc
        for r in metrics.exact_auc(fs, "score", "label", ["filter_version"], ranges=16).collect()
    }
    assert one == pytest.approx(many)


def test_review_metrics_against_duckdb(spark, sf001):
    from textsift.plans import inbound

    row = inbound.supplied_model_review_metrics(spark, sf001).first()
    sql = f"""
    WITH s AS ({inbound.DUCKDB_SCORED}),
    p AS (SELECT f.label, s.probability, s.prediction FROM filter_scores f JOIN s USING (msg_id) WHERE f.label IS NOT NULL),
    d AS (SELECT probability, count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label = 0.0) AS n FROM p GROUP BY 1),
    c AS (SELECT p, n, sum(n) OVER (ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn FROM d)
    SELECT (SELECT count(*) FROM p), (SELECT sum(p * (cn - n / 2.0)) / (sum(p) * sum(n)) FROM c),
           (SELECT avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FROM p WHERE label = 1.0),
           (SELECT avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FROM p WHERE label = 0.0)
    """
    n, auc, spam, ham = duck_rows(sf001, sql)[0]
    assert row.n_pairs == n
    assert row.auc == pytest.approx(auc)
    assert row.spam_recall == pytest.approx(spam)
    assert row.ham_recall == pytest.approx(ham)
