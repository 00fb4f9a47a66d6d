"""Car-spec exploration jobs: the DataFrame and SQL calls of the exploration notebook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.operators import explore
from textsift.sources.tables import read_table


def cars(spark: SparkSession, root: str) -> DataFrame:
    """The car-spec table under its declared schema."""
    return read_table(spark, root, "car_specs")


def typed_car_table(spark: SparkSession, root: str) -> DataFrame:
    """The car table under its declared twelve-column schema, values untouched."""
    return cars(spark, root)


def mpg_projection(spark: SparkSession, root: str) -> DataFrame:
    """Car name and fuel economy of every row (repeats and nulls kept)."""
    return explore.project(cars(spark, root), "car", "mpg")


def low_mpg_filter(spark: SparkSession, root: str, threshold: float = 18.0) -> DataFrame:
    """Cars whose mpg is strictly below ``threshold``; null mpg never passes."""
    return explore.filter_below(cars(spark, root), "mpg", threshold)


def weight_in_tons(spark: SparkSession, root: str) -> DataFrame:
    """Each car's weight converted to metric tons with the fixed factor 0.45."""
    return explore.weight_in_tons(cars(spark, root))


def sql_gear_filter(spark: SparkSession, root: str, max_gear: int = 5) -> DataFrame:
    """Car names and gears with at most ``max_gear`` gears, queried in SQL over a named view."""
    return explore.sql_gear_filter(spark, cars(spark, root), max_gear)


def mean_weight_by_cyl(spark: SparkSession, root: str) -> DataFrame:
    """Mean known weight per cylinder count (null cylinders form one group)."""
    return explore.group_mean(cars(spark, root), "cyl", "wt", "avg_wt")


def weight_count_by_cyl(spark: SparkSession, root: str) -> DataFrame:
    """Number of cars with a known weight per cylinder count."""
    return explore.group_count(cars(spark, root), "cyl", "wt", "n_wt")


def cyl_frequency_rank(spark: SparkSession, root: str) -> DataFrame:
    """Cylinder counts ranked by their number of cars with a known weight, most first."""
    return explore.frequency_rank(weight_count_by_cyl(spark, root), "cyl", "n_wt")


def car_cyl_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean mpg and weight per exact car name and cylinder count (the notebook's SQL aggregate)."""
    return explore.car_cyl_means(spark, cars(spark, root))


def first_cars(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A preview of ``n`` car rows."""
    return explore.first_rows(cars(spark, root), n)


def chart_bar_series(spark: SparkSession, root: str) -> DataFrame:
    """Bar and line charts: cylinder count against mean weight, by mean weight."""
    return explore.chart_series(car_cyl_means(spark, root), "cyl", "avg_wt", order_by="avg_wt")


def chart_car_series(spark: SparkSession, root: str) -> DataFrame:
    """Cloud and chord charts: each car group with mean mpg and weight, by mean mpg."""
    return explore.chart_series(car_cyl_means(spark, root), "car", "avg_mpg", "avg_wt", order_by="avg_mpg")


def chart_bubble_series(spark: SparkSession, root: str) -> DataFrame:
    """Bubble chart: each car group labelled by name, sized by mean mpg."""
    return explore.chart_series(car_cyl_means(spark, root), "car", "avg_mpg")


# DuckDB statements of the same results, over a view named car_specs.
TYPED_CAR_TABLE_DUCKDB = (
    "SELECT car, mpg, cyl, disp, hp, drat, wt, qsec, vs, am, gear, carb FROM car_specs"
)
MPG_PROJECTION_DUCKDB = "SELECT car, mpg FROM car_specs"
LOW_MPG_FILTER_DUCKDB = (
    "SELECT car, mpg, cyl, disp, hp, drat, wt, qsec, vs, am, gear, carb FROM car_specs WHERE mpg < 18.0"
)
WEIGHT_IN_TONS_DUCKDB = "SELECT car, wt, wt * CAST(0.45 AS DOUBLE) AS wt_ton FROM car_specs"
SQL_GEAR_FILTER_DUCKDB = "SELECT car, gear FROM car_specs WHERE gear <= 5"
MEAN_WEIGHT_BY_CYL_DUCKDB = "SELECT cyl, avg(wt) AS avg_wt FROM car_specs GROUP BY cyl"
WEIGHT_COUNT_BY_CYL_DUCKDB = "SELECT cyl, CAST(count(wt) AS BIGINT) AS n_wt FROM car_specs GROUP BY cyl"
CAR_CYL_MEANS_DUCKDB = (
    "SELECT avg(mpg) AS avg_mpg, avg(wt) AS avg_wt, cyl, car FROM car_specs GROUP BY car, cyl"
)
CHART_BAR_SERIES_DUCKDB = "SELECT cyl, avg(wt) AS avg_wt FROM car_specs GROUP BY car, cyl"
CHART_CAR_SERIES_DUCKDB = (
    "SELECT car, avg(mpg) AS avg_mpg, avg(wt) AS avg_wt FROM car_specs GROUP BY car, cyl"
)
CHART_BUBBLE_SERIES_DUCKDB = "SELECT car, avg(mpg) AS avg_mpg FROM car_specs GROUP BY car, cyl"
