"""Exploration queries over the car-spec table: projections, filters, group means.

Each function is one declarative plan; filters and projections reach the
Parquet scan, and every aggregate runs partial-then-final so a hot group key
is combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.sources.views import query_view

# Fixed factor converting weight in 1000 lbs to metric tons.
TON_FACTOR = 0.45

CAR_VIEW = "cars"

# Filter through SQL over the named view; ``max_gear`` is a bound parameter.
GEAR_FILTER_SQL = "SELECT car, gear FROM cars WHERE gear <= :max_gear"

# The notebook's multi-key aggregate: two aliased means per car and cylinder count.
CAR_CYL_MEANS_SQL = (
    "SELECT avg(mpg) AS avg_mpg, avg(wt) AS avg_wt, cyl, car FROM cars GROUP BY car, cyl"
)


def project(df: DataFrame, *cols: str) -> DataFrame:
    """The given columns of every row."""
    return df.select(*cols)


def filter_below(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Rows with ``col < threshold``; nulls never pass."""
    return df.where(F.col(col) < F.lit(threshold))


def derive_scaled(df: DataFrame, col: str, factor: float, name: str) -> DataFrame:
    """Append ``name = col * factor`` in double arithmetic."""
    return df.withColumn(name, F.col(col) * F.lit(float(factor)))


def weight_in_tons(cars: DataFrame) -> DataFrame:
    """Car, weight and weight in metric tons."""
    return derive_scaled(cars.select("car", "wt"), "wt", TON_FACTOR, "wt_ton")


def sql_gear_filter(spark: SparkSession, cars: DataFrame, max_gear: int = 5) -> DataFrame:
    """Cars with at most ``max_gear`` gears, through SQL over the ``cars`` view."""
    return query_view(spark, cars, CAR_VIEW, GEAR_FILTER_SQL, max_gear=max_gear)


def group_mean(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Mean of non-null ``col`` per ``key``; null keys form one group."""
    return df.groupBy(key).agg(F.avg(col).alias(name))


def group_count(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Count of non-null ``col`` per ``key`` (0 possible)."""
    return df.groupBy(key).agg(F.count(col).alias(name))


def frequency_rank(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Number groups 1, 2, ... by descending count, ties broken by key.

    The input has one row per group, so the single ordered window sees only
    as many rows as there are distinct keys.
    """
    w = Window.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_first())
    return counts.select(F.row_number().over(w).alias("position"), key, count_col)


def car_cyl_means(spark: SparkSession, cars: DataFrame) -> DataFrame:
    """Mean mpg and weight per exact car name and cylinder count, via SQL."""
    return query_view(spark, cars, CAR_VIEW, CAR_CYL_MEANS_SQL)


def first_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """A preview of ``n`` rows; which rows is not specified."""
    return df.limit(n)


def chart_series(means: DataFrame, *cols: str, order_by: str | None = None) -> DataFrame:
    """Dimension and measure columns for a chart, optionally ordered by a measure."""
    out = means.select(*cols)
    if order_by is not None:
        out = out.orderBy(F.col(order_by).asc_nulls_first(), *[F.col(c) for c in cols if c != order_by])
    return out
