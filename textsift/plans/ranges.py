"""Range workload jobs; the sizes come from the ``range_bounds`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.operators import ranges
from textsift.sources.ranges import id_range, range_bounds


def range_source(spark: SparkSession, root: str) -> DataFrame:
    """The integers from 0 up to the 'source' bound."""
    return id_range(spark, range_bounds(spark, root, "source")["n"])


def range_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the 'sum' workload's range as a 64-bit integer."""
    return ranges.range_sum(spark, range_bounds(spark, root, "sum")["n"])


def range_join_count(spark: SparkSession, root: str) -> DataFrame:
    """Matches of the 'join' workload's large range joined to its small range."""
    b = range_bounds(spark, root, "join")
    return ranges.range_join_count(spark, b["n"], b["m"])


def range_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ``k`` ids of the 'preview' workload's range."""
    b = range_bounds(spark, root, "preview")
    return ranges.range_preview(spark, b["n"], b["k"])


def range_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Run the sum workload and then the join workload; one row of both results."""
    s = range_bounds(spark, root, "sum")
    j = range_bounds(spark, root, "join")
    return ranges.range_benchmark(spark, s["n"], j["n"], j["m"])


# DuckDB statements of the same results, over a view named range_bounds.
RANGE_SOURCE_DUCKDB = (
    "SELECT CAST(i AS BIGINT) AS id FROM range_bounds, range(n) t(i) WHERE workload = 'source'"
)
RANGE_SUM_DUCKDB = (
    "SELECT CAST((n * (n - 1)) // 2 AS BIGINT) AS sum_id FROM range_bounds WHERE workload = 'sum'"
)
RANGE_JOIN_COUNT_DUCKDB = (
    "SELECT CAST(least(n, m) AS BIGINT) AS n_rows FROM range_bounds WHERE workload = 'join'"
)
RANGE_PREVIEW_DUCKDB = (
    "SELECT CAST(i AS BIGINT) AS id FROM range_bounds, range(least(n, k)) t(i) WHERE workload = 'preview'"
)
RANGE_BENCHMARK_DUCKDB = (
    "SELECT (SELECT CAST((n * (n - 1)) // 2 AS BIGINT) FROM range_bounds WHERE workload = 'sum') AS sum_id, "
    "(SELECT CAST(least(n, m) AS BIGINT) FROM range_bounds WHERE workload = 'join') AS n_rows"
)
