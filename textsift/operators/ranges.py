"""Range workloads: a billion-row sum and a large-against-small equi-join.

Both stay in one code-generated stage per side: the sum is a partial sum per
task plus one final row, and the join broadcasts the small range (its size is
known exactly before planning) so the large side is never shuffled.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.session import maybe_broadcast
from textsift.sources.ranges import id_range


def checked_sum(df: DataFrame, col: str, name: str) -> DataFrame:
    """64-bit ``sum(col)`` that fails on overflow instead of wrapping, in any ANSI mode; an empty input sums to 0.

    In ANSI mode a plain sum fails by itself. Elsewhere ``try_sum``, which takes about
    twice as long, turns an overflow into null, and that is raised as an error.
    """
    if df.sparkSession.conf.get("spark.sql.ansi.enabled") == "true":
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias(name))
    agg = df.agg(F.try_sum(col).alias("_s"), F.count(F.lit(1)).alias("_c"))
    total = (
        F.when(F.col("_c") == 0, F.lit(0).cast("bigint"))
        .when(F.col("_s").isNull(), F.raise_error(F.lit(f"sum of {col} overflows 64 bits")).cast("bigint"))
        .otherwise(F.col("_s"))
    )
    return agg.select(total.alias(name))


def range_sum(spark: SparkSession, n: int) -> DataFrame:
    """``sum(id)`` over ``0..n-1`` as a 64-bit integer; overflow fails."""
    return checked_sum(id_range(spark, n), "id", "sum_id")


def range_join_count(spark: SparkSession, n: int, m: int) -> DataFrame:
    """Rows of the inner equi-join of ``0..n-1`` with ``0..m-1``."""
    big, small = (n, m) if n >= m else (m, n)
    joined = id_range(spark, big).join(maybe_broadcast(id_range(spark, small), small * 8), "id")
    return joined.agg(F.count(F.lit(1)).alias("n_rows"))


def range_preview(spark: SparkSession, n: int, k: int) -> DataFrame:
    """The ``k`` smallest ids of ``0..n-1``; a per-task top-k, never a full sort."""
    return id_range(spark, n).orderBy("id").limit(k)


def run_range_benchmark(spark: SparkSession, n_sum: int, n_join: int, m: int) -> dict:
    """Run the sum, then the join-count, as two jobs; return results and seconds.

    Each workload is a separate action so its wall-clock time can be reported.
    """
    t0 = time.perf_counter()
    sum_id = range_sum(spark, n_sum).first()["sum_id"]
    t1 = time.perf_counter()
    n_rows = range_join_count(spark, n_join, m).first()["n_rows"]
    t2 = time.perf_counter()
    return {"sum_id": sum_id, "n_rows": n_rows, "sum_seconds": t1 - t0, "join_seconds": t2 - t1}


def range_benchmark(spark: SparkSession, n_sum: int, n_join: int, m: int) -> DataFrame:
    """Both workload results as one row ``sum_id, n_rows``."""
    res = run_range_benchmark(spark, n_sum, n_join, m)
    return spark.range(1).select(
        F.lit(res["sum_id"]).cast("bigint").alias("sum_id"),
        F.lit(res["n_rows"]).cast("bigint").alias("n_rows"),
    )
