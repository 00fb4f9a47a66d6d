"""Generated integer ranges and the table of their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.sources.tables import read_table


def id_range(spark: SparkSession, n: int) -> DataFrame:
    """The integers ``0 .. n-1`` as a non-null ``id bigint`` column."""
    if n < 0:
        raise ValueError(f"range size must be >= 0, got {n}")
    return spark.range(n)


def range_bounds(spark: SparkSession, root: str, workload: str) -> dict:
    """The ``n``/``m``/``k`` sizes of one workload from the ``range_bounds`` table.

    The table holds one small row per workload; only that row reaches the driver,
    because ``spark.range`` needs its size as a number.
    """
    rows = (
        read_table(spark, root, "range_bounds")
        .where(F.col("workload") == workload)
        .select("n", "m", "k")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"expected one range_bounds row for {workload!r}, found {len(rows)}")
    return rows[0].asDict()
