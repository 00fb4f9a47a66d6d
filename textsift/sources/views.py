"""Expose a DataFrame to SQL under a name and query it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_view(spark: SparkSession, df: DataFrame, name: str, sql: str, **args) -> DataFrame:
    """Register ``df`` as temp view ``name`` and run ``sql`` with named parameters."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)
