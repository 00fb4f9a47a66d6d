"""Intermediate tables of the training-data operators, kept where every executor can read them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.session import output_path


ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def small_batches(spark: SparkSession, rows: int = 2_000) -> None:
    """Hand Python at most ``rows`` documents at a time from now on in this session, unless it has a lower setting.

    Spark counts rows, not bytes, and its usual 10,000 whole documents would fill a worker's memory.
    """
    if not 0 < int(spark.conf.get(ROWS_PER_BATCH)) <= rows:
        spark.conf.set(ROWS_PER_BATCH, str(rows))


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete what a query has shuffled as soon as it ends, not when the driver next collects its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def staged_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """As ``staged``, and a function that deletes the files, for when a later table holds all that is needed of them."""
    spark, path = df.sparkSession, output_path(df.sparkSession, f"stages/{name}-{uuid.uuid4().hex}")
    with shuffles_deleted(spark):
        df.write.parquet(path)

    def delete() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), delete


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    What follows starts from these files, so a lost executor never sends a job
    back to the start, and values such as generated row numbers stay fixed.
    """
    return staged_for_now(df, name)[0]


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column, a null counting as an empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def numbered(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``docs``, staged, with a column that numbers its rows, and that column's name, which none of the others has."""
    column = "row"
    while column.lower() in map(str.lower, docs.columns):
        column += "_"
    return staged(docs.withColumn(column, F.monotonically_increasing_id()), name), column
