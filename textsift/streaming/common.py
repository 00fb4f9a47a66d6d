"""Shared streaming plumbing: sources, triggers and idempotent batch writes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textsift.session import output_path
from textsift.sources.tables import schema_of

BATCH_COLUMN = "batch_id"


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files under ``path`` with the declared schema of ``table``."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def locations(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders, defaulting to the shared folder."""
    out = out or output_path(spark, name)
    checkpoint = checkpoint or output_path(spark, f"_streams/{name}")
    return out, checkpoint


def start(writer, trigger: str, checkpoint: str) -> StreamingQuery:
    """Start a stream writer with its checkpoint and trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run(query: StreamingQuery, trigger: str) -> None:
    """Wait for an ``available`` run to finish; leave a continuous one running."""
    if trigger == "available":
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def write_batch(df: DataFrame, out: str, batch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write one micro-batch as its own ``batch_id`` partition, replacing an earlier attempt.

    Dynamic partition overwrite touches only this batch's partition, so a
    re-run of the same batch after a failure never adds copies.
    """
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN, *(partition_cols or []))
        .parquet(out)
    )


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written to ``path`` so far, which is nothing where the feed had no rows yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
