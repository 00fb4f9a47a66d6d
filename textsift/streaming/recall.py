"""Running per-version, per-class recall of the filters as scored rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.streaming.common import locations, read_output, read_stream, run, start


def start_class_recall(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "available",
    max_files_per_trigger: int | None = None,
):
    """Keep ``n_rows`` and ``n_correct`` per (filter_version, label) in the table at ``out``.

    The running counts live in the streaming aggregation's state (one small
    row per version and class, checkpointed with the offsets). Each
    micro-batch emits the complete current counts and replaces the output
    table with them, so a re-run batch rewrites the same values.
    """
    out, checkpoint = locations(spark, "stream_class_recall", out, checkpoint)
    rows = read_stream(spark, source, "filter_scores", max_files_per_trigger).where(F.col("label").isNotNull())
    counts = rows.groupBy("filter_version", "label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("n_correct"),
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        result = batch.select(
            "filter_version", "label", "n_rows", "n_correct", (F.col("n_correct") / F.col("n_rows")).alias("recall")
        )
        result.write.mode("overwrite").parquet(out)

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace)
    query = start(writer, trigger, checkpoint)
    run(query, trigger)
    return query, out


def stream_class_recall(spark: SparkSession, source: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Process every scored row under ``source`` and return the running recall table."""
    _, out = start_class_recall(spark, source, out, checkpoint)
    return read_output(spark, out, "filter_version string, label double, n_rows bigint, n_correct bigint, recall double")
