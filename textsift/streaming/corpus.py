"""Incremental corpus ingest: label and split export lines as their files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.operators.corpus import label_records
from textsift.sources.lines import record_lines
from textsift.streaming.common import locations, read_output, read_stream, run, start


def start_corpus_ingest(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "available",
    max_files_per_trigger: int | None = None,
):
    """Stream corpus lines from ``source`` into the labelled, split table at ``out``.

    Every record's label, text and split depend only on that record, so the
    query is stateless; the Parquet file sink commits each micro-batch in its
    log exactly once, and the offsets in ``checkpoint`` make a restart resume
    where the last committed batch ended.
    """
    out, checkpoint = locations(spark, "stream_corpus_ingest", out, checkpoint)
    lines = read_stream(spark, source, "corpus_lines", max_files_per_trigger)
    labelled = label_records(record_lines(lines))
    writer = labelled.writeStream.format("parquet").option("path", out).outputMode("append")
    query = start(writer, trigger, checkpoint)
    run(query, trigger)
    return query, out


def stream_corpus_ingest(spark: SparkSession, source: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Process every corpus line under ``source`` and return the ingested table."""
    _, out = start_corpus_ingest(spark, source, out, checkpoint)
    return read_output(spark, out, "file_name string, line_no bigint, text string, label double, split string")
