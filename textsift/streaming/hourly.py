"""Hourly message and spam counts from the live feed, with a bound on lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.operators.embed import VectorTable
from textsift.operators.inbound import hour_start
from textsift.operators.scoring import load_model, score_documents
from textsift.sources.tables import read_table
from textsift.streaming.common import BATCH_COLUMN, locations, read_output, read_stream, run, start, write_batch
from textsift.streaming.scoring import new_messages

HOUR_SECONDS = 3600
DEFAULT_LATENESS_SECONDS = 24 * HOUR_SECONDS

CLOSED = f"hour_start timestamp, n_messages bigint, n_spam bigint, {BATCH_COLUMN} int"
PARTIALS = f"{CLOSED}, day int"
PROGRESS = f"arrived_until timestamp, {BATCH_COLUMN} int"


def _day(hour: str = "hour_start") -> Column:
    """The UTC day of an hour, counted from 1970, by which partial counts are filed."""
    return F.floor(F.unix_seconds(hour) / (24 * HOUR_SECONDS)).cast("int")


def _emit_closed(spark: SparkSession, out: str, batch_id: int, lateness_seconds: int) -> None:
    """Write the final counts of every hour that closed in this batch, and again of closed hours that it adds to.

    A message can be on time and yet be stored after its hour has closed. Only the days
    concerned are read, so the work of a batch doesn't grow with the number of earlier ones.
    """
    progress = read_output(spark, f"{out}/progress", PROGRESS).where(F.col(BATCH_COLUMN) <= batch_id)
    marks = progress.agg(
        F.unix_seconds(F.max("arrived_until")).alias("now"),
        F.unix_seconds(F.max(F.when(F.col(BATCH_COLUMN) < batch_id, F.col("arrived_until")))).alias("before"),
    ).first()
    if marks["now"] is None:
        return
    counts = read_output(spark, f"{out}/partials", PARTIALS).where(F.col(BATCH_COLUMN) <= batch_id)
    own = counts.where(F.col(BATCH_COLUMN) == batch_id)
    close = F.unix_seconds("hour_start") + HOUR_SECONDS + lateness_seconds
    open_hour = HOUR_SECONDS + lateness_seconds
    days = {row.day for row in own.select("day").distinct().collect()}
    if marks["before"] is None:
        newly = close < marks["now"]
    else:
        newly = (close < marks["now"]) & (close >= marks["before"])
        first, last = ((marks[name] - open_hour) // (24 * HOUR_SECONDS) for name in ("before", "now"))
        counts = counts.where(F.col("day").between(first, last) | F.col("day").isin(days))
    added = own.select(F.col("hour_start").alias("added_to")).distinct()
    totals = counts.groupBy("hour_start").agg(F.sum("n_messages").alias("n_messages"), F.sum("n_spam").alias("n_spam"))
    totals = totals.join(added, F.col("hour_start") == F.col("added_to"), "left")
    changed = (close < marks["now"]) & F.col("added_to").isNotNull()
    write_batch(totals.where(newly | changed).select("hour_start", "n_messages", "n_spam"), f"{out}/closed", batch_id)


def start_hourly_counts(
    spark: SparkSession,
    source: str,
    vectors_root: str,
    model_id: str = "sms-lr-2026-06",
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    out: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "available",
    retry_horizon: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Count messages and predicted spam per UTC hour of ``sent_at``.

    A message counts only if its ``received_at`` is at most
    ``lateness_seconds`` after the end of its hour; the rule looks at the row
    alone, so counts do not depend on how rows fall into micro-batches. Each
    micro-batch scores its new messages and writes its per-hour counts as its
    own partition of ``out/partials`` (the window state), plus the latest
    arrival time it saw to ``out/progress``; both are safe to re-run. A window
    closes once arrivals pass its end plus the lateness bound, and the batch
    in which that happens appends it, with its final counts, to ``out/closed``;
    so does any later batch that still adds to it.
    """
    out, checkpoint = locations(spark, "stream_hourly_spam_counts", out, checkpoint)
    vectors = VectorTable.measure(read_table(spark, vectors_root, "word_vectors"))
    model = load_model(read_table(spark, vectors_root, "classifier_models"), model_id)
    fresh = new_messages(read_stream(spark, source, "inbound_sms", max_files_per_trigger), retry_horizon)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = batch.where(F.col("sent_at").isNotNull()).withColumn("hour_start", hour_start("sent_at"))
            deadline = F.unix_seconds(F.col("hour_start")) + HOUR_SECONDS + int(lateness_seconds)
            rows = rows.where(F.unix_seconds(F.col("received_at")) <= deadline)
            scored = score_documents(rows, ["msg_id"], vectors, [model], keep=["hour_start"])
            counts = scored.groupBy("hour_start").agg(
                F.count(F.lit(1)).alias("n_messages"),
                F.count(F.when(F.col("prediction") == 1.0, 1)).alias("n_spam"),
            )
            write_batch(counts.withColumn("day", _day()), f"{out}/partials", batch_id, ["day"])
            write_batch(batch.agg(F.max("received_at").alias("arrived_until")), f"{out}/progress", batch_id)
            _emit_closed(spark, out, batch_id, int(lateness_seconds))
        finally:
            batch.unpersist()

    query = start(fresh.writeStream.foreachBatch(count_batch), trigger, checkpoint)
    run(query, trigger)
    return query, out


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current counts of every hour, closed or still open."""
    counts = read_output(spark, f"{out}/partials", PARTIALS).groupBy("hour_start")
    return counts.agg(F.sum("n_messages").alias("n_messages"), F.sum("n_spam").alias("n_spam"))


def read_closed_windows(spark: SparkSession, out: str) -> DataFrame:
    """Every closed hour with its latest counts and the batch that wrote them."""
    w = Window.partitionBy("hour_start").orderBy(F.col(BATCH_COLUMN).desc())
    closed = read_output(spark, f"{out}/closed", CLOSED)
    return closed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def stream_hourly_spam_counts(
    spark: SparkSession, source: str, vectors_root: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Process the feed under ``source`` and return the current hourly counts."""
    _, out = start_hourly_counts(spark, source, vectors_root, out=out, checkpoint=checkpoint)
    return read_hourly_counts(spark, out)
