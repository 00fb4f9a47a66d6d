"""Continuous scoring of the inbound feed, once per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.operators.embed import VectorTable
from textsift.operators.scoring import load_model, score_documents
from textsift.sources.tables import read_table
from textsift.streaming.common import BATCH_COLUMN, locations, read_output, read_stream, run, start, write_batch

MESSAGE_COLUMNS = ["sender", "sent_at", "received_at"]
SCORES = (
    "msg_id bigint, model_id string, sender string, sent_at timestamp, received_at timestamp, "
    "probability double, prediction double"
)


def new_messages(stream: DataFrame, retry_horizon: str | None = None) -> DataFrame:
    """Drop gateway retries of messages already seen.

    By default every msg_id seen stays in the (checkpointed) de-duplication
    state, which is exact whatever order rows arrive in. With
    ``retry_horizon`` (e.g. ``"30 days"``) the state for a message is dropped
    once the arrival-time watermark passes it, bounding state; a retry is a
    whole-row copy with the same ``received_at``, so one arriving later still
    counts as late and is dropped.
    """
    if retry_horizon is None:
        return stream.dropDuplicates(["msg_id"])
    return stream.withWatermark("received_at", retry_horizon).dropDuplicates(["msg_id", "received_at"])


def start_score_inbound(
    spark: SparkSession,
    source: str,
    vectors_root: str,
    model_id: str = "sms-lr-2026-06",
    out: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "available",
    retry_horizon: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Score each new inbound message under a supplied model and append it to ``out``.

    Word vectors and model weights are read once from ``vectors_root``. Each
    micro-batch of new messages is scored as a batch job (explode, broadcast
    join with per-word weights, per-message sum) and written as that batch's
    own partition, so a re-run batch replaces its partition.
    """
    out, checkpoint = locations(spark, "stream_score_inbound", out, checkpoint)
    vectors = VectorTable.measure(read_table(spark, vectors_root, "word_vectors"))
    model = load_model(read_table(spark, vectors_root, "classifier_models"), model_id)
    fresh = new_messages(read_stream(spark, source, "inbound_sms", max_files_per_trigger), retry_horizon)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_documents(batch, ["msg_id"], vectors, [model], keep=MESSAGE_COLUMNS)
        write_batch(
            scored.select("msg_id", "model_id", *MESSAGE_COLUMNS, "probability", "prediction"), out, batch_id
        )

    query = start(fresh.writeStream.foreachBatch(score_batch), trigger, checkpoint)
    run(query, trigger)
    return query, out


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """The scored table written by the scoring stream, without its batch column."""
    return read_output(spark, out, SCORES).drop(BATCH_COLUMN)


def stream_score_inbound(
    spark: SparkSession, source: str, vectors_root: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Process every message under ``source`` and return the scored table."""
    _, out = start_score_inbound(spark, source, vectors_root, out=out, checkpoint=checkpoint)
    return read_scores(spark, out)
