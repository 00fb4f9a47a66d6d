"""Inbound feed: de-duplication of gateway retries and per-sender/hour counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_SENDERS = 10


def distinct_messages(inbound: DataFrame) -> DataFrame:
    """One row per ``msg_id``. Retries repeat the whole row, so any copy will do.

    The aggregate combines copies map-side before the shuffle, and leaves
    the result hash-partitioned by ``msg_id`` for later per-message work. Unlike
    ``distinct`` it lets the scan skip the columns that a job does not use.
    """
    return inbound.dropDuplicates(["msg_id"])


def sender_spam_share(scored: DataFrame) -> DataFrame:
    """Messages and predicted spam per exact sender string; null senders form one row."""
    agg = scored.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("prediction") == 1.0, 1)).alias("n_spam"),
    )
    return agg.select("sender", "n_messages", "n_spam", (F.col("n_spam") / F.col("n_messages")).alias("spam_share"))


def campaigns(messages: DataFrame, min_senders: int) -> DataFrame:
    """Texts that at least ``min_senders`` different senders sent, and the share of their labelled messages that are spam.

    Texts count as one when they agree in lower case with every number read as 0
    and every run of white space as one space. Counts are taken per text and sender
    first, so a text that half the feed repeats is spread over its senders.
    """
    text = F.regexp_replace(F.regexp_replace(F.lower("text"), "[0-9]+", "0"), r"[ \t\n\r\f\x0B]+", " ")
    known = messages.select(F.trim(text).alias("campaign_text"), "sender", "label").where("campaign_text <> ''")
    by_sender = known.groupBy("campaign_text", "sender").agg(
        F.count("*").alias("n"), F.count("label").alias("labelled"), F.count_if(F.col("label") == 1.0).alias("spam")
    )
    found = by_sender.groupBy("campaign_text").agg(
        F.sum("n").alias("n_messages"),
        F.count("sender").alias("n_senders"),
        F.try_divide(F.sum("spam"), F.sum("labelled")).alias("spam_share"),
    )
    return found.where(F.col("n_senders") >= min_senders)


def top_spam_senders(scored: DataFrame, k: int = TOP_SENDERS) -> DataFrame:
    """The ``k`` non-null senders with the most predicted spam, ties by sender.

    Per-sender counts are combined map-side; the top-k is a per-task top-k
    merged into one, so the number of senders never reaches a single task.
    """
    per_sender = sender_spam_share(scored.where(F.col("sender").isNotNull()))
    top = per_sender.orderBy(F.col("n_spam").desc(), F.col("sender")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n_spam").desc(), F.col("sender"))).alias("rank"),
        "sender",
        "n_spam",
        "n_messages",
    )


def hour_start(ts) -> F.Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / 3600) * 3600)


def hourly_volume(scored: DataFrame) -> DataFrame:
    """Messages and predicted spam per hour of ``sent_at``; null times left out."""
    rows = scored.where(F.col("sent_at").isNotNull())
    return rows.groupBy(hour_start("sent_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("prediction") == 1.0, 1)).alias("n_spam"),
    )
