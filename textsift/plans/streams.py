"""Streaming jobs bound to the tables under ``root``: each processes all rows present and stops.

Outputs and checkpoints default to folders named after the source path and
the library version, so a rerun over the same tables resumes from its
checkpoint (and, with nothing new to read, returns the same result) while
another set of tables, or another version of the jobs, gets a fresh stream.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from textsift import __version__
from textsift.session import output_path
from textsift.sources.tables import table_stream_path
from textsift.streaming import corpus, hourly, recall, scoring


def _where(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    tag = hashlib.sha1(f"{root.rstrip('/')}|{__version__}".encode()).hexdigest()[:12]
    return output_path(spark, f"{name}/{tag}/table"), output_path(spark, f"{name}/{tag}/checkpoint")


def stream_corpus_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest corpus lines as a stream into the labelled, split table."""
    out, ck = _where(spark, "stream_corpus_ingest", root)
    return corpus.stream_corpus_ingest(spark, table_stream_path(root, "corpus_lines"), out, ck)


def stream_class_recall(spark: SparkSession, root: str) -> DataFrame:
    """Keep per-version, per-class recall current as scored rows stream in."""
    out, ck = _where(spark, "stream_class_recall", root)
    return recall.stream_class_recall(spark, table_stream_path(root, "filter_scores"), out, ck)


def stream_score_inbound(spark: SparkSession, root: str) -> DataFrame:
    """Score each inbound message once as the feed streams in."""
    out, ck = _where(spark, "stream_score_inbound", root)
    return scoring.stream_score_inbound(spark, table_stream_path(root, "inbound_sms"), root, out, ck)


def stream_hourly_spam_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly message and spam counts from the streamed feed, with a lateness bound."""
    out, ck = _where(spark, "stream_hourly_spam_counts", root)
    return hourly.stream_hourly_spam_counts(spark, table_stream_path(root, "inbound_sms"), root, out, ck)
