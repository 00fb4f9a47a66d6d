"""Streaming jobs: many micro-batches and restarts give the batch result exactly once."""

import pytest
from pyspark.sql import functions as F

from frames import normalise, spark_rows
from textsift.plans import corpus, filters, inbound
from textsift.streaming import corpus as corpus_stream
from textsift.streaming import hourly, recall, scoring


def _land_in_pieces(spark, df, folder, pieces):
    """Write a table as ``pieces`` files in stored order, as exports would land."""
    n = df.count()
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    ordered = indexed.orderBy("_i").drop("_i").coalesce(1).collect()
    step = max(1, -(-n // pieces))
    for p in range(pieces):
        chunk = ordered[p * step : (p + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(folder)


def same(a, b):
    x, y = normalise(spark_rows(a)), normalise(spark_rows(b))
    assert len(x) == len(y)
    assert x == y


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("landing"))
    for t in ("corpus_lines", "filter_scores", "inbound_sms"):
        _land_in_pieces(spark, spark.read.parquet(f"{sf0001}/{t}.parquet"), f"{base}/{t}", 4)
    return base


def test_corpus_stream_with_restart(spark, sf0001, landed, scratch):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    # First run sees every file one batch at a time; the rerun finds nothing new.
    corpus_stream.start_corpus_ingest(spark, f"{landed}/corpus_lines", out, ck, max_files_per_trigger=1)
    corpus_stream.start_corpus_ingest(spark, f"{landed}/corpus_lines", out, ck, max_files_per_trigger=1)
    same(spark.read.parquet(out), corpus.labelled(spark, sf0001))


def test_recall_stream(spark, sf0001, landed, scratch):
    _, out = recall.start_class_recall(spark, f"{landed}/filter_scores", f"{scratch}/o", f"{scratch}/c", max_files_per_trigger=1)
    same(spark.read.parquet(out), filters.class_recall_by_filter_version(spark, sf0001))


def test_score_stream_once_per_message(spark, sf0001, landed, scratch):
    out, ck = f"{scratch}/o", f"{scratch}/c"
    scoring.start_score_inbound(spark, f"{landed}/inbound_sms", sf0001, out=out, checkpoint=ck, max_files_per_trigger=1)
    scoring.start_score_inbound(spark, f"{landed}/inbound_sms", sf0001, out=out, checkpoint=ck, max_files_per_trigger=1)
    got = scoring.read_scores(spark, out)
    assert got.count() == got.select("msg_id").distinct().count()
    same(got, inbound.batch_scores(spark, sf0001))


def test_hourly_stream_matches_lateness_rule(spark, sf0001, landed, scratch):
    _, out = hourly.start_hourly_counts(
        spark, f"{landed}/inbound_sms", sf0001, out=f"{scratch}/o", checkpoint=f"{scratch}/c", max_files_per_trigger=1
    )
    got = hourly.read_hourly_counts(spark, out)
    scored = inbound.scored_messages(spark, sf0001, keep=["sent_at", "received_at"])
    on_time = scored.where(
        F.unix_seconds("received_at") <= F.unix_seconds(inbound.inbound.hour_start("sent_at")) + 3600 + 24 * 3600
    )
    same(got, inbound.inbound.hourly_volume(on_time))
    closed = {r.hour_start: (r.n_messages, r.n_spam) for r in hourly.read_closed_windows(spark, out).collect()}
    final = {r.hour_start: (r.n_messages, r.n_spam) for r in got.collect()}
    assert closed and all(final[h] == v for h, v in closed.items())


def test_score_stream_in_shuffled_arrival_order(spark, odd, tmp_path_factory, scratch):
    """Rows arriving in any order, retries included, still give one score per message."""
    base = str(tmp_path_factory.mktemp("odd_landing"))
    _land_in_pieces(spark, spark.read.parquet(f"{odd}/inbound_sms.parquet"), base, 3)
    _, out = scoring.start_score_inbound(spark, base, odd, out=f"{scratch}/o", checkpoint=f"{scratch}/c", max_files_per_trigger=1)
    same(scoring.read_scores(spark, out), inbound.batch_scores(spark, odd))


def test_bounded_dedup_state_with_retry_horizon(spark, sf0001, landed, scratch):
    """With arrivals in received_at order, a watermark-bounded state still scores each message once."""
    _, out = scoring.start_score_inbound(
        spark,
        f"{landed}/inbound_sms",
        sf0001,
        out=f"{scratch}/o",
        checkpoint=f"{scratch}/c",
        retry_horizon="30 days",
        max_files_per_trigger=1,
    )
    got = scoring.read_scores(spark, out)
    assert got.count() == got.select("msg_id").distinct().count()
    same(got, inbound.batch_scores(spark, sf0001))


def _feed(spark, folder, *batches):
    """Made-up messages, each batch landing as one file: id, minute of sending and of arrival, counted from 2026-01-01."""
    for rows in batches:
        frame = spark.createDataFrame([(i, sent, got) for i, sent, got in rows], "msg_id bigint, sent int, got int")
        at = {name: F.timestamp_seconds(F.lit(1767225600) + 60 * F.col(own)) for name, own in (("sent_at", "sent"), ("received_at", "got"))}
        columns = ["msg_id", F.lit("a").alias("sender"), F.lit("b").alias("recipient"), F.lit("sms").alias("channel")]
        frame.select(*columns, *[c.alias(n) for n, c in at.items()], F.lit("hi").alias("text")).coalesce(1).write.mode("append").parquet(folder)


def test_closed_hour_is_written_again_when_a_batch_adds_to_it(spark, sf0001, scratch):
    """A message arrived in time, but is stored after a much later one has closed its hour."""
    feed, day = f"{scratch}/feed", 24 * 60
    settings = {"out": f"{scratch}/o", "checkpoint": f"{scratch}/c", "max_files_per_trigger": 1}
    emitted = []
    for batch in ([(1, 5, 6), (2, 70, 71)], [(3, 4 * day, 4 * day)], [(4, 7, 9), (5, 8, 3 * day)], [(6, 4 * day, 4 * day + 1)]):
        _feed(spark, feed, batch)
        hourly.start_hourly_counts(spark, feed, sf0001, **settings)
        emitted.append({(r.hour_start.day, r.hour_start.hour): (r.n_messages, r.batch_id) for r in hourly.read_closed_windows(spark, f"{scratch}/o").collect()})
    assert emitted[0] == {}
    assert emitted[1] == {(1, 0): (1, 1), (1, 1): (1, 1)}
    assert emitted[2] == emitted[3] == {(1, 0): (2, 2), (1, 1): (1, 1)}
    assert sorted(r.n_messages for r in hourly.read_hourly_counts(spark, f"{scratch}/o").collect()) == [1, 2, 2]


def test_feeds_without_rows(spark, sf0001, scratch):
    for name in ("inbound_sms", "filter_scores", "corpus_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}")
    where = lambda name: (f"{scratch}/{name}-out", f"{scratch}/{name}-checkpoint")
    found = [
        scoring.stream_score_inbound(spark, f"{scratch}/inbound_sms", sf0001, *where("scores")),
        hourly.stream_hourly_spam_counts(spark, f"{scratch}/inbound_sms", sf0001, *where("hours")),
        recall.stream_class_recall(spark, f"{scratch}/filter_scores", *where("recall")),
        corpus_stream.stream_corpus_ingest(spark, f"{scratch}/corpus_lines", *where("corpus")),
    ]
    assert [df.count() for df in found] == [0, 0, 0, 0]
