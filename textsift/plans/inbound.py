"""Inbound feed jobs: de-duplicate retries, tokenise, embed and score with a supplied model.

Plan shape for scoring: ``dropDuplicates(msg_id)`` is the only shuffle of
message text; it leaves the messages hash-partitioned by ``msg_id``, so the
token explode, the (size-checked) broadcast join with the word vectors and
the per-message vector sums all run in the same stage with no further
exchange. The supplied model's weights are one bounded row, unrolled into a
code-generated margin expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators import inbound, metrics, tokens
from textsift.operators.embed import VectorTable, embed
from textsift.operators.scoring import load_model, load_models, score_documents, token_contributions
from textsift.session import output_path
from textsift.sources.tables import read_table

DEFAULT_MODEL_ID = "sms-lr-2026-06"
MESSAGE_COLUMNS = ["sender", "sent_at", "received_at"]


def inbound_sms(spark: SparkSession, root: str) -> DataFrame:
    """The inbound feed under its declared schema, retries included."""
    return read_table(spark, root, "inbound_sms")


def messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per msg_id."""
    return inbound.distinct_messages(inbound_sms(spark, root))


def word_vectors(spark: SparkSession, root: str) -> VectorTable:
    """The supplied word vectors with their measured size."""
    return VectorTable.measure(read_table(spark, root, "word_vectors"))


def embedded_messages(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """Distinct messages with their mean supplied word vector."""
    return embed(messages(spark, root), ["msg_id"], word_vectors(spark, root), keep=keep, prepartition=False)


def scored_messages(
    spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID, keep: list[str] | None = None
) -> DataFrame:
    """Distinct messages with ``margin``, ``probability`` and ``prediction`` under a supplied model."""
    vectors = word_vectors(spark, root)
    model = load_model(read_table(spark, root, "classifier_models"), model_id)
    scored = score_documents(messages(spark, root), ["msg_id"], vectors, [model], keep=keep, prepartition=False)
    return scored.drop("model_id")


def inbound_distinct_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feed without gateway retries, one row per msg_id, and return it."""
    out = out or output_path(spark, "inbound_distinct_messages", root)
    distinct = messages(spark, root)
    distinct.write.mode("overwrite").parquet(out)
    return spark.read.schema(distinct.schema).parquet(out)


def inbound_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the inbound feed as stored."""
    return inbound_sms(spark, root).agg(F.count(F.lit(1)).alias("n"))


def tokenize_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct message and token position."""
    return tokens.token_positions(messages(spark, root), ["msg_id"])


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Retries repeat a message's text, so they add no new tokens: no de-duplication needed."""
    return tokens.approx_distinct_tokens(inbound_sms(spark, root).select("text"))


def embed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct message's token counts and mean supplied word vector."""
    return embedded_messages(spark, root)


def score_messages(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Each distinct message's raw prediction, probability and class under a supplied model."""
    s = scored_messages(spark, root, model_id)
    return s.select(
        "msg_id",
        F.array(-F.col("margin"), F.col("margin")).alias("raw_prediction"),
        F.array(1.0 - F.col("probability"), F.col("probability")).alias("probability"),
        "prediction",
    )


def explain_flagged_messages(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """For every message that a supplied model flags, how much each known token speaks for spam, or against it."""
    model = load_model(read_table(spark, root, "classifier_models"), model_id)
    return token_contributions(messages(spark, root), "msg_id", word_vectors(spark, root), model)


def batch_scores(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Distinct messages with sender, times, probability and prediction under a supplied model."""
    s = scored_messages(spark, root, model_id, keep=MESSAGE_COLUMNS)
    return s.select(
        "msg_id", F.lit(model_id).alias("model_id"), *MESSAGE_COLUMNS, "probability", "prediction"
    )


def batch_score_inbound(
    spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID, out: str | None = None
) -> DataFrame:
    """Score every distinct message and write it under its model's partition.

    The table is partitioned by ``model_id`` and written with dynamic partition
    overwrite, so a rerun for one model replaces only that model's rows.
    """
    out = out or output_path(spark, "batch_score_inbound", root)
    scores = batch_scores(spark, root, model_id)
    (
        scores.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model_id")
        .parquet(out)
    )
    written = spark.read.schema(scores.schema).parquet(out).where(F.col("model_id") == model_id)
    return written.select("msg_id", "model_id", *MESSAGE_COLUMNS, "probability", "prediction")


def sender_spam_share(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Per exact sender, messages, predicted spam and its share."""
    return inbound.sender_spam_share(scored_messages(spark, root, model_id, keep=["sender"]))


def sender_label_agreement(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Per sender, the reviewed messages and the share on which a supplied model agrees with the reviewer."""
    reviewed = inbound.distinct_messages(read_table(spark, root, "reviewed_sms")).where(F.col("label").isNotNull())
    model = load_model(read_table(spark, root, "classifier_models"), model_id)
    scored = score_documents(reviewed, ["msg_id"], word_vectors(spark, root), [model], keep=["sender", "label"], prepartition=False)
    agreed = F.count_if(F.col("prediction") == F.col("label"))
    counts = scored.groupBy("sender").agg(F.count("*").alias("n_reviewed"), agreed.alias("n_agreed"))
    return counts.withColumn("agreement", F.col("n_agreed") / F.col("n_reviewed"))


def model_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per supplied model and UTC month of sending, the distinct messages and their mean spam probability."""
    models = load_models(read_table(spark, root, "classifier_models"))
    sent = messages(spark, root).where(F.col("sent_at").isNotNull())
    scored = score_documents(sent, ["msg_id"], word_vectors(spark, root), models, keep=["sent_at"], prepartition=False)
    month = F.trunc(F.to_utc_timestamp("sent_at", F.current_timezone()), "month").alias("month_start")
    return scored.groupBy("model_id", month).agg(F.count("*").alias("n_messages"), F.avg("probability").alias("mean_probability"))


def campaign_text_clusters(spark: SparkSession, root: str, min_senders: int = 5) -> DataFrame:
    """Reviewed texts sent by ``min_senders`` senders or more, apart from case, numbers and white space, with their spam share."""
    reviewed = inbound.distinct_messages(read_table(spark, root, "reviewed_sms"))
    return inbound.campaigns(reviewed, min_senders)


def top_spam_senders(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID, k: int = 10) -> DataFrame:
    """The ``k`` senders with the most predicted spam."""
    return inbound.top_spam_senders(scored_messages(spark, root, model_id, keep=["sender"]), k)


def hourly_spam_volume(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Messages and predicted spam per UTC hour of sending."""
    return inbound.hourly_volume(scored_messages(spark, root, model_id, keep=["sent_at"]))


def supplied_model_review_metrics(
    spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID
) -> DataFrame:
    """AUC and per-class recall of a supplied model against reviewer labels.

    Every labelled filter_scores row of a known message is one pair, taking
    that message's probability; the join keeps the scored side's partitioning
    by msg_id so only the (narrow) review rows are shuffled.
    """
    scored = scored_messages(spark, root, model_id).select("msg_id", "probability", "prediction")
    reviews = read_table(spark, root, "filter_scores").where(F.col("label").isNotNull()).select("msg_id", "label")
    pairs = reviews.join(scored, "msg_id").persist()
    try:
        auc = metrics.exact_auc(pairs, "probability", "label").first()
        recall = {r["label"]: r["recall"] for r in metrics.class_recall(pairs).collect()}
    finally:
        pairs.unpersist()
    return spark.createDataFrame(
        [(model_id, auc["n_pos"] + auc["n_neg"], auc["auc"], recall.get(1.0), recall.get(0.0))],
        "model_id string, n_pairs bigint, auc double, spam_recall double, ham_recall double",
    )

# DuckDB statements of the same results, over views named after the tables.
# Tokens: DuckDB's lower() lacks two full-mapping rules that Spark's has
# (dotted capital I to i + U+0307, final capital sigma to ς), so both are
# applied before lower-casing.
DUCKDB_SEPARATORS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
DUCKDB_LOWER = (
    "lower(regexp_replace(replace(coalesce({t}, ''), 'İ', 'i' || chr(775)), "
    "'(\\p{{L}})Σ([^\\p{{L}}]|$)', '\\1ς\\2', 'g'))"
)
DUCKDB_TOKENS = (
    "CASE WHEN length({l}) > 0 AND rtrim({l}, " + DUCKDB_SEPARATORS + ") = '' THEN CAST([] AS VARCHAR[]) "
    "ELSE string_split_regex(rtrim({l}, " + DUCKDB_SEPARATORS + "), '[ \\t\\n\\r\\f\\v]') END"
)


def duckdb_tokens(text: str) -> str:
    """DuckDB expression for the token list of ``text``."""
    return DUCKDB_TOKENS.format(l=DUCKDB_LOWER.format(t=text))


DUCKDB_EMBEDDED = f"""
WITH m AS (SELECT DISTINCT * FROM inbound_sms),
t AS (SELECT msg_id, sender, sent_at, received_at, {duckdb_tokens("text")} AS toks FROM m),
e AS (SELECT msg_id, unnest(toks) AS tok FROM t),
k AS (SELECT e.msg_id, w.vector FROM e JOIN word_vectors w ON e.tok = w.word),
s AS (SELECT msg_id, j, sum(v) AS s FROM (
        SELECT msg_id, generate_subscripts(vector, 1) AS j, unnest(vector) AS v FROM k) GROUP BY msg_id, j),
f AS (SELECT msg_id, list(s ORDER BY j) AS sums FROM s GROUP BY msg_id),
nk AS (SELECT msg_id, count(*) AS n_known FROM k GROUP BY msg_id)
SELECT t.msg_id, t.sender, t.sent_at, t.received_at, CAST(len(t.toks) AS INTEGER) AS n_tokens,
       CAST(coalesce(nk.n_known, 0) AS INTEGER) AS n_known,
       CASE WHEN nk.n_known > 0 THEN list_transform(f.sums, lambda x: x / len(t.toks))
            ELSE list_resize(CAST([] AS DOUBLE[]), 50, 0.0) END AS features
FROM t LEFT JOIN nk USING (msg_id) LEFT JOIN f USING (msg_id)
"""

DUCKDB_SCORED = f"""
WITH emb AS ({DUCKDB_EMBEDDED}),
mdl AS (SELECT intercept, coefficients FROM classifier_models WHERE model_id = '{DEFAULT_MODEL_ID}'),
mg AS (SELECT emb.*, intercept + list_dot_product(coefficients, features) AS margin FROM emb, mdl)
SELECT *, 1.0 / (1.0 + exp(-margin)) AS probability,
       CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM mg
"""

INBOUND_DISTINCT_MESSAGES_DUCKDB = (
    "SELECT DISTINCT msg_id, sender, recipient, channel, sent_at, received_at, text FROM inbound_sms"
)
INBOUND_ROW_COUNT_DUCKDB = "SELECT CAST(count(*) AS BIGINT) AS n FROM inbound_sms"
TOKENIZE_MESSAGES_DUCKDB = f"""
SELECT msg_id, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
  SELECT msg_id, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM (
    SELECT DISTINCT msg_id, {duckdb_tokens("text")} AS toks FROM inbound_sms))
"""
EMBED_MESSAGES_DUCKDB = f"SELECT msg_id, n_tokens, n_known, features FROM ({DUCKDB_EMBEDDED})"
SCORE_MESSAGES_DUCKDB = f"""
SELECT msg_id, [-margin, margin] AS raw_prediction, [1.0 - probability, probability] AS probability, prediction
FROM ({DUCKDB_SCORED})
"""
EXPLAIN_FLAGGED_MESSAGES_DUCKDB = f"""
WITH flagged AS (SELECT msg_id, n_tokens FROM ({DUCKDB_SCORED}) WHERE margin > 0),
t AS (SELECT msg_id, unnest(toks) AS token FROM (SELECT DISTINCT msg_id, {duckdb_tokens("text")} AS toks FROM inbound_sms)),
c AS (SELECT msg_id, token, count(*) AS n_occurrences FROM t GROUP BY ALL)
SELECT msg_id, token, n_occurrences, n_occurrences * list_dot_product(coefficients, CAST(vector AS DOUBLE[])) / n_tokens AS contribution
FROM c JOIN flagged USING (msg_id) JOIN word_vectors ON token = word,
     (SELECT coefficients FROM classifier_models WHERE model_id = '{DEFAULT_MODEL_ID}')
"""
BATCH_SCORE_INBOUND_DUCKDB = f"""
SELECT msg_id, '{DEFAULT_MODEL_ID}' AS model_id, sender, sent_at, received_at, probability, prediction
FROM ({DUCKDB_SCORED})
"""
CAMPAIGN_TEXT_CLUSTERS_DUCKDB = f"""
WITH m AS (SELECT DISTINCT msg_id, sender, label, {DUCKDB_LOWER.format(t="text")} AS t FROM reviewed_sms),
c AS (SELECT sender, label, trim(regexp_replace(regexp_replace(t, '[0-9]+', '0', 'g'), '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ') AS campaign_text FROM m)
SELECT campaign_text, count(*) AS n_messages, count(DISTINCT sender) AS n_senders,
       count(*) FILTER (WHERE label = 1.0) / nullif(count(label), 0) AS spam_share
FROM c WHERE campaign_text <> '' GROUP BY campaign_text HAVING count(DISTINCT sender) >= 5
"""
SENDER_SPAM_SHARE_DUCKDB = f"""
SELECT sender, CAST(count(*) AS BIGINT) AS n_messages, CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS n_spam,
       count(*) FILTER (WHERE prediction = 1.0) / count(*) AS spam_share
FROM ({DUCKDB_SCORED}) GROUP BY sender
"""
TOP_SPAM_SENDERS_DUCKDB = f"""
SELECT CAST(row_number() OVER (ORDER BY n_spam DESC, sender) AS INTEGER) AS rank, sender, n_spam, n_messages FROM (
  SELECT sender, CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS n_spam, CAST(count(*) AS BIGINT) AS n_messages
  FROM ({DUCKDB_SCORED}) WHERE sender IS NOT NULL GROUP BY sender)
QUALIFY rank <= 10
"""
HOURLY_SPAM_VOLUME_DUCKDB = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, CAST(count(*) AS BIGINT) AS n_messages,
       CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS n_spam
FROM ({DUCKDB_SCORED}) WHERE sent_at IS NOT NULL GROUP BY 1
"""
