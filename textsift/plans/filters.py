"""Filter evaluation jobs: how well each filter version's scores match reviewer labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators import metrics
from textsift.operators.consensus import consensus
from textsift.session import broadcast_if_few, output_path
from textsift.sources.tables import read_table

DEFAULT_FILTER_VERSION = "nb-2026.2"


def filter_scores(spark: SparkSession, root: str) -> DataFrame:
    """The filter-score table under its declared schema."""
    return read_table(spark, root, "filter_scores")


def one_version(spark: SparkSession, root: str, filter_version: str) -> DataFrame:
    """The scores of one filter version."""
    return filter_scores(spark, root).where(F.col("filter_version") == filter_version)


def roc_auc(spark: SparkSession, root: str, filter_version: str = DEFAULT_FILTER_VERSION) -> DataFrame:
    """Exact ROC AUC of one version's scores against reviewer labels."""
    return metrics.exact_auc(one_version(spark, root, filter_version), "score", "label")


def class_recall(spark: SparkSession, root: str, filter_version: str = DEFAULT_FILTER_VERSION) -> DataFrame:
    """Per true class, the share of one version's reviewed rows classified correctly."""
    return metrics.class_recall(one_version(spark, root, filter_version))


def correct_prediction_filter(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose prediction equals the reviewer label (the SQL-string filter)."""
    return filter_scores(spark, root).filter("prediction = label")


def roc_auc_by_filter_version(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of each filter version against reviewer labels."""
    return metrics.exact_auc(filter_scores(spark, root), "score", "label", ["filter_version"])


def class_recall_by_filter_version(spark: SparkSession, root: str) -> DataFrame:
    """Per version and true class, the share of reviewed rows classified correctly."""
    return metrics.class_recall(filter_scores(spark, root), group_cols=["filter_version"])


def roc_auc_binned(spark: SparkSession, root: str, points: int = 1000) -> DataFrame:
    """AUC per version from a curve of at most ``points`` scores."""
    return metrics.binned_auc(filter_scores(spark, root), "score", "label", ["filter_version"], points)


def precision_at_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 of each version when it flags reviewed rows scored above each of its scores."""
    score = F.when(~F.isnan("score"), F.col("score")).alias("threshold")
    reviewed = filter_scores(spark, root).where(F.col("label").isNotNull())
    counts = reviewed.groupBy("filter_version", score).agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1.0).alias("hits"))
    falling = F.col("threshold").desc_nulls_last()
    ranges = counts.repartitionByRange("filter_version", falling).withColumn("_range", F.spark_partition_id()).checkpoint()
    rows = metrics.sums_before(ranges, ["filter_version"], falling, ["n", "hits"])
    rows = rows.withColumnsRenamed({"n_before": "n_flagged", "hits_before": "n_hits"})
    spam = broadcast_if_few(ranges.groupBy(F.col("filter_version").alias("version")).agg(F.sum("hits").alias("n_spam")))
    rows = rows.where(F.col("threshold").isNotNull()).join(spam, F.col("filter_version").eqNullSafe(F.col("version")))
    return rows.select(
        "filter_version",
        "threshold",
        "n_flagged",
        "n_hits",
        F.try_divide("n_hits", "n_flagged").alias("precision"),
        F.try_divide("n_hits", "n_spam").alias("recall"),
        F.try_divide(2 * F.col("n_hits"), F.col("n_flagged") + F.col("n_spam")).alias("f1"),
    )


def filter_version_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """For each two versions, the messages that both judged, by their verdicts and what reviewers found."""
    scores = filter_scores(spark, root)
    judged = scores.where(F.col("prediction").isNotNull()).groupBy("msg_id", "filter_version")
    verdicts = judged.agg(F.max((F.col("prediction") == 1.0).cast("double")).alias("verdict"))
    a = verdicts.select("msg_id", F.col("filter_version").alias("version_a"), F.col("verdict").alias("verdict_a"))
    b = verdicts.select("msg_id", F.col("filter_version").alias("version_b"), F.col("verdict").alias("verdict_b"))
    reviews = scores.groupBy("msg_id").agg(
        F.max(F.col("label") == 1.0).alias("spam"), F.max(F.col("label") == 0.0).alias("ham")
    )
    both = a.join(b, "msg_id").where("version_a < version_b").join(reviews, "msg_id")
    return both.groupBy("version_a", "version_b", "verdict_a", "verdict_b").agg(
        F.count("*").alias("n_messages"), F.count_if("spam").alias("n_spam"), F.count_if("ham").alias("n_ham")
    )


def consensus_spam_labels(spark: SparkSession, root: str, rounds: int = 50, rates_out: str | None = None) -> DataFrame:
    """Each judged message's spam probability from all filters' and reviewers' verdicts, weighed by their reliability.

    The hit and false-alarm rate of every source is written to ``rates_out``. Repeated rows count once.
    """
    rows = filter_scores(spark, root).distinct()
    filters = F.struct(F.concat(F.lit("filter "), "filter_version").alias("source"), F.col("prediction").alias("verdict"))
    reviewers = F.struct(F.lit("reviewers").alias("source"), F.col("label").alias("verdict"))
    votes = rows.select("msg_id", F.explode(F.array(filters, reviewers)).alias("vote")).where("vote.verdict IN (0.0, 1.0)")
    found, rates = consensus(votes.select("msg_id", "vote.source", (F.col("vote.verdict") == 1.0).alias("spam")), rounds)
    table = spark.createDataFrame([(source, *rate) for source, rate in rates.items()], "source string, hit double, false_alarm double")
    table.write.mode("overwrite").parquet(rates_out or output_path(spark, "source_reliability", root))
    return found


def _auc_duckdb(where: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    grp = f"GROUP BY {group}" if group else ""
    return f"""
WITH s AS (SELECT {g}score, label FROM filter_scores
           WHERE {where} score IS NOT NULL AND label IN (0.0, 1.0)),
d AS (SELECT {g}score, count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label = 0.0) AS n
      FROM s GROUP BY {g}score),
c AS (SELECT {g}p, n, sum(n) OVER ({part}ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn
      FROM d)
SELECT {g}CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (cn - n / 2.0)) / (sum(p) * sum(n)) END AS auc,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_neg
FROM c {grp}"""


# DuckDB statements of the same results, over a view named filter_scores.
ROC_AUC_DUCKDB = _auc_duckdb(f"filter_version = '{DEFAULT_FILTER_VERSION}' AND", None)
ROC_AUC_BY_FILTER_VERSION_DUCKDB = (
    "SELECT v.filter_version, a.auc, coalesce(a.n_pos, 0) AS n_pos, coalesce(a.n_neg, 0) AS n_neg "
    "FROM (SELECT DISTINCT filter_version FROM filter_scores) v LEFT JOIN ("
    + _auc_duckdb("", "filter_version")
    + ") a USING (filter_version)"
)
CLASS_RECALL_DUCKDB = f"""
SELECT label, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS recall
FROM filter_scores WHERE filter_version = '{DEFAULT_FILTER_VERSION}' AND label IS NOT NULL GROUP BY label"""
CLASS_RECALL_BY_FILTER_VERSION_DUCKDB = """
SELECT filter_version, label, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS recall
FROM filter_scores WHERE label IS NOT NULL GROUP BY filter_version, label"""
CORRECT_PREDICTION_FILTER_DUCKDB = (
    "SELECT msg_id, filter_version, scored_at, score, prediction, label FROM filter_scores "
    "WHERE prediction = label"
)
