"""Corpus feature jobs: vocabularies, supplied-vector features, folds and logistic fits.

Corpus records are unique by ``(file_name, line_no)`` and are embedded by the
tasks that read them, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators import folds, logistic, metrics, tokens
from textsift.operators.corpus import KEY
from textsift.operators.embed import VectorTable, embed, token_coverage
from textsift.operators.scoring import load_model, load_models, score_documents
from textsift.operators.word_counts import score_word_counts, token_log_odds
from textsift.plans.corpus import labelled
from textsift.session import output_path, sized_for_training
from textsift.sources.tables import read_table

DEFAULT_MODEL_ID = "sms-lr-2026-06"
# Regularisation strengths of the tuning grid.
REG_PARAMS = (0.00001, 0.001, 0.1)


def training_records(spark: SparkSession, root: str) -> DataFrame:
    """Labelled corpus records of the training split."""
    return labelled(spark, root).where(F.col("split") == "train")


def corpus_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """``file_name, line_no, split, label, features`` from the supplied word vectors."""
    vectors = VectorTable.measure(read_table(spark, root, "word_vectors"))
    emb = embed(labelled(spark, root), KEY, vectors, keep=["split", "label"])
    return emb.select(*KEY, "split", "label", "features")


def training_vocabulary(spark: SparkSession, root: str, min_count: int = tokens.MIN_COUNT) -> DataFrame:
    """Tokens seen at least ``min_count`` times in the training records, with counts."""
    return tokens.vocabulary(training_records(spark, root), min_count=min_count)


def corpus_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feature table of all labelled records, for repeated classifier fits."""
    out = out or output_path(spark, "corpus_features", root)
    corpus_feature_table(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def vector_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per split, token occurrences and how many the supplied word vectors know."""
    vectors = VectorTable.measure(read_table(spark, root, "word_vectors"))
    return token_coverage(labelled(spark, root), vectors, by=["split"])


def fold_assign(spark: SparkSession, root: str, k: int = folds.NUM_FOLDS, seed: int = 42) -> DataFrame:
    """Each training record's cross-validation fold: seeded, random, sizes within one."""
    train = training_records(spark, root).select(*KEY)
    return folds.assign_folds(train, KEY, k=k, seed=seed).select(*KEY, "fold")


def stratified_fold_assign(spark: SparkSession, root: str, k: int = folds.NUM_FOLDS, seed: int = 42) -> DataFrame:
    """Folds balanced within each class, so every fold holds both classes when it can."""
    train = training_records(spark, root).select(*KEY, "label")
    return folds.assign_folds(train, KEY, k=k, seed=seed, strata=["label"]).select(*KEY, "label", "fold")


def class_token_ranking(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of spam and of ham training records."""
    return tokens.top_tokens_per_class(training_records(spark, root), k=k)


def _training_features(spark: SparkSession, root: str) -> DataFrame:
    """Training features, sized for iterative fitting and kept in memory (or disk)."""
    train = corpus_feature_table(spark, root).where(F.col("split") == "train")
    return sized_for_training(train, training_records(spark, root).count()).persist()


def fit_logistic_features(spark: SparkSession, root: str, reg_param: float = 0.1) -> DataFrame:
    """One logistic fit on the training features: weights and objective."""
    return regularization_path(spark, root, (reg_param,)).drop("reg_param")


def regularization_path(spark: SparkSession, root: str, reg_params=REG_PARAMS) -> DataFrame:
    """One fit per regularisation strength over features computed once and kept."""
    train = _training_features(spark, root)
    try:
        width = train.select(F.max(F.size("features"))).first()[0] or 0
        sd = logistic.feature_sd(train, width)
        rows, schema = [], None
        for r in reg_params:
            row = logistic.fit_row(train, logistic.fit_logistic(train, r), sd)
            schema = row.schema
            rows.extend(row.collect())
        return spark.createDataFrame(rows, schema)
    finally:
        train.unpersist()


def score_test_split(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Every test record scored by a supplied model, with its true label."""
    vectors = VectorTable.measure(read_table(spark, root, "word_vectors"))
    model = load_model(read_table(spark, root, "classifier_models"), model_id)
    test = labelled(spark, root).where(F.col("split") == "test")
    scored = score_documents(test, KEY, vectors, [model], keep=["label"])
    return scored.select(*KEY, "label", "margin", "probability", "prediction")


def supplied_model_holdout_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact holdout AUC and per-class recall of every supplied model on the test split."""
    models = load_models(read_table(spark, root, "classifier_models"))
    vectors = VectorTable.measure(read_table(spark, root, "word_vectors"))
    test = labelled(spark, root).where(F.col("split") == "test")
    scored = score_documents(test, KEY, vectors, models, keep=["label"])
    scored = scored.withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))
    auc = metrics.exact_auc(scored, "margin", "label", ["model_id"])
    rec = metrics.recall_pivot(metrics.class_recall(scored, group_cols=["model_id"]), ["model_id"])
    n = scored.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_test"))
    ids = spark.createDataFrame([(m.model_id,) for m in models], "model_id string")
    out = ids.join(n, "model_id", "left").join(auc, "model_id", "left").join(rec, "model_id", "left")
    return out.select(
        "model_id", F.coalesce("n_test", F.lit(0)).alias("n_test"), "auc", "spam_recall", "ham_recall"
    )


# DuckDB statements of the same results, over views named after the tables.
def word_count_baseline(spark: SparkSession, root: str, report_out: str | None = None) -> DataFrame:
    """Every test record scored by naive Bayes on word counts, which any better classifier has to beat.

    The AUC and per-class recall on the test records are written to ``report_out``.
    """
    records = labelled(spark, root)
    weights, prior = token_log_odds(records.where("split = 'train'"))
    scored = score_word_counts(records.where("split = 'test'"), KEY, weights, prior)
    auc = metrics.exact_auc(scored, "log_odds", "label")
    report = auc.join(metrics.recall_pivot(metrics.class_recall(scored), []))
    report.write.mode("overwrite").parquet(report_out or output_path(spark, "word_count_report", root))
    return scored


def _duckdb_features(records_sql: str) -> str:
    from textsift.plans.inbound import duckdb_tokens

    return f"""
WITH r AS (SELECT file_name, line_no, split, label, {duckdb_tokens("text")} AS toks FROM ({records_sql})),
e AS (SELECT file_name, line_no, unnest(toks) AS tok FROM r),
k AS (SELECT e.file_name, e.line_no, w.vector FROM e JOIN word_vectors w ON e.tok = w.word),
s AS (SELECT file_name, line_no, j, sum(v) AS s FROM (
        SELECT file_name, line_no, generate_subscripts(vector, 1) AS j, unnest(vector) AS v FROM k)
      GROUP BY file_name, line_no, j),
f AS (SELECT file_name, line_no, list(s ORDER BY j) AS sums FROM s GROUP BY file_name, line_no)
SELECT r.file_name, r.line_no, r.split, r.label,
       CASE WHEN f.sums IS NOT NULL THEN list_transform(f.sums, lambda x: x / len(r.toks))
            ELSE list_resize(CAST([] AS DOUBLE[]), 50, 0.0) END AS features
FROM r LEFT JOIN f USING (file_name, line_no)
"""


def _records_sql() -> str:
    from textsift.plans.corpus import CORPUS_RECORDS_DUCKDB

    return CORPUS_RECORDS_DUCKDB


def _token_list_sql() -> str:
    from textsift.plans.inbound import duckdb_tokens

    return duckdb_tokens("text")


def _tokens_sql() -> str:
    return f"SELECT split, label, unnest({_token_list_sql()}) AS token FROM ({_records_sql()})"


CORPUS_FEATURES_DUCKDB = _duckdb_features(_records_sql())
TRAINING_VOCABULARY_DUCKDB = (
    f"SELECT token, CAST(count(*) AS BIGINT) AS n FROM ({_tokens_sql()}) WHERE split = 'train' "
    "GROUP BY token HAVING count(*) >= 5"
)
VECTOR_COVERAGE_DUCKDB = f"""
SELECT split, CAST(count(*) AS BIGINT) AS n_tokens, CAST(count(w.word) AS BIGINT) AS n_known,
       count(w.word) / count(*) AS known_share
FROM ({_tokens_sql()}) t LEFT JOIN word_vectors w ON t.token = w.word GROUP BY split
"""
CLASS_TOKEN_RANKING_DUCKDB = f"""
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM (SELECT label, token, CAST(count(*) AS BIGINT) AS n FROM ({_tokens_sql()}) WHERE split = 'train'
      GROUP BY label, token)
QUALIFY rank <= 20
"""
WORD_COUNT_BASELINE_DUCKDB = f"""
WITH r AS (SELECT file_name, line_no, split, label, {_token_list_sql()} AS toks FROM ({_records_sql()})),
t AS (SELECT label, unnest(toks) AS token FROM r WHERE split = 'train'),
c AS (SELECT token, count(*) FILTER (WHERE label = 1.0) AS s, count(*) FILTER (WHERE label = 0.0) AS h FROM t GROUP BY token),
w AS (SELECT token, ln((1 + s) / (count(*) OVER () + sum(s) OVER ())) - ln((1 + h) / (count(*) OVER () + sum(h) OVER ())) AS weight FROM c),
p AS (SELECT ln((1 + count(*) FILTER (WHERE label = 1.0)) / (1 + count(*) FILTER (WHERE label = 0.0))) AS prior FROM r WHERE split = 'train'),
o AS (SELECT file_name, line_no, sum(weight) AS odds
      FROM (SELECT file_name, line_no, unnest(toks) AS token FROM r WHERE split = 'test') JOIN w USING (token) GROUP BY ALL)
SELECT file_name, line_no, label, prior + coalesce(odds, 0) AS log_odds, CASE WHEN prior + coalesce(odds, 0) > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT * FROM r WHERE split = 'test') LEFT JOIN o USING (file_name, line_no), p
"""
SCORE_TEST_SPLIT_DUCKDB = f"""
WITH f AS ({_duckdb_features(_records_sql())}),
m AS (SELECT file_name, line_no, label, intercept + list_dot_product(coefficients, features) AS margin
      FROM f, (SELECT * FROM classifier_models WHERE model_id = '{DEFAULT_MODEL_ID}') WHERE split = 'test')
SELECT file_name, line_no, label, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
       CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM m
"""
SUPPLIED_MODEL_HOLDOUT_REPORT_DUCKDB = f"""
WITH f AS ({_duckdb_features(_records_sql())}),
s AS (SELECT model_id, label, intercept + list_dot_product(coefficients, features) AS margin
      FROM f, classifier_models WHERE split = 'test'),
d AS (SELECT model_id, margin, count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label = 0.0) AS n
      FROM s GROUP BY model_id, margin),
c AS (SELECT model_id, p, n, sum(n) OVER (PARTITION BY model_id ORDER BY margin
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn FROM d),
a AS (SELECT model_id, CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (cn - n / 2.0)) / (sum(p) * sum(n)) END AS auc
      FROM c GROUP BY model_id),
r AS (SELECT model_id, CAST(count(*) AS BIGINT) AS n_test,
             avg(CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE label = 1.0) AS spam_recall,
             avg(CASE WHEN margin > 0 THEN 0.0 ELSE 1.0 END) FILTER (WHERE label = 0.0) AS ham_recall
      FROM s GROUP BY model_id)
SELECT model_id, n_test, auc, spam_recall, ham_recall FROM r JOIN a USING (model_id)
"""
