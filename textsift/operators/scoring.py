"""Scoring with supplied logistic-regression weights."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textsift.functions.text import tokens
from textsift.functions.vectors import dot_literal, sigmoid
from textsift.operators.embed import known_tokens
from textsift.session import maybe_broadcast

# Largest number of supplied models scored side by side in one pass.
MAX_MODELS = 1000


@dataclass(frozen=True)
class LinearModel:
    model_id: str
    intercept: float
    coefficients: tuple[float, ...]

    def margin(self, features: str = "features") -> Column:
        """``intercept + coefficients . features``, unrolled into one expression."""
        return F.lit(self.intercept) + dot_literal(features, self.coefficients)


def load_model(models: DataFrame, model_id: str) -> LinearModel:
    """Fetch one model's weights (a single bounded row) to build its margin expression."""
    rows = models.where(F.col("model_id") == model_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one classifier_models row for {model_id!r}, found {len(rows)}")
    r = rows[0]
    return LinearModel(r["model_id"], float(r["intercept"]), tuple(float(c) for c in r["coefficients"]))


def load_models(models: DataFrame) -> list[LinearModel]:
    """All supplied models, refusing a table too large to unroll."""
    rows = models.limit(MAX_MODELS + 1).collect()
    if len(rows) > MAX_MODELS:
        raise ValueError(f"more than {MAX_MODELS} models; score them in separate passes")
    return [
        LinearModel(r["model_id"], float(r["intercept"]), tuple(float(c) for c in r["coefficients"]))
        for r in sorted(rows, key=lambda r: r["model_id"])
    ]


def check_width(model: LinearModel, width: int) -> None:
    """Fail when a model's weights do not match the feature width."""
    if len(model.coefficients) != width:
        raise ValueError(
            f"model {model.model_id} has {len(model.coefficients)} coefficients, features have {width}"
        )


def score(df: DataFrame, model: LinearModel, features: str = "features") -> DataFrame:
    """Append ``margin``, ``probability`` (p) and ``prediction`` (1.0 when p > 0.5)."""
    m = model.margin(features)
    out = df.withColumn("margin", m).withColumn("probability", sigmoid(F.col("margin")))
    return out.withColumn(
        "prediction", F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def word_weights(vectors, models: list[LinearModel]) -> DataFrame:
    """One row per word: ``word`` and ``_w{i} = coefficients_i . vector`` per model.

    Because a document's features are the mean of its known word vectors over
    all its tokens, its margin under model ``i`` is ``intercept_i + sum of
    _w{i} over its known tokens / n_tokens``: scoring needs one scalar per word
    and model instead of a vector.
    """
    for m in models:
        check_width(m, vectors.width)
    return vectors.df.select(
        "word", *[dot_literal("vector", m.coefficients).alias(f"_w{i}") for i, m in enumerate(models)]
    )


def flagged_tokens(words: pd.Index, weights: np.ndarray, intercept: float, token_lists: pd.Series) -> tuple[np.ndarray, ...]:
    """For the lists with a margin above 0: each distinct known token's list, word, count and contribution, as four arrays."""
    sizes, rows, ids = known_tokens(words, token_lists)
    pairs, n = np.unique(rows * len(words) + ids, return_counts=True)
    rows, ids = np.divmod(pairs, max(1, len(words)))
    added = n * weights[ids] / sizes[rows]
    flagged = (intercept + np.bincount(rows, added, len(sizes)) > 0)[rows]
    return rows[flagged], ids[flagged], n[flagged], added[flagged]


def token_contributions(docs: DataFrame, key: str, vectors, model: LinearModel) -> DataFrame:
    """What each known token adds to the margin of the documents that ``model`` flags, those with a margin above 0.

    Returns ``key, token, n_occurrences, contribution``. The intercept and a document's
    contributions add up to its margin. Tasks go through their documents in batches, so their
    memory doesn't grow with them. Only where the words are too many to send to every task
    are they joined; ``docs`` should be hash-partitioned by ``key`` then.
    """
    check_width(model, vectors.width)
    known = vectors.for_tasks(docs)
    if not known:
        return _contributions_by_join(docs, key, vectors, model)
    words, matrix = known
    shared = docs.sparkSession.sparkContext.broadcast((words, matrix.astype(float) @ np.array(model.coefficients)))
    intercept = model.intercept

    def explained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, weights = shared.value
        for batch in batches:
            rows, ids, n, added = flagged_tokens(words, weights, intercept, batch["tokens"])
            yield pd.DataFrame({key: batch[key].to_numpy()[rows], "token": words.to_numpy()[ids], "n_occurrences": n, "contribution": added})

    kinds = StructType([docs.schema[key]]).add("token", "string").add("n_occurrences", "long").add("contribution", "double")
    return docs.select(key, tokens("text").alias("tokens")).mapInPandas(explained, kinds)


def _contributions_by_join(docs: DataFrame, key: str, vectors, model: LinearModel) -> DataFrame:
    """``token_contributions`` with words that are too many to send to every task."""
    weights = maybe_broadcast(word_weights(vectors, [model]), vectors.est_bytes)
    found = docs.select(key, tokens("text").alias("_tokens")).select(key, F.size("_tokens").alias("_n"), F.explode("_tokens").alias("token"))
    counts = found.join(weights, F.col("token") == F.col("word")).groupBy(key, "_n", "token", "_w0").agg(F.count("*").alias("n_occurrences"))
    added = counts.withColumn("contribution", F.col("n_occurrences") * F.col("_w0") / F.col("_n"))
    margin = F.lit(model.intercept) + F.sum("contribution").over(Window.partitionBy(key))
    return added.withColumn("_margin", margin).where("_margin > 0").select(key, "token", "n_occurrences", "contribution")


def score_documents(
    docs: DataFrame,
    key: list[str],
    vectors,
    models: list[LinearModel],
    text_col: str = "text",
    keep: list[str] | None = None,
    prepartition: bool = True,
) -> DataFrame:
    """Score documents under supplied models without materialising feature vectors.

    Returns ``key + keep + [model_id, margin, probability, prediction]``, one
    row per document and model. Tokens are exploded, matched to the per-word
    weights (broadcast when their measured size allows), and summed per
    document by plain ``sum`` aggregates. Documents are hash-partitioned by
    ``key`` first unless ``prepartition=False`` says they already are.
    """
    keep = keep or []
    if prepartition:
        docs = docs.repartition(*key)
    weights = word_weights(vectors, models)
    est = vectors.rows * (8 * len(models) + 32) + vectors.est_bytes // max(1, vectors.width)
    weights = maybe_broadcast(weights, est)
    toks = docs.select(*key, *keep, tokens(text_col).alias("_tokens"))
    exploded = toks.select(*key, *keep, F.size("_tokens").alias("_n"), F.explode_outer("_tokens").alias("_token"))
    joined = exploded.join(weights, exploded["_token"] == weights["word"], "left")
    agg = joined.groupBy(*key, *keep, "_n").agg(*[F.sum(f"_w{i}").alias(f"_s{i}") for i in range(len(models))])

    def margin(i: int, m: LinearModel):
        mean = F.when(F.col("_n") > 0, F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) / F.col("_n")).otherwise(0.0)
        return F.lit(m.intercept) + mean

    stacked = F.explode(
        F.array(*[F.struct(F.lit(m.model_id).alias("model_id"), margin(i, m).alias("margin")) for i, m in enumerate(models)])
    ).alias("_m")
    out = agg.select(*key, *keep, stacked).select(*key, *keep, "_m.model_id", "_m.margin")
    out = out.withColumn("probability", sigmoid(F.col("margin")))
    return out.withColumn("prediction", F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))
