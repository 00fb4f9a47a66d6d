"""Document embeddings as the mean of supplied word vectors.

The words and their vectors go to every task, which sums those of each
document on the spot: nothing is shuffled, and a task's memory doesn't grow
with its documents. Of a table too large for that only the words that the
documents hold are sent. If even these are too many, tokens are matched to the
table by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from textsift.functions.text import tokens
from textsift.session import BROADCAST_LIMIT_BYTES, maybe_broadcast

TOKENS_AT_ONCE = 1 << 16  # whose vectors a task holds side by side


@dataclass(frozen=True)
class VectorTable:
    """A word-vector table with its measured size."""

    df: DataFrame
    rows: int
    width: int
    est_bytes: int

    @classmethod
    def measure(cls, vectors: DataFrame) -> VectorTable:
        """Measure row count, width and bytes in one small aggregate."""
        stats = vectors.agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(F.size("vector")).alias("width"),
            F.min(F.size("vector")).alias("min_width"),
            F.coalesce(F.sum(F.octet_length("word")), F.lit(0)).alias("word_bytes"),
        ).first()
        width = int(stats["width"] or 0)
        if stats["rows"] and stats["min_width"] != width:
            raise ValueError("word vectors differ in width")
        est = int(stats["rows"]) * (width * 8 + 32) + int(stats["word_bytes"])
        return cls(vectors.select("word", "vector"), int(stats["rows"]), width, est)

    def for_tasks(self, docs: DataFrame, text_col: str = "text", limit: int = BROADCAST_LIMIT_BYTES) -> tuple[pd.Index, np.ndarray] | None:
        """The words and a matrix of their vectors, of a table above ``limit`` only those that ``docs`` hold; None if too large."""
        if self.est_bytes <= limit:
            found = self.df.toArrow()
        else:
            used = docs.select(F.explode(tokens(text_col)).alias("word")).distinct()
            held = self.df.join(used, "word", "left_semi").persist()
            try:
                if VectorTable.measure(held).est_bytes > limit:
                    return None
                found = held.toArrow()
            finally:
                held.unpersist()
        vectors = found["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pd.Index(found["word"].to_pylist(), dtype=object), vectors.reshape(len(found), -1 if len(found) else self.width)


def known_tokens(words: pd.Index, token_lists: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of tokens of each list; for every token among ``words`` its list's place, ascending, and its word's."""
    sizes = np.array([len(t) for t in token_lists], np.int64)
    ids = words.get_indexer(np.concatenate([*token_lists, np.array([], object)]))
    known = ids >= 0
    return sizes, np.repeat(np.arange(len(sizes)), sizes)[known], ids[known]


def mean_vectors(words: pd.Index, vectors: np.ndarray, token_lists: pd.Series) -> pd.DataFrame:
    """For each list of tokens ``n_known`` and ``features``, the known tokens' vectors summed and divided by all tokens."""
    sizes, rows, ids = known_tokens(words, token_lists)
    sums = np.zeros((len(sizes), vectors.shape[1]))
    for at in range(0, len(ids), TOKENS_AT_ONCE):
        own = rows[at : at + TOKENS_AT_ONCE]
        heads = np.flatnonzero(np.diff(own, prepend=-1))
        sums[own[heads]] += np.add.reduceat(vectors[ids[at : at + TOKENS_AT_ONCE]].astype(float), heads)
    means = sums / np.maximum(sizes, 1)[:, None]
    return pd.DataFrame({"n_known": np.bincount(rows, minlength=len(sizes)).astype(np.int32), "features": list(means)})


def embed(
    docs: DataFrame,
    key: list[str],
    vectors: VectorTable,
    text_col: str = "text",
    keep: list[str] | None = None,
    prepartition: bool = True,
) -> DataFrame:
    """Mean supplied vector over all tokens of each document.

    Returns ``key + keep + [n_tokens, n_known, features]``. ``features`` sums
    the vectors of tokens equal to a word (case-sensitive, every occurrence)
    divided by the number of all tokens, unknown and empty ones included, and
    is all zeros when no token is known. ``key`` must identify a document.

    Where vectors have to be joined, the documents are hash-partitioned by
    ``key`` first; pass ``prepartition=False`` when they already are, e.g.
    straight after de-duplicating by key.
    """
    keep = keep or []
    known = vectors.for_tasks(docs, text_col)
    if known:
        shared = docs.sparkSession.sparkContext.broadcast(known)

        @pandas_udf("n_known int, features array<double>")
        def mean(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield mean_vectors(*shared.value, batch)

        found = docs.select(*key, *keep, tokens(text_col).alias("_tokens")).withColumn("_mean", mean("_tokens"))
        return found.select(*key, *keep, F.size("_tokens").alias("n_tokens"), "_mean.n_known", "_mean.features")
    return _embed_by_join(docs, key, vectors, text_col, keep, prepartition)


def _embed_by_join(docs: DataFrame, key: list[str], vectors: VectorTable, text_col: str, keep: list[str], prepartition: bool) -> DataFrame:
    """``embed`` with vectors that are too large to send to every task."""
    if prepartition:
        docs = docs.repartition(*key)
    toks = docs.select(*key, *keep, tokens(text_col).alias("_tokens"))
    exploded = toks.select(
        *key, *keep, F.size("_tokens").alias("n_tokens"), F.explode_outer("_tokens").alias("_token")
    )
    vec = maybe_broadcast(vectors.df, vectors.est_bytes)
    joined = exploded.join(vec, exploded["_token"] == vec["word"], "left")
    agg = joined.groupBy(*key, *keep, "n_tokens").agg(
        F.count("word").cast("int").alias("n_known"), F.collect_list("vector").alias("_vectors")
    )
    zeros = F.array_repeat(F.lit(0.0), vectors.width)
    total = F.aggregate(
        "_vectors", zeros, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b.cast("double"))
    )
    features = F.when(
        F.col("n_known") > 0, F.transform(total, lambda x: x / F.col("n_tokens"))
    ).otherwise(zeros)
    return agg.select(
        *key, *keep, F.col("n_tokens").cast("int").alias("n_tokens"), "n_known", features.alias("features")
    )


def token_coverage(docs: DataFrame, vectors: VectorTable, by: list[str], text_col: str = "text") -> DataFrame:
    """Token occurrences and those known to the vector table, per ``by`` group; a group without tokens has 0 of them."""
    exploded = docs.select(*by, F.explode_outer(tokens(text_col)).alias("_token"))
    words = maybe_broadcast(vectors.df.select("word"), vectors.est_bytes)
    joined = exploded.join(words, exploded["_token"] == words["word"], "left")
    agg = joined.groupBy(*by).agg(
        F.count("_token").alias("n_tokens"), F.count("word").alias("n_known")
    )
    return agg.select(
        *by,
        "n_tokens",
        "n_known",
        F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens")).alias("known_share"),
    )
