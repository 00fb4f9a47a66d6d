"""Token-level queries: positions, counts, vocabularies and per-class rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsift.functions.text import tokens

# Word-vector vocabulary threshold: tokens seen at least this often.
MIN_COUNT = 5


def with_tokens(df: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """``df`` plus its token list column."""
    return df.withColumn(out, tokens(text_col))


def token_positions(df: DataFrame, key: list[str], text_col: str = "text") -> DataFrame:
    """One row per (document, token position); ``pos`` counts from 0."""
    return df.select(*key, F.posexplode(tokens(text_col)).alias("pos", "token"))


def token_counts(df: DataFrame, text_col: str = "text", by: list[str] | None = None) -> DataFrame:
    """Occurrences per token (and per ``by`` columns); combined map-side before the shuffle."""
    by = by or []
    exploded = df.select(*by, F.explode(tokens(text_col)).alias("token"))
    return exploded.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(df: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """Tokens occurring at least ``min_count`` times, the empty token included."""
    return token_counts(df, text_col).where(F.col("n") >= min_count).select("token", "n")


def approx_distinct_tokens(df: DataFrame, text_col: str = "text", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (one sketch per task)."""
    exploded = df.select(F.explode(tokens(text_col)).alias("token"))
    return exploded.agg(F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens"))


def top_tokens_per_class(df: DataFrame, k: int = 20, text_col: str = "text", shards: int = 64) -> DataFrame:
    """The ``k`` most frequent tokens of each label, ties by token in code-point order.

    Exact two-stage top-k in one pass over the token counts: tokens of each
    label are spread over ``shards`` hash shards, each shard keeps its own
    top ``k`` (a window limited per shard, so no task holds all distinct
    tokens of a label), and the at most ``shards * k`` survivors per label are
    ranked. The global top ``k`` is always among the shard winners.
    """
    counts = token_counts(df, text_col, by=["label"])
    order = [F.col("n").desc(), F.col("token")]
    sharded = counts.withColumn("_shard", F.pmod(F.xxhash64("token"), F.lit(shards)))
    local = sharded.withColumn("_r", F.row_number().over(Window.partitionBy("label", "_shard").orderBy(*order)))
    local = local.where(F.col("_r") <= k).drop("_r", "_shard")
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("label", "rank", "token", "n")
