"""Naive Bayes on word counts: how strongly each token speaks for spam, and documents scored by it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.functions.text import tokens
from textsift.session import broadcast_if_few


def token_log_odds(train: DataFrame) -> tuple[DataFrame, float]:
    """``token, weight`` of every token in ``train`` (``text``, ``label``), and the prior log odds of spam.

    A weight is the log of how much more frequent the token is in spam than in ham,
    with one occurrence added to each. Only class totals reach the driver.
    """
    spam, ham = F.col("label") == 1.0, F.col("label") == 0.0
    records = train.agg(F.count_if(spam).alias("spam"), F.count_if(ham).alias("ham")).first()
    counts = train.select("label", F.explode(tokens("text")).alias("token")).groupBy("token")
    counts = counts.agg(F.count_if(spam).alias("spam"), F.count_if(ham).alias("ham"))
    total = counts.agg(F.count("*").alias("tokens"), F.sum("spam").alias("spam"), F.sum("ham").alias("ham")).first()
    share = [(1 + F.col(name)) / F.lit(total["tokens"] + (total[name] or 0)) for name in ("spam", "ham")]
    prior = math.log((1 + records["spam"]) / (1 + records["ham"]))
    return counts.select("token", (F.log(share[0]) - F.log(share[1])).alias("weight")), prior


def score_word_counts(docs: DataFrame, key: list[str], weights: DataFrame, prior: float) -> DataFrame:
    """``docs`` (``key``, ``text``, ``label``) with ``log_odds`` of spam and ``prediction``; unknown tokens add nothing.

    Occurrences are counted per document before they meet their weights, so a frequent token
    costs one row per document.
    """
    found = docs.select(*key, "label", F.explode_outer(tokens("text")).alias("token")).groupBy(*key, "label", "token").agg(F.count("*").alias("n"))
    weighed = found.join(broadcast_if_few(weights), "token", "left").groupBy(*key, "label")
    scored = weighed.agg((F.lit(prior) + F.coalesce(F.sum(F.col("n") * F.col("weight")), F.lit(0.0))).alias("log_odds"))
    return scored.withColumn("prediction", F.when(F.col("log_odds") > 0, 1.0).otherwise(0.0))
