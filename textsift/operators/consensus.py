"""One spam probability per message from the verdicts of sources that all err.

How reliable the sources are and what the messages are is estimated in turns,
each from the other. Messages with the same votes get the same probability, so
the turns work on one row per combination of votes, not on the messages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vote_patterns(votes: DataFrame) -> DataFrame:
    """``msg_id, n_votes, pattern`` from ``msg_id, source, spam`` (true or false), a pattern being the counts of each source's votes."""
    by_source = votes.groupBy("msg_id", "source").agg(F.count_if("spam").alias("spam"), F.count_if(~F.col("spam")).alias("ham"))
    pattern = F.sort_array(F.collect_list(F.struct("source", "spam", "ham"))).alias("pattern")
    return by_source.groupBy("msg_id").agg(F.sum(F.col("spam") + F.col("ham")).alias("n_votes"), pattern)


def mean_vote() -> Column:
    """The share of a pattern's votes that say spam."""
    spam, total = (F.aggregate("pattern", F.lit(0).cast("long"), lambda a, v: a + part(v)) for part in (lambda v: v.spam, lambda v: v.spam + v.ham))
    return spam / total


def spam_probability(prior: float, rates: dict[str, tuple[float, float]]) -> Column:
    """A pattern's probability, given the share of spam and each source's hit and false-alarm rate."""
    if not 0 < prior < 1:
        return F.lit(float(prior))
    says = {"spam": lambda hit, alarm: math.log(hit / alarm), "ham": lambda hit, alarm: math.log((1 - hit) / (1 - alarm))}
    weight = {kind: F.create_map(*[F.lit(x) for source, rate in rates.items() for x in (source, log(*rate))]) for kind, log in says.items()}
    odds = F.aggregate(
        "pattern",
        F.lit(math.log(prior / (1 - prior))),
        lambda a, v: a + v.spam * F.element_at(weight["spam"], v.source) + v.ham * F.element_at(weight["ham"], v.source),
    )
    return 1 / (1 + F.exp(-odds))


def consensus(votes: DataFrame, rounds: int) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """``msg_id, n_votes, spam_probability`` of every message with a vote, and each source's hit and false-alarm rate.

    A message starts with the share of its votes that say spam. Every round takes the
    sources' rates from the messages' probabilities, one vote of each kind added, and
    the probabilities from the rates. Only the rates reach the driver.
    """
    messages = vote_patterns(votes)
    patterns = messages.groupBy("pattern").agg(F.count("*").alias("n")).persist()
    probability, rates = mean_vote(), {}
    # a source without a name stands for the messages themselves
    whole = F.array(F.struct(F.lit(None).cast("string").alias("source"), F.lit(1).cast("long").alias("spam"), F.lit(0).cast("long").alias("ham")))
    try:
        for _ in range(rounds):
            cast = patterns.select("n", probability.alias("p"), F.explode(F.concat("pattern", whole)).alias("v"))
            p, n, spam, ham = F.col("p"), F.col("n"), F.col("v.spam"), F.col("v.ham")
            sums = [F.sum(n * x * y) for x in (p, 1 - p) for y in (spam, spam + ham)]
            found = {source: values for source, *values in cast.groupBy("v.source").agg(*sums).collect()}
            if not found:
                break
            spam_messages, _, ham_messages, _ = found.pop(None)
            rates = {source: ((1 + a) / (2 + b), (1 + c) / (2 + d)) for source, (a, b, c, d) in sorted(found.items())}
            probability = spam_probability(spam_messages / (spam_messages + ham_messages), rates)
    finally:
        patterns.unpersist()
    return messages.select("msg_id", "n_votes", probability.alias("spam_probability")), rates
