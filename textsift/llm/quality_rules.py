"""Text quality rules whose cutoffs limit how many good documents they reject.

Each rule measures one thing, such as the share of symbols, and rejects texts
above a cutoff. The cutoffs tighten together, level by level. For each stratum,
such as a language, labelled documents decide how far: a level is used only if
the exact binomial upper bound of the share of good documents that it rejects
stays within the allowance. Levels are tested in order until one fails, which
needs no correction; the error is divided by the number of strata (Bonferroni),
so all strata keep their bounds together at the stated confidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.llm.stages import text_bytes

SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTE = re.compile(rb"[\x80-\xbf]")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]
# Each rule's value of a text, as SQL over the counts; a text without words has 0 throughout.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1)",
}
# Cutoffs of each rule from the mildest level to the strictest.
LEVELS = {
    "symbols": [0.5, 0.3, 0.2, 0.1, 0.05, 0.03, 0.02],
    "duplicate_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "repeated_words": [0.9, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2],
    "long_words": [40.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0],
}


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of ``window`` words that the text holds twice or more."""
    if len(words) <= window:
        return 0
    ids = pd.factorize(np.array(words, object))[0]
    grams = ids[: len(ids) - window + 1]
    for i in range(1, window):
        # numbering the pairs anew keeps every step within 64 bits
        grams = np.unique(grams * len(ids) + ids[i : len(ids) - window + 1 + i], return_inverse=True)[1]
    starts = np.flatnonzero(np.bincount(grams)[grams] > 1)
    covered = np.zeros(len(ids), bool)
    for i in range(window):
        covered[starts + i] = True
    return int(covered.sum())


def counts(text: bytes) -> tuple[int, ...]:
    """The numbers named by ``COUNTS`` of one text."""
    words = text.split()
    # a continuation byte belongs to the character before it
    chars = sum(map(len, words)) - len(CONTINUATION_BYTE.findall(text))
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), len(lines), repeated_words(words)


def quality_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum: str = "lang") -> DataFrame:
    """``id``, the stratum and the counts of every row's whole text, a null text counting as empty.

    ``n_words`` (runs without white space), ``word_chars`` (their characters),
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal
    to an earlier one) and ``n_repeat_words``.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([counts(t) for t in batch.text], np.int64).reshape(-1, len(COUNTS))
            yield pd.DataFrame({"id": batch.id, "stratum": batch.stratum} | {name: found[:, i] for i, name in enumerate(COUNTS)})

    texts = docs.select(F.col(id_column).alias("id"), F.col(stratum).cast("string").alias("stratum"), text_bytes(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return texts.mapInPandas(rows, f"id {kind}, stratum string, " + ", ".join(f"{name} long" for name in COUNTS))


def binomial_upper_bound(hits: int, trials: int, error: float) -> float:
    """The exact (Clopper-Pearson) upper bound of a rate seen ``hits`` times in ``trials``, wrong with probability ``error``."""
    if hits >= trials:
        return 1.0
    k = np.arange(hits + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, trials + 1)))])
    choose = logs[trials] - logs[k] - logs[trials - k]
    low, high = 0.0, 1.0
    for _ in range(60):
        p = (low + high) / 2
        tail = np.exp(choose + k * np.log(p) + (trials - k) * np.log1p(-p)).sum()
        low, high = (p, high) if tail > error else (low, p)
    return high


def rejected_at(level: int) -> Column:
    """Whether any rule rejects a row of counts at ``level``, 1 being the mildest; none does at level 0."""
    over = [f"{value} > {LEVELS[rule][level - 1]}" for rule, value in RULES.items()]
    return F.expr(" OR ".join(over)) if level else F.lit(False)


def safe_levels(measured: DataFrame, max_rejected: float = 0.05, error: float = 0.05) -> dict[str | None, int]:
    """The strictest level of each stratum that is proven to reject at most ``max_rejected`` of its good documents.

    ``measured`` has the counts, the stratum and ``good`` (true or false) of
    labelled documents; a null stratum is one of its own, and rows without a label
    are passed over. One row of counts per stratum reaches the driver. A stratum with too few labelled
    documents for a proof gets level 0, at which nothing is rejected.
    """
    steps = range(1, len(LEVELS["symbols"]) + 1)
    good = measured.where("good")
    rows = good.groupBy("stratum").agg(F.count("*"), *[F.count_if(rejected_at(i)) for i in steps]).collect()
    safe = {}
    for name, trials, *hits in rows:
        passed = (binomial_upper_bound(n, trials, error / len(rows)) <= max_rejected for n in hits)
        safe[name] = sum(1 for _ in takewhile(bool, passed))
    return safe


def accepted(levels: dict[str | None, int]) -> Column:
    """Whether the rules keep a row of counts at its stratum's level; strata without a level reject nothing."""
    verdict = F.lit(True)
    for name, level in levels.items():
        verdict = F.when(F.col("stratum").eqNullSafe(F.lit(name)), ~rejected_at(level)).otherwise(verdict)
    return verdict
