"""Toxicity scores from an online logistic regression over hashed word n-grams and skip-grams.

The weights are fitted by FTRL-proximal: each coordinate has a learning rate of
its own that falls as the coordinate is used, and an L1 penalty keeps weights at
exactly zero until the evidence outgrows it. What is left is a short list of
coordinates and weights that travels to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.functions import pandas_udf

from textsift.llm.labelled import labelled_sample
from textsift.llm.stages import text_bytes
from textsift.llm.words import word_ids

BUCKET_BITS = 20
# ASCII letters in lower case, digits and bytes of other alphabets stay; the rest parts words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Distance from a gram's first word to its second, each kind with an odd multiplier of its own.
GRAMS = {1: 0x9E3779B97F4A7C15, 2: 0xC2B2AE3D27D4EB4F, 3: 0x165667B19E3779F9}


def features(text: bytes) -> np.ndarray:
    """The hashed coordinates of a text's lower-cased words, word pairs and pairs that skip one or two words."""
    ids = word_ids(text, WORD_BYTES)
    pairs = [(ids[:-gap] * np.uint64(factor)) ^ ids[gap:] for gap, factor in GRAMS.items()]
    mixed = np.concatenate([ids, *pairs]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass(frozen=True)
class SparseWeights:
    """Weights that are not zero, and the bias."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from a text's bytes to its probability of being toxic; a coordinate counts once a text."""
        dense = np.zeros(1 << BUCKET_BITS, np.float32)
        dense[self.coordinates] = self.weights

        def score(text: bytes) -> float:
            at = features(text)
            total = self.bias + dense[np.unique(at[dense[at] != 0])].sum(dtype=float)
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score


def fit_ftrl(
    texts: list[bytes],
    labels: list[float],
    rate: float = 2.0,
    smoothing: float = 1.0,
    l1: float = 5.0,
    l2: float = 0.1,
    passes: int = 5,
) -> SparseWeights:
    """Fit the weights by going over the texts in the given order ``passes`` times. Without texts all weights are zero."""
    size = (1 << BUCKET_BITS) + 1  # the last coordinate is the bias, in every text
    z, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((smoothing + np.sqrt(squares[at])) / rate + l2)

    rows = [np.append(np.unique(features(text)), size - 1) for text in texts]
    for _ in range(passes):
        for at, label in zip(rows, labels):
            own = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(own.sum(), -30, 30))) - label
            grown = np.sqrt(squares[at] + gradient**2)
            z[at] += gradient - (grown - np.sqrt(squares[at])) / rate * own
            squares[at] += gradient**2
    fitted = weights(slice(None))
    used = np.flatnonzero(fitted[:-1])
    return SparseWeights(used.astype(np.int32), fitted[used].astype(np.float32), float(fitted[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> SparseWeights:
    """Fit on the documents that ``labels`` (``doc_id, toxic``) marks, about ``max_rows`` of them at most."""
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    return fit_ftrl(list(sample.text), list(sample.label))


def toxic_probability(weights: SparseWeights, text_column: str = "text") -> Column:
    """The probability, 0 to 1, that a row's whole text is toxic; a null text is an empty one, scored by the bias alone."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    @pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = shared.value.scorer()
        for batch in batches:
            yield pd.Series([score(text) for text in batch], dtype="float64")

    return scored(text_bytes(text_column))
