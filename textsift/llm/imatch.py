"""I-Match fingerprints: hashes of a text's distinct terms within randomised parts of a lexicon.

The lexicon holds the terms whose inverse document frequency lies in a chosen
band, neither everywhere nor nearly nowhere. A single hash over a text's lexicon
terms breaks with the first term that an edit adds or removes. So many random
subsets of the lexicon are hashed: the subsets that an edit does not touch keep
their hash. Subsets come in several sizes, as a long text needs small ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from textsift.llm.stages import text_bytes
from textsift.llm.words import mix, word_ids

# ASCII letters in lower case, digits and bytes of other alphabets stay; the rest parts terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
SUBSETS = 16  # of each size
SHARES = [1 / 4, 1 / 16, 1 / 64, 1 / 256, 1 / 1024]  # of the lexicon
LIMITS = [np.uint64(2**64 * share) for share in SHARES]
SEEDS = np.arange(1, 2 * SUBSETS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def terms(text: bytes) -> np.ndarray:
    """The sorted distinct terms of a text, as 32-bit hashes."""
    return np.unique((word_ids(text, TERM_BYTES) >> np.uint64(32)).astype(np.uint32))


def fit_lexicon(docs: DataFrame, text_column: str = "text", most_share: float = 0.1, least_share: float = 0.0005) -> np.ndarray:
    """The terms found in between ``least_share`` and ``most_share`` of all documents, sorted.

    These shares are the band's limits: an inverse document frequency is the
    logarithm of one over the share. All documents are counted. The lexicon has
    at most (mean distinct terms of a document / ``least_share``) entries of four
    bytes, whatever the number of documents, so every task can have a copy.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.unique(np.concatenate([terms(t) for t in batch.text] or [np.array([], np.uint32)]), return_counts=True)
            yield pd.DataFrame({"term": found[0].view(np.int32), "n": found[1].astype(np.int32)})

    counted = docs.select(text_bytes(text_column).alias("text")).mapInPandas(rows, "term int, n int")
    total = docs.count()
    kept = counted.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n").between(least_share * total, most_share * total))
    return np.sort(kept.select("term").toPandas().term.to_numpy(np.int32).view(np.uint32))


def fingerprint(text: bytes, lexicon: np.ndarray) -> str:
    """The hashes of all subsets, each four hexadecimal digits, one size after another.

    The digits 0000 stand for a subset that has none of the text's terms.
    A text without lexicon terms is fingerprinted by all its terms, so that only
    texts without any term share the fingerprint of zeros.
    """
    own = terms(text)
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, own), len(lexicon) - 1)] == own
        own = own[known] if known.any() else own
    places = mix((own.astype(np.uint64) + np.uint64(1)) * SEEDS[:, None])
    # the exclusive or of its terms' places is a hash of the whole subset
    hashes = [np.bitwise_xor.reduce(np.where(places < share, places, np.uint64(0)), axis=1) for share in LIMITS]
    short = np.array([np.where(h > 0, h % np.uint64(0xFFFF) + np.uint64(1), 0) for h in hashes])
    return short.astype(">u2").tobytes().hex()


def add_fingerprints(df: DataFrame, lexicon: np.ndarray, texts: Mapping[str, str]) -> DataFrame:
    """``df`` with a fingerprint in place of each text column; ``texts`` maps a text column to the fingerprint's name.

    Null texts count as empty, repeated rows stay repeated, and columns that are
    not named pass through untouched.
    """
    shared = df.sparkSession.sparkContext.broadcast(lexicon)
    rest = [name for name in df.columns if name not in texts]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[rest].assign(**{new: [fingerprint(t, shared.value) for t in batch[old]] for old, new in texts.items()})

    kinds = [f"`{name}` {df.schema[name].dataType.simpleString()}" for name in rest] + [f"`{name}` string" for name in texts.values()]
    return df.select(*[F.col(f"`{name}`") for name in rest], *[text_bytes(name).alias(name) for name in texts]).mapInPandas(rows, ", ".join(kinds))


def compare(a: str, b: str) -> float:
    """How alike two fingerprints are: the share of equal hashes among the subsets that hold terms of either text.

    Only sizes small enough to leave some subsets empty count, for there a hash
    mostly stands for one term, and the share estimates that of common terms.
    """
    if a == b:
        return 1.0
    one, two = (np.frombuffer(bytes.fromhex(x), ">u2").reshape(len(SHARES), SUBSETS) for x in (a, b))
    either, equal = ((one > 0) | (two > 0)).sum(1), ((one == two) & (one > 0)).sum(1)
    sparse = either <= SUBSETS * 3 // 4
    if not either[sparse].any():
        sparse = np.arange(len(SHARES)) == np.flatnonzero(either)[-1]
    return float(equal[sparse].sum() / either[sparse].sum())


def likeness(a: str, b: str) -> Column:
    """``compare`` of two fingerprint columns; null if either is."""

    @pandas_udf("double")
    def compared(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([None if p is None or q is None else compare(p, q) for p, q in zip(x, y)], dtype="float64")

    return compared(F.col(a), F.col(b))
