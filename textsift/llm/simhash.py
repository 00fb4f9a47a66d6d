"""SimHash near-duplicates, found around the anchor points of a covering code.

A fingerprint holds, for each of 64 bits, what most of the text's shingle
hashes have there. Texts are linked when their fingerprints differ in few bits.

To find the links without comparing everything, the 64 bits are cut into so
many blocks that two linked fingerprints differ in at most one bit of some
block. The anchors of a block are the words of a Hamming code: every value lies
within distance one (the covering radius) of exactly one anchor, its home. A
fingerprint is copied to every anchor within distance two, radius plus that one
bit, so it meets each linked fingerprint at the other's home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from textsift.llm.components import connected_components
from textsift.llm.stages import staged, text_bytes

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of the word shingles of ``text``, letters A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[shingle_words - 1 :].tolist() or [len(joined)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        spans = zip(starts[at:], ends[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id, fingerprint`` (a signed long) of every row of ``docs``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch.text], np.uint64)
            yield pd.DataFrame({"id": batch.id, "fingerprint": values.view(np.int64)})

    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text"))
    return texts.mapInPandas(rows, "id long, fingerprint long")


def block_anchors(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors within distance two of each ``size``-bit value, and which of them is its home.

    ``size`` is one less than a power of two. Rows are values; the first column
    is the home, the others repeat it where a value is itself an anchor.
    """
    positions = np.arange(1, size + 1, dtype=np.uint64)
    bit = np.uint64(1) << (positions - np.uint64(1))
    values = values & np.uint64((1 << size) - 1)
    syndrome = np.bitwise_xor.reduce(np.where(values[:, None] & bit, positions, np.uint64(0)), axis=1)
    flip = lambda at: np.where(at > 0, np.uint64(1) << (np.maximum(at, 1).astype(np.uint64) - np.uint64(1)), np.uint64(0))
    home = values ^ flip(syndrome)
    partner = positions ^ syndrome[:, None]
    other = np.where((partner > positions) & (syndrome[:, None] > 0), values[:, None] ^ bit ^ flip(partner), home[:, None])
    return home, other


def _replicas(nodes: DataFrame, max_distance: int) -> DataFrame:
    """``block, anchor, fingerprint, home`` for each anchor that a fingerprint is copied to."""
    blocks = (max_distance + 2) // 2
    width = BITS // blocks
    size = 2 ** ((width + 1).bit_length() - 1) - 1

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch.fingerprint.to_numpy(np.int64)
            for block in range(blocks):
                home, other = block_anchors(own.view(np.uint64) >> np.uint64(block * width), size)
                row, column = np.nonzero(other != home[:, None])
                yield pd.DataFrame(
                    {
                        "block": np.int32(block),
                        "anchor": np.concatenate([home, other[row, column]]).view(np.int64),
                        "fingerprint": np.concatenate([own, own[row]]),
                        "home": np.arange(len(own) + len(row)) < len(own),
                    }
                )

    return nodes.select("fingerprint").mapInPandas(rows, "block int, anchor long, fingerprint long, home boolean")


def linked_fingerprints(nodes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Every pair of different fingerprints of ``nodes`` with at most ``max_distance`` (1 to 7) differing bits."""
    if not 1 <= max_distance <= 7:
        raise ValueError("max_distance must be from 1 to 7")
    copies = _replicas(nodes, max_distance)
    at_home = copies.where("home").select("block", "anchor", F.col("fingerprint").alias("a"))
    near = copies.select("block", "anchor", F.col("fingerprint").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return at_home.join(near.hint("merge"), ["block", "anchor"]).where((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """``id, fingerprint, component`` of every row of ``docs``.

    ``component`` is the smallest id that can be reached over links. Rows with
    equal fingerprints are one node of the graph, however many they are, so
    copies are never paired. A null text is an empty one, texts without words
    are copies of each other, repeated rows each give a row, and a null id is
    never a component unless it has no other. All joins are merge joins, so that
    no table that grows with ``docs`` is sent to the driver.
    """
    rows = staged(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    nodes = staged(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(nodes, max_distance))
    grouped = nodes.join(roots.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    found = grouped.join(lowest.hint("merge"), "root").select("fingerprint", "component")
    return rows.join(found.hint("merge"), "fingerprint").select("id", "fingerprint", "component")
