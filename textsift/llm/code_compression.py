"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds on all vectors. Every block of rows has a cover tree
for each part, and running sums over its points. A node whose centre is nearer to one entry
than to any other by more than twice the node's radius belongs to that entry as a whole, and
its sum is a difference of two running sums. Only the points of nodes that no level decides
are compared one by one. All sums are of whole numbers, so results don't depend on how rows
are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.cover_tree import Level, blocks, cover_tree, matrix
from textsift.llm.stages import staged


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every entry, in whole numbers."""
    return np.stack([((points - entry) ** 2).sum(1) for entry in entries], 1)


def assign(points: np.ndarray, levels: list[Level], entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each point, the lower number of equally near ones; ``points`` stand in the order of their tree."""
    found = np.full(len(points), -1, np.int16)
    if len(entries) == 1:
        return found + 1
    undecided = np.ones(1, bool)
    for depth, level in enumerate(levels):
        if depth:
            undecided = undecided[np.searchsorted(levels[depth - 1].start, level.start, side="right") - 1]
        nodes = np.flatnonzero(undecided)
        away = np.sqrt(squares(points[level.centre[nodes]], entries))
        two = np.partition(away, 1, axis=1)[:, :2]
        sure = two[:, 1] - two[:, 0] > 2 * level.radius[nodes] + 1e-6 * (1 + two[:, 1])  # room for rounding
        ends = np.append(level.start[1:], len(points))
        for node, entry in zip(nodes[sure].tolist(), away[sure].argmin(1).tolist()):
            found[level.start[node] : ends[node]] = entry
        undecided = undecided.copy()
        undecided[nodes[sure]] = False
    left = np.flatnonzero(found < 0)
    found[left] = squares(points[left], entries).argmin(1)
    return found


def _sums(points: np.ndarray, found: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray]:
    """For each entry the sum and number of its points, from running sums at the ends of equal stretches."""
    upto = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])
    heads = np.flatnonzero(np.diff(found, prepend=-1))
    ends = np.append(heads[1:], len(found))
    sums, counts = np.zeros((entries, points.shape[1]), np.int64), np.zeros(entries, np.int64)
    np.add.at(sums, found[heads], upto[ends] - upto[heads])
    np.add.at(counts, found[heads], ends - heads)
    return sums, counts


def _trees(vectors: DataFrame, parts: int) -> DataFrame:
    """Each block of rows as one row a part: its points in the order of their tree, and the tree's levels."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            found = []
            for part, points in enumerate(np.split(matrix(block.vector), parts, axis=1)):
                order, levels = cover_tree(points)
                starts, centres, radii = ([getattr(level, name) for level in levels] for name in ("start", "centre", "radius"))
                found.append((part, np.ascontiguousarray(points[order]).tobytes(), *([a.astype(kind).tobytes() for a in values] for values, kind in ((starts, "i8"), (centres, "i8"), (radii, "f8")))))
            yield pd.DataFrame(found, columns=["part", "points", "starts", "centres", "radii"])

    return vectors.mapInPandas(rows, "part int, points binary, starts array<binary>, centres array<binary>, radii array<binary>")


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_column: str = "id", vector_column: str = "vector") -> np.ndarray:
    """Codebooks of whole numbers, by part, entry and position within the part.

    ``vectors`` holds whole-number vectors of one length, which ``parts`` must divide. The first
    codebooks are those parts of the vectors with the smallest ids; fewer rows than ``entries``
    give fewer entries, and none an empty array. An entry becomes the mean of its points, rounded
    down; one without points stays.
    """
    first = vectors.orderBy(id_column, vector_column).limit(entries).select(vector_column).toPandas()
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    books = np.stack(np.split(matrix(first[vector_column]), parts, axis=1))
    trees = staged(_trees(vectors.select(F.col(vector_column).alias("vector")), parts), "code-trees")
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def rows(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            books = shared.value
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for tree in batch.itertuples(index=False):
                    points = np.frombuffer(tree.points, np.int64).reshape(-1, books.shape[2])
                    levels = [Level(np.frombuffer(a, "i8"), np.frombuffer(b, "i8"), np.frombuffer(c, "f8")) for a, b, c in zip(tree.starts, tree.centres, tree.radii)]
                    more = _sums(points, assign(points, levels, books[tree.part]), books.shape[1])
                    sums[tree.part] += more[0]
                    counts[tree.part] += more[1]
            if not counts.any():
                return
            at = np.argwhere(counts)
            yield pd.DataFrame({"part": at[:, 0], "entry": at[:, 1], "n": counts[counts > 0], "sums": list(sums[counts > 0])})

        found = trees.mapInPandas(rows, "part int, entry int, n long, sums array<long>")
        totals = [F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(books.shape[2])]
        books = books.copy()
        for part, entry, n, *sums in found.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
            books[part, entry] = [total // n for total in sums]
    return books


def encode(vectors: DataFrame, books: np.ndarray, vector_column: str = "vector") -> DataFrame:
    """``vectors`` with ``codes``, the number of each part's nearest entry, and ``error``, the sum of their squared distances, in place of the vector."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    rest = [name for name in vectors.columns if name not in (vector_column, "codes", "error")]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books = shared.value
        for block in blocks(batches):
            codes, error = np.zeros((len(block), len(books)), np.uint8), np.zeros(len(block), np.int64)
            for part, points in enumerate(np.split(matrix(block[vector_column]), len(books), axis=1)):
                order, levels = cover_tree(points)
                codes[order, part] = assign(points[order], levels, books[part])
                error += ((points - books[part][codes[:, part]]) ** 2).sum(1)
            yield block[rest].assign(codes=[own.tobytes() for own in codes], error=error)

    kinds = [f"`{name}` {vectors.schema[name].dataType.simpleString()}, " for name in rest]
    return vectors.select(*[F.col(f"`{name}`") for name in [*rest, vector_column]]).mapInPandas(rows, "".join(kinds) + "codes binary, error long")


def codebook_digest(books: np.ndarray) -> str:
    """The SHA-256 of all entries' components as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
