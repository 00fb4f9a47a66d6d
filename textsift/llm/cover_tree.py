"""Cover trees over blocks of vectors, as arrays that whole levels are worked on with.

A node stands for a ball around one of its points that holds all of them. Its children
have balls of half the radius, and their centres are farther apart than that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4_096
SPARSE = 4  # points that a node should have on average; a level with fewer saves no work


@dataclass
class Level:
    """Nodes of one depth: where each begins in the tree's order of points, its centre's place there, and its radius."""

    start: np.ndarray
    centre: np.ndarray
    radius: np.ndarray

    def sizes(self, points: int) -> np.ndarray:
        """The number of points in each node."""
        return np.diff(self.start, append=points)


def _split(points: np.ndarray, members: np.ndarray, radius: float, most: int) -> list[tuple[np.ndarray, float]] | None:
    """Balls of ``radius`` that cover ``members``, each a list of points with the centre first; none if it takes more than ``most``."""
    parts = []
    while len(members):
        if len(parts) == most:
            return None
        away = points[members] - points[members[0]]
        squares = np.einsum("ij,ij->i", away, away)
        near = squares <= radius * radius
        near[0] = True
        parts.append((members[near], float(np.sqrt(squares[near].max()))))
        members = members[~near]
    return parts


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """An order of the points in which every node's points stand together, and the levels from the root down.

    Levels end where nodes would have fewer than ``SPARSE`` points on average, so points
    that lie about equally far from one another have a root only.
    """
    points = points.astype(np.float64)
    nodes = _split(points, np.arange(len(points)), np.inf, 1) or []
    levels, most = [], max(1, len(points) // SPARSE)
    while nodes:
        found = nodes
        starts = np.cumsum([0] + [len(members) for members, _ in found[:-1]])
        levels.append((starts, found))
        reach, nodes = max(radius for _, radius in found) / 2, []
        if reach == 0:
            break
        for members, radius in found:
            parts = _split(points, members, reach, most - len(nodes)) if radius > reach else [(members, radius)]
            if parts is None or len(nodes) + len(parts) > most:
                nodes = []
                break
            nodes += parts
    if not levels:
        return np.zeros(0, np.int64), []
    order = np.concatenate([members for members, _ in levels[-1][1]])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return order, [Level(s, place[[m[0] for m, _ in found]], np.array([r for _, r in found])) for s, found in levels]


def whole_vectors(df: DataFrame, vector_column: str, factor: int) -> DataFrame:
    """``df`` with every component x of its vectors as the whole number floor(``factor`` * x).

    Rows whose vector is null or has a null or non-finite component go. Shorter vectors
    get zeros at their end, so that all have the length of the longest.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != float("inf")))
    kept = df.where(vector.isNotNull() & F.coalesce(finite, F.lit(False)))
    width = kept.agg(F.max(F.size(vector))).first()[0] or 0
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * factor))
    return kept.withColumn(vector_column, F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector))))


def blocks(batches: Iterable[pd.DataFrame], rows: int = BLOCK_ROWS) -> Iterator[pd.DataFrame]:
    """The rows of a task in blocks of ``rows``, the last one shorter, whatever the size of its batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        while sum(map(len, held)) >= rows:
            joined = pd.concat(held, ignore_index=True)
            yield joined[:rows]
            held = [joined[rows:]]
    if sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of an array."""
    return np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, 0), np.int64)


def near_order(vectors: DataFrame, id_column: str, vector_column: str, centres: int = 64) -> tuple[DataFrame, Column]:
    """``vectors`` with a column ``cell``, the nearest of a few of them, for dealing out rows so that near ones come together."""
    chosen = vectors.orderBy(F.xxhash64(id_column), id_column).limit(centres).select(vector_column).toPandas()
    centre = matrix(chosen[vector_column]).astype(np.float64)

    @F.pandas_udf("int")
    def cell(own: pd.Series) -> pd.Series:
        points = matrix(own).astype(np.float64)
        return pd.Series(((centre * centre).sum(1) - 2 * points @ centre.T).argmin(1).astype(np.int32))

    return vectors.withColumn("cell", cell(vector_column) if len(centre) else F.lit(0))
