"""Exact search for the highest inner products, with cover trees over queries and data alike.

Both sides are dealt out so that near vectors come together, and every block of them gets
a cover tree. Two trees are gone down side by side: a pair of nodes is left as soon as the
centres' product and the two radii rule out that any query in the one finds a partner in
the other that beats its group's worst k-th score so far. Scores are compared exactly
wherever both trees end.

Worst scores are first taken from a small share of the data, so that tasks that search the
rest return few rows, however many tasks there are. That share affects speed alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsift.llm.cover_tree import BLOCK_ROWS, Level, blocks, cover_tree, matrix, near_order
from textsift.llm.stages import staged

QUERIES_AT_ONCE = 65_536  # that every task gets a copy of
FIRST_SHARE = 16  # one in so many rows gives the first worst scores
EXACT = 2.0**53  # up to which floating point holds whole numbers exactly


@dataclass
class Side:
    """A block of vectors in the order of its cover tree."""

    ids: np.ndarray
    points: np.ndarray
    levels: list[Level]

    @classmethod
    def of(cls, ids: np.ndarray, points: np.ndarray) -> tuple[Side, np.ndarray]:
        order, levels = cover_tree(points)
        return cls(ids[order], points[order], levels), order

    def largest(self) -> float:
        return float(np.sqrt((self.points.astype(np.float64) ** 2).sum(1).max()))


def open_pairs(queries: Side, data: Side, worst: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The queries of each last node, as a slice, with the places of all data that may beat the worst of ``worst`` among them."""
    far = np.ones((1, 1), bool)
    for depth in range(max(len(queries.levels), len(data.levels))):
        own, other = queries.levels[min(depth, len(queries.levels) - 1)], data.levels[min(depth, len(data.levels) - 1)]
        if depth:
            far = far[np.searchsorted(above[0].start, own.start, side="right") - 1]
            far = far[:, np.searchsorted(above[1].start, other.start, side="right") - 1]
        rows, columns = np.flatnonzero(far.any(1)), np.flatnonzero(far.any(0))
        a, b = queries.points[own.centre[rows]].astype(np.float64), data.points[other.centre[columns]].astype(np.float64)
        p, q = own.radius[rows, None], other.radius[columns]
        bound = a @ b.T + p * np.linalg.norm(b, axis=1) + (np.linalg.norm(a, axis=1)[:, None] + p) * q
        floor = np.minimum.reduceat(worst, own.start)[rows, None]
        far = far.copy()
        far[np.ix_(rows, columns)] &= bound * (1 + np.sign(bound) * 1e-9) + 1 >= floor  # room for rounding
        above = own, other
    ends = np.append(own.start[1:], len(queries.ids))
    sizes = other.sizes(len(data.ids))
    for i in np.flatnonzero(far.any(1)).tolist():
        yield slice(int(own.start[i]), int(ends[i])), np.flatnonzero(np.repeat(far[i], sizes))


def best_pairs(queries: Side, data: Side, worst: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries, ids and scores of partners, among them all that belong to a query's ``k`` best here and reach its worst score."""
    found, small = [(np.zeros(0, np.int64),) * 3], queries.largest() * data.largest() < EXACT
    for own, at in open_pairs(queries, data, worst):
        a, b = queries.points[own], data.points[at]
        scores = (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64) if small else a @ b.T
        least = worst[own]
        hits = scores >= least[:, None]
        if len(at) > k + 1 and hits.sum() > 2 * k * len(a):
            # one more than k, as a query may meet itself
            hits &= scores >= np.partition(scores, -k - 1, axis=1)[:, -k - 1, None]
        i, j = np.nonzero(hits)
        other = queries.ids[own][i] != data.ids[at][j]
        i, j = i[other], j[other]
        found.append((i + own.start, data.ids[at][j], scores[i, j]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


class Best:
    """The ``k`` best partners so far of a block of queries; of equal scores the smaller id comes first."""

    def __init__(self, queries: Side, worst: np.ndarray, k: int):
        self.queries, self.worst, self.k = queries, worst, k
        self.found = (np.zeros(0, np.int64),) * 3

    def add(self, data: Side) -> None:
        new = best_pairs(self.queries, data, self.worst, self.k)
        if not len(new[0]):
            return
        at, ids, scores = (np.concatenate(both) for both in zip(self.found, new))
        order = np.lexsort((ids, -scores, at))
        at, ids, scores = at[order], ids[order], scores[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        self.found = at[rank < self.k], ids[rank < self.k], scores[rank < self.k]
        last = rank == self.k - 1
        self.worst = self.worst.copy()
        self.worst[at[last]] = np.maximum(self.worst[at[last]], scores[last])


def _search(data: DataFrame, groups: list[tuple[Side, np.ndarray]], worst: np.ndarray, k: int) -> DataFrame:
    """``place, id, score``: per task and query the best partners that reach the query's worst score, best first by ``rank``."""
    shared = data.sparkSession.sparkContext.broadcast((groups, worst))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(side, shared.value[1][places], k) for side, places in shared.value[0]]
        for block in blocks(batches):
            side, _ = Side.of(block.id.to_numpy(np.int64), matrix(block.vector))
            for one in best:
                one.add(side)
        for one, (_, places) in zip(best, shared.value[0]):
            yield pd.DataFrame({"place": places[one.found[0]], "id": one.found[1], "score": one.found[2]})

    found = data.select("id", "vector").mapInPandas(rows, "place int, id long, score long")
    order = Window.partitionBy("place").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def highest_products(data: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "id", vector_column: str = "vector") -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` rows of ``data`` with the highest inner product with each of ``queries``.

    Both hold whole-number vectors of one length, as ``whole_vectors`` makes them, with whole-number
    ids that aren't null. Equal scores go by the smaller id. A query's partners never have its own id;
    where there are fewer than ``k``, it gets them all. Repeated rows count each. Scores must fit a long.
    Queries are taken ``QUERIES_AT_ONCE`` at a time, each time against all data.
    """
    data, queries = (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")) for df in (data, queries))
    data = near_order(data, "id", "vector").repartitionByRange("cell", "id").drop("cell")
    data = staged(data, "search-data")
    parts = -(-queries.count() // QUERIES_AT_ONCE)
    if not parts:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    queries = near_order(queries, "id", "vector").repartitionByRange(parts, "cell", "id")
    queries = staged(queries.withColumn("part", F.spark_partition_id()), "search-queries")
    found = None
    for part in range(parts):
        own = queries.where(F.col("part") == part).orderBy("cell", "id").select("id", "vector").toPandas()
        groups = []
        for begin in range(0, len(own), BLOCK_ROWS):
            block = own[begin : begin + BLOCK_ROWS]
            side, order = Side.of(block.id.to_numpy(np.int64), matrix(block.vector))
            groups.append((side, order + begin))
        worst = np.full(len(own), np.iinfo(np.int64).min)
        first = data.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0)
        known = _search(first, groups, worst, k).where(F.col("rank") == k).toPandas()
        worst[known.place] = known.score
        names = data.sparkSession.createDataFrame(pd.DataFrame({"place": np.arange(len(own)), "query_id": own.id}), "place int, query_id long")
        rows = _search(data, groups, worst, k).join(F.broadcast(names), "place").select("query_id", "rank", "id", "score")
        rows = staged(rows, "highest-products")
        found = rows if found is None else found.union(rows)
    return found
