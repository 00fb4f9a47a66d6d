"""Skip-gram word vectors, learned by many tasks side by side with results that repeat.

Records are dealt into pieces by a seeded hash of their key. In every round each task
trains a copy of the vectors of its own on the next piece, or the next few of very many; the copies of a word are then
averaged over the tasks that met it, and the next round starts from there. What a task
learns depends on its piece and the seed alone, and averages are taken over whole numbers,
so the cluster's size and the order of tasks change nothing.

The vectors of the whole vocabulary are on the driver and in every task, so ``min_count``
has to keep the vocabulary to what fits there. Records never are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 5_000  # in a round
MOST_TASKS = 64  # of a round; more data takes more rounds
MOST_AVERAGES = 16  # each brings all vectors to the driver; of more rounds, tasks take several in a row
STEP_TOKENS = 128  # trained on together
MOST_RATE = 0.5  # at which a vector is moved in a step, however often it is met; more could throw it back and forth
GRID = 2.0**32  # vectors are averaged in steps of 1 / GRID
SUMS = 50  # components that one row brings to the average


def side_by_side(rows: int, rows_per_task: int) -> tuple[int, int]:
    """Tasks and rounds for so many rows. Both grow at first: tasks save time, while rounds let the vectors learn more."""
    pieces = max(1, math.ceil(rows / rows_per_task))
    tasks = min(MOST_TASKS, math.ceil(math.sqrt(pieces)))
    return tasks, math.ceil(pieces / tasks)


def between_averages(rounds: int) -> list[range]:
    """All rounds in order, those together that tasks go through before their vectors are averaged."""
    together = math.ceil(rounds / MOST_AVERAGES)
    return [range(at, min(at + together, rounds)) for at in range(0, rounds, together)]


def vocabulary(records: DataFrame, words: str, min_count: int) -> pd.DataFrame:
    """``word, n`` of all words met ``min_count`` times or more, frequent ones first."""
    counts = records.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def word_paths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the inner nodes on its way down a Huffman tree, and at each whether it turns right.

    Nodes count from 0; -1 fills up shorter ways. ``counts`` fall.
    """
    size = len(counts)
    weight, parent, right = [*counts.tolist()[::-1], *[math.inf] * size], np.zeros(2 * size, np.int64), np.zeros(2 * size, bool)
    leaf, inner = 0, size
    for new in range(size, 2 * size - 1):
        weight[new] = 0
        for turn in (False, True):
            # leaves from rare to frequent and inner nodes in the order they were made both grow in weight
            if leaf < size and (inner >= new or weight[leaf] <= weight[inner]):
                least, leaf = leaf, leaf + 1
            else:
                least, inner = inner, inner + 1
            weight[new] += weight[least]
            parent[least], right[least] = new, turn
    at, nodes, turns = np.arange(size)[::-1], [], []
    while (at < 2 * size - 2).any():
        going = at < 2 * size - 2
        nodes.append(np.where(going, parent[at] - size, -1))
        turns.append(right[at])
        at = np.where(going, parent[at], at)
    return np.array(nodes, np.int32).reshape(-1, size).T, np.array(turns, bool).reshape(-1, size).T


def neighbours(record: np.ndarray, window: int, draw: np.random.Generator) -> np.ndarray:
    """For each word the places of those around it in its record, up to a random distance of at most ``window``; else -1."""
    at = np.arange(len(record))[:, None] + np.delete(np.arange(-window, window + 1), window)
    near = np.abs(at - np.arange(len(record))[:, None]) <= draw.integers(1, window + 1, (len(record), 1))
    inside = near & (at >= 0) & (at < len(record))
    return np.where(inside & (record[np.clip(at, 0, len(record) - 1)] == record[:, None]), at, -1)


def _add(table: np.ndarray, rows: np.ndarray, values: np.ndarray, rate: float) -> None:
    """Add ``rate`` times ``values`` to the ``rows`` of ``table``, where a row's rates add up to ``MOST_RATE`` at most."""
    order = np.argsort(rows, kind="stable")
    heads = np.flatnonzero(np.diff(rows[order], prepend=-1))
    if len(heads):
        times = np.diff(heads, append=len(rows))[:, None]
        table[rows[order][heads]] += np.add.reduceat(values[order], heads) * np.minimum(rate, MOST_RATE / times, dtype=np.float32)


class Copy:
    """One task's copy of the vectors: ``own`` of words, ``node`` of the inner nodes of their tree."""

    def __init__(self, own: np.ndarray, node: np.ndarray, paths: tuple[np.ndarray, np.ndarray], window: int, seed: list[int]):
        self.own, self.node, self.paths, self.window = own.copy(), node.copy(), paths, window
        self.draw, self.met = np.random.default_rng(seed), np.zeros((2, len(own)), bool)
        self.waiting: list[np.ndarray] = []
        self.tokens = 0

    def add(self, ids: np.ndarray, rate: float) -> None:
        """Take in a record; train once enough words have come together."""
        for at in range(0, len(ids), STEP_TOKENS):
            self.waiting.append(ids[at : at + STEP_TOKENS])
            self.tokens += len(self.waiting[-1])
            if self.tokens >= STEP_TOKENS:
                self.train(rate)

    def train(self, rate: float) -> None:
        """Let the words around each word foretell its way down the tree."""
        if not self.tokens:
            return
        ids, record = np.concatenate(self.waiting), np.repeat(np.arange(len(self.waiting)), [len(w) for w in self.waiting])
        self.waiting, self.tokens = [], 0
        around, nodes, turns = neighbours(record, self.window, self.draw), self.paths[0][ids], self.paths[1][ids]
        there, used = around >= 0, nodes >= 0
        v, u = self.own[ids[around]], self.node[nodes]
        wrong = (~turns[:, None] - 1 / (1 + np.exp(-(v @ u.transpose(0, 2, 1))))) * there[:, :, None] * used[:, None]
        wrong = wrong.astype(np.float32)
        _add(self.own, ids[around[there]], (wrong @ u)[there], rate)
        _add(self.node, nodes[used], (wrong.transpose(0, 2, 1) @ v)[used], rate)
        self.met[0, ids[around[there]]] = self.met[1, nodes[used]] = True

    def moved(self) -> Iterator[pd.DataFrame]:
        """The vectors that training has touched, in whole numbers, ``SUMS`` components a row."""
        at = np.flatnonzero(self.met)
        if len(at):
            whole = np.rint(np.concatenate([self.own, self.node])[at].astype(float) * GRID).astype(np.int64)
            whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % SUMS))).reshape(-1, SUMS)
            parts = len(whole) // len(at)
            yield pd.DataFrame({"vector": np.repeat(at, parts), "part": np.tile(np.arange(parts), len(at)), "v": list(whole)})


def learn_vectors(
    records: DataFrame,
    key: list[str],
    vector_size: int,
    seed: int,
    words: str = "words",
    min_count: int = 5,
    window: int = 5,
    rate: float = 0.025,
    longest: int = 1_000,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """``word, vector`` of every word that ``records`` hold ``min_count`` times or more.

    All records are gone through once, at a learning rate that falls from ``rate`` towards
    nothing. They are cut every ``longest`` words, across which no word has neighbours. The
    same records and seed give the same vectors, whatever their order or number of partitions.
    """
    spark = records.sparkSession
    known = vocabulary(records, words, min_count)
    if not len(known):
        return spark.createDataFrame([], "word string, vector array<double>")
    tasks, rounds = side_by_side(records.count(), rows_per_task)
    index = spark.sparkContext.broadcast(pd.Index(known.word))
    own = ((np.random.default_rng(seed).random((len(known), vector_size)) - 0.5) / vector_size).astype(np.float32)
    node, paths = np.zeros_like(own), spark.sparkContext.broadcast(word_paths(known.n.to_numpy()))

    def numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = index.value.get_indexer(np.concatenate([*batch.words, np.array([], object)])).astype(np.int32)
            parts = np.split(ids, np.cumsum([len(w) for w in batch.words])[:-1])
            yield batch[["piece", "place"]].assign(ids=[p[p >= 0].tobytes() for p in parts])

    place = F.xxhash64(*key, F.lit(seed))
    dealt = records.select(F.pmod(place, F.lit(tasks * rounds)).cast("int").alias("piece"), place.alias("place"), F.col(words).alias("words"))
    encoded = dealt.mapInPandas(numbers, "piece int, place long, ids binary")
    encoded = encoded.repartitionById(tasks, F.col("piece") % tasks).sortWithinPartitions("piece", "place", "ids").persist()
    try:
        for turns in between_averages(rounds):
            shared, speed = spark.sparkContext.broadcast((own, node)), rate * (1 - turns[0] / rounds)

            def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                copy = None
                for batch in batches:
                    for piece, ids in zip(batch.piece, batch.ids):
                        copy = copy or Copy(*shared.value, paths.value, window, [seed, piece])
                        every = np.frombuffer(ids, np.int32)
                        for begin in range(0, len(every), longest):
                            copy.add(every[begin : begin + longest], speed)
                if copy:
                    copy.train(speed)
                    yield from copy.moved()

            rows = encoded.where(F.floor(F.col("piece") / tasks).between(turns[0], turns[-1])).mapInPandas(trained, "vector int, part int, v array<long>")
            means = [(F.sum(F.col("v")[i]).cast("double") / GRID / F.count("*")).cast("float").alias(f"m{i}") for i in range(SUMS)]
            found = rows.groupBy("vector", "part").agg(*means).toArrow().to_pandas().sort_values(["vector", "part"])
            if len(found):
                mean = found[[f"m{i}" for i in range(SUMS)]].to_numpy()
                both = np.concatenate([own, node])
                both[found.vector.unique()] = mean.reshape(found.vector.nunique(), -1)[:, :vector_size]
                own, node = np.split(both, 2)
    finally:
        encoded.unpersist()
    return spark.createDataFrame(pa.table({"word": list(known.word), "vector": list(own.astype(float))}))
