"""Word vectors learned side by side: they repeat, and words used alike come near each other."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsift.operators.word_vectors import _add, between_averages, learn_vectors, neighbours, side_by_side, word_paths


def test_paths_are_a_prefix_code():
    counts = np.sort(np.random.default_rng(2).integers(1, 5000, 300))[::-1]
    nodes, turns = word_paths(counts)
    codes = ["".join("01"[int(t)] for n, t in zip(*path) if n >= 0)[::-1] for path in zip(nodes, turns)]
    assert len(set(codes)) == len(counts)
    assert not any(a != b and b.startswith(a) for a in codes for b in codes)
    assert sum(2.0 ** -len(c) for c in codes) == pytest.approx(1)
    share = counts / counts.sum()
    length = (share * [len(c) for c in codes]).sum()
    entropy = -(share * np.log2(share)).sum()
    assert entropy <= length < entropy + 1


def test_neighbours_stay_in_their_record():
    record = np.repeat([0, 1, 2], [3, 1, 20])
    around = neighbours(record, 5, np.random.default_rng(1))
    for at, own in enumerate(around):
        met = own[own >= 0]
        assert at not in met and (record[met] == record[at]).all() and (np.abs(met - at) <= 5).all()
    assert (around[3] < 0).all() and (around[10] >= 0).sum() >= 2


def test_repeated_rows_add_up():
    table = np.zeros((4, 2), np.float32)
    _add(table, np.array([2, 0, 2]), np.ones((3, 2), np.float32), 0.125)
    assert table.tolist() == [[0.125, 0.125], [0, 0], [0.25, 0.25], [0, 0]]


def test_rounds_grow_with_the_data():
    assert side_by_side(0, 5000) == side_by_side(5000, 5000) == (1, 1)
    for rows in (20_000, 10**6, 10**9):
        tasks, rounds = side_by_side(rows, 5000)
        assert tasks <= 64 and tasks * rounds * 5000 >= rows


def test_much_data_is_averaged_no_more_often():
    for rounds in (1, 6, 16, 17, 44, 5000):
        parts = between_averages(rounds)
        assert [turn for part in parts for turn in part] == list(range(rounds))
        assert len(parts) == rounds if rounds <= 16 else len(parts) <= 16


def test_vectors_repeat_and_group_words(spark):
    # Made-up records: words of one half of the alphabet only stand next to each other.
    draw = np.random.default_rng(7)
    halves = ["abcdefgh", "stuvwxyz"]
    rows = [(i, [halves[i % 2][j] for j in draw.integers(0, 8, 12)] + (["rare"] if i < 4 else [])) for i in range(6000)]
    records = spark.createDataFrame(rows, "id int, words array<string>")
    learn = lambda df: {r.word: r.vector for r in learn_vectors(df, ["id"], 20, 1, rate=0.1, rows_per_task=1000).collect()}
    vectors = learn(records.repartition(3))
    assert vectors == learn(records.orderBy(F.desc("id")))
    assert set(vectors) == set("".join(halves))
    unit = {w: np.array(v) / np.linalg.norm(v) for w, v in vectors.items()}
    near = np.mean([unit[a] @ unit[b] for h in halves for a in h for b in h if a != b])
    far = np.mean([unit[a] @ unit[b] for a in halves[0] for b in halves[1]])
    assert near > far + 0.3


def test_no_frequent_word_gives_no_vector(spark):
    rows = spark.createDataFrame([(1, ["a", "b"]), (2, []), (3, None)], "id int, words array<string>")
    assert learn_vectors(rows, ["id"], 5, 1).count() == 0
