"""Exact product search and vector codes against plain computation over all rows."""

import numpy as np
import pandas as pd
import pytest

from textsift.llm.code_compression import assign, codebook_digest, encode, fit_codebooks
from textsift.llm.cover_search import Side, highest_products, open_pairs
from textsift.llm.cover_tree import cover_tree, whole_vectors


def clustered(rows: int, width: int = 8, groups: int = 12, seed: int = 3) -> np.ndarray:
    """Tight groups of whole-number vectors, some of them equal."""
    draw = np.random.default_rng(seed)
    centres = draw.integers(-2000, 2000, (groups, width))
    return centres[draw.integers(0, groups, rows)] + draw.integers(-3, 4, (rows, width))


def frame(spark, points, ids=None):
    ids = range(len(points)) if ids is None else ids
    return spark.createDataFrame([(int(i), [int(x) for x in p]) for i, p in zip(ids, points)], "id long, vector array<long>")


def plain_products(ids, points, queries, k):
    found = []
    for q in np.flatnonzero(queries):
        scores = points @ points[q]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[q]][:k]
        found += [(int(ids[q]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("points", [clustered(700), np.random.default_rng(1).integers(-99, 99, (300, 16)), np.zeros((40, 3), int)])
def test_tree_covers_its_points(points):
    order, levels = cover_tree(points)
    assert sorted(order) == list(range(len(points))) and len(levels[0].start) == 1
    placed = points[order].astype(float)
    for level in levels:
        for begin, end, centre, radius in zip(level.start, np.append(level.start[1:], len(points)), level.centre, level.radius):
            assert begin <= centre < end
            assert np.linalg.norm(placed[begin:end] - placed[centre], axis=1).max() <= radius + 1e-9


def test_search_equals_comparing_all(spark):
    points = np.concatenate([clustered(5000), np.zeros((4, 8), int)])
    ids = np.random.default_rng(5).permutation(len(points)) * 7 - 900
    data = frame(spark, points, ids)
    found = highest_products(data, data.where("id % 50 = 0"), 5)
    assert sorted(map(tuple, found.collect())) == plain_products(ids, points, ids % 50 == 0, 5)


def test_search_leaves_out_far_nodes():
    data, _ = Side.of(np.arange(2000), clustered(2000))
    queries, _ = Side.of(np.arange(50), data.points[::40])
    products = queries.points @ data.points.T
    worst = np.sort(products, axis=1)[:, -6]
    met = np.zeros(products.shape, bool)
    for own, at in open_pairs(queries, data, worst):
        met[own, at] = True
    assert met[products >= worst[:, None]].all()
    assert met.mean() < 0.5


def test_search_with_few_rows(spark):
    few = frame(spark, [[1, 2], [1, 2], [-5, 0]], [1, 2, 3])
    found = sorted(map(tuple, highest_products(few, few.where("id = 1")).collect()))
    assert found == [(1, 1, 2, 5), (1, 2, 3, -5)]
    assert highest_products(few, few.where("id > 9")).count() == 0
    assert highest_products(few.limit(0), few).count() == 0


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, [0.25])]
    whole = whole_vectors(spark.createDataFrame(rows, "id long, vector array<float>"), "vector", 256)
    assert sorted(map(tuple, whole.collect())) == [(1, [128, -1]), (6, [64, 0])]


def plain_codebooks(points, parts, entries, rounds):
    cut = np.split(points, parts, axis=1)
    books = [part[:entries].copy() for part in cut]
    for _ in range(rounds):
        for part, book in zip(cut, books):
            nearest = ((part[:, None] - book) ** 2).sum(2).argmin(1)
            for entry in set(nearest.tolist()):
                own = part[nearest == entry]
                book[entry] = own.sum(0) // len(own)
    return np.stack(books), np.stack([((p[:, None] - b) ** 2).sum(2).argmin(1) for p, b in zip(cut, books)], 1)


def test_codes_equal_plain_rounds(spark):
    points = clustered(6000, width=8, groups=40)
    books, codes = plain_codebooks(points, 4, 16, 6)
    vectors = frame(spark, points).repartition(5)
    fitted = fit_codebooks(vectors, 4)
    assert (fitted == books).all()
    coded = encode(vectors.selectExpr("id", "vector", "'kept' AS codes_", "1.5D AS error"), fitted).toPandas().sort_values("id")
    assert [list(code) for code in coded.codes] == codes.tolist()
    restored = np.concatenate([book[codes[:, i]] for i, book in enumerate(books)], axis=1)
    assert coded.error.tolist() == ((points - restored) ** 2).sum(1).tolist()


def test_whole_nodes_are_assigned_rightly():
    points = clustered(3000, width=2, groups=200)
    order, levels = cover_tree(points)
    for seed in range(5):
        entries = points[np.random.default_rng(seed).integers(0, len(points), 16)]
        found = assign(points[order], levels, entries)
        assert found.tolist() == ((points[order][:, None] - entries) ** 2).sum(2).argmin(1).tolist()


def test_codes_of_few_and_no_rows(spark):
    few = frame(spark, [[3, 4], [3, 4], [-3, 1]])
    books = fit_codebooks(few, 2)
    assert books.shape == (2, 3, 1)
    assert encode(few, books).toPandas().error.tolist() == [0, 0, 0]
    none = fit_codebooks(few.limit(0), 2)
    assert none.size == 0 and encode(few.limit(0), none).count() == 0
    assert len(codebook_digest(none)) == 64
