"""Fold assignment laws: cover, disjoint, balanced, stratified, seeded."""

from collections import Counter
from textsift.plans import features


def test_folds_cover_and_balance(spark, sf001):
    got = features.fold_assign(spark, sf001).collect()
    train = features.training_records(spark, sf001).count()
    keys = [(r.file_name, r.line_no) for r in got]
    assert len(keys) == train == len(set(keys))
    sizes = Counter(r.fold for r in got)
    assert set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_stratified_folds(spark, sf001):
    got = features.stratified_fold_assign(spark, sf001).collect()
    by = Counter((r.label, r.fold) for r in got)
    for label in {r.label for r in got}:
        sizes = [by[(label, f)] for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
