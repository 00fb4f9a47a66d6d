"""Spam probabilities from many verdicts, and labels that a classifier doubts."""

from collections import defaultdict
from math import prod

import pytest

from textsift.plans import features, filters


def by_hand(rows, rounds):
    """The same estimates message by message."""
    votes = defaultdict(list)
    for row in set(rows):
        votes[row.msg_id] += [(s, v) for s, v in ((row.filter_version, row.prediction), (None, row.label)) if v in (0.0, 1.0)]
    votes = {i: v for i, v in votes.items() if v}
    p = {i: sum(x for _, x in v) / len(v) for i, v in votes.items()}
    for _ in range(rounds):
        prior, rates = sum(p.values()) / len(p), {}
        for source in {s for v in votes.values() for s, _ in v}:
            cast = [(p[i], x) for i, v in votes.items() for s, x in v if s == source]
            hit = (1 + sum(q for q, x in cast if x)) / (2 + sum(q for q, _ in cast))
            rates[source] = hit, (1 + sum(1 - q for q, x in cast if x)) / (2 + sum(1 - q for q, _ in cast))
        for i, v in votes.items():
            a, b = (start * prod(rates[s][k] if x else 1 - rates[s][k] for s, x in v) for k, start in ((0, prior), (1, 1 - prior)))
            p[i] = a / (a + b)
    return {i: (len(v), p[i]) for i, v in votes.items()}


def test_consensus_matches_message_by_message_estimates(spark, odd, sf0001, scratch):
    for root, rounds in ((odd, 0), (odd, 3), (sf0001, 12)):
        found = filters.consensus_spam_labels(spark, root, rounds, f"{scratch}/rates").collect()
        want = by_hand(filters.filter_scores(spark, root).collect(), rounds)
        assert len(found) == len(want)
        assert all((r.n_votes, r.spam_probability) == (want[r.msg_id][0], pytest.approx(want[r.msg_id][1], abs=1e-9)) for r in found)
    rates = spark.read.parquet(f"{scratch}/rates").collect()
    assert "reviewers" in {r.source for r in rates} and all(0 < r.false_alarm < r.hit < 1 for r in rates)


def test_word_count_report(spark, sf0001, scratch):
    scored = features.word_count_baseline(spark, sf0001, f"{scratch}/report").collect()
    spam, ham = ([r for r in scored if r.label == label] for label in (1.0, 0.0))
    won = [(a.log_odds > b.log_odds) + (a.log_odds == b.log_odds) / 2 for a in spam for b in ham]
    report = spark.read.parquet(f"{scratch}/report").first()
    assert report.auc == pytest.approx(sum(won) / len(won))
    assert report.spam_recall == pytest.approx(sum(r.prediction for r in spam) / len(spam))
    assert report.ham_recall == pytest.approx(sum(1 - r.prediction for r in ham) / len(ham))
