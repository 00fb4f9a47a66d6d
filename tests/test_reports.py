"""Queries without a SQL statement of their result, checked by their laws and by brute force."""

import pytest

from frames import duck_rows
from textsift.plans import cars, inbound
from textsift.plans.inbound import duckdb_tokens


def test_frequency_rank_orders_counts(spark, sf001):
    ranked = cars.cyl_frequency_rank(spark, sf001).orderBy("position").collect()
    counts = {r.cyl: r.n_wt for r in cars.weight_count_by_cyl(spark, sf001).collect()}
    assert [r.position for r in ranked] == list(range(1, len(counts) + 1))
    assert {r.cyl: r.n_wt for r in ranked} == counts
    ns = [r.n_wt for r in ranked]
    assert ns == sorted(ns, reverse=True)


def test_distinct_token_estimate_within_five_percent(spark, sf001):
    est = inbound.approx_vocabulary_size(spark, sf001).first().distinct_tokens
    exact = duck_rows(sf001, f"SELECT count(DISTINCT t) FROM (SELECT unnest({duckdb_tokens('text')}) AS t FROM inbound_sms)")[0][0]
    assert abs(est - exact) <= 0.05 * exact
