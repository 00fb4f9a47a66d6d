"""Physical plans: broadcasts where sizes are known, pushdown, pruning, no Python workers."""

import contextlib
import io

from textsift.plans import cars, corpus, inbound
from textsift.operators.ranges import range_join_count


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_range_join_broadcasts_small_side(spark):
    p = plan(range_join_count(spark, 10_000_000, 1040))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p


def test_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan(cars.low_mpg_filter(spark, sf001).select("car"))
    assert "PushedFilters: [IsNotNull(mpg), LessThan(mpg,18.0)]" in p
    p = plan(corpus.line_scan(spark, sf001))
    assert "PushedFilters: [IsNotNull(line_no), Not(EqualTo(line_no,1))]" in p


def test_scoring_is_jvm_only_with_one_text_shuffle(spark, sf001):
    p = plan(inbound.score_messages(spark, sf001))
    assert "BroadcastHashJoin" in p
    assert "Python" not in p and "ArrowEval" not in p
    assert p.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<msg_id:bigint,text:string>" in p
