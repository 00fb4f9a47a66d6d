"""Per-word-weight scoring equals scoring the mean-vector features directly."""

import pytest
from pyspark.sql import functions as F

from textsift.operators.inbound import campaigns
from textsift.operators.scoring import load_model, score
from textsift.plans import features
from textsift.sources.tables import read_table


def test_word_weights_match_feature_dot_product(spark, sf001):
    model = load_model(read_table(spark, sf001, "classifier_models"), "sms-lr-2026-06")
    feats = features.corpus_feature_table(spark, sf001).where(F.col("split") == "test")
    direct = {(r.file_name, r.line_no): r.margin for r in score(feats, model).collect()}
    by_words = {(r.file_name, r.line_no): r.margin for r in features.score_test_split(spark, sf001).collect()}
    assert direct.keys() == by_words.keys()
    for k, m in direct.items():
        assert by_words[k] == pytest.approx(m, rel=1e-9, abs=1e-12)


def test_embedding_of_known_and_unknown_tokens(spark):
    from textsift.operators.embed import VectorTable, embed

    # Made-up vocabulary: 'a' is known, 'zz' is not.
    vectors = VectorTable.measure(spark.createDataFrame([("a", [1.0, 2.0])], "word string, vector array<float>"))
    docs = spark.createDataFrame(
        [(1, "a"), (2, "a zz"), (3, "zz"), (4, "   "), (5, "A a")], "id int, text string"
    )
    got = {r.id: (r.n_tokens, r.n_known, r.features) for r in embed(docs, ["id"], vectors).collect()}
    assert got == {
        1: (1, 1, [1.0, 2.0]),
        2: (2, 1, [0.5, 1.0]),
        3: (1, 0, [0.0, 0.0]),
        4: (0, 0, [0.0, 0.0]),
        5: (2, 2, [1.0, 2.0]),
    }


def test_shuffle_join_fallback_gives_same_results(spark, sf0001):
    """Beyond the broadcast limit the word table is joined by shuffle; results do not change."""
    import contextlib
    import dataclasses
    import io

    from textsift.operators.embed import VectorTable, embed
    from textsift.operators.scoring import score_documents
    from textsift.plans import corpus

    vectors = VectorTable.measure(read_table(spark, sf0001, "word_vectors"))
    huge = dataclasses.replace(vectors, est_bytes=10**15)
    model = load_model(read_table(spark, sf0001, "classifier_models"), "sms-lr-2026-06")
    docs = corpus.labelled(spark, sf0001)
    key = ["file_name", "line_no"]
    want_emb = {(r.file_name, r.line_no): r.features for r in embed(docs, key, vectors).collect()}
    want_score = {(r.file_name, r.line_no): r.margin for r in score_documents(docs, key, vectors, [model]).collect()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        emb = embed(docs, key, huge)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            emb.explain()
        assert "BroadcastHashJoin" not in plan.getvalue()
        got_emb = {(r.file_name, r.line_no): r.features for r in emb.collect()}
        got_score = {(r.file_name, r.line_no): r.margin for r in score_documents(docs, key, huge, [model]).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got_emb.keys() == want_emb.keys()
    for k, v in want_emb.items():
        assert got_emb[k] == pytest.approx(v, rel=1e-9, abs=1e-12)
    for k, v in want_score.items():
        assert got_score[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def _same_without_shuffle(found, joined, capsys):
    found.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Aggregate" not in plan
    assert found.dtypes == joined.dtypes
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, joined.collect())) != []


def _odd_messages(spark):
    from textsift.operators.embed import VectorTable

    words = [("win", [1.0, 2.0]), ("now", [0.5, -1.0]), ("hi", [-3.0, 0.0]), ("", [0.25, 0.0])]
    texts = ["Win now win", "hi", "", None, "  ", "win hi x", "x", "now  win"]  # made-up messages
    vectors = VectorTable.measure(spark.createDataFrame(words, "word string, vector array<float>"))
    return spark.createDataFrame(list(enumerate(texts)), "id int, text string"), vectors


def test_embedding_needs_no_shuffle(spark, capsys):
    from textsift.operators.embed import _embed_by_join, embed

    docs, vectors = _odd_messages(spark)
    _same_without_shuffle(embed(docs, ["id"], vectors), _embed_by_join(docs, ["id"], vectors, "text", [], True), capsys)


def test_explaining_needs_no_shuffle(spark, capsys):
    from textsift.operators.scoring import LinearModel, _contributions_by_join, token_contributions

    docs, vectors = _odd_messages(spark)
    model = LinearModel("m", -0.5, (1.0, 0.5))
    _same_without_shuffle(token_contributions(docs, "id", vectors, model), _contributions_by_join(docs, "id", vectors, model), capsys)


def test_corpus_features_need_no_shuffle(spark, sf0001, capsys):
    from textsift.plans.features import corpus_feature_table

    corpus_feature_table(spark, sf0001).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_campaigns_ignore_case_numbers_and_white_space(spark):
    # made-up messages for this test
    sent = [(f"s{i}", f" Win {i}00  now\t", 1.0 if i else None) for i in range(3)] + [(None, "WIN 7 now", 0.0), ("s1", "win 8 now", 0.0)]
    rows = sent + [("s1", "hi", None), ("s2", "hi", None), ("s1", " ", 1.0), ("s2", None, 1.0), ("s3", "alone", 1.0)]
    found = campaigns(spark.createDataFrame(rows, "sender string, text string, label double"), 2).collect()
    assert sorted(map(tuple, found)) == [("hi", 2, 2, None), ("win 0 now", 5, 3, 0.5)]
