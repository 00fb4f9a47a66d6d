"""Classifiers and quality rules on small made-up texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsift.llm.attention_quality import fit_attention, score_quality
from textsift.llm.quality_rules import accepted, binomial_upper_bound, counts, quality_counts, safe_levels
from textsift.llm.toxicity import fit_ftrl, toxic_probability

# Odd rows: nulls, empty and blank texts, a repeated row, a very long text, and columns named like the operators' own.
ODD = [(1, "en", "a b", 1), (None, None, None, 2), (3, "en", "", 3), (4, "de", " \n\t ", 4), (1, "en", "a b", 1), (5, "de", "wort " * 300_000, 5)]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, lang string, text string, score long")


def made_up(bad_word: str, n: int = 400):
    draw = np.random.default_rng(1)
    labels = draw.integers(0, 2, n)
    words = [[f"w{i}" for i in draw.integers(0, 300, 60)] for _ in range(n)]
    for own, label in zip(words, labels):
        if label:
            own[10] = own[40] = bad_word
    return [" ".join(own).encode() for own in words], labels.astype(np.float32)


def test_toxicity_is_learned_with_few_weights(spark, odd):
    texts, labels = made_up("vile")
    weights = fit_ftrl(texts[:300], labels[:300].tolist())
    score = weights.scorer()
    found = np.array([score(t) for t in texts[300:]]) >= 0.5
    assert (found == (labels[300:] == 1)).mean() > 0.9
    assert 0 < len(weights.weights) < 2_000
    scores = [r[0] for r in odd.select(toxic_probability(weights)).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert fit_ftrl([], []).scorer()(b"any text") == 0.5


def test_attention_learns_from_document_labels(spark, odd):
    texts, labels = made_up("#$%&|##$%&|" * 10)
    model = fit_attention(texts[:300], labels[:300])
    found = np.array([model.score(t) for t in texts[300:]]) >= 0.5
    assert (found == (labels[300:] == 1)).mean() > 0.95
    scored = score_quality(odd, model).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert score_quality(odd.limit(0), model).collect() == []


def test_attention_gradient_is_the_slope_of_the_loss():
    from textsift.llm.attention_quality import AttentionModel, passage_features

    model, texts, labels = AttentionModel.random(3), [b"first text" * 300, b"second one"], np.array([1.0, 0.0])
    for name, value in vars(model).items():
        setattr(model, name, value.astype(float))
    bags = [np.concatenate(list(passage_features(t))).astype(float) for t in texts]
    loss = lambda: -np.mean([np.log(p if y else 1 - p) for p, y in zip(map(model.score, texts), labels)])
    for value, slope in zip(vars(model).values(), model.gradients(np.concatenate(bags), np.array([len(b) for b in bags]), labels)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value[at] += 1e-5
        above = loss()
        value[at] -= 2e-5
        assert slope[at] == pytest.approx((above - loss()) / 2e-5, rel=1e-3)
        value[at] += 1e-5


def test_counts_by_hand():
    text = "Größe | a\nb c d b c d\n\nb c d b c d\n \nx".encode()
    # words, characters in words, symbols, repeated lines, lines, words in repeated windows
    assert counts(text) == (16, 20, 1, 1, 4, 12)
    assert counts(b"") == (0, 0, 0, 0, 0, 0)
    assert counts(b"a a a")[-1] == 0 and counts(b"a a a a")[-1] == 4


def test_binomial_bound_is_exact():
    for hits, trials in [(0, 50), (3, 80), (79, 80)]:
        p = binomial_upper_bound(hits, trials, 0.05)
        terms = [1.0]
        for i in range(hits):
            terms.append(terms[-1] * (trials - i) / (i + 1) * p / (1 - p))
        assert sum(terms) * (1 - p) ** trials == pytest.approx(0.05, rel=1e-6)
    assert binomial_upper_bound(5, 5, 0.05) == 1.0 and binomial_upper_bound(0, 0, 0.05) == 1.0


def test_rules_reject_only_where_labels_prove_it_safe(spark, odd):
    good = [(i, "en", " ".join(f"w{i}x{j}" for j in range(60)), True) for i in range(150)]
    few = [(1000 + i, "de", " ".join(f"w{i}x{j}" for j in range(60)), True) for i in range(5)]
    docs = spark.createDataFrame(good + few, "doc_id long, lang string, text string, good boolean")
    measured = quality_counts(docs).join(docs.select(F.col("doc_id").alias("id"), "good"), "id")
    levels = safe_levels(measured)
    assert levels == {"en": 7, "de": 0}
    junk = spark.createDataFrame([(1, "en", "| $ | % " * 50), (2, "de", "| $ | % " * 50), (3, None, "| $")], "doc_id long, lang string, text string")
    kept = {r.id: r.kept for r in quality_counts(junk).select("id", accepted(levels).alias("kept")).collect()}
    assert kept == {1: False, 2: True, 3: True}
    assert quality_counts(odd).count() == len(ODD)
    assert safe_levels(measured.limit(0)) == {}


def test_documents_without_a_language_have_their_own_level(spark):
    good = [(i, None, " ".join(f"w{i}x{j}" for j in range(60)), True) for i in range(150)]
    docs = spark.createDataFrame(good, "doc_id long, lang string, text string, good boolean")
    levels = safe_levels(quality_counts(docs).join(docs.select(F.col("doc_id").alias("id"), "good"), "id"))
    assert levels == {None: 7}
    rows = [(1, None, "| $ | % " * 50), (2, None, good[0][2]), (3, "en", "| $ | % " * 50)]
    counted = quality_counts(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert {r.id: r.kept for r in counted.select("id", accepted(levels).alias("kept")).collect()} == {1: False, 2: True, 3: True}
