"""Filter and sender reviews against plain loops over the same rows."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsift.functions.text import tokens
from textsift.plans import filters, inbound


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def ratio(a, b):
    return a / b if b else None


def test_precision_at_every_threshold(spark, root):
    rows = [r for r in filters.filter_scores(spark, root).collect() if r.label is not None]
    want = {}
    for version in {r.filter_version for r in rows}:
        own = [(r.score, r.label) for r in rows if r.filter_version == version]
        spam = sum(label == 1.0 for _, label in own)
        for at in {score for score, _ in own if score is not None}:
            flagged = [label for score, label in own if score is not None and score > at]
            hits = flagged.count(1.0)
            want[version, at] = (len(flagged), hits, ratio(hits, len(flagged)), ratio(hits, spam), ratio(2 * hits, len(flagged) + spam))
    got = {(r[0], r[1]): tuple(r[2:]) for r in filters.precision_at_threshold(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_disagreement_of_versions(spark, root):
    verdicts, reviews = defaultdict(dict), defaultdict(set)
    for r in filters.filter_scores(spark, root).collect():
        if r.prediction is not None:
            before = verdicts[r.msg_id].get(r.filter_version, 0.0)
            verdicts[r.msg_id][r.filter_version] = max(before, float(r.prediction == 1.0))
        reviews[r.msg_id].add(r.label)
    want = defaultdict(lambda: [0, 0, 0])
    for msg, own in verdicts.items():
        for a in own:
            for b in own:
                if a < b:
                    count = want[a, b, own[a], own[b]]
                    for i, met in enumerate((True, 1.0 in reviews[msg], 0.0 in reviews[msg])):
                        count[i] += met
    got = {tuple(r)[:4]: list(r)[4:] for r in filters.filter_version_disagreement(spark, root).collect()}
    assert got == dict(want)


@pytest.fixture()
def probability(spark, root):
    """A function that scores a text's tokens under a supplied model, word by word."""
    vectors = {r.word: np.array(r.vector, float) for r in spark.read.parquet(f"{root}/word_vectors.parquet").collect()}
    models = {r.model_id: r for r in spark.read.parquet(f"{root}/classifier_models.parquet").collect()}

    def scored(words, model):
        known = [vectors[w] for w in words if w in vectors]
        mean = sum(known) / len(words) if known else np.zeros(50)
        return 1 / (1 + np.exp(-(models[model].intercept + mean @ np.array(models[model].coefficients))))

    scored.models = list(models)
    return scored


def test_senders_that_a_model_misjudges(spark, root, probability):
    rows = spark.read.parquet(f"{root}/reviewed_sms.parquet").where("label IS NOT NULL").select("msg_id", "sender", "label", tokens("text").alias("words"))
    want = defaultdict(lambda: [0, 0])
    for r in {r.msg_id: r for r in rows.collect()}.values():
        want[r.sender][0] += 1
        want[r.sender][1] += (probability(r.words, inbound.DEFAULT_MODEL_ID) > 0.5) == (r.label == 1.0)
    got = {r.sender: (r.n_reviewed, r.n_agreed, r.agreement) for r in inbound.sender_label_agreement(spark, root).collect()}
    assert got == {sender: (n, agreed, agreed / n) for sender, (n, agreed) in want.items()}


def test_mean_scores_by_month(spark, root, probability):
    rows = spark.read.parquet(f"{root}/inbound_sms.parquet").where("sent_at IS NOT NULL")
    rows = rows.select("msg_id", F.date_format("sent_at", "yyyy-MM-01").alias("month"), tokens("text").alias("words")).collect()
    want = defaultdict(list)
    for r in {r.msg_id: r for r in rows}.values():
        for model in probability.models:
            want[model, r.month].append(probability(r.words, model))
    got = {(r.model_id, str(r.month_start)): (r.n_messages, r.mean_probability) for r in inbound.model_drift_by_month(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == (len(own), pytest.approx(np.mean(own))) for k, own in want.items())
