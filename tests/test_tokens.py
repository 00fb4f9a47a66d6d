"""Token counts, vocabulary and per-class rankings against brute force."""

import random
from collections import Counter

from textsift.operators.tokens import approx_distinct_tokens, top_tokens_per_class, vocabulary


def _docs(seed=1, n=300):
    # Made-up documents over a small alphabet so counts tie often.
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["", "Ab", "ab"]
    return [(float(rnd.random() < 0.3), " ".join(rnd.choice(words) for _ in range(rnd.randint(0, 12)))) for _ in range(n)]


def _py_tokens(text):
    parts = text.lower().split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if text and not text.strip(" ") else parts


def test_sharded_top_k_is_exact(spark):
    rows = _docs()
    df = spark.createDataFrame(rows, "label double, text string")
    for shards in (1, 3, 64):
        got = [(r.label, r.rank, r.token, r.n) for r in top_tokens_per_class(df, k=7, shards=shards).collect()]
        want = []
        for label in (0.0, 1.0):
            c = Counter(t for lab, text in rows if lab == label for t in _py_tokens(text))
            best = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:7]
            want += [(label, i + 1, t, n) for i, (t, n) in enumerate(best)]
        assert sorted(got) == sorted(want)


def test_vocabulary_and_distinct_estimate(spark):
    rows = _docs(seed=2)
    df = spark.createDataFrame(rows, "label double, text string")
    c = Counter(t for _, text in rows for t in _py_tokens(text))
    got = {r.token: r.n for r in vocabulary(df, min_count=5).collect()}
    assert got == {t: n for t, n in c.items() if n >= 5}
    est = approx_distinct_tokens(df).first().distinct_tokens
    assert abs(est - len(c)) <= 0.05 * len(c)
