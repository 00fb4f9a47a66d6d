"""Near-duplicates, shared passages and fingerprints against brute force, on small made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from textsift.llm.components import _contract, connected_components
from textsift.llm.imatch import add_fingerprints, compare, fit_lexicon, likeness
from textsift.llm.passages import common_words, covering, patchwork, remove_passages, run_hashes, seeds, shared_passages, without_words
from textsift.llm.simhash import fingerprint, linked_fingerprints, near_duplicates
from textsift.llm.words import groups_of_word_ids, word_ids


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 5), (101, 100)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_simhash_bits_by_hand():
    hashes = [xxh64_intdigest(t, 42) for t in ("a b c", "b c d", "c d é")]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint("A b\n c D  é".encode()) == want
    assert fingerprint(b" one two ") == xxh64_intdigest("one two", 42) and fingerprint(b" \n") == 0


def test_every_close_pair_is_linked(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(60)]
    for base in values[:40]:
        for distance in (1, 2, 3, 4):
            values.append(base ^ sum(1 << b for b in draw.sample(range(64), distance)))
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    nodes = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for limit in (1, 3, 5):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= limit}
        assert {tuple(r) for r in linked_fingerprints(nodes, limit).collect()} == want


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "a b c d", 1), (3, "A B c d", 1), (9, None, 1), (8, " ", 1), (7, "x y z", 1), (7, "x y z", 1), (None, "q r s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")
    found = sorted((r.id or 0, r.component or 0) for r in near_duplicates(docs).collect())
    assert found == [(0, 0), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_near_duplicates_send_no_table_to_the_driver(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "x y z")], "doc_id long, text string")
    links = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long")
    for found in (near_duplicates(docs), linked_fingerprints(docs.select(F.col("doc_id").alias("fingerprint"))), _contract(links)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_common_words_against_the_table():
    draw = random.Random(2)
    for _ in range(100):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(1, 12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_words(np.array(a), np.array(b)) == table[-1, -1]


def test_shared_passages_are_found_and_cut(spark):
    passage = words(1, 70)
    edited = passage[:30] + ["changed"] + passage[31:]
    rows = [
        (1, " ".join(words(2, 90) + passage + words(3, 80)), 0),
        (2, " ".join(words(4, 40) + edited + words(5, 60)), 0),
        (3, " ".join(passage), 0),
        (4, " ".join(words(6, 40) + passage[:40] + words(7, 60)), 0),
        (5, None, 0),
        (6, "short", 0),
        (None, " ".join(passage), 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut_id long")
    found = shared_passages(docs)
    spans = {(r.id, r.start_word, r.end_word, r.first_id, r.first_start, r.first_end) for r in found.collect()}
    assert spans == {(2, 40, 110, 1, 90, 160), (3, 0, 70, 1, 90, 160)}
    left = {r.doc_id: r.text for r in remove_passages(docs, found, "doc_id").collect()}
    assert left[2] == " ".join(words(4, 40) + words(5, 60)) and 3 not in left
    assert all(left[i] == text for i, text, _ in rows if i not in (2, 3))
    assert shared_passages(docs.limit(0)).collect() == []
    assert without_words(" a b\nc  d ", [(1, 2), (3, 9)]) == " a\nc "


def test_passage_is_found_though_earlier_documents_hold_its_parts(spark):
    passage = words(1, 80)
    parts = [passage[:45], passage[35:]]
    texts = [words(10 + i, 30) + part + words(30 + i, 30) for i, part in enumerate([*parts, passage, *parts, passage])]
    found = shared_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert (5, 30, 110, 2, 30, 110) in {tuple(r)[:6] for r in found}
    assert {r.id for r in found} == {5}


def edit(passage: list[str], share: float, draw: random.Random) -> list[str]:
    """``passage`` with that share of its inner words changed, left out, or followed by a new one."""
    chosen, new = set(draw.sample(range(1, len(passage) - 1), int(share * len(passage)))), words(draw.randrange(10**6, 10**7), len(passage))
    kinds = [lambda i: [new[i]], lambda i: [new[i]], lambda i: [passage[i], new[i]], lambda i: []]
    return [w for i, word in enumerate(passage) for w in (draw.choice(kinds)(i) if i in chosen else [word])]


def test_short_passages_with_many_edits_are_found(spark):
    draw, rows = random.Random(6), []
    for i in range(200):
        passage = words(1000 + i, draw.randint(56, 100))
        for j, own in enumerate([passage, edit(passage, draw.choice([0.02, 0.1, 0.15, 0.18]), draw)]):
            rows.append((i + 1000 * j, " ".join(words(2000 + i + 500 * j, 60) + own + words(4000 + i + 500 * j, 60))))
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.first_id == r.id - 1000 for r in found)
    assert len({r.id for r in found}) >= 190


def test_edited_passages_are_found_though_earlier_documents_hold_their_parts(spark):
    draw, rows = random.Random(8), []
    for i in range(100):
        passage = words(1000 + i, 80)
        for j, own in enumerate([passage[:40], passage[40:], passage, edit(passage, 0.075, draw)]):
            rows.append((i + 1000 * j, " ".join(words(10_000 * (j + 1) + i, 60) + own + words(10_000 * (j + 6) + i, 60))))
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id for r in found} <= {i + 3000 for i in range(100)} and all(r.first_id == r.id - 1000 for r in found)
    assert len({r.id for r in found}) >= 90


def test_patchwork_is_made_of_short_parts():
    at = np.arange(0, 80, 2)
    assert patchwork(at, np.where(at < 40, 1, 2), 50).all()
    assert not patchwork(at, np.full(40, 1), 50).any()
    assert not patchwork(at, np.where(at < 60, 1, 2), 50).any()
    assert not patchwork(at[:0], at[:0], 50).any()


def test_two_passages_near_each_other_are_both_found(spark):
    one, two = words(1, 60), words(2, 60)
    texts = [one + words(3 + i, 50) + two for i in range(2)]
    found = shared_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert {tuple(r)[:6] for r in found} == {(1, 0, 60, 0, 0, 60), (1, 110, 170, 0, 110, 170)}


def test_run_hashes_are_equal_for_equal_runs_only():
    draw = np.random.default_rng(3)
    values = draw.integers(0, 2, 300).astype("<u2")
    for length in (1, 5, 8, 50):
        runs = [tuple(values[i : i + length]) for i in range(len(values) - length + 1)]
        hashes = run_hashes(values, length).tolist()
        assert len(hashes) == len(runs) and len(set(zip(hashes, runs))) == len(set(hashes)) == len(set(runs))


def test_few_passages_cover_all_words():
    draw = random.Random(4)
    for _ in range(300):
        spans = [(a, a + draw.randint(5, 12)) for a in (draw.randrange(60) for _ in range(draw.randrange(12)))]
        known = [(a, a + 15) for a in (draw.randrange(60) for _ in range(draw.randrange(3)))]
        kept = covering(spans, known)
        held = lambda found: {i for a, b in found for i in range(a, b)}
        assert held(kept + known) == held(spans + known)
        assert all(sum(a <= i < b for a, b in kept) <= 2 for i in range(80))


def test_fingerprints_follow_the_edit(spark):
    texts = [words(i, 200) for i in range(30)]
    rows = [(i, " ".join(t), " ".join(t[:140] + texts[i - 1][:60]), " ".join(texts[i - 1])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(98, None, "", " "), (99, "the", "The.", "other")], "doc_id long, text string, edited string, other string")
    lexicon = fit_lexicon(docs)
    found = add_fingerprints(docs, lexicon, {"text": "f", "edited": "g", "other": "h"})
    got = {r.doc_id: r for r in found.withColumns({"near": likeness("f", "g"), "far": likeness("f", "h")}).collect()}
    assert np.mean([got[i].near for i in range(30)]) > 0.3 > 0.1 > np.mean([got[i].far for i in range(30)])
    assert got[98].near == got[98].far == got[99].near == 1.0 and got[99].far == 0.0
    assert compare(got[1].f, got[1].f) == 1.0


def test_word_ids_are_equal_for_equal_words_only(monkeypatch):
    text = (" ".join(words(9, 3000)) + "\té é").encode()
    ids = word_ids(text)
    assert len(ids) == len(text.split()) and len(set(ids.tolist())) == len(set(text.split()))
    monkeypatch.setattr("textsift.llm.words.SLICE_BYTES", 100)
    assert (word_ids(text) == ids).all()


def test_texts_worked_on_together_have_the_seeds_of_each_alone(monkeypatch):
    monkeypatch.setattr("textsift.llm.words.GROUP_BYTES", 400)
    texts = ["", "a b", "a b c d e", "a b c d e f", " x" * 30, "\n", *[" ".join(words(i, 5 * i)) for i in range(20)], ""]
    texts, groups, found = [text.encode() for text in texts], 0, []
    for ids, sizes in groups_of_word_ids(texts):
        own = texts[len(found) : len(found) + len(sizes)]
        assert ids.tolist() == [i for text in own for i in word_ids(text).tolist()]
        owner, *columns = seeds(ids, sizes)
        found += [[column[owner == i].tolist() for column in columns] for i in range(len(sizes))]
        groups += 1
    alone = [[column.tolist() for column in seeds(word_ids(text), np.array([len(word_ids(text))]))[1:]] for text in texts]
    assert found == alone and 1 < groups < len(texts)
    assert [len(at) for at, _, _ in found[:4]] == [0, 0, 1, 1] and all(found[4][2])
