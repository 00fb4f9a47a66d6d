"""Token counts, segmentations, mixing and web captures on small made-up rows."""

import gzip
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from textsift.llm.mixing import mix_sources, share_targets
from textsift.llm.segmentation import LONG_WORD, SPACED_WORD, Vocabulary, decode_pieces, sample_segmentations, segment_group, spaced_words
from textsift.llm.token_cache import count_tokens
from textsift.llm.warc import derivative_records, derive, plain_text, uncompressed, warc_bytes
from textsift.llm.words import mix

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no piece_bpe_32k.model")
TEXTS = ["the cat", None, "", " ", "日本 <s> é\x00", "the cat", "a  b\n\nc", "x" * 500]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(TEXTS)], "doc_id long, text string, text_digest string")


@needs_model
def test_counts_match_the_library_and_are_kept(spark, docs, scratch):
    processor = SentencePieceProcessor(model_file=MODEL)
    want = [(i, len((t or "").encode()), len(processor.encode(t or ""))) for i, t in enumerate(TEXTS)]
    for _ in range(2):
        assert sorted(map(tuple, count_tokens(docs, MODEL, f"{scratch}/cache").collect())) == want
        assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for t in TEXTS})
    assert count_tokens(docs.limit(0), MODEL, f"{scratch}/empty").collect() == []


@needs_model
def test_segmentations_differ_and_decode_to_the_text(docs):
    found = sample_segmentations(docs, MODEL, samples=3)
    by_id = defaultdict(set)
    for row in found.collect():
        by_id[row.id].add(tuple(row.pieces))
    assert len(by_id[0]) == 3 and by_id[1] == by_id[2] == {()}
    assert found.count() == sum(map(len, by_id.values()))
    assert {(r.id, r.text) for r in decode_pieces(found, MODEL).collect()} == {(i, t or "") for i, t in enumerate(TEXTS)}


@needs_model
def test_pieces_go_to_spark_as_arrow_arrays(docs):
    """Turned into Python lists first, they would take almost as long as finding them."""
    plan = sample_segmentations(docs, MODEL)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "MapInPandas" not in plan


@needs_model
def test_long_words_are_parted_where_no_piece_crosses():
    vocabulary = Vocabulary(MODEL)
    processor = SentencePieceProcessor(model_file=MODEL)
    pieces = {processor.id_to_piece(i).replace("▁", " ") for i in range(processor.get_piece_size())}
    for word in (" " + "therestinationing漢字" * 60, "語" * 700, " " * 450, " " + "abcabd" * 200 + "é"):
        parts = vocabulary.parts(word)
        assert "".join(parts) == word
        at = 0
        for part in parts[:-1]:
            at += len(part)
            assert len(part) >= LONG_WORD
            assert not any(word[a:b] in pieces for a in range(max(at - 20, 0), at) for b in range(at + 1, at + 20))


@needs_model
def test_pieces_are_drawn_anywhere_in_a_text_without_spaces():
    """Around the 200th character, samples have pieces across the same places of the repeated word as near the start."""
    text = "interestingly" * 40
    found = segment_group([text] * 60, mix(np.arange(60, dtype=np.uint64)), Vocabulary(MODEL), 2)
    processor, crossed = SentencePieceProcessor(model_file=MODEL), set()
    for path in (path for own in found for path, _, _ in own):
        pieces = [processor.id_to_piece(i) for i in path.tolist()]
        assert "".join(pieces) == "▁" + text
        ends = np.cumsum([len(piece) for piece in pieces])
        crossed |= set(range(1, len(text) + 1)) - set(ends.tolist())
    early, late = ({at % 13 for at in range(start, start + 13) if at in crossed} for start in (13, 195))
    assert late == early and len(late) >= 10


@needs_model
def test_samples_have_the_probabilities_of_drawing_without_replacement():
    n = 6000
    found = segment_group(["the at"] * n, mix(np.arange(n, dtype=np.uint64)), Vocabulary(MODEL), 2)
    chance = {tuple(path): np.exp(log) for own in found for path, log, _ in own}
    assert sum(chance.values()) == pytest.approx(1, abs=0.01)
    first, second = (Counter(tuple(own[i][0]) for own in found) for i in range(2))
    for path, p in chance.items():
        assert first[path] / n == pytest.approx(p, abs=0.025)
        later = sum(q * p / (1 - q) for other, q in chance.items() if other != path)
        assert second[path] / n == pytest.approx(later, abs=0.025)


def test_excess_is_shared_by_weight(spark):
    rows = [("a", 100, 3.0), ("b", 1000, 1.0), (None, 1000, 2.0), ("empty", 0, 5.0)]
    found = share_targets(spark.createDataFrame(rows, "source string, size long, weight double"), 1100.0)
    got = {r.source: r.target for r in found.collect()}
    assert got == pytest.approx({"a": 200.0, "b": 300.0, None: 600.0, "empty": 0.0})


def test_mix_takes_what_is_wanted(spark):
    rows = [(i, " ".join(["word"] * (i % 90)) if i % 50 else None, [None, "a", "b", "b"][i % 4], 1) for i in range(800)] + [(3, "x y", "a", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight long")
    weights = spark.createDataFrame([(None, 1.0), ("a", 3.0), ("b", 2.0)], "source string, weight double")
    taken, schedule = mix_sources(docs, weights)
    found = taken.collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in found)
    total = Counter()
    for r in found:
        total[r.source, r.source_size, r.target] += r.taken
    for (_, _, target), words in total.items():
        assert abs(words - target) <= 200
    parts = schedule.collect()
    assert sum(r.end_word - r.first_word for r in parts) == sum(total.values())
    # any stretch of the schedule has the sources' proportions
    source = {r.id: r.source for r in found}
    half = max(r.slot for r in parts) / 2
    early = Counter()
    for r in parts:
        early[source[r.id]] += (r.end_word - r.first_word) * (r.slot < half)
    for (name, _, _), words in total.items():
        assert early[name] == pytest.approx(words / 2, rel=0.05)
    again = mix_sources(docs.repartition(3), weights)[0].collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    assert mix_sources(docs.limit(0), weights)[0].collect() == []


def test_small_sources_get_their_target(spark):
    rows = [(i, " ".join(["word"] * 20), f"s{i:03}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = docs.select("source", F.lit(1.0).alias("weight"))
    found = mix_sources(docs, weights, repeat=2.0)[0].collect()
    # each has a single block, wanted twice; the schedule may be one turn off
    assert all(r.target == 40 and r.taken >= 20 for r in found)
    assert sum(r.taken for r in found) > 0.95 * 8000


PAGE = """<html lang="en"><head><title>A &amp; B</title><style>p{}</style></head><body><script>x="</p>";</script>
<p title="1 > 0">One<br>two &lt;3</p><!-- no --><a href="/next">more</a> words</body></html>"""


def test_derivatives_refer_to_their_response(spark):
    body = gzip.compress(PAGE.encode("latin-1"))
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nContent-Encoding: gzip\r\nX-Own: yes\r\n\r\n" + body
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Payload-Digest": "sha1:ABC"}
    rows = [(1, headers, block), (2, {"WARC-Type": "request"}, block), (3, None, None), (4, headers, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\n<p>\r\n2\r\nhi\r\n0\r\n\r\n")]
    responses = spark.createDataFrame(rows, "page_id long, headers map<string,string>, block binary")
    found = {(r.id, r.headers["WARC-Type"]): r for r in derivative_records(responses, "page_id").collect()}
    assert set(found) == {(i, kind) for i in (1, 3, 4) for kind in ("metadata", "conversion")}
    text, about = found[1, "conversion"], found[1, "metadata"]
    assert bytes(text.block).decode() == "One\ntwo <3\nmore words" and bytes(found[4, "conversion"].block) == b"hi"
    for record in (text, about):
        assert record.headers["WARC-Refers-To"] == "<urn:uuid:1>" and record.headers["WARC-Source-Payload-Digest"] == "sha1:ABC"
        assert record.headers["Content-Length"] == str(len(record.block))
    fields = bytes(about.block).decode().split("\r\n")
    assert {"title: A & B", "language: en", "outlink: /next", "http-header-x-own: yes", f"conversion-record: {text.headers['WARC-Record-ID']}"} <= set(fields)
    assert warc_bytes({"WARC-Type": "metadata"}, b"x") == b"WARC/1.1\r\nWARC-Type: metadata\r\n\r\nx\r\n\r\n"
    assert plain_text("a <") == "a <"


def test_damaged_and_unknown_encodings():
    text = " ".join(str(i * i) for i in range(3000)).encode()
    packed, bare = gzip.compress(text), zlib.compressobj(wbits=-15)
    assert uncompressed(packed, "gzip") == (text, None) == uncompressed(zlib.compress(text), "deflate")
    assert uncompressed(bare.compress(text) + bare.flush(), "deflate") == (text, None)
    assert uncompressed(packed + packed, "x-gzip") == (text * 2, None) and uncompressed(gzip.compress(packed), "gzip, gzip") == (text, None)
    # bodies cut and overwritten for the test
    for broken in (packed[: len(packed) // 2], packed[: len(packed) // 2] + b"\xff" * 2000):
        found, problem = uncompressed(broken, "gzip")
        assert problem == "damaged gzip" and len(found) > len(text) // 4 and text.startswith(found[: len(text) // 4])
    assert uncompressed(b"<p>plain", "gzip") == (b"<p>plain", "not gzip")
    assert uncompressed(b"\x0b\x02", "br") == (b"", "unknown encoding br") and uncompressed(b"", "br") == (b"", None)


def test_metadata_keeps_the_sources_headers():
    headers = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-IP-Address": "192.0.2.1", "WARC-Truncated": "length", "Content-Length": "9"}
    about, text = derive(headers, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: br\r\n\r\n\x0b\x02\x80")
    fields = about[1].decode().split("\r\n")
    assert {"source-ip-address: 192.0.2.1", "source-truncated: length", "source-content-length: 9", "body-problem: unknown encoding br"} <= set(fields)
    assert text[1] == b""


def test_words_keep_the_spaces_before_them():
    for text in (" a b", " a  b", " a b ", " ", "  ", " a\0b c", " \0 a", " a\nb c"):
        assert spaced_words(text) == SPACED_WORD.findall(text) and "".join(spaced_words(text)) == text


def test_characters_without_a_piece_are_spelled_in_bytes():
    vocabulary = Vocabulary(MODEL)
    text, known = "aé€😀", int(vocabulary.by_length[1][1].max())
    spelled = vocabulary.spell(np.array([known, *[-ord(c) - 1 for c in text], known], np.int32)).tolist()
    assert spelled == [known, *[vocabulary.bytes[b] for b in text.encode()], known]
