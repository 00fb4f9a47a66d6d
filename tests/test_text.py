"""Line parsing, labelling, UTF-16 length and tokenisation on hand-made rows."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textsift.functions.text import last_nonempty_field, length_split, marker_label, tokens, utf16_length
from textsift.operators.corpus import label_conflicts, label_records
from textsift.sources.lines import record_lines

# Made-up corpus lines covering the parsing rules.
LINES = [
    ("ham\tsee you", "see you", 0.0, 7, "train"),
    ("spam\twin cash", "win cash", 1.0, 8, "test"),
    ("ham\tcall later", "call later", 0.0, 10, "train"),
    ("ham\tis it spam", "is it spam", 1.0, 10, "train"),
    ("SPAM\tfree gift", "free gift", 0.0, 9, "test"),
    ("ham\tone\ttwo", "two", 0.0, 3, "train"),
    ("ham\t", "ham", 0.0, 3, "train"),
    ("no tab here", "no tab here", 0.0, 11, "train"),
    ("ham\thello \U0001F600", "hello \U0001F600", 0.0, 8, "test"),
    ('ham\t"open', '"open', 0.0, 5, "train"),
    ("\t\t", "", 0.0, 0, "train"),
    ("", "", 0.0, 0, "train"),
]


def test_line_rules(spark):
    df = spark.createDataFrame([(v,) for v, *_ in LINES], "value string")
    got = df.select(
        last_nonempty_field("value").alias("text"),
        marker_label("value").alias("label"),
        utf16_length(last_nonempty_field("value")).alias("n"),
        length_split(last_nonempty_field("value")).alias("split"),
    ).collect()
    for (_, text, label, n, split), row in zip(LINES, got):
        assert (row.text, row.label, row.n, row.split) == (text, label, n, split)


def test_headers_and_carriage_returns(spark):
    rows = [
        ("a.tsv", 1, "class\tmessage\r"),
        ("a.tsv", 2, "ham\thi\r"),
        ("a.tsv", 3, "\r"),
        ("a.tsv", 4, "spam\twin\r\r"),
        ("b.tsv", 1, "v1\tv2"),
        ("b.tsv", 2, "ham\tok"),
        ("b.tsv", 3, ""),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = {(r.file_name, r.line_no): r.value for r in record_lines(df).collect()}
    assert got == {
        ("a.tsv", 2): "ham\thi",
        ("a.tsv", 3): "",
        ("a.tsv", 4): "spam\twin\r",
        ("b.tsv", 2): "ham\tok",
        ("b.tsv", 3): "",
    }
    labelled = {(r.file_name, r.line_no): (r.text, r.label) for r in label_records(record_lines(df)).collect()}
    assert labelled[("a.tsv", 3)] == ("", 0.0)
    assert labelled[("a.tsv", 4)] == ("win\r", 1.0)


def test_label_conflicts(spark):
    df = spark.createDataFrame(
        [("f", 2, "ham\tis it spam"), ("f", 3, "SPAM\tfree gift"), ("f", 4, " spam \tx"), ("f", 5, "spam\tok")],
        "file_name string, line_no bigint, value string",
    )
    got = {r.line_no: (r.class_field, r.marker_label, r.field_label) for r in label_conflicts(df).collect()}
    assert got == {2: ("ham", 1.0, 0.0), 3: ("SPAM", 0.0, 1.0)}


TOKEN_CASES = [
    ("Hi  THERE, you!", ["hi", "", "there,", "you!"]),
    (" lead", ["", "lead"]),
    ("trail  ", ["trail"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\nc", ["a", "b", "c"]),
    ("x y", ["x y"]),
    ("İ", ["i̇"]),
    ("ΟΔΟΣ", ["οδος"[:-1] + "ς"]),
    (None, [""]),
]


def test_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "text string")
    got = [r.t for r in df.select(tokens("text").alias("t")).collect()]
    assert got == [want for _, want in TOKEN_CASES]


def _py_last_field(v: str) -> str:
    fields = [f for f in v.split("\t") if f != ""]
    return fields[-1] if fields else ""


def _py_utf16(v: str) -> int:
    return len(v.encode("utf-16-be")) // 2


def _py_tokens(v: str) -> list[str]:
    low = v.lower()
    parts = re.split("[ \t\n\r\f\x0b]", low)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if low and not low.strip(" \t\n\r\f\x0b"):
        return []
    return parts


ALPHABET = st.sampled_from(list("ab \t\n\r\x0bS \U0001F600é"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=20))
def test_properties_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        last_nonempty_field("v").alias("f"), utf16_length("v").alias("n"), tokens("v").alias("t")
    ).collect()
    for v, r in zip(values, got):
        assert r.f == _py_last_field(v)
        assert r.n == _py_utf16(v)
        assert r.t == _py_tokens(v)


def test_spark_lowercase_is_full_mapping(spark):
    row = spark.range(1).select(F.lower(F.lit("İΣ AΣ")).alias("l")).first()
    assert row.l == "İΣ AΣ".lower()
