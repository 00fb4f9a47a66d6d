"""Raw export files read back as numbered lines, exactly as stored."""

import os

from pyspark.sql import functions as F

from textsift.plans import corpus
from textsift.sources.lines import read_text_lines, record_lines


def _write_exports(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines, ending in files:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + ending for line in lines))


def test_small_files(spark, scratch):
    # Made-up exports: one with CRLF endings and a blank line, one with LF.
    _write_exports(
        scratch,
        [
            ("a.tsv", ["class\tmessage", "ham\thi", "", "spam\twin  x", '"quoted'], "\r\n"),
            ("b.tsv", ["v1\tv2", "ham\tok", "\t\t"], "\n"),
        ],
    )
    got = {(r.file_name, r.line_no): r.value for r in record_lines(read_text_lines(spark, scratch)).collect()}
    assert got == {
        ("a.tsv", 2): "ham\thi",
        ("a.tsv", 3): "",
        ("a.tsv", 4): "spam\twin  x",
        ("a.tsv", 5): '"quoted',
        ("b.tsv", 2): "ham\tok",
        ("b.tsv", 3): "\t\t",
    }


def test_round_trip_of_the_corpus_table(spark, sf001, scratch):
    """Writing corpus_lines out as files and reading them back gives the same rows."""
    rows = corpus.read_corpus_lines(spark, sf001).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.value))
    _write_exports(scratch, [(f, [v for _, v in sorted(ls)], "\n") for f, ls in by_file.items()])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        back = read_text_lines(spark, scratch)
        assert back.rdd.getNumPartitions() > len(by_file)
        got = sorted((r.file_name, r.line_no, r.value) for r in back.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted((r.file_name, r.line_no, r.value) for r in rows)
    assert back.where(F.col("line_no") == 1).count() == len(by_file)
