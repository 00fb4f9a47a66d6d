"""Corpus preparation jobs over raw exported corpus lines.

A record is every line except each file's first (its header). Labels come
from the whole line, text from its last non-empty tab field, and the
train/test split from the UTF-16 length of the text, so every job here is a
single narrow pass with the ``line_no`` filter pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.operators import corpus
from textsift.session import output_path
from textsift.sources.lines import read_corpus_lines, record_lines


def records(spark: SparkSession, root: str) -> DataFrame:
    """Corpus record lines: headers dropped, one trailing carriage return removed."""
    return record_lines(read_corpus_lines(spark, root))


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """``file_name, line_no, text, label, split`` for every record."""
    return corpus.label_records(records(spark, root))


def corpus_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the labelled, split corpus table (replacing any earlier run) and return it."""
    out = out or output_path(spark, "corpus_ingest", root)
    labelled(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def line_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per record line of the corpus exports, values otherwise untouched."""
    return records(spark, root)


def marker_label(spark: SparkSession, root: str, marker: str = "spam") -> DataFrame:
    """Spam (1.0) or ham (0.0) per record from searching the whole line for ``marker``."""
    return corpus.marker_labels(records(spark, root), marker)


def message_text(spark: SparkSession, root: str) -> DataFrame:
    """Each record's message body: its last non-empty tab-separated field."""
    return corpus.message_text(records(spark, root))


def length_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Each record's UTF-16 text length and its length-based train/test split."""
    return corpus.length_holdout(records(spark, root))


def class_partition(spark: SparkSession, root: str, class_label: float = 1.0) -> DataFrame:
    """The labelled records of one class (spam by default) with text and split."""
    return corpus.class_partition(labelled(spark, root), class_label)


def cached_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per split and class, from train and test sets kept for repeated passes."""
    return corpus.cached_split_counts(labelled(spark, root))


def test_split_union(spark: SparkSession, root: str) -> DataFrame:
    """The test set: spam test records followed by ham test records, every row kept."""
    return corpus.test_split_union(labelled(spark, root))


def marker_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Records whose whole-line label disagrees with their class field."""
    return corpus.label_conflicts(records(spark, root))


# DuckDB statement of the labelled corpus records, over a view named corpus_lines.
# Text length is counted in UTF-16 units: code points plus one per non-BMP character.
CORPUS_RECORDS_DUCKDB = r"""
WITH rec AS (
  SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value
  FROM corpus_lines WHERE line_no <> 1
), parsed AS (
  SELECT file_name, line_no, value,
         list_last(string_split(rtrim(value, chr(9)), chr(9))) AS text,
         CAST(CASE WHEN contains(value, 'spam') THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label
  FROM rec
), measured AS (
  SELECT *, CAST(length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS BIGINT)
            AS text_length
  FROM parsed
)
SELECT file_name, line_no, value, text, label, text_length,
       CASE WHEN text_length % 10 < 8 THEN 'train' ELSE 'test' END AS split
FROM measured
"""

LINE_SCAN_DUCKDB = (
    r"SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value FROM corpus_lines WHERE line_no <> 1"
)
CORPUS_INGEST_DUCKDB = f"SELECT file_name, line_no, text, label, split FROM ({CORPUS_RECORDS_DUCKDB})"
MARKER_LABEL_DUCKDB = f"SELECT file_name, line_no, label FROM ({CORPUS_RECORDS_DUCKDB})"
MESSAGE_TEXT_DUCKDB = f"SELECT file_name, line_no, text FROM ({CORPUS_RECORDS_DUCKDB})"
LENGTH_HOLDOUT_DUCKDB = f"SELECT file_name, line_no, text_length, split FROM ({CORPUS_RECORDS_DUCKDB})"
CLASS_PARTITION_DUCKDB = (
    f"SELECT file_name, line_no, text, split FROM ({CORPUS_RECORDS_DUCKDB}) WHERE label = 1.0"
)
CACHED_SPLIT_COUNTS_DUCKDB = (
    f"SELECT split, label, CAST(count(*) AS BIGINT) AS n FROM ({CORPUS_RECORDS_DUCKDB}) GROUP BY split, label"
)
TEST_SPLIT_UNION_DUCKDB = (
    f"SELECT file_name, line_no, text, label FROM ({CORPUS_RECORDS_DUCKDB}) WHERE split = 'test'"
)
MARKER_LABEL_CONFLICTS_DUCKDB = rf"""
SELECT file_name, line_no, class_field, marker_label, field_label FROM (
  SELECT file_name, line_no, split_part(value, chr(9), 1) AS class_field, label AS marker_label,
         CAST(CASE WHEN lower(trim(split_part(value, chr(9), 1), ' ')) = 'spam' THEN 1.0 ELSE 0.0 END AS DOUBLE)
           AS field_label
  FROM ({CORPUS_RECORDS_DUCKDB})
) WHERE marker_label <> field_label
"""
