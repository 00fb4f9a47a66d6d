"""Corpus preparation: label, extract, split, partition by class.

All of it is a single narrow pass over the record lines (no shuffle): each
record's label, text and split depend only on the record itself, so the
result does not depend on row order and scales with the number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.functions.text import (
    SPAM_MARKER,
    field_label,
    first_field,
    last_nonempty_field,
    length_split,
    marker_label,
    utf16_length,
)

KEY = ["file_name", "line_no"]


def label_records(records: DataFrame, marker: str = SPAM_MARKER, mode: str = "line") -> DataFrame:
    """Records with ``text``, ``label`` and ``split`` columns.

    ``mode="line"`` labels by searching the whole line for ``marker`` (the
    corpus convention, which also flags ham messages that mention spam);
    ``mode="field"`` labels by the class field instead.
    """
    if mode == "line":
        label = marker_label("value", marker)
    elif mode == "field":
        label = field_label(first_field("value"), marker)
    else:
        raise ValueError(f"unknown labelling mode {mode!r}")
    text = last_nonempty_field("value")
    return records.select(
        *KEY,
        text.alias("text"),
        label.alias("label"),
        length_split(text).alias("split"),
    )


def message_text(records: DataFrame) -> DataFrame:
    """Records with their last non-empty tab field as ``text``."""
    return records.select(*KEY, last_nonempty_field("value").alias("text"))


def marker_labels(records: DataFrame, marker: str = SPAM_MARKER) -> DataFrame:
    """Records with their whole-line marker label."""
    return records.select(*KEY, marker_label("value", marker).alias("label"))


def length_holdout(records: DataFrame) -> DataFrame:
    """Records with UTF-16 text length and length-based split."""
    text = last_nonempty_field("value")
    return records.select(
        *KEY, utf16_length(text).alias("text_length"), length_split(text).alias("split")
    )


def class_partition(labelled: DataFrame, class_label: float = 1.0) -> DataFrame:
    """The labelled records of one class."""
    return labelled.where(F.col("label") == F.lit(float(class_label))).select(
        *KEY, "text", "split"
    )


def test_split_union(labelled: DataFrame) -> DataFrame:
    """Spam test records followed by ham test records; every row kept."""
    test = labelled.where(F.col("split") == "test").select(*KEY, "text", "label")
    spam = test.where(F.col("label") == 1.0)
    ham = test.where(F.col("label") == 0.0)
    return spam.unionAll(ham)


def label_conflicts(records: DataFrame, marker: str = SPAM_MARKER) -> DataFrame:
    """Records whose whole-line marker label disagrees with their class field."""
    cls = first_field("value")
    out = records.select(
        *KEY,
        cls.alias("class_field"),
        marker_label("value", marker).alias("marker_label"),
        field_label(cls, marker).alias("field_label"),
    )
    return out.where(F.col("marker_label") != F.col("field_label"))


def split_counts(labelled: DataFrame) -> DataFrame:
    """Records per (split, label); one partial aggregate per task, then a tiny merge."""
    return labelled.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))


def cached_split_counts(labelled: DataFrame) -> DataFrame:
    """Keep train and test sets for repeated passes, count them, release them.

    The two sets are persisted (memory, then disk) while their counts are
    taken, then unpersisted; the counts come back as a small local table so
    the result stays valid after the working sets are gone.
    """
    train = labelled.where(F.col("split") == "train").persist()
    test = labelled.where(F.col("split") == "test").persist()
    try:
        counts = split_counts(train).unionByName(split_counts(test)).collect()
    finally:
        train.unpersist()
        test.unpersist()
    spark = labelled.sparkSession
    return spark.createDataFrame(counts, "split string, label double, n bigint")
