"""Corpus line scan: one row per record line, headers dropped, CRLF undone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.functions.text import strip_trailing_cr
from textsift.session import broadcast_if_few
from textsift.sources.tables import read_table

HEADER_LINE_NO = 1


def record_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header (its line 1) and one trailing carriage return.

    Blank lines stay as records with value "". The filter on ``line_no`` is
    pushed into the Parquet scan; nothing is shuffled.
    """
    return lines.where(F.col("line_no") != HEADER_LINE_NO).select(
        "file_name", "line_no", strip_trailing_cr("value").alias("value")
    )


def read_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw corpus-line table under its declared schema."""
    return read_table(spark, root, "corpus_lines")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw export files under ``path`` as ``file_name, line_no, value`` rows.

    Lines are split at ``\\n`` only, so CRLF lines keep their ``\\r`` (removed by
    :func:`record_lines`) and a lone ``\\r`` never splits a line. Line numbers
    are found without a global sort or a whole file in one task: Spark reads
    each file in byte-range splits, keeps line order inside a split, and a
    small table of line counts per (file, split) gives every split its first
    line number.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    # names come percent-encoded, with a plus sign standing for itself
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    tagged = raw.select(
        F.input_file_name().alias("_path"),
        F.input_file_block_start().alias("_start"),
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_row"),
        name.alias("file_name"),
        "value",
    )
    splits = tagged.groupBy("_path", "_start", "_pid").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path", "_start", "_pid", "_first_row", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(broadcast_if_few(splits), ["_path", "_start", "_pid"])
    line_no = F.col("_before") + (F.col("_row") - F.col("_first_row")) + 1
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "value")
