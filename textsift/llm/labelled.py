"""Bounded samples of labelled documents for fitting classifiers on one machine."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.llm.stages import text_bytes


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text leaves ``fold`` when divided by ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_text_bytes: int = 200_000,
    id_column: str = "doc_id",
) -> pd.DataFrame:
    """``text`` (bytes) and ``label`` (0 or 1) of about ``max_rows`` labelled documents at most, in a fixed order.

    Rows are taken by a hash of their id, so the same tables give the same
    sample. Texts beyond ``max_text_bytes`` are not used for fitting, which
    bounds the sample in bytes too. Null ids and labels are passed over.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id_column).alias("labelled_id"), (F.col(label) > 0).cast("double").alias("label")
    )
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_column).alias("own_id"), text_bytes().alias("text"))
    texts = texts.where(F.length("text") <= max_text_bytes)
    found = texts.join(F.broadcast(chosen), F.col("own_id") == F.col("labelled_id")).select("own_id", "text", "label")
    return found.toPandas().sort_values(["own_id", "text", "label"], ignore_index=True)[["text", "label"]]
