"""Texts rearranged so that a model learns to fill in their middle.

A text is cut twice, and its middle goes to the end, behind marks for the three parts.
Cuts count code points, while texts are stored as UTF-8. Rather than decode a text, only
its characters of several bytes are looked up: their positions, and the bytes that they
have in excess of one. A cut's byte is then the cut plus the excess before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.llm.stages import text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class WideCharacters:
    """The characters of a UTF-8 text that take more than one byte: ``at`` which code point, and the ``excess`` bytes up to each."""

    def __init__(self, text: bytes):
        self.at = self.excess = np.zeros(0, np.int64)
        self.length = len(text)
        if not text.isascii():
            codes = np.frombuffer(text, np.uint8)
            first = np.flatnonzero(codes >= 0xC0)
            self.excess = np.cumsum(1 + (codes[first] >= 0xE0) + (codes[first] >= 0xF0))
            self.at = first - np.concatenate([[0], self.excess[:-1]])
            self.length -= int(self.excess[-1]) if len(first) else 0

    def byte(self, point: int) -> int:
        """Where the code point number ``point`` begins."""
        before = int(np.searchsorted(self.at, point))
        return point + (int(self.excess[before - 1]) if before else 0)


def rearranged(text: bytes, draws: tuple[int, int, int, int], plain_percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Code points, form, code points of prefix and middle, and the new text, as four random numbers decide."""
    wide = WideCharacters(text)
    if not text or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return wide.length, "plain", None, None, text
    start, end = sorted(draw % (wide.length + 1) for draw in draws[:2])
    a, b = wide.byte(start), wide.byte(end)
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if draws[3] % 100 < suffix_first_percent:
        return wide.length, "spm", start, end - start, suffix + prefix + middle
    return wide.length, "psm", start, end - start, prefix + suffix + middle


def fill_in_middle(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """``id, n, form, prefix_chars, middle_chars, output`` of every row's whole text.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix first) or "plain", the text as
    it is, which texts that are empty or hold a mark always get. Draws come from a hash of
    the seed and the id, so equal rows get equal results and reruns agree. Null texts count
    as empty; a null id is one more id.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            every = zip(batch.text, zip(*(batch[f"draw_{i}"] for i in range(4))))
            found = pd.DataFrame([rearranged(text, own, plain_percent, suffix_first_percent) for text, own in every], columns=names)
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"}).assign(id=batch.id)[["id", *names]]

    chosen = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"), *draws)
    kind = docs.schema[id_column].dataType.simpleString()
    made = chosen.mapInPandas(rows, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = F.split(output, "<[PSM]>", -1)
    prefix, suffix = [F.when(F.col(form) == "psm", part[i]).otherwise(part[3 - i]) for i in (1, 2)]
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, part[3], suffix))
