"""Token counts kept by content digest, so that a text is only encoded the first time it is seen.

The cache is a Parquet table of text digest, tokenizer digest and count. A run
joins the digests of its texts to it, encodes each missing text once however
many copies there are, and appends those counts. Counts never change for a pair
of digests, so a run that stops halfway or writes twice leaves the cache right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.llm.stages import staged
from textsift.session import broadcast_if_few

CACHE_SCHEMA = "text_digest binary, tokenizer_digest string, n_tokens long"


def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function that counts tokens as the library of a tokenizer file does, without begin, end or other added tokens.

    ``.json`` files are read by ``tokenizers``, ``.model`` files by ``sentencepiece``.
    """
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(found.ids) for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(processor.encode(text)) for text in texts]
    raise ValueError(f"not a tokenizer file: {path}")


def tokenizer_digest(path: str) -> str:
    """Identifies the tokenizer's version: the SHA-256 of its file."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    cache: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """``id, n_bytes, n_tokens`` of every row's whole text, by way of the cache at folder ``cache``.

    ``normalise`` maps texts that surely have equal counts to one form, such as
    lower case for a tokenizer that ignores case; by default texts are taken as they
    are. A null text is an empty one, with 0 bytes and 0 tokens. Repeated rows each
    give a row. The tokenizer's file must be at the same path on every executor.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), normalise(text).alias("content"))
    rows = rows.withColumn("text_digest", F.unhex(F.sha2("content", 256)))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer_digest") == version)
        return counts.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = token_counter(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"text_digest": batch.text_digest, "tokenizer_digest": version, "n_tokens": count(list(batch.content))})

    missing = rows.select("text_digest").distinct().join(stored(), "text_digest", "left_anti")
    # with few misses this sends their texts alone through the shuffle that finds one copy of each
    texts = rows.select("text_digest", "content").join(broadcast_if_few(missing), "text_digest", "left_semi")
    texts.dropDuplicates(["text_digest"]).mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    # read back from files, the counts are shuffled for the join itself, where Spark can split a text with very many copies
    known = staged(stored(), "token-counts")
    return rows.select("id", "n_bytes", "text_digest").join(known, "text_digest", "left").select("id", "n_bytes", "n_tokens")
