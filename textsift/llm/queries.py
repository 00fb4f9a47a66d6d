"""The operators applied to the tables of a training-data folder, with the settings used in production."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.llm.attention_quality import fit_quality, score_quality
from textsift.llm.code_compression import codebook_digest, encode, fit_codebooks
from textsift.llm.cover_search import highest_products
from textsift.llm.cover_tree import whole_vectors
from textsift.llm.fill_in_middle import fill_in_middle, restored
from textsift.llm.labelled import held_out
from textsift.llm.mixing import mix_sources
from textsift.llm.passages import shared_passages
from textsift.llm.quality_rules import accepted, quality_counts, safe_levels
from textsift.llm.segmentation import sample_segmentations
from textsift.llm.simhash import near_duplicates
from textsift.llm.stages import small_batches, staged
from textsift.llm.token_cache import count_tokens
from textsift.llm.toxicity import fit_toxicity, toxic_probability
from textsift.session import broadcast_if_few, output_path

CONTEXT_TOKENS = 4_096
ACCEPT_FROM = 0.3  # score from which a classifier's prediction is 1


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the folder's tables, in a session set up for long texts."""
    small_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def piece_model() -> str:
    """The 32k-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the 32k-piece vocabulary, and whether they overrun a context window.

    The cache belongs to the folder, so a second run over it encodes only texts that are new.
    """
    cache = output_path(spark, f"token-counts/{hashlib.sha256(root.encode()).hexdigest()[:16]}")
    counted = count_tokens(table(spark, root, "documents"), piece_model(), cache)
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 and again from 3, over the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), ((F.row_number().over(order) - 1) % 3 + 1).cast("int"))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of one and a half times all words takes from each document."""
    docs = table(spark, root, "documents")
    taken, _ = mix_sources(docs, cycled_weights(docs))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out from fitting."""
    docs, labels, out = table(spark, root, "documents"), table(spark, root, "labels"), held_out("doc_id", 5, 0)
    return _predicted(score_quality(docs, fit_quality(docs, labels.where(~out))), out)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a quarter of the labels is held out from fitting."""
    docs, labels, out = table(spark, root, "documents"), table(spark, root, "labels"), held_out("doc_id", 4, 2)
    score = toxic_probability(fit_toxicity(docs, labels.where(~out)))
    return _predicted(docs.select(F.col("doc_id").alias("id"), score.alias("score")), out)


def _predicted(scored: DataFrame, out: Column) -> DataFrame:
    scored = scored.withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id that it is linked to."""
    found = near_duplicates(table(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document, and whether it passes fixed rules and those fitted to its language.

    The fixed rules ask for 50 words, and that at most half of the words lie in repeated passages.
    """
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    counted = staged(quality_counts(docs), "quality-counts")
    good = labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    levels = safe_levels(counted.join(good, "id"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return counted.select(
        F.col("id").alias("doc_id"),
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        failed.alias("base_failed"),
        (~failed & accepted(levels)).alias("kept"),
    )


def document_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two different sampled segmentations of every document, for training that should not depend on one."""
    return sample_segmentations(table(spark, root, "documents"), piece_model()).withColumnRenamed("id", "doc_id")


def document_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return shared_passages(table(spark, root, "documents")).withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner product with each fiftieth one, in steps of 1/256 a component."""
    vectors = whole_vectors(table(spark, root, "embeddings"), "embedding", 256)
    found = highest_products(vectors, vectors.where("vec_id % 50 = 0"), 5, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight codes of four bits, with its error and that of all embeddings with its label."""
    vectors = whole_vectors(table(spark, root, "embeddings"), "embedding", 4_096).select("vec_id", "label", "embedding")
    books = fit_codebooks(vectors, id_column="vec_id", vector_column="embedding")
    coded = staged(encode(vectors, books, "embedding"), "embedding-codes")
    errors = coded.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    coded = coded.join(broadcast_if_few(errors), F.col("label").eqNullSafe(F.col("own_label")))
    digest = F.lit(codebook_digest(books)).alias("codebooks_sha256")
    return coded.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", digest)


def documents_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, given by digests of the new and the restored text."""
    made = fill_in_middle(table(spark, root, "documents"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")]
    return made.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", *digests)
