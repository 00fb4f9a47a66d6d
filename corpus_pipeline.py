"""From raw documents to training samples: clean, de-duplicate, mix and segment.

Each stage takes ``(spark, docs, root)``, ``root`` being the folder of the labels,
and returns the documents that go on; the last returns their segmentations.
``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.llm.mixing import mix_sources, word_count
from textsift.llm.passages import remove_passages, shared_passages
from textsift.llm.queries import ACCEPT_FROM, piece_model, table
from textsift.llm.segmentation import sample_segmentations
from textsift.llm.simhash import near_duplicates
from textsift.llm.stages import numbered, staged
from textsift.llm.toxicity import fit_toxicity, toxic_probability


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below the limit. Null and empty texts are scored as texts without a word."""
    weights = fit_toxicity(docs, table(spark, root, "labels"))
    return docs.where(toxic_probability(weights) < ACCEPT_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the first read, of every group with linked SimHash fingerprints.

    Texts without a word, null ones among them, are copies of one another.
    """
    rows, row = numbered(docs, "near-duplicates")
    repeats = near_duplicates(rows, row).where("id <> component").select(F.col("id").alias(row))
    return rows.join(repeats.hint("merge"), row, "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])


def cut_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text.

    A document of which nothing is left goes. One that was empty, or null, stays as it is.
    """
    rows, row = numbered(docs, "passages")
    left = remove_passages(rows, staged(shared_passages(rows, row), "shared"), row).drop(row)
    return left.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else left


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them: each once at least, those of favoured sources up to twice.

    Sources, by code point and null last, are wanted 2, 1.25 and 1.5 times their size, and again
    from 2. Documents without a word are taken once.
    """
    rows, row = numbered(docs, "mix")
    sizes = rows.groupBy("source").agg(F.sum(word_count()).alias("size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1
    wanted = F.greatest("size", F.lit(1)) * F.element_at(F.array(F.lit(2.0), F.lit(1.25), F.lit(1.5)), turn.cast("int"))
    weights = staged(sizes.select("source", "size", wanted.alias("weight")), "weights")
    total, size = weights.agg(F.sum("weight"), F.sum("size")).first()
    taken, _ = mix_sources(rows, weights.drop("size"), repeat=(total or 0) / (size or 1), id_column=row)
    copies = F.greatest(F.lit(1), F.round(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int")
    copies = taken.select(F.col("id").alias("taken_row"), F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    mixed = rows.select(F.struct("*").alias("doc")).join(copies, F.col(f"doc.{row}") == F.col("taken_row"))
    return mixed.select(*[F.col(f"doc.`{name}`") for name in docs.columns])


def segment(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Two different segmentations of every document; one without text has a single, empty one."""
    return sample_segmentations(docs, piece_model()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("mix", mix),
    ("segmentations", segment),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
