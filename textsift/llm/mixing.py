"""Mixing sources to target weights by a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, then cut into blocks
of equally many words. The mix is a row of slots, each of which takes one block.
Slot ``i`` stands at a point of a golden-ratio sequence; laid over the sources'
cumulative shares, the point names the slot's source. Such points fill any
interval evenly from the start, so every stretch of the mix has the wanted
proportions. A source's slots take its blocks in order, and begin again when
they run out.

All steps are DataFrame operations. Positions within a source are running sums
over many hash ranges, so that one huge source is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsift.llm.stages import staged

# Consecutive Fibonacci numbers; their ratio approaches the golden one, and the products fit a long.
STEP, CYCLE = 1134903170, 1836311903
CELLS = 4096  # into which the span of cumulative shares is cut to look points up
RANGES = 4096  # of hashes, each summed by itself
SLOT_RUN = 65536  # slots that are ranked together
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, total: Column | float, most_repeats: float = 2.0) -> DataFrame:
    """``sources`` with ``target``: ``total`` words shared by ``weight``, none above ``most_repeats`` times its ``size``.

    What a source cannot take is shared among the others by weight, again and
    again until none is above its limit. That ends with one common level of words
    per unit of weight for all sources below their limit, found in one pass over
    the sources in the order in which they reach it. Weights must be above zero.
    """
    sources = sources.withColumn("most", F.col("size") * F.lit(most_repeats)).withColumn("total", F.lit(total).cast("double"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # once a source stays below its limit, all later ones do at the same level
    held = F.when(level * F.col("weight") <= F.col("most"), level)
    levels = sources.withColumn("held", held).withColumn("level", F.first("held", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return levels.withColumn("target", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).drop("most", "total", "held", "level")


def _ranked(rows: DataFrame, group: str, run: str, amount: Column, order: list[Column]) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over earlier rows of the group, ``run`` coming first in the order."""
    rows = rows.withColumn("amount", amount)
    runs = rows.groupBy(group, run).agg(F.sum("amount").alias("run_total"))
    earlier = Window.partitionBy(group).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col(group).alias("g"), F.col(run).alias("r"), F.coalesce(F.sum("run_total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(group, run).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inner", F.coalesce(F.sum("amount").over(within), F.lit(0)))
    placed = placed.join(runs, (F.col(group) == F.col("g")) & (F.col(run) == F.col("r")))
    return placed.withColumn("before", F.col("inner") + F.col("offset")).drop("amount", "inner", "offset", "g", "r")


def _schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """``slot, source_no, turn``: which source each slot takes from, and how often that source had its turn before."""
    # a source's last block is seldom full, so its slots are counted by blocks rather than words
    wanted = F.col("target") / F.col("source_size") * F.ceil(F.col("source_size") / block_words)
    wanted = sources.where("target > 0").select("source_no", wanted.alias("slots"))
    whole = wanted.agg(F.sum("slots")).first()[0] or 0.0
    shares = wanted.select("source_no", (F.col("slots") / F.lit(whole or 1.0)).alias("share"))
    order = Window.orderBy("source_no")
    bounds = shares.withColumn("upto", F.sum("share").over(order)).withColumn("from", F.lag("upto", 1, 0.0).over(order))
    cells = F.sequence(F.floor(F.col("from") * CELLS), F.least(F.floor(F.col("upto") * CELLS), F.lit(CELLS - 1).cast("long")))
    bounds = bounds.withColumn("last", F.lead("source_no").over(order).isNull()).withColumn("cell", F.explode(cells))
    slots = sources.sparkSession.range(round(whole)).withColumnRenamed("id", "slot")
    point = F.pmod(F.pmod(F.col("slot") + 1, F.lit(CYCLE)) * STEP, F.lit(CYCLE)) / F.lit(float(CYCLE))
    slots = slots.withColumn("point", point).withColumn("cell", F.floor(F.col("point") * CELLS))
    found = slots.join(bounds, "cell").where((F.col("point") >= F.col("from")) & ((F.col("point") < F.col("upto")) | F.col("last")))
    found = found.select("slot", "source_no", F.floor(F.col("slot") / SLOT_RUN).alias("run"))
    return _ranked(found, "source_no", "run", F.lit(1), [F.col("slot")]).select("slot", "source_no", F.col("before").alias("turn"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    repeat: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 64,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The mix, as documents and as a schedule.

    ``weights`` has one row per ``source`` (null being a source too) and its
    ``weight`` above zero; documents of other sources are left out. The mix holds
    ``repeat`` times the words of all documents.

    The first table has a row per document: ``id, size, source, source_size,
    target`` and ``taken``, the words that the mix takes from it, repeats counted.
    The second has a row for each part of a document in the mix: ``slot``, ``id``
    and the words ``first_word`` up to, not including, ``end_word``.

    Null and empty texts have size 0 and give nothing. Repeated rows are documents
    of their own. The same rows give the same mix, in whatever order they are read.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text_column).alias("size"), F.xxhash64(text_column).alias("content")
    )
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    known = weights.select(F.col("source").alias("named"), "weight").join(sizes, F.col("named").eqNullSafe(F.col("source")))
    whole = sizes.agg(F.sum("size")).first()[0] or 0
    sources = share_targets(known.select("source", "size", "weight"), whole * float(repeat), most_repeats)
    numbered = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = staged(sources.select(numbered.alias("source_no"), "source", F.col("size").alias("source_size"), "target"), "sources")

    own = sources.withColumnRenamed("source", "named")
    placed = rows.join(own, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    place = F.xxhash64("id", "content", F.lit(seed))
    placed = placed.withColumn("place", place).withColumn("run", F.pmod(F.shiftrightunsigned("place", 20), F.lit(RANGES)))
    tape = _ranked(placed.where("size > 0"), "source_no", "run", F.col("size"), [F.col("place"), F.col("id"), F.col("row")])
    first, last = F.floor(F.col("before") / block_words), F.floor((F.col("before") + F.col("size") - 1) / block_words)
    parts = tape.select("row", "id", "source_no", "before", "size", F.explode(F.sequence(first, last)).alias("block"))

    blocks = F.ceil(F.col("source_size") / block_words)
    turns = _schedule(sources, block_words).join(sources.select("source_no", "source_size"), "source_no")
    turns = turns.where(F.col("turn") < blocks * most_repeats).select("slot", "source_no", (F.col("turn") % blocks).alias("block"))
    start, end = F.col("block") * block_words, (F.col("block") + 1) * block_words
    schedule = parts.join(turns, ["source_no", "block"]).select(
        "slot",
        "id",
        "row",
        (F.greatest(start, F.col("before")) - F.col("before")).alias("first_word"),
        (F.least(end, F.col("before") + F.col("size")) - F.col("before")).alias("end_word"),
    )
    taken = schedule.groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    result = placed.join(taken, "row", "left").select(
        "id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return result, schedule.drop("row")
