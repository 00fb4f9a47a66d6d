"""Evaluation metrics as distributed aggregates: exact and binned ROC AUC, recall.

Exact AUC is the Mann-Whitney statistic: for every distinct score, the
positives there earn one point per negative scored lower and half a point per
negative tied. Rows are first collapsed to one row per distinct (group,
score) with positive and negative counts (a map-side combine, so a score or
group holding a third of all rows costs nothing extra). The running count of
lower negatives is then computed without ever placing a whole group in one
task: distinct scores are cut into ``buckets`` score ranges by approximate
quantiles, each range gets the total of all lower ranges from a tiny table,
and a window inside each range adds the lower scores of that range. The
per-group tables that are broadcast (score-range bounds, range totals) are
counted first and only broadcast under a fixed row limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsift.session import broadcast_if_few

_CONST_GROUP = "_all"


def _with_groups(df: DataFrame, group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_CONST_GROUP, F.lit(0)), [_CONST_GROUP]


def _counts_by_score(df: DataFrame, g: list[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per (group, distinct score), combined map-side.

    Rows with a null score or another label count nothing but keep their
    group present, so every input group appears in the result.
    """
    valid = F.col(score).isNotNull()
    return df.groupBy(*g, F.col(score).alias("_score")).agg(
        F.count(F.when(valid & (F.col(label) == 1.0), 1)).alias("_p"),
        F.count(F.when(valid & (F.col(label) == 0.0), 1)).alias("_n"),
    )


def sums_before(d: DataFrame, g: list[str], order: Column, columns: list[str]) -> DataFrame:
    """``d`` with ``<column>_before``, the sum of each of ``columns`` over the group's earlier rows.

    ``d`` is sorted by ``g`` and ``order`` into ranges, whose numbers are in ``_range``, so that no
    task holds a whole group. It must be persisted or written, as its ranges are read twice: for
    their totals, and for the running sums inside them.
    """
    totals = d.groupBy(*g, "_range").agg(*[F.sum(c).alias(f"_all_{c}") for c in columns])
    before = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(
        *[F.col(c).alias(f"_of_{i}") for i, c in enumerate(g)],
        F.col("_range").alias("_of_range"),
        *[F.coalesce(F.sum(f"_all_{c}").over(before), F.lit(0)).alias(f"_all_{c}") for c in columns],
    )
    inside = Window.partitionBy(*g, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in columns})
    same = F.col("_range") == F.col("_of_range")
    for i, c in enumerate(g):
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{i}"))
    d = d.join(broadcast_if_few(earlier), same)
    d = d.withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"_all_{c}") for c in columns})
    return d.drop("_of_range", *[f"_of_{i}" for i in range(len(g))], *[f"_all_{c}" for c in columns])


def _rank_sums(d: DataFrame, g: list[str]) -> DataFrame:
    """Per group: U (pairs won, ties half), P and N from per-score counts ``d``, which is sorted into ranges and persisted."""
    won = F.col("_p") * (F.col("_n_before") + F.col("_n") / 2.0)
    return sums_before(d, g, F.col("_score").asc_nulls_first(), ["_n"]).groupBy(*g).agg(
        F.sum(won).alias("_u"), F.sum("_p").alias("n_pos"), F.sum("_n").alias("n_neg")
    )


def _finish(res: DataFrame, g: list[str], df: DataFrame, group_cols: list[str], all_groups: bool) -> DataFrame:
    """Attach groups without scored rows, shape the output and evaluate it.

    The result has one row per group, so it is collected and returned as a
    local table; the intermediate per-score table can then be released.
    """
    spark = df.sparkSession
    res = res.select(
        *g,
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
        ).alias("auc"),
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
    )
    if group_cols:
        if not all_groups:
            res = res.where(F.col("n_pos") + F.col("n_neg") > 0)
        return spark.createDataFrame(res.collect(), res.schema)
    rows = res.drop(_CONST_GROUP).collect()
    row = rows[0] if rows else (None, 0, 0)
    return spark.createDataFrame([tuple(row)], "auc double, n_pos bigint, n_neg bigint")


def exact_auc(
    df: DataFrame,
    score: str,
    label: str,
    group_cols: list[str] | None = None,
    ranges: int | None = None,
    all_groups: bool = True,
) -> DataFrame:
    """Exact ROC AUC per group over rows with non-null score and 0/1 label.

    Label 1.0 is positive. ``auc`` is null when a group lacks a class;
    ``n_pos``/``n_neg`` count the positive and negative rows. The result (one
    row per group, a null key being a group too) is computed eagerly. Distinct
    scores are sorted into ``ranges`` ranges, by default as many as a shuffle has
    partitions, so that no task holds a whole group.
    """
    df2, g = _with_groups(df, group_cols or [])
    d = _counts_by_score(df2, g, score, label)
    order = [*g, F.col("_score").asc_nulls_first()]
    d = d.repartitionByRange(ranges, *order) if ranges else d.repartitionByRange(*order)
    d = d.withColumn("_range", F.spark_partition_id()).persist()
    try:
        return _finish(_rank_sums(d, g), g, df2, group_cols or [], all_groups)
    finally:
        d.unpersist()


def binned_auc(
    df: DataFrame,
    score: str,
    label: str,
    group_cols: list[str] | None = None,
    points: int = 1000,
    all_groups: bool = True,
) -> DataFrame:
    """ROC AUC from ``points`` scores per group, half of them of positives and half of negatives.

    They stand for equally many rows each: they are quantiles of a sketch that tasks
    fill side by side and that is all that is shuffled. ``auc`` is at most ``2 / points``
    off, however skewed, tied or far apart the scores are; the counts are exact.
    """
    df2, g = _with_groups(df, group_cols or [])
    half = points // 2
    middles, accuracy = F.array(*[F.lit((i + 0.5) / half) for i in range(half)]), F.lit(20 * points)
    pos, neg = (F.when(F.col(label) == value, F.col(score).cast("double")) for value in (1.0, 0.0))
    curve = df2.groupBy(*g).agg(
        F.percentile_approx(pos, middles, accuracy).alias("_pos_at"),
        F.percentile_approx(neg, middles, accuracy).alias("_neg_at"),
        F.count(pos).alias("_n_pos"),
        F.count(neg).alias("_n_neg"),
    )
    curve = curve.persist()
    try:
        one = curve.select(*g, "_n_pos", "_n_neg", F.explode_outer("_pos_at").alias("_score"), F.lit(1).alias("_p"), F.lit(0).alias("_n"))
        other = curve.select(*g, "_n_pos", "_n_neg", F.explode_outer("_neg_at").alias("_score"), F.lit(0).alias("_p"), F.lit(1).alias("_n"))
        known = one.union(other).groupBy(*g, "_n_pos", "_n_neg", "_score").agg(F.sum("_p").alias("_p"), F.sum("_n").alias("_n"))
        won = _rank_sums(known.withColumn("_range", F.lit(0)), [*g, "_n_pos", "_n_neg"])
        share = F.col("_u") / (half * half)
        won = won.select(*g, (share * F.col("_n_pos") * F.col("_n_neg")).alias("_u"), F.col("_n_pos").alias("n_pos"), F.col("_n_neg").alias("n_neg"))
        return _finish(won, g, df2, group_cols or [], all_groups)
    finally:
        curve.unpersist()


def class_recall(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Per true label (and group): rows, correct rows and their share.

    Rows with a null label are skipped; a null prediction is never correct.
    """
    g = list(group_cols or [])
    rows = df.where(F.col(label).isNotNull())
    agg = rows.groupBy(*g, label).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(prediction) == F.col(label), 1)).alias("n_correct"),
    )
    return agg.select(
        *g,
        label,
        "n_rows",
        "n_correct",
        (F.col("n_correct") / F.col("n_rows")).alias("recall"),
    )


def recall_pivot(recall: DataFrame, key: list[str], label: str = "label") -> DataFrame:
    """Spam and ham recall side by side per ``key`` (null when a class is absent)."""
    return recall.groupBy(*key).agg(
        F.max(F.when(F.col(label) == 1.0, F.col("recall"))).alias("spam_recall"),
        F.max(F.when(F.col(label) == 0.0, F.col("recall"))).alias("ham_recall"),
    )
