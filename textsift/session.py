"""Session helpers: where jobs write their tables, and size-checked broadcasts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table (estimated bytes) that a job broadcasts to every task.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory. Jobs never pick a
    machine-local folder themselves; a session without either setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return base.rstrip("/")


# Optional session setting naming a sub-folder for one run's outputs, so that
# separate runs (e.g. a timing run) never resume or replace each other's tables.
NAMESPACE_CONF = "textsift.namespace"


def output_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Default location of a job's output table under the shared folder.

    Each input folder ``root`` has outputs of its own.
    """
    if root is not None:
        name = f"{name}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
    ns = spark.conf.get(NAMESPACE_CONF, "") or ""
    prefix = f"{shared_dir(spark)}/textsift"
    return f"{prefix}/{ns.strip('/')}/{name}" if ns else f"{prefix}/{name}"


def maybe_broadcast(df: DataFrame, est_bytes: int, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its measured size is under ``limit``.

    Beyond the limit the join is left to the planner (sort-merge join with
    adaptive skew splitting), so memory use never grows with the data.
    """
    return F.broadcast(df) if est_bytes <= limit else df


# Rows per partition for iterative training data (about 100 MB of 50-wide features).
TRAINING_ROWS_PER_PARTITION = 200_000


def sized_for_training(df: DataFrame, rows: int, rows_per_partition: int = TRAINING_ROWS_PER_PARTITION) -> DataFrame:
    """Repartition iterative-training input to one partition per ``rows_per_partition`` rows.

    Solvers run one job per iteration, so too many small partitions cost more
    in scheduling than in work; too few would not fit in executor memory.
    """
    import math

    return df.repartition(max(1, math.ceil(rows / rows_per_partition)))


# Largest number of rows of a derived summary table (per-group bounds,
# per-bucket offsets) that is broadcast; larger ones are joined by shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_few(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a small derived table and broadcast it only if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df
