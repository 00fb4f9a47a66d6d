"""Read the service's Parquet tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

# Declared schema of every table the jobs read.
SCHEMAS: dict[str, str] = {
    "corpus_lines": "file_name string, line_no bigint, value string",
    "inbound_sms": (
        "msg_id bigint, sender string, recipient string, channel string, "
        "sent_at timestamp, received_at timestamp, text string"
    ),
    "filter_scores": (
        "msg_id bigint, filter_version string, scored_at timestamp, "
        "score double, prediction double, label double"
    ),
    "reviewed_sms": "msg_id bigint, sender string, sent_at timestamp, text string, label double",
    "word_vectors": "word string, vector array<float>",
    "classifier_models": (
        "model_id string, vector_size int, reg_param double, intercept double, "
        "coefficients array<double>, trained_at timestamp"
    ),
    "car_specs": (
        "car string, mpg double, cyl int, disp double, hp int, drat double, "
        "wt double, qsec double, vs int, am int, gear int, carb int"
    ),
    "range_bounds": "workload string, n bigint, m bigint, k bigint",
}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name``."""
    return DataType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``, failing on a missing column or another type.

    Only the Parquet footer is consulted, so the check costs no scan; the
    projection lets the reader prune every column the job does not use.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in found:
            raise ValueError(f"column {field.name!r} is missing; declared {schema.simpleString()}")
        if found[field.name] != field.dataType:
            raise ValueError(
                f"column {field.name!r} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(*[field.name for field in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``root/name.parquet`` under its declared schema."""
    return typed(spark.read.parquet(table_path(root, name)), schema_of(name))


def table_stream_path(root: str, name: str) -> str:
    """A path that a file stream source accepts for ``root/name.parquet``.

    Stream sources list a directory or a glob; a one-element brace glob
    matches exactly the table's own file (or folder of part files).
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"
