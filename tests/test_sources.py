"""Declared schemas, range workloads and their failure modes."""

import pytest
from pyspark.sql import functions as F

from textsift.operators.ranges import checked_sum, range_join_count, range_preview, range_sum
from textsift.sources.tables import read_table


def test_declared_schema_is_enforced(spark, scratch):
    good = spark.createDataFrame([("Alpha", 21.0)], "car string, mpg double")
    good.write.parquet(f"{scratch}/car_specs.parquet")
    with pytest.raises(ValueError, match="missing"):
        read_table(spark, scratch, "car_specs")
    bad = spark.createDataFrame([(1, "x", "y")], "file_name int, line_no string, value string")
    bad.write.parquet(f"{scratch}/corpus_lines.parquet")
    with pytest.raises(ValueError, match="declared"):
        read_table(spark, scratch, "corpus_lines")


def test_range_results(spark):
    assert range_sum(spark, 1_000_000).first().sum_id == 1_000_000 * 999_999 // 2
    assert range_sum(spark, 0).first().sum_id == 0
    assert range_join_count(spark, 5, 1040).first().n_rows == 5
    assert range_join_count(spark, 10_000, 1040).first().n_rows == 1040
    assert [r.id for r in range_preview(spark, 3, 5).collect()] == [0, 1, 2]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_overflow_fails_in_any_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        big = spark.range(4).select((F.lit(2**62) + F.col("id")).alias("v"))
        with pytest.raises(Exception, match="overflow"):
            checked_sum(big, "v", "s").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
