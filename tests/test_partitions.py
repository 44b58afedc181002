"""Large tables are dealt over as many tasks as their rows need."""

from __future__ import annotations

from pyspark.sql import functions as F

from registerkit.operators import partitions, register


def test_partitions_follow_the_rows():
    n = partitions.ROWS_PER_TASK
    assert [partitions.row_partitions(rows) for rows in (0, 1, n, n + 1, 10 * n)] == [1, 1, 1, 2, 10]


def test_copies_in_a_large_register_are_removed_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)
    line = F.col("id") % 900
    rows = spark.range(1000).select(F.concat(line % 3, F.lit(".csv")).alias("source_file"), line.alias("line_no"))
    distinct = register.distinct_rows(rows)
    assert distinct.rdd.getNumPartitions() == 20
    assert distinct.count() == 900
