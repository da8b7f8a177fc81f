"""Sequence numbers are unique and gapless however the rows are partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from specimenry.operators.numbering import sequence_numbers


def test_each_number_once_per_group(spark):
    rows = spark.range(300_000).select(
        (F.col("id") % 2).alias("g"), F.xxhash64("id").alias("o"), F.repeat(F.lit("x"), 20).alias("text"))
    found = sequence_numbers(rows, ["g"], ["o"], partitions=16).groupBy("g").agg(
        F.min("n"), F.max("n"), F.count_distinct("n")).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 150_000, 150_000), (1, 1, 150_000, 150_000)]


def test_numbered_rows_are_not_dealt_out_again(spark, capsys):
    rows = spark.range(10_000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("o"))
    sequence_numbers(rows, ["g"], ["o"], partitions=16).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
