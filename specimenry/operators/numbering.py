"""Sequential numbering without a single-task window.

``row_number()`` over a window with few partitions puts each partition in one
task. Here rows are range-partitioned on (group, order), sorted and given
their place inside each Spark partition, and shifted by the row counts of
earlier partitions of the same group. The rows are dealt out once. Only the
per-(group, partition) counts, at most groups + partitions rows, are combined;
they are stored, so Spark knows their size and broadcasts them when small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specimenry.session import run_folder


def sequence_numbers(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                     name: str = "n", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order_cols`` order.

    Rows that tie in the order may take either number. ``partitions`` is also
    the number of tasks that number the rows, however many rows there are.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [*[F.col(g) for g in group_cols], *order]
    # The id holds the partition above its lower 33 bits and the row's place in the partition in them.
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_at", F.monotonically_increasing_id()))
    # Range bounds come from a sample and can differ between runs, so the rows are partitioned once.
    folder = run_folder(spark, "numbering")
    ranged.write.parquet(f"{folder}/rows")
    placed = (spark.read.schema(ranged.schema).parquet(f"{folder}/rows")
              .withColumn("_part", F.shiftright("_at", 33)))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*group_cols, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1))
    names = [*group_cols, "_part"]
    offsets = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in names], "_offset")
    offsets.write.parquet(f"{folder}/offsets")
    offsets = spark.read.schema(offsets.schema).parquet(f"{folder}/offsets")
    cond = F.lit(True)
    for k in names:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    return (placed.join(offsets, cond, "left")
            .withColumn(name, F.col("_at") + F.col("_offset"))
            .drop("_at", "_part", "_offset", *[f"_o_{k}" for k in names]))
