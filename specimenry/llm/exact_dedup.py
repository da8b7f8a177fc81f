"""Exact duplicates through an extendible-hash index kept on shared files.

Every text gets a 64-bit key. A directory of key prefixes starts with one
bucket and doubles as long as a bucket is overfull, splitting only those that
are. One index entry per distinct text is made by comparing the texts byte for
byte (texts that merely share a key are chained behind each other), and the
entries are written to files by key range, each range by the task that owns it.

Everything runs as DataFrame expressions. Copies are combined before they are
shuffled, so a text that a third of all rows repeat reaches its owner as one
row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specimenry.llm.staging import staged

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
# Longest key prefix of the directory; bounds it, and what the driver reads of it, at 65,536 slots.
MAX_DEPTH = 16


def split_buckets(slot_rows: dict[int, int], capacity: int, max_depth: int) -> list[tuple[int, int, int]]:
    """Buckets ``(first slot, last slot, depth)`` after doubling the directory until none is overfull.

    ``slot_rows`` counts rows per prefix of ``max_depth`` bits. A bucket at the
    full depth stays as it is, however full.
    """
    prefix = [0]
    for slot in range(2 ** max_depth):
        prefix.append(prefix[-1] + slot_rows.get(slot, 0))
    done, open_buckets = [], [(0, 2 ** max_depth - 1, 0)]
    while open_buckets:
        overfull = []
        for first, last, depth in open_buckets:
            if prefix[last + 1] - prefix[first] > capacity and depth < max_depth:
                middle = (first + last) // 2
                overfull += [(first, middle, depth + 1), (middle + 1, last, depth + 1)]
            else:
                done.append((first, last, depth))
        open_buckets = overfull
    return sorted(done)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_rows: int = 1_000_000) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; null counts as empty. The smallest id of a group stays;
    of rows that share it, exactly one is ``kept``. Ids that are null never
    win against others. An empty table gives an empty result; further columns
    of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE_RUN, " ")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", F.xxhash64("text"))
    rows = staged(texts.select("id", "key", F.sha2("text", 256).alias("sha256")), "dedup-rows")

    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    slot_rows = {r[0]: r[1] for r in rows.groupBy(slot.alias("slot")).count().collect()}
    buckets = spark.createDataFrame(split_buckets(slot_rows, bucket_rows, MAX_DEPTH),
                                    "first int, last int, depth int")
    directory = buckets.select(F.col("first").alias("bucket"),
                               F.explode(F.sequence("first", "last")).alias("slot"))

    entries = (texts.groupBy("key", "text")
               .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("key", F.sha2("text", 256).alias("sha256"), "keep_id", "group_size",
                       slot.alias("slot")))
    chain = Window.partitionBy("bucket", "key").orderBy("sha256")
    index = staged(entries.join(F.broadcast(directory), "slot").drop("slot")
                   .repartitionByRange(F.col("bucket"), F.col("key"))
                   .withColumn("chain", F.row_number().over(chain)), "dedup-index")

    same_row = Window.partitionBy("id", "key", "sha256").orderBy(F.lit(1))
    numbered = rows.withColumn("copy", F.row_number().over(same_row))
    return (numbered.join(index, ["key", "sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.col("sha256").alias("text_sha256")))
