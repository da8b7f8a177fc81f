"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.llm.staging import staged


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node (only larger ones, or smaller ones and itself) to its smallest neighbour."""
    if larger_only:
        sides = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    smallest = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = sides.join(smallest, "a")
    moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger_only else (
        near.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .union(smallest.select("a", F.col("least").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node in ``links`` (``a``, ``b``).

    Each pass turns links toward smaller ids until every component is a star
    around its smallest id; the number of passes grows with the logarithm of
    the longest chain. Links never leave the executors.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if mark == seen:
            break
        seen = mark
        links = staged(_toward_smallest(_toward_smallest(links, True), False), "links")
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct())
