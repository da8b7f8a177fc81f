"""Vectors dealt to parts of bounded size in a given order, for joins between parts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimenry.llm.staging import staged


def usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null, infinite or not a number."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))),
                      F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as double-precision rows."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    numbers = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return numbers.reshape(len(column), len(numbers) // max(len(column), 1))


@dataclass
class Parts:
    """Rows in consecutive parts, and what each box of ``together`` neighbouring parts spans.

    ``first`` and ``last`` are the ends of its scopes, ``low`` and ``high``
    those of its points. There are at most ``MAX_BOXES`` boxes, whatever the
    number of rows.
    """

    rows: DataFrame
    count: int
    together: int
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def parts_of(self, boxes: np.ndarray) -> np.ndarray:
        """The parts in each box, one row per box; numbers from ``count`` on stand for none."""
        return boxes[:, None] * self.together + np.arange(self.together)


MAX_BOXES = 4096


def in_parts(rows: DataFrame, part_rows: int, purpose: str, point: str, width: int, *order: str) -> Parts:
    """``rows`` in parts of about ``part_rows`` along ``scope`` and ``order``, numbered by the column ``part``.

    ``point`` names an array of ``width`` numbers whose extent is kept. Small
    tables are cut finer, so that every core gets some parts. The order should
    end in a column that tells equal rows apart; then none of them crowd one
    part.
    """
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    wanted = max(1, -(-n // part_rows), min(2 * cores, n // 500))
    dealt = staged(rows.repartitionByRange(wanted, "scope", *order).sortWithinPartitions("scope", *order)
                   .withColumn("part", F.spark_partition_id()), purpose)
    count = (dealt.agg(F.max("part")).first()[0] or 0) + 1
    together = -(-count // MAX_BOXES)
    boxes = -(-count // together)
    found = Parts(dealt, count, together, np.ones(boxes, np.int64), np.zeros(boxes, np.int64),
                  np.full((boxes, width), np.inf), np.full((boxes, width), -np.inf))
    ends = [F.array(*[end(F.col(point)[i]) for i in range(width)]) for end in (F.min, F.max)]
    extents = dealt.groupBy(F.floor(F.col("part") / together).alias("box")).agg(F.min("scope"), F.max("scope"), *ends)
    for box, *values in extents.collect():
        found.first[box], found.last[box], found.low[box], found.high[box] = values
    return found
