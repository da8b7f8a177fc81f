"""Groups of nearly parallel vectors, found with a join in epsilon grid order.

Vectors of length one whose cosine reaches a limit lie within a distance
epsilon of each other. They are sorted by the cells of a grid of that width
over their leading principal dimensions. Two intervals of this sequence are
joined by halving them; where their boxes are further apart than epsilon,
nothing in them can match and both are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.llm.components import connected_components
from specimenry.llm.staging import staged
from specimenry.llm.vector_parts import Parts, in_parts, matrix, usable

DIMENSIONS, CELL_BITS = 12, 5
LEAF = 128
SLACK = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def principal_axes(sample: list[list[float]]) -> np.ndarray:
    """Leading principal axes of the vectors in ``sample`` that have its most common length, as columns."""
    lengths = np.array([len(v) for v in sample])
    common = np.bincount(lengths).argmax()
    units = _unit(np.array([v for v in sample if len(v) == common], np.float64))
    return np.linalg.eigh(units.T @ units)[1][:, ::-1][:, :DIMENSIONS]


def _place(axes: np.ndarray, epsilon: float):
    """Adds the coordinates along ``axes`` and their grid cells, packed into one number in sort order."""
    width = max(epsilon, 2.0 / 2**CELL_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                shared = min(int(size), len(axes))
                lead = _unit(matrix(rows.column("vector")))[:, :shared] @ axes[:shared]
                cells = np.clip((lead + 1) / width, 0, 2**CELL_BITS - 1).astype(np.int64)
                key = cells @ (1 << CELL_BITS * np.arange(cells.shape[1])[::-1].astype(np.int64))
                flat = pa.ListArray.from_arrays(np.arange(0, lead.size + 1, lead.shape[1], dtype=np.int32), lead.ravel())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(key), flat], [*rows.schema.names, "cells", "lead"])
    return run


def _gap(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> np.ndarray:
    """Squared distance between boxes."""
    return (np.maximum(0, np.maximum(low - other_high, other_low - high))**2).sum(-1)


def _send(parts: Parts, epsilon: float):
    """A copy of each row for every pair of parts in which it may find a partner."""
    reach, parts = epsilon**2 + SLACK, replace(parts, rows=None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for batch in (large.slice(i, 256) for i in range(0, large.num_rows, 256)):
                lead, scope = matrix(batch.column("lead")), batch.column("scope").to_numpy()
                own = batch.column("part").to_numpy()
                near = np.flatnonzero((_gap(lead.min(0), lead.max(0), parts.low, parts.high) <= reach)
                                      & (parts.first <= scope.max()) & (parts.last >= scope.min()))
                row, box = np.nonzero((_gap(lead[:, None], lead[:, None], parts.low[near], parts.high[near]) <= reach)
                                      & (parts.first[near] <= scope[:, None]) & (parts.last[near] >= scope[:, None]))
                row, other = np.repeat(row, parts.together), parts.parts_of(near[box]).ravel()
                row, other = row[other < parts.count], other[other < parts.count]
                sent = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(own[row], other).astype(np.int32)),
                     pa.array(np.maximum(own[row], other).astype(np.int32)), *sent.columns],
                    ["a", "b", *sent.schema.names])
    return run


class Groups:
    """Rows merged into groups; each is known by its smallest row number."""

    def __init__(self, rows: int) -> None:
        self.above = np.arange(rows)

    def of(self, rows: np.ndarray) -> np.ndarray:
        found = self.above[rows]
        while (found != self.above[found]).any():
            found = self.above[found]
        self.above[rows] = found
        return found

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.of(a), self.of(b)
            open_ones = x != y
            a, b, x, y = a[open_ones], b[open_ones], x[open_ones], y[open_ones]
            np.minimum.at(self.above, np.maximum(x, y), np.minimum(x, y))


def join_intervals(units: np.ndarray, lead: np.ndarray, left: tuple[int, int], right: tuple[int, int],
                   cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs between two intervals of the sorted sequence whose cosine is ``cosine`` or more.

    The intervals are either the same, which gives each pair once, or apart.
    """
    reach = 2 - 2 * cosine + SLACK

    @lru_cache(maxsize=None)
    def box(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        return lead[start:end].min(0), lead[start:end].max(0)

    open_pairs = [(*left, *right)]
    while open_pairs:
        a, b, c, d = open_pairs.pop()
        if a == b or c == d or _gap(*box(a, b), *box(c, d)) > reach:
            continue
        if max(b - a, d - c) <= LEAF:
            i, j = np.nonzero(units[a:b] @ units[c:d].T >= cosine)
            i, j = i + a, j + c
            yield (i, j) if a != c else (i[i < j], j[i < j])
        elif (a, b) == (c, d):
            half = (a + b) // 2
            open_pairs += [(a, half, a, half), (a, half, half, b), (half, b, half, b)]
        elif b - a >= d - c:
            open_pairs += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            open_pairs += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def _join(cosine: float):
    """For one pair of parts, each row's number of links and the smallest row of its group there."""
    def run(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by([("scope", "ascending"), ("part", "ascending"), ("cells", "ascending"), ("id", "ascending")])
        scope, part = pair.column("scope").to_numpy(), pair.column("part").to_numpy()
        ids, copies = pair.column("id").to_numpy(), pair.column("copies").to_numpy()
        links, groups = np.zeros(len(ids), np.int64), Groups(len(ids))
        across = pair.column("a")[0] != pair.column("b")[0]
        edges = np.flatnonzero(np.append(True, scope[1:] != scope[:-1]))
        for start, end in zip(edges, np.append(edges[1:], len(ids))):
            rows = pair.slice(start, end - start)
            units, lead = _unit(matrix(rows.column("vector"))), matrix(rows.column("lead"))
            half = int((part[start:end] == part[start]).sum()) if across else 0
            sides = ((0, half), (half, end - start)) if across else ((0, end - start),) * 2
            for i, j in join_intervals(units, lead, *sides, cosine):
                np.add.at(links, i + start, copies[j + start])
                np.add.at(links, j + start, copies[i + start])
                groups.merge(i + start, j + start)
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked], "least": ids[groups.of(linked)]})
    return run


def group_near_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                       label_col: str = "label", part_rows: int = 20_000, sample_rows: int = 4096) -> DataFrame:
    """Links and groups of the vectors that have the same label and a cosine of at least ``cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (whether that is its own id).

    Rows with a null id or label, or whose vector is null, empty, zero or holds
    null or non-finite components, link with nothing, and neither do vectors
    of different lengths. Repeated rows link with each other; an id stands for
    one member of a group, however many rows bear it. Equal vectors are joined
    once and counted as often as they occur. The grid's axes are fitted on
    ``sample_rows`` vectors; they affect the speed only.
    """
    epsilon = float(np.sqrt(2 - 2 * cosine))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    joined = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull() & F.col("label").isNotNull()
    kinds = staged(rows.where(joined).groupBy("label", "vector").agg(F.min("id").cast("long").alias("id"),
                                                                     F.count(F.lit(1)).alias("copies")), "vector-kinds")
    sample = kinds.orderBy(F.xxhash64("id"), "id").select("vector").limit(sample_rows).collect()
    axes = principal_axes([r["vector"] for r in sample]) if sample else np.eye(1)

    found = kinds.select("id", "copies", F.xxhash64("label", F.size("vector")).alias("scope"), "vector")
    schema = (found.schema.simpleString()[7:-1].replace(":", " ") + ", cells bigint, lead array<double>")
    parts = in_parts(staged(found.mapInArrow(_place(axes, epsilon), schema), "vector-cells"), part_rows,
                     "vector-parts", "lead", axes.shape[1], "cells", "id")
    pair_schema = "a int, b int, " + parts.rows.schema.simpleString()[7:-1].replace(":", " ")
    links = staged(parts.rows.mapInArrow(_send(parts, epsilon), pair_schema).groupBy("a", "b")
                   .applyInArrow(_join(cosine), "id bigint, links bigint, least bigint"), "vector-links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    grouped = (kinds.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(groups, "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    out = (rows.where(joined).join(grouped, ["label", "vector"])
           .unionByName(rows.where(~joined).withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("id")})))
    return out.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
