"""Nearest neighbours by inner product, found along several Hilbert curves.

Vectors are projected to a few random axes and ordered along a Hilbert curve;
several such orderings, each with its own axes and shift, give a vector's
neighbours several chances to stand near it. Each ordering is cut into key
ranges. A query is compared with the ranges around its own place in every
ordering; the finds are merged and ranked by the exact inner product. Ranges
with few rows are compared together, so a query gives few finds for each ordering.

How wide the window must be depends on the data. It is measured on a bounded
sample against brute force: wide for vectors without structure, narrow where
neighbours cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specimenry.llm.hilbert import hilbert_keys
from specimenry.llm.staging import staged

AXES, BITS = 8, 7
MAX_RANGES = 1024


@dataclass
class Curves:
    """Projections of all curves, their grids, the key ranges of each, and the window in ranges to each side."""

    axes: np.ndarray
    low: np.ndarray
    width: np.ndarray
    longest: float
    bounds: np.ndarray | None = None
    reach: int = 0

    def keys(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Key of each vector on each curve.

        An extra coordinate gives all stored vectors one length, so that the
        largest inner product becomes the smallest distance.
        """
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0))
        cells = (np.column_stack([vectors, rest]) @ self.axes - self.low) / self.width * 2**BITS
        cells = np.clip(cells, 0, 2**BITS - 1).astype(np.int64)
        return hilbert_keys(cells.reshape(-1, AXES), BITS).reshape(len(cells), cells.shape[1] // AXES)

    def ranges(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Key range of each vector on each curve."""
        keys = self.keys(vectors, query)
        return np.column_stack([np.searchsorted(b, keys[:, c], "right") for c, b in enumerate(self.bounds)])


def fit_curves(sample: np.ndarray, longest: float, k: int, curves: int, recall: float, seed: int = 3) -> Curves:
    """Curves whose window finds at least ``recall`` of the sample's true neighbours within the sample."""
    rng = np.random.default_rng(seed)
    axes = np.hstack([np.linalg.qr(rng.normal(size=(sample.shape[1] + 1, min(AXES, sample.shape[1] + 1))))[0]
                      for _ in range(curves)])
    if axes.shape[1] < curves * AXES:
        axes = rng.normal(size=(sample.shape[1] + 1, curves * AXES))
    placed = np.column_stack([sample, np.sqrt(np.maximum(longest - (sample**2).sum(1), 0))]) @ axes
    spread = np.ptp(placed, axis=0) + 1e-9
    shift = rng.random(axes.shape[1]) * 0.25
    found = Curves(axes, placed.min(0) - spread * shift, spread * 1.25, longest)
    keys = found.keys(sample)
    place = np.argsort(np.argsort(keys, axis=0, kind="stable"), axis=0) / len(sample)
    queries = np.arange(min(512, len(sample)))
    at = np.column_stack([np.searchsorted(np.sort(keys[:, c]), found.keys(sample[queries], True)[:, c])
                          for c in range(curves)]) / len(sample)
    scores = sample[queries] @ sample.T
    scores[queries, queries] = -np.inf
    true = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    away = np.abs(place[true] - at[:, None, :]).min(2)
    window = min(1.0, float(np.quantile(away, recall)) + 1e-3)
    n = int(min(MAX_RANGES, 2 ** np.ceil(np.log2(3 / window)), max(1, len(sample) // 8)))
    found.bounds = np.quantile(keys, np.arange(1, n) / n, axis=0, method="nearest").T.reshape(curves, n - 1)
    found.reach = int(np.ceil(window * n))
    return found


def _vectors(column: pa.Array | pd.Series, kind: str) -> np.ndarray:
    raw = b"".join(column.to_pylist() if isinstance(column, pa.Array) else column)
    return np.frombuffer(raw, kind).reshape(len(column), -1).astype(np.float64)


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, which bounds what is computed for them at once."""
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, kind: str) -> DataFrame:
    """Rows ``id``, ``vector`` (packed numbers) and ``length`` (squared), without unusable vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed, lengths = [], [], []
            for i, v in zip(batch.column("id").to_pylist(), batch.column("vector")):
                numbers = np.array(v.values.to_numpy(zero_copy_only=False) if v.is_valid else [np.nan], kind)
                length = float((numbers.astype(np.float64)**2).sum())
                if i is not None and 0 < length < np.inf:
                    ids.append(i)
                    packed.append(numbers.tobytes())
                    lengths.append(length)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary()),
                                              pa.array(lengths, pa.float64())], ["id", "vector", "length"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return staged(rows.mapInArrow(pack, "id bigint, vector binary, length double"), "neighbour-vectors")


def best_in_range(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and score of each query's ``k`` best rows; of equal scores the smaller id wins.

    A matrix product, which may round equal vectors differently, finds the rows that can be among the best.
    Only their scores are summed coordinate by coordinate, so equal vectors get exactly equal scores.
    """
    near = queries @ rows.T
    near[query_ids[:, None] == row_ids] = -np.inf
    kth = np.partition(near, max(0, len(rows) - k), axis=1)[:, max(0, len(rows) - k)]
    lengths, longest = np.sqrt((queries**2).sum(1)), np.sqrt((rows**2).sum(1).max())
    rounding = 4 * queries.shape[1] * np.finfo(float).eps * lengths * longest + np.finfo(float).tiny
    q, r = np.nonzero((near >= (kth - rounding)[:, None]) & (near > -np.inf))
    scores = np.zeros(len(q))
    for a, b in zip(queries.T, rows.T):
        scores += a[q] * b[r]
    order = np.lexsort((row_ids[r], -scores, q))
    q, r, scores = q[order], r[order], scores[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], r[best], scores[best]


@dataclass
class Groups:
    """First group and number of groups of each key range, by curve; a curve's groups have consecutive numbers."""

    first: np.ndarray
    parts: np.ndarray


def group_ranges(counts: np.ndarray, most_rows: int, most_ranges: int) -> Groups:
    """Groups of at most ``most_rows`` rows: small neighbouring ranges share one, large ranges are split.

    ``counts`` holds the rows of each range, one line per curve.
    """
    found = Groups(np.zeros_like(counts), np.maximum(1, -(-counts // most_rows)))
    following = 0
    for c, curve in enumerate(counts):
        rows = ranges = 0
        for r, n in enumerate(curve):
            if ranges in (0, most_ranges) or rows + n > most_rows:
                first, rows, ranges = following, 0, 0
                following += found.parts[c, r]
            found.first[c, r] = first
            rows, ranges = rows + n, ranges + 1
    return found


def best_in_group(here: pd.DataFrame, asked: pd.DataFrame, kind: str, reach: int, k: int) -> pd.DataFrame:
    """The ``k`` best rows of ``here`` for each query in ``asked``, among those at most ``reach`` ranges away.

    If ids repeat, each range gives its own ``k`` best, or copies would crowd out other rows.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(here) and len(asked):
        copies = here["id"].value_counts().max()
        here = here.sort_values(["range", "id"])
        # Equal vectors score the same, so only the smallest ids among them can be among the best.
        here = here[here.groupby(["range", "vector"]).cumcount() < k + copies]
        known, ids, ranges = _vectors(here["vector"], kind), here["id"].to_numpy(), here["range"].to_numpy()
        cuts = np.searchsorted(ranges, np.unique(ranges)) if copies > 1 else np.array([0])
        first = np.searchsorted(ranges, asked["range"] - reach)
        last = np.searchsorted(ranges, asked["range"] + reach, "right")
        for low, high in zip(cuts, [*cuts[1:], len(ranges)]):
            for (start, end), near in asked.groupby([first.clip(low, high), last.clip(low, high)]):
                for at in range(0, len(near) if start < end else 0, 100):
                    queries, query_ids = _vectors(near["vector"][at:at + 100], kind), near["id"].to_numpy()[at:at + 100]
                    q, r, score = best_in_range(queries, query_ids, known[start:end], ids[start:end], k)
                    found.append((query_ids[q], ids[start:end][r], score))
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))


def nearest_neighbours(vectors: DataFrame, every: int, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", curves: int = 16, recall: float = 0.95,
                       sample_rows: int = 4096, range_rows: int = 10_000) -> DataFrame:
    """The ``k`` nearest other rows, by inner product, of each row whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores go by id. Vectors that are null, zero, of another length than most,
    or hold null or non-finite numbers take no part; rows that repeat an id
    count once. ``recall`` is the share of true neighbours that the window must
    find on a sample of ``sample_rows``; key ranges of more than ``range_rows``
    rows are split, and queries visit all their parts.
    """
    spark = vectors.sparkSession
    kind = "<f8" if "double" in vectors.schema[vector_col].dataType.simpleString() else "<f4"
    rows = usable_vectors(vectors, id_col, vector_col, kind)
    sizes = rows.groupBy(F.octet_length("vector").alias("bytes")).agg(
        F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).orderBy(F.desc("n"), "bytes").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.octet_length("vector") == sizes["bytes"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toPandas()["vector"]
    shared = spark.sparkContext.broadcast(fit_curves(_vectors(sample, kind), sizes["longest"], k, curves, recall))

    def count_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((curves, ranges), np.int64)
        for batch in in_slices(batches):
            np.add.at(held, (np.arange(curves), shared.value.ranges(_vectors(batch.column("vector"), kind))), 1)
        c, r = np.nonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32)), pa.array(r.astype(np.int32)), pa.array(held[c, r])],
                                         ["curve", "range", "n"])

    reach, ranges = shared.value.reach, shared.value.bounds.shape[1] + 1
    counts = np.zeros((curves, ranges), np.int64)
    counted = rows.mapInArrow(count_ranges, "curve int, range int, n bigint").groupBy("curve", "range").agg(F.sum("n"))
    for c, r, n in counted.collect():
        counts[c, r] = n
    groups = spark.sparkContext.broadcast(group_ranges(counts, range_rows, 2 * reach + 1))

    def place(as_queries: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first, parts, curve = groups.value.first, groups.value.parts, np.arange(curves)
            for batch in in_slices(batches):
                ids = batch.column("id").to_numpy()
                places = shared.value.ranges(_vectors(batch.column("vector"), kind), as_queries)
                if as_queries:
                    low, high = np.maximum(places - reach, 0), np.minimum(places + reach, first.shape[1] - 1)
                    start, end = first[curve, low], first[curve, high] + parts[curve, high]
                else:
                    start = first[curve, places] + ids[:, None] * 0x9E3779B1 % 2**32 % parts[curve, places]
                    end = start + 1
                visits = (end - start).ravel()
                at = np.repeat(np.arange(len(visits)), visits)
                group = start.ravel()[at] + np.arange(len(at)) - (np.cumsum(visits) - visits)[at]
                i = at // curves
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group), pa.array(places.ravel()[at].astype(np.int32)), pa.array(ids[i]),
                     batch.column("vector").take(pa.array(i))], ["group", "range", "id", "vector"])
        return run

    def compare(here: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return best_in_group(here, asked, kind, reach, k)

    schema = "group bigint, range int, id bigint, vector binary"
    stored = rows.mapInArrow(place(False), schema).groupBy("group")
    asked = rows.where(F.col("id") % every == 0).mapInArrow(place(True), schema).groupBy("group")
    finds = stored.cogroup(asked).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    merged = finds.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (merged.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
