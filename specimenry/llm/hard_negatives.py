"""Hard negatives: rows of another label that score just below an anchor's own positives.

Scores are inner products. A vector is cut into segments, and each segment is
summed up by its mean and its deviation. For two vectors, the product of the
means plus or minus the product of the deviations bounds what a segment adds
to the score. Rows that these bounds rule out are dropped, first by few long
segments, then by more and shorter ones; only the rest is scored exactly. The
same bounds over a whole part of the table decide which anchors visit it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specimenry.llm.staging import staged
from specimenry.llm.vector_parts import Parts, in_parts, matrix, usable

SEGMENTS = (4, 16)
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 256, 4096
SLACK = 1e-6


def segment_summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, scaled so that their products bound the segment's inner product."""
    starts = np.unique(np.arange(segments) * vectors.shape[1] // segments)
    sizes = np.diff(np.append(starts, vectors.shape[1]))
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    spread = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1))**2, starts, axis=1)
    return means * np.sqrt(sizes), np.sqrt(spread)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            flat = np.hstack(segment_summaries(matrix(batch.column("vector")), SEGMENTS[0]))
            lists = pa.ListArray.from_arrays(np.arange(0, flat.size + 1, flat.shape[1], dtype=np.int32), flat.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "summary"])


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest score of each row, or minus infinity."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def _allowed(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same: bool) -> np.ndarray:
    """Which rows have the anchor's label (or another one) and are not the anchor itself."""
    return ((anchors["scope"][:, None] == rows["scope"]) == same) & (anchors["id"][:, None] != rows["id"])


def _columns(table: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    return {c: matrix(table.column(c)) if c in ("vector", "summary", "low", "high") else table.column(c).to_numpy()
            for c in table.schema.names}


def _slice(columns: dict[str, np.ndarray], rows: np.ndarray | slice) -> dict[str, np.ndarray]:
    return {c: v[rows] for c, v in columns.items()}


def _visit(parts: Parts, sample: dict[str, np.ndarray], same: bool, k: int):
    """A copy of each anchor for every part that may hold one of its best rows.

    What the sample holds already tells how high a row must score at least.
    """
    parts, half = replace(parts, rows=None), parts.low.shape[1] // 2
    low, high, spread = parts.low[:, :half], parts.high[:, :half], parts.high[:, half:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for batch in (large.slice(i, ANCHORS_AT_ONCE) for i in range(0, large.num_rows, ANCHORS_AT_ONCE)):
                anchors = _columns(batch)
                scores = np.where(_allowed(anchors, sample, same), anchors["vector"] @ sample["vector"].T, -np.inf)
                for j in range(anchors["low"].shape[1]):
                    inside = np.where(scores <= anchors["high"][:, j:j + 1], scores, -np.inf)
                    anchors["low"][:, j] = np.maximum(anchors["low"][:, j], _best(inside, k))
                means, spreads = anchors["summary"][:, None, :half], anchors["summary"][:, half:] @ spread.T
                ends = means * low, means * high
                meets = ((np.maximum(*ends).sum(2) + spreads >= anchors["low"].min(1)[:, None] - SLACK)
                         & (np.minimum(*ends).sum(2) - spreads <= anchors["high"].max(1)[:, None] + SLACK))
                if same:
                    meets &= (parts.first <= anchors["scope"][:, None]) & (parts.last >= anchors["scope"][:, None])
                row, box = np.nonzero(meets)
                row, part = np.repeat(row, parts.together), parts.parts_of(box).ravel()
                row, part = row[part < parts.count], part[part < parts.count]
                flat = anchors["low"]
                lows = pa.ListArray.from_arrays(np.arange(0, flat.size + 1, flat.shape[1], dtype=np.int32), flat.ravel())
                sent = batch.set_column(batch.schema.get_field_index("low"), "low", lows).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *sent.columns],
                                                 ["part", *sent.schema.names])
    return run


def _survivors(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the anchors and rows that the segments' bounds leave in the search."""
    a, r = np.arange(len(anchors["id"])), np.arange(len(rows["id"]))
    open_ones = _allowed(anchors, rows, same)
    for segments in SEGMENTS:
        a_means, a_spread = segment_summaries(anchors["vector"][a], segments)
        r_means, r_spread = segment_summaries(rows["vector"][r], segments)
        middle, spread = a_means @ r_means.T, a_spread @ r_spread.T
        open_ones &= ((middle + spread >= anchors["low"][a].min(1)[:, None] - SLACK)
                      & (middle - spread <= anchors["high"][a].max(1)[:, None] + SLACK))
        keep_a, keep_r = open_ones.any(1), open_ones.any(0)
        a, r, open_ones = a[keep_a], r[keep_r], open_ones[keep_a][:, keep_r]
        if not len(a):
            break
    return a, r


def _search(same: bool, k: int):
    """The best ``k`` rows of one part for each score range of each visiting anchor."""
    def run(here: pa.Table, visiting: pa.Table) -> pa.Table:
        found = []
        if len(here) and len(visiting):
            known, asked = _columns(here), _columns(visiting)
            for at in range(0, len(asked["id"]), ANCHORS_AT_ONCE):
                anchors = _slice(asked, slice(at, at + ANCHORS_AT_ONCE))
                for start in range(0, len(known["id"]), ROWS_AT_ONCE):
                    rows = _slice(known, slice(start, start + ROWS_AT_ONCE))
                    a, r = _survivors(anchors, rows, same)
                    some, others = _slice(anchors, a), _slice(rows, r)
                    scores = np.where(_allowed(some, others, same), some["vector"] @ others["vector"].T, -np.inf)
                    for j in range(some["low"].shape[1]):
                        inside = np.where(scores <= some["high"][:, j:j + 1], scores, -np.inf)
                        anchors["low"][a, j] = np.maximum(some["low"][:, j], _best(inside, k))
                        i, o = np.nonzero((inside >= anchors["low"][a, j][:, None]) & (inside > -np.inf))
                        found.append(pd.DataFrame({"anchor_id": some["id"][i], "j": j, "id": others["id"][o],
                                                   "score": inside[i, o].astype(np.int64)}))
        best = pd.concat(found or [pd.DataFrame({"anchor_id": [], "j": [], "id": [], "score": []}, dtype=np.int64)])
        best = best.sort_values(["score", "id"], ascending=[False, True]).groupby(["anchor_id", "j"]).head(k)
        return pa.table({c: pa.array(best[c].to_numpy(np.int64)) for c in ["anchor_id", "j", "id", "score"]})
    return run


def _best_rows(parts: Parts, anchors: DataFrame, sample: dict[str, np.ndarray], same: bool, k: int, crowds: int) -> DataFrame:
    """``rank``, ``id`` and ``score`` of the ``k`` best rows for score range ``j`` of each anchor.

    Anchors come in ``crowds`` of bounded size, and each part meets one crowd at a time.
    """
    schema = "part int, " + anchors.schema.simpleString()[7:-1].replace(":", " ")
    asked = (anchors.mapInArrow(_visit(parts, sample, same, k), schema)
             .withColumn("crowd", F.pmod(F.xxhash64("id"), F.lit(crowds)).cast("int")))
    stored = (parts.rows.select("part", "id", "scope", "vector")
              .withColumn("crowd", F.explode(F.sequence(F.lit(0), F.lit(crowds - 1)))))
    finds = (stored.groupBy("part", "crowd").cogroup(asked.groupBy("part", "crowd"))
             .applyInArrow(_search(same, k), "anchor_id bigint, j bigint, id bigint, score bigint"))
    best_first = Window.partitionBy("anchor_id", "j").orderBy(F.desc("score"), "id")
    return finds.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def _percent_of(score: str, percent: int, up: bool) -> Column:
    whole = f"({'-' if up else ''}{score} * {percent})"
    return F.expr(f"{'-' if up else ''}(({whole} - pmod({whole}, 100)) div 100)").cast("double")


def mine_hard_negatives(vectors: DataFrame, every: int, positives: int = 5, negatives: int = 3, from_percent: int = 50,
                        to_percent: int = 95, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", part_rows: int = 20_000, sample_rows: int = 2048) -> DataFrame:
    """For each anchor and positive, the best rows of another label within a share of the positive's score.

    Components are multiplied by ``scale`` and rounded down, and scores are
    inner products of these whole numbers. Anchors are the rows whose id is
    divisible by ``every``; their positives are the ``positives`` best other
    rows of the same label. A negative scores from ``from_percent`` to
    ``to_percent`` of the positive. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; equal scores go by id, and pairs without a negative
    give no row.

    Rows with a null id or label, or whose vector is null, empty, of another
    length than most or holds null or non-finite components, take no part. Of
    rows that repeat an id, the first by label and vector counts. Scores are
    exact below 2**53. ``sample_rows`` vectors give the search its first lower
    limits; they affect the speed only.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = (vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).alias("label"), whole.alias("vector"))).alias("row"))
            .select("id", F.xxhash64("row.label").alias("scope"), "row.vector"))
    rows = staged(rows, "integer-vectors")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (common["size"] if common else 0))
    width = 2 * min(SEGMENTS[0], common["size"] if common else 1)
    schema = "id bigint, scope bigint, vector array<double>, summary array<double>"
    parts = in_parts(rows.mapInArrow(_summarise, schema), part_rows, "segment-parts", "summary", width, "summary", "id")
    sample = _columns(parts.rows.select("id", "scope", "vector").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow())

    anchors = parts.rows.where(F.col("id") % every == 0).drop("part")
    crowds = max(1, -(-anchors.count() // part_rows))
    anyhow = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    near = staged(_best_rows(parts, anyhow, sample, True, positives, crowds), "positives")

    limits = (near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct(
        "rank", _percent_of("score", from_percent, True).alias("low"), _percent_of("score", to_percent, False).alias("high"))))
        .alias("limits")))
    padded = [F.array(*[F.coalesce(F.get(f"limits.{c}", F.lit(i)), F.lit(none)) for i in range(positives)]).alias(c)
              for c, none in (("low", float("inf")), ("high", float("-inf")))]
    ranges = anchors.join(limits, "id").select("id", "scope", "vector", "summary", *padded)
    hard = _best_rows(parts, ranges, sample, False, negatives, crowds)
    pairs = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("j"), F.col("id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return (hard.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor_id", "j"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
