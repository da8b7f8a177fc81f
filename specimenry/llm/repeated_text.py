"""Remove every byte that a repeated string covers, across a whole corpus.

A string of ``length`` bytes that occurs twice brings the same anchor with it:
of the strings half as long inside it, the one with the smallest hash. Anchors
of all texts are counted, and only where one repeats is the text around it
looked at. Surroundings that are equal as a whole are settled by counting. The
others are gathered by anchor into shards, whose suffix arrays (induced
sorting) and common prefixes show exactly which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specimenry.llm.byte_words import byte_array, mix, slices
from specimenry.llm.staging import staged
from specimenry.llm.suffix_array import common_prefixes, suffix_array

_STEP = 0x9E3779B97F4A7C15
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
BREAK = 0xFF  # never a byte of UTF-8 text


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on, by joining hashes of strings of doubling length."""
    piece, size, power = _LETTERS[data], 1, _STEP
    whole, done = np.zeros(len(data) + 1, np.uint64), 0
    while True:
        if length & size:
            n = max(0, len(data) - done - size + 1)
            whole, done = whole[:n] * np.uint64(power) + piece[done:done + n], done + size
        if size * 2 > length:
            return mix(whole)
        n = max(0, len(piece) - size)
        piece = piece[:n] * np.uint64(power) + piece[size:]
        size, power = size * 2, power * power % 2**64


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings of ``length`` bytes inside one text, then all hashes."""
    half = length // 2
    hashes, span = string_hashes(data, half), length - half + 1
    if len(hashes) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.zeros(1, np.uint64)
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    value = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    # Smallest value in each window: a running minimum from the left and from the right of each block.
    blocks = np.full(-(-len(value) // span) * span, np.uint64(2**64 - 1))
    blocks[:len(value)] = value
    blocks = blocks.reshape(-1, span)
    right = np.minimum.accumulate(blocks, axis=1).ravel()
    left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    least = np.minimum(left[:starts], right[span - 1:span - 1 + starts])
    sizes = np.diff(offsets)
    room = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    inside = room[:starts] >= length
    found = (least & ((np.uint64(1) << bits) - np.uint64(1)))[inside].astype(np.int64)
    found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
    found = np.unique(found)
    return found, hashes[found], hashes


def repeats_in_shard(contexts: list[bytes], groups: np.ndarray, before: np.ndarray, length: int) -> list[np.ndarray]:
    """For each context, the places where a string starts that another context of its group also holds.

    ``before`` says how many bytes each context has before its anchor; strings
    count as the same only if they hold the anchor at the same place.
    """
    text = np.frombuffer(bytes([BREAK]).join(contexts) + bytes([BREAK]), np.uint8)
    sizes = np.array([len(c) + 1 for c in contexts])
    first = np.cumsum(sizes) - sizes
    order = suffix_array(text)
    shared = common_prefixes(text, order, length)
    equal = np.cumsum(shared[order] < length)
    owner = np.repeat(np.arange(len(contexts)), sizes)
    place = np.arange(len(text)) - first[owner]
    whole = np.flatnonzero((sizes[owner] - 1 - place >= length)[order])
    start = order[whole]
    at = np.column_stack([equal[whole], groups[owner[start]], place[start] - before[owner[start]]])
    by = np.lexsort(at.T)
    new = np.append(True, (at[by][1:] != at[by][:-1]).any(1)) if len(by) else np.empty(0, bool)
    run = np.cumsum(new) - 1
    twice = start[by][np.bincount(run)[run] > 1] if len(by) else start
    twice = np.sort(twice)
    return np.split(place[twice], np.searchsorted(owner[twice], np.arange(1, len(contexts))))


def _runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches covered by strings of ``length`` bytes at the sorted ``starts``."""
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return starts[np.append(0, cut)], starts[np.append(cut - 1, len(starts) - 1)] + length


def small_enough(table: DataFrame, lists: str, most: int = 2_000_000) -> DataFrame:
    """``table`` with a broadcast hint if its ``lists`` hold at most ``most`` entries in all, else unchanged."""
    return F.broadcast(table) if (table.agg(F.sum(F.size(lists))).first()[0] or 0) <= most else table


def repeated_spans(docs: DataFrame, length: int, shard_bytes: int, group_rows: int) -> DataFrame:
    """``doc`` (a key of id and text), ``start`` and ``end`` of stretches that repeated strings cover.

    ``docs`` has ``doc`` and ``text``. Stretches may overlap.
    """
    half = length // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors with the stretch in which strings around them lie, and a digest of that stretch."""
        for batch in slices(batches, "text"):
            data, offsets = byte_array(batch.column("text"))
            place, key, hashes = anchors(data, offsets, length)
            owner = np.searchsorted(offsets, place, "right") - 1
            start = np.maximum(place - (length - half), offsets[owner])
            end = np.minimum(place + length, offsets[owner + 1])
            digest = key.copy()
            # Three strings of half the length cover the whole stretch.
            for part in (hashes[start], hashes[end - half], (place - start).astype(np.uint64), (end - place).astype(np.uint64)):
                digest = mix(digest * np.uint64(_STEP) + part)
            columns = {"anchor": key.astype(np.int64), "digest": digest.astype(np.int64), "place": place - offsets[owner],
                       "start": start - offsets[owner], "end": end - offsets[owner]}
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(owner)), *map(pa.array, columns.values())],
                                             ["doc", *columns])

    # Neighbours in digest order tell which stretches repeat as a whole; a lone anchor has no neighbour.
    group = Window.partitionBy("anchor")
    ordered = group.orderBy("digest")
    as_before, as_after = (F.coalesce(F.col("digest") == f("digest").over(ordered), F.lit(False)) for f in (F.lag, F.lead))
    neighbour = F.coalesce(F.lag("digest").over(ordered), F.lead("digest").over(ordered))
    found = docs.mapInArrow(find, "doc bigint, anchor bigint, digest bigint, place bigint, start bigint, end bigint")
    around = staged(found.withColumns({"before": as_before, "after": as_after, "neighbour": neighbour})
                    .where("neighbour is not null").drop("neighbour", "digest")
                    .withColumn("whole", F.col("before") | F.col("after")), "anchors")
    whole = around.where("whole").select("doc", "start", "end")

    # One stretch of each kind is compared, if its anchor has any that does not repeat as a whole.
    kinds = (around.where("not before").groupBy("anchor")
             .agg(F.count(F.lit(1)).alias("kinds"), F.bool_and("whole").alias("settled")).where("not settled").drop("settled"))
    open_ones = around.where("not before").join(kinds, "anchor")
    places = staged(open_ones.groupBy("doc").agg(F.collect_set(F.struct(
        "place", "anchor", "start", "end", "kinds", "whole")).alias("anchors")), "anchor-places")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows: list[tuple] = []
            for doc, text, marks in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "anchors"))):
                raw = text.encode()
                rows += [(m["anchor"], doc, m["start"], m["place"] - m["start"], m["kinds"], m["whole"],
                          raw[m["start"]:m["end"]]) for m in marks]
            columns = list(zip(*rows)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    schema = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("before", pa.int64()),
                        ("kinds", pa.int64()), ("whole", pa.bool_()), ("context", pa.binary())])
    compared = staged(docs.join(small_enough(places, "anchors"), "doc").mapInArrow(
        surroundings, "anchor bigint, doc bigint, start bigint, before bigint, kinds bigint, whole boolean, context binary"),
        "contexts-compared")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans from shards of whole anchor groups, in rows sorted by anchor."""
        names = ["anchor", "doc", "start", "before", "context", "whole"]

        def spans(shard: list[tuple]) -> pa.RecordBatch:
            anchor, doc, start, before, context, settled = zip(*shard)
            group = np.unique(np.array(anchor), return_inverse=True)[1]
            out = []
            for i, starts in enumerate(repeats_in_shard(list(context), group, np.array(before), length)):
                if not settled[i] and len(starts):
                    out += [(doc[i], start[i] + int(a), start[i] + int(b)) for a, b in zip(*_runs(starts, length))]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(3)],
                                              ["doc", "start", "end"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in names)):
                if size > shard_bytes and row[0] != held[-1][0]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield spans(held)

    by_shard = (compared.where(F.col("kinds") <= group_rows).repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(search, "doc bigint, start bigint, end bigint"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every string around an anchor by hash, for groups too large for one task."""
        for batch in batches:
            for anchor, doc, start, before, context, settled in zip(*(batch.column(c).to_pylist() for c in (
                    "anchor", "doc", "start", "before", "context", "whole"))):
                hashes = string_hashes(np.frombuffer(context, np.uint8), length).astype(np.int64)
                at = np.arange(len(hashes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), v, np.int64)) for v in (anchor, doc, settled)]
                    + [pa.array(at - before), pa.array(hashes), pa.array(at + start)],
                    ["anchor", "doc", "settled", "shift", "string", "start"])

    kept = "anchor bigint, doc bigint, settled bigint, shift bigint, string bigint, start bigint"
    large = compared.where(F.col("kinds") > group_rows).mapInArrow(strings, kept)
    same = ["anchor", "shift", "string"]
    by_hash = (large.where("settled = 0").join(large.groupBy(*same).count().where("count > 1"), same)
               .select("doc", "start", (F.col("start") + length).alias("end")))
    return whole.union(by_shard).union(by_hash)


def merged_spans(stretches: DataFrame) -> DataFrame:
    """``doc`` and its ``spans``: the union of its stretches as separate spans, in order."""
    by_start = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.col("start"), 0).otherwise(1)
    runs = stretches.distinct().withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_start))
    return (runs.groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def remove_repeated_text(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                         shard_bytes: int = 300_000, group_rows: int = 20_000) -> DataFrame:
    """Each text without the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes, null counts as empty, and strings never reach from
    one text into another. Rows are judged on the input, so all occurrences of
    a repeated string go. Returns ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` and ``kept`` (the remaining bytes, which may cut a character).
    Anchors whose surroundings come in more than ``group_rows`` kinds are
    resolved by counting string hashes instead of in one shard. Further columns
    of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("id", "text"))
    stretches = repeated_spans(rows.select("doc", "text"), length, shard_bytes, group_rows)
    spans = staged(merged_spans(stretches), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                raw, kept, done = text.encode(), [], 0
                for s in spans or []:
                    kept.append(raw[done:s["start"]])
                    done = s["end"]
                kept = b"".join([*kept, raw[done:]])
                out.append((len(raw), len(raw) - len(kept), len(spans or []), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([r[k] for r in out], t) for k, t in enumerate(
                    (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(small_enough(spans, "spans"), "doc", "left").select("id", "text", "spans")
            .mapInArrow(cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
            .withColumnRenamed("id", id_col))
