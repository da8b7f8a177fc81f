"""Exact similarity join of texts on word shingles, with a tree of count vectors as its filter.

A text is the set of its distinct five-word shingles; two texts link when their
Jaccard similarity reaches the threshold. Texts with the same set are handled
as one. Every set is also a point: its shingles hashed into groups, counted per
group. Two sets share at most the sum of the smaller counts, and a box around
many points bounds them all at once, so a tree of boxes discards most pairs
without looking at a shingle.

Points meet in that tree only if they can match at all: in a common order of
shingles, rare ones first, matching sets share one of their first few, and
behind the first one shared both have enough left for a match. The
first pass compares each text with one likely partner; this joins large groups
of near copies by a star of links. Where that leaves a group in several parts,
each text tries its nearest few outside its own part, and parts grow together
without a comparison of all their pairs. The last pass looks for every link
between the groups found then, and misses none. Surviving pairs are verified on
their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specimenry.llm.byte_words import WHITE_SPACE, byte_array, byte_table, mix, slices, word_hashes
from specimenry.llm.components import connected_components
from specimenry.llm.staging import staged
from specimenry.operators.sizing import broadcast_if_small

GROUPS = 256
# Text hashed at a time; its arrays take about fifty times as much memory.
SLICE_BYTES = 250_000
# Shingles looked back at to tell whether two texts have met under one of them.
EARLIER = 8
_STEP = np.uint64(0xD6E8FEB86659FD93)
_TABLE = byte_table(WHITE_SPACE, lower=True)
Common = tuple[np.ndarray, np.ndarray]


def packed_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each group. The high bytes, mostly zero, stand together and compress away."""
    counts = np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype("<u4")
    return counts.view(np.uint8).reshape(GROUPS, 4).T.tobytes()


def count_vectors(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of group counts for each value made by ``packed_counts``."""
    planes = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, 4, GROUPS)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[:, :, 0]


def fine_counts(shingles: np.ndarray) -> np.ndarray:
    """Group counts with as many groups as keep about four shingles or fewer in each, for one pair at a time."""
    groups = 1 << max(8, (len(shingles) // 4).bit_length())
    return np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups).clip(max=255).astype(np.uint8)


def most_shared(x: np.ndarray, y: np.ndarray) -> int:
    """No fewer than the shingles that two sets with these ``fine_counts`` share. The longer vector is folded."""
    groups = min(len(x), len(y))
    x, y = (v.reshape(-1, groups).sum(0, dtype=np.int64) for v in (x, y))
    return int(np.minimum(x, y).sum())


def shingle_sets(texts: pa.Array, words: int, common: Common | None = None) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit numbers, those listed in ``common`` after all others.

    A text of fewer than ``words`` words is one shingle; one without words has none.
    """
    hashes, _, before = word_hashes(*byte_array(texts), _TABLE)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = rolled * _STEP + hashes[k:k + len(rolled)]
    rolled = mix(rolled) >> np.uint64(3)
    if common is not None and len(common[0]):
        at = np.minimum(np.searchsorted(common[0], rolled), len(common[0]) - 1)
        rolled |= np.where(common[0][at] == rolled, common[1][at], np.uint64(0)) << np.uint64(61)
    sets = []
    for start, end in zip(before[:-1].tolist(), before[1:].tolist()):
        if end - start >= words:
            sets.append(np.unique(rolled[start:end - words + 1]))
        else:
            short = np.uint64(end - start)
            for h in hashes[start:end]:
                short = np.uint64((int(short) * int(_STEP) + int(h)) % 2**64)
            sets.append(mix(np.array([short] * (end > start), np.uint64)) >> np.uint64(3))
    return sets


def common_shingles(docs: DataFrame, words: int, sample_docs: int) -> Common:
    """Shingles that several of ``sample_docs`` texts hold, with a grade from 1 to 7 for how many do.

    They only decide which shingles are looked up first, not which pairs are found.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = [*shingle_sets(batch.column("text"), words), np.empty(0, np.uint64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.int64))], ["shingle"])

    total = docs.count()
    part = docs.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) < int(1e6 * min(1, sample_docs / max(total, 1))))
    often = part.mapInArrow(emit, "shingle bigint").groupBy("shingle").count().where("count >= 4").toArrow()
    keys = often["shingle"].to_numpy().astype(np.uint64)
    grade = np.clip(np.log2(often["count"].to_numpy()) - 1, 1, 7).astype(np.uint64)
    order = np.argsort(keys)
    return keys[order], grade[order]


def tree_pairs(points: np.ndarray, sizes: np.ndarray, groups: np.ndarray, enough: Callable, fanout: int = 32) -> np.ndarray:
    """Pairs of points in different ``groups`` whose count vectors allow the similarity ``enough`` asks for.

    Points are packed by size into boxes, boxes into larger ones; large groups
    get boxes of their own. From the top, two boxes are opened only if their
    sizes and their corners' summed minima leave room for a match. A bounded
    number is open at a time, however many points there are.
    """
    _, group, members = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.lexsort((sizes, np.where(members[group] >= fanout, group, -1)))
    p, n, g = points[order].astype(np.int32), sizes[order], group[order]
    levels = [(p, n, n, g, g)]
    while len(levels[-1][0]) > fanout:
        cuts = np.arange(0, len(levels[-1][0]), fanout)
        levels.append(tuple(pick.reduceat(values, cuts) for pick, values in
                            zip((np.maximum, np.minimum, np.maximum, np.minimum, np.maximum), levels[-1])))
    top = len(levels) - 1
    i, j = np.divmod(np.arange(fanout * fanout), fanout)
    found = [np.empty((0, 2), np.int64)]
    waiting = [(top, *np.triu_indices(len(levels[top][0])))]
    while waiting:
        depth, a, b = waiting.pop()
        corner, low, high, first, last = levels[depth]
        if depth < top:
            a, b = (a[:, None] * fanout + i).ravel(), (b[:, None] * fanout + j).ravel()
            inside = (a < len(corner)) & (b < len(corner)) & (a <= b)
            a, b = a[inside], b[inside]
        # The least a match needs: more than one group, and sizes that are close enough.
        fit = (np.minimum(first[a], first[b]) < np.maximum(last[a], last[b])) & enough(np.minimum(high[a], high[b]), low[a], low[b])
        a, b = a[fit], b[fit]
        for at in range(0, len(a), 10_000):
            x, y = a[at:at + 10_000], b[at:at + 10_000]
            fit = enough(np.minimum(corner[x], corner[y]).sum(1), low[x], low[y])
            x, y = x[fit], y[fit]
            if depth == 0:
                found.append(np.column_stack([order[x], order[y]]))
            else:
                waiting += [(depth - 1, x[k:k + 200], y[k:k + 200]) for k in range(0, len(x), 200)]
    return np.concatenate(found)


def nearest_pairs(pairs: np.ndarray, points: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """Of ``pairs`` of points, those that are among the ``most`` promising ones of either point."""
    room = [np.minimum(points[p[:, 0]], points[p[:, 1]]).sum(1) for p in np.array_split(pairs, len(pairs) // 10_000 + 1)]
    closeness = np.concatenate(room) / sizes[pairs].sum(1)
    chosen = np.zeros(len(pairs), bool)
    for end in (0, 1):
        order = np.lexsort((-closeness, pairs[:, end]))
        point = pairs[order, end]
        chosen[order[np.arange(len(order)) - np.searchsorted(point, point) < most]] = True
    return pairs[chosen]


def met_before(pairs: np.ndarray, earlier: pa.ChunkedArray) -> np.ndarray:
    """Which ``pairs`` of rows have a shingle in both their lists of up to ``EARLIER`` shingles.

    Zero fills short lists, so a shared zero doesn't count; that pair is only compared once more.
    """
    lists = earlier.combine_chunks()
    known = np.zeros((len(lists), EARLIER), np.int64)
    lengths = lists.value_lengths().to_numpy()
    known[np.arange(EARLIER) < lengths[:, None]] = lists.flatten().to_numpy()
    met = np.zeros(len(pairs), bool)
    for at in range(0, len(pairs), 10_000):
        x, y = known[pairs[at:at + 10_000, 0]], known[pairs[at:at + 10_000, 1]]
        for k in range(EARLIER):
            met[at:at + 10_000] |= ((y == x[:, k:k + 1]) & (y != 0)).any(1)
    return met


def similar_documents(docs: DataFrame, percent: int = 75, words: int = 5, id_col: str = "doc_id",
                      text_col: str = "text", sample_docs: int = 20_000, run_rows: int = 8_000) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row: the smallest id it reaches by links.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    Texts without words link with nothing. Rows repeating an id are equal to
    each other only if their texts link. A null id is never a ``component_id``
    unless the row is alone. Further columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    common = spark.sparkContext.broadcast(common_shingles(rows, words, sample_docs))

    def enough(shared: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
        return 100 * shared >= percent * (n + m - shared)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), words, common.value)
            digests = [(int(s.sum()), int(np.bitwise_xor.reduce(mix(s)))) if len(s) else (0, 0) for s in sets]
            counts = [packed_counts(s) for s in sets]
            first = [s[:len(s) - -(-percent * len(s) // 100) + 1].astype(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([a.to_bytes(8) + b.to_bytes(8) for a, b in digests], pa.binary()), pa.array(counts, pa.binary()),
                 pa.array(first, pa.list_(pa.int64()))], ["id", "n", "digest", "counts", "first"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n bigint, digest binary, counts binary, first array<bigint>"
    described = staged(rows.mapInArrow(describe, schema), "shingle-sets")
    members = described.select("id", "n", "digest")
    usable = "n > 0 and id is not null"
    firsts = staged(members.where(usable).groupBy("digest").agg(F.min("id").alias("point")), "shingle-firsts")
    copies = staged(members.where(usable).join(firsts, "digest").where("id <> point").select("id").distinct(), "copies")
    points = described.where(usable).join(broadcast_if_small(copies), "id", "left_anti")

    def shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows sorted by shingle, those whose shingle another row has too, with the first row's id."""
        shingle, leader, leads_at, sent = None, None, None, True
        for batch in batches:
            s, i, at = (batch.column(c).to_numpy() for c in ("shingle", "id", "place"))
            if len(s) == 0:
                continue
            new = np.ones(len(s), bool)
            new[1:] = s[1:] != s[:-1]
            new[0] = s[0] != shingle
            starts = np.flatnonzero(new)
            lead = np.where(np.cumsum(new) > 0, i[starts[np.maximum(np.cumsum(new) - 1, 0)]] if len(starts) else leader,
                            leader if leader is not None else 0)
            follows = ~new
            out = s[follows], i[follows], lead[follows], at[follows]
            # The first row of a run is sent once, as soon as a second one shows up.
            led = np.flatnonzero(follows[1:] & new[:-1])
            out = [np.append(x, y) for x, y in zip(out, (s[led], i[led], i[led], at[led]))]
            if follows[0] and not sent:
                out = [np.append(x, y) for x, y in zip(out, (shingle, leader, leader, leads_at))]
                sent = True
            if len(starts):
                last = starts[-1]
                shingle, leader, leads_at, sent = s[last], i[last], at[last], last < len(s) - 1
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in out[:3]), pa.array(out[3], pa.int32())],
                                             ["shingle", "id", "leader", "place"])

    postings = points.select(F.posexplode("first").alias("place", "shingle"), F.col("id").cast("long").alias("id"))
    shared = staged(postings.repartition("shingle").sortWithinPartitions("shingle", "id")
                    .mapInArrow(shared_only, "shingle bigint, id bigint, leader bigint, place int"), "shingle-postings")
    vectors = points.select(F.col("id").cast("long").alias("id"), "n", "counts")

    def roomy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = count_vectors(batch.column("ca")), count_vectors(batch.column("cb"))
            room = enough(np.minimum(a, b).sum(1, dtype=np.int64), batch.column("na").to_numpy(), batch.column("nb").to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(room))

    def side(name: str, table: DataFrame) -> DataFrame:
        return table.withColumnsRenamed({"id": name, **{c: f"{c[0]}{name}" for c in table.columns if c != "id"}})

    def links_among(pairs: DataFrame) -> DataFrame:
        """The pairs (``a``, ``b``) that reach the threshold on their full sets."""
        ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", SLICE_BYTES):
                found = shingle_sets(batch.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([fine_counts(s).tobytes() for s in found], pa.binary()),
                     pa.array([s.tobytes() for s in found], pa.binary())], ["id", "fine", "set"])

        def keep(pairs: DataFrame, column: str, dtype: type, shared: Callable, size: Callable) -> DataFrame:
            """The pairs whose values in ``column`` allow a link."""
            def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    fit = []
                    for x, y in zip(batch.column(f"{column[0]}a"), batch.column(f"{column[0]}b")):
                        x, y = (np.frombuffer(v.as_buffer(), dtype) for v in (x, y))
                        fit.append(bool(enough(shared(x, y), size(x), size(y))))
                    yield batch.select(["a", "b"]).filter(pa.array(fit, pa.bool_()))

            values = full.select("id", column)
            both = pairs.join(side("b", values), "b").join(side("a", values), "a")
            return staged(both.select("a", "b", f"{column[0]}a", f"{column[0]}b").mapInArrow(decide, "a bigint, b bigint"),
                          f"pairs-by-{column}")

        def in_both(x: np.ndarray, y: np.ndarray) -> int:
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            return np.count_nonzero(both[1:] == both[:-1])

        texts = rows.select(F.col("id").cast("long").alias("id"), "text").join(broadcast_if_small(ids), "id")
        full = staged(texts.mapInArrow(sets, "id bigint, fine binary, set binary"), "pair-sets").dropDuplicates(["id"])
        # Most pairs part on the small vectors, so that few full sets have to move.
        near = keep(pairs, "fine", np.uint8, most_shared, lambda v: int(v.sum(dtype=np.int64)))
        return keep(near, "set", np.uint64, in_both, len)

    likely = Window.partitionBy("a").orderBy(F.desc("times"), "b")
    first_pairs = (shared.where("id <> leader").groupBy(F.col("id").alias("a"), F.col("leader").alias("b"))
                   .agg(F.count(F.lit(1)).alias("times"))
                   .withColumn("choice", F.row_number().over(likely)).where("choice = 1").select("a", "b")
                   .join(side("a", vectors), "a").join(side("b", vectors), "b"))
    links = links_among(staged(first_pairs.mapInArrow(roomy, "a bigint, b bigint"), "pairs"))

    def links_between(links: DataFrame, most: int | None) -> DataFrame:
        """Links between the groups that ``links`` make: all, or those to the ``most`` nearest texts of each text."""
        grouped = shared.select("shingle", "id", "place").join(connected_components(links), "id", "left").select(
            "shingle", "id", "place", F.coalesce("component", "id").alias("component"))
        # A shared passage makes many shingles with the same documents; the first in the common order, that
        # of unsigned numbers, stands for all.
        holders = [F.count(F.lit(1)).alias("times"), F.bit_xor(F.xxhash64("id")).alias("mark"),
                   F.sum(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2**31))).alias("total")]
        mixed = (grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), *holders)
                 .where("low < high").groupBy("times", "mark", "total")
                 .agg(F.min_by("shingle", F.col("shingle").bitwiseXOR(F.lit(-2**63))).alias("shingle"))
                 .select("shingle", F.ceil(F.col("times") / run_rows).cast("int").alias("parts")))
        # A long run is cut into parts, and each two parts meet in a task of their own.
        own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
        cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                            lambda p: F.struct(F.least(p, own).alias("p"), F.greatest(p, own).alias("q")))
        before = Window.partitionBy("id").orderBy("place").rowsBetween(-EARLIER, -1)
        runs = (grouped.join(mixed, "shingle").withColumn("earlier", F.collect_list("shingle").over(before))
                .withColumn("cell", F.explode(cells)).join(vectors, "id")
                .select("shingle", "cell.p", "cell.q", "id", "place", "component", "n", "counts", "earlier"))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Pairs from each run of rows with equal shingle and cell, in rows sorted by them."""
            held: list[pa.RecordBatch] = []

            def pairs(run: pa.Table) -> pa.RecordBatch:
                ids, behind = run["id"].to_numpy(), run["n"].to_numpy() - run["place"].to_numpy()
                vectors, sizes = count_vectors(run["counts"]), run["n"].to_numpy()
                found = tree_pairs(vectors, sizes, run["component"].to_numpy(), enough)
                # Where this leaves too little, a match shares an earlier shingle and is found in its run.
                found = found[enough(behind[found].min(1), *sizes[found].T)]
                # Near copies share most of their shingles, but need to be compared only once.
                found = found[~met_before(found, run["earlier"])]
                found = ids[found if most is None else nearest_pairs(found, vectors, sizes, most)]
                return pa.RecordBatch.from_arrays([pa.array(found.max(1, initial=-2**63)), pa.array(found.min(1, initial=2**63 - 1))], ["a", "b"])

            for batch in batches:
                keys = np.column_stack([batch.column(c).to_numpy() for c in ("shingle", "p", "q")])
                if held:
                    before = [held[-1].column(c)[-1].as_py() for c in ("shingle", "p", "q")]
                    keys = np.vstack([before, keys])
                ends = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + (0 if held else 1)
                start = 0
                for end in ends.tolist():
                    yield pairs(pa.Table.from_batches([*held, batch.slice(start, end - start)]))
                    held, start = [], end
                if start < batch.num_rows:
                    held.append(batch.slice(start))
            if held:
                yield pairs(pa.Table.from_batches(held))

        pairs = (runs.repartition("shingle", "p", "q").sortWithinPartitions("shingle", "p", "q")
                 .mapInArrow(search, "a bigint, b bigint").distinct())
        return links_among(staged(pairs, "pairs"))

    for most in (2, None):
        links = links.union(links_between(links, most))
    found = connected_components(links)
    classes = (firsts.join(found, F.col("point") == F.col("id"), "left")
               .select("digest", F.coalesce("component", "point").alias("component")))
    return (members.join(classes, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id")))
