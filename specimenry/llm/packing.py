"""Pack tokenised documents into fixed windows next to lexically related ones.

Documents are tokenised once into a staged table and sorted by their most telling
shared terms, which brings related ones together. Each task then builds a BM25
inverted index over its shard, takes an unused document as seed and lets the
index return unused neighbours, which fill the seed's window best first. A
document that does not fit is cut at the window's end; its rest opens the next
window and becomes the next seed. Only the last window of a shard has padding.

Term statistics come from all documents; only the retrieval is per shard.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.llm.byte_words import slices
from specimenry.llm.staging import staged
from specimenry.llm.tokens import word_tokenizer

K1, B = 1.2, 0.75


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Staged rows ``id`` and ``ids``: each text's token ids and ``end_id``, as little-endian 32-bit numbers."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in slices(batches, "text"):
            ids, starts = tokenizer.encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            ends = ((starts + np.arange(len(starts))) * 4).astype(np.int64)
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed.cast(pa.binary())], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return staged(rows.mapInArrow(encode, f"id {kind}, ids binary"), "packing-tokens")


def term_statistics(tokens: DataFrame) -> tuple[dict[int, int], int, int]:
    """Documents per token id, number of documents and of tokens, over the whole table.

    What reaches the driver is bounded by the tokenizer's vocabulary.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread, docs, total = np.zeros(1 << 17, np.int64), 0, 0
        for batch in batches:
            for raw in batch.column("ids"):
                ids = np.frombuffer(raw.as_buffer(), "<u4")
                if len(ids) and ids.max() >= len(spread):
                    spread = np.append(spread, np.zeros(int(ids.max()) + 1, np.int64))
                spread[np.unique(ids)] += 1
                docs, total = docs + 1, total + len(ids)
        used = np.flatnonzero(spread)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, [-1, -2])), pa.array(np.append(spread[used], [docs, total]))], ["term", "n"])

    sums = tokens.select("ids").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    found = dict(map(tuple, sums.collect()))
    return found, found.pop(-1, 0), found.pop(-2, 0)


def by_topic(tokens: DataFrame, rarity: Broadcast, n_docs: int, mean_length: float, partitions: int,
             key_terms: int = 12) -> DataFrame:
    """``tokens`` in partitions sorted by each document's ``key_terms`` most telling terms, most common first.

    ``rarity`` has zero for terms that no other document holds. A random number
    after the terms lets documents with the same ones spread over partitions.
    Where partitions begin is read from about 100 documents for each of them.
    """
    def key(bounds: list[tuple[bytes, int]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            random = np.random.default_rng(TaskContext.get().partitionId())
            for batch in batches:
                topics, salt = [], random.integers(0, 2**62, batch.num_rows)
                for raw in batch.column("ids"):
                    ids = np.frombuffer(raw.as_buffer(), "<u4")
                    term, times = np.unique(ids, return_counts=True)
                    weight = rarity.value[term] * times / (times + K1 * (1 - B + B * len(ids) / mean_length))
                    best = np.argsort(-weight, kind="stable")[:key_terms]
                    best = np.sort(term[best[weight[best] > 0]])
                    topics.append(best[np.argsort(rarity.value[best], kind="stable")].astype(">u4").tobytes())
                part = [bisect_right(bounds, place) for place in zip(topics, salt.tolist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(topics, pa.binary()), pa.array(salt),
                                                  pa.array(part, pa.int32())], ["id", "ids", "topic", "salt", "part"])
        return run

    schema = f"id {tokens.schema['id'].dataType.simpleString()}, ids binary, topic binary, salt bigint, part int"
    bounds: list[tuple[bytes, int]] = []
    if partitions > 1:
        some = tokens.where(F.pmod(F.xxhash64("id"), F.lit(10**9)) < int(min(1, 100 * partitions / n_docs) * 10**9))
        seen = sorted((bytes(r.topic), r.salt) for r in some.mapInArrow(key([]), schema).select("topic", "salt").collect())
        bounds = [seen[len(seen) * i // partitions] for i in range(1, partitions)] if seen else []
    return (tokens.mapInArrow(key(bounds), schema).repartitionById(partitions, "part")
            .sortWithinPartitions("topic", "salt").select("id", "ids"))


class ShardIndex:
    """A BM25 inverted index over one shard's documents."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray, mean_length: float, query_terms: int):
        self.rarity, self.query_terms = rarity, query_terms
        parts = [np.unique(d, return_counts=True) for d in docs]
        sizes = np.array([len(p[0]) for p in parts])
        term = np.concatenate([p[0] for p in parts])
        times = np.concatenate([p[1] for p in parts]).astype(float)
        doc = np.repeat(np.arange(len(docs)), sizes)
        self.terms = [p[0] for p in parts]
        length = np.array([len(d) for d in docs])[doc]
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean_length))
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(rarity)))])

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share the seed's most telling terms, best first."""
        terms = self.terms[seed]
        telling = terms[(self.starts[terms + 1] - self.starts[terms] > 1) & (self.rarity[terms] > 0)]
        if len(telling) > self.query_terms:
            telling = telling[np.argpartition(-self.rarity[telling], self.query_terms)[:self.query_terms]]
        if len(telling) == 0:
            return telling.astype(np.int64)
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in telling]
        docs, place = np.unique(np.concatenate([self.doc[s] for s in spans]), return_inverse=True)
        scores = np.bincount(place, np.concatenate([self.weight[s] for s in spans]))
        free = unused[docs]
        return docs[free][np.argsort(-scores[free], kind="stable")]


def fill_windows(index: ShardIndex, lengths: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that fill one window after the other."""
    unused, pieces = np.ones(len(lengths), bool), []
    sequence = offset = following = 0
    queue: list[int] = []
    while True:
        while queue and not unused[queue[-1]]:
            queue.pop()
        if queue:
            doc = queue.pop()
        else:
            while following < len(lengths) and not unused[following]:
                following += 1
            if following == len(lengths):
                return pieces
            doc = following
        unused[doc] = False
        start, opened = 0, offset == 0
        while start < lengths[doc]:
            taken = min(window - offset, int(lengths[doc]) - start)
            pieces.append((doc, start, taken, sequence, offset))
            start, offset = start + taken, offset + taken
            if offset == window:
                sequence, offset, opened = sequence + 1, 0, start < lengths[doc]
        if opened:
            queue = index.neighbours(doc, unused)[::-1].tolist()


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = 8_000_000,
                   query_terms: int = 24) -> DataFrame:
    """Cut and pack all documents into sequences of ``window`` tokens.

    Returns one row per piece: ``id_col``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and the piece's ``ids`` (little-endian 32-bit numbers). Null
    and empty texts consist of ``end_id`` alone. Rows that repeat are packed
    each time; further columns of ``docs`` are ignored.
    """
    tokens = tokenise(docs, tokenizer_path, end_id, id_col, text_col)
    spread, n_docs, n_tokens = term_statistics(tokens)
    rarity = np.zeros(max(spread, default=0) + 2)
    for term, n in spread.items():
        rarity[term] = max(0.0, np.log((n_docs - n + 0.5) / (n + 0.5)))
    mean_length = n_tokens / max(n_docs, 1)
    shared = docs.sparkSession.sparkContext.broadcast(rarity)
    in_others = rarity.copy()
    in_others[[term for term, n in spread.items() if n == 1]] = 0
    related = by_topic(tokens, docs.sparkSession.sparkContext.broadcast(in_others), n_docs, mean_length,
                       max(1, -(-n_tokens // shard_tokens)))

    def pack(ids: pa.Array, held: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(d) for d in held])
        found = fill_windows(ShardIndex(held, shared.value, mean_length, query_terms), lengths, window)
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*found))
        parts = [held[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)]
        columns = {
            "id": ids.take(pa.array(doc)), "start": start, "length": length,
            "ids_crc32": np.array([zlib.crc32(p) for p in parts], np.int64), "doc_tokens": lengths[doc],
            "sequence_id": sequence + first_sequence, "offset": offset, "ids": pa.array(parts, pa.binary())}
        return (pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()],
                                           list(columns)), first_sequence + int(sequence[-1]) + 1)

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 40
        names, held, size = [], [], 0
        for batch in batches:
            start = 0
            for i, raw in enumerate(batch.column("ids")):
                held.append(np.frombuffer(raw.as_buffer().to_pybytes(), "<u4"))
                size += len(held[-1])
                if size >= shard_tokens or i == batch.num_rows - 1:
                    names.append(batch.column("id").slice(start, i + 1 - start))
                    start = i + 1
                if size >= shard_tokens:
                    packed, following = pack(pa.concat_arrays(names), held, following)
                    yield packed
                    names, held, size = [], [], 0
        if held:
            yield pack(pa.concat_arrays(names), held, following)[0]

    kind = tokens.schema["id"].dataType.simpleString()
    return (related.mapInArrow(pack_shards, f"id {kind}, start bigint, length bigint, ids_crc32 bigint, "
                              "doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
            .withColumnRenamed("id", id_col))
