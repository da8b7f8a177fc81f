"""Frequent phrases of two to four words that occur together more often than their parts suggest.

The counts of all phrases are read from a suffix tree over words, which is
never built whole. Its prefixes are counted first. A prefix that is too rare
ends there; the others are packed into groups that fit a leaf budget, and a
prefix beyond the budget is extended by a word and divided. Every group gets
the suffixes below its prefixes, cut to four words and sorted, so that equal
beginnings lie together: a subtree whose node counts are sums over its leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specimenry.llm.byte_words import byte_array, byte_table, mix, word_hashes
from specimenry.llm.staging import staged

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_VALUES = byte_table(b" \t" + PIECE_ENDS, lower=True)
_KIND = (_VALUES == 0).astype(np.uint8)
_KIND[np.frombuffer(PIECE_ENDS, np.uint8)] = 2

FILTER_BITS = 26
BUCKETS = 1 << 14
WORDS = ["w1", "w2", "w3", "w4"]


@dataclass
class Words:
    """Words of some texts in order: bytes, first bytes of words, language number, id, and the id of each
    word together with the next one (0 where the piece ends)."""

    data: np.ndarray
    starts: np.ndarray
    language: np.ndarray
    ids: np.ndarray
    pairs: np.ndarray

    def text(self, word: int) -> str:
        """The word itself, in lower case."""
        end = self.starts[word + 1] if word + 1 < len(self.starts) else len(self.data)
        raw = self.data[self.starts[word]:end]
        return raw[:int(np.argmax(np.append(_KIND[raw], 1)))].tobytes().lower().decode()


def _language_key(name: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")) & ~np.uint64(1)


def _cuts(data: np.ndarray, offsets: np.ndarray, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of about ``max_bytes`` that end where a text or a piece of one ends."""
    low = 0
    while low < len(data):
        high = low + max_bytes
        while high < len(data):
            ends = np.flatnonzero(_KIND[data[low:high]] == 2)
            cut = max(int(offsets[np.searchsorted(offsets, high, "right") - 1]), low + int(ends[-1]) + 1 if len(ends) else 0)
            if cut > low:
                high = cut
                break
            high += max_bytes
        yield low, min(high, len(data))
        low = high


def words_of(batch: pa.RecordBatch, max_bytes: int = 4_000_000) -> Iterator[tuple[Words, list[str]]]:
    """Words of a batch with columns ``text`` and ``lang``, some megabytes at a time, and the language names."""
    data, offsets = byte_array(batch.column("text"))
    coded = batch.column("lang").fill_null("und").dictionary_encode()
    names, numbers = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    keys = np.array([_language_key(n) for n in names], np.uint64)
    for low, high in _cuts(data, offsets, max_bytes):
        part = data[low:high]
        first, last = np.searchsorted(offsets, low, "right") - 1, np.searchsorted(offsets, high, "left")
        edges = np.clip(offsets[first:last + 1], low, high) - low
        hashes, starts, before = word_hashes(part, edges, _VALUES)
        text = np.repeat(np.arange(first, last), np.diff(before))
        ids = np.maximum(mix(hashes ^ keys[numbers[text]]) & ~np.uint64(1), np.uint64(2))
        piece = np.cumsum(_KIND[part] == 2, dtype=np.int32)[starts]
        pairs = np.zeros(len(ids), np.uint64)
        joined = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        pairs[:-1] = np.where(joined, _pair(ids[:-1], ids[1:]), np.uint64(0))
        yield Words(part, starts, numbers[text], ids, pairs), names


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + b) | np.uint64(1)


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key`` and ``n`` of words and languages (even keys) and of pairs of neighbouring words (odd keys)."""
    for batch in batches:
        for words, names in words_of(batch):
            keys, n = np.unique(np.concatenate([words.ids, words.pairs[words.pairs > 0]]), return_counts=True)
            totals = np.bincount(words.language, minlength=len(names))
            keys = np.append(keys, np.array([_language_key(x) for x in names], np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.append(n, totals))], ["key", "n"])


def _filter_of(prefixes: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which the place of every key of ``prefixes`` is set."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")
    cells = prefixes.groupBy(F.shiftright(place, 6).cast("int").alias("cell")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def pack_groups(sizes: dict[int, int], budget: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of each bucket of prefixes.

    Buckets share a group while their leaves fit into ``budget``; one that
    exceeds it gets several, among which the third word decides.
    """
    first, parts = np.zeros(BUCKETS, np.int32), np.ones(BUCKETS, np.int32)
    group, held = 0, 0
    for bucket, n in sorted(sizes.items()):
        if held and held + n > budget:
            group, held = group + 1, 0
        first[bucket], parts[bucket] = group, max(1, -(-n // budget))
        held += n
        if held > budget:
            group, held = group + int(parts[bucket]), 0
    return first, parts


def _leaves(bits: np.ndarray, first: np.ndarray, parts: np.ndarray):
    """Suffixes of up to four words whose neighbours all form frequent pairs, and the words in them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            for words, names in words_of(batch):
                frequent = (words.pairs > 0) & _held(bits, words.pairs)
                at = np.flatnonzero(frequent)
                ids, goes_on = np.append(words.ids, np.zeros(3, np.uint64)), np.append(frequent, [False] * 3)
                third = np.where(goes_on[at + 1], ids[at + 2], np.uint64(0))
                fourth = np.where(goes_on[at + 1] & goes_on[at + 2], ids[at + 3], np.uint64(0))
                _, one, n = np.unique(_pair(_pair(words.pairs[at], third), fourth), return_index=True, return_counts=True)
                at, third, fourth = at[one], third[one], fourth[one]
                bucket = (words.pairs[at] >> np.uint64(1)) % np.uint64(BUCKETS)
                group = first[bucket] + (mix(third) % parts[bucket].astype(np.uint64)).astype(np.int32)
                keys = np.array([_language_key(x) for x in names], np.uint64)
                columns = [keys[words.language[at]], ids[at], ids[at + 1], third, fourth]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group, pa.int32()), *[pa.array(c.view(np.int64)) for c in columns], pa.array(n),
                     pa.nulls(len(n), pa.string()), pa.nulls(len(n), pa.string())], LEAF_FIELDS)
                seen, one = np.unique(words.ids[np.union1d(at, at + 1)], return_index=True)
                new = [(i, int(w)) for i, w in zip(seen.tolist(), np.union1d(at, at + 1)[one]) if i not in known]
                if len(known) > 1_000_000:
                    known.clear()
                known.update(i for i, _ in new)
                zero = pa.array(np.zeros(len(new), np.int64))
                spelled = pa.array(np.array([i for i, _ in new], np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [zero.cast(pa.int32()), zero, spelled, zero, zero, zero, zero,
                     pa.array([words.text(w) for _, w in new], pa.string()),
                     pa.array([names[words.language[w]] for _, w in new], pa.string())], LEAF_FIELDS)
    return run


LEAF_FIELDS = ["part", "lang_key", *WORDS, "n", "word", "lang"]
LEAF_SCHEMA = ("part int, lang_key bigint, w1 bigint, w2 bigint, w3 bigint, w4 bigint, n bigint, word string, "
               "lang string")


def _node_totals(least: int):
    """Sums over the leaves below each node of depth two to four, from sorted leaves.

    Nodes that may go on in another batch or group are passed on in parts,
    whatever their sum; the parts are added later.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            leaves = [batch.column(c).to_numpy() for c in ["lang_key", *WORDS]]
            n = batch.column("n").to_numpy()
            fresh = np.zeros(batch.num_rows, bool)
            fresh[0] = True
            fresh[1:] = (leaves[1][1:] != leaves[1][:-1]) | (leaves[2][1:] != leaves[2][:-1])
            for depth in (2, 3, 4):
                if depth > 2:
                    fresh[1:] |= leaves[depth][1:] != leaves[depth][:-1]
                starts = np.flatnonzero(fresh)
                total = np.add.reduceat(n, starts)
                kept = (total >= least) | (depth == 2)
                kept[[0, -1]] = True
                kept &= leaves[depth][starts] != 0
                columns = [c[starts[kept]] if i <= depth else np.zeros(int(kept.sum()), np.int64)
                           for i, c in enumerate(leaves)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in [*columns, total[kept]]], ["lang_key", *WORDS, "n"])
    return run


def _phrase(*words: Column | int) -> Column:
    """Columns of a phrase as one value; 0 stands for a missing word."""
    padded = [*words, 0, 0, 0, 0][:4]
    return F.struct(*[(F.lit(w).cast("bigint") if isinstance(w, int) else w).alias(c) for w, c in zip(padded, WORDS)])


def _by_length(make) -> Column:
    """``make(words)`` for phrases of each length, with the columns of their words."""
    w = [F.col(c) for c in WORDS]
    return F.when(F.col("w3") == 0, make(w[:2])).when(F.col("w4") == 0, make(w[:3])).otherwise(make(w))


def _score_cuts(phrases: DataFrame, counted: DataFrame) -> DataFrame:
    """``l``, ``r`` and ``score`` of each phrase's weakest cut."""
    def cuts(w: list[Column]) -> Column:
        return F.array(*[F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), _phrase(*part).alias("part"))
                         for k in range(1, len(w)) for side, part in (("l", w[:k]), ("r", w[k:]))])

    parts = phrases.select("lang_key", *WORDS, "a", F.explode(_by_length(cuts)).alias("cut"))
    sides = parts.select("lang_key", *WORDS, "a", "cut.k", "cut.side", "cut.part").join(counted, "part")
    both = sides.groupBy("lang_key", *WORDS, "a", "k").agg(
        F.max(F.when(F.col("side") == "l", F.col("n"))).alias("l"), F.max(F.when(F.col("side") == "r", F.col("n"))).alias("r"))
    wide = both.withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)"))
    return (wide.groupBy("lang_key", *WORDS, "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang_key", *WORDS, "a", "cut.l", "cut.r", "cut.score"))


def _within_longer(phrases: DataFrame) -> DataFrame:
    """The largest count of a longer phrase around each phrase that lies in one."""
    w = [F.col(c) for c in WORDS]
    inner = F.when(F.col("w4") != 0, F.array(_phrase(*w[:2]), _phrase(*w[1:3]), _phrase(*w[2:]), _phrase(*w[:3]),
                                             _phrase(*w[1:]))).otherwise(F.array(_phrase(*w[:2]), _phrase(*w[1:3])))
    return (phrases.where("w3 <> 0").select("a", F.explode(inner).alias("inner"))
            .groupBy("inner").agg(F.max("a").alias("around")).select("inner.*", "around"))


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80, group_leaves: int = 2_000_000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line
    ends, and these into words at blanks. A phrase is two to four neighbouring
    words of a piece that occur at least ``least`` times in the language. Cut
    in two, its score is 2,000,000 times its count ``a`` over the sum of its
    parts' counts ``l`` and ``r``, rounded down; the weakest cut counts, the
    first of equal ones. Phrases inside a longer one that covers at least
    ``covered_percent`` of their occurrences are left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``.

    A null text counts as empty, a null language as ``und``. Repeated rows
    count each time, ties go by count and then by the phrase's bytes, other
    columns are ignored, and a table without phrases gives no rows. Words are
    told apart by 64-bit hashes; what a group of prefixes holds is bounded by
    ``group_leaves`` before equal suffixes are merged.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    prefixes = staged(texts.mapInArrow(_count_prefixes, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
                      .where(F.col("n") >= least), "phrase-prefixes")
    pairs = prefixes.where("key & 1 = 1")
    buckets = pairs.groupBy(F.expr(f"shiftrightunsigned(key, 1) % {BUCKETS}").alias("b")).agg(F.sum("n")).collect()
    first, parts = pack_groups(dict(map(tuple, buckets)), group_leaves)
    groups = int((first + parts).max())
    leaves = staged(texts.mapInArrow(_leaves(_filter_of(pairs), first, parts), LEAF_SCHEMA), "phrase-leaves")

    subtrees = (leaves.where("word is null").drop("word", "lang").repartition(groups, "part")
                .sortWithinPartitions(*WORDS).mapInArrow(_node_totals(least), LEAF_SCHEMA.replace("part int, ", "")
                                                         .replace(", word string, lang string", "")))
    phrases = staged(subtrees.groupBy("lang_key", *WORDS).agg(F.sum("n").alias("a")).where(F.col("a") >= least), "phrases")
    words = prefixes.where("key & 1 = 0").select(_phrase(F.col("key")).alias("part"), "n")
    scored = _score_cuts(phrases, words.union(phrases.select(_phrase(*[F.col(c) for c in WORDS]).alias("part"), "a")))
    open_ones = (scored.join(_within_longer(phrases), WORDS, "left")
                 .where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * covered_percent)))
    best = Window.partitionBy("lang_key").orderBy(F.desc("score"), F.desc("a"))
    found = open_ones.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)

    spelled = leaves.where("word is not null").groupBy("w1").agg(F.min("word").alias("word"), F.min("lang").alias("lang"))
    each = found.select("lang_key", *WORDS, "a", "l", "r", "score", F.posexplode(F.array(*WORDS)).alias("i", "w")).where("w <> 0")
    texts_of = (each.join(spelled.withColumnRenamed("w1", "w"), "w").groupBy("lang_key", *WORDS, "a", "l", "r", "score")
                .agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("i", "word"))).alias("words"))
                .withColumn("phrase", F.array_join("words.word", " ")))
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = prefixes.where("key & 1 = 0").select(F.col("key").alias("lang_key"), "n")
    return (texts_of.join(totals, "lang_key").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
