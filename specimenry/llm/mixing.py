"""Mix sources to target weights with whole documents, by pivotal rounding.

Each document of a source should appear the same, usually fractional, number
of times. Pivotal rounding pairs two fractional documents and moves words from
one to the other, in a random direction, until one of the two is taken a whole
number of times; the other goes on to the next pair. Every move keeps the words
taken in total, and the chances are such that each document's expected number
of copies never changes.

Pairs are made inside bounded shards of one source and one size class. Each
shard leaves at most one fractional document; these residuals meet in a
reduction tree, level by level, until one per source and size class is left.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimenry.llm.staging import staged
from specimenry.operators.numbering import sequence_numbers

WORD_WITH_SPACE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
WORD = r"[^\x20\x09-\x0D]"
_EDGE = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null text has none."""
    words = F.length(F.regexp_replace(text, WORD_WITH_SPACE, "x"))
    return F.when(text.rlike(WORD), words).otherwise(0).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: its share by weight of all words.

    Weights repeat over the sources in code-point order, null last. A target
    stops at ``max_repeats`` times the source's size; the excess is shared
    again by weight among the others until no target is above its limit.
    """
    ranked = sequence_numbers(sources, [], [F.col("source").isNull(), F.col("source")], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = staged(ranked.select("source", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * max_repeats).alias("limit")), "mix-sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    per_weight, held = 0.0, -1
    while True:
        at_limit = F.col("limit") <= per_weight * F.col("weight")
        n, limits, free = ranked.agg(
            F.count_if(at_limit), F.coalesce(F.sum(F.when(at_limit, F.col("limit"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0.0))).first()
        if n == held or free == 0:
            break
        held, per_weight = n, (total - limits) / free
    return ranked.withColumn("target", F.least(F.col("limit"), F.lit(per_weight) * F.col("weight")))


def round_pairs(sizes: np.ndarray, parts: np.ndarray, seed: int) -> np.ndarray:
    """Round ``parts`` (chances between 0 and 1) pair by pair; at most one stays fractional.

    The sum of ``sizes * parts`` does not change.
    """
    parts = parts.astype(float).copy()
    chance = np.random.default_rng(seed).random(len(parts))
    open_one = -1
    for j in range(len(parts)):
        if not _EDGE < parts[j] < 1 - _EDGE:
            parts[j] = round(parts[j])
            continue
        if open_one < 0:
            open_one = j
            continue
        i, a, b = open_one, sizes[open_one], sizes[j]
        into_i = min((1 - parts[i]) * a, parts[j] * b)
        into_j = min(parts[i] * a, (1 - parts[j]) * b)
        moved = into_i if chance[j] * (into_i + into_j) < into_j else -into_j
        parts[i] += moved / a
        parts[j] -= moved / b
        still = [k for k in (i, j) if _EDGE < parts[k] < 1 - _EDGE]
        for k in (i, j):
            if k not in still:
                parts[k] = round(parts[k])
        open_one = still[0] if still else -1
    return parts


def round_last(sizes: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Round what is left of one source, largest document first, keeping the words near their sum."""
    parts, off = parts.astype(float).copy(), 0.0
    for i in np.argsort(-sizes, kind="stable"):
        up, down = off + (1 - parts[i]) * sizes[i], off - parts[i] * sizes[i]
        parts[i], off = (1.0, up) if abs(up) <= abs(down) else (0.0, down)
    return parts


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                shard_rows: int = 50_000) -> DataFrame:
    """How often each row of ``docs`` enters the mix.

    Returns ``id_col``, ``size`` (words of the text), ``source_size``,
    ``target`` (words its source should give), ``copies`` and ``taken``
    (``copies * size``). Texts without words are taken zero times. Equal input
    gives equal output: the random directions depend on the data alone. An
    empty table gives an empty result; further columns of ``docs`` are ignored.
    """
    sized = staged(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_repeats)
    size_class = F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(-1).cast("int")
    sized = sized.withColumn("size_class", size_class)
    targets = targets.select(F.col("source").alias("named"), "source_size", "target")
    groups = staged(sized.groupBy(F.col("source").alias("of_source"), F.col("size_class").alias("of_class")).count()
                    .join(targets, F.col("of_source").eqNullSafe(F.col("named")))
                    .select("of_source", "of_class", "source_size", "target",
                            F.ceil(F.col("count") / shard_rows).cast("int").alias("shards")), "mix-groups")
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size_class") == F.col("of_class"))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.join(groups, same)
            .select("id", "source", "size_class", "size", "source_size", "target",
                    F.pmod(F.xxhash64("id", "size"), F.col("shards")).alias("shard"),
                    wanted.alias("wanted"))
            .withColumn("copies", F.floor(F.when(F.col("size") > 0, F.col("wanted")).otherwise(0.0)))
            .withColumn("part", F.when(F.col("size") > 0, F.col("wanted") - F.col("copies")).otherwise(0.0))
            .drop("wanted"))

    def pair_up(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id"], ascending=False, kind="stable")
        seed = zlib.crc32(repr(keys).encode())
        return rows.assign(part=round_pairs(rows["size"].to_numpy(), rows["part"].to_numpy(), seed))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id"], ascending=False, kind="stable")
        return rows.assign(part=round_last(rows["size"].to_numpy(), rows["part"].to_numpy()))

    shards = groups.agg(F.max("shards")).first()[0] or 1
    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    keys = ["source", "size_class", "shard"]
    level = staged(rows.groupBy(*keys).applyInPandas(pair_up, rows.schema), "mix-level")
    done = level.where(~is_open)
    while shards > 1:
        shards = -(-shards // 1000)
        level = level.where(is_open).withColumn("shard", F.pmod(F.col("shard"), F.lit(shards)).cast("long"))
        level = staged(level.groupBy(*keys).applyInPandas(pair_up, rows.schema), "mix-level")
        done = done.unionByName(level.where(~is_open))
    done = done.unionByName(level.where(is_open).groupBy("source").applyInPandas(settle, rows.schema))
    copies = (F.col("copies") + F.col("part")).cast("long")
    return done.select(F.col("id").alias(id_col), "size", "source_size", "target",
                       copies.alias("copies"), (copies * F.col("size")).alias("taken"))
