"""Main text of web pages, found by a recurrent network that labels their blocks.

A page is a sequence of leaf blocks. A bidirectional LSTM reads a vector per
block (its tag path, its hashed words, its size and share of link text) and
decides for each, knowing all blocks before and after it, whether it belongs
to the article. It learns from layouts built with words of a bounded sample of
the pages themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.llm.byte_words import byte_array, byte_table, slices, word_hashes
from specimenry.llm.html_blocks import Block, leaf_blocks
from specimenry.llm.lstm import SequenceLabeller
from specimenry.llm.page_layouts import LayoutBuilder

PATH_SLOTS, WORD_SLOTS = 192, 32
_TABLE = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def _path_vector(path: tuple[str, ...], known: dict[tuple[str, ...], np.ndarray]) -> np.ndarray:
    if path not in known:
        known[path] = np.zeros(PATH_SLOTS)
        known[path][[crc32(label.encode()) % PATH_SLOTS for label in path]] = 1
    return known[path]


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: tag path, share of its words per hash slot, length, link share, end mark."""
    data, offsets = byte_array(pa.array([b.text for b in blocks], pa.string()))
    hashes, _, before = word_hashes(data, offsets, _TABLE)
    counts = np.diff(before)
    slot = np.repeat(np.arange(len(blocks)), counts) * WORD_SLOTS + (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
    words = np.bincount(slot, minlength=len(blocks) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
    known: dict[tuple[str, ...], np.ndarray] = {}
    size = np.log1p(counts)[:, None] / 5
    linked = np.array([[b.linked] for b in blocks])
    ended = np.array([[float(b.text[-1] in ".!?:")] for b in blocks])
    return np.hstack([np.array([_path_vector(b.path, known) for b in blocks]),
                      words / np.maximum(counts, 1)[:, None], size, linked, ended])


def train_labeller(texts: list[str], layouts: int = 1500, seed: int = 11) -> SequenceLabeller:
    """A labeller trained on ``layouts`` built pages whose words come from ``texts``."""
    builder, sequences, labels = LayoutBuilder(texts, seed), [], []
    for _ in range(layouts):
        page, wanted = builder.page()
        blocks = leaf_blocks(page)
        if len(blocks) == len(wanted) and blocks:
            sequences.append(block_vectors(blocks))
            labels.append(np.array(wanted, float))
    model = SequenceLabeller(sequences[0].shape[1])
    model.train(sequences, labels)
    return model


def in_article(blocks: list[Block], chances: np.ndarray) -> np.ndarray:
    """Which blocks belong to the article: their own log odds and the mean of their part of the page decide together.

    So a line that reads unlike an article stays with the paragraphs around it.
    """
    odds = np.log(np.clip(chances, 0.001, 0.999)) - np.log1p(-np.clip(chances, 0.001, 0.999))
    _, part = np.unique([b.part for b in blocks], return_inverse=True)
    return odds + 2 * (np.bincount(part, odds) / np.bincount(part))[part] >= 0


def main_texts(pages: list[str], model: SequenceLabeller, together: int = 256) -> list[str]:
    """The article text of each page: its blocks in page order, joined by one space."""
    found = [leaf_blocks(p) for p in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, b in enumerate(found) if b), key=lambda i: len(found[i]))
    for at in range(0, len(order), together):
        chosen = order[at:at + together]
        vectors = block_vectors([b for i in chosen for b in found[i]])
        cuts = np.cumsum([len(found[i]) for i in chosen])[:-1]
        for i, chances in zip(chosen, model.label(np.split(vectors, cuts))):
            texts[i] = " ".join(b.text for b, c in zip(found[i], in_article(found[i], chances)) if c)
    return texts


def sample_texts(pages: DataFrame, sample_pages: int, sample_words: int) -> list[str]:
    """Up to ``sample_words`` words of up to ``sample_pages`` different pages, the same ones each time."""
    keyed = pages.where("html is not null").select(F.xxhash64("html").alias("key"), "html")
    last = keyed.select("key").distinct().orderBy("key").limit(sample_pages).agg(F.max("key")).first()[0]

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [" ".join(b.text for b in leaf_blocks(h)).split()[:sample_words] for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([" ".join(w) for w in found], pa.string())],
                                             ["key", "words"])

    chosen = keyed.where(F.col("key") <= F.lit(last)).mapInArrow(words, "key bigint, words string").dropDuplicates(["key"])
    return [r.words for r in sorted(chosen.collect())]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      sample_pages: int = 200, sample_words: int = 1_000) -> DataFrame:
    """``id_col``, ``url_col`` and ``text`` of every page, from its whole HTML.

    Only the training layouts take their words from a sample of the pages.
    Null, empty and text-free pages give an empty text, repeated rows equal
    ones, and an empty table an empty result; further columns of ``pages`` are
    ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    model = train_labeller(sample_texts(rows.select("html"), sample_pages, sample_words))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            html = [h or "" for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"),
                                              pa.array(main_texts(html, shared.value), pa.string())], ["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(extract, f"id {kind}, url string, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
