"""Toxicity by multiple-instance learning: labels of documents, scores of sentences.

A document is toxic when at least one of its sentences is. Sentence scores are
logistic in the words they hold and combine by noisy-or there, so training on
document labels alone teaches which sentences offend. The model is fitted on a
bounded sample of labelled documents; scoring reads every whole text and combines
its sentences the same way. Sentences with too little evidence count as exactly zero,
so a text doesn't become toxic by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.llm.byte_words import byte_array, byte_table, slices, word_hashes
from specimenry.llm.staging import staged

SENTENCE_END = np.frombuffer(b".!?\n", np.uint8)
# All ASCII characters but letters and digits end a word; the others belong to words.
NOT_IN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())
WORD_BITS = 20
# A word also counts by its first bytes, which inflected forms of it share.
STEMS = (4, 6)
# Log odds of a sentence before its telling words are added.
BIAS = -10.0
# What its telling words must add before a sentence counts at all.
LEAST_TOLD = 5.0


@dataclass
class ToxicityModel:
    """Weights by word slot, and the chance of a toxic label without any cause."""

    weights: np.ndarray
    leak: float


def sentence_words(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word slots, the sentence of each word, the document of each sentence, and each sentence's first byte."""
    data, offsets = byte_array(batch)
    hashes, starts, before = word_hashes(data, offsets, byte_table(NOT_IN_WORDS, lower=True), prefixes=STEMS)
    ends = np.cumsum(np.isin(data, SENTENCE_END))
    doc = np.repeat(np.arange(len(batch)), np.diff(before))
    place = ends[starts] if len(starts) else np.empty(0, np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])
    slot = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32).ravel()
    return slot, np.repeat(np.cumsum(new) - 1, len(STEMS) + 1), doc[new], starts[new] - offsets[doc[new]]


def _sentence_odds(weights: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
    """Chance that each of ``n`` sentences is toxic, from the weights of their words; zero if these add little.

    The exact zero keeps a text from becoming toxic by its number of sentences.
    """
    told = np.bincount(sentence, weights, n)
    return np.where(told >= LEAST_TOLD, 1 / (1 + np.exp(-np.clip(told + BIAS, -30, 30))), 0.0)


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
        steps: int = 150, penalty: float = 0.5) -> ToxicityModel:
    """Fit on documents given as (word slots, sentence of each word).

    Gradient steps on the noisy-or likelihood. Weights are never negative, and
    the penalty (in documents that a word must explain) sets those without
    enough evidence to zero.
    """
    rate = float(labels.mean()) if len(labels) else 0.0
    model = ToxicityModel(np.zeros(2**WORD_BITS), min(max(rate, 1e-3), 0.5))
    if not 0 < rate < 1:
        model.leak = rate
        return model
    pairs = [np.unique(sentence.astype(np.int64) << WORD_BITS | slot) for slot, sentence in documents]
    counts = [int(p[-1] >> WORD_BITS) + 1 if len(p) else 0 for p in pairs]
    doc_of = np.repeat(np.arange(len(pairs)), counts)
    first = np.concatenate([[0], np.cumsum(counts)])
    slot = np.concatenate([p & (2**WORD_BITS - 1) for p in pairs])
    sentence = np.concatenate([(p >> WORD_BITS) + f for p, f in zip(pairs, first)])
    vocabulary, word = np.unique(slot, return_inverse=True)
    n = int(first[-1])
    w, leak = np.full(len(vocabulary), 6.0), np.log(0.03 / 0.97)
    moments = np.zeros((2, len(vocabulary) + 1))
    for step in range(1, steps + 1):
        odds = _sentence_odds(w[word], sentence, n)
        base = 1 / (1 + np.exp(-leak))
        clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(odds, 1 - 1e-9)), len(pairs))) * (1 - base)
        # Derivative of the log-likelihood by each sentence's (and the leak's) log odds.
        pull = np.where(labels > 0, clean / np.maximum(1 - clean, 1e-9), -1.0)
        by_sentence = pull[doc_of] * odds
        by_word = np.bincount(word, by_sentence[sentence], len(w)) - penalty
        gradient = np.append(by_word, (pull * base).sum()) / len(pairs)
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        rate = 0.2 if step < 0.7 * steps else 0.05
        w, leak = np.maximum(w + rate * move[:-1], 0), leak + 0.05 * move[-1]
    model.weights[vocabulary] = w
    model.leak = float(1 / (1 + np.exp(-leak)))
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_documents: int = 12_000,
          min_toxic: int = 3) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` labelled documents, the same ones each time.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1); rows with nulls are
    ignored, and a document labelled twice counts as toxic if either says so.
    Only words that at least ``min_toxic`` toxic documents hold, and that are
    twice as frequent there as elsewhere, are learned; nothing else reaches the driver.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(max_documents)
    rows = staged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                  .join(F.broadcast(sample), "id").select("id", "text", "label"), "labelled")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents and toxic documents per word slot."""
        found = np.zeros((2, 2**WORD_BITS), np.int64)
        for batch in slices(batches, "text"):
            slot, sentence, doc_of, _ = sentence_words(batch.column("text"))
            pairs = np.unique(doc_of[sentence] << WORD_BITS | slot) if len(slot) else np.empty(0, np.int64)
            toxic = batch.column("label").to_numpy()[pairs >> WORD_BITS] > 0
            found[0] += np.bincount(pairs & (2**WORD_BITS - 1), minlength=2**WORD_BITS)
            found[1] += np.bincount(pairs[toxic] & (2**WORD_BITS - 1), minlength=2**WORD_BITS)
        used = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[0][used]), pa.array(found[1][used])],
                                         ["slot", "n", "toxic"])

    rate = rows.agg(F.avg("label")).first()[0] or 0.0
    telling = (rows.mapInArrow(spread, "slot bigint, n bigint, toxic bigint").groupBy("slot")
               .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
               .where((F.col("toxic") >= min_toxic) & (F.col("toxic") > 2 * rate * F.col("n"))).toArrow()["slot"])
    known = np.zeros(2**WORD_BITS, bool)
    known[telling.to_numpy()] = True
    known_slots = docs.sparkSession.sparkContext.broadcast(known)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            slot, sentence, doc_of, _ = sentence_words(batch.column("text"))
            sentence, slot = sentence[known_slots.value[slot]], slot[known_slots.value[slot]]
            cuts = np.searchsorted(doc_of[sentence] if len(sentence) else sentence,
                                   np.arange(1, batch.num_rows))
            local = sentence - np.searchsorted(doc_of, doc_of[sentence]) if len(sentence) else sentence
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.string()), batch.column("label"),
                 pa.array([x.astype(np.int32).tobytes() for x in np.split(slot, cuts)], pa.binary()),
                 pa.array([x.astype(np.int32).tobytes() for x in np.split(local, cuts)], pa.binary())],
                ["id", "label", "slots", "sentences"])

    found = rows.mapInArrow(words, "id string, label int, slots binary, sentences binary").toArrow()
    found = found.sort_by("id").to_pydict()
    return fit([(np.frombuffer(a, np.int32), np.frombuffer(b, np.int32))
                for a, b in zip(found["slots"], found["sentences"])], np.array(found["label"], dtype=float))


def document_odds(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Score per document; then per sentence its score, document and first byte."""
    slot, sentence, doc_of, first = sentence_words(texts)
    # A word counts once per sentence, as in training.
    pairs = np.unique(sentence.astype(np.int64) << WORD_BITS | slot)
    odds = _sentence_odds(model.weights[pairs & (2**WORD_BITS - 1)], pairs >> WORD_BITS, len(doc_of))
    clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(odds, 1 - 1e-9)), len(texts)))
    return 1 - (1 - model.leak) * clean, odds, doc_of, first


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text", toxic_from: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``toxic_from``.

    Only texts go to Python and only scores come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = slices([pa.RecordBatch.from_arrays([column], ["text"])], "text")
            yield pa.array(np.concatenate([np.empty(0), *(document_odds(p.column("text"), shared.value)[0] for p in parts)]))

    return docs.where(score(F.col(text_col)) < toxic_from)


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                    offending: float = 0.3) -> DataFrame:
    """``id_col``, ``score`` (chance that the document is toxic) and ``offending`` sentences per row.

    ``offending`` lists (first byte in the UTF-8 text, score) of sentences
    scoring at least ``offending``. Null and empty texts get the score of a
    document without any sentence, repeated rows equal ones; an empty table gives
    an empty result. Further columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores, odds, doc_of, first = document_odds(batch.column("text"), shared.value)
            bad = np.flatnonzero(odds >= offending)
            ends = np.searchsorted(doc_of[bad], np.arange(batch.num_rows + 1)).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(first[bad], pa.int64()), pa.array(odds[bad])],
                                               ["start", "score"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores),
                 pa.ListArray.from_arrays(pa.array(ends), spans)], ["id", "score", "offending"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"id {kind}, score double, offending array<struct<start: bigint, score: double>>")
            .withColumnRenamed("id", id_col))
