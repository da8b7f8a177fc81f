"""Token ids of whole texts, with each distinct word tokenised once per Python worker.

The tokenizers concerned treat the parts of a text between white space
independently, so a word's ids can be remembered. Corpora repeat their words,
which makes this many times faster than tokenising every text in full.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from specimenry.llm.byte_words import WHITE_SPACE, byte_array, byte_table, word_hashes

# Marks that a word-level tokenizer always separates from a letter before them.
_MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?|%*#$&", np.uint8))
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SECOND_BYTES = np.array([0x80 <= b <= 0xBF and b not in (0x97, 0xB7) for b in range(256)])
MAX_WORDS = 2_000_000


class WordTokenizer:
    """Tokenises Arrow string batches with a tokenizers file that splits texts at white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.table = byte_table(WHITE_SPACE, lower=False)
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added)) if added else None
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory of words."""
        self.keys = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, count.sum())])
        order = np.argsort(merged := np.concatenate([self.keys, keys]), kind="stable")
        self.keys = merged[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text starts in them (one more for the end)."""
        data, offsets = byte_array(texts)
        cuts = np.zeros(len(data), bool)
        cuts[1:] = _MARKS[data[1:]] & _LETTERS[data[:-1]]
        cuts[2:] |= _MARKS[data[2:]] & _SECOND_BYTES[data[1:-1]] & (data[:-2] == 0xC3)
        # Tokens such as <|endoftext|> are only found in one piece.
        for token in self.added.finditer(data) if self.added else ():
            cuts[token.start():token.end()] = False
        hashes, starts, before = word_hashes(data, offsets, self.table, cuts)
        if len(starts) == 0:
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        keys, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > MAX_WORDS:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            ends = np.minimum(np.append(starts[1:], len(data)), offsets[np.searchsorted(offsets, starts, "right")])
            raw = data.tobytes()
            strip = WHITE_SPACE
            self._learn(keys[new], [raw[starts[i]:ends[i]].rstrip(strip).decode() for i in sample[new]])
            at = np.searchsorted(self.keys, keys)
        count, first = self.count[at][word], self.first[at][word]
        ends = np.cumsum(count)
        place = np.arange(ends[-1]) + np.repeat(first - (ends - count), count)
        return self.ids[place], np.concatenate([[0], ends])[before]


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``; it keeps its memory of words from task to task."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
