"""Suffix arrays by induced sorting, with numpy steps over whole buckets.

Suffixes are classified as larger or smaller than their right neighbour. The
leftmost smaller ones are sorted first; walking the buckets once upward and
once downward then puts all others in place. Within a bucket the suffixes known
so far are handled together, so the number of steps depends on the alphabet and
not on the length of the text.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a place later; the last one never does."""
    up = np.append(text[:-1] < text[1:], False)
    decided = np.append(text[:-1] != text[1:], True)
    place = np.where(decided, np.arange(len(text)), len(text))
    return up[np.minimum.accumulate(place[::-1])[::-1]]


def _walk(text: np.ndarray, smaller: np.ndarray, seeds: dict[int, list[np.ndarray]], upward: bool,
          first: np.ndarray) -> dict[int, list[np.ndarray]]:
    """Place suffixes of one class by walking the buckets and looking one position to the left of each entry.

    ``seeds`` holds each bucket's known suffixes of the other class in walking
    order, ``first`` what comes before all buckets.
    """
    buckets: dict[int, list[np.ndarray]] = {}

    def push(found: np.ndarray) -> None:
        left = found[found > 0] - 1
        left = left[smaller[left] != upward]
        letters = text[left]
        order = np.argsort(letters, kind="stable")
        left, letters = left[order], letters[order]
        if len(left):
            cuts = np.flatnonzero(letters[1:] != letters[:-1]) + 1
            for part in np.split(left, cuts):
                buckets.setdefault(int(text[part[0]]), []).append(part)

    if len(first):
        buckets[int(text[first[0]])] = [first]
    letters = np.flatnonzero(np.bincount(text)).tolist()
    for letter in letters if upward else letters[::-1]:
        own, done = buckets.setdefault(letter, []), 0
        while done < len(own):  # runs of one letter lengthen the bucket while it is read
            fresh, done = own[done:], len(own)
            push(np.concatenate(fresh))
        if seeds.get(letter):
            push(np.concatenate(seeds[letter]))
    return buckets


def _by_letter(text: np.ndarray, ordered: np.ndarray) -> dict[int, list[np.ndarray]]:
    """``ordered`` suffixes split by first letter, keeping their order."""
    order = np.argsort(text[ordered], kind="stable")
    parts = np.split(ordered[order], np.flatnonzero(np.diff(text[ordered[order]].astype(np.int64))) + 1)
    return {int(text[p[0]]): [p] for p in parts if len(p)}


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    larger = _walk(text, smaller, _by_letter(text, leftmost), True, np.array([len(text) - 1]))
    downward = {letter: [p[::-1] for p in parts[::-1]] for letter, parts in larger.items()}
    placed = _walk(text, smaller, downward, False, np.empty(0, np.int64))
    parts = []
    for letter in np.flatnonzero(np.bincount(text)).tolist():
        parts += larger.get(letter, [])
        parts += [p[::-1] for p in placed.get(letter, [])[::-1]]
    return np.concatenate(parts)


def _ranks_by_doubling(names: np.ndarray) -> np.ndarray:
    """Rank of each suffix of ``names``, doubling the compared length until all ranks differ."""
    rank, step = names, 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-step or None] = rank[step:] + 1 if step < len(rank) else 0
        pair = rank * (len(rank) + 2) + following
        order = np.argsort(pair, kind="stable")
        new = np.cumsum(np.append(0, pair[order][1:] != pair[order][:-1]))
        rank = np.empty(len(rank), np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == len(rank) - 1 or step >= len(rank):
            return rank


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return induce(text, smaller, leftmost)
    roughly = induce(text, smaller, leftmost)  # sorts the substrings between leftmost smaller places
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ordered = roughly[is_leftmost[roughly]]
    ends = np.append(leftmost[1:], len(text) - 1)
    length = np.zeros(len(text), np.int64)
    length[leftmost] = ends - leftmost + 1
    a, b = ordered[:-1], ordered[1:]
    same = length[a] == length[b]
    check, at = np.flatnonzero(same), 0
    while len(check):
        check = check[length[a[check]] > at]
        differ = text[a[check] + at] != text[b[check] + at]
        same[check[differ]] = False
        check, at = check[~differ], at + 1
    same[(a == leftmost[-1]) | (b == leftmost[-1])] = False  # the text's end follows only the last one
    names = np.empty(len(text), np.int64)
    names[ordered] = np.cumsum(np.append(0, ~same))
    names = names[leftmost]
    if names.max() + 1 < len(names):
        names = _ranks_by_doubling(names)
    return induce(text, smaller, leftmost[np.argsort(names, kind="stable")])


def common_prefixes(text: np.ndarray, order: np.ndarray, longest: int) -> np.ndarray:
    """By text position, the bytes each suffix shares with the one before it in ``order``, up to ``longest``.

    Where both suffixes follow the same byte, they share one byte less than the
    suffixes that start there. Only the other places are compared, eight bytes
    at a time; the rest is counted down from them.
    """
    place = np.arange(len(text))
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    follows = np.zeros(len(text), bool)
    follows[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    compared = np.flatnonzero(~follows)

    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(padded) - 7, 8), (1, 1))
    shared, room = np.zeros(len(text), np.int64), len(text) - np.maximum(place, before)
    open_ones, at = compared[before[compared] >= 0], 0
    while len(open_ones):
        a = np.ascontiguousarray(words[open_ones + at]).view(np.uint64).ravel()
        b = np.ascontiguousarray(words[before[open_ones] + at]).view(np.uint64).ravel()
        differ = a ^ b
        here = np.where(differ == 0, 8, np.log2((differ & (~differ + np.uint64(1))).astype(np.float64) + (differ == 0)) // 8)
        shared[open_ones] += here.astype(np.int64)
        at += 8
        open_ones = open_ones[(differ == 0) & (room[open_ones] > at)]
    shared = np.minimum(shared, room)
    from_place = np.maximum.accumulate(np.where(follows, 0, place))
    return np.minimum(shared[from_place] - (place - from_place), longest)
