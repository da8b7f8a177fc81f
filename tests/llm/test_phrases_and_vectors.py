"""Phrases, groups of near vectors and hard negatives against plain versions, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from specimenry.llm.grid_join import group_near_vectors
from specimenry.llm.hard_negatives import mine_hard_negatives, segment_summaries
from specimenry.llm.phrases import mine_phrases, pack_groups

VECTORS = "vec_id long, embedding array<float>, label int, id string, part int, cells string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with set phrases, repeated rows, odd blanks, and null, empty and very long texts."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(12)] + ["Ørsted", "of", "the"]
    made = []
    for i in range(150):
        parts = [rng.choice(words) for _ in range(rng.randint(0, 40))]
        parts[len(parts) // 2:len(parts) // 2] = ["New", "York", "State", "law"][:rng.randint(2, 4)]
        made.append(("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for p in parts), "da" if i % 3 else None))
    made += [(None, "da"), ("", None), (" \t\n", "da"), ("of the " * 40_000, "long"), ("...,,,", "da"), ("one", "single")]
    return [*made, made[0], made[0]]


def plain_phrases(texts, least, top):
    """All phrases counted in a dictionary."""
    f, n = Counter(), Counter()
    for text, lang in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            w = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(w)
            f.update((lang or "und", *w[i:i + d]) for d in range(1, 5) for i in range(len(w) - d + 1))
    frequent = {k: a for k, a in f.items() if len(k) > 2 and a >= least}
    covered = {(k[0], *k[i:i + d]) for k, a in frequent.items() for d in range(2, len(k) - 1) for i in range(1, len(k) - d + 1)
               if 100 * a >= 80 * f[k[0], *k[i:i + d]]}
    found = []
    for k, a in frequent.items():
        if k not in covered:
            sides = [(f[k[:c]], f[k[0], *k[c:]]) for c in range(2, len(k))]
            left, right = min(sides, key=lambda s: 2_000_000 * a // sum(s))
            found.append((k[0], -(2_000_000 * a // (left + right)), -a, " ".join(k[1:]), left, right, n[k[0]]))
    ranks, out = Counter(), []
    for lang, score, a, phrase, left, right, total in sorted(found, key=lambda r: (*r[:3], r[3].encode())):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase, -a, left, right, total, -score))
    return sorted(out)


@pytest.mark.parametrize(("top", "leaves"), [(2000, 2_000_000), (7, 20_000)])
def test_phrases_match_a_plain_count(spark, texts, top, leaves):
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "text string, lang string, word string, n int").repartition(3)
    got = mine_phrases(docs, least=5, top=top, group_leaves=leaves).collect()
    assert len(got) > 10
    assert sorted(tuple(r) for r in got) == plain_phrases(texts, 5, top)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_prefix_groups_keep_to_their_budget():
    first, parts = pack_groups({1: 4, 2: 5, 3: 40, 4: 6, 9: 4}, 10)
    assert (first[[1, 2, 3, 4, 9]] - first[1]).tolist() == [0, 0, 1, 5, 5] and parts[3] == 4 and parts[1] == 1


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: chains of close ones, copies, scaled copies, other lengths, and unusable ones."""
    rng = np.random.default_rng(5)
    made = []
    for i in range(240):
        v = rng.normal(size=6) if i % 4 == 0 else np.array(made[-1][1]) + rng.normal(size=6) * 0.12
        made.append((i, v.astype(np.float32).tolist(), int(i // 60 % 3), "x", 7, "y"))
    made += [(300 + i, made[8][1], 0, None, 0, None) for i in range(30)] + [(340, [2 * x for x in made[8][1]], 0, "", 1, "")]
    odd = [None, [], [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [2.0, 4.0]]
    made += [(400 + 50 * i, v, 1, "x", 1, "x") for i, v in enumerate(odd)]
    return [*made, (1000, made[0][1], None, "x", 1, "x")]


def _usable(v, zero):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v) and (zero or any(v))


def test_near_vectors_match_all_pairs(spark, vectors):
    links, least = Counter(), {r[0]: r[0] for r in vectors}
    pairs = []
    for a in vectors:
        for b in vectors:
            if a[0] < b[0] and a[2] == b[2] is not None and _usable(a[1], False) and _usable(b[1], False) and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                    pairs.append((a[0], b[0]))
                    links.update(pairs[-1])
    for _ in pairs:
        before = dict(least)
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    frame = spark.createDataFrame(vectors, VECTORS).repartition(4)
    for part_rows in (20_000, 25):
        got = group_near_vectors(frame, part_rows=part_rows).collect()
        assert sorted(tuple(r) for r in got) == sorted((r[0], links[r[0]], least[r[0]], least[r[0]] == r[0]) for r in vectors)
    assert max(links.values()) >= 31 and group_near_vectors(frame.limit(0)).count() == 0


def test_segment_bounds_hold():
    a, b = np.random.default_rng(1).normal(size=(2, 50, 10))
    for segments in (1, 3, 10, 16):
        (am, ad), (bm, bd) = segment_summaries(a, segments), segment_summaries(b, segments)
        assert (np.abs(a @ b.T - am @ bm.T) <= ad @ bd.T + 1e-9).all()


def test_hard_negatives_match_a_full_search(spark, vectors):
    rows = sorted((r[0], r[2], np.floor(256 * np.array(r[1], float)).astype(int)) for r in vectors
                  if _usable(r[1], True) and r[2] is not None and len(r[1]) == 6)
    want = []
    for i, label, v in rows:
        if i % 5 == 0:
            scored = sorted((-int(v @ w), j, other) for j, other, w in rows if j != i)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
                want += [(i, positive, r, n[1], -p, -n[0]) for r, n in enumerate(fits[:3], 1)]
    frame = spark.createDataFrame([*vectors, vectors[3]], VECTORS).repartition(4)
    for part_rows in (20_000, 25):
        got = mine_hard_negatives(frame, every=5, part_rows=part_rows, sample_rows=40).collect()
        assert len(want) > 100 and sorted(tuple(r) for r in got) == sorted(want)
    assert mine_hard_negatives(frame.limit(0), every=5).count() == 0
