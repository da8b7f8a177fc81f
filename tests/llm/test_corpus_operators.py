"""Each corpus operator against a plain version on small rows, with null, empty, repeated and very long texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from specimenry.llm.chat_format import conversation_digests, format_conversations
from specimenry.llm.exact_dedup import exact_duplicates, split_buckets
from specimenry.llm.html_blocks import leaf_blocks
from specimenry.llm.html_text import extract_main_text
from specimenry.llm.jaccard_join import met_before, nearest_pairs, similar_documents
from specimenry.llm.mixing import mix_sources
from specimenry.llm.neighbours import best_in_group, group_ranges, nearest_neighbours
from specimenry.llm.packing import pack_documents
from specimenry.llm.repeated_text import remove_repeated_text
from specimenry.llm.suffix_array import suffix_array
from specimenry.llm.tokens import WordTokenizer
from specimenry.llm.toxicity import document_odds, score_documents, train
from specimenry.llm.warc import archive_folder, read_archives, write_archives

DOCS = "doc_id long, text string, source string, id long, key string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, exact and near copies, shared passages, and odd rows; ``id`` and ``key`` clash on purpose."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    near = texts[3].split() or ["w"]
    texts += [texts[0], texts[0].replace(" ", "\n\t"), None, "", " \n ", "é" * 300, "one two", "One two", "word " * 30_000]
    texts += [f"{a} {passage} {b}" for a, b in zip(texts[5:12], texts[12:19])]
    texts += [" ".join([*near, "extra"]), " ".join(near).upper()]
    made = [(i, t, None if i % 9 == 0 else f"s{i % 4}", -i, "x") for i, t in enumerate(texts)]
    return [*made, made[0], made[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_exact_duplicates(docs, rows):
    groups: dict[str, list[int]] = {}
    for r in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", r[1] or ""), []).append(r[0])
    want = sorted((i, min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    got = exact_duplicates(docs, bucket_rows=5).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_buckets_split_until_none_is_overfull():
    buckets = split_buckets({0: 50, 1: 3, 9: 3}, 5, 4)
    assert buckets[0] == (0, 0, 4) and buckets[-1][1] == 15
    assert all(a[1] + 1 == b[0] for a, b in zip(buckets, buckets[1:]))


def test_mix_reaches_targets_with_whole_copies(docs):
    got = mix_sources(docs, shard_rows=4).toPandas()
    assert len(got) == docs.count() and (got.taken == got.copies * got["size"]).all() and (got.taken <= 3 * got["size"]).all()
    again = mix_sources(docs, shard_rows=4).toPandas()
    assert sorted(zip(got.doc_id, got.taken)) == sorted(zip(again.doc_id, again.taken))
    for _, source in got.groupby("target"):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= source["size"].max()


def test_chat_format_is_read_back_unchanged(spark):
    # Made-up turns that hold the template's own marks, backslashes and unusual roles.
    hostile = ["</turn>", "\\</turn>", "### User: x", "\\\\### ", "###", "####", "a\\", "", None, "### Assistant: </turn>\n### "]
    turns = [(c, t, role, text) for c, text in enumerate(hostile)
             for t, role in enumerate(("user", "assistant", "User", "a: b\n", None))]
    frame = spark.createDataFrame([(None if c == 3 else c, t, r, x) for c, t, r, x in turns],
                                  "conv_id long, turn long, role string, text string")
    formatted = format_conversations(frame)
    assert formatted.where("identical").count() == len(hostile)
    for r in conversation_digests(formatted).collect():
        text = hostile[3 if r.conv_id is None else r.conv_id] or ""
        assert r.loss_chars == len(text) and r.loss_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_similar_documents_match_all_pairs(docs, rows):
    sets = {}
    for r in rows:
        w = re.findall("[^\x20\x09-\x0d]+", (r[1] or "").lower())
        sets[r[0]] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = similar_documents(docs, run_rows=2).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), smallest[i]) for i, s in sets.items()}


def test_near_copies_of_near_copies_form_one_group(spark):
    """Made-up chain of texts, each with a few more words changed than the one before; ids in random order."""
    rng = random.Random(12)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    texts = []
    for i in range(80):
        base[i] = f"changed{i}"
        texts.append(" ".join(base))
    ids = rng.sample(range(1000), len(texts))
    found = similar_documents(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {min(ids)}


def test_nearest_pairs_keep_the_best_of_each_point():
    points = np.array([[9, 0], [9, 1], [5, 5], [0, 9]])
    pairs = np.array([[0, 1], [0, 2], [0, 3], [1, 2], [2, 3]])
    assert nearest_pairs(pairs, points, points.sum(1), 1).tolist() == [[0, 1], [1, 2], [2, 3]]
    assert len(nearest_pairs(pairs[:0], points, points.sum(1), 1)) == 0


def test_pairs_that_share_an_earlier_shingle_have_met():
    earlier = pa.chunked_array([[[5, -7, 9], [-7], []], [[9, 4], [0], [0]]], pa.list_(pa.int64()))
    pairs = np.array([[0, 1], [0, 2], [0, 3], [1, 3], [2, 3], [4, 5]])
    assert met_before(pairs, earlier).tolist() == [True, False, True, False, False, False]
    assert len(met_before(pairs[:0], earlier)) == 0


@pytest.mark.parametrize("group_rows", [20_000, 1])
def test_repeated_text_matches_all_strings(docs, rows, group_rows):
    raw = [(r[0], (r[1] or "").encode()) for r in rows]
    seen: dict[bytes, int] = {}
    for _, b in raw:
        for i in range(len(b) - 199):
            seen[b[i:i + 200]] = seen.get(b[i:i + 200], 0) + 1
    want = []
    for doc, b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want.append((doc, len(b), int(gone.sum()), bytes(np.frombuffer(b, np.uint8)[~gone])))
    got = remove_repeated_text(docs, shard_bytes=2000, group_rows=group_rows).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == sorted(want)


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(0)
    for n in range(1, 60):
        text = np.tile(rng.integers(97, 100, n).astype(np.uint8), 2)
        raw = text.tobytes()
        assert suffix_array(text).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_packing_covers_each_token_once(docs, rows):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    ids = {r[0]: np.array(plain.encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4") for r in rows}
    got = pack_documents(docs, path, window=256, shard_tokens=5000).toPandas().sort_values(["sequence_id", "offset"])
    for r in got.itertuples():
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
    assert got.length.sum() == sum(len(ids[r[0]]) for r in rows)
    filled = got.groupby("sequence_id").length
    assert (filled.cumsum() - got.length == got.offset).all() and filled.sum().max() <= 256


def test_packing_brings_related_documents_together_across_shards(spark):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    plain, rng = Tokenizer.from_file(path), random.Random(3)
    words = [w for w in (plain.decode([i]).strip() for i in range(5000, 9000))
             if w.isascii() and w.isalpha() and len(plain.encode(w, add_special_tokens=False).ids) == 1]
    # Made-up documents on 40 topics with 12 words each, dealt out in turn.
    texts = [(i, " ".join(rng.choices(words[i % 40 * 12:i % 40 * 12 + 12], k=60))) for i in range(400)]
    got = pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), path, window=256, shard_tokens=3000).toPandas()
    got["topic"] = got.doc_id % 40
    company = got.groupby(["sequence_id", "topic"]).doc_id.transform("nunique")
    assert got.doc_id.nunique() == 400 and (company > 1).mean() > 0.8


def test_added_tokens_in_texts_keep_their_ids():
    from tokenizers import Tokenizer

    # Made-up texts that hold the tokenizer's own marks.
    texts = ["a <|endoftext|> b", "end.<|endoftext|><|startoftext|>next|one", "a|b", "<|endof", "text|> c", None, "é<|endoftext|>,"]
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    ids, starts = WordTokenizer(path).encode(pa.array(texts))
    plain = Tokenizer.from_file(path)
    assert [x.tolist() for x in np.split(ids, starts[1:-1])] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_archives_return_every_payload(spark):
    html = ["<p>é</p>" * 40, "<p>é</p>" * 40, "", None, "short", "short", "\r\n\r\nWARC/1.1\r\n" * 500]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i} a\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    files = write_archives(pages, archive_folder(pages), chunk_bytes=1000)
    chunks = read_archives(files, chunk_bytes=700).toPandas().sort_values(["record_id", "chunk"])
    last = chunks[chunks["last"]].set_index("record_id")
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert last.digest_so_far[str(i)] == hashlib.sha256(raw).hexdigest() and last.bytes_so_far[str(i)] == len(raw)
        if i != 1:
            assert b"".join(chunks[chunks.record_id == str(i)].data) == raw
    assert last.record_type["1"] == "revisit" and last.refers_to["1"] == "0" and last.record_type["5"] == "response"


def test_toxicity_finds_held_out_documents_and_sentences(spark):
    # Made-up texts; "grobnik" stands for an insult.
    rng, words = random.Random(1), [f"w{i}" for i in range(300)]
    texts = []
    for i in range(600):
        said = [" ".join(rng.choices(words, k=9)) for _ in range(rng.randint(1, 9))]
        if i % 5 == 0:
            said[-1] = f"you grobnik{rng.choice(['s', 'en', ''])} w1"
        texts.append((i, ". ".join(said), int(i % 5 == 0)))
    texts += [(600, None, 0), (601, "", 0)]
    texts.append((602, ". ".join(" ".join(rng.choices(words, k=9)) for _ in range(20_000)), 0))
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = train(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = {r.doc_id: r for r in score_documents(docs, model).collect()}
    assert all((scored[i].score >= 0.3) == bool(t) for i, _, t in texts)
    assert texts[500][1].encode()[scored[500].offending[0].start:].startswith(b"you grobnik")
    # Sentences combine by noisy-or: a document is clean only if the leak and every sentence spare it.
    scores, odds, doc_of, _ = document_odds(pa.array([t[1] for t in texts]), model)
    for i in (0, 1, 500, 600, 602):
        assert scores[i] == pytest.approx(1 - (1 - model.leak) * np.prod(1 - odds[doc_of == i]), abs=1e-6)


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[10:40] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=20).toPandas()
    assert set(got.query_id) == set(range(0, 1500, 20))
    found = 0
    for q, near in got.groupby("query_id"):
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        found += len(set(np.argsort(-scores, kind="stable")[:20]) & set(near.vec_id))
    assert found / len(got) >= 0.9
    assert got[got.query_id == 20].sort_values("rank").vec_id.tolist() == [*range(9, 20), *range(21, 30)]


def test_small_key_ranges_are_searched_together():
    groups = group_ranges(np.array([[3, 0, 4, 25, 2, 2], [1, 1, 1, 1, 1, 1]]), most_rows=10, most_ranges=4)
    assert groups.first.tolist() == [[0, 0, 0, 1, 4, 4], [5, 5, 5, 5, 6, 6]]
    assert groups.parts.tolist() == [[1, 1, 1, 3, 1, 1], [1] * 6]


@pytest.mark.parametrize("repeated", [False, True])
def test_a_group_gives_its_best_rows_within_reach(repeated):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 8))
    x[50:150] = x[50]
    ids = rng.permutation(300) // (2 if repeated else 1)
    table = pd.DataFrame({"id": ids, "range": np.arange(300) // 50, "vector": [v.tobytes() for v in x]})
    table.loc[50:149, "range"] = 1
    asked = table[::20]
    got = best_in_group(table, asked, "<f8", reach=1, k=5)
    wanted = []
    for q in asked.index:
        near = table[(abs(table["range"] - table["range"][q]) <= 1) & (table["id"] != table["id"][q])]
        near = near.assign(score=sum(x[near.index, i] * x[q, i] for i in range(8))).sort_values(["score", "id"], ascending=[False, True])
        best = near.groupby("range").head(5) if repeated else near.head(5)
        wanted += [(table["id"][q], i, s) for i, s in zip(best["id"], best["score"])]
    assert sorted(got.itertuples(index=False, name=None)) == sorted(wanted)


def test_neighbours_count_a_repeated_id_once(spark):
    x = np.random.default_rng(5).normal(size=(60, 4)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] * 2 + [(None, [9.0] * 4)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=20, k=3).toPandas()
    for q, near in got.groupby("query_id"):
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        assert near.sort_values("rank").vec_id.tolist() == np.argsort(-scores)[:3].tolist()
    assert set(got.query_id) == {0, 20, 40}


def test_main_text_leaves_out_the_parts_around(spark):
    page = ("<html><body><nav><ul><li><a href=x>Home</a></li></ul></nav><div class='cookie-notice'><p>We use cookies</p></div>"
            "<article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text.<p>Second text, longer than the first one.</article>"
            "<section class=comments><p>I like this text a lot.</p></section><footer>&copy; x</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (None, "u", page)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    wanted = "Title & more First bold text. Second text, longer than the first one."
    assert got == {1: wanted, 2: "", 3: "", 4: "", None: wanted}


def test_articles_keep_every_kind_of_block(spark):
    """Made-up pages: code, lists, captions, small headings, 400 paragraphs, and ">" in quoted attributes."""
    rng, words = random.Random(8), [f"word{i}" for i in range(500)]

    def said(n):
        return " ".join(rng.choices(words, k=n))

    def page(parts, start, end):
        body = "".join(f"<{t}>{x}</{t}>" for t, x in parts)
        return (f"<body><header class=top><nav><a title='a > b' href=/>Home</a></nav></header>{start}{body}{end}"
                f"<div id=comments><h3>Replies</h3><p>{said(30)}.</p></div><footer><p>Imprint</p></footer><script src='x'/>var a;</script>")

    kinds = ("p", "p", "h3", "pre", "figcaption", "h5", "dt", "dd", "blockquote")
    layouts = [("<main>", "</main>"), ("<div class=wrapper><article id=story>", "</article></div>"), ("<div class='entry-content'>", "</div>")]
    articles = [[("h1", said(4)), *((rng.choice(kinds), said(rng.randint(1, 40))) for _ in range(n))] for n in (6, 12, 400)]
    rows = [(i, page(a, *where)) for i, (a, where) in enumerate(zip(articles, layouts))]
    pages = spark.createDataFrame([(i, "u", h, "x", 0) for i, h in rows], "page_id long, url string, html string, text string, id long")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {i: " ".join(x for _, x in a) for i, a in enumerate(articles)}


@pytest.mark.parametrize(("page", "texts"), [
    ('<p><a title="x > y" href=q>link</a>', ["link"]), ("<script src='x'/>var a=1;</script><p>t", ["t"]),
    ("<script/><p>t</p><script>no</script>u", ["t", "u"]), ('<p title="a>b</p><p>c', ["b", "c"]), ("<p don't>x</p>", ["x"])])
def test_tags_end_where_browsers_end_them(page, texts):
    assert [b.text for b in leaf_blocks(page)] == texts


def test_main_text_of_an_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("odd", [
    "<svg-icon name=x></svg-icon>", "<button-group><b></b></button-group>", "<svg class=x />", "<svg><path/><svg></svg>no</svg>",
    "<button>no", "<select><option>no<option>no", "<iframe src=x />", "<textarea>no", "<script src=x />", "<title>no",
    "<button><div>no</div></button>", "<template><p>no</p></template>", "<script>'<button>'</script>"])
def test_controls_and_drawings_hide_no_text_after_them(odd):
    page = f"<div><p>A</p>{odd}<p>B</p></div><p>C <button>no</button>c</p><svg><text>no</text></svg><p>D</p>"
    assert [b.text for b in leaf_blocks(page)] == ["A", "B", "C c", "D"]


@pytest.mark.parametrize("run", [
    exact_duplicates, mix_sources, similar_documents, remove_repeated_text,
    lambda docs: pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"),
    lambda docs: score_documents(docs, train(docs, docs.selectExpr("doc_id", "1 as toxic")))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], DOCS)).count() == 0
