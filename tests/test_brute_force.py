"""Jobs whose output has no fixed form, checked against plain-Python versions
of their rules over whole test tables (regular and odd rows): taxon-name
splitting, text repair, accepted-name splitting, taxon matching and the
unique-taxa pick."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from table_dirs import data_dir, odd_data
from specimenry.functions import specimen_taxa as st
from specimenry.functions.match_json import repair_text
from specimenry.operators import folders as fo
from specimenry.operators import mapping as mp
from specimenry.sources.tables import read_table

ROOTS = [pytest.param("sf0.1", id="sf0.1"), pytest.param("odd", id="odd")]

# Java's \s: space, tab, line breaks, form feed, vertical tab.
WS = re.compile(r"[ \t\n\x0b\f\r]+")


def _root(name: str) -> str:
    return odd_data() if name == "odd" else data_dir(name)


def _rank(text):
    if text is None:
        return None
    t = text.strip(" ")
    return int(t.split(".")[0]) if re.fullmatch(r"[0-9]+(\.0)?", t) else None


def _norm(t: str) -> str:
    return re.sub(r"\.+$", "", t.replace("×", "x")).lower()


def _stop(t: str, markers) -> bool:
    return _norm(t) in markers or (t[:1] == "(") or (t[:1].isupper())


def _zone(toks, start, markers):
    if start >= len(toks):
        return []
    end = next((i for i in range(start, len(toks)) if _stop(toks[i], markers)), len(toks))
    return toks[start:end]


def _epithet(z):
    if not z:
        return None
    nz = [_norm(t) for t in z]
    if nz[0] == "x":
        return " ".join(z[:2])
    if "x" in nz[1:]:
        return " ".join(z)
    return z[0]


def _split(name, rank, insects):
    stop = st.INSECT_MARKERS if insects else st.HERBARIUM_MARKERS
    lower = ("subspecies",) if insects else ("subspecies", "variety", "forma")
    out = {k: None for k in ("genus", "species", "subspecies", "variety", "forma")}
    if name is None or name.strip(" ") == "" or rank is None:
        return out
    toks = WS.split(name.strip(" "))
    if rank != 140:
        out["genus"] = toks[0] or None
    if rank >= 220:
        out["species"] = _epithet(_zone(toks, 1, stop))
    for r in lower:
        pos = next((i for i in range(1, len(toks)) if _norm(toks[i]) in st.RANK_MARKERS[r]), None)
        if pos is None or rank != st.RANK_IDS[r]:
            continue
        z = _zone(toks, pos + 1, stop)
        out[r] = (z[0] if z else None) if r == "forma" else _epithet(z)
    return out


_ESC_RUN = re.compile(r"(?:\\u[0-9a-fA-F]{4})+")


def _decode_run(m: re.Match) -> str:
    run = m.group(0)
    units = bytes.fromhex(run.replace("\\u", ""))
    try:
        return units.decode("utf-16-be")
    except UnicodeDecodeError:
        return run


def _repair(text):
    if text is None:
        return None
    text = _ESC_RUN.sub(_decode_run, text)
    try:
        return text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return text


@pytest.mark.parametrize("scale", ROOTS)
def test_text_repair_matches_plain_python(spark, scale):
    v = read_table(spark, _root(scale), "folder_versions")
    got = v.select("gbif_match_json", repair_text("gbif_match_json").alias("r")).collect()
    changed = 0
    for r in got:
        assert r.r == _repair(r.gbif_match_json), r.gbif_match_json
        changed += r.r != r.gbif_match_json
    assert changed > 0


def _accepted(text):
    if text is None:
        return None
    toks = WS.split(text.strip(" "))
    genus = toks[0] or None
    species = subspecies = variety = None
    author, pending, seen_free = [], None, False
    for t in toks[1:]:
        if pending == "subsp":
            subspecies, pending = t, None
        elif pending == "var":
            variety, pending = t, None
        elif t == "subsp.":
            pending = "subsp"
        elif t == "var.":
            pending = "var"
        elif not seen_free and not (t[:1] == "(" or t[:1].isupper()):
            species, seen_free = t, True
        else:
            author.append(t)
            seen_free = True
    author_text = " ".join(author) or None
    lowest = next((n for n, v in (("variety", variety), ("subspecies", subspecies),
                                  ("species", species), ("genus", genus)) if v), None)
    return (genus, species, subspecies, variety, lowest if author_text else None, author_text)


@pytest.mark.parametrize("scale", ROOTS)
def test_taxon_matching_counts_candidates_like_a_loop(spark, scale):
    known_rows = read_table(spark, _root(scale), "catalogue").select(
        *[c.alias(n) for n, c in mp.taxon_parts("taxon_full_name").items()]).distinct()
    incoming_rows = known_rows.select(
        F.col("genus"), F.when(F.col("species").startswith("a"), F.lit(None))
         .otherwise(F.col("species")).alias("species"), F.lit(None).cast("string").alias("author"))
    incoming_rows = incoming_rows.unionByName(spark.createDataFrame(
        [("Nogenus", "nospecies", None), (None, "x", None)], "genus string, species string, "
                                                              "author string"))
    got = {(r.genus, r.species, r.author): (r.candidates, r.status)
           for r in mp.match_taxa(incoming_rows, known_rows).collect()}
    known = {(r.genus, r.species) for r in known_rows.collect()}
    for (genus, species, author), (n, status) in got.items():
        want = sum(1 for g, s in known
                   if genus is not None and g == genus and (species in (None, "") or s == species))
        assert n == want, (genus, species)
        assert status == ("new" if want == 0 else "matched" if want == 1 else "ambiguous")
    assert {s for _, s in got.values()} >= {"new", "matched"}


def test_ignored_and_blank_taxon_fields_are_judged_one_by_one(spark):
    schema = "genus string, species string, rank string, author string"
    known = spark.createDataFrame([("Poa", "alpina", "species", "L."), ("Poa", "alpina", "species", "Mill."),
                                   ("Poa", "annua", "species", None), ("Poa", "annua", "variety", None)], schema)
    incoming = spark.createDataFrame([("Poa", "alpina", None, "L."), ("Poa", "annua", "", None),
                                      ("Poa", None, "variety", None), ("Poa", "nova", None, None)], schema)
    rules = {"genus": mp.MUST_MATCH, "species": mp.IGNORE_WHEN_BLANK, "rank": mp.IGNORE_WHEN_BLANK,
             "author": mp.ALWAYS_IGNORE}
    got = {(r.species, r["rank"]): r.candidates for r in mp.match_taxa(incoming, known, rules).collect()}
    assert got == {("alpina", None): 1, ("annua", ""): 2, (None, "variety"): 1, ("nova", None): 0}


@pytest.mark.parametrize("scale", [pytest.param("sf0.01", id="sf0.01"), *ROOTS[1:]])
def test_unique_taxa_pick_the_first_row_of_each_taxon(spark, scale):
    from specimenry.jobs import folder_jobs
    from specimenry.plans import folder_export as fe

    rows = fe.formatted_rows(folder_jobs.export_approved_specimens(spark, _root(scale)))
    key = fo.UNIQUE_TAXA_KEY
    cols = ["specimen_id", "folder_version_id", *fe.FOLDER_IMPORT_COLUMNS]
    all_rows = [r.asDict() for r in rows.select(*cols).collect()]
    first = {}
    for r in all_rows:
        k = tuple(r[c] for c in key)
        order = (r["specimen_id"], r["folder_version_id"])
        if k not in first or order < first[k][0]:
            first[k] = (order, r)
    want = sorted(tuple(r[c] for c in fe.FOLDER_IMPORT_COLUMNS) for _, r in first.values())
    got = sorted(tuple(r) for r in fe.unique_taxa_table(rows).collect())
    assert [tuple(map(str, g)) for g in got] == [tuple(map(str, w)) for w in want]
