"""Name suggestions, synonym chains, corrections and number traces against plain versions."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from specimenry.jobs import folder_jobs, name_jobs, tracing_jobs
from specimenry.operators import name_search as ns
from specimenry.operators.export_checks import list_corrections, profile_exports
from specimenry.operators.tracing import trace_specimens
from table_dirs import data_dir, odd_data


def edits(a: str, b: str) -> int:
    """Fewest insertions, deletions and replacements between two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_similar_names_match_all_pairs(spark, distance):
    rng = random.Random(distance)
    names = {"".join(rng.choices("abø ", k=rng.randint(1, 12))) for _ in range(150)}
    typed, known = sorted(names)[::2], sorted(names)[1::2] + ["a", "ab"]
    got = ns.similar_names(*[spark.createDataFrame([(n,) for n in x], "name string") for x in (typed, set(known))], distance)
    want = {(a, b, edits(a, b)) for a in typed for b in known if edits(a, b) <= distance}
    assert sorted(map(tuple, got.collect())) == sorted(want) and (distance == 0 or want)


def test_suggestions_keep_ties_and_stored_spelling(spark):
    typed = spark.createDataFrame([("Carex  NIGRAA",), ("carex nigraa ",), ("Poa x",), ("zzz qqqqq",)], "name string")
    known = spark.createDataFrame([("Carex nigra",), ("CAREX nigra",), ("Poa a",), ("Poa b",), (None,)], "name string")
    got = {tuple(r) for r in ns.suggest_names(typed, known).collect()}
    assert got == {("carex nigraa", "Carex nigra", 1, 2), ("carex nigraa", "CAREX nigra", 1, 2), ("poa x", "Poa a", 1, 1),
                   ("poa x", "Poa b", 1, 1), ("zzz qqqqq", None, None, 1)}


def test_suggested_names_are_the_nearest_ones(spark):
    rows = name_jobs.suggest_taxon_names(spark, data_dir()).collect()
    versions = folder_jobs.extract_match_fields(spark, data_dir()).select("species").distinct().collect()
    known = {r.species for r in versions if r.species and len(r.species.split()) > 1 and "\\u" not in r.species and "Ã" not in r.species}
    for r in rows:
        least = min(edits(r.typed_name, " ".join(k.lower().split())) for k in known)
        assert least == r.distance if r.suggestion else least > 3


@pytest.mark.parametrize("seed", range(3))
def test_synonym_chains_match_a_search(spark, seed):
    rng = random.Random(seed)
    links = [(f"s{rng.randint(0, 12)}", f"s{rng.randint(0, 18)}") for _ in range(14)] + [("a", "a"), ("b", None), ("c", "d"), ("c", "d")]
    after: dict[str, set[str]] = {}
    for a, b in links:
        if b:
            after.setdefault(a, set()).add(b)
    want = set()
    for start in after:
        steps, edge = {}, {start}
        for n in range(1, 30):
            edge = {y for x in edge for y in after.get(x, ()) if y not in steps}
            steps |= dict.fromkeys(edge, n)
        final = {(start, name, n, start in steps) for name, n in steps.items() if name not in after}
        want |= final or {(start, None, None, start in steps)}
    got = ns.resolve_synonym_chains(spark.createDataFrame(links, "synonym string, accepted string"))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_names_passed_on_the_way_are_not_kept_for_each_synonym(spark, monkeypatch):
    """A made-up ring of 40 synonyms, each also a synonym of a name of a chain that ends in one accepted name."""
    ring = [(f"r{n}", f"r{(n + 1) % 40}") for n in range(40)] + [(f"r{n}", "c0") for n in range(40)]
    links = ring + [("c0", "c1"), ("c1", "end")]
    held, stage = [], ns.staged

    def counted(df, purpose):
        table = stage(df, purpose)
        held.append(table.count())
        return table

    monkeypatch.setattr(ns, "staged", counted)
    got = {tuple(r) for r in ns.resolve_synonym_chains(spark.createDataFrame(links, "synonym string, accepted string")).collect()}
    assert got == {(f"r{n}", "end", 3, True) for n in range(40)} | {("c0", "end", 2, False), ("c1", "end", 1, False)}
    assert max(held) <= len(links)


def test_corrections_tell_changed_added_and_removed_rows(spark):
    rows = [("a_original.csv", 0, "001", "x"), ("a_original.csv", 1, "001", "y"), ("a_original.csv", 2, " 7 ", None),
            ("a_original.csv", 3, None, "gone"), ("a_checked.csv", 0, "7", ""), ("a_checked.csv", 1, "001", "x"),
            ("a_checked.csv", 2, "001", "z"), ("a_checked.csv", 3, "9", "new"), ("b_checked.csv", 0, "1", "no partner"),
            ("a_checked_corrected.csv", 0, "001", "x")]
    frame = spark.createDataFrame(rows, "source_file string, source_row long, catalognumber string, taxon string")
    got = {tuple(r) for r in list_corrections(frame).collect()}
    assert got == {
        ("a_checked.csv", "7", 1, "changed", "catalognumber", " 7 ", "7"), ("a_checked.csv", "1", 2, "changed", "taxon", "y", "z"),
        ("a_checked.csv", "", 1, "removed", None, None, None), ("a_checked.csv", "9", 1, "added", None, None, None),
        ("a_checked_corrected.csv", "1", 2, "removed", None, None, None),
        ("a_checked_corrected.csv", "7", 1, "removed", None, None, None), ("a_checked_corrected.csv", "", 1, "removed", None, None, None)}


def test_profile_reads_every_spelling_of_missing(spark):
    values = [None, "", " NA ", "n/a", "None", "NULL", "nan", "12", " 12", "a b", "ø"]
    frame = spark.createDataFrame([("f", i, v, None) for i, v in enumerate(values)],
                                  "source_file string, source_row long, v string, w string")
    assert {tuple(r) for r in profile_exports(frame).collect()} == {("f", "v", 11, 7, 3, 2, 3), ("f", "w", 11, 11, 0, 0, None)}


@pytest.mark.parametrize("root", [data_dir, odd_data])
def test_traces_add_up_to_their_sources(spark, root):
    traced = tracing_jobs.trace_specimens(spark, root()).toPandas()
    assert traced.number.is_unique and (traced[["exported", "imaged", "catalogued", "published"]].sum(axis=1) > 0).all()
    numbers = [r.catalog_number for r in spark.read.parquet(f"{root()}/catalogue.parquet").select("catalog_number").collect()]
    want = Counter(n.strip().lstrip("0") for n in numbers if n and n.strip().lstrip("0"))
    assert dict(traced[traced.catalogued > 0].set_index("number").catalogued) == want


def test_first_gap_is_the_first_empty_step(spark):
    def side(*numbers):
        return spark.createDataFrame([(n,) for n in numbers], "number string")

    got = trace_specimens(side("1", "1", None), side("1", "2"), side("1"), side("1", "2", "3"))
    assert {tuple(r) for r in got.collect()} == {("1", 2, 1, 1, 1, None), ("2", 0, 1, 0, 1, "exported"), ("3", 0, 0, 0, 1, "exported")}


def test_weekly_folder_files_hold_the_listed_rows(spark, scratch):
    from specimenry.plans.folder_export import FOLDER_IMPORT_COLUMNS, write_weekly_files

    export = folder_jobs.export_approved_specimens(spark, data_dir())
    listed = write_weekly_files(export, scratch).collect()
    seps = {"import": "\t", "unique_taxa": ";", "synonyms": ","}
    for r in listed:
        table = spark.read.csv(f"{scratch}/{r.kind}/{r.filename}", header=True, sep=seps[r.kind], escape='"', multiLine=True)
        assert table.count() == r.rows and len(table.columns) == {"synonyms": 30}.get(r.kind, 32)
        assert r.kind == "synonyms" or tuple(table.columns) == FOLDER_IMPORT_COLUMNS
    assert sum(r.rows for r in listed if r.kind == "import") == export.count()
    weeks = {r.filename[:15] for r in listed if r.kind == "import"}
    assert weeks == {r.filename[:15] for r in listed if r.kind == "unique_taxa"} and len(weeks) > 3
