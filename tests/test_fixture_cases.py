"""The worked examples of the formatting, reconciliation and reporting rules,
one small case each. All names, barcodes and files are made up."""

from __future__ import annotations

import datetime as dt
from specimenry.functions import specimen_taxa as st
from specimenry.functions.match_json import repair_text
from specimenry.operators import folders as fo
from specimenry.operators import literature as lo
from specimenry.operators import occurrences as oc
from specimenry.operators import reconcile as rc
from specimenry.operators import worklists as wl
from specimenry.plans.reimaging import build_reimaging_worklist


def test_aisle_is_the_whole_first_cabinet_segment(spark):
    df = spark.createDataFrame([("Herb | R1 | Cabinet 1-9 | Cabinet 4 | Shelf 2",)], "v string")
    parts = st.storage_parts("v")
    got = tuple(df.select(*[parts[c] for c in ("collection", "room", "aisle", "cabinet",
                                               "shelf", "box")]).first())
    assert got == ("Herb", "R1", "Cabinet 1-9", "4", "2", None)


def test_escapes_and_misread_text(spark):
    # Made-up author strings with escapes and UTF-8 read as Latin-1.
    df = spark.createDataFrame([("L\\u00e9v.",), ("LÃ©v.",), ("ø \\u00e9",)], "v string")
    assert [r[0] for r in df.select(repair_text("v")).collect()] == ["Lév.", "Lév.", "ø é"]


def test_integers_from_export_text(spark):
    df = spark.createDataFrame([("007",), ("220.0",), ("x",)], "v string")
    assert [r[0] for r in df.select(st.coerce_integer("v")).collect()] == [7, 220, None]


def test_family_donor_fills_the_unmatched_row(spark):
    rows = spark.createDataFrame(
        [(1, 1, True, "Poaceae", "Plantae", "Tracheophyta", "Liliopsida", "Poales"),
         (2, 2, True, "Poaceae", "Plantae", "Tracheophyta", "Liliopsida", "Poales"),
         (3, 3, False, "Poaceae", None, None, None, None)],
        "specimen_id long, folder_version_id long, matched boolean, family string, "
        "kingdom string, phylum string, class string, order string")
    filled = {r.specimen_id: r for r in fo.fill_higher_taxonomy(rows).collect()}
    assert (filled[3].kingdom, filled[3].order) == ("Plantae", "Poales")


def test_padded_export_numbers_meet_image_barcodes(spark):
    exports = spark.createDataFrame(
        [("M_herb_20240101_10_00_AB_checked.csv", 0, "00123"),
         ("M_herb_20240101_10_00_AB_checked.csv", 1, "")],
        "source_file string, source_row long, catalognumber string")
    images = spark.createDataFrame([("g", "w", "w.sqlite", "['0123']", None, "a.tif")],
                                   "GUID string, workstation string, database string, "
                                   "barcodes string, date_asset_taken timestamp, filename string")
    assert rc.find_missing_images(exports, images).count() == 0


def test_duplicate_counts_of_the_worked_example(spark):
    pairs = [("1", "a"), ("1", "a"), ("1", "b"), (None, "a"), (None, "a"), ("2", None), ("2", None)]
    occ = spark.createDataFrame([(str(i), "d", n, s, "P") for i, (n, s) in enumerate(pairs)],
                                "gbifID string, datasetKey string, catalogNumber string, "
                                "scientificName string, publisher string")
    assert oc.dedupe_occurrences(occ).count() == 5
    summary = oc.publisher_occurrence_summary(occ).first()
    assert (summary.totalOccurrences, summary.duplicatesCountedInOtherDatasets,
            summary.uniqueOccurrences) == (7, 4, 3)


def test_distinct_titles_count_absent_once(spark):
    citing = spark.createDataFrame([("T",), ("T",), (None,), (None,)], "title string")
    assert lo.publications_total(citing).first()[0] == 2


def test_unknown_workstation_stays_on_the_worklist(spark):
    qa = spark.createDataFrame(
        [("dig-unknown", "000123", "g1", "Re-image", "x", "y", "2024", "1", "2", None, None)],
        "workstation string, barcode string, guid string, follow_up_action string, "
        "reason_flagged string, investigation_outcome string, folder_year string, "
        "folder_month string, folder_day string, reimaged string, date_reimaged string")
    images = spark.createDataFrame([], "GUID string, workstation string, database string, "
                                       "barcodes string, date_asset_taken timestamp, "
                                       "filename string, operator string")
    stations = spark.createDataFrame([("dig-herb-01", "herbarium", "main")],
                                     "workstation string, collection string, site string")
    exports = spark.createDataFrame([], "source_file string, source_row long, "
                                        "catalognumber string, taxonfullname string, "
                                        "storagefullname string, storagename string")
    rows = build_reimaging_worklist(qa, images, stations, exports).collect()
    assert len(rows) == 1 and rows[0].collection is None and rows[0].guid == "g1"
    assert rows[0].reimaged is None and rows[0].new_barcode is None


def test_reimaged_date_is_text_of_the_given_day(spark):
    lists = spark.createDataFrame([("g1", "Yes", None)],
                                  "guid string, reimaged string, date_reimaged string")
    day = dt.date(2026, 1, 2).isoformat()
    assert wl.stamp_reimaged_date(lists, day).first().date_reimaged == "2026-01-02"
