"""Hand-made rows for barcode reconciliation and worklists: exact against
substring matching, kept repeats, the append law, nearest-image ties and
sequential numbering. The barcodes, GUIDs and file names are made up."""

from __future__ import annotations

import datetime as dt

from specimenry.operators import nearest as nr
from specimenry.operators import reconcile as rc
from specimenry.operators import worklists as wl
from specimenry.operators.numbering import sequence_numbers

EXPORT = "source_file string, source_row long, catalognumber string"
IMAGES = ("GUID string, workstation string, database string, barcodes string, "
          "date_asset_taken timestamp, filename string")
FILE = "M_herb_20240101_10_00_AB_checked.csv"


def _images(spark, rows):
    return spark.createDataFrame(rows, IMAGES)


def test_exact_and_substring_hits(spark):
    exports = spark.createDataFrame([(FILE, 0, "000123"), (FILE, 1, "0777"), (FILE, 2, "0777"),
                                     (FILE, 3, None)], EXPORT)
    images = _images(spark, [("g1", "w", "w.sqlite", "['000123', '0456']", None, "a.tif"),
                             ("g2", "w", "w.sqlite", "['51234']", None, "b.tif"),
                             ("g3", "w", "w.sqlite", "[]", None, "c.tif")])
    exact = sorted(tuple(r) for r in rc.find_imaged_barcodes(exports, images).collect())
    assert exact == [("123", FILE, "w.sqlite", "g1"), ("456", FILE, "w.sqlite", "g1")]
    loose = sorted(tuple(r) for r in
                   rc.find_imaged_barcodes_by_substring(exports, images).collect())
    assert loose == [("123", FILE, "w.sqlite", "g1"), ("456", FILE, "w.sqlite", "g1"),
                     ("51234", FILE, "w.sqlite", "g2")]
    missing = sorted(tuple(r) for r in rc.find_missing_images(exports, images).collect())
    assert missing == [("777", FILE), ("777", FILE)]
    cover = [tuple(r) for r in rc.export_image_coverage(exports, images).collect()]
    assert cover == [(FILE, 3, 2, False)]


def test_missing_records_one_row_per_image_barcode(spark):
    images = _images(spark, [("g1", "w", "w.sqlite", "['01', '02']", None, "a.tif"),
                             ("g1", "w", "w.sqlite", "['01', '02']", None, "a.tif"),
                             ("g2", "w", "w.sqlite", None, None, "b.tif")])
    catalogue = spark.createDataFrame([("0001",), ("x",)], "catalog_number string")
    got = sorted(r.unmatched_barcode for r in rc.find_missing_records(images, catalogue).collect())
    assert got == ["2", "2"]


def test_append_adds_only_new_guids_and_is_idempotent(spark):
    cols = "collection string, guid string, note string"
    existing = spark.createDataFrame([("herb", "g1", "edited by hand"), (None, "g9", "kept")], cols)
    new = spark.createDataFrame([("herb", "g1", "fresh"), ("herb", "g2", "a"), ("herb", "g2", "b"),
                                 (None, "g9", "again"), ("ento", "g1", "other collection")], cols)
    once = wl.append_new_work(existing, new)
    rows = sorted((tuple(r) for r in once.collect()), key=str)
    assert rows == sorted([("herb", "g1", "edited by hand"), (None, "g9", "kept"),
                           ("herb", "g2", "a"), ("herb", "g2", "b"),
                           ("ento", "g1", "other collection")], key=str)
    twice = wl.append_new_work(once, new)
    assert twice.count() == once.count()


def test_nearest_barcoded_image_prefers_the_earlier_on_a_tie(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)

    def at(seconds: int) -> dt.datetime:
        return t0 + dt.timedelta(seconds=seconds)

    images = _images(spark, [
        ("b1", "w", "w.sqlite", "['0001']", at(0), "b1.tif"),
        ("b2", "w", "w.sqlite", "['0002']", at(100), "b2.tif"),
        ("u1", "w", "w.sqlite", "[]", at(50), "u1.tif"),        # tie: earlier wins
        ("u2", "w", "w.sqlite", None, at(130), "u2.tif"),       # nearer the later one
        ("u3", "w", "w.sqlite", "[]", at(5000), "u3.tif"),      # nothing within tolerance
        ("u4", "v", "v.sqlite", "[]", at(60), "u4.tif"),        # other workstation: none
        ("b3", "w", "w.sqlite", "['0003']", at(1190), "b3.tif"),
        ("u5", "w", "w.sqlite", "[]", at(1799), "u5.tif"),      # next bucket, 609 s away
    ])
    got = {r.GUID: (r.neighbour_barcode, r.gap_seconds)
           for r in nr.nearest_barcoded_image(images, tolerance_s=600).collect()}
    assert got == {"u1": ("1", 50), "u2": ("2", 30), "u3": (None, None), "u4": (None, None),
                   "u5": (None, None)}
    closer = {r.GUID: (r.neighbour_barcode, r.gap_seconds)
              for r in nr.nearest_barcoded_image(images, tolerance_s=620).collect()}
    assert closer["u5"] == ("3", 609)


def test_sequence_numbers_do_not_depend_on_partitions(spark):
    rows = spark.createDataFrame([(g, f"f{i % 7}", f"b{i:04d}") for g in ("a", "b", None)
                                  for i in range(200)], "grp string, file string, code string")
    expect = sorted(range(1, 201))
    for parts in (1, 3, 16):
        numbered = sequence_numbers(rows.repartition(parts), ["grp"], ["file", "code"], "n",
                                    partitions=parts)
        per_group = {}
        for r in numbered.collect():
            per_group.setdefault(r.grp, []).append((r.file, r.code, r.n))
        for items in per_group.values():
            assert sorted(n for _, _, n in items) == expect
            ordered = sorted(items)
            assert [n for _, _, n in ordered] == expect


def test_reimaged_status_and_date(spark):
    qa = spark.createDataFrame([("g1",), ("g2",), ("g3",)], "guid string")
    lists = spark.createDataFrame([("g1", " YES ", None), ("g2", "no", None), ("g1", "no", "")],
                                  "guid string, reimaged string, date_reimaged string")
    status = {r.guid: r.status for r in wl.mark_reimaged(qa, lists).collect()}
    assert status == {"g1": "reimaged", "g2": None, "g3": None}
    stamped = [tuple(r) for r in wl.stamp_reimaged_date(lists, "2026-01-02")
               .select("guid", "date_reimaged").collect()]
    assert stamped == [("g1", "2026-01-02"), ("g2", None), ("g1", "")]
