"""Round trips through real files: export CSV with per-file delimiters,
named import files, semicolon files with JSON fields, workstation SQLite
databases and zipped occurrence archives. Every file here is made up for
the test and written to a new scratch folder."""

from __future__ import annotations

import io
import os
import sqlite3
import zipfile

import pytest
from pyspark.sql import functions as F

from specimenry.sources import archives as ar
from specimenry.sources.image_db import scan_image_indexes


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _sqlite_file(path: str, barcode_col: str | None, rows) -> None:
    con = sqlite3.connect(path)
    cols = ["GUID", barcode_col, "date_asset_taken", "filename", "operator"]
    cols = [c for c in cols if c]
    con.execute(f"CREATE TABLE table1 ({', '.join(c + ' TEXT' for c in cols)})")
    con.executemany(f"INSERT INTO table1 VALUES ({', '.join('?' * len(cols))})", rows)
    con.commit()
    con.close()


def test_image_databases_accept_either_barcode_column(spark, scratch):
    # Made-up image rows for two workstations.
    _sqlite_file(f"{scratch}/st-1.sqlite", "barcodes",
                 [("g1", "['0001']", "2024-01-02 10:00:00.000000", "a.tif", "op"),
                  ("g1", "[]", None, "b.tif", None)])
    _sqlite_file(f"{scratch}/st-2.sqlite", "barcode",
                 [("g2", "0002", "2024-01-03 11:30:00.250000", "c.tif", "op")])
    got = sorted(tuple(r) for r in scan_image_indexes(spark, scratch).select(
        "GUID", "workstation", "database", "barcodes", F.col("date_asset_taken").cast("string"),
        "filename").collect())
    assert got == [
        ("g1", "st-1", "st-1.sqlite", "['0001']", "2024-01-02 10:00:00", "a.tif"),
        ("g1", "st-1", "st-1.sqlite", "[]", None, "b.tif"),
        ("g2", "st-2", "st-2.sqlite", "0002", "2024-01-03 11:30:00.25", "c.tif"),
    ]


def test_image_database_without_barcodes_fails_naming_the_file(spark, scratch):
    _sqlite_file(f"{scratch}/st-9.sqlite", None, [("g9", None, "x.tif", None)])
    with pytest.raises(Exception, match="st-9.sqlite"):
        scan_image_indexes(spark, scratch).collect()


def test_zipped_archives_set_malformed_lines_aside(spark, scratch):
    # Made-up archive: two members, one short line and one long line.
    cols = ("gbifID", "catalogNumber", "scientificName")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("part_a.csv", "gbifID\tcatalogNumber\tscientificName\n1\t\tCarex nigra\n"
                                 "2\tC-2\tPoa alpina\nshort\n")
        z.writestr("part_b.csv", "scientificName\tgbifID\tcatalogNumber\nSalix alba\t3\tC-3\n"
                                 "a\tb\tc\td\n")
        z.writestr("readme.txt", "not data\n")
    with open(f"{scratch}/Test_Herbarium.zip", "wb") as f:
        f.write(buf.getvalue())
    with open(f"{scratch}/Other_Publisher.zip", "wb") as f:
        f.write(buf.getvalue())
    publishers = spark.createDataFrame([("Test Herbarium",), ("No Archive",)], "name string")
    scan = ar.scan_zipped_occurrences(spark, scratch, publishers, columns=cols)
    rows = sorted(tuple(r) for r in ar.occurrence_rows(scan, cols).collect())
    assert rows == [("1", None, "Carex nigra", "Test Herbarium"),
                    ("2", "C-2", "Poa alpina", "Test Herbarium"),
                    ("3", "C-3", "Salix alba", "Test Herbarium"),
                    ("short", None, None, "Test Herbarium")]
    counts = sorted(tuple(r) for r in ar.count_malformed_lines(scan).collect())
    assert counts == [("Test Herbarium", "Test_Herbarium.zip", "part_a.csv", 3, 3, 0),
                      ("Test Herbarium", "Test_Herbarium.zip", "part_b.csv", 2, 1, 1)]
    bad = sorted(tuple(r) for r in ar.malformed_lines(scan).select("line_number", "line").collect())
    assert bad == [(3, "a\tb\tc\td")]


def test_archives_with_suffixes_and_escapes(spark, scratch):
    # Made-up archives: one publisher's name begins another's, and values hold escaped characters.
    for name, body in {"Test_Herbarium_2024": "1\ta\\\tb\n2\tc\\\nd\n3\te\\\\\n",
                       "Test_Herbarium_North_a": "4\tf\n", "Test_Herbariums": "5\tg\n"}.items():
        with zipfile.ZipFile(f"{scratch}/{name}.zip", "w") as z:
            z.writestr("part.csv", "gbifID\tscientificName\n" + body)
    publishers = spark.createDataFrame([("Test Herbarium",), ("Test Herbarium North",)], "name string")
    cols = ("gbifID", "scientificName")
    scan = ar.scan_zipped_occurrences(spark, scratch, publishers, columns=cols)
    assert sorted(tuple(r) for r in ar.occurrence_rows(scan, cols).collect()) == [
        ("1", "a\tb", "Test Herbarium"), ("2", "c\nd", "Test Herbarium"), ("3", "e\\", "Test Herbarium"),
        ("4", "f", "Test Herbarium North")]


@pytest.mark.parametrize("block_bytes", [7, 64, 4_000_000])
def test_archive_blocks_give_the_same_rows(block_bytes):
    from specimenry.sources.archives import _blocks, _numbered_records

    # Made-up lines with escaped breaks, lone carriage returns, empty lines and no break at the end.
    text = "a\tb\r\nc\\\nd\te\n\nf\\\\\ng\rh\ti\nlast æ"
    at, found = 5, []
    for block in _blocks(io.BytesIO(text.encode()), block_bytes):
        records, numbers, at = _numbered_records(block, at)
        found += [(n, r) for n, r in zip(numbers.tolist(), records.to_pylist()) if r]
    assert found == [(5, "a\tb"), (6, "c\\\nd\te"), (9, "f\\\\"), (10, "g"), (11, "h\ti"), (12, "last æ")]
