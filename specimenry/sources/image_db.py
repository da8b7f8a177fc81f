"""Reader for workstation image databases (SQLite files).

Each imaging workstation keeps one SQLite file whose image table lists the
images it took. Spark has no SQLite source, so the file listing is a Spark
scan and each file is opened by a Python task with the standard library:
the bytes are fetched through Arrow's file system (local, HDFS or object
store) and loaded with ``sqlite3``'s in-memory ``deserialize``, so no local
temporary file is needed. Rows stream out in Arrow batches. The files are
spread over tasks; a file itself is one task's work, since SQLite needs the
whole file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IMAGE_COLUMNS = ("GUID", "barcodes", "date_asset_taken", "filename", "operator")
# Accepted names of the barcode column, in order of preference.
BARCODE_COLUMNS = ("barcodes", "barcode")

_RAW_SCHEMA = ("GUID string, workstation string, database string, barcodes string, "
               "date_asset_taken string, filename string, operator string")


def _read_databases(table: str, batch_rows: int):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import os
        import sqlite3
        from urllib.parse import unquote

        from specimenry.sources.files import arrow_filesystem

        for batch in batches:
            for uri in batch["path"]:
                fs, path = arrow_filesystem(uri)
                with fs.open_input_stream(path) as f:
                    data = f.read()
                con = sqlite3.connect(":memory:")
                try:
                    con.deserialize(data)
                    cols = [r[1] for r in con.execute(f'PRAGMA table_info("{table}")')]
                    if not cols:
                        raise ValueError(f"{unquote(uri)}: no table {table!r}")
                    bc = next((c for c in BARCODE_COLUMNS if c in cols), None)
                    if bc is None:
                        raise ValueError(f"{unquote(uri)}: table {table!r} has no barcodes or "
                                         f"barcode column (columns: {cols})")
                    name = unquote(os.path.basename(path))
                    station = name.rsplit(".", 1)[0]
                    wanted = {"GUID": "GUID", "barcodes": bc, "date_asset_taken": "date_asset_taken",
                              "filename": "filename", "operator": "operator"}
                    select = ", ".join(f'"{src}"' if src in cols else "NULL"
                                       for src in wanted.values())
                    cur = con.execute(f'SELECT {select} FROM "{table}"')
                    while True:
                        rows = cur.fetchmany(batch_rows)
                        if not rows:
                            break
                        out = pd.DataFrame.from_records(rows, columns=list(wanted))
                        out = out.astype(object).where(out.notna(), None)
                        for c in out.columns:
                            out[c] = out[c].map(lambda v: None if v is None else str(v))
                        out.insert(1, "workstation", station)
                        out.insert(2, "database", name)
                        yield out[["GUID", "workstation", "database", "barcodes",
                                   "date_asset_taken", "filename", "operator"]]
                finally:
                    con.close()
    return read


def scan_image_indexes(spark: SparkSession, root: str | list[str], glob: str = "*.sqlite",
                       table: str = "table1", recursive: bool = True,
                       batch_rows: int = 20_000) -> DataFrame:
    """Every row of the image table of every matching database file under ``root``.

    ``workstation`` is the file name without extension and ``database`` the
    file name. The barcode column is ``barcodes``, else ``barcode``; a file
    with neither fails the job with an error naming the file. Times are
    stored as ISO text and come back as timestamps (UTC session clock).
    """
    paths = [root] if isinstance(root, str) else list(root)
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", str(recursive).lower())
               .load(paths).select("path"))
    raw = listing.mapInPandas(_read_databases(table, batch_rows), _RAW_SCHEMA)
    # One file's rows come out of one task; rebalancing lets adaptive execution
    # spread a large workstation's rows before any further work.
    return (raw.withColumn("date_asset_taken", F.try_to_timestamp("date_asset_taken"))
            .hint("rebalance"))
