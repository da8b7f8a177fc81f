"""The folder export run over the test tables: three tables written per
export file, the formatted rows staged once, an empty synonym table skipped."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_dirs import data_dir
from specimenry.jobs import folder_jobs
from specimenry.plans import folder_export as fe


def test_three_tables_per_export_file(spark, scratch):
    export = folder_jobs.export_approved_specimens(spark, data_dir("sf0.01"))
    # Two made-up export files: digitisers up to L, and the rest.
    files = export.withColumn("export_file", F.when(F.coalesce(F.col("digitiser"), F.lit("")) < "M",
                                                    F.lit("week_a_checked.csv"))
                              .otherwise(F.lit("week_b_checked.csv")))
    tables = fe.write_folder_export(files, scratch, file_col="export_file")
    assert tables["import"].count() == export.count()
    for name, suffix in (("import", "_processed.tsv"), ("unique_taxa", "_unique_taxa.tsv")):
        written = sorted(n for n in os.listdir(f"{scratch}/{name}") if not n.startswith((".", "_")))
        assert written == [f"week_a{suffix}", f"week_b{suffix}"]
        with open(f"{scratch}/{name}/week_a{suffix}", encoding="utf-8") as f:
            header = f.readline().rstrip("\n").split("\t")
        assert header == list(fe.FOLDER_IMPORT_COLUMNS)
    lines = 0
    for n in ("week_a_processed.tsv", "week_b_processed.tsv"):
        with open(f"{scratch}/import/{n}", encoding="utf-8") as f:
            lines += len(f.read().splitlines()) - 1
    assert lines == export.count()
    synonyms = tables["synonyms"]
    if synonyms.isEmpty():
        assert not os.path.exists(f"{scratch}/synonyms")
    else:
        assert synonyms.columns[0] == "export_file" and len(synonyms.columns) == 31
