"""The command line lists the jobs and runs one into a new folder."""

from __future__ import annotations

from table_dirs import data_dir
from specimenry import cli


def test_runs_a_job_into_a_new_folder(spark, scratch):
    out = f"{scratch}/counts"
    assert cli.main(["dataset_occurrence_counts", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:3] == ["publisher", "datasetName", "datasetKey"]
    assert written.count() > 0
