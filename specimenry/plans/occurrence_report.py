"""The annual occurrence report.

Input is an occurrence snapshot (all columns text, tagged with ``publisher``).
The report keeps published preserved specimens of the listed publishers and
produces four tables: counts per named dataset, a per-publisher summary
(null dataset keys included), every duplicate row, and the deduplicated list.
The two row lists are written one folder per publisher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from specimenry.operators import occurrences as occ_ops
from specimenry.session import shared_folder
from specimenry.sources.sinks import write_report


def occurrence_report_counts(occ: DataFrame, datasets: DataFrame,
                             publishers: DataFrame) -> DataFrame:
    """Per (publisher, dataset) figures over the preserved, present specimens."""
    return occ_ops.dataset_occurrence_counts(
        occ_ops.filter_preserved_specimens(occ, publishers), datasets)


def occurrence_report_tables(occ: DataFrame, datasets: DataFrame,
                             publishers: DataFrame) -> dict[str, DataFrame]:
    """The four report tables, lazily."""
    selected = occ_ops.filter_preserved_specimens(occ, publishers)
    return {
        "dataset_counts": occ_ops.dataset_occurrence_counts(selected, datasets),
        "publisher_summary": occ_ops.publisher_occurrence_summary(selected),
        "duplicates": occ_ops.duplicate_occurrences(selected),
        "deduplicated": occ_ops.dedupe_occurrences(selected),
    }


def write_occurrence_report(occ: DataFrame, datasets: DataFrame, publishers: DataFrame,
                            out_dir: str) -> dict[str, DataFrame]:
    """Write the four tables below ``out_dir`` and return them.

    The duplicate analysis runs once: its per-dataset figures (one row per
    dataset) are checkpointed to the shared folder and both count tables are
    derived from them. ``dataset_counts`` and ``publisher_summary`` are
    single tables; the duplicate and deduplicated lists get one folder per
    publisher.
    """
    selected = occ_ops.filter_preserved_specimens(occ, publishers)
    shared_folder(occ.sparkSession)
    counts = occ_ops.counts_by_dataset(selected).checkpoint()
    tables = {
        "dataset_counts": occ_ops.name_dataset_counts(counts, datasets),
        "publisher_summary": occ_ops.summarize_publishers(counts),
        "duplicates": occ_ops.duplicate_occurrences(selected),
        "deduplicated": occ_ops.dedupe_occurrences(selected),
    }
    out = out_dir.rstrip("/")
    write_report(tables["dataset_counts"], f"{out}/dataset_counts")
    write_report(tables["publisher_summary"], f"{out}/publisher_summary")
    write_report(tables["duplicates"], f"{out}/duplicates", partition_by="publisher")
    write_report(tables["deduplicated"], f"{out}/deduplicated", partition_by="publisher")
    return tables


def run_occurrence_report(spark, archive_root: str, datasets: DataFrame, publishers: DataFrame,
                          out_dir: str) -> dict[str, DataFrame]:
    """The whole annual run from the publishers' zipped archives under ``archive_root``.

    The archives are parsed once (all columns as text) and landed as Parquet
    below the shared folder, so the Python readers never run twice and later
    stages read a columnar table with pushdown. Malformed lines are written
    aside with per-member line counts; then the four report tables are
    written below ``out_dir``.
    """
    from specimenry.session import run_folder
    from specimenry.sources import archives

    staged = f"{run_folder(spark, 'occurrence-scan')}/lines"
    archives.scan_zipped_occurrences(spark, archive_root, publishers).write.parquet(staged)
    scan = spark.read.parquet(staged)
    out = out_dir.rstrip("/")
    write_report(archives.count_malformed_lines(scan), f"{out}/line_counts")
    write_report(archives.malformed_lines(scan), f"{out}/malformed_lines")
    return write_occurrence_report(archives.occurrence_rows(scan), datasets, publishers, out)
