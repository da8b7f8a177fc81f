"""The yearly literature report.

Publications of one year that cite the counted datasets, with distinct-title
counts per dataset, per dataset publisher and overall, and the distinct
titles of each publisher. Tables that a spreadsheet shows per publisher carry
a sheet ``label`` column (forbidden characters replaced, cut to 31); the
label is only a column because cut labels can collide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from specimenry.operators import literature as lit_ops
from specimenry.operators.occurrences import dataset_publishers
from specimenry.sources.sinks import write_report
from specimenry.sources.staging import staged


def publication_report_tables(lit: DataFrame, occ: DataFrame, datasets: DataFrame,
                              year: int, store: Callable[[DataFrame, str], DataFrame] = lambda df, _: df,
                              ) -> dict[str, DataFrame]:
    """Every table of the literature report for ``year``, lazily: citing rows, rows with dataset
    publishers, titles per publisher and the three distinct-title counts.

    ``store`` may save what several tables read; by default each computes its own.
    """
    counted = store(dataset_publishers(occ, datasets), "counted-datasets")
    citing = store(lit_ops.select_citing_literature(lit, lit_ops.counted_dataset_keys(counted), year), "citing")
    rows = lit_ops.attach_dataset_publishers(citing.select("datasetKey", "id", "title", "publisher"), counted)
    return {
        "citing": citing,
        "citing_with_publishers": rows,
        "titles_by_publisher": lit_ops.titles_by_publisher(rows),
        "by_publisher": lit_ops.publications_by_publisher(rows),
        "by_dataset": lit_ops.publications_by_dataset(rows),
        "total": lit_ops.publications_total(citing),
    }


def write_publication_report(lit: DataFrame, occ: DataFrame, datasets: DataFrame,
                             year: int, out_dir: str) -> dict[str, DataFrame]:
    """Write every table of the report below ``out_dir`` and return them.

    The occurrences are read once, for the datasets they count, and the citing
    rows are computed once.
    """
    tables = publication_report_tables(lit, occ, datasets, year, staged)
    out = out_dir.rstrip("/")
    flat = tables["citing"]
    for name in ("authors", "identifiers"):
        if name in flat.columns:
            flat = flat.withColumn(name, flat[name].cast("string"))
    for f in flat.schema.fields:
        if f.dataType.typeName() == "array":
            flat = flat.withColumn(f.name, flat[f.name].cast("string"))
    write_report(flat, f"{out}/citing")
    write_report(tables["titles_by_publisher"], f"{out}/titles_by_publisher", partition_by="label")
    write_report(tables["by_publisher"], f"{out}/by_publisher")
    write_report(tables["by_dataset"], f"{out}/by_dataset")
    write_report(tables["total"], f"{out}/total")
    return tables
