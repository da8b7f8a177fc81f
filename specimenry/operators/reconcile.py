"""Reconciliation of export barcodes with image indexes and the catalogue.

All matching is an equi-join on clean barcodes (digits without leading
zeros). Export rows without a usable barcode never enter a join, so they
cannot pile up on a null key; they are added back to the counts by a union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.functions.barcodes import barcode_array, export_barcode
from specimenry.functions.text import collection_of_file, name_part
from specimenry.operators.numbering import sequence_numbers

CHECKED_SUFFIX = r"_checked(_corrected)?\.csv$"


def image_barcodes(images: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per clean barcode of each image row, in list order.

    Columns: ``keep`` (default all image columns), ``position`` (0-based among
    kept parts) and ``barcode``. Rows with null, empty or ``[]`` text give none.
    """
    keep = keep if keep is not None else images.columns
    return images.select(*keep, F.posexplode(barcode_array("barcodes")).alias("position", "barcode"))


def export_file_date(source_file) -> F.Column:
    """The ``YYYYMMDD`` date part (third ``_``-part) of an export file name."""
    return name_part(source_file, 2)


def checked_files(exports: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct checked export files whose name date is in ``[start, end]`` (text order).

    A checked file ends in ``_checked.csv`` or ``_checked_corrected.csv`` and
    splits on ``_`` into more than three parts; its third part is the date.
    Columns: ``source_file``, ``file_date``, ``rows``.
    """
    parts = F.split(F.col("source_file"), "_")
    return (exports
            .filter(F.col("source_file").rlike(CHECKED_SUFFIX) & (F.size(parts) > 3)
                    & export_file_date("source_file").between(start, end))
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("source_file", export_file_date("source_file").alias("file_date"), "rows"))


def select_files_by_date(exports: DataFrame, start: str, end: str) -> DataFrame:
    """Export rows of the checked files dated in ``[start, end]``."""
    parts = F.split(F.col("source_file"), "_")
    return exports.filter(F.col("source_file").rlike(CHECKED_SUFFIX) & (F.size(parts) > 3)
                          & export_file_date("source_file").between(start, end))


def export_barcodes(exports: DataFrame) -> DataFrame:
    """``filename`` and clean ``barcode`` of each export row; rows without one are skipped."""
    return (exports.select(F.col("source_file").alias("filename"),
                           export_barcode("catalognumber").alias("barcode"))
            .filter(F.col("barcode").isNotNull()))


def distinct_image_barcodes(images: DataFrame) -> DataFrame:
    """Every clean barcode held by any image row, once."""
    return image_barcodes(images, keep=[]).select("barcode").distinct()


def find_missing_images(exports: DataFrame, images: DataFrame) -> DataFrame:
    """``(missing_barcode, filename)`` for export barcodes in no image index; repeats kept."""
    return (export_barcodes(exports)
            .join(distinct_image_barcodes(images), "barcode", "left_anti")
            .select(F.col("barcode").alias("missing_barcode"), "filename"))


def _hit_image_rows(exports: DataFrame, img: DataFrame, key: str) -> DataFrame:
    """Distinct (filename, image row) pairs from an exploded image side keyed by ``key``."""
    files = (export_barcodes(exports).distinct()
             .withColumnsRenamed({"barcode": key, "filename": "_export_file"}))
    image_cols = [c for c in img.columns if c not in (key, "position", "barcode")]
    return img.join(files, key, "inner").select("_export_file", *image_cols).distinct()


def _found_rows(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.col("_export_file").alias("filename"), "GUID", "database",
                         F.explode(barcode_array("barcodes")).alias("barcode"))
            .select("barcode", "filename", "database", "GUID"))


def find_imaged_barcodes(exports: DataFrame, images: DataFrame) -> DataFrame:
    """Every clean barcode of each image row that a file's barcode hits exactly.

    One row per distinct (file, hit image row) and barcode of that row,
    including barcodes the file does not hold. Columns: barcode, filename,
    database, GUID.
    """
    return _found_rows(_hit_image_rows(exports, image_barcodes(images), "barcode"))


def find_imaged_barcodes_by_substring(exports: DataFrame, images: DataFrame) -> DataFrame:
    """As :func:`find_imaged_barcodes`, but a hit is an export barcode inside an image barcode.

    Each image barcode is expanded into its substrings of the lengths that
    export barcodes have, and those are equi-joined; no theta join. There is at
    most one length per row of the small table of lengths that is read first.
    """
    lengths = [r[0] for r in export_barcodes(exports).select(F.length("barcode").alias("l")).distinct().collect()]
    img = image_barcodes(images)
    size = F.length("barcode")
    sizes = F.filter(F.lit(sorted(lengths)).cast("array<int>"), lambda n: n <= size)
    starts = F.flatten(F.transform(
        sizes, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1),
                                     lambda s: F.struct(s.alias("s"), n.alias("n")))))
    pieces = (img.withColumn("_piece", F.explode(starts))
              .withColumn("_sub", F.expr("substring(barcode, _piece.s, _piece.n)"))
              .drop("_piece"))
    return _found_rows(_hit_image_rows(exports, pieces.drop("barcode", "position"), "_sub"))


def export_image_coverage(exports: DataFrame, images: DataFrame) -> DataFrame:
    """Per export file: barcodes, barcodes without image, and whether all are missing."""
    codes = export_barcodes(exports)
    flagged = (codes.join(distinct_image_barcodes(images).withColumn("_hit", F.lit(True)),
                          "barcode", "left")
               .select("filename", F.lit(1).alias("_has"),
                       F.when(F.col("_hit").isNull(), 1).otherwise(0).alias("_miss")))
    empty = (exports.filter(export_barcode("catalognumber").isNull())
             .select(F.col("source_file").alias("filename"), F.lit(0).alias("_has"),
                     F.lit(0).alias("_miss")))
    counts = (flagged.unionByName(empty).groupBy("filename")
              .agg(F.sum("_has").cast("bigint").alias("barcodes"),
                   F.sum("_miss").cast("bigint").alias("missing")))
    return counts.withColumn("all_missing", (F.col("barcodes") > 0)
                             & (F.col("missing") == F.col("barcodes")))


def find_missing_records(images: DataFrame, catalogue: DataFrame, lo=None, hi=None) -> DataFrame:
    """One row per (image row, clean barcode) absent from the catalogue.

    Optional bounds keep images with ``lo <= date_asset_taken <= hi``.
    Columns: the image columns and ``unmatched_barcode``.
    """
    img = images
    if lo is not None:
        img = img.filter(F.col("date_asset_taken") >= F.lit(lo).cast("timestamp"))
    if hi is not None:
        img = img.filter(F.col("date_asset_taken") <= F.lit(hi).cast("timestamp"))
    numbers = (catalogue.select(export_barcode("catalog_number").alias("barcode"))
               .filter(F.col("barcode").isNotNull()).distinct())
    return (image_barcodes(img).join(numbers, "barcode", "left_anti")
            .withColumnRenamed("barcode", "unmatched_barcode").drop("position"))


MISSING_IMAGE_REASON = "Missing image"
MISSING_IMAGE_OUTCOME = "Not found"
MISSING_IMAGE_ACTION = "Re-image"


def raise_missing_image_issues(missing: DataFrame, coverage: DataFrame,
                               workstations: DataFrame) -> DataFrame:
    """QA issue rows for missing barcodes, except those of wholly missing files.

    Each issue gets the alphabetically first workstation of its file's
    collection, fixed reason, outcome and action, and a GUID ``missing_<n>``
    numbered per collection in (filename, barcode) order.
    """
    keep = coverage.filter(~F.col("all_missing")).select("filename")
    # One row per collection; Spark broadcasts it when its size allows.
    first_station = (workstations.groupBy("collection")
                     .agg(F.min("workstation").alias("workstation")))
    rows = (missing.join(keep, "filename", "left_semi")
            .withColumn("collection", collection_of_file("filename"))
            .join(first_station, "collection", "left"))
    numbered = sequence_numbers(rows, ["collection"], ["filename", "missing_barcode"], "_n")
    return numbered.select(
        "collection", "workstation", F.col("missing_barcode").alias("barcode"), "filename",
        F.concat(F.lit("missing_"), F.col("_n").cast("string")).alias("guid"),
        F.lit(MISSING_IMAGE_REASON).alias("reason_flagged"),
        F.lit(MISSING_IMAGE_OUTCOME).alias("investigation_outcome"),
        F.lit(MISSING_IMAGE_ACTION).alias("follow_up_action"))


def catalogue_image_coverage(catalogue: DataFrame, images: DataFrame) -> DataFrame:
    """Per collection and catalogued year: records, records with an image, records without.

    A record is imaged when its catalogue number, trimmed and without leading
    zeros, equals a clean barcode of any image row. The image side is reduced
    to distinct barcodes before the join; records without a usable number
    count as not imaged.
    """
    imaged = distinct_image_barcodes(images).select(F.col("barcode").alias("_b"),
                                                    F.lit(1).alias("_img"))
    rows = (catalogue.select("collection",
                             F.year(F.try_to_date(F.trim("cataloged_date"))).alias("catalogued_year"),
                             export_barcode("catalog_number").alias("_key"))
            .join(imaged, F.col("_key") == F.col("_b"), "left"))
    return (rows.groupBy("collection", "catalogued_year")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count("_img").alias("imaged"))
            .withColumn("not_imaged", F.col("records") - F.col("imaged")))
