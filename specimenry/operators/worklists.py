"""Re-imaging worklists built from imaging QA issues.

QA rows asking for re-imaging get their collection (through the imaging
workstation), barcodes recovered from the image index where the sheet had
none, and taxon and storage from the collection's original export files.
Per-key lookups are aggregated first (one row per key, partially
aggregated) and then left-joined, so a popular barcode or GUID is never
gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.functions.barcodes import barcode_array, export_barcode
from specimenry.functions.text import collection_of_file
from specimenry.operators.sizing import broadcast_if_small

REIMAGE = "re-image"
TRACKING_COLUMNS = ("reimaged", "date_reimaged", "new_barcode", "digitizer_comment")


def filter_reimage_requests(qa: DataFrame, action_col: str = "follow_up_action") -> DataFrame:
    """QA rows whose follow-up action contains ``re-image`` in any case; null fails."""
    return qa.filter(F.lower(F.col(action_col)).contains(REIMAGE))


def attach_collection(df: DataFrame, workstations: DataFrame,
                      station_col: str = "workstation") -> DataFrame:
    """Add ``collection`` by exact workstation name; unknown stations keep a null collection."""
    # One row per imaging workstation, broadcast once its row count is checked.
    stations = broadcast_if_small(workstations.select(
        F.col("workstation").alias("_station"), F.col("collection").alias("collection")))
    return (df.join(stations, F.col(station_col) == F.col("_station"), "left").drop("_station"))


def has_barcode(c) -> F.Column:
    """A barcode is present when, trimmed, it is non-empty and not NA or NAN (any case)."""
    t = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.coalesce((t != "") & ~t.isin("NA", "NAN"), F.lit(False))


def image_recoveries(images: DataFrame) -> DataFrame:
    """Per (workstation, GUID): recovered barcodes and ISO dates, in image order.

    Images are ordered by ``date_asset_taken`` then ``filename``. Barcodes are
    the clean barcodes of each row; dates are the non-null dates of every row.
    """
    ordered = images.select(
        "workstation", "GUID",
        F.struct(F.col("date_asset_taken").alias("t"), F.col("filename").alias("f"),
                 barcode_array("barcodes").alias("b")).alias("_img"))
    grouped = ordered.groupBy("workstation", "GUID").agg(
        F.sort_array(F.collect_list("_img")).alias("_imgs"))
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return grouped.select(
        F.col("workstation").alias("_r_station"), F.col("GUID").alias("_r_guid"),
        F.flatten(F.transform("_imgs", lambda i: F.coalesce(i["b"], F.array().cast("array<string>"))))
         .alias("recovered"),
        F.array_join(F.transform(F.filter("_imgs", lambda i: i["t"].isNotNull()),
                                 lambda i: F.date_format(i["t"], iso)), ";").alias("_dates"))


def recover_barcodes(qa: DataFrame, images: DataFrame, barcode_col: str = "barcode",
                     station_col: str = "workstation", guid_col: str = "guid") -> DataFrame:
    """Fill missing QA barcodes from image rows of the same workstation and GUID.

    Replaces the barcode column by ``Barcode`` (recovered barcodes joined by
    ``;``, else the original) and adds
    ``recovered`` (array, empty when the barcode was present) and ``dates``.
    Rows whose original barcode is null and that recover nothing are dropped.
    Only images whose (workstation, GUID) a QA row asks for are grouped.
    """
    flagged = qa.withColumn("_present", has_barcode(barcode_col))
    wanted = (flagged.filter(~F.col("_present"))
              .select(F.col(station_col).alias("workstation"), F.col(guid_col).alias("GUID"))
              .distinct())
    relevant = images.join(wanted, ["workstation", "GUID"], "left_semi")
    rec = image_recoveries(relevant)
    joined = flagged.join(rec, (F.col(station_col) == F.col("_r_station"))
                          & (F.col(guid_col) == F.col("_r_guid")) & ~F.col("_present"), "left")
    present = F.col("_present")
    empty = F.array().cast("array<string>")
    # Column names are case-insensitive, so the original barcode is read
    # before ``Barcode`` replaces it.
    out = joined.select(
        *[c for c in qa.columns if c.lower() != barcode_col.lower()],
        F.col(barcode_col).alias("_original"),
        F.when(present, empty).otherwise(F.coalesce(F.col("recovered"), empty)).alias("recovered"),
        F.when(~present, F.nullif(F.col("_dates"), F.lit(""))).alias("dates"))
    out = out.filter(F.col("_original").isNotNull() | (F.size("recovered") > 0))
    return (out.withColumn("Barcode", F.when(F.size("recovered") > 0,
                                             F.array_join("recovered", ";"))
                           .otherwise(F.col("_original")))
            .drop("_original"))


def original_archive(exports: DataFrame) -> DataFrame:
    """Rows of original (unchecked) export files, with their collection and clean number."""
    return (exports.filter(F.col("source_file").endswith("_original.csv"))
            .withColumn("_collection", collection_of_file("source_file"))
            .filter(F.col("_collection").isNotNull())
            .withColumn("_number", export_barcode("catalognumber"))
            .filter(F.col("_number").isNotNull()))


def archive_hits(exports: DataFrame) -> DataFrame:
    """One archive row per (collection, clean number): file, taxon and storage."""
    return (original_archive(exports)
            .groupBy("_collection", "_number")
            .agg(F.min(F.struct(F.col("source_file").alias("filename"), "taxonfullname",
                                "storagefullname", "storagename")).alias("_hit")))


def attach_location_taxonomy(df: DataFrame, exports: DataFrame, lookup_col: str,
                             skip: str | None = None) -> DataFrame:
    """Add filename, taxon name and storage from the collection's original exports.

    ``lookup_col`` holds the barcode to look up; zeros are stripped on both
    sides. Rows of collection ``skip``, of an unknown collection or without a
    hit get nulls.
    """
    hits = archive_hits(exports)
    key = export_barcode(lookup_col)
    cond = (F.col("collection") == F.col("_collection")) & (key == F.col("_number"))
    if skip is not None:
        cond = cond & (F.col("collection") != F.lit(skip))
    return (df.join(hits, cond, "left")
            .withColumns({c: F.col(f"_hit.{c}") for c in
                          ("filename", "taxonfullname", "storagefullname", "storagename")})
            .drop("_collection", "_number", "_hit"))


def append_new_work(existing: DataFrame, new: DataFrame, key: str = "guid",
                    scope: str = "collection") -> DataFrame:
    """Existing rows unchanged, plus new rows whose key their scope does not hold yet.

    Scope values compare null-safe, so rows without a collection form their
    own worklist. Repeats inside ``new`` all survive.
    """
    held = existing.select(F.col(scope).alias("_s"), F.col(key).alias("_k")).distinct()
    fresh = new.join(held, F.col(scope).eqNullSafe(F.col("_s")) & (F.col(key) == F.col("_k")),
                     "left_anti")
    return existing.unionByName(fresh, allowMissingColumns=True)


def dedupe_worklist(worklist: DataFrame, scope: str = "collection",
                    barcode_col: str = "barcode", order_by: list[str] | None = None) -> DataFrame:
    """Keep one row per clean barcode within each scope; blank barcodes are all kept.

    Blank means null, empty, ``NA`` or ``NAN``. The kept row is the first by
    ``order_by`` (default: the row's columns in order), picked by aggregation.
    """
    cols = worklist.columns
    order_by = order_by or cols
    rest = [c for c in cols if c not in order_by]
    clean = export_barcode(barcode_col)
    keyed = has_barcode(barcode_col) & clean.isNotNull()
    kept = (worklist.filter(keyed).withColumn("_key", clean)
            .groupBy(scope, "_key")
            .agg(F.min(F.struct(*order_by, *rest)).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols]))
    return kept.unionByName(worklist.filter(~keyed))


def is_yes(c) -> F.Column:
    """True when the text, trimmed, is ``yes`` in any case; false otherwise, null included."""
    return F.coalesce(F.lower(F.trim(F.col(c) if isinstance(c, str) else c)) == "yes", F.lit(False))


def mark_reimaged(qa: DataFrame, worklists: DataFrame, key: str = "guid",
                  flag_col: str = "reimaged") -> DataFrame:
    """Add ``status`` = ``reimaged`` when any worklist row with the same key says yes."""
    done = (worklists.filter(is_yes(flag_col)).select(F.col(key).alias("_done")).distinct())
    return (qa.join(done, F.col(key) == F.col("_done"), "left")
            .withColumn("status", F.when(F.col("_done").isNotNull(), F.lit("reimaged")))
            .drop("_done"))


def stamp_reimaged_date(worklist: DataFrame, as_of: str, flag_col: str = "reimaged",
                        date_col: str = "date_reimaged") -> DataFrame:
    """Set the date (``yyyy-MM-dd`` text) where the entry says yes and has no date yet."""
    blank = F.col(date_col).isNull() | (F.trim(F.col(date_col)) == "")
    return worklist.withColumn(
        date_col, F.when(blank & is_yes(flag_col), F.lit(as_of)).otherwise(F.col(date_col)))


def add_tracking_columns(df: DataFrame) -> DataFrame:
    """Blank columns the imaging team fills in: reimaged, date, new barcode, comment."""
    return df.withColumns({c: F.lit(None).cast("string") for c in TRACKING_COLUMNS})


def reimaging_progress(qa: DataFrame, workstations: DataFrame,
                       action_col: str = "follow_up_action", flag_col: str = "reimaged") -> DataFrame:
    """Per collection (null for unknown workstations): re-image requests, done and outstanding.

    A request is a QA row whose follow-up action asks for re-imaging; it is
    done when marked ``yes`` in any case. Counts are partially aggregated, so
    a busy collection is summed map-side.
    """
    requests = attach_collection(filter_reimage_requests(qa, action_col), workstations)
    return (requests.groupBy("collection")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_yes(flag_col)).alias("reimaged"))
            .withColumn("outstanding", F.col("requests") - F.col("reimaged")))
