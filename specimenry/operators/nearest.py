"""Nearest barcoded image in time, per workstation (an as-of join in both directions).

Images are cut into time buckets as wide as the tolerance. A candidate
within the tolerance of an image lies in the image's bucket or in a
neighbouring one, and only the last candidate of the previous bucket and the
first of the next can beat the candidates inside the bucket. So each window
partition (workstation, bucket) holds its own rows plus at most two copied
candidates, and two running frames (one per direction) find the nearest
earlier and later candidate without emitting pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specimenry.functions.barcodes import barcode_array, export_barcode


def _micros(c: str) -> F.Column:
    return F.unix_micros(F.col(c))


def nearest_barcoded_image(images: DataFrame, tolerance_s: int = 600) -> DataFrame:
    """For each image without a barcode (and with a time), its nearest barcoded neighbour.

    Same workstation, ``|gap| <= tolerance_s``; the smaller gap wins and an
    earlier neighbour wins a tie. Columns: ``GUID``, ``filename``,
    ``workstation``, ``neighbour_filename``, ``neighbour_barcode``,
    ``gap_seconds`` (whole seconds); neighbour fields are null without one.
    """
    width = tolerance_s * 1_000_000
    base = (images.filter(F.col("date_asset_taken").isNotNull())
            .withColumn("_codes", barcode_array("barcodes"))
            .withColumn("_t", _micros("date_asset_taken"))
            .withColumn("_bucket", F.floor(F.col("_t") / F.lit(width)).cast("bigint")))
    unknown = (images.filter(F.col("date_asset_taken").isNotNull())
               .withColumn("_codes", barcode_array("barcodes"))
               .filter(F.coalesce(F.size("_codes"), F.lit(0)) == 0)
               .withColumn("_t", _micros("date_asset_taken"))
               .withColumn("_bucket", F.floor(F.col("_t") / F.lit(width)).cast("bigint"))
               .select("workstation", "_bucket", "_t", "GUID", "filename",
                       F.lit(1).alias("_kind"), F.lit(None).cast(
                           "struct<t:bigint,f:string,b:string>").alias("_cand")))
    cands = (base.filter(F.size("_codes") > 0)
             .select("workstation", "_bucket", "_t",
                     F.struct(F.col("_t").alias("t"), F.col("filename").alias("f"),
                              F.get(F.col("_codes"), 0).alias("b")).alias("_cand")))
    own = cands.select("workstation", "_bucket", "_t", F.lit(None).cast("string").alias("GUID"),
                       F.lit(None).cast("string").alias("filename"), F.lit(0).alias("_kind"),
                       "_cand")
    # Latest candidate of a bucket and earliest one; at equal times the
    # smallest file name (then barcode) wins, as inside the windows below.
    latest_key = F.struct((-F.col("_cand.t")).alias("t"), F.col("_cand.f").alias("f"),
                          F.col("_cand.b").alias("b"))
    edges = (cands.groupBy("workstation", "_bucket")
             .agg(F.min_by("_cand", latest_key).alias("_last"), F.min("_cand").alias("_first")))
    from_prev = edges.select("workstation", (F.col("_bucket") + 1).alias("_bucket"),
                             F.col("_last.t").alias("_t"), F.col("_last").alias("_cand"))
    from_next = edges.select("workstation", (F.col("_bucket") - 1).alias("_bucket"),
                             F.col("_first.t").alias("_t"), F.col("_first").alias("_cand"))
    copied = from_prev.unionByName(from_next).select(
        "workstation", "_bucket", "_t", F.lit(None).cast("string").alias("GUID"),
        F.lit(None).cast("string").alias("filename"), F.lit(0).alias("_kind"), "_cand")
    rows = unknown.unionByName(own).unionByName(copied)
    part = ["workstation", "_bucket"]
    tie = [F.col("_kind").asc(), F.col("_cand.f").desc(), F.col("_cand.b").desc()]
    up = (Window.partitionBy(*part).orderBy(F.col("_t").asc(), *tie)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    down = (Window.partitionBy(*part).orderBy(F.col("_t").desc(), *tie)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = (rows.withColumn("_prev", F.last("_cand", ignorenulls=True).over(up))
               .withColumn("_next", F.last("_cand", ignorenulls=True).over(down))
               .filter(F.col("_kind") == 1))
    gap_prev = F.col("_t") - F.col("_prev.t")
    gap_next = F.col("_next.t") - F.col("_t")
    ok_prev = F.col("_prev").isNotNull() & (gap_prev <= width)
    ok_next = F.col("_next").isNotNull() & (gap_next <= width)
    pick_prev = ok_prev & (~ok_next | (gap_prev <= gap_next))
    chosen = F.when(pick_prev, F.col("_prev")).when(ok_next, F.col("_next"))
    gap = F.when(pick_prev, gap_prev).when(ok_next, gap_next)
    return scanned.select(
        "GUID", "filename", "workstation",
        chosen["f"].alias("neighbour_filename"),
        chosen["b"].alias("neighbour_barcode"),
        F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"))


def estimate_from_nearest_image(images: DataFrame, catalogue: DataFrame,
                                tolerance_s: int = 600) -> DataFrame:
    """Images without a barcode, with taxon and storage of their nearest barcoded image.

    The neighbour's first barcode is looked up in the catalogue by clean
    number; one catalogue row per number is kept.
    """
    near = nearest_barcoded_image(images, tolerance_s)
    cat = (catalogue.withColumn("_number", export_barcode("catalog_number"))
           .filter(F.col("_number").isNotNull())
           .groupBy("_number")
           .agg(F.min(F.struct("taxon_full_name", "storage_full_name")).alias("_c")))
    return (near.join(cat, F.col("neighbour_barcode") == F.col("_number"), "left")
            .select("GUID", "filename", "workstation", "neighbour_filename", "gap_seconds",
                    F.col("_c.taxon_full_name").alias("taxon_full_name"),
                    F.col("_c.storage_full_name").alias("storage_full_name")))
