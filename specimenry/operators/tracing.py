"""Specimens followed by their number through exports, images, catalogue and publication.

Every source is reduced to one row per number before it meets another one, so
a number that many records share costs one row per join, and records without
a number never enter a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimenry.functions.text import col_
from specimenry.operators.reconcile import CHECKED_SUFFIX

STEPS = ("exported", "imaged", "catalogued", "published")


def plain_number(c: Column | str) -> Column:
    """A number as text without outer white space and leading zeros; null if nothing is left."""
    return F.nullif(F.regexp_replace(col_(c), r"^\s*0*|\s+$", ""), F.lit(""))


def checked_rows(exports: DataFrame) -> DataFrame:
    """Export rows of the files that a person has checked, corrected versions included."""
    return exports.filter(F.col("source_file").rlike(CHECKED_SUFFIX))


def digitised_records(exports: DataFrame, sheets: DataFrame, folders: DataFrame) -> DataFrame:
    """``route``, ``source``, ``record`` and ``number`` of every digitised specimen.

    Specimens come from checked export files (route ``export``) or as sheets of
    approved folders (route ``sheet``).
    """
    exported = checked_rows(exports).select(
        F.lit("export").alias("route"), F.col("source_file").alias("source"), F.col("source_row").alias("record"),
        plain_number("catalognumber").alias("number"))
    approved = folders.filter(F.col("approved_at").isNotNull()).select(F.col("id").alias("folder_id"))
    sheet = sheets.join(approved, "folder_id").select(
        F.lit("sheet").alias("route"), F.col("folder_id").cast("string").alias("source"), F.col("id").alias("record"),
        plain_number("barcode").alias("number"))
    return exported.unionByName(sheet)


def find_unimported_records(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The digitised records whose number is missing or has no catalogue record."""
    known = catalogue.select(plain_number("catalog_number").alias("number")).distinct()
    return (records.filter(F.col("number").isNotNull()).join(known, "number", "left_anti")
            .unionByName(records.filter(F.col("number").isNull()))
            .select("route", "source", "record", "number"))


def find_number_conflicts(exports: DataFrame) -> DataFrame:
    """Rows of checked files whose catalogue number another row uses too.

    Only numbers made of digits count. ``number_taxa`` above 1 means that
    different taxa share the number.
    """
    taxon = F.nullif(F.trim(F.regexp_replace("taxonfullname", r"\s+", " ")), F.lit(""))
    rows = (checked_rows(exports)
            .select("source_file", "source_row", plain_number("catalognumber").alias("number"), taxon.alias("taxon"))
            .filter(F.col("number").rlike("^[0-9]+$")))
    shared = (rows.groupBy("number", "source_file", "taxon").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("number").agg(F.sum("n").alias("number_rows"),
                                     F.count_distinct("source_file").alias("number_files"),
                                     F.count_distinct("taxon").alias("number_taxa"))
              .filter(F.col("number_rows") > 1))
    return rows.join(shared, "number").select("source_file", "source_row", "number", "number_rows", "number_files",
                                              "number_taxa")


def cross_reference_published(published: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Numbers published without a catalogue record, and catalogue numbers that nobody published.

    Both sides are counted per number first and meet in one full outer join;
    ``records`` tells how many rows of its side a number stands for.
    """
    ours = (catalogue.select(plain_number("catalog_number").alias("number")).filter(F.col("number").isNotNull())
            .groupBy("number").agg(F.count(F.lit(1)).alias("held")))
    theirs = (published.select("publisher", plain_number("catalogNumber").alias("number"))
              .filter(F.col("number").isNotNull())
              .groupBy("publisher", "number").agg(F.count(F.lit(1)).alias("shown")))
    return (theirs.join(ours, "number", "full").filter(F.col("held").isNull() | F.col("shown").isNull())
            .select(F.when(F.col("held").isNull(), F.lit("published")).otherwise(F.lit("catalogue")).alias("side"),
                    "publisher", "number", F.coalesce("shown", "held").alias("records")))


def trace_specimens(exported: DataFrame, imaged: DataFrame, catalogued: DataFrame, published: DataFrame) -> DataFrame:
    """Records per number in each of four sources, and the first of them that lacks the number.

    Each argument has a column ``number``, as :func:`plain_number` makes it.
    """
    found = None
    for step, source in zip(STEPS, (exported, imaged, catalogued, published)):
        rows = source.filter(F.col("number").isNotNull()).select("number", F.lit(step).alias("step"))
        found = rows if found is None else found.unionByName(rows)
    counts = found.groupBy("number").agg(*[F.count_if(F.col("step") == s).alias(s) for s in STEPS])
    return counts.withColumn("first_gap", F.coalesce(*[F.when(F.col(s) == 0, F.lit(s)) for s in STEPS]))
