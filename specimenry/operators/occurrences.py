"""Published occurrence records: selection, duplicates and per-dataset counts.

A *duplicate group* is two or more rows of one publisher that share a
non-empty ``catalogNumber`` and the same ``scientificName`` (null equal to
null, exact text). Counting is done by aggregation, never by a window over raw
rows: rows are first collapsed per (publisher, dataset, number, name) with a
map-side partial aggregate, so a catalogue number held by a third of all rows
becomes at most one row per dataset before any shuffle of group members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specimenry.operators.sizing import broadcast_if_small

UNKNOWN_DATASET = "Unknown Dataset"
PRESERVED_SPECIMEN = "PRESERVED_SPECIMEN"
PRESENT = "PRESENT"

# Occurrences sharing these values are copies of one specimen.
DUPLICATE_KEY = ("publisher", "catalogNumber", "scientificName")


def _catalog_key():
    """The catalogue number when it can form a group, else null."""
    return F.when(F.col("catalogNumber") != "", F.col("catalogNumber"))


def filter_preserved_specimens(occ: DataFrame, publishers: DataFrame) -> DataFrame:
    """Rows of the listed publishers with basis ``PRESERVED_SPECIMEN`` and status ``PRESENT``.

    Both values must match exactly; null fails. There is no date filter and
    exact repeats stay.
    """
    # The publisher list is a short lookup, broadcast once its row count is checked.
    keys = broadcast_if_small(publishers.select(F.col("uuid").alias("_uuid")).distinct())
    return (occ
            .filter((F.col("basisOfRecord") == PRESERVED_SPECIMEN)
                    & (F.col("occurrenceStatus") == PRESENT))
            .join(keys, F.col("publishingOrgKey") == F.col("_uuid"), "left_semi"))


def _duplicate_tally(occ: DataFrame) -> DataFrame:
    """Row counts per (publisher, datasetKey, group) with the group's duplicate rows.

    Columns: ``publisher``, ``datasetKey``, ``_n`` (rows), ``_dup`` (rows that
    belong to a duplicate group). Rows without a usable catalogue number keep
    their own window partition per dataset, so they never pile into one task.
    """
    tally = (occ
             .groupBy("publisher", "datasetKey", _catalog_key().alias("_cat"), "scientificName")
             .agg(F.count(F.lit(1)).alias("_n")))
    members = Window.partitionBy(
        "publisher", "_cat", "scientificName",
        F.when(F.col("_cat").isNull(), F.col("datasetKey")))
    size = F.sum("_n").over(members)
    return tally.select(
        "publisher", "datasetKey", "_n",
        F.when(F.col("_cat").isNotNull() & (size >= 2), F.col("_n"))
         .otherwise(F.lit(0)).cast("bigint").alias("_dup"))


def _counts(tally: DataFrame, keys: list[str]) -> DataFrame:
    return (tally.groupBy(*keys)
            .agg(F.sum("_n").cast("bigint").alias("totalOccurrences"),
                 F.sum("_dup").cast("bigint").alias("duplicatesCountedInOtherDatasets"))
            .withColumn("uniqueOccurrences",
                        F.col("totalOccurrences") - F.col("duplicatesCountedInOtherDatasets")))


def dataset_names(datasets: DataFrame) -> DataFrame:
    """``datasetKey`` and its registry title."""
    return datasets.select("datasetKey", F.col("title").alias("_title"))


def attach_dataset_names(df: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add ``datasetName``: the registry title of ``datasetKey``, else ``Unknown Dataset``.

    Titles are copied unchanged, trailing blanks included. The registry has
    one row per key, so the left join never multiplies rows.
    """
    return (df.join(dataset_names(datasets), "datasetKey", "left")
            .withColumn("datasetName", F.coalesce(F.col("_title"), F.lit(UNKNOWN_DATASET)))
            .drop("_title"))


def dataset_occurrence_counts(occ: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per (publisher, datasetKey): total, unique and duplicate rows, with the dataset title.

    Rows with a null dataset key are left out. ``uniqueOccurrences`` is the
    total minus every member of a duplicate group, so a duplicated specimen
    counts zero; copies inside one dataset count as duplicates too.
    """
    counts = _counts(_duplicate_tally(occ).filter(F.col("datasetKey").isNotNull()),
                     ["publisher", "datasetKey"])
    return attach_dataset_names(counts, datasets).select(
        "publisher", "datasetName", "datasetKey", "totalOccurrences",
        "uniqueOccurrences", "duplicatesCountedInOtherDatasets")


def counts_by_dataset(occ: DataFrame) -> DataFrame:
    """Per (publisher, datasetKey), null keys included: the three figures.

    Small (one row per dataset), so a report that needs both the dataset and
    the publisher figures computes the duplicate analysis once from this.
    """
    return _counts(_duplicate_tally(occ), ["publisher", "datasetKey"])


def name_dataset_counts(counts: DataFrame, datasets: DataFrame) -> DataFrame:
    """The dataset report rows of :func:`counts_by_dataset`: named, null keys left out."""
    return attach_dataset_names(counts.filter(F.col("datasetKey").isNotNull()), datasets).select(
        "publisher", "datasetName", "datasetKey", "totalOccurrences",
        "uniqueOccurrences", "duplicatesCountedInOtherDatasets")


def summarize_publishers(counts: DataFrame) -> DataFrame:
    """The publisher figures as sums of :func:`counts_by_dataset` rows."""
    return (counts.groupBy("publisher")
            .agg(F.sum("totalOccurrences").cast("bigint").alias("totalOccurrences"),
                 F.sum("duplicatesCountedInOtherDatasets").cast("bigint")
                  .alias("duplicatesCountedInOtherDatasets"),
                 F.sum("uniqueOccurrences").cast("bigint").alias("uniqueOccurrences")))


def publisher_occurrence_summary(occ: DataFrame) -> DataFrame:
    """The same three figures per publisher, rows without a dataset key included."""
    return _counts(_duplicate_tally(occ), ["publisher"]).select(
        "publisher", "totalOccurrences", "duplicatesCountedInOtherDatasets",
        "uniqueOccurrences")


def duplicate_groups(occ: DataFrame) -> DataFrame:
    """Distinct duplicate-group keys with their size (``group_rows``)."""
    return (occ.filter(F.col("catalogNumber") != "")
            .groupBy(*DUPLICATE_KEY)
            .agg(F.count(F.lit(1)).alias("group_rows"))
            .filter(F.col("group_rows") >= 2))


def duplicate_occurrences(occ: DataFrame) -> DataFrame:
    """Every member of every duplicate group, once per input row, columns unchanged.

    The group keys come from a partially aggregated count and are matched back
    with a semi join (null-safe on the name); adaptive execution splits a hot
    group's rows over several tasks.
    """
    groups = duplicate_groups(occ).select(
        *[F.col(k).alias(f"_g_{k}") for k in DUPLICATE_KEY])
    cond = ((F.col("publisher") == F.col("_g_publisher"))
            & (F.col("catalogNumber") == F.col("_g_catalogNumber"))
            & F.col("scientificName").eqNullSafe(F.col("_g_scientificName")))
    return occ.filter(F.col("catalogNumber") != "").join(groups, cond, "left_semi")


def dedupe_occurrences(occ: DataFrame) -> DataFrame:
    """One whole row per duplicate key; rows without a catalogue number are all kept.

    The kept member is the one with the smallest ``gbifID``, chosen by an
    aggregate so a hot key is reduced map-side. Only ``gbifID`` is compared:
    rows sharing it are copies of one record, so any of them is the same row.
    """
    cols = occ.columns
    order = F.struct(F.col("gbifID").isNull(), F.col("gbifID"))
    kept = (occ.filter(F.col("catalogNumber") != "")
            .groupBy(*DUPLICATE_KEY)
            .agg(F.min_by(F.struct(*cols), order).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols]))
    loose = occ.filter(F.col("catalogNumber").isNull() | (F.col("catalogNumber") == ""))
    return kept.unionByName(loose)


def dataset_key_usage(occ: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each distinct non-null dataset key of the occurrences, its title and row count."""
    used = (occ.filter(F.col("datasetKey").isNotNull())
            .groupBy("datasetKey").agg(F.count(F.lit(1)).alias("occurrences")))
    return attach_dataset_names(used, datasets).select("datasetKey", "datasetName", "occurrences")


def dataset_publishers(occ: DataFrame, datasets: DataFrame) -> DataFrame:
    """The distinct (publisher, datasetKey) pairs of the counts, with ``datasetName``.

    These are exactly the rows of :func:`dataset_occurrence_counts`, without
    the duplicate analysis that the figures need.
    """
    pairs = (occ.filter(F.col("datasetKey").isNotNull())
             .select("publisher", "datasetKey").distinct())
    return attach_dataset_names(pairs, datasets).select("publisher", "datasetKey", "datasetName")
