"""Publications citing the counted datasets, and their distinct-title counts.

A literature snapshot row lists the dataset keys it cites. Citations are
exploded once per distinct key and matched to the counted datasets with an
equi-join, so the work grows with citations, not with datasets x papers.
Publications are distinct by title (an absent title counts as ``N/A``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.functions.text import sheet_label

NOT_AVAILABLE = "N/A"

# Output name of each literature field, in output order, and whether it is
# text (absent text is written as N/A; other types stay null).
CITATION_FIELDS = (
    ("title", "title", True),
    ("authors", "authors", False),
    ("source", "source", True),
    ("year", "year", False),
    ("published", "published", True),
    ("doi", "doi", True),
    ("websites", "websites", False),
    ("abstract", "abstract", True),
    ("publisher", "publisher", True),
    ("publishingCountry", "publishing_country", True),
    ("openAccess", "open_access", False),
    ("peerReview", "peer_review", False),
    ("citationType", "citation_type", True),
    ("countriesOfCoverage", "countries_of_coverage", False),
    ("countriesOfResearcher", "countries_of_researcher", False),
    ("keywords", "keywords", False),
    ("literatureType", "literature_type", True),
    ("identifiers", "identifiers", False),
    ("id", "id", False),
    ("topics", "topics", False),
    ("gbifDownloadKey", "gbif_download_key", False),
)


def counted_dataset_keys(occ: DataFrame) -> DataFrame:
    """Distinct non-null dataset keys of the occurrences (column ``datasetKey``)."""
    return occ.filter(F.col("datasetKey").isNotNull()).select("datasetKey").distinct()


def select_citing_literature(lit: DataFrame, dataset_keys: DataFrame, year: int) -> DataFrame:
    """One row per (counted dataset key, publication of ``year`` citing it).

    A key repeated in a publication's list still gives one row. Columns are
    ``datasetKey`` then the literature fields in snake case; absent text
    fields become ``N/A``.
    """
    present = set(lit.columns)
    cited = (lit.filter(F.col("year") == year)
             .withColumn("datasetKey", F.explode(F.array_distinct(F.col("gbifDatasetKey"))))
             .join(dataset_keys.select("datasetKey").distinct(), "datasetKey", "left_semi"))
    cols = [F.col("datasetKey")]
    for src, out, is_text in CITATION_FIELDS:
        if src not in present:
            continue
        c = F.col(src)
        cols.append((F.coalesce(c, F.lit(NOT_AVAILABLE)) if is_text else c).alias(out))
    return cited.select(*cols)


def attach_dataset_publishers(citing: DataFrame, dataset_publishers: DataFrame) -> DataFrame:
    """Add ``datasetPublisher`` and ``datasetName`` of the cited key.

    ``dataset_publishers`` has one row per (publisher, datasetKey); a key
    counted under two publishers gives one row per publisher. ``publisher``
    stays the publication's own.
    """
    dims = dataset_publishers.select(
        "datasetKey", F.col("publisher").alias("datasetPublisher"), "datasetName")
    return citing.join(dims, "datasetKey", "inner")


def _distinct_titles():
    return F.count_distinct(F.coalesce(F.col("title"), F.lit(NOT_AVAILABLE))).cast("bigint")


def publications_by_dataset(rows: DataFrame) -> DataFrame:
    """Distinct titles per (datasetPublisher, datasetName, datasetKey); null keys left out."""
    keys = ["datasetPublisher", "datasetName", "datasetKey"]
    return (rows.dropna(subset=keys).groupBy(*keys)
            .agg(_distinct_titles().alias("unique_publications_count")))


def publications_by_publisher(rows: DataFrame) -> DataFrame:
    """Distinct titles per non-null datasetPublisher over all its datasets."""
    return (rows.filter(F.col("datasetPublisher").isNotNull())
            .groupBy("datasetPublisher")
            .agg(_distinct_titles().alias("unique_publications_count")))


def publications_total(citing: DataFrame) -> DataFrame:
    """One row: distinct titles overall (0 when there are none)."""
    return citing.agg(_distinct_titles().alias("total"))


def titles_by_publisher(rows: DataFrame) -> DataFrame:
    """Distinct (datasetPublisher, title) pairs with the publisher's sheet label."""
    return (rows.filter(F.col("datasetPublisher").isNotNull())
            .select("datasetPublisher",
                    F.coalesce(F.col("title"), F.lit(NOT_AVAILABLE)).alias("title"))
            .distinct()
            .select("datasetPublisher", sheet_label("datasetPublisher").alias("label"), "title"))


def publisher_citations(occ: DataFrame, lit: DataFrame, year: int) -> DataFrame:
    """Distinct titles of ``year`` citing any dataset of each publisher's occurrences."""
    pairs = (occ.filter(F.col("datasetKey").isNotNull())
             .select(F.col("publisher").alias("datasetPublisher"), "datasetKey").distinct())
    cited = (lit.filter(F.col("year") == year)
             .select(F.explode(F.array_distinct(F.col("gbifDatasetKey"))).alias("datasetKey"),
                     "title"))
    return (cited.join(pairs, "datasetKey", "inner")
            .groupBy("datasetPublisher")
            .agg(_distinct_titles().alias("citingPublications")))
