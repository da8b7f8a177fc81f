"""Queries of the yearly literature report (default report year 2025)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimenry.operators import literature as lit_ops
from specimenry.operators import occurrences as occ_ops
from specimenry.plans.publication_report import (publication_report_tables,
                                                 write_publication_report)
from specimenry.session import run_folder, use_utc
from specimenry.sources.tables import Warehouse

REPORT_YEAR = 2025

# Columns of the citing-literature rows.
CITING_COLUMNS = ("datasetKey", "id", "title", "year", "source", "published", "doi", "publisher",
                  "publishing_country", "open_access", "peer_review", "citation_type",
                  "literature_type")

# Reference SQL: citing rows by a nested-loop list membership test.
_CITING_ROWS = """
  SELECT k.datasetKey, l.id, coalesce(l.title, 'N/A') AS title, l.year,
         coalesce(l.source, 'N/A') AS source, coalesce(l.published, 'N/A') AS published,
         coalesce(l.doi, 'N/A') AS doi, coalesce(l.publisher, 'N/A') AS publisher,
         coalesce(l.publishingCountry, 'N/A') AS publishing_country,
         l.openAccess AS open_access, l.peerReview AS peer_review,
         coalesce(l.citationType, 'N/A') AS citation_type,
         coalesce(l.literatureType, 'N/A') AS literature_type
  FROM literature l
  JOIN (SELECT DISTINCT datasetKey FROM occurrences WHERE datasetKey IS NOT NULL) k
    ON list_contains(l.gbifDatasetKey, k.datasetKey)
  WHERE l.year = 2025
"""

_DATASET_PUBLISHERS = """
  SELECT DISTINCT o.publisher AS datasetPublisher, o.datasetKey,
         coalesce(d.title, 'Unknown Dataset') AS datasetName
  FROM occurrences o LEFT JOIN datasets d ON o.datasetKey = d.datasetKey
  WHERE o.datasetKey IS NOT NULL
"""

SELECT_CITING_LITERATURE_SQL = _CITING_ROWS

ATTACH_DATASET_PUBLISHERS_SQL = f"""
WITH c AS ({_CITING_ROWS}), p AS ({_DATASET_PUBLISHERS})
SELECT c.datasetKey, c.id, c.title, c.publisher, p.datasetPublisher, p.datasetName
FROM c JOIN p ON c.datasetKey = p.datasetKey
"""

PUBLICATIONS_BY_DATASET_SQL = f"""
WITH c AS ({_CITING_ROWS}), p AS ({_DATASET_PUBLISHERS})
SELECT p.datasetPublisher, p.datasetName, p.datasetKey,
       CAST(count(DISTINCT c.title) AS BIGINT) AS unique_publications_count
FROM c JOIN p ON c.datasetKey = p.datasetKey
GROUP BY p.datasetPublisher, p.datasetName, p.datasetKey
"""

PUBLICATION_REPORT_SQL = PUBLICATIONS_BY_DATASET_SQL

PUBLICATIONS_BY_PUBLISHER_SQL = f"""
WITH c AS ({_CITING_ROWS}), p AS ({_DATASET_PUBLISHERS})
SELECT p.datasetPublisher, CAST(count(DISTINCT c.title) AS BIGINT) AS unique_publications_count
FROM c JOIN p ON c.datasetKey = p.datasetKey
GROUP BY p.datasetPublisher
"""

PUBLICATIONS_TOTAL_SQL = f"""
WITH c AS ({_CITING_ROWS})
SELECT CAST(count(DISTINCT title) AS BIGINT) AS total FROM c
"""

TITLES_BY_PUBLISHER_SQL = f"""
WITH c AS ({_CITING_ROWS}), p AS ({_DATASET_PUBLISHERS})
SELECT DISTINCT p.datasetPublisher,
       substr(regexp_replace(p.datasetPublisher, '[\\\\/*?:\\[\\]]', '_', 'g'), 1, 31) AS label,
       c.title
FROM c JOIN p ON c.datasetKey = p.datasetKey
"""

PUBLISHER_ANNUAL_SUMMARY_SQL = """
WITH o AS (
  SELECT *, CASE WHEN catalogNumber <> '' THEN catalogNumber END AS cat FROM occurrences
), g AS (
  SELECT publisher, cat, scientificName, count(*) AS n
  FROM o WHERE cat IS NOT NULL GROUP BY publisher, cat, scientificName
), f AS (
  SELECT o.publisher, CASE WHEN g.n >= 2 THEN 1 ELSE 0 END AS dup
  FROM o LEFT JOIN g ON o.publisher = g.publisher AND o.cat = g.cat
   AND o.scientificName IS NOT DISTINCT FROM g.scientificName
), s AS (
  SELECT publisher, CAST(count(*) AS BIGINT) AS totalOccurrences,
         CAST(sum(dup) AS BIGINT) AS duplicatesCountedInOtherDatasets,
         CAST(count(*) - sum(dup) AS BIGINT) AS uniqueOccurrences
  FROM f GROUP BY publisher
), c AS (
  SELECT k.publisher, count(DISTINCT coalesce(l.title, 'N/A')) AS n
  FROM literature l
  JOIN (SELECT DISTINCT publisher, datasetKey FROM occurrences WHERE datasetKey IS NOT NULL) k
    ON list_contains(l.gbifDatasetKey, k.datasetKey)
  WHERE l.year = 2025
  GROUP BY k.publisher
)
SELECT s.publisher, s.totalOccurrences, s.duplicatesCountedInOtherDatasets, s.uniqueOccurrences,
       CAST(coalesce(c.n, 0) AS BIGINT) AS citingPublications
FROM s LEFT JOIN c ON s.publisher = c.publisher
"""


def _tables(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> dict[str, DataFrame]:
    use_utc(spark)
    w = Warehouse(spark, root)
    return publication_report_tables(w.literature, w.occurrences, w.datasets, year)


def select_citing_literature(spark: SparkSession, root: str) -> DataFrame:
    """Citing rows of the report year, one per (counted dataset, publication)."""
    return _tables(spark, root)["citing"].select(*CITING_COLUMNS)


def attach_dataset_publishers(spark: SparkSession, root: str) -> DataFrame:
    """Citing rows with the publisher and name of the cited dataset."""
    return _tables(spark, root)["citing_with_publishers"].select(
        "datasetKey", "id", "title", "publisher", "datasetPublisher", "datasetName")


def publications_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Distinct citing titles per dataset publisher, name and key."""
    return _tables(spark, root)["by_dataset"]


def publications_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Distinct citing titles per dataset publisher."""
    return _tables(spark, root)["by_publisher"]


def publications_total(spark: SparkSession, root: str) -> DataFrame:
    """Distinct citing titles overall."""
    return _tables(spark, root)["total"]


def titles_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Distinct citing titles of each dataset publisher, with its sheet label."""
    return _tables(spark, root)["titles_by_publisher"]


def publication_report(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Write every sheet of the literature report and return its per-dataset table."""
    use_utc(spark)
    w = Warehouse(spark, root)
    tables = write_publication_report(w.literature, w.occurrences, w.datasets, year,
                                      run_folder(spark, "publication-report"))
    return tables["by_dataset"].select(
        "datasetPublisher", "datasetName", "datasetKey", "unique_publications_count")


def publisher_annual_summary(spark: SparkSession, root: str,
                             year: int = REPORT_YEAR) -> DataFrame:
    """Per publisher: occurrence figures and distinct publications of the year citing its data."""
    use_utc(spark)
    w = Warehouse(spark, root)
    summary = occ_ops.publisher_occurrence_summary(w.occurrences)
    cites = lit_ops.publisher_citations(w.occurrences, w.literature, year)
    return (summary.join(cites.withColumnRenamed("datasetPublisher", "publisher"),
                         "publisher", "left")
            .select("publisher", "totalOccurrences", "duplicatesCountedInOtherDatasets",
                    "uniqueOccurrences",
                    F.coalesce(F.col("citingPublications"), F.lit(0)).cast("bigint")
                    .alias("citingPublications")))
