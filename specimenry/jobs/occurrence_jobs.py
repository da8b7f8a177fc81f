"""Queries of the annual occurrence statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimenry.operators import occurrences as occ_ops
from specimenry.plans.occurrence_report import occurrence_report_counts
from specimenry.session import use_utc
from specimenry.sources.tables import Warehouse

# Reference SQL of the per-dataset counts, written as a brute-force join of
# every row to its group size, over the tables registered under their names.
DATASET_OCCURRENCE_COUNTS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN catalogNumber <> '' THEN catalogNumber END AS cat FROM occurrences
), g AS (
  SELECT publisher, cat, scientificName, count(*) AS n
  FROM o WHERE cat IS NOT NULL GROUP BY publisher, cat, scientificName
), f AS (
  SELECT o.publisher, o.datasetKey, CASE WHEN g.n >= 2 THEN 1 ELSE 0 END AS dup
  FROM o LEFT JOIN g ON o.publisher = g.publisher AND o.cat = g.cat
   AND o.scientificName IS NOT DISTINCT FROM g.scientificName
)
SELECT f.publisher, coalesce(d.title, 'Unknown Dataset') AS datasetName, f.datasetKey,
       CAST(count(*) AS BIGINT) AS totalOccurrences,
       CAST(count(*) - sum(dup) AS BIGINT) AS uniqueOccurrences,
       CAST(sum(dup) AS BIGINT) AS duplicatesCountedInOtherDatasets
FROM f LEFT JOIN datasets d ON f.datasetKey = d.datasetKey
WHERE f.datasetKey IS NOT NULL
GROUP BY f.publisher, f.datasetKey, d.title
"""

PUBLISHER_OCCURRENCE_SUMMARY_SQL = """
WITH o AS (
  SELECT *, CASE WHEN catalogNumber <> '' THEN catalogNumber END AS cat FROM occurrences
), g AS (
  SELECT publisher, cat, scientificName, count(*) AS n
  FROM o WHERE cat IS NOT NULL GROUP BY publisher, cat, scientificName
), f AS (
  SELECT o.publisher, CASE WHEN g.n >= 2 THEN 1 ELSE 0 END AS dup
  FROM o LEFT JOIN g ON o.publisher = g.publisher AND o.cat = g.cat
   AND o.scientificName IS NOT DISTINCT FROM g.scientificName
)
SELECT publisher, CAST(count(*) AS BIGINT) AS totalOccurrences,
       CAST(sum(dup) AS BIGINT) AS duplicatesCountedInOtherDatasets,
       CAST(count(*) - sum(dup) AS BIGINT) AS uniqueOccurrences
FROM f GROUP BY publisher
"""

DUPLICATE_OCCURRENCES_SQL = """
SELECT o.* FROM occurrences o
JOIN (SELECT publisher, catalogNumber, scientificName FROM occurrences
      WHERE catalogNumber <> '' GROUP BY ALL HAVING count(*) >= 2) g
  ON o.publisher = g.publisher AND o.catalogNumber = g.catalogNumber
 AND o.scientificName IS NOT DISTINCT FROM g.scientificName
"""

DEDUPE_OCCURRENCES_SQL = """
SELECT gbifID, datasetKey, scientificName, catalogNumber, publisher, basisOfRecord,
       occurrenceStatus, lastInterpreted
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY publisher, catalogNumber, scientificName
    ORDER BY gbifID, datasetKey NULLS FIRST, occurrenceID NULLS FIRST, kingdom NULLS FIRST,
      phylum NULLS FIRST, class NULLS FIRST, "order" NULLS FIRST, family NULLS FIRST,
      genus NULLS FIRST, species NULLS FIRST, infraspecificEpithet NULLS FIRST,
      taxonRank NULLS FIRST, scientificName NULLS FIRST, publishingOrgKey NULLS FIRST,
      eventDate NULLS FIRST, taxonKey NULLS FIRST, speciesKey NULLS FIRST,
      basisOfRecord NULLS FIRST, institutionCode NULLS FIRST, collectionCode NULLS FIRST,
      catalogNumber NULLS FIRST, lastInterpreted NULLS FIRST, occurrenceStatus NULLS FIRST
  ) AS rn
  FROM occurrences WHERE catalogNumber <> ''
) WHERE rn = 1
UNION ALL
SELECT gbifID, datasetKey, scientificName, catalogNumber, publisher, basisOfRecord,
       occurrenceStatus, lastInterpreted
FROM occurrences WHERE catalogNumber IS NULL OR catalogNumber = ''
"""

FILTER_PRESERVED_SPECIMENS_SQL = """
SELECT gbifID, datasetKey, scientificName, catalogNumber, publisher, publishingOrgKey,
       basisOfRecord, occurrenceStatus
FROM occurrences
WHERE publishingOrgKey IN (SELECT uuid FROM publishers)
  AND basisOfRecord = 'PRESERVED_SPECIMEN' AND occurrenceStatus = 'PRESENT'
"""

ATTACH_DATASET_NAMES_SQL = """
SELECT o.datasetKey, coalesce(d.title, 'Unknown Dataset') AS datasetName,
       CAST(count(*) AS BIGINT) AS occurrences
FROM occurrences o LEFT JOIN datasets d ON o.datasetKey = d.datasetKey
WHERE o.datasetKey IS NOT NULL
GROUP BY o.datasetKey, d.title
"""

OCCURRENCE_REPORT_SQL = """
WITH o AS (
  SELECT *, CASE WHEN catalogNumber <> '' THEN catalogNumber END AS cat FROM occurrences
  WHERE publishingOrgKey IN (SELECT uuid FROM publishers)
    AND basisOfRecord = 'PRESERVED_SPECIMEN' AND occurrenceStatus = 'PRESENT'
), g AS (
  SELECT publisher, cat, scientificName, count(*) AS n
  FROM o WHERE cat IS NOT NULL GROUP BY publisher, cat, scientificName
), f AS (
  SELECT o.publisher, o.datasetKey, CASE WHEN g.n >= 2 THEN 1 ELSE 0 END AS dup
  FROM o LEFT JOIN g ON o.publisher = g.publisher AND o.cat = g.cat
   AND o.scientificName IS NOT DISTINCT FROM g.scientificName
)
SELECT f.publisher, coalesce(d.title, 'Unknown Dataset') AS datasetName, f.datasetKey,
       CAST(count(*) AS BIGINT) AS totalOccurrences,
       CAST(count(*) - sum(dup) AS BIGINT) AS uniqueOccurrences,
       CAST(sum(dup) AS BIGINT) AS duplicatesCountedInOtherDatasets
FROM f LEFT JOIN datasets d ON f.datasetKey = d.datasetKey
WHERE f.datasetKey IS NOT NULL
GROUP BY f.publisher, f.datasetKey, d.title
"""


def dataset_occurrence_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher and dataset: total, unique and duplicate rows over all occurrences."""
    use_utc(spark)
    w = Warehouse(spark, root)
    return occ_ops.dataset_occurrence_counts(w.occurrences, w.datasets)


def publisher_occurrence_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: the three figures, rows without a dataset key included."""
    use_utc(spark)
    return occ_ops.publisher_occurrence_summary(Warehouse(spark, root).occurrences)


def duplicate_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence in a duplicate group, all columns."""
    use_utc(spark)
    return occ_ops.duplicate_occurrences(Warehouse(spark, root).occurrences)


def dedupe_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated occurrence list, eight report columns."""
    use_utc(spark)
    return occ_ops.dedupe_occurrences(Warehouse(spark, root).occurrences).select(
        "gbifID", "datasetKey", "scientificName", "catalogNumber", "publisher",
        "basisOfRecord", "occurrenceStatus", "lastInterpreted")


def filter_preserved_specimens(spark: SparkSession, root: str) -> DataFrame:
    """Published preserved specimens of the listed publishers."""
    use_utc(spark)
    w = Warehouse(spark, root)
    return occ_ops.filter_preserved_specimens(w.occurrences, w.publishers).select(
        "gbifID", "datasetKey", "scientificName", "catalogNumber", "publisher",
        "publishingOrgKey", "basisOfRecord", "occurrenceStatus")


def attach_dataset_names(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset key used by the occurrences, with its title and row count."""
    use_utc(spark)
    w = Warehouse(spark, root)
    return occ_ops.dataset_key_usage(w.occurrences, w.datasets)


def occurrence_report(spark: SparkSession, root: str) -> DataFrame:
    """Annual report figures per named dataset over published preserved specimens."""
    use_utc(spark)
    w = Warehouse(spark, root)
    return occurrence_report_counts(w.occurrences, w.datasets, w.publishers)
