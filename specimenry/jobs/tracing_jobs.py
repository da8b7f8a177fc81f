"""Queries that follow specimens by their number, and check exports before and after import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimenry.operators import export_checks as ec
from specimenry.operators import tracing as tr
from specimenry.operators.occurrences import filter_preserved_specimens
from specimenry.operators.reconcile import image_barcodes
from specimenry.session import use_utc
from specimenry.sources.tables import Warehouse


def _number(column: str) -> str:
    return f"nullif(regexp_replace({column}, '^\\s*0*|\\s+$', '', 'g'), '')"


_CHECKED = "regexp_matches(source_file, '_checked(_corrected)?\\.csv$')"
_RECORDS = f"""
  SELECT 'export' AS route, source_file AS source, source_row AS record, {_number('catalognumber')} AS number
  FROM specimen_export WHERE {_CHECKED}
  UNION ALL
  SELECT 'sheet', CAST(s.folder_id AS VARCHAR), s.id, {_number('s.barcode')}
  FROM specimen s JOIN folders f ON f.id = s.folder_id AND f.approved_at IS NOT NULL
"""
_PUBLISHED = f"""
  SELECT publisher, {_number('catalogNumber')} AS number FROM occurrences
  WHERE publishingOrgKey IN (SELECT uuid FROM publishers) AND basisOfRecord = 'PRESERVED_SPECIMEN'
    AND occurrenceStatus = 'PRESENT'
"""

FIND_UNIMPORTED_RECORDS_SQL = f"""
SELECT * FROM ({_RECORDS}) r
WHERE number IS NULL OR NOT EXISTS (SELECT 1 FROM catalogue WHERE {_number('catalog_number')} = r.number)
"""

FIND_NUMBER_CONFLICTS_SQL = f"""
WITH r AS (SELECT source_file, source_row, {_number('catalognumber')} AS number,
                  nullif(trim(regexp_replace(taxonfullname, '\\s+', ' ', 'g')), '') AS taxon
           FROM specimen_export WHERE {_CHECKED}),
c AS (SELECT number, count(*) AS number_rows, count(DISTINCT source_file) AS number_files,
             count(DISTINCT taxon) AS number_taxa
      FROM r WHERE regexp_matches(number, '^[0-9]+$') GROUP BY number HAVING count(*) > 1)
SELECT source_file, source_row, number, number_rows, number_files, number_taxa FROM r JOIN c USING (number)
"""

CROSS_REFERENCE_PUBLISHED_SQL = f"""
WITH p AS ({_PUBLISHED}), c AS (SELECT {_number('catalog_number')} AS number FROM catalogue)
SELECT 'published' AS side, publisher, number, count(*) AS records FROM p
WHERE number IS NOT NULL AND number NOT IN (SELECT number FROM c WHERE number IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'catalogue', NULL, number, count(*) FROM c
WHERE number IS NOT NULL AND number NOT IN (SELECT number FROM p WHERE number IS NOT NULL) GROUP BY ALL
"""

PROFILE_EXPORTS_SQL = """
WITH v AS (UNPIVOT (SELECT source_file, regexp_replace(coalesce(COLUMNS(* EXCLUDE (source_file, source_row)), ''),
                                                      '^\\s+|\\s+$', '', 'g')
                    FROM specimen_export)
           ON * EXCLUDE (source_file) INTO NAME column_name VALUE value),
m AS (SELECT *, lower(value) IN ('', 'none', 'na', 'n/a', 'null', 'nan') AS missing FROM v)
SELECT source_file, column_name, count(*) AS rows, count(*) FILTER (missing) AS missing,
       count(DISTINCT value) FILTER (NOT missing) AS distinct_values,
       count(*) FILTER (NOT missing AND regexp_matches(value, '^[0-9]+$')) AS digits_only,
       max(length(value)) FILTER (NOT missing) AS longest
FROM m GROUP BY source_file, column_name
"""


def _tables(spark: SparkSession, root: str) -> Warehouse:
    use_utc(spark)
    return Warehouse(spark, root)


def find_unimported_records(spark: SparkSession, root: str) -> DataFrame:
    """Digitised specimens, from checked exports and approved folders, without a catalogue record."""
    w = _tables(spark, root)
    return tr.find_unimported_records(tr.digitised_records(w.specimen_export, w.specimen, w.folders), w.catalogue)


def find_number_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of checked exports whose catalogue number another row uses as well."""
    return tr.find_number_conflicts(_tables(spark, root).specimen_export)


def cross_reference_published(spark: SparkSession, root: str) -> DataFrame:
    """Numbers published but not catalogued, and catalogued but not published."""
    w = _tables(spark, root)
    return tr.cross_reference_published(filter_preserved_specimens(w.occurrences, w.publishers), w.catalogue)


def trace_specimens(spark: SparkSession, root: str) -> DataFrame:
    """How often each number was exported, imaged, catalogued and published, and its first gap."""
    w = _tables(spark, root)
    published = filter_preserved_specimens(w.occurrences, w.publishers)
    return tr.trace_specimens(
        tr.digitised_records(w.specimen_export, w.specimen, w.folders),
        image_barcodes(w.image_index, keep=[]).select(tr.plain_number("barcode").alias("number")),
        w.catalogue.select(tr.plain_number("catalog_number").alias("number")),
        published.select(tr.plain_number("catalogNumber").alias("number")))


def profile_exports(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct and all-digit values and the longest text of each column of every export file."""
    return ec.profile_exports(_tables(spark, root).specimen_export).withColumn("longest", F.col("longest").cast("int"))


def list_export_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What people changed when they checked insect export files."""
    return ec.list_corrections(_tables(spark, root).insect_export)
