"""Queries of the imaging QA issues and re-imaging worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimenry.operators import nearest as nr
from specimenry.operators import worklists as wl
from specimenry.plans.reimaging import build_reimaging_worklist as build_worklist
from specimenry.plans.reimaging import save_round, write_worklists
from specimenry.session import run_folder, use_utc
from specimenry.sources.tables import Warehouse

STAMP_DATE = "2026-12-31"
NEAREST_TOLERANCE_S = 600

_CODES = ("list_filter(list_transform(string_split(regexp_replace(barcodes, '[\\[\\]]', '', 'g'), ','), "
          "lambda x: regexp_replace(regexp_replace(x, '^[ ''\"]+|[ ''\"]+$', '', 'g'), '^0+', '')), "
          "lambda x: x <> '')")
_PRESENT = "coalesce(trim(barcode) <> '' AND upper(trim(barcode)) NOT IN ('NA', 'NAN'), false)"
_REQUESTS = "lower(follow_up_action) LIKE '%re-image%'"

FILTER_REIMAGE_REQUESTS_SQL = f"""
SELECT workstation, barcode, guid, follow_up_action, folder_year, folder_month, folder_day
FROM qa_issues WHERE {_REQUESTS}
"""

ATTACH_COLLECTION_SQL = """
SELECT i.GUID, i.workstation, i.filename, w.collection
FROM image_index i LEFT JOIN workstations w ON i.workstation = w.workstation
"""

_RECOVERY = f"""
  SELECT workstation AS r_station, GUID AS r_guid,
         flatten(list(coalesce({_CODES}, CAST([] AS VARCHAR[]))
                      ORDER BY date_asset_taken NULLS FIRST, filename NULLS FIRST,
                      {_CODES} NULLS FIRST)) AS rec,
         string_agg(strftime(date_asset_taken, '%Y-%m-%dT%H:%M:%S.%f'), ';'
                    ORDER BY date_asset_taken NULLS FIRST, filename NULLS FIRST,
                    {_CODES} NULLS FIRST) AS rdates
  FROM image_index GROUP BY workstation, GUID
"""

RECOVER_BARCODES_SQL = f"""
WITH q AS (SELECT *, {_PRESENT} AS present FROM qa_issues), r AS ({_RECOVERY}),
j AS (SELECT q.*, CASE WHEN present THEN CAST([] AS VARCHAR[])
                       ELSE coalesce(r.rec, CAST([] AS VARCHAR[])) END AS recovered,
             CASE WHEN NOT present THEN nullif(r.rdates, '') END AS dates
      FROM q LEFT JOIN r ON q.workstation = r.r_station AND q.guid = r.r_guid)
SELECT workstation, guid,
       CASE WHEN len(recovered) > 0 THEN array_to_string(recovered, ';') ELSE barcode END AS Barcode,
       recovered, dates
FROM j WHERE barcode IS NOT NULL OR len(recovered) > 0
"""

_ARCHIVE = """
  SELECT collection, num, arg_min(hit, key) AS hit FROM (
    SELECT CASE string_split(source_file, '_')[2] WHEN 'herb' THEN 'herbarium'
                WHEN 'ento' THEN 'entomology' END AS collection,
           nullif(regexp_replace(trim(catalognumber), '^0+', ''), '') AS num,
           struct_pack(filename := source_file, taxonfullname := taxonfullname,
                       storagefullname := storagefullname, storagename := storagename) AS hit,
           source_file || chr(1) || coalesce(taxonfullname, '') || chr(1)
             || coalesce(storagefullname, '') || chr(1) || coalesce(storagename, '') AS key
    FROM specimen_export WHERE source_file LIKE '%\\_original.csv' ESCAPE '\\'
  ) WHERE collection IS NOT NULL AND num IS NOT NULL GROUP BY collection, num
"""

ATTACH_LOCATION_TAXONOMY_SQL = f"""
WITH q AS (SELECT q.guid, q.barcode, w.collection FROM qa_issues q
           LEFT JOIN workstations w ON q.workstation = w.workstation
           WHERE trim(q.barcode) <> '' AND upper(trim(q.barcode)) <> 'NA'),
a AS ({_ARCHIVE})
SELECT q.guid, q.barcode, q.collection, a.hit.filename AS filename,
       a.hit.taxonfullname AS taxonfullname, a.hit.storagefullname AS storagefullname,
       a.hit.storagename AS storagename
FROM q LEFT JOIN a ON q.collection = a.collection
 AND nullif(regexp_replace(trim(q.barcode), '^0+', ''), '') = a.num
"""

BUILD_REIMAGING_WORKLIST_SQL = f"""
WITH q AS (SELECT *, {_PRESENT} AS present FROM qa_issues WHERE {_REQUESTS}),
r AS ({_RECOVERY}),
j AS (SELECT q.*, CASE WHEN present THEN CAST([] AS VARCHAR[])
                       ELSE coalesce(r.rec, CAST([] AS VARCHAR[])) END AS recovered,
             CASE WHEN NOT present THEN nullif(r.rdates, '') END AS dates
      FROM q LEFT JOIN r ON q.workstation = r.r_station AND q.guid = r.r_guid),
k AS (SELECT j.*, w.collection,
             coalesce(recovered[1], nullif(regexp_replace(trim(barcode), '^0+', ''), '')) AS lookup
      FROM j LEFT JOIN workstations w ON j.workstation = w.workstation
      WHERE barcode IS NOT NULL OR len(recovered) > 0),
a AS ({_ARCHIVE})
SELECT k.collection, k.workstation, k.guid,
       CASE WHEN len(recovered) > 0 THEN array_to_string(recovered, ';') ELSE barcode END AS Barcode,
       k.dates AS Date_Asset_Taken, a.hit.taxonfullname AS taxonfullname,
       a.hit.storagefullname AS storagefullname, a.hit.storagename AS storagename,
       a.hit.filename AS filename, CAST(NULL AS VARCHAR) AS reimaged,
       CAST(NULL AS VARCHAR) AS date_reimaged
FROM k LEFT JOIN a ON k.collection = a.collection
 AND nullif(regexp_replace(trim(k.lookup), '^0+', ''), '') = a.num
"""

DEDUPE_WORKLIST_SQL = f"""
WITH w AS (SELECT ws.collection, q.barcode, q.guid FROM qa_issues q
           LEFT JOIN workstations ws ON q.workstation = ws.workstation WHERE {_REQUESTS}),
k AS (SELECT *, nullif(regexp_replace(trim(barcode), '^0+', ''), '') AS key,
             {_PRESENT} AS present FROM w)
SELECT collection, barcode, guid FROM (
  SELECT *, row_number() OVER (PARTITION BY collection, key ORDER BY barcode, guid) AS rn
  FROM k WHERE present AND key IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT collection, barcode, guid FROM k WHERE NOT (present AND key IS NOT NULL)
"""

MARK_REIMAGED_SQL = """
SELECT guid, workstation,
       CASE WHEN guid IN (SELECT guid FROM qa_issues WHERE lower(trim(reimaged)) = 'yes')
            THEN 'reimaged' END AS status
FROM qa_issues
"""

STAMP_REIMAGED_DATE_SQL = f"""
SELECT guid, reimaged,
       CASE WHEN (date_reimaged IS NULL OR trim(date_reimaged) = '')
                 AND coalesce(lower(trim(reimaged)) = 'yes', false)
            THEN '{STAMP_DATE}' ELSE date_reimaged END AS date_reimaged
FROM qa_issues
"""

ESTIMATE_FROM_NEAREST_IMAGE_SQL = f"""
WITH img AS (SELECT *, {_CODES} AS codes, epoch_us(date_asset_taken) AS t
             FROM image_index WHERE date_asset_taken IS NOT NULL),
u AS (SELECT GUID, filename, workstation, database, barcodes, operator, t FROM img
      WHERE len(coalesce(codes, CAST([] AS VARCHAR[]))) = 0),
c AS (SELECT workstation, t AS ct, filename AS nf, codes[1] AS b FROM img WHERE len(codes) > 0),
p AS (SELECT u.*, c.nf, c.b, c.ct, abs(c.ct - u.t) AS gap FROM u
      JOIN c ON u.workstation = c.workstation AND abs(c.ct - u.t) <= {NEAREST_TOLERANCE_S} * 1000000),
best AS (SELECT * FROM (SELECT *, row_number() OVER (
           PARTITION BY GUID, filename, workstation, database, barcodes, operator, t
           ORDER BY gap, ct, nf, b) AS rn FROM p) WHERE rn = 1),
cat AS (SELECT num, taxon_full_name, storage_full_name FROM (
          SELECT nullif(regexp_replace(trim(catalog_number), '^0+', ''), '') AS num,
                 taxon_full_name, storage_full_name,
                 row_number() OVER (PARTITION BY nullif(regexp_replace(trim(catalog_number), '^0+', ''), '')
                                    ORDER BY taxon_full_name NULLS FIRST,
                                             storage_full_name NULLS FIRST) AS rn
          FROM catalogue) WHERE rn = 1 AND num IS NOT NULL)
SELECT u.GUID, u.filename, u.workstation, best.nf AS neighbour_filename,
       CAST(floor(best.gap / 1000000) AS BIGINT) AS gap_seconds,
       cat.taxon_full_name, cat.storage_full_name
FROM u
LEFT JOIN best ON u.GUID = best.GUID AND u.filename = best.filename
 AND u.workstation = best.workstation AND u.database = best.database
 AND u.barcodes IS NOT DISTINCT FROM best.barcodes AND u.operator IS NOT DISTINCT FROM best.operator
 AND u.t = best.t
LEFT JOIN cat ON best.b = cat.num
"""


REIMAGING_PROGRESS_SQL = """
SELECT w.collection, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE lower(trim(q.reimaged)) = 'yes') AS BIGINT) AS reimaged,
       CAST(count(*) - count(*) FILTER (WHERE lower(trim(q.reimaged)) = 'yes') AS BIGINT)
         AS outstanding
FROM qa_issues q LEFT JOIN workstations w ON w.workstation = q.workstation
WHERE contains(lower(q.follow_up_action), 're-image')
GROUP BY w.collection
"""


def _w(spark: SparkSession, root: str) -> Warehouse:
    use_utc(spark)
    return Warehouse(spark, root)


def filter_reimage_requests(spark: SparkSession, root: str) -> DataFrame:
    """QA issues whose follow-up action asks for re-imaging."""
    return wl.filter_reimage_requests(_w(spark, root).qa_issues).select(
        "workstation", "barcode", "guid", "follow_up_action", "folder_year", "folder_month",
        "folder_day")


def attach_collection(spark: SparkSession, root: str) -> DataFrame:
    """Each image with the collection of its workstation."""
    w = _w(spark, root)
    return wl.attach_collection(w.image_index, w.workstations).select(
        "GUID", "workstation", "filename", "collection")


def recover_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """QA issues with missing barcodes recovered from the image index."""
    w = _w(spark, root)
    return wl.recover_barcodes(w.qa_issues, w.image_index).select(
        "workstation", "guid", "Barcode", "recovered", "dates")


def attach_location_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """QA barcodes looked up in their collection's original exports."""
    w = _w(spark, root)
    qa = w.qa_issues
    t = F.upper(F.trim(F.col("barcode")))
    wanted = qa.filter((F.trim(F.col("barcode")) != "") & (t != "NA"))
    located = wl.attach_collection(wanted, w.workstations)
    return wl.attach_location_taxonomy(located, w.specimen_export, "barcode").select(
        "guid", "barcode", "collection", "filename", "taxonfullname", "storagefullname",
        "storagename")


def build_reimaging_worklist(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    """The re-imaging worklists of all collections, after this round's requests were added.

    ``saved`` is the folder that keeps them from round to round; without it
    they start empty.
    """
    w = _w(spark, root)
    folder = run_folder(spark, "worklists")
    rows = save_round(build_worklist(w.qa_issues, w.image_index, w.workstations, w.specimen_export),
                      saved or f"{folder}/saved")
    write_worklists(rows, f"{folder}/lists")
    return rows.select(
        "collection", "workstation", "guid", "Barcode", "Date_Asset_Taken", "taxonfullname",
        "storagefullname", "storagename", "filename", "reimaged", "date_reimaged")


def dedupe_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Each collection's re-image requests with repeated barcodes dropped."""
    w = _w(spark, root)
    rows = wl.attach_collection(wl.filter_reimage_requests(w.qa_issues), w.workstations)
    return wl.dedupe_worklist(rows.select("collection", "barcode", "guid"))


def mark_reimaged(spark: SparkSession, root: str) -> DataFrame:
    """Status of each QA issue: reimaged when an entry with its GUID says yes."""
    qa = _w(spark, root).qa_issues
    return wl.mark_reimaged(qa, qa).select("guid", "workstation", "status")


def stamp_reimaged_date(spark: SparkSession, root: str) -> DataFrame:
    """QA issues with the re-imaging date stamped where it is due."""
    qa = _w(spark, root).qa_issues
    return wl.stamp_reimaged_date(qa, STAMP_DATE).select("guid", "reimaged", "date_reimaged")


def estimate_from_nearest_image(spark: SparkSession, root: str) -> DataFrame:
    """Images without a barcode with taxon and storage of their nearest barcoded neighbour."""
    w = _w(spark, root)
    return nr.estimate_from_nearest_image(w.image_index, w.catalogue, NEAREST_TOLERANCE_S)


def reimaging_progress(spark: SparkSession, root: str) -> DataFrame:
    """Re-image requests per collection, how many are done and how many are outstanding."""
    w = _w(spark, root)
    return wl.reimaging_progress(w.qa_issues, w.workstations)
