"""Queries over herbarium and insect export rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimenry.functions import specimen_taxa as st
from specimenry.functions.dates import utc_date
from specimenry.operators import archived as ar
from specimenry.operators import mapping as mp
from specimenry.operators import specimens as sp
from specimenry.operators.record_plans import PINNED_INSECTS, insect_values, nested
from specimenry.operators.tracing import checked_rows
from specimenry.plans.folder_export import FolderProfile
from specimenry.plans.legacy import format_legacy
from specimenry.plans.specimen_formatting import (HERBARIUM, INSECTS, exports_of_kind,
                                                  format_specimens, formatted_specimens,
                                                  run_specimen_formatting)
from specimenry.session import run_folder, use_utc
from specimenry.sources.exports import header_lines, scan_exports
from specimenry.sources.sinks import (append_audit, processed_events, import_file_name,
                                      write_import_files as write_files)
from specimenry.sources.tables import Warehouse

# Date style of each institution for the archived recipe (first file-name part).
DATE_STYLES = {"MUSA": "dd/MM/yyyy"}
# Run time stamped on audit events by the ready-made query.
AUDIT_RUN_TIME = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)

KEY = ("source_file", "source_row")
_RANK = "CASE WHEN regexp_matches(trim(rankid), '^[0-9]+(\\.0)?$') " \
        "THEN CAST(regexp_extract(trim(rankid), '^([0-9]+)', 1) AS BIGINT) END"
_QUALIFIER_RE = "\\b(cf|aff|sp)\\b(\\.?)([\\s,.]|$)"

EXTRACT_QUALIFIERS_SQL = f"""
SELECT source_file, source_row,
  CASE WHEN regexp_matches(taxonfullname, '{_QUALIFIER_RE}')
       THEN regexp_extract(taxonfullname, '{_QUALIFIER_RE}', 1)
            || regexp_extract(taxonfullname, '{_QUALIFIER_RE}', 2) END AS qualifier,
  trim(regexp_replace(regexp_replace(taxonfullname, '{_QUALIFIER_RE}', '\\3', 'g'),
                      '\\s+', ' ', 'g')) AS name
FROM specimen_export
"""

_CLEAN_NAME = (f"trim(regexp_replace(regexp_replace(taxonfullname, '{_QUALIFIER_RE}', '\\3', 'g'), "
               "'\\s+', ' ', 'g'))")

FLAG_HYBRIDS_SQL = f"""
WITH r AS (SELECT source_file, source_row, {_RANK} AS rk,
                  CASE WHEN taxonfullname IS NOT NULL
                       THEN regexp_matches({_CLEAN_NAME}, '(^|\\s)[xX×]\\s') END AS h
           FROM specimen_export)
SELECT source_file, source_row,
  CASE WHEN rk = 220 THEN h END AS ishybrid_species,
  CASE WHEN rk = 230 THEN h END AS ishybrid_subspecies,
  CASE WHEN rk = 240 THEN h END AS ishybrid_variety,
  CASE WHEN rk = 260 THEN h END AS ishybrid_forma
FROM r
"""

ROUTE_RANK_ATTRIBUTES_SQL = f"""
WITH r AS (SELECT *, {_RANK} AS rk FROM specimen_export)
SELECT source_file, source_row,
  CASE WHEN rk = 180 THEN taxonauthor END AS genus_author,
  CASE WHEN rk = 220 THEN taxonauthor END AS species_author,
  CASE WHEN rk = 230 THEN taxonauthor END AS subspecies_author,
  CASE WHEN rk = 240 THEN taxonauthor END AS variety_author,
  CASE WHEN rk = 260 THEN taxonauthor END AS forma_author,
  CASE WHEN rk = 180 THEN taxonnumber END AS genus_taxonnumber,
  CASE WHEN rk = 220 THEN taxonnumber END AS species_taxonnumber,
  CASE WHEN rk = 230 THEN taxonnumber END AS subspecies_taxonnumber,
  CASE WHEN rk = 180 THEN taxonnrsource END AS genus_taxonnrsource,
  CASE WHEN rk = 220 THEN taxonnrsource END AS species_taxonnrsource,
  CASE WHEN rk = 230 THEN taxonnrsource END AS subspecies_taxonnrsource
FROM r
"""

FLAG_NEW_TAXA_SQL = f"""
WITH r AS (SELECT source_file, source_row, {_RANK} AS rk,
                  taxonspid IS NULL
                  OR coalesce(TRY_CAST(trim(taxonspid) AS DECIMAL(38, 6)) = 0, false)
                  OR coalesce(lower(trim(taxonomyuncertain)) IN ('true', '1'), false) AS new
           FROM specimen_export)
SELECT source_file, source_row,
  CASE WHEN rk = 180 AND new THEN true END AS newgenusflag,
  CASE WHEN rk = 220 AND new THEN true END AS newspeciesflag,
  CASE WHEN rk = 230 AND new THEN true END AS newsubspeciesflag,
  CASE WHEN rk = 240 AND new THEN true END AS newvarietyflag,
  CASE WHEN rk = 260 AND new THEN true END AS newformaflag
FROM r
"""


def _norm_sql(t: str) -> str:
    return f"lower(regexp_replace(replace({t}, '×', 'x'), '\\.+$', ''))"


def _in_list(values: tuple[str, ...]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def _zone_sql(start: str, stops: str) -> str:
    """Tokens from 0-based ``start`` up to the first stop token (or the end)."""
    rel = f"list_position({stops}[{start} + 1:], true)"
    length = f"coalesce(nullif({rel}, 0) - 1, len(tok) - {start})"
    return (f"CASE WHEN {start} < len(tok) AND {length} > 0 "
            f"THEN tok[{start} + 1:{start} + {length}] ELSE [] END")


def _epithet_sql(z: str) -> str:
    return (f"CASE WHEN len({z}) = 0 THEN NULL "
            f"WHEN {_norm_sql(f'{z}[1]')} = 'x' THEN array_to_string({z}[1:2], ' ') "
            f"WHEN list_contains(list_transform({z}[2:], lambda t: {_norm_sql('t')}), 'x') "
            f"THEN array_to_string({z}, ' ') ELSE {z}[1] END")


def _marker_sql(markers: tuple[str, ...]) -> str:
    rel = (f"list_position(list_transform(tok[2:], lambda t: list_contains("
           f"{_in_list(markers)}, {_norm_sql('t')})), true)")
    return f"coalesce(nullif({rel}, 0) + 1, 0)"


def _split_names_sql(insects: bool, name: str = _CLEAN_NAME) -> str:
    stop = ("subsp", "ssp") if insects else ("subsp", "ssp", "var", "v", "forma", "f")
    stops = (f"list_transform(tok, lambda t: list_contains({_in_list(stop)}, {_norm_sql('t')}) "
             f"OR regexp_matches(t, '^[\\p{{Lu}}(]'))")
    lower = {"subspecies": (230, ("subsp", "ssp"))}
    if not insects:
        lower.update({"variety": (240, ("var", "v")), "forma": (260, ("forma", "f"))})
    starts = ", ".join(f"{_marker_sql(m)} AS s_{r}" for r, (_, m) in lower.items())
    zones = ", ".join(f"{_zone_sql(f's_{r}', 'stops')} AS z_{r}" for r in lower)
    parts = []
    for r in ("subspecies", "variety", "forma"):
        if r not in lower:
            parts.append(f"CAST(NULL AS VARCHAR) AS {r}")
            continue
        value = f"z_{r}[1]" if r == "forma" else _epithet_sql(f"z_{r}")
        parts.append(f"CASE WHEN rk = {lower[r][0]} AND s_{r} > 0 THEN {value} END AS {r}")
    kind = "= 'ento'" if insects else "IS DISTINCT FROM 'ento'"
    return f"""
SELECT source_file, source_row,
  CASE WHEN rk <> 140 THEN nullif(tok[1], '') END AS genus,
  CASE WHEN rk >= 220 THEN {_epithet_sql('z_species')} END AS species,
  {", ".join(parts)}
FROM (SELECT *, {_zone_sql('1', 'stops')} AS z_species, {zones}
      FROM (SELECT *, {stops} AS stops, {starts}
            FROM (SELECT source_file, source_row, {_RANK} AS rk,
                         CASE WHEN trim({name}) <> ''
                              THEN string_split_regex(trim({name}), '\\s+') END AS tok
                  FROM specimen_export
                  WHERE string_split(source_file, '_')[2] {kind})))
"""


SPLIT_TAXON_NAMES_SQL = _split_names_sql(False) + "UNION ALL" + _split_names_sql(True)


def _last_after_space(prefix: str) -> str:
    hits = f"list_filter(segs, lambda s: starts_with(lower(s), '{prefix}'))"
    return (f"nullif(regexp_extract({hits}[len({hits})], '^\\S*\\s(.*)$', 1), '')")


SPLIT_STORAGE_PATHS_SQL = f"""
WITH s AS (SELECT source_file, source_row, string_split(storagefullname, ' | ') AS segs
           FROM specimen_export)
SELECT source_file, source_row,
  CASE WHEN len(segs) >= 2 THEN segs[1] END AS collection,
  CASE WHEN len(segs) >= 2 THEN segs[2] END AS room,
  CASE WHEN len(segs) > 2 THEN list_filter(segs[3:], lambda s: starts_with(lower(s), 'cabinet ')
                                            OR starts_with(lower(s), 'box '))[1] END AS aisle,
  CASE WHEN len(segs) >= 2 THEN {_last_after_space('cabinet ')} END AS cabinet,
  CASE WHEN len(segs) >= 2 THEN {_last_after_space('shelf ')} END AS shelf,
  CASE WHEN len(segs) >= 2 THEN {_last_after_space('box ')} END AS box
FROM s
"""

DERIVE_DATES_SQL = """
SELECT source_file, source_row,
       CAST(timezone('UTC', TRY_CAST(recorddatetime AS TIMESTAMPTZ)) AS DATE) AS catalogeddate
FROM specimen_export
"""

MOVE_NOTE_PHRASES_SQL = """
SELECT source_file, source_row,
  CASE WHEN contains(specimennotes, 'sensu lato') THEN 'sensu lato'
       WHEN contains(specimennotes, 'sensu stricto') THEN 'sensu stricto' END AS addendum,
  trim(replace(replace(specimennotes, 'sensu lato', ''), 'sensu stricto', '')) AS remarks
FROM specimen_export
"""

FIND_MISSING_REQUIRED_SQL = f"""
WITH r AS (SELECT source_file, source_row, {_RANK} IS NULL AS bad FROM specimen_export)
SELECT source_file, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad_rows,
       list_sort(list(CAST(source_row + 2 AS BIGINT) ORDER BY source_row)
                 FILTER (WHERE bad))[1:5] AS first_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM r GROUP BY source_file HAVING count(*) FILTER (WHERE bad) > 0
"""

CATALOG_NUMBER_RANGES_SQL = """
WITH n AS (SELECT source_file,
                  CASE WHEN regexp_matches(trim(catalognumber), '^[0-9]+$')
                       THEN TRY_CAST(trim(catalognumber) AS BIGINT) END AS num
           FROM specimen_export)
SELECT source_file,
       CASE string_split(source_file, '_')[2] WHEN 'herb' THEN 'herbarium'
            WHEN 'ento' THEN 'entomology' END AS collection,
       min(num) AS min_number, max(num) AS max_number, CAST(count(num) AS BIGINT) AS numbers
FROM n GROUP BY source_file
"""

UNPIVOT_REMARKS_SQL = """
WITH d AS (SELECT *, CAST(timezone('UTC', TRY_CAST(recorddatetime AS TIMESTAMPTZ)) AS DATE) AS dd,
                  trim(replace(replace(specimennotes, 'sensu lato', ''), 'sensu stricto', '')) AS rm
           FROM specimen_export)
SELECT source_file, source_row, 1 AS kind, 'Specimen obscured' AS remark, dd AS remark_date
FROM d WHERE lower(trim(specimenobscured)) = 'true'
UNION ALL
SELECT source_file, source_row, 2, 'Label obscured', dd FROM d WHERE lower(trim(labelobscured)) = 'true'
UNION ALL
SELECT source_file, source_row, 3, rm, dd FROM d WHERE rm <> ''
UNION ALL
SELECT source_file, source_row, 4, source_file, dd FROM d
"""

SPLIT_NAMES_BY_POSITION_SQL = f"""
WITH t AS (SELECT source_file, source_row, {_RANK} AS rk,
                  string_split_regex(trim(taxonfullname), '\\s+') AS tok FROM specimen_export),
h AS (SELECT *, list_contains(tok, 'x') AS hy FROM t),
s AS (SELECT *, CASE WHEN hy THEN nullif(array_to_string(
                   list_filter(tok[2:], lambda w: w = lower(w)), ' '), '') ELSE tok[2] END AS sp FROM h)
SELECT source_file, source_row,
  CASE WHEN rk >= 180 THEN tok[1] END AS genus,
  CASE WHEN rk >= 220 AND sp <> 'sp.' THEN sp END AS species,
  CASE WHEN rk = 230 THEN tok[3] END AS subspecies,
  CASE WHEN rk = 240 THEN tok[len(tok)] END AS variety,
  CASE WHEN rk = 260 THEN tok[4] END AS forma,
  hy AS ishybrid,
  CASE WHEN list_contains(tok, 'cf.') THEN 'cf.' WHEN list_contains(tok, 'aff.') THEN 'aff.'
       WHEN list_contains(tok, 'sp.') THEN 'sp.' END AS qualifier
FROM s
"""

EXTRACT_STORAGE_NUMBERS_SQL = """
WITH s AS (SELECT *, list_transform(string_split(storagefullname, '|'), lambda x: trim(x)) AS segs
           FROM specimen_export)
SELECT source_file, source_row,
  nullif(regexp_extract(storagefullname, '(?s)^.*?Box\\s*(\\d*)', 1), '') AS box,
  nullif(regexp_extract(storagefullname, '(?s)^.*?Shelf\\s*(\\d*)', 1), '') AS shelf,
  nullif(regexp_extract(storagefullname, '(?s)^.*?Cabinet\\s*(\\d*)', 1), '') AS cabinet,
  CASE WHEN contains(segs[1], 'Denmark') THEN segs[3]
       WHEN contains(segs[1], 'Aarhus') THEN segs[4] END AS collection
FROM s
"""

MOVE_LOCALITY_NOTES_SQL = """
SELECT source_file, source_row,
  CASE WHEN contains(specimennotes, 'loco ignoto vel cult.') THEN 'loco ignoto vel cult.' END
    AS localitynotes,
  CASE WHEN contains(specimennotes, 'loco ignoto vel cult.')
       THEN nullif(regexp_replace(specimennotes, '[ ;]*loco ignoto vel cult\\.[ ;]*', '', 'g'), '')
       ELSE specimennotes END AS remarks
FROM specimen_export
"""

FORMAT_LOCAL_DATES_SQL = """
WITH d AS (SELECT source_file, source_row,
                  CASE WHEN regexp_matches(substr(recorddatetime, 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')
                       THEN try_strptime(substr(recorddatetime, 1, 10), '%Y-%m-%d') END AS day
           FROM specimen_export)
SELECT source_file, source_row,
  CASE WHEN string_split(source_file, '_')[1] = 'MUSA' THEN strftime(day, '%d/%m/%Y')
       ELSE strftime(day, '%Y-%m-%d') END AS catalogeddate
FROM d
"""

LOG_PROCESSED_FILES_SQL = """
SELECT source_file, event, TIMESTAMPTZ '2026-12-31 00:00:00+00' AS logged_at
FROM (SELECT DISTINCT source_file FROM specimen_export),
     (VALUES ('processed'), ('ready_for_import')) e(event)
"""


WRITE_IMPORT_FILES_SQL = f"""
WITH f AS (SELECT source_file, count(*) AS n, bool_or({_RANK} IS NULL) AS bad
           FROM specimen_export GROUP BY source_file)
SELECT regexp_replace(regexp_replace(source_file, '_checked(_corrected)?\\.csv$', '_processed.tsv'),
                      '\\.csv$', '_processed.tsv') AS output_file,
       CAST(n AS BIGINT) AS rows,
       CASE split_part(source_file, '_', 2) WHEN 'ento' THEN 47 ELSE 60 END AS columns
FROM f WHERE NOT bad
"""


def _legacy_sql() -> str:
    from specimenry.plans.legacy import LEGACY_COLUMNS

    ranks = {"genus": 180, "species": 220, "subspecies": 230, "variety": 240, "forma": 260}
    source = "'digitisation'"
    number = "TRY_CAST(trim(catalognumber) AS DECIMAL(38, 6))"
    exprs = {
        "catalognumber": f"CASE WHEN {number} = floor({number}) THEN CAST({number} AS BIGINT) END",
        "catalogeddate": "catalogeddate",
        "cataloger_firstname": "agentfirstname",
        "cataloger_middle": "CASE WHEN agentmiddleinitial <> 'None' THEN agentmiddleinitial END",
        "cataloger_lastname": "agentlastname",
        "project": source, "publish": "true", "family": "familyname",
        "family_taxonnumber": "CASE WHEN rk = 140 THEN taxonnumber END",
        "ishybrid": "ishybrid", "qualifier": "qualifier",
        "subvariety_author": "CAST(NULL AS VARCHAR)", "subforma_author": "CAST(NULL AS VARCHAR)",
        "addendum": ("CASE WHEN contains(loc_remarks, 'sensu lato') THEN 'sensu lato' "
                     "WHEN contains(loc_remarks, 'sensu stricto') THEN 'sensu stricto' END"),
        "typestatusname": "typestatusname", "storedunder": "true",
        "localityname": "georegionname", "broadgeographicalregion": "georegionname",
        "localitynotes": "loc_notes", "remarks": "rem",
        "remark_date": "CASE WHEN length(rem) > 0 THEN catalogeddate END",
        "remark_source": f"CASE WHEN length(rem) > 0 THEN {source} END",
        "collection": "collection", "cabinet": "cabinet", "shelf": "shelf", "box": "box",
        "storagename": "storagename", "preptypename": "preptypename",
        "count": "CAST(1 AS BIGINT)",
    }
    for rank, rid in ranks.items():
        exprs[rank] = rank
        exprs[f"{rank}_author"] = f"CASE WHEN rk = {rid} THEN taxonauthor END"
        exprs[f"new{rank}flag"] = f"CASE WHEN rk = {rid} AND new THEN true END"
    for flag, text in (("labelobscured", "Label obscured"), ("specimenobscured", "Specimen obscured")):
        exprs[flag] = f"b_{flag}"
        exprs[f"{flag}_remark"] = f"CASE WHEN b_{flag} THEN '{text}' END"
        exprs[f"{flag}_source"] = f"CASE WHEN b_{flag} THEN {source} END"
        exprs[f"{flag}_date"] = f"CASE WHEN b_{flag} THEN catalogeddate END"
    select = ",\n  ".join(f"{exprs[c]} AS \"{c}\"" for c in LEGACY_COLUMNS)

    def boolean(c: str) -> str:
        return (f"CASE WHEN lower(trim({c})) = 'true' THEN true "
                f"WHEN lower(trim({c})) = 'false' THEN false END")

    key = "USING (source_file, source_row)"
    return f"""
WITH pos AS ({SPLIT_NAMES_BY_POSITION_SQL}),
sto AS ({EXTRACT_STORAGE_NUMBERS_SQL}),
dat AS ({FORMAT_LOCAL_DATES_SQL}),
loc AS ({MOVE_LOCALITY_NOTES_SQL}),
r AS (SELECT e.*, {_RANK} AS rk, pos.genus, pos.species, pos.subspecies, pos.variety, pos.forma,
             pos.ishybrid, pos.qualifier, sto.box, sto.shelf, sto.cabinet, sto.collection,
             dat.catalogeddate, loc.localitynotes AS loc_notes, loc.remarks AS loc_remarks
      FROM specimen_export e JOIN pos {key} JOIN sto {key} JOIN dat {key} JOIN loc {key}),
f AS (SELECT *,
             taxonspid IS NULL
             OR coalesce(TRY_CAST(trim(taxonspid) AS DECIMAL(38, 6)) = 0, false) AS new,
             {boolean('labelobscured')} AS b_labelobscured,
             {boolean('specimenobscured')} AS b_specimenobscured,
             trim(replace(replace(loc_remarks, 'sensu lato', ''), 'sensu stricto', '')) AS rem
      FROM r)
SELECT source_file, source_row,
  {select}
FROM f
"""


def _exports(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return Warehouse(spark, root).specimen_export


def extract_qualifiers(spark: SparkSession, root: str) -> DataFrame:
    """Qualifier and cleaned name of each export row."""
    e = _exports(spark, root)
    return e.select(*KEY, st.qualifier("taxonfullname").alias("qualifier"),
                    st.without_qualifiers("taxonfullname").alias("name"))


def split_taxon_names(spark: SparkSession, root: str) -> DataFrame:
    """Genus, species and the row's own lower rank (insect rules for insect files)."""
    e = sp.extract_qualifiers(_exports(spark, root)).withColumn("_rank", st.usable_rank("rankid"))
    herb = sp.split_taxon_names(exports_of_kind(e, "herb"))
    ento = sp.split_taxon_names(exports_of_kind(e, "ento"), insects=True)
    cols = [*KEY, "genus", "species", "subspecies", "variety", "forma"]
    return herb.select(*cols).unionByName(
        ento.withColumns({"variety": F.lit(None).cast("string"),
                          "forma": F.lit(None).cast("string")}).select(*cols))


def flag_hybrids(spark: SparkSession, root: str) -> DataFrame:
    """Hybrid flag at the row's rank."""
    e = sp.extract_qualifiers(_exports(spark, root)).withColumn("_rank", st.usable_rank("rankid"))
    return sp.flag_hybrids(e).select(*KEY, *[f"ishybrid_{r}" for r in sp.HYBRID_RANKS])


def route_rank_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Author (and taxon number and source) at the row's rank."""
    e = _exports(spark, root).withColumn("_rank", st.usable_rank("rankid"))
    ranks3 = ("genus", "species", "subspecies")
    out = sp.route_rank_attributes(e, {
        "taxonauthor": ("author", "genus", "species", "subspecies", "variety", "forma"),
        "taxonnumber": ("taxonnumber", *ranks3), "taxonnrsource": ("taxonnrsource", *ranks3)})
    return out.select(*KEY, *[f"{r}_author" for r in sp.NEW_FLAG_RANKS],
                      *[f"{r}_taxonnumber" for r in ranks3], *[f"{r}_taxonnrsource" for r in ranks3])


def flag_new_taxa(spark: SparkSession, root: str) -> DataFrame:
    """New-taxon flag at the row's rank."""
    e = _exports(spark, root).withColumn("_rank", st.usable_rank("rankid"))
    return sp.flag_new_taxa(e).select(*KEY, *[f"new{r}flag" for r in sp.NEW_FLAG_RANKS])


def split_storage_paths(spark: SparkSession, root: str) -> DataFrame:
    """Storage path parts of each export row."""
    return sp.split_storage_paths(_exports(spark, root)).select(
        *KEY, "collection", "room", "aisle", "cabinet", "shelf", "box")


def derive_dates(spark: SparkSession, root: str) -> DataFrame:
    """UTC catalogued date of each record time."""
    return _exports(spark, root).select(*KEY, utc_date("recorddatetime").alias("catalogeddate"))


def move_note_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Addendum and remaining remarks of each export row."""
    return sp.move_note_phrases(_exports(spark, root)).select(*KEY, "addendum", "remarks")


def find_missing_required(spark: SparkSession, root: str) -> DataFrame:
    """Export files rejected for unusable rank ids."""
    return sp.find_missing_required(_exports(spark, root))


def format_herbarium_export(spark: SparkSession, root: str) -> DataFrame:
    """Format the herbarium files: import files per accepted file, rejections, audit log.

    Returns the 60-column import table of the accepted files.
    """
    exports = exports_of_kind(_exports(spark, root), "herb")
    return run_specimen_formatting(exports, HERBARIUM, run_folder(spark, "herbarium"),
                                   AUDIT_RUN_TIME).drop(*KEY)


def format_insect_export(spark: SparkSession, root: str) -> DataFrame:
    """Format the insect files: import files per accepted file, rejections, audit log.

    Returns the 47-column import table, taxon numbers per rank included.
    """
    exports = exports_of_kind(_exports(spark, root), "ento")
    return run_specimen_formatting(exports, INSECTS, run_folder(spark, "insects"),
                                   AUDIT_RUN_TIME).drop(*KEY)


def catalog_number_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest catalogue number of each export file."""
    return mp.catalog_number_ranges(_exports(spark, root))


def unpivot_remarks(spark: SparkSession, root: str) -> DataFrame:
    """Remark rows of every export row: obscured flags, free text and data file."""
    e = _exports(spark, root)
    rows = e.select(
        *KEY,
        F.when(st.coerce_boolean("specimenobscured"), F.lit("Specimen obscured")).alias("_r1"),
        F.when(st.coerce_boolean("labelobscured"), F.lit("Label obscured")).alias("_r2"),
        st.notes_without_phrases("specimennotes").alias("_r3"),
        F.col("source_file").alias("_r4"),
        utc_date("recorddatetime").alias("_d"))
    groups = tuple((k, f"_r{k}", f"_r{k}", "_d") for k in (1, 2, 3, 4))
    return mp.remark_rows(rows, groups).select(*KEY, F.col("kind").cast("int"), "remark",
                                               "remark_date")


def nest_import_records(spark: SparkSession, root: str) -> DataFrame:
    """Nested import records of the herbarium import table."""
    table = formatted_specimens(exports_of_kind(_exports(spark, root), "herb"), HERBARIUM)
    return mp.nest_import_records(table)


def match_taxa(spark: SparkSession, root: str) -> DataFrame:
    """Label-revision taxa checked against the catalogue's taxa: new, matched or ambiguous."""
    use_utc(spark)
    w = Warehouse(spark, root)
    from specimenry.operators.folders import with_folder_taxa

    v = w.folder_versions.withColumnsRenamed({"subsp": "subspecies"}).withColumn(
        "digitiser", F.lit(None).cast("string"))
    incoming = with_folder_taxa(v, default_person=FolderProfile().default_person).select(
        "genus", "species", F.coalesce("species_author", "genus_author").alias("author"))
    known = w.catalogue.select(*[c.alias(n) for n, c in
                                 mp.taxon_parts("taxon_full_name").items()])
    return mp.match_taxa(incoming, known)


def _herbarium_sql() -> str:
    from specimenry.plans.specimen_formatting import HERBARIUM_COLUMNS

    source = "'digitisation'"
    number = "TRY_CAST(trim(catalognumber) AS DECIMAL(38, 6))"
    exprs = {
        "catalognumber": f"CASE WHEN {number} = floor({number}) THEN CAST({number} AS BIGINT) END",
        "catalogeddate": "catalogeddate",
        "cataloger_firstname": "agentfirstname",
        "cataloger_middle": "CASE WHEN agentmiddleinitial <> 'None' THEN agentmiddleinitial END",
        "cataloger_lastname": "agentlastname",
        "project": source, "objectcondition": "objectcondition", "publish": "true",
        "containername": "containername", "containertype": "containertype",
        "remarks": "rem",
        "remark_date": "CASE WHEN length(rem) > 0 THEN catalogeddate END",
        "remark_source": f"CASE WHEN length(rem) > 0 THEN {source} END",
        "family": "familyname", "qualifier": "qualifier", "addendum": "addendum",
        "typestatusname": "typestatusname", "storedunder": "true",
        "localityname": "georegionname", "broadgeographicalregion": "georegionname",
        "localitynotes": "localitynotes", "preptypename": "preptypename",
        "count": "CAST(1 AS BIGINT)", "site/building": "'main site'",
        "datafile_remark": ("regexp_replace(regexp_replace(source_file, "
                            "'_checked(_corrected)?\\.csv$', '_processed.tsv'), "
                            "'\\.csv$', '_processed.tsv')"),
        "datafile_source": "'data file'", "datafile_date": "catalogeddate",
    }
    for part in ("collection", "room", "aisle", "cabinet", "shelf", "box"):
        exprs[part] = part
    for rank in ("genus", "species", "subspecies", "variety", "forma"):
        exprs[rank] = rank
        exprs[f"{rank}_author"] = f"{rank}_author"
        exprs[f"new{rank}flag"] = f"new{rank}flag"
        if rank != "genus":
            exprs[f"ishybrid_{rank}"] = f"ishybrid_{rank}"
    for flag, text in (("labelobscured", "Label obscured"), ("specimenobscured", "Specimen obscured")):
        exprs[flag] = f"b_{flag}"
        exprs[f"{flag}_remark"] = f"CASE WHEN b_{flag} THEN '{text}' END"
        exprs[f"{flag}_source"] = f"CASE WHEN b_{flag} THEN {source} END"
        exprs[f"{flag}_date"] = f"CASE WHEN b_{flag} THEN catalogeddate END"
    select = ",\n  ".join(f"{exprs[c]} AS \"{c}\"" for c in HERBARIUM_COLUMNS)

    def boolean(c: str) -> str:
        return (f"CASE WHEN lower(trim({c})) = 'true' THEN true "
                f"WHEN lower(trim({c})) = 'false' THEN false END")

    key = "USING (source_file, source_row)"
    ranks = ("genus", "species", "subspecies", "variety", "forma")
    return f"""
WITH e AS (SELECT * FROM specimen_export
           WHERE string_split(source_file, '_')[2] IS DISTINCT FROM 'ento'),
a AS (SELECT * FROM e WHERE source_file NOT IN
        (SELECT source_file FROM e WHERE {_RANK} IS NULL)),
q AS ({EXTRACT_QUALIFIERS_SQL}),
n AS ({_split_names_sql(False)}),
h AS ({FLAG_HYBRIDS_SQL}),
r AS ({ROUTE_RANK_ATTRIBUTES_SQL}),
f AS ({FLAG_NEW_TAXA_SQL}),
s AS ({SPLIT_STORAGE_PATHS_SQL}),
p AS ({MOVE_NOTE_PHRASES_SQL}),
d AS ({DERIVE_DATES_SQL}),
j AS (SELECT a.*, q.qualifier, {", ".join(f"n.{x}" for x in ranks)},
             {", ".join(f"h.ishybrid_{x}" for x in ranks[1:])},
             {", ".join(f"r.{x}_author" for x in ranks)},
             {", ".join(f"f.new{x}flag" for x in ranks)},
             s.collection, s.room, s.aisle, s.cabinet, s.shelf, s.box,
             p.addendum, p.remarks AS rem, d.catalogeddate,
             {boolean('labelobscured')} AS b_labelobscured,
             {boolean('specimenobscured')} AS b_specimenobscured
      FROM a JOIN q {key} JOIN n {key} JOIN h {key} JOIN r {key} JOIN f {key}
           JOIN s {key} JOIN p {key} JOIN d {key})
SELECT
  {select}
FROM j
"""


FORMAT_HERBARIUM_EXPORT_SQL = _herbarium_sql()
def _insect_sql() -> str:
    from specimenry.plans.specimen_formatting import INSECT_COLUMNS

    source = "'digitisation'"
    number = "TRY_CAST(trim(catalognumber) AS DECIMAL(38, 6))"
    ranks = ("genus", "species", "subspecies")
    exprs = {
        "catalognumber": f"CASE WHEN {number} = floor({number}) THEN CAST({number} AS BIGINT) END",
        "catalogeddate": "catalogeddate",
        "cataloger_firstname": "agentfirstname",
        "cataloger_middle": "CASE WHEN agentmiddleinitial <> 'None' THEN agentmiddleinitial END",
        "cataloger_lastname": "agentlastname",
        "project": source, "objectcondition": "objectcondition", "publish": "true",
        "containername": "containername", "containertype": "containertype",
        "remarks": "specimennotes",
        "remark_date": "CASE WHEN length(specimennotes) > 0 THEN catalogeddate END",
        "remark_source": f"CASE WHEN length(specimennotes) > 0 THEN {source} END",
        "family": "familyname", "typestatusname": "typestatusname", "storedunder": "true",
        "localityname": "georegionname", "broadgeographicalregion": "georegionname",
        "localitynotes": "localitynotes", "preptypename": "preptypename",
        "count": "CAST(1 AS BIGINT)",
        "datafile_remark": ("regexp_replace(regexp_replace(source_file, "
                            "'_checked(_corrected)?\\.csv$', '_processed.tsv'), "
                            "'\\.csv$', '_processed.tsv')"),
        "datafile_source": "'data file'", "datafile_date": "catalogeddate",
    }
    for rank in ranks:
        for col in (rank, f"{rank}_author", f"{rank}_taxonnumber", f"{rank}_taxonnrsource",
                    f"new{rank}flag"):
            exprs[col] = col
    for flag, text in (("labelobscured", "Label obscured"), ("specimenobscured", "Specimen obscured")):
        exprs[flag] = f"b_{flag}"
        exprs[f"{flag}_remark"] = f"CASE WHEN b_{flag} THEN '{text}' END"
        exprs[f"{flag}_source"] = f"CASE WHEN b_{flag} THEN {source} END"
        exprs[f"{flag}_date"] = f"CASE WHEN b_{flag} THEN catalogeddate END"
    select = ",\n  ".join(f"{exprs[c]} AS \"{c}\"" for c in INSECT_COLUMNS)

    def boolean(c: str) -> str:
        return (f"CASE WHEN lower(trim({c})) = 'true' THEN true "
                f"WHEN lower(trim({c})) = 'false' THEN false END")

    key = "USING (source_file, source_row)"
    routed = ", ".join(f"r.{x}_{k}" for x in ranks for k in ("author", "taxonnumber",
                                                              "taxonnrsource"))
    return f"""
WITH e AS (SELECT * FROM specimen_export WHERE string_split(source_file, '_')[2] = 'ento'),
a AS (SELECT * FROM e WHERE source_file NOT IN
        (SELECT source_file FROM e WHERE {_RANK} IS NULL)),
n AS ({_split_names_sql(True, "taxonfullname")}),
r AS ({ROUTE_RANK_ATTRIBUTES_SQL}),
f AS ({FLAG_NEW_TAXA_SQL}),
d AS ({DERIVE_DATES_SQL}),
j AS (SELECT a.*, {", ".join(f"n.{x}" for x in ranks)}, {routed},
             {", ".join(f"f.new{x}flag" for x in ranks)}, d.catalogeddate,
             {boolean('labelobscured')} AS b_labelobscured,
             {boolean('specimenobscured')} AS b_specimenobscured
      FROM a JOIN n {key} JOIN r {key} JOIN f {key} JOIN d {key})
SELECT
  {select}
FROM j
"""


FORMAT_INSECT_EXPORT_SQL = _insect_sql()
def _nested_sql() -> str:
    def pack(fields) -> str:
        return "struct_pack(" + ", ".join(f'"{f}" := "{c}"' for f, c in fields) + ")"

    records = ",\n  ".join(f"{pack(fields)} AS {name}" for name, fields in mp.IMPORT_PLAN.items())
    groups = ", ".join(
        f'struct_pack("kind" := {k}, "remark" := "{r}", "source" := "{src}", "date" := "{d}")'
        for k, r, src, d in mp.REMARK_GROUPS)
    keep = ", ".join(f'"{c}"' for c in mp.IMPORT_KEEP)
    return f"""
WITH t AS ({FORMAT_HERBARIUM_EXPORT_SQL})
SELECT {keep},
  {records},
  list_filter([{groups}], lambda x: x.remark IS NOT NULL AND x.remark <> '') AS remarks
FROM t
"""


NEST_IMPORT_RECORDS_SQL = _nested_sql()
def _match_taxa_sql() -> str:
    from specimenry.jobs import folder_jobs as fj

    matched = "(gbif_match_json IS NOT NULL AND lower(trim(gbif_match_json)) <> 'null')"
    return f"""
WITH mf AS ({fj.EXTRACT_MATCH_FIELDS_SQL}),
b AS ({fj.SPLIT_BINOMIALS_SQL}),
fb AS ({fj.FALL_BACK_TO_MANUAL_TAXONOMY_SQL}),
v AS (SELECT v.id, {matched} AS matched,
             CASE WHEN regexp_matches(mf.authorship, '\\p{{L}}') THEN mf.authorship END AS a,
             CASE WHEN mf.species IS NULL THEN 'genus'
                  WHEN coalesce(mf.scientificName, '') LIKE '%var.%' THEN 'variety'
                  WHEN coalesce(mf.scientificName, '') LIKE '%subsp.%' THEN 'subspecies'
                  ELSE 'species' END AS rk
      FROM folder_versions v JOIN mf USING (id)),
i AS (SELECT DISTINCT
        CASE WHEN v.matched THEN b.genus ELSE fb.genus END AS genus,
        CASE WHEN v.matched THEN b.species_epithet ELSE fb.species END AS species,
        coalesce(CASE WHEN v.matched AND v.rk = 'species' THEN v.a END,
                 CASE WHEN v.matched AND v.rk = 'genus' THEN v.a END) AS author
      FROM v JOIN b USING (id) JOIN fb USING (id)),
kt AS (SELECT string_split_regex(trim(taxon_full_name), '\\s+') AS tok FROM catalogue),
k AS (SELECT DISTINCT nullif(tok[1], '') AS genus,
             CASE WHEN regexp_matches(tok[2], '^\\p{{Ll}}') THEN tok[2] END AS species
      FROM kt),
c AS (SELECT i.genus, i.species, i.author,
             CAST((SELECT count(*) FROM k WHERE k.genus = i.genus
                   AND (coalesce(i.species, '') = '' OR k.species = i.species)) AS BIGINT)
               AS candidates
      FROM i)
SELECT genus, species, author, candidates,
       CASE WHEN candidates = 0 THEN 'new' WHEN candidates = 1 THEN 'matched'
            ELSE 'ambiguous' END AS status
FROM c
"""


MATCH_TAXA_SQL = _match_taxa_sql()
FORMAT_LEGACY_EXPORT_SQL = _legacy_sql()


def format_legacy_export(spark: SparkSession, root: str) -> DataFrame:
    """Every export row in the older import layout of the archived recipe."""
    return format_legacy(_exports(spark, root))


def split_names_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Ranks by token position under the archived recipe."""
    return ar.split_names_by_position(_exports(spark, root)).select(
        *KEY, "genus", "species", "subspecies", "variety", "forma", "ishybrid", "qualifier")


def extract_storage_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Box, shelf and cabinet numbers and the collection segment."""
    return ar.extract_storage_numbers(_exports(spark, root)).select(
        *KEY, "box", "shelf", "cabinet", "collection")


def move_locality_notes(spark: SparkSession, root: str) -> DataFrame:
    """Locality phrase moved out of the notes."""
    return ar.move_locality_notes(_exports(spark, root)).select(*KEY, "localitynotes", "remarks")


def format_local_dates(spark: SparkSession, root: str) -> DataFrame:
    """Record date as written, in each institution's style."""
    return ar.format_local_dates(_exports(spark, root), DATE_STYLES).select(*KEY, "catalogeddate")


def log_processed_files(spark: SparkSession, root: str, audit: str | None = None,
                        run_time: dt.datetime = AUDIT_RUN_TIME) -> DataFrame:
    """Append two events per export file to the audit table at ``audit``; return this run's events.

    Without ``audit`` a new table is begun. Repeating a run of the same time
    adds nothing.
    """
    audit = audit or f"{run_folder(spark, 'audit')}/events"
    run = run_time.strftime("%Y%m%dT%H%M%S")
    append_audit(processed_events(_exports(spark, root), run_time), audit, run)
    return spark.read.parquet(f"{audit}/run={run}")


def nest_insect_records(spark: SparkSession, root: str) -> DataFrame:
    """Checked insect exports as nested collection records, one per specimen."""
    use_utc(spark)
    rows = checked_rows(Warehouse(spark, root).insect_export)
    return nested(insect_values(sp.reject_files(rows, sp.find_missing_required(rows))), PINNED_INSECTS)


def write_import_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the import file of every accepted export file, then list what was written.

    Herbarium and insect tables are written as tab-separated files named
    ``<export>_processed.tsv``; the written files are read back to report
    each file's data rows and header columns.
    """
    e = _exports(spark, root)
    folder = run_folder(spark, "import-files")
    for kind, profile in (("herb", HERBARIUM), ("ento", INSECTS)):
        table = (format_specimens(exports_of_kind(e, kind), profile)
                 .withColumn("output_file", import_file_name(F.col("source_file")))
                 .drop("source_file"))
        write_files(table, f"{folder}/{kind}", name_col="output_file", order_col="source_row",
                    dialect="tsv")
    try:
        rows = scan_exports(spark, folder, glob="*.tsv")
    except FileNotFoundError:
        return spark.createDataFrame([], "output_file string, rows bigint, columns int")
    counts = rows.groupBy(F.col("source_file").alias("output_file")).agg(
        F.count(F.lit(1)).alias("rows"))
    heads = header_lines(spark, folder, "*.tsv").select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("_name"),
        F.size(F.split("header", "\t")).alias("columns"))
    heads = heads.select(F.url_decode(F.replace("_name", F.lit("+"), F.lit("%2B")))
                         .alias("output_file"), "columns")
    return counts.join(heads, "output_file").select("output_file", "rows", "columns")

