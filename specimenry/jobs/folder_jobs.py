"""Queries of the approved-sheet export and its name-match fields.

Field queries run over every label revision; export queries over the sheets
of folders approved after 2025-01-01 00:00 UTC, treated as one export file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimenry.functions import folder_taxa as ft
from specimenry.functions.match_json import MATCH_KEYS, is_matched, repair_text
from specimenry.operators import folders as fo
from specimenry.operators.record_plans import HERBARIUM_SHEETS, nested, sheet_values
from specimenry.plans import folder_export as fe
from specimenry.session import run_folder, use_utc
from specimenry.sources.tables import Warehouse


def _versions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return Warehouse(spark, root).folder_versions


def _export(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    w = Warehouse(spark, root)
    return fo.export_approved_specimens(w.specimen, w.folder_versions, w.folders)


def _field_sql(key: str) -> str:
    pattern = '(?s)^.*?"' + key + r'"\s*:\s*(?:("[^"]*")|(\d+))?'
    q = f"regexp_extract(gbif_match_json, '{pattern}', 1)"
    d = f"regexp_extract(gbif_match_json, '{pattern}', 2)"
    return (f"CASE WHEN {q} <> '' THEN substr({q}, 2, length({q}) - 2) "
            f"WHEN {d} <> '' THEN {d} END")


# Reference SQL for the match fields, one regular expression per key.
MATCH_FIELDS_SQL = ",\n  ".join(f'{_field_sql(k)} AS "{k}"' for k in MATCH_KEYS)

EXTRACT_MATCH_FIELDS_SQL = f"SELECT id,\n  {MATCH_FIELDS_SQL}\nFROM folder_versions"

LATEST_FOLDER_VERSIONS_SQL = """
SELECT id, folder_id, created_at, genus, species FROM folder_versions v
WHERE folder_id IS NOT NULL AND created_at IS NOT NULL
  AND created_at = (SELECT max(created_at) FROM folder_versions w
                    WHERE w.folder_id = v.folder_id AND w.created_at IS NOT NULL)
"""

_EXPORT_SQL = """
  SELECT s.barcode, s.id AS specimen_id, s.guid, s.digitiser, s.date_asset_taken, s.folder_id,
         v.id AS folder_version_id, v.area, v.family, v.genus, v.species, v.variety,
         v.subsp AS subspecies, v.gbif_match_json, v.created_at, f.approved_at
  FROM specimen s
  JOIN folders f ON s.folder_id = f.id AND f.approved_at > TIMESTAMPTZ '2025-01-01 00:00:00+00'
  LEFT JOIN (
    SELECT * FROM folder_versions v
    WHERE folder_id IS NOT NULL AND created_at IS NOT NULL
      AND created_at = (SELECT max(created_at) FROM folder_versions w
                        WHERE w.folder_id = v.folder_id AND w.created_at IS NOT NULL)
  ) v ON v.folder_id = s.folder_id
"""

EXPORT_APPROVED_SPECIMENS_SQL = _EXPORT_SQL

CAP_EXPORT_SQL = f"""
SELECT specimen_id, folder_version_id, approved_at, barcode FROM ({_EXPORT_SQL}) e
ORDER BY approved_at, specimen_id, folder_version_id NULLS FIRST
LIMIT 100000
"""

SPLIT_PERSON_NAMES_SQL = """
WITH p AS (SELECT id, string_split(digitiser, '_') AS parts FROM specimen)
SELECT id,
  CASE WHEN len(parts) >= 2 AND (parts[1] <> '' OR parts[len(parts)] <> '')
       THEN nullif(parts[1], '') ELSE 'Unknown' END AS cataloger_firstname,
  CASE WHEN len(parts) > 2 AND (parts[1] <> '' OR parts[len(parts)] <> '')
       THEN nullif(array_to_string(parts[2:len(parts) - 1], '_'), '') END AS cataloger_middle,
  CASE WHEN len(parts) >= 2 AND (parts[1] <> '' OR parts[len(parts)] <> '')
       THEN nullif(parts[len(parts)], '') ELSE 'Digitiser' END AS cataloger_lastname
FROM p
"""

_FIELDS_CTE = f"WITH m AS (SELECT *,\n  {MATCH_FIELDS_SQL.replace(' AS \"', ' AS \"m_')}\nFROM folder_versions)"

SPLIT_BINOMIALS_SQL = _FIELDS_CTE + r"""
SELECT id,
  CASE WHEN m_taxonomicStatus LIKE '%SYNONYM%' AND m_rank = 'GENUS' AND m_scientificName IS NOT NULL
       THEN string_split_regex(trim(m_scientificName), '\s+')[1]
       WHEN regexp_matches(string_split(m_species, ' ')[1], '^\p{Lu}\P{Lu}*$')
       THEN string_split(m_species, ' ')[1]
       ELSE m_genus END AS genus,
  CASE WHEN len(string_split(m_species, ' ')) > 1
       THEN array_to_string(string_split(m_species, ' ')[2:], ' ') END AS species_epithet
FROM m
"""

ROUTE_MATCH_AUTHORS_SQL = _FIELDS_CTE + """
, r AS (
  SELECT id, m_authorship AS a,
    CASE WHEN gbif_match_json IS NULL OR lower(trim(gbif_match_json)) = 'null' THEN NULL
         WHEN m_species IS NULL THEN 'genus'
         WHEN coalesce(m_scientificName, '') LIKE '%var.%' THEN 'variety'
         WHEN coalesce(m_scientificName, '') LIKE '%subsp.%' THEN 'subspecies'
         ELSE 'species' END AS rk
  FROM m
)
SELECT id,
  CASE WHEN rk = 'genus' THEN a END AS genus_author,
  CASE WHEN rk = 'genus' THEN 'GBIF' END AS genus_taxon_source,
  CASE WHEN rk = 'species' THEN a END AS species_author,
  CASE WHEN rk = 'species' THEN 'GBIF' END AS species_taxon_source,
  CASE WHEN rk = 'subspecies' THEN a END AS subspecies_author,
  CASE WHEN rk = 'subspecies' THEN 'GBIF' END AS subspecies_taxon_source,
  CASE WHEN rk = 'variety' THEN a END AS variety_author,
  CASE WHEN rk = 'variety' THEN 'GBIF' END AS variety_taxon_source
FROM r
"""


def _infra_sql(marker: str) -> str:
    lw = r"\p{Ll}[^\s\p{Lu}]*"
    m = marker.replace(".", r"\.")
    pattern = r"^(?:.*?\s)?" + m + r"\s+(?:(" + lw + r"\s+x\s+" + lw + r")(?:\s|$)|(" + lw + r")(?:\s|$))?"
    h = f"regexp_extract(m_scientificName, '{pattern}', 1)"
    s = f"regexp_extract(m_scientificName, '{pattern}', 2)"
    return f"CASE WHEN {h} <> '' THEN {h} WHEN {s} <> '' THEN {s} END"


EXTRACT_INFRASPECIFICS_SQL = (_FIELDS_CTE + f"\nSELECT id, {_infra_sql('subsp.')} AS subspecies, "
                              f"{_infra_sql('var.')} AS variety FROM m")

FALL_BACK_TO_MANUAL_TAXONOMY_SQL = r"""
WITH u AS (
  SELECT *, gbif_match_json IS NULL OR lower(trim(gbif_match_json)) = 'null' AS unmatched,
         trim(species) AS s, regexp_extract(trim(species), '^(\S+)', 1) AS head
  FROM folder_versions
)
SELECT id,
  CASE WHEN unmatched THEN nullif(family, '') END AS family,
  CASE WHEN unmatched THEN nullif(genus, '') END AS genus,
  CASE WHEN unmatched THEN nullif(trim(CASE WHEN lower(head) = lower(trim(genus))
                                            THEN regexp_replace(s, '^\S+\s*', '') ELSE s END), '')
  END AS species,
  CASE WHEN unmatched THEN nullif(subsp, '') END AS subspecies,
  CASE WHEN unmatched THEN nullif(variety, '') END AS variety
FROM u
"""

FILTER_SYNONYMS_SQL = _FIELDS_CTE + """
SELECT id, m_taxonomicStatus AS taxonomicStatus, m_accepted AS accepted
FROM m WHERE m_taxonomicStatus LIKE '%SYNONYM%'
"""

FILL_HIGHER_TAXONOMY_SQL = f"""
WITH e AS ({_EXPORT_SQL}),
m AS (
  SELECT *, gbif_match_json IS NOT NULL AND lower(trim(gbif_match_json)) <> 'null' AS matched,
  {MATCH_FIELDS_SQL.replace(' AS "', ' AS "m_')}
  FROM e
), f AS (
  SELECT *, CASE WHEN matched THEN m_family ELSE nullif(family, '') END AS fam FROM m
), d AS (
  SELECT fam, arg_min(struct_pack(k := m_kingdom, p := m_phylum, c := m_class, o := m_order),
                      specimen_id * 1000000000 + coalesce(folder_version_id, 0)) AS donor
  FROM f WHERE matched AND fam IS NOT NULL GROUP BY fam
)
SELECT f.specimen_id, f.folder_version_id,
  CASE WHEN matched THEN m_kingdom ELSE d.donor.k END AS kingdom,
  CASE WHEN matched THEN m_phylum ELSE d.donor.p END AS phylum,
  CASE WHEN matched THEN m_class ELSE d.donor.c END AS class,
  CASE WHEN matched THEN m_order ELSE d.donor.o END AS "order"
FROM f LEFT JOIN d ON f.fam = d.fam AND NOT f.matched
"""


DIGITISER_THROUGHPUT_SQL = """
SELECT s.digitiser, CAST(timezone('UTC', s.date_asset_taken) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS sheets,
       CAST(count(*) FILTER (WHERE f.approved_at IS NOT NULL) AS BIGINT) AS approved
FROM specimen s LEFT JOIN folders f ON s.folder_id = f.id
GROUP BY 1, 2
"""


# Reference SQL for splitting accepted names: one state per token, folded left
# to right (pending marker, ranks filled so far, whether a free token was seen,
# author tokens).
_STATE = ("struct_pack(pending := CAST(NULL AS VARCHAR), species := CAST(NULL AS VARCHAR), "
          "subspecies := CAST(NULL AS VARCHAR), variety := CAST(NULL AS VARCHAR), "
          "done := false, author := CAST([] AS VARCHAR[]), tok := {tok})")
_FREE = "(acc.pending IS NULL AND x.tok NOT IN ('subsp.', 'var.'))"
_TAKES = f"({_FREE} AND NOT acc.done AND NOT regexp_matches(x.tok, '^[\\p{{Lu}}(]'))"
_STEP = (
    "struct_pack("
    "pending := CASE WHEN acc.pending IS NULL AND x.tok = 'subsp.' THEN 'subsp' "
    "WHEN acc.pending IS NULL AND x.tok = 'var.' THEN 'var' END, "
    f"species := CASE WHEN {_TAKES} THEN x.tok ELSE acc.species END, "
    "subspecies := CASE WHEN acc.pending = 'subsp' THEN x.tok ELSE acc.subspecies END, "
    "variety := CASE WHEN acc.pending = 'var' THEN x.tok ELSE acc.variety END, "
    f"done := acc.done OR {_FREE}, "
    f"author := CASE WHEN {_FREE} AND NOT {_TAKES} THEN list_append(acc.author, x.tok) "
    "ELSE acc.author END, "
    "tok := x.tok)")

SPLIT_ACCEPTED_NAMES_SQL = f"""
WITH m AS (SELECT id, {_field_sql("accepted")} AS accepted FROM folder_versions),
t AS (SELECT id, string_split_regex(trim(accepted), '\\s+') AS tok FROM m
      WHERE accepted IS NOT NULL),
s AS (SELECT id, tok,
             list_reduce(list_prepend({_STATE.format(tok="CAST(NULL AS VARCHAR)")},
                                      list_transform(tok[2:], lambda w: {_STATE.format(tok="w")})),
                         lambda acc, x: {_STEP}) AS st
      FROM t),
r AS (SELECT id, nullif(tok[1], '') AS genus, st.species AS species,
             st.subspecies AS subspecies, st.variety AS variety,
             nullif(array_to_string(st.author, ' '), '') AS author
      FROM s)
SELECT id, genus AS accepted_genus, species AS accepted_species,
       subspecies AS accepted_subspecies, variety AS accepted_variety,
       CASE WHEN author IS NOT NULL THEN
         CASE WHEN variety IS NOT NULL THEN 'variety' WHEN subspecies IS NOT NULL THEN 'subspecies'
              WHEN species IS NOT NULL THEN 'species' WHEN genus IS NOT NULL THEN 'genus' END
       END AS accepted_author_rank,
       author AS accepted_author
FROM r
"""


def _synonyms_sql() -> str:
    matched = "(v.gbif_match_json IS NOT NULL AND lower(trim(v.gbif_match_json)) <> 'null')"
    cols = [f"CASE WHEN {matched} THEN mf.\"{k}\" END AS \"{k.capitalize()}\""
            for k in ("kingdom", "phylum", "class", "order")]
    cols.append(f"CASE WHEN {matched} THEN mf.family ELSE nullif(v.family, '') END AS \"Family\"")
    values = {
        "genus": f"CASE WHEN {matched} THEN b.genus ELSE nullif(v.genus, '') END",
        "species": f"CASE WHEN {matched} THEN b.species_epithet END",
        "subspecies": f"coalesce(CASE WHEN {matched} THEN inf.subspecies END, nullif(v.subsp, ''))",
        "variety": f"coalesce(CASE WHEN {matched} THEN inf.variety END, nullif(v.variety, ''))",
    }
    for rank, value in values.items():
        cap = rank.capitalize()
        cols += [f"{value} AS \"{cap}\"",
                 f"CASE WHEN {matched} AND rk = '{rank}' THEN a END AS \"{cap}Author\"",
                 f"CASE WHEN {matched} AND rk = '{rank}' THEN 'GBIF' END AS \"{cap}TaxonSource\""]
    for rank in values:
        cap = rank.capitalize()
        cols += [f"acc.accepted_{rank} AS \"Accepted{cap}\"",
                 f"CASE WHEN acc.accepted_author_rank = '{rank}' THEN acc.accepted_author END "
                 f"AS \"Accepted{cap}Author\"",
                 f"CASE WHEN acc.accepted_{rank} IS NOT NULL AND acc.accepted_{rank} <> '' "
                 f"THEN 'GBIF' END AS \"Accepted{cap}TaxonSource\""]
    cols.append("'No' AS \"isAccepted\"")
    select = ",\n  ".join(cols)
    return f"""
WITH mf AS ({EXTRACT_MATCH_FIELDS_SQL}),
b AS ({SPLIT_BINOMIALS_SQL}),
inf AS ({EXTRACT_INFRASPECIFICS_SQL}),
acc AS ({SPLIT_ACCEPTED_NAMES_SQL}),
x AS (SELECT v.*, mf.*,
             CASE WHEN regexp_matches(mf.authorship, '\\p{{L}}') THEN mf.authorship END AS a,
             CASE WHEN mf.species IS NULL THEN 'genus'
                  WHEN coalesce(mf.scientificName, '') LIKE '%var.%' THEN 'variety'
                  WHEN coalesce(mf.scientificName, '') LIKE '%subsp.%' THEN 'subspecies'
                  ELSE 'species' END AS rk
      FROM folder_versions v JOIN mf USING (id))
SELECT DISTINCT
  {select}
FROM folder_versions v JOIN x USING (id) JOIN mf USING (id) JOIN b USING (id)
     JOIN inf USING (id) LEFT JOIN acc USING (id)
WHERE mf.taxonomicStatus LIKE '%SYNONYM%'
"""


# The name match with \\uXXXX escapes decoded and whole Latin-1 misreadings undone.
_REPAIRED_SQL = r"""
SELECT * EXCLUDE (t) REPLACE (coalesce(CASE WHEN NOT regexp_matches(t, '[^\x{00}-\x{FF}]') THEN TRY(decode(unhex(array_to_string(
         list_transform(string_split(t, ''), lambda c: printf('%02X', unicode(c))), '')))) END, t) AS gbif_match_json)
FROM (SELECT *, list_reduce(list_prepend(gbif_match_json, list_distinct(regexp_extract_all(gbif_match_json, '\\u[0-9a-fA-F]{4}'))),
                            lambda a, e: replace(a, e, chr(CAST('0x' || substr(e, 3) AS INTEGER)))) AS t
      FROM main.folder_versions)
"""

BUILD_SYNONYM_TABLE_SQL = f"WITH folder_versions AS ({_REPAIRED_SQL}) SELECT * FROM ({_synonyms_sql()})"


def latest_folder_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each folder's newest label revisions, ties kept."""
    return fo.latest_folder_versions(_versions(spark, root)).select(
        "id", "folder_id", "created_at", "genus", "species")


def export_approved_specimens(spark: SparkSession, root: str) -> DataFrame:
    """Sheets of folders approved after the cut-off, with their newest revisions."""
    return _export(spark, root)


def cap_export(spark: SparkSession, root: str, n: int = 100_000) -> DataFrame:
    """The first ``n`` export rows by approval time, sheet and revision."""
    return fo.cap_export(_export(spark, root), n).select(
        "specimen_id", "folder_version_id", "approved_at", "barcode")


def extract_match_fields(spark: SparkSession, root: str) -> DataFrame:
    """The twelve name-match fields of every label revision."""
    v = _versions(spark, root)
    return fo.with_match_fields(v, prefix="").select("id", *MATCH_KEYS)


def repair_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """The name-match text with escapes decoded and Latin-1 misreadings undone."""
    return _versions(spark, root).select("id", repair_text("gbif_match_json").alias("repaired"))


def split_person_names(spark: SparkSession, root: str) -> DataFrame:
    """Cataloguer first, middle and last name of each sheet's digitiser."""
    use_utc(spark)
    first, middle, last = ft.split_person_name("digitiser")
    return Warehouse(spark, root).specimen.select(
        "id", first.alias("cataloger_firstname"), middle.alias("cataloger_middle"),
        last.alias("cataloger_lastname"))


def split_binomials(spark: SparkSession, root: str) -> DataFrame:
    """Genus and species epithet from the matched species field."""
    m = fo.with_match_fields(_versions(spark, root))
    return m.select(
        "id",
        ft.binomial_genus("m_species", "m_genus", "m_taxonomicStatus", "m_rank",
                          "m_scientificName").alias("genus"),
        ft.species_epithet("m_species").alias("species_epithet"))


def route_match_authors(spark: SparkSession, root: str) -> DataFrame:
    """Matched author and source on the one rank each matched revision names."""
    m = fo.with_match_fields(_versions(spark, root))
    rank = F.when(is_matched("gbif_match_json"), ft.author_rank("m_species", "m_scientificName"))
    cols = []
    for r in ("genus", "species", "subspecies", "variety"):
        cols += [ft.routed(rank, r, F.col("m_authorship")).alias(f"{r}_author"),
                 ft.routed(rank, r, F.lit(ft.GBIF)).alias(f"{r}_taxon_source")]
    return m.select("id", *cols)


def extract_infraspecifics(spark: SparkSession, root: str) -> DataFrame:
    """Subspecies and variety epithets of the matched scientific name."""
    m = fo.with_match_fields(_versions(spark, root))
    return m.select("id",
                    ft.infraspecific_epithet("m_scientificName", "subsp.").alias("subspecies"),
                    ft.infraspecific_epithet("m_scientificName", "var.").alias("variety"))


def split_accepted_names(spark: SparkSession, root: str) -> DataFrame:
    """Genus, species, subspecies, variety and author of each accepted name."""
    m = fo.with_match_fields(_versions(spark, root)).filter(F.col("m_accepted").isNotNull())
    parts = ft.accepted_name_parts("m_accepted")
    return m.select("id", *[parts[f].alias(f"accepted_{f}") for f in
                            ("genus", "species", "subspecies", "variety", "author_rank", "author")])


def fall_back_to_manual_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Hand-typed ranks of revisions without a name match."""
    v = _versions(spark, root)
    unmatched = ~is_matched("gbif_match_json")
    return v.select(
        "id",
        F.when(unmatched, F.nullif(F.col("family"), F.lit(""))).alias("family"),
        F.when(unmatched, F.nullif(F.col("genus"), F.lit(""))).alias("genus"),
        F.when(unmatched, ft.manual_species("species", "genus")).alias("species"),
        F.when(unmatched, F.nullif(F.col("subsp"), F.lit(""))).alias("subspecies"),
        F.when(unmatched, F.nullif(F.col("variety"), F.lit(""))).alias("variety"))


def filter_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """Revisions whose match status is a synonym, with the accepted name."""
    m = fo.filter_synonyms(fo.with_match_fields(_versions(spark, root)))
    return m.select("id", F.col("m_taxonomicStatus").alias("taxonomicStatus"),
                    F.col("m_accepted").alias("accepted"))


def fill_higher_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Export rows with higher ranks borrowed by unmatched rows from their family's donor."""
    e = _export(spark, root)
    rows = fo.with_match_fields(e).withColumn("matched", is_matched("gbif_match_json"))
    rows = rows.withColumns({
        "family": F.when(F.col("matched"), F.col("m_family"))
                   .otherwise(F.nullif(F.col("family"), F.lit(""))),
        "kingdom": F.col("m_kingdom"), "phylum": F.col("m_phylum"),
        "class": F.col("m_class"), "order": F.col("m_order")})
    return fo.fill_higher_taxonomy(rows).select(
        "specimen_id", "folder_version_id", "kingdom", "phylum", "class", "order")


def format_folder_export(spark: SparkSession, root: str) -> DataFrame:
    """The 32-column import table of the approved-sheet export.

    :func:`specimenry.plans.folder_export.write_folder_export` writes it
    together with the synonym and unique-taxa tables.
    """
    return fe.import_table(fe.formatted_rows(_export(spark, root)))


def build_synonym_table(spark: SparkSession, root: str) -> DataFrame:
    """Matched synonyms of all label revisions with their accepted names (30 columns)."""
    v = fe.repair_text_columns(_versions(spark, root)).withColumnsRenamed({"subsp": "subspecies"})
    rows = fo.with_folder_taxa(v.withColumn("digitiser", F.lit(None).cast("string")))
    return fo.build_synonym_table(rows)


def unique_folder_taxa(spark: SparkSession, root: str) -> DataFrame:
    """First formatted export row of each distinct lower taxonomy with authors."""
    return fe.unique_taxa_table(fe.formatted_rows(_export(spark, root)))


def digitiser_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Sheets imaged per digitiser and day, and how many of them are in approved folders."""
    use_utc(spark)
    w = Warehouse(spark, root)
    return fo.digitiser_throughput(w.specimen, w.folders)


def folder_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the approved sheets as import, synonym and unique-taxa files, one of each per week."""
    return fe.write_weekly_files(_export(spark, root), run_folder(spark, "folder-files"))


def nest_sheet_records(spark: SparkSession, root: str) -> DataFrame:
    """Approved herbarium sheets as nested collection records, one determination with all ranks each."""
    return nested(sheet_values(fe.formatted_rows(_export(spark, root), keep_typed=False)), HERBARIUM_SHEETS)
