"""Folder label revisions and the approved-sheet export.

A folder of sheets has label revisions; the export pairs each sheet of an
approved folder with its folder's newest revision. "Newest" is computed with
a partially aggregated maximum joined back on (folder, time), so a folder
with very many revisions never becomes one window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimenry.functions import folder_taxa as ft
from specimenry.functions.match_json import MATCH_KEYS, is_matched, match_field

# Columns of the approved-sheet export, in file order.
EXPORT_COLUMNS = ("barcode", "specimen_id", "guid", "digitiser", "date_asset_taken", "folder_id",
                  "folder_version_id", "area", "family", "genus", "species", "variety",
                  "subspecies", "gbif_match_json", "created_at", "approved_at")

DEFAULT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def latest_folder_versions(versions: DataFrame) -> DataFrame:
    """Each folder's revisions with its greatest ``created_at``; ties all kept.

    Rows with a null folder or time never match.
    """
    dated = versions.filter(F.col("folder_id").isNotNull() & F.col("created_at").isNotNull())
    newest = (dated.groupBy("folder_id")
              .agg(F.max("created_at").alias("_newest"))
              .withColumnRenamed("folder_id", "_fid"))
    return (dated.join(newest, (F.col("folder_id") == F.col("_fid"))
                       & (F.col("created_at") == F.col("_newest")), "left_semi"))


def _cutoff(after) -> Column:
    if isinstance(after, Column):
        return after
    if isinstance(after, str):
        return F.lit(after).cast("timestamp")
    return F.lit(after)


def export_approved_specimens(specimens: DataFrame, versions: DataFrame, folders: DataFrame,
                              after=DEFAULT_CUTOFF) -> DataFrame:
    """Sheets of folders approved strictly after ``after``, each with its newest revision.

    One row per (sheet, tied newest revision); without a revision the version
    columns are null. Columns are the 16 of :data:`EXPORT_COLUMNS`.
    """
    approved = (folders.filter(F.col("approved_at") > _cutoff(after))
                .select(F.col("id").alias("_folder"), "approved_at"))
    sheets = (specimens.join(approved, F.col("folder_id") == F.col("_folder"), "inner")
              .select("barcode", F.col("id").alias("specimen_id"), "guid", "digitiser",
                      "date_asset_taken", "folder_id", "approved_at"))
    newest = latest_folder_versions(versions).select(
        F.col("folder_id").alias("_vfolder"), F.col("id").alias("folder_version_id"), "area",
        "family", "genus", "species", "variety", F.col("subsp").alias("subspecies"),
        "gbif_match_json", "created_at")
    return (sheets.join(newest, F.col("folder_id") == F.col("_vfolder"), "left")
            .select(*EXPORT_COLUMNS))


def cap_export(export: DataFrame, n: int = 100_000, order_by: list | None = None) -> DataFrame:
    """The first ``n`` export rows in a stated order (all rows if fewer)."""
    order = order_by or [F.col("approved_at").asc(), F.col("specimen_id").asc(),
                         F.col("folder_version_id").asc_nulls_first()]
    return export.orderBy(*order).limit(n)


def with_match_fields(df: DataFrame, json_col: str = "gbif_match_json",
                      prefix: str = "m_") -> DataFrame:
    """Add the name-match fields as ``prefix + key`` columns."""
    return df.withColumns({prefix + k: match_field(json_col, k) for k in MATCH_KEYS})


def filter_synonyms(df: DataFrame, status_col: str = "m_taxonomicStatus") -> DataFrame:
    """Rows whose match status contains ``SYNONYM`` (case-sensitive); null fails."""
    return df.filter(F.col(status_col).contains("SYNONYM"))


def fill_higher_taxonomy(df: DataFrame, scope: list[str] | None = None,
                         order_by: list[str] | None = None) -> DataFrame:
    """Unmatched rows borrow kingdom, phylum, class and order from a matched row.

    Expects ``matched``, ``family`` (the row's effective family), and matched
    values in ``kingdom``, ``phylum``, ``class``, ``order``. The donor of a
    (scope, family) is the matched row first in ``order_by``, picked with a
    partially aggregated minimum. Matched rows keep their own values.
    """
    scope = scope or []
    order_by = order_by or ["specimen_id", "folder_version_id"]
    ranks = ["kingdom", "phylum", "class", "order"]
    donors = (df.filter(F.col("matched") & F.col("family").isNotNull())
              .groupBy(*scope, "family")
              .agg(F.min(F.struct(*order_by, *ranks)).alias("_donor"))
              .select(*[F.col(s).alias(f"_d_{s}") for s in scope + ["family"]],
                      *[F.col(f"_donor.{r}").alias(f"_d_{r}") for r in ranks]))
    cond = (F.col("family") == F.col("_d_family")) & ~F.col("matched")
    for s in scope:
        cond = cond & F.col(s).eqNullSafe(F.col(f"_d_{s}"))
    joined = df.join(donors, cond, "left")
    return (joined.withColumns({r: F.when(F.col("matched"), F.col(r)).otherwise(F.col(f"_d_{r}"))
                                for r in ranks})
            .drop(*[f"_d_{s}" for s in scope + ["family"]], *[f"_d_{r}" for r in ranks]))


def with_folder_taxa(df: DataFrame, json_col: str = "gbif_match_json",
                     default_person=("Unknown", None, "Digitiser"),
                     keep_typed: bool = True) -> DataFrame:
    """Derive the taxon, author and cataloguer columns of a folder export row.

    Expects the hand-typed ``family``, ``genus``, ``species``, ``subspecies``,
    ``variety`` and the match text. Adds ``matched``, the match fields
    (``m_*``), the effective ranks, author and source per rank, hybrid flags
    and the cataloguer name parts. With ``keep_typed``, a matched row without
    subspecies or variety keeps the hand-typed one.
    """
    m = {k: F.col("m_" + k) for k in MATCH_KEYS}
    out = with_match_fields(df, json_col).withColumn("matched", is_matched(json_col))
    matched = F.col("matched")
    typed = F.lit(True) if keep_typed else ~matched
    # Authorship without any letter is a placeholder, not an author.
    author = F.when(m["authorship"].rlike(r"\p{L}"), m["authorship"])
    rank = ft.author_rank(m["species"], m["scientificName"])
    epithet = ft.species_epithet(m["species"])
    manual_sp = ft.manual_species("species", "genus")
    derived = {
        "kingdom": F.when(matched, m["kingdom"]),
        "phylum": F.when(matched, m["phylum"]),
        "class": F.when(matched, m["class"]),
        "order": F.when(matched, m["order"]),
        "family": F.when(matched, m["family"]).otherwise(F.nullif(F.col("family"), F.lit(""))),
        "genus": F.when(matched, ft.binomial_genus(m["species"], m["genus"], m["taxonomicStatus"],
                                                   m["rank"], m["scientificName"]))
                  .otherwise(F.nullif(F.col("genus"), F.lit(""))),
        "species": F.when(matched, epithet).otherwise(manual_sp),
        "subspecies": F.coalesce(F.when(matched, ft.infraspecific_epithet(m["scientificName"], "subsp.")),
                                 F.when(typed, F.nullif(F.col("subspecies"), F.lit("")))),
        "variety": F.coalesce(F.when(matched, ft.infraspecific_epithet(m["scientificName"], "var.")),
                              F.when(typed, F.nullif(F.col("variety"), F.lit("")))),
    }
    for r in ("genus", "species", "subspecies", "variety"):
        derived[f"{r}_author"] = F.when(matched, ft.routed(rank, r, author))
        derived[f"{r}_taxon_source"] = F.when(matched, ft.routed(rank, r, F.lit(ft.GBIF)))
    out = out.withColumns(derived)
    first, middle, last = ft.split_person_name("digitiser", default_person)
    return out.withColumns({
        "ishybrid_species": ft.hybrid_flag_spaced("species"),
        "ishybrid_subspecies": ft.hybrid_flag_spaced("subspecies"),
        "ishybrid_variety": ft.hybrid_flag_spaced("variety"),
        "cataloger_firstname": first,
        "cataloger_middle": middle,
        "cataloger_lastname": last,
    })


# Ranks of a synonym and of its accepted name, as header words.
SYNONYM_RANKS = ("Genus", "Species", "Subspecies", "Variety")


def build_synonym_table(df: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Matched synonyms with their accepted names, 30 columns, distinct per scope.

    Expects the columns of :func:`with_folder_taxa`. Every filled accepted
    rank gets source ``GBIF``; ``isAccepted`` is ``No``.
    """
    scope = scope or []
    syn = filter_synonyms(df).withColumn("_acc", ft.accepted_name_parts(F.col("m_accepted")))
    cols = [F.col(s) for s in scope]
    for low, cap in (("kingdom", "Kingdom"), ("phylum", "Phylum"), ("class", "Class"),
                     ("order", "Order"), ("family", "Family")):
        cols.append(F.col(low).alias(cap))
    for cap in SYNONYM_RANKS:
        low = cap.lower()
        cols += [F.col(low).alias(cap), F.col(f"{low}_author").alias(f"{cap}Author"),
                 F.col(f"{low}_taxon_source").alias(f"{cap}TaxonSource")]
    for cap in SYNONYM_RANKS:
        low = cap.lower()
        value = F.col("_acc")[low]
        cols += [value.alias(f"Accepted{cap}"),
                 F.when(F.col("_acc")["author_rank"] == low, F.col("_acc")["author"])
                  .alias(f"Accepted{cap}Author"),
                 F.when(value.isNotNull() & (value != ""), F.lit(ft.GBIF))
                  .alias(f"Accepted{cap}TaxonSource")]
    cols.append(F.lit("No").alias("isAccepted"))
    return syn.select(*cols).distinct()


# The lower taxonomy with authors that makes a taxon distinct.
UNIQUE_TAXA_KEY = ("genus", "genus_author", "species", "species_author", "subspecies",
                   "subspecies_author", "variety", "variety_author")


def unique_taxa(df: DataFrame, order_by: list[str], scope: list[str] | None = None,
                key: tuple[str, ...] = UNIQUE_TAXA_KEY) -> DataFrame:
    """The first whole row (by ``order_by``) of each distinct lower taxonomy per scope.

    Picked with a partially aggregated minimum over a struct led by the order
    columns, so one common taxon never lands whole in one task.
    """
    scope = scope or []
    cols = df.columns
    rest = [c for c in cols if c not in order_by]
    first = (df.groupBy(*scope, *key)
             .agg(F.min(F.struct(*order_by, *rest)).alias("_first")))
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in cols])


def digitiser_throughput(specimens: DataFrame, folders: DataFrame) -> DataFrame:
    """Per digitiser (as recorded, null kept) and UTC day: sheets imaged, and sheets whose
    folder has been approved.

    The folder side keeps only approved ids before the join; the counts are
    partially aggregated per task, so a busy digitiser never lands whole in
    one task.
    """
    approved = (folders.filter(F.col("approved_at").isNotNull())
                .select(F.col("id").alias("_folder"), F.lit(1).alias("_approved")))
    rows = specimens.select("digitiser", F.to_date("date_asset_taken").alias("day"),
                            "folder_id").join(
        approved, F.col("folder_id") == F.col("_folder"), "left")
    return (rows.groupBy("digitiser", "day")
            .agg(F.count(F.lit(1)).alias("sheets"), F.count("_approved").alias("approved")))
