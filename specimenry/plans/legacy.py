"""The archived spreadsheet recipe as a formatting run, giving the older import layout.

Steps: coerce rank and taxon ids, read ranks by token position, flag new
taxa (no uncertainty rule), take storage numbers, format the catalogued date
per institution, route authors, rename, clear placeholders, coerce booleans,
annotate obscured flags, move locality notes and note phrases, annotate
remarks, and project to the older columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.functions import specimen_taxa as st
from specimenry.operators import archived as ar
from specimenry.operators import specimens as sp
from specimenry.plans.specimen_formatting import RENAMES

# Columns of the older import layout, in file order.
LEGACY_COLUMNS = (
    "catalognumber", "catalogeddate", "cataloger_firstname", "cataloger_middle",
    "cataloger_lastname", "project", "publish", "family", "family_taxonnumber", "genus",
    "genus_author", "newgenusflag", "species", "species_author", "newspeciesflag", "ishybrid",
    "subspecies", "subspecies_author", "newsubspeciesflag", "variety", "variety_author",
    "newvarietyflag", "subvariety_author", "forma", "forma_author", "newformaflag",
    "subforma_author", "qualifier", "addendum", "typestatusname", "storedunder", "localityname",
    "broadgeographicalregion", "localitynotes", "remarks", "remark_date", "remark_source",
    "labelobscured", "labelobscured_remark", "labelobscured_source", "labelobscured_date",
    "specimenobscured", "specimenobscured_remark", "specimenobscured_source",
    "specimenobscured_date", "collection", "cabinet", "shelf", "box", "storagename",
    "preptypename", "count",
)


@dataclass(frozen=True)
class LegacyProfile:
    """Institution date styles, constants and the rank ids of the two extra author ranks."""

    date_styles: dict = field(default_factory=lambda: {"MUSA": "dd/MM/yyyy"})
    project: str = "digitisation"
    source_label: str = "digitisation"
    subvariety_rank: int | None = None
    subforma_rank: int | None = None


def format_legacy(exports: DataFrame, profile: LegacyProfile = LegacyProfile()) -> DataFrame:
    """The older import layout of every export row."""
    df = ar.split_names_by_position(exports)
    df = df.withColumn("_rank", st.usable_rank("rankid"))
    df = sp.flag_new_taxa(df, use_uncertain=False)
    df = ar.extract_storage_numbers(df)
    df = ar.format_local_dates(df, profile.date_styles)
    df = sp.route_rank_attributes(
        df, {"taxonauthor": ("author", "genus", "species", "subspecies", "variety", "forma")})
    rank = F.col("_rank")
    extra = {}
    for name, rid in (("subvariety", profile.subvariety_rank), ("subforma", profile.subforma_rank)):
        extra[f"{name}_author"] = (F.when(rank == rid, F.col("taxonauthor")) if rid is not None
                                   else F.lit(None).cast("string"))
    df = df.withColumns(extra)
    df = df.withColumn("family_taxonnumber",
                       F.when(rank == st.RANK_IDS["family"], F.col("taxonnumber")))
    df = ar.move_locality_notes(df)
    df = df.withColumns({"addendum": st.note_addendum("remarks"),
                         "remarks": st.notes_without_phrases("remarks")})
    df = df.withColumnsRenamed(RENAMES)
    df = df.withColumns({
        "cataloger_middle": sp.clear_placeholder("cataloger_middle"),
        "localityname": F.col("broadgeographicalregion"),
        "project": F.lit(profile.project),
        "publish": F.lit(True),
        "storedunder": F.lit(True),
        "count": F.lit(1).cast("bigint"),
    })
    df = sp.coerce_booleans(df, ["labelobscured", "specimenobscured"])
    df = sp.annotate_flagged(df, "labelobscured", "labelobscured", "Label obscured",
                             profile.source_label)
    df = sp.annotate_flagged(df, "specimenobscured", "specimenobscured", "Specimen obscured",
                             profile.source_label)
    df = sp.annotate_remarks(df, profile.source_label)
    df = sp.coerce_integers(df, ["catalognumber", "taxonspid", "rankid"])
    return sp.conform_columns(df, ("source_file", "source_row", *LEGACY_COLUMNS))
