"""Nested collection records made by plans.

A plan is data: it names each field of a record and the column, the constant
or the group of fields that fills it. Making a record checks the plan against
the columns present, so a renamed column is an error and not a silent null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimenry.functions import specimen_taxa as st
from specimenry.functions.dates import utc_date
from specimenry.functions.text import null_if_empty
from specimenry.operators import specimens as sp

# Checked exports of pinned insects. ``taxon``, ``names`` and ``remarks`` are made by insect_values.
PINNED_INSECTS = {
    "source_file": "source_file", "source_row": "source_row",
    "catalog_number": "catalognumber", "cataloged_date": "cataloged_date",
    "cataloger": {"first_name": "agentfirstname", "middle_initial": "agentmiddleinitial", "last_name": "agentlastname"},
    "container": {"name": "containername", "type": "containertype"},
    "object_condition": "objectcondition", "type_status": "typestatusname",
    "locality": {"name": "georegionname", "region": "georegionname", "notes": "localitynotes"},
    "preparation": {"prep_type": "preptypename", "count": 1},
    "taxon": "taxon", "names": {"family": "familyname", "genus": "genus", "species": "species", "subspecies": "subspecies"},
    "remarks": "remarks",
}

# Approved herbarium sheets. ``taxon`` is made by sheet_values.
HERBARIUM_SHEETS = {
    "specimen_id": "specimen_id", "folder_version_id": "folder_version_id",
    "catalog_number": "barcode", "cataloged_date": "catalogeddate",
    "cataloger": {"first_name": "cataloger_firstname", "middle_initial": "cataloger_middle", "last_name": "cataloger_lastname"},
    "locality": {"name": "area", "region": "area"},
    "preparation": {"prep_type": "preptypename", "count": 1},
    "taxon": "taxon",
}


def _columns(plan: dict) -> set[str]:
    return {c for v in plan.values() for c in (_columns(v) if isinstance(v, dict) else [v] if isinstance(v, str) else [])}


def nested(df: DataFrame, plan: dict) -> DataFrame:
    """One record per row with the fields of ``plan``; empty text becomes null."""
    kinds = dict(df.dtypes)
    if missing := sorted(_columns(plan) - set(kinds)):
        raise ValueError(f"the plan names columns that are not there: {', '.join(missing)}")

    def value(source: str | int | dict) -> Column:
        if isinstance(source, dict):
            return F.struct(*[value(s).alias(name) for name, s in source.items()])
        if isinstance(source, int):
            return F.lit(source)
        return null_if_empty(source) if kinds[source] == "string" else F.col(source)

    return df.select(*[value(source).alias(name) for name, source in plan.items()])


INSECT_RANKS = ("family", "genus", "species", "subspecies")


def insect_values(exports: DataFrame) -> DataFrame:
    """Insect export rows with the ``taxon``, the name at each rank, the date and the numbered ``remarks``."""
    rows = exports.withColumns({"_rank": st.usable_rank("rankid"), "_typed": F.col("taxonfullname"),
                                "cataloged_date": utc_date("recorddatetime"),
                                "agentmiddleinitial": sp.clear_placeholder("agentmiddleinitial")})
    rows = sp.split_taxon_names(sp.extract_qualifiers(rows), insects=True).withColumn("taxonfullname", F.col("_typed"))
    rank = F.coalesce(*[st.at_rank(F.col("_rank"), r, F.lit(r)) for r in INSECT_RANKS])
    below = rank != "family"
    taxon = F.struct(rank.alias("rank"), F.when(below, null_if_empty("taxonauthor")).alias("author"),
                     null_if_empty("taxonnumber").alias("taxon_key"), null_if_empty("taxonnrsource").alias("taxon_key_source"),
                     F.when(below & st.is_new_taxon("taxonspid", "taxonomyuncertain"), F.lit(True)).alias("check_taxon"))
    remarks = {1: F.when(st.coerce_boolean("specimenobscured"), F.lit("Specimen obscured")),
               2: F.when(st.coerce_boolean("labelobscured"), F.lit("Label obscured")),
               3: null_if_empty("specimennotes"), 4: F.col("source_file")}
    listed = F.array(*[F.struct(F.lit(n).alias("number"), text.alias("remark"), F.col("cataloged_date").alias("date"))
                       for n, text in remarks.items()])
    return rows.withColumns({"taxon": F.when(rank.isNotNull(), taxon),
                             "remarks": F.filter(listed, lambda r: r["remark"].isNotNull())})


# Ranks of a sheet's determination, as column and rank name.
SHEET_RANKS = {"kingdom": "kingdom", "phylum": "division", "class": "class", "order": "order", "family": "family",
               "genus": "genus", "species": "species", "subspecies": "subspecies", "variety": "variety"}


def sheet_values(rows: DataFrame) -> DataFrame:
    """Formatted sheets with their determination as a list of ranks from the highest down."""
    none = F.lit(None).cast("string")

    def rank(column: str, name: str) -> Column:
        low = f"{column}_author" in rows.columns
        hybrid = F.col(column).contains(" x ") if f"ishybrid_{column}" in rows.columns else F.lit(None).cast("boolean")
        return F.struct(F.lit(name).alias("rank"), null_if_empty(column).alias("name"),
                        (null_if_empty(f"{column}_author") if low else none).alias("author"),
                        (F.col(f"{column}_taxon_source") if low else none).alias("source"), hybrid.alias("is_hybrid"))

    ranks = F.array(*[rank(c, n) for c, n in SHEET_RANKS.items()])
    return rows.withColumn("taxon", F.filter(ranks, lambda r: r["name"].isNotNull()))
