"""Queries that look for names: typing errors on labels, and names behind synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimenry.functions import folder_taxa as ft
from specimenry.functions.match_json import is_matched, match_field, repair_text
from specimenry.operators import name_search as ns
from specimenry.session import use_utc
from specimenry.sources.tables import Warehouse


def _versions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return Warehouse(spark, root).folder_versions


def suggest_taxon_names(spark: SparkSession, root: str, max_distance: int = 3) -> DataFrame:
    """The most similar matched names for each hand-typed genus and species without a match."""
    versions = _versions(spark, root)
    genus = F.nullif(F.col("genus"), F.lit(""))
    typed = (versions.where(~is_matched("gbif_match_json"))
             .select(F.concat(genus, F.lit(" "), ft.manual_species("species", "genus")).alias("name"))
             .where(F.col("name").isNotNull()))
    known = (versions.select(match_field(repair_text("gbif_match_json"), "species").alias("name")).distinct()
             .where(F.col("name").rlike(r"\S\s+\S")))
    return ns.suggest_names(typed, known, max_distance)


def resolve_synonym_chains(spark: SparkSession, root: str) -> DataFrame:
    """The names finally accepted for each matched synonym, and synonyms that lead in circles."""
    match = _versions(spark, root).select(repair_text("gbif_match_json").alias("match"))
    name = {k: F.nullif(F.trim(F.regexp_replace(match_field("match", k), r"\s+", " ")), F.lit(""))
            for k in ("scientificName", "accepted")}
    return ns.resolve_synonym_chains(match.where(match_field("match", "taxonomicStatus").contains("SYNONYM")).select(
        name["scientificName"].alias("synonym"), name["accepted"].alias("accepted")))
