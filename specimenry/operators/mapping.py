"""Import mapping: nested import records, remark rows, taxon matching, number ranges.

A mapping plan is data: for each target record it lists (field, source
column) pairs, and columns marked as not mapped are dropped. Taxon matching
compares incoming taxa with known ones by aggregating the known side per
key first, so no pair of taxa within a genus is ever formed.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.functions.text import collection_of_file, null_if_empty

# Target records of a collection database import and the flat columns
# that fill them, as (field, source column).
IMPORT_PLAN = {
    "cataloguer": (("firstname", "cataloger_firstname"), ("middle", "cataloger_middle"),
                   ("lastname", "cataloger_lastname"), ("date", "catalogeddate")),
    "container": (("name", "containername"), ("type", "containertype")),
    "determination": (("family", "family"), ("genus", "genus"), ("genus_author", "genus_author"),
                      ("species", "species"), ("species_author", "species_author"),
                      ("subspecies", "subspecies"), ("subspecies_author", "subspecies_author"),
                      ("variety", "variety"), ("variety_author", "variety_author"),
                      ("forma", "forma"), ("forma_author", "forma_author"),
                      ("qualifier", "qualifier"), ("addendum", "addendum"),
                      ("type_status", "typestatusname"), ("stored_under", "storedunder")),
    "locality": (("name", "localityname"), ("region", "broadgeographicalregion"),
                 ("notes", "localitynotes")),
    "preparation": (("type", "preptypename"), ("count", "count")),
    "storage": (("site", "site/building"), ("collection", "collection"), ("room", "room"),
                ("aisle", "aisle"), ("cabinet", "cabinet"), ("shelf", "shelf"), ("box", "box")),
}

# The insect import table: taxon numbers and their source per rank, no
# variety or forma, no storage breakdown.
INSECT_IMPORT_PLAN = {
    "cataloguer": IMPORT_PLAN["cataloguer"],
    "container": IMPORT_PLAN["container"],
    "determination": (("family", "family"),
                      ("genus", "genus"), ("genus_author", "genus_author"),
                      ("genus_number", "genus_taxonnumber"),
                      ("genus_number_source", "genus_taxonnrsource"),
                      ("species", "species"), ("species_author", "species_author"),
                      ("species_number", "species_taxonnumber"),
                      ("species_number_source", "species_taxonnrsource"),
                      ("subspecies", "subspecies"), ("subspecies_author", "subspecies_author"),
                      ("subspecies_number", "subspecies_taxonnumber"),
                      ("subspecies_number_source", "subspecies_taxonnrsource"),
                      ("type_status", "typestatusname"), ("stored_under", "storedunder")),
    "locality": IMPORT_PLAN["locality"],
    "preparation": IMPORT_PLAN["preparation"],
}

# Top-level fields kept as they are.
IMPORT_KEEP = ("catalognumber", "project", "publish", "objectcondition")

# The four remark groups of a specimen, as (kind, remark, source, date) columns.
REMARK_GROUPS = (
    (1, "specimenobscured_remark", "specimenobscured_source", "specimenobscured_date"),
    (2, "labelobscured_remark", "labelobscured_source", "labelobscured_date"),
    (3, "remarks", "remark_source", "remark_date"),
    (4, "datafile_remark", "datafile_source", "datafile_date"),
)


def remark_rows(df: DataFrame, groups=REMARK_GROUPS) -> DataFrame:
    """One row per non-empty remark group: ``kind``, ``remark``, ``source``, ``remark_date``."""
    structs = [F.struct(F.lit(k).alias("kind"), F.col(r).cast("string").alias("remark"),
                        F.col(s).cast("string").alias("source"), F.col(d).alias("remark_date"))
               for k, r, s, d in groups]
    return (df.select("*", F.inline(F.array(*structs)))
            .filter(F.col("remark").isNotNull() & (F.col("remark") != "")))


def nest_import_records(df: DataFrame, plan: dict = IMPORT_PLAN,
                        keep: tuple[str, ...] = IMPORT_KEEP) -> DataFrame:
    """Flat import columns to one nested record per specimen.

    Each plan entry becomes a struct; remarks become an array of
    (kind, remark, source, date) structs without empty groups. Columns the
    plan does not name are dropped.
    """
    present = set(df.columns)

    def source(c: str):
        return F.col(f"`{c}`") if c in present else F.lit(None).cast("string")

    records = [F.struct(*[source(c).alias(f) for f, c in fields]).alias(name)
               for name, fields in plan.items()]
    remarks = F.filter(
        F.array(*[F.struct(F.lit(k).alias("kind"), source(r).cast("string").alias("remark"),
                           source(s).cast("string").alias("source"),
                           source(d).cast("date").alias("date"))
                  for k, r, s, d in REMARK_GROUPS]),
        lambda x: x["remark"].isNotNull() & (x["remark"] != ""))
    return df.select(*[source(c).alias(c) for c in keep], *records, remarks.alias("remarks"))


def catalog_number_ranges(exports: DataFrame) -> DataFrame:
    """Per export file: lowest and highest whole catalogue number, and how many rows have one."""
    t = F.trim(F.col("catalognumber"))
    number = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
    return (exports.select("source_file", number.alias("_n"))
            .groupBy("source_file")
            .agg(F.min("_n").alias("min_number"), F.max("_n").alias("max_number"),
                 F.count("_n").cast("bigint").alias("numbers"))
            .select("source_file", collection_of_file("source_file").alias("collection"),
                    "min_number", "max_number", "numbers"))


# Per-field rules of taxon matching.
MUST_MATCH = "must match"
IGNORE_WHEN_BLANK = "ignore when blank"
ALWAYS_IGNORE = "always ignore"
DEFAULT_TAXON_RULES = {"genus": MUST_MATCH, "species": IGNORE_WHEN_BLANK, "author": ALWAYS_IGNORE}


def taxon_parts(name_col: str) -> dict:
    """Genus, species (a lower-case second token) and author of a full taxon name."""
    toks = F.split(F.trim(F.col(name_col)), r"\s+")
    second = F.get(toks, 1)
    has_species = second.rlike(r"^\p{Ll}")
    rest_from = F.when(has_species, 3).otherwise(2)
    author = F.array_join(F.slice(toks, rest_from, F.greatest(F.size(toks), F.lit(1))), " ")
    return {"genus": null_if_empty(F.get(toks, 0)),
            "species": F.when(has_species, second),
            "author": null_if_empty(author)}


def match_taxa(incoming: DataFrame, known: DataFrame,
               rules: dict[str, str] = DEFAULT_TAXON_RULES) -> DataFrame:
    """Status of each distinct incoming taxon against the known ones.

    Fields under ``must match`` are join keys; a field under ``ignore when
    blank`` is a key only where the incoming value is filled (blank rows are
    matched on the other keys alone), each such field by itself; ``always
    ignore`` fields play no part, so known taxa that differ only there are one.
    Known taxa are counted per key before the join, so ``candidates`` is the
    number of distinct known taxa that fit: 0 new, 1 matched, more ambiguous.
    """
    fields = list(rules)
    must = [f for f in fields if rules[f] == MUST_MATCH]
    optional = [f for f in fields if rules[f] == IGNORE_WHEN_BLANK]
    if not must:
        # Without a field that must match, a blank incoming taxon would be
        # compared with every known one.
        raise ValueError("taxon rules need at least one field that must match")
    taxa = incoming.select(*fields).distinct()
    known_taxa = known.select(*must, *optional).distinct()
    filled = {f: F.coalesce(F.col(f) != "", F.lit(False)) for f in optional}
    parts = []
    for used in product((True, False), repeat=len(optional)):
        keys = must + [f for f, use in zip(optional, used) if use]
        side = taxa
        for f, use in zip(optional, used):
            side = side.filter(filled[f] if use else ~filled[f])
        counts = (known_taxa.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
                  .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_c"))
        cond = F.lit(True)
        for k in keys:
            cond = cond & (F.col(k) == F.col(f"_k_{k}"))
        parts.append(side.join(counts, cond, "left")
                     .select(*fields, F.coalesce(F.col("_c"), F.lit(0)).cast("bigint")
                             .alias("candidates")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("candidates") == 0, F.lit("new"))
                          .when(F.col("candidates") == 1, F.lit("matched"))
                          .otherwise(F.lit("ambiguous")))
