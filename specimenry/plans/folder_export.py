"""Approved-sheet export to the 32-column import table, synonyms and unique taxa.

Steps, in order: repair text columns, read the name match, derive the
catalogued date and cataloguer, split binomials, clear letterless authors,
fall back to hand-typed ranks where there is no match, route authors,
extract infraspecific epithets, flag hybrids, borrow higher ranks by family
within each export file, then add the profile constants. The synonym table
and the unique-taxa table are derived from the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.functions.match_json import repair_text
from specimenry.operators import folders as fo
from specimenry.sources.joined_files import write_joined_files
from specimenry.sources.staging import staged

# Columns of the folder-export import table, in file order.
FOLDER_IMPORT_COLUMNS = (
    "catalognumber", "catalogeddate", "cataloger_firstname", "cataloger_middle",
    "cataloger_lastname", "projectnumber", "publish", "kingdom", "phylum", "class", "order",
    "family", "genus", "genus_author", "genus_taxon_source", "species", "species_author",
    "species_taxon_source", "ishybrid_species", "subspecies", "subspecies_author",
    "subspecies_taxon_source", "ishybrid_subspecies", "variety", "variety_author",
    "ishybrid_variety", "variety_taxon_source", "storedunder", "locality",
    "broadgeographicalregion", "preptypename", "count",
)


@dataclass(frozen=True)
class FolderProfile:
    """Constants of one digitisation project's folder imports."""

    projectnumber: str = "digitisation"
    preptypename: str = "Sheet"
    default_person: tuple = ("Unknown", None, "Digitiser")
    datafile_source: str = "data file"


def repair_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Repair escapes and Latin-1 misreadings in the given (default: all) text columns.

    The columns are packed into one array and repaired by a single
    ``transform``, so the repair expression appears once in the plan rather
    than once per column; that keeps plan analysis short for wide exports.
    """
    names = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not names:
        return df
    packed = F.transform(F.array(*[F.col(f"`{c}`") for c in names]), repair_text)
    return (df.withColumn("_repaired", packed)
            .withColumns({c: F.col("_repaired")[i] for i, c in enumerate(names)})
            .drop("_repaired"))


def formatted_rows(export: DataFrame, profile: FolderProfile = FolderProfile(),
                   file_col: str | None = None, order_col: str = "specimen_id",
                   keep_typed: bool = True) -> DataFrame:
    """Every export row with the derived import columns (and the working columns)."""
    rows = repair_text_columns(export)
    if file_col is None:
        rows = rows.withColumn("_file", F.lit(None).cast("string"))
        file_col = "_file"
    ts_type = dict(rows.dtypes).get("date_asset_taken")
    taken = (F.col("date_asset_taken") if ts_type == "timestamp"
             else F.try_to_timestamp(F.col("date_asset_taken")))
    rows = fo.with_folder_taxa(rows, default_person=profile.default_person, keep_typed=keep_typed)
    rows = fo.fill_higher_taxonomy(rows, scope=[file_col],
                                   order_by=[order_col, "folder_version_id"])
    return rows.withColumns({
        "catalognumber": F.col("barcode"),
        "catalogeddate": F.to_date(taken),
        "projectnumber": F.lit(profile.projectnumber),
        "publish": F.lit(True),
        "storedunder": F.lit(True),
        "locality": F.col("area"),
        "broadgeographicalregion": F.col("area"),
        "preptypename": F.lit(profile.preptypename),
        "count": F.lit(1).cast("bigint"),
        "datafile_source": F.lit(profile.datafile_source),
    })


def import_table(rows: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """The 32-column import table of formatted rows (scope columns first)."""
    return rows.select(*(scope or []), *FOLDER_IMPORT_COLUMNS)


def unique_taxa_table(rows: DataFrame, scope: list[str] | None = None,
                      order_col: str = "specimen_id") -> DataFrame:
    """The first formatted row of each distinct lower taxonomy with authors, per scope."""
    scope = scope or []
    ordered = rows.select(*scope, order_col, "folder_version_id", *FOLDER_IMPORT_COLUMNS)
    return (fo.unique_taxa(ordered, order_by=[order_col, "folder_version_id"], scope=scope)
            .select(*scope, *FOLDER_IMPORT_COLUMNS))


def format_folder_export(export: DataFrame, profile: FolderProfile = FolderProfile(),
                         file_col: str | None = None,
                         order_col: str = "specimen_id") -> dict[str, DataFrame]:
    """The import table, synonym table and unique-taxa table of an export.

    With ``file_col`` each table is scoped per export file (and keeps that
    column first); without it the whole export is one file.
    """
    rows = formatted_rows(export, profile, file_col, order_col)
    scope = [file_col] if file_col else []
    return {"import": import_table(rows, scope),
            "synonyms": fo.build_synonym_table(rows, scope=scope),
            "unique_taxa": unique_taxa_table(rows, scope, order_col)}


def write_folder_export(export: DataFrame, out_dir: str, profile: FolderProfile = FolderProfile(),
                        file_col: str | None = None, order_col: str = "specimen_id",
                        dialect: str = "tsv") -> dict[str, DataFrame]:
    """Write the three tables of an export below ``out_dir``.

    The formatted rows feed all three, so they are staged once as Parquet
    below ``out_dir`` and read back. With ``file_col`` each table is written
    as one file per export file (``<name>_processed.tsv``, ``_synonyms.tsv``,
    ``_unique_taxa.tsv``); otherwise as one headed table each. An empty
    synonym table is not written.
    """
    from specimenry.sources.sinks import write_import_files, write_report

    spark = export.sparkSession
    out = out_dir.rstrip("/")
    formatted_rows(export, profile, file_col, order_col).write.parquet(
        f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    scope = [file_col] if file_col else []
    tables = {"import": import_table(rows, scope),
              "synonyms": fo.build_synonym_table(rows, scope=scope),
              "unique_taxa": unique_taxa_table(rows, scope, order_col)}
    for name, table in tables.items():
        if name == "synonyms" and table.isEmpty():
            continue
        if file_col:
            suffix = {"import": "_processed.tsv", "synonyms": "_synonyms.tsv",
                      "unique_taxa": "_unique_taxa.tsv"}[name]
            named = table.withColumn("output_file", F.concat(
                F.regexp_replace(F.col(file_col), r"(_checked(_corrected)?)?\.csv$", ""),
                F.lit(suffix))).drop(file_col)
            write_import_files(named, f"{out}/{name}", order_col=None, dialect=dialect)
        else:
            write_report(table, f"{out}/{name}", dialect=dialect)
    return tables


# File name endings and dialects of the three files of an export week.
WEEKLY_FILES = {"import": ("_processed.tsv", "tsv"), "unique_taxa": ("_unique_taxa.csv", "semicolon"),
                "synonyms": ("_synonymsToImport.csv", "csv")}


def write_weekly_files(export: DataFrame, out_dir: str, profile: FolderProfile = FolderProfile()) -> DataFrame:
    """Write an import, a unique-taxa and a synonym file for each UTC week of approval.

    The formatted rows are staged once and feed all three kinds, and each
    file is written by as many tasks as its size asks for. Returns ``filename``,
    ``kind`` and ``rows`` of every file; weeks without synonyms have no synonym
    file.
    """
    week = F.concat(F.lit("sheets_"), F.date_format(F.date_trunc("week", "approved_at"), "yyyyMMdd"))
    rows = formatted_rows(export.withColumn("week", week), profile, "week", keep_typed=False)
    rows = staged(rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c, kind in rows.dtypes if kind == "string"}), "folder-rows")
    tables = {"import": import_table(rows, ["week"]), "unique_taxa": unique_taxa_table(rows, ["week"]),
              "synonyms": fo.build_synonym_table(rows, scope=["week"])}
    files = None
    for kind, table in tables.items():
        ending, dialect = WEEKLY_FILES[kind]
        table = staged(table.withColumn("week", F.concat("week", F.lit(ending))).withColumnRenamed("week", "filename"), kind)
        write_joined_files(table, f"{out_dir.rstrip('/')}/{kind}", "filename", dialect)
        written = table.groupBy("filename").agg(F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows"))
        files = written if files is None else files.unionByName(written)
    return files
