"""Checks of export files: a profile of each column, and what people corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specimenry.operators.reconcile import CHECKED_SUFFIX
from specimenry.operators.tracing import plain_number

# Spellings of a missing value, in lower case.
MISSING = ("", "none", "na", "n/a", "null", "nan")
POSITION = ("source_file", "source_row")


def profile_exports(exports: DataFrame) -> DataFrame:
    """For each file and column: rows, missing values, distinct values, all-digit values and the longest text.

    Equal values of a column are counted together before they are shuffled,
    and a large file is spread by its values.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.regexp_replace(F.col(f"`{c}`"), r"^\s+|\s+$", "").alias("value"))
                      for c in exports.columns if c not in POSITION])
    values = (exports.select("source_file", F.explode(cells).alias("cell")).select("source_file", "cell.*")
              .groupBy("source_file", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    missing = F.coalesce(F.lower("value").isin(*MISSING), F.lit(True))
    return (values.withColumn("missing", missing).groupBy("source_file", "column_name")
            .agg(F.sum("n").alias("rows"),
                 F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missing"),
                 F.count_if(~F.col("missing")).alias("distinct_values"),
                 F.sum(F.when(~F.col("missing") & F.col("value").rlike("^[0-9]+$"), F.col("n")).otherwise(0)).alias("digits_only"),
                 F.max(F.when(~F.col("missing"), F.length("value"))).alias("longest")))


def list_corrections(exports: DataFrame) -> DataFrame:
    """Cells, and whole rows, in which a checked file differs from its archived original.

    Rows match by number; rows of one number match in file order. Null equals
    empty text.
    """
    columns = [c for c in exports.columns if c not in POSITION]
    stem = F.regexp_replace("source_file", r"_(original|checked|checked_corrected)\.csv$", "")
    rows = exports.withColumns({"stem": stem, "number": F.coalesce(plain_number("catalognumber"), F.lit("")),
                                "checked": F.col("source_file").rlike(CHECKED_SUFFIX)})
    in_order = Window.partitionBy("source_file", "number").orderBy("source_row")
    numbered = rows.where(F.col("checked") | F.col("source_file").endswith("_original.csv")).select(
        "source_file", "stem", "checked", "number", F.row_number().over(in_order).cast("long").alias("occurrence"),
        F.struct(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]).alias("cells"))

    versions = numbered.select("stem", "source_file", "checked").distinct()
    partners = (versions.where("checked").select("stem", "source_file")
                .join(versions.where("not checked").select("stem"), "stem"))
    before = (numbered.where("not checked").drop("source_file").join(partners, "stem")
              .select("source_file", "number", "occurrence", F.col("cells").alias("old")))
    after = (numbered.where("checked").join(partners.select("source_file"), "source_file", "left_semi")
             .select("source_file", "number", "occurrence", F.col("cells").alias("new")))

    def cell(change: str, name: str | None):
        return F.struct(F.lit(change).alias("change"), F.lit(name).cast("string").alias("column_name"),
                        (F.col(f"old.{name}") if name else F.lit(None).cast("string")).alias("old_value"),
                        (F.col(f"new.{name}") if name else F.lit(None).cast("string")).alias("new_value"))

    changed = F.filter(F.array(*[cell("changed", c) for c in columns]), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    changes = (F.when(F.col("new").isNull(), F.array(cell("removed", None)))
               .when(F.col("old").isNull(), F.array(cell("added", None))).otherwise(changed))
    return (before.join(after, ["source_file", "number", "occurrence"], "full")
            .select("source_file", "number", "occurrence", F.explode(changes).alias("c"))
            .select("source_file", "number", "occurrence", "c.*"))
