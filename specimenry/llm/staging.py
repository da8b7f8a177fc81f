"""Write an intermediate table once to the cluster's shared folder and read it back.

A staged table cuts the lineage: later steps that use it twice do not compute
it twice, and a lost executor costs a reread instead of a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from specimenry.session import run_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new folder below ``spark.checkpoint.dir`` and read again."""
    spark = df.sparkSession
    folder = run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
