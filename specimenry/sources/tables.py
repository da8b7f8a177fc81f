"""Parquet tables of a collection warehouse folder.

A warehouse folder holds one ``<name>.parquet`` per table. Reads are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "occurrences", "datasets", "publishers", "literature", "specimen_export",
    "folders", "folder_versions", "specimen", "image_index", "catalogue",
    "qa_issues", "workstations",
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the warehouse folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the warehouse folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Warehouse:
    """Attribute access to the tables of one folder: ``Warehouse(spark, root).occurrences``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
