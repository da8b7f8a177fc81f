"""Tables that are saved in one step, so that readers never see half of one."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from specimenry.sources.files import hadoop_fs, hadoop_path

_VERSION = re.compile(r"version-(\d+)$")


def publish(df: DataFrame, folder: str, name: str) -> bool:
    """Save ``df`` as ``folder/name`` unless that exists; returns whether it was saved now.

    The table is written under a hidden name first and gets its own name when
    it is complete. A failed attempt leaves only the hidden folder behind, so
    it can simply be repeated. The folder must be on a file system that renames
    folders in one step, as HDFS and shared disks do.
    """
    fs, target = hadoop_fs(df.sparkSession, folder), hadoop_path(df.sparkSession, f"{folder.rstrip('/')}/{name}")
    if fs.exists(target):
        return False
    hidden = f"{folder.rstrip('/')}/_writing-{uuid.uuid4().hex[:12]}"
    df.write.parquet(hidden)
    if not fs.rename(hadoop_path(df.sparkSession, hidden), target):
        raise RuntimeError(f"could not save {target}")
    return True


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    fs, path = hadoop_fs(spark, folder), hadoop_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(m[1]) for m in map(_VERSION.match, names) if m)


def latest_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest version of the table in ``folder``, or None if there is none yet."""
    numbers = _numbers(spark, folder)
    return spark.read.parquet(f"{folder.rstrip('/')}/version-{numbers[-1]:08d}") if numbers else None


def save_version(df: DataFrame, folder: str) -> DataFrame:
    """Save ``df`` as the next version of the table in ``folder``; earlier versions stay."""
    number = max(_numbers(df.sparkSession, folder), default=0) + 1
    if not publish(df, folder, f"version-{number:08d}"):
        raise FileExistsError(f"version {number} in {folder} was saved by another run meanwhile")
    return latest_version(df.sparkSession, folder)
