"""File-system helpers shared by the readers and writers.

Spark writes a partitioned folder per output value (``name=value/part-*``);
import files must instead be single files named after their input. The
renaming goes through Hadoop's file system, so it works the same on a local
disk, HDFS or an object store. Python tasks that must open a file Spark
cannot parse (ZIP archives, SQLite databases) open it through Arrow's file
systems, which understand the same URIs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop ``Path`` for ``path``."""
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, with the session's configuration."""
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def unescape_partition_value(spark: SparkSession, text: str) -> str:
    """Undo the escaping Spark applies to partition values in folder names."""
    utils = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.unescapePathName(text)


def name_partition_files(spark: SparkSession, folder: str, name_col: str,
                         suffix: str = "") -> list[str]:
    """Turn ``folder/<name_col>=<value>/part-*`` into ``folder/<value><suffix>``.

    Each value folder must hold exactly one part file, which the writers
    guarantee by giving each value to exactly one task. An existing file of
    the same name is never replaced: the writers write into a new folder, or
    into one the caller chose to overwrite. Only the value folders that this
    renaming empties, which the write just made, are removed; the
    ``_SUCCESS`` marker stays. Returns the final paths. This is a metadata
    operation on the driver; no data passes through it.
    """
    fs = hadoop_fs(spark, folder)
    pattern = hadoop_path(spark, f"{folder.rstrip('/')}/{name_col}=*/part-*")
    statuses = fs.globStatus(pattern) or []
    moved: list[str] = []
    seen: dict[str, str] = {}
    for status in statuses:
        part = status.getPath()
        value_dir = part.getParent()
        raw = value_dir.getName()[len(name_col) + 1:]
        value = unescape_partition_value(spark, raw)
        if value in seen:
            raise RuntimeError(f"more than one part file for {name_col}={value!r}")
        target = hadoop_path(spark, f"{folder.rstrip('/')}/{value}{suffix}")
        if fs.exists(target):
            raise FileExistsError(f"{target} exists already; write to a new folder")
        if not fs.rename(part, target):
            raise RuntimeError(f"could not rename {part} to {target}")
        seen[value] = str(target)
        moved.append(str(target))
    for status in statuses:
        value_dir = status.getPath().getParent()
        if fs.exists(value_dir) and len(fs.listStatus(value_dir)) == 0:
            fs.delete(value_dir, False)
    return moved


def move_file(spark: SparkSession, source: str, target_dir: str) -> str:
    """Move one file into ``target_dir`` (created if needed); returns the new path."""
    fs = hadoop_fs(spark, source)
    src = hadoop_path(spark, source)
    dst_dir = hadoop_path(spark, target_dir)
    fs.mkdirs(dst_dir)
    dst = spark._jvm.org.apache.hadoop.fs.Path(dst_dir, src.getName())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {source} to {target_dir}")
    return str(dst)


def arrow_filesystem(uri: str):
    """An Arrow file system and path for a Spark file URI or a plain local path.

    Spark reports paths as URIs whose blanks are escaped (``%20``) but whose
    other characters (``ø``) are not; local paths are unescaped and opened
    directly, other schemes are escaped fully before Arrow parses them.
    """
    from urllib.parse import quote, unquote

    from pyarrow import fs as pafs

    if uri.startswith("file:") or uri.startswith("/"):
        path = uri[len("file:"):] if uri.startswith("file:") else uri
        return pafs.LocalFileSystem(), unquote("/" + path.lstrip("/"))
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    return pafs.FileSystem.from_uri(quote(uri, safe=":/%?=&@+~"))
