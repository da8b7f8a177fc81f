"""Reader for publishers' zipped occurrence archives.

An archive ``<Publisher_Name>.zip`` or ``<Publisher_Name>_<suffix>.zip`` holds
one or more tab-separated ``.csv`` members with a header line, no quoting and an
empty field for null; a backslash makes the next character part of the value. Spark
cannot read ZIP, so the work is split in two Spark passes over Python
tasks:

1. list the members of every archive (only the ZIP directory is read);
2. spread the members over tasks; each task opens its archive with random
   access through Arrow's file system and parses one member block by block. No task holds a whole archive or member.

A line with more fields than the header is malformed (a shorter one ends in nulls): it is kept
aside with its text and line number instead of being dropped silently, so
:func:`count_malformed_lines` can report good and bad lines per member.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimenry.sources.files import arrow_filesystem

# The columns of an occurrence archive as published, all read as text.
OCCURRENCE_COLUMNS = (
    "gbifID", "datasetKey", "occurrenceID", "kingdom", "phylum", "class", "order", "family",
    "genus", "species", "infraspecificEpithet", "taxonRank", "scientificName",
    "publishingOrgKey", "eventDate", "taxonKey", "speciesKey", "basisOfRecord",
    "institutionCode", "collectionCode", "catalogNumber", "lastInterpreted", "occurrenceStatus",
)

_MEMBER_SCHEMA = "path string, archive string, member string, size bigint"


def _list_members(member_suffix: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import os
        import zipfile
        from urllib.parse import unquote

        from specimenry.sources.files import arrow_filesystem

        for batch in batches:
            rows = []
            for uri in batch["path"]:
                fs, path = arrow_filesystem(uri)
                with fs.open_input_file(path) as f, zipfile.ZipFile(f) as z:
                    for info in z.infolist():
                        if not info.is_dir() and info.filename.lower().endswith(member_suffix):
                            rows.append((uri, unquote(os.path.basename(path)), info.filename,
                                         info.file_size))
            yield pd.DataFrame(rows, columns=["path", "archive", "member", "size"])
    return run


def archive_members(spark: SparkSession, root: str | list[str], glob: str = "*.zip",
                    member_suffix: str = ".csv", recursive: bool = True) -> DataFrame:
    """One row per ``.csv`` member of every matching archive: path, archive, member, size."""
    paths = [root] if isinstance(root, str) else list(root)
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", str(recursive).lower())
               .load(paths).select("path"))
    return listing.mapInPandas(_list_members(member_suffix.lower()), _MEMBER_SCHEMA)


def _split_fields(line: str) -> list[str]:
    """The tab-separated fields of a line, with backslash escapes resolved."""
    if "\\" not in line:
        return line.split("\t")
    fields = [""]
    for piece in re.findall(r"\\.|\t|[^\\\t]+|\\", line, re.DOTALL):
        if piece == "\t":
            fields.append("")
        else:
            fields[-1] += piece[1:] if len(piece) == 2 and piece[0] == "\\" else piece
    return fields


def _record_lines(text: Iterable[str], start: int = 1) -> Iterator[tuple[int, str]]:
    """Number and text of each record; a line that ends in an escaped break goes on in the next."""
    begun, first = "", 0
    for n, line in enumerate(text, start=start):
        first = first if begun else n
        begun += line
        body = begun.rstrip("\r\n")
        if (len(body) - len(body.rstrip("\\"))) % 2 == 0:
            yield first, body
            begun = ""
    if begun:
        yield first, begun.rstrip("\r\n")


# A break that ends a record: a line feed that no backslash escapes.
_RECORD_END = re.compile(rb"(?<!\\)(?<!\\\r)\n")


def _blocks(raw: BinaryIO, block_bytes: int) -> Iterator[str]:
    """The text of a member in pieces of about ``block_bytes`` that end where a record ends."""
    held = b""
    while piece := raw.read(block_bytes):
        held += piece
        ends = [m.end() for m in _RECORD_END.finditer(held, max(0, len(held) - block_bytes))]
        if ends:
            yield held[:ends[-1]].decode("utf-8", "replace")
            held = held[ends[-1]:]
    if held:
        yield held.decode("utf-8", "replace")


def _numbered_records(text: str, start: int) -> tuple[pa.Array, np.ndarray, int]:
    """Records of a block, the number of the line each begins in, and the number after the last line."""
    if "\\\n" in text or "\\\r\n" in text or text.count("\r") != text.count("\r\n"):
        lines = io.StringIO(text, newline="").readlines()
        numbers, records = zip(*_record_lines(lines, start))
        return pa.array(records, pa.large_string()), np.array(numbers), start + len(lines)
    records = pc.split_pattern(pa.array([text.removesuffix("\n")], pa.large_string()), "\n").flatten()
    return pc.utf8_rtrim(records, "\r"), np.arange(start, start + len(records)), start + len(records)


def _read_members(columns: tuple[str, ...], block_bytes: int):
    """Rows of archive members. Whole blocks are split by Arrow; only lines with escapes or of
    another width than the header go through Python one by one."""
    names = [*columns, "publisher", "archive", "member", "line_number", "malformed", "line"]

    def rows(values: list[pa.Array], source: list[str], numbers: np.ndarray, lines: pa.Array | None) -> pa.RecordBatch:
        n = len(numbers)
        return pa.RecordBatch.from_arrays(
            [*values, *[pa.array([s] * n, pa.string()) for s in source], pa.array(numbers, pa.int64()),
             pa.array(np.full(n, lines is not None)), pa.nulls(n, pa.string()) if lines is None else lines.cast(pa.string())], names)

    def parse(text: str, start: int, width: int, picks: list[int | None], source: list[str]) -> Iterator[pa.RecordBatch]:
        records, numbers, _ = _numbered_records(text, start)
        filled = pc.not_equal(records, "").to_numpy(zero_copy_only=False)
        plain = filled & ~pc.match_substring(records, "\\").to_numpy(zero_copy_only=False) & (
            pc.count_substring(records, "\t").to_numpy(zero_copy_only=False) == width - 1)
        fields = pc.split_pattern(records.filter(pa.array(plain)), "\t").flatten().cast(pa.string())
        at = np.arange(int(plain.sum())) * width
        found = [pa.nulls(len(at), pa.string()) if p is None else fields.take(pa.array(at + p)) for p in picks]
        yield rows([pc.if_else(pc.equal(c, ""), None, c) for c in found], source, numbers[plain], None)

        others = np.flatnonzero(filled & ~plain)
        split = [_split_fields(r) for r in records.take(pa.array(others)).to_pylist()]
        long = np.array([len(f) > width for f in split], bool)
        short = [f + [""] * (width - len(f)) for f in split if len(f) <= width]
        yield rows([pa.array([None if p is None else f[p] or None for f in short], pa.string()) for p in picks],
                   source, numbers[others[~long]], None)
        yield rows([pa.nulls(int(long.sum()), pa.string())] * len(columns), source, numbers[others[long]],
                   records.take(pa.array(others[long])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for member in batch.select(["path", "publisher", "archive", "member"]).to_pylist():
                fs, path = arrow_filesystem(member["path"])
                source = [member["publisher"], member["archive"], member["member"]]
                with fs.open_input_file(path) as f, zipfile.ZipFile(f) as z, z.open(member["member"]) as raw:
                    header = raw.readline().decode("utf-8", "replace").rstrip("\r\n").lstrip("\ufeff").split("\t")
                    index = {name: i for i, name in enumerate(header)}
                    following = 2
                    for text in _blocks(raw, block_bytes):
                        yield from parse(text, following, len(header), [index.get(c) for c in columns], source)
                        following = _numbered_records(text, following)[2]
    return run


def with_publisher(members: DataFrame, publishers: DataFrame, name_col: str = "name") -> DataFrame:
    """Members of the listed publishers' archives, with ``publisher``.

    An archive is named after its publisher, blanks as underscores, with or
    without ``_`` and a suffix. Where several names fit, the longest counts.
    """
    words = F.split(F.regexp_replace("archive", r"(?i)\.zip$", ""), "_")
    starts = F.transform(F.sequence(F.lit(1), F.size(words)),
                         lambda n: F.array_join(F.slice(words, 1, n), "_"))
    names = publishers.select(F.regexp_replace(F.col(name_col), " ", "_").alias("_name"),
                              F.col(name_col).alias("publisher"))
    return (members.withColumn("_name", F.explode(starts)).join(names, "_name")
            .groupBy("path", "archive", "member", "size")
            .agg(F.max_by("publisher", F.length("_name")).alias("publisher")))


def scan_zipped_occurrences(spark: SparkSession, root: str | list[str], publishers: DataFrame,
                            columns: tuple[str, ...] = OCCURRENCE_COLUMNS,
                            block_bytes: int = 4_000_000) -> DataFrame:
    """Every line of every member of each listed publisher's archive under ``root``.

    Good lines give the ``columns`` as text (empty field as null, a column
    missing from a member's header as null) plus ``publisher``, ``archive``,
    ``member`` and ``line_number``. Malformed lines have ``malformed`` true
    and their text in ``line``. Archives of unlisted publishers, and listed
    publishers without an archive, contribute nothing.

    The member list is small (one row per member) and is counted once to
    give each member its own task.
    """
    members = with_publisher(archive_members(spark, root), publishers)
    n = members.count()
    schema = (", ".join(f"`{c}` string" for c in columns)
              + ", publisher string, archive string, member string, line_number bigint, "
                "malformed boolean, line string")
    # One task per member; the rows are then rebalanced so a large member's
    # lines do not stay in one partition for the work that follows.
    return (members.repartition(max(1, n))
            .mapInArrow(_read_members(tuple(columns), block_bytes), schema)
            .hint("rebalance"))


def occurrence_rows(scan: DataFrame, columns: tuple[str, ...] = OCCURRENCE_COLUMNS) -> DataFrame:
    """The well-formed occurrence rows of a scan: the columns and ``publisher``."""
    return scan.filter(~F.col("malformed")).select(*[F.col(f"`{c}`") for c in columns],
                                                   "publisher")


def malformed_lines(scan: DataFrame) -> DataFrame:
    """The lines set aside as malformed, with where they came from."""
    return scan.filter(F.col("malformed")).select("publisher", "archive", "member",
                                                  "line_number", "line")


def count_malformed_lines(scan: DataFrame) -> DataFrame:
    """Per archive member: lines read, good lines and malformed lines."""
    return (scan.groupBy("publisher", "archive", "member")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(~F.col("malformed")).alias("good_lines"),
                 F.count_if(F.col("malformed")).alias("malformed_lines")))
