"""Web archives written from, and read back as, a table of payload chunks.

Payloads travel as rows of record, chunk number and at most ``chunk_bytes``
bytes, so neither the writer nor the reader ever holds a whole oversized
record; digests grow chunk by chunk. A payload that equals an earlier record's
is stored once and referred to by ``revisit`` records.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenry.llm.staging import staged
from specimenry.operators.sizing import broadcast_if_small
from specimenry.session import run_folder
from specimenry.sources.files import arrow_filesystem

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "<urn:page:{}>"
_PAGE = re.compile(r"<urn:page:([^#>]*)")


def payload_chunks(pages: DataFrame, id_col: str, url_col: str, html_col: str, min_revisit_bytes: int,
                   chunk_bytes: int) -> DataFrame:
    """Rows ``id, url, bytes, digest, refers_to, chunk, data``; the chunks of a record follow each other.

    ``refers_to`` is the smallest id with the same payload, where this is another record.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
            .withColumn("bytes", F.octet_length("payload").cast("bigint"))
            .withColumn("digest", F.sha2("payload", 256)))
    firsts = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    linked = rows.join(broadcast_if_small(staged(firsts, "warc-firsts")), "digest", "left")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    last = F.when(refers_to.isNull(), F.greatest(F.ceil(F.col("bytes") / chunk_bytes) - 1, F.lit(0))).otherwise(0)
    chunks = linked.select("id", "url", "bytes", "digest", refers_to.alias("refers_to"), "payload",
                           F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("chunk"))
    data = F.when(F.col("refers_to").isNull(),
                  F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
    return chunks.withColumn("data", F.coalesce(data, F.lit(b""))).drop("payload")


def _headers(row: dict, name: str, captured: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _RECORD.format(name),
        "WARC-Date": captured, "WARC-Target-URI": quote(row["url"] or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{row['digest']}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else row["bytes"]))}
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _RECORD.format(row["refers_to"])}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 100, chunk_bytes: int = 1 << 20,
                   captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one WARC file per task below ``folder``; returns the table of finished files (``path``, ``records``).

    A file of a task that failed or ran twice is not listed, so readers of the
    table never see it. Null payloads are written as empty ones. Of equal
    payloads of at least ``min_revisit_bytes`` the record with the smallest id
    is the response (rows repeating that id too), the others refer to it.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, records, sink = TaskContext.get().partitionId(), 0, None
        path = f"{folder}/part-{task:06d}-{uuid.uuid4().hex}.warc"
        for batch in batches:
            for row in batch.to_pylist():
                if sink is None:
                    system, local = arrow_filesystem(path)
                    system.create_dir(local.rpartition("/")[0])
                    sink = system.open_output_stream(local)
                if row["chunk"] == 0:
                    sink.write((b"\r\n\r\n" if records else b"") + _headers(row, f"{row['id']}#{task}-{records}", captured))
                    records += 1
                sink.write(row["data"])
        if sink is not None:
            sink.write(b"\r\n\r\n")
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})

    chunks = payload_chunks(pages, id_col, url_col, html_col, min_revisit_bytes, chunk_bytes)
    return staged(chunks.mapInArrow(write, "path string, records bigint"), "warc-files")


def _fields(stream) -> tuple[str, dict[str, str], int]:
    """First line, header fields and size of a header block; an empty first line at the end of the file."""
    first = stream.readline()
    size, fields = len(first), {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        size += len(line)
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return first.decode().strip(), fields, size + len(line)


def read_archives(files: DataFrame, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """Chunks of all records in the WARC files that ``files`` lists by ``path``.

    Returns ``record_id``, ``url``, ``record_type``, ``refers_to``, ``chunk``,
    ``data`` (null without ``with_data``), ``bytes_so_far``, ``digest_so_far``
    (SHA-256 of the payload up to here) and ``last``. A revisit has one chunk
    without data, with the size and digest of the payload it refers to.
    """
    names = ["record_id", "url", "record_type", "refers_to", "chunk", "data", "bytes_so_far", "digest_so_far", "last"]
    schema = pa.schema(list(zip(names, [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()])))

    def chunks(path: str) -> Iterator[tuple]:
        system, local = arrow_filesystem(path)
        with io.BufferedReader(system.open_input_file(local), 1 << 16) as stream:
            while True:
                version, warc, _ = _fields(stream)
                if not version:
                    return
                _, http, http_size = _fields(stream)
                page = _PAGE.match(warc["warc-record-id"])[1]
                refers = _PAGE.match(warc.get("warc-refers-to", ""))
                head = (page, warc["warc-target-uri"], warc["warc-type"], refers and refers[1])
                left, done, number, digest = int(warc["content-length"]) - http_size, 0, 0, hashlib.sha256()
                if refers:
                    yield *head, 0, None, int(http["content-length"]), warc["warc-payload-digest"][7:], True
                while not refers and (left or number == 0):
                    data = stream.read(min(left, chunk_bytes))
                    if left and not data:
                        raise EOFError(f"{path} ends inside record {page}")
                    digest.update(data)
                    left, done = left - len(data), done + len(data)
                    yield *head, number, data if with_data else None, done, digest.hexdigest(), left == 0
                    number += 1
                stream.read(4)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                for row in chunks(path):
                    held.append(row)
                    size += len(row[5] or b"") + 200
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    spread = files.select("path").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "record_id string, url string, record_type string, refers_to string, chunk int, "
                             "data binary, bytes_so_far bigint, digest_so_far string, last boolean")


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives below the cluster's shared folder."""
    return run_folder(pages.sparkSession, "archives")
