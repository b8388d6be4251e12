"""Web archives: writing WARC files with revisit records, and a splittable reader.

Every record is a gzip member of its own. The reader cuts archives into byte
ranges, one task each. A task looks for the gzip magic in its range, accepts a
candidate only if it decodes to a WARC header, and then reads member after
member. It owns the records that start inside its range and reads the last one
beyond the range's end, so each record is read exactly once.

Paths may use any scheme that Arrow's file systems know (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table, run_folder
from .joins import narrow

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK = 1 << 20
CHUNK = 8 << 10
WRITTEN = "path string, bytes long, records long"
RECORD = ("record_id string, target_uri string, record_type string, refers_to string, date string, payload_digest string, "
          "payload_bytes long, payload binary")
DAMAGED = (None, None, "damaged", None, None, None, None, None)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def record_urn(record_id: str | None) -> str:
    """A WARC-Record-ID that carries any identifier, or none."""
    return "<urn:record>" if record_id is None else f"<urn:record:{quote(record_id, safe='')}>"


def encode_record(record_id: str | None, uri: str | None, payload: bytes, digest: str, refers_to: str | None,
                  date: str) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` is set."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_urn(record_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    if uri is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\r\n]+", " ", uri)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_urn(refers_to)), ("WARC-Profile", PROFILE)]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + head + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from a decompressed member.

    Digest and length of a revisit are those of the payload it leaves out.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name: value.strip() for name, _, value in lines}
    ids = [unquote(urn.removeprefix("<urn:record:").removesuffix(">")) if (urn := fields.get(k, "<urn:record>")) != "<urn:record>"
           else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    else:
        length = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
        digest, size, payload = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, length and int(length[1]), None
    return ids[0], fields.get("WARC-Target-URI"), fields["WARC-Type"], ids[1], fields.get("WARC-Date"), digest, size, payload


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per partition of ``pages`` and return the list of files written.

    ``pages`` has ``record_id`` and ``target_uri`` strings (either may be null), a binary ``payload``
    (null: empty), its hex SHA-1 ``digest`` and ``refers_to`` (the id of the
    response that a revisit points to, else null). A task writes under a name
    of its own attempt and then renames the file, so a repeated task replaces
    its archive. An empty partition writes an archive without records.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        own, size, count = f"{name}.{uuid.uuid4().hex}.tmp", 0, 0
        with store.open_output_stream(own, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    member = encode_record(row["record_id"], row["target_uri"], row["payload"] or b"", row["digest"],
                                           row["refers_to"], date)
                    out.write(member)
                    size, count = size + len(member), count + 1
        store.move(own, name)
        yield pa.RecordBatch.from_pydict({"path": [name], "bytes": [size], "records": [count]})

    files = pages.select("record_id", "target_uri", "payload", "digest", "refers_to").mapInArrow(write, WRITTEN)
    listed = files.collect()  # one row per file
    return pages.sparkSession.createDataFrame(listed, WRITTEN)


def begins_record(data: bytes) -> bool:
    """Whether a gzip member with a record header begins here."""
    try:
        return zlib.decompressobj(31).decompress(data, 5) == VERSION[:5]
    except zlib.error:
        return False


def members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes | None]:
    """The decompressed gzip members of an archive that begin in [start, end); None for one that can't be read to its end."""
    size = source.size()
    source = io.BufferedReader(source, BLOCK)
    at, synced = start, False
    while at < end:
        if not synced:
            source.seek(at)
            window = source.read(min(BLOCK, size - at))
            found = window.find(MAGIC)
            if found < 0:
                if at + len(window) >= size:
                    return
                at += max(1, len(window) - len(MAGIC) + 1)
                continue
            at += found
            if at >= end:
                return
        source.seek(at)
        unpack, parts, read, valid = zlib.decompressobj(31), [], 0, True
        while not unpack.eof:
            chunk = source.read(CHUNK)
            if not read:
                headed = begins_record(chunk)
            try:
                parts.append(unpack.decompress(chunk))
            except zlib.error:
                valid = False
            valid = valid and headed
            read += len(chunk)
            if not chunk or not valid:
                break
        if not (valid and unpack.eof):  # damaged, or compressed data that looks like a header: search on behind it
            if headed or synced and at < size:
                yield None
            at, synced = at + 1, False
            continue
        yield b"".join(parts)
        at, synced = at + read - len(unpack.unused_data), True


def read_warc(spark: SparkSession, folder: str, split_bytes: int = 32 << 20) -> DataFrame:
    """All records of the archives in ``folder``, read in byte ranges of ``split_bytes``.

    Returns ``RECORD``: revisits have a null payload and name their response in
    ``refers_to``. A record that can't be read to its end gives a row with
    ``record_type`` damaged and nulls, so losses can be counted. A folder
    without archives gives an empty table.
    """
    store, root = open_store(folder)
    files = [f for f in store.get_file_info(fs.FileSelector(root)) if f.path.endswith(".warc.gz") and f.size]
    ranges = [(f.path, at, min(at + split_bytes, f.size)) for f in files for at in range(0, f.size, split_bytes)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        names = [c.split()[0] for c in RECORD.split(", ")]
        types = [{"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string()) for n in names]
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                with store.open_input_file(part["path"]) as source:
                    for data in members(source, part["start"], part["end"]):
                        rows.append(DAMAGED if data is None else decode_record(data))
                        held += len(data or b"")
                        if held > 8 * BLOCK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    parts = spark.createDataFrame(ranges, "path string, start long, end long")
    return parts.repartition(max(1, len(ranges))).mapInArrow(read, RECORD)


def plan_revisits(pages: DataFrame, id_column: str, payload_column: str, least_bytes: int = 1000) -> DataFrame:
    """``pages`` with the payload's ``digest`` and ``refers_to``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the row with
    the largest id is the response (every one of them, if that id repeats) and
    the others refer to it; rows without an id refer to it too. Smaller
    payloads are all responses.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("").cast("binary"))
    hashed = pages.withColumn("digest", F.sha1(payload)).withColumn("_large", F.octet_length(payload) >= least_bytes)
    latest = (hashed.where("_large").groupBy("digest").agg(F.max(id_column).alias("_latest"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    joined = hashed.join(narrow(latest.withColumn("_large", F.lit(True))), ["digest", "_large"], "left")
    return joined.withColumn("refers_to", F.when(~F.col(id_column).eqNullSafe(F.col("_latest")), F.col("_latest"))
                             ).drop("_large", "_latest")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and list the records with their full payload's digest."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    planned = plan_revisits(pages, "page_id", "payload")
    folder = run_folder(spark, "warc")
    write_warc(planned.select(F.col("page_id").cast("string").alias("record_id"), F.col("url").alias("target_uri"),
                              "payload", "digest", F.col("refers_to").cast("string").alias("refers_to")), folder)
    return read_warc(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
