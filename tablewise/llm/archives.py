"""Web archives in ZIP packages: WARC records with an index beside them, read by byte ranges.

A package holds two members, both stored as they are: ``archive/data.warc.gz``, one gzip member for each
record, and ``indexes/index.cdxj``, one line for each record with its place. A reader finds the members in
the package's directory, reads the index, and then only the bytes of the records it wants.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_folder
from .scratch import stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes of records after which a package is closed, and of a range that a task reads at a time.
PACKAGE, RANGE = 32 << 20, 4 << 20
_RECORD = (T.StructType().add("page_id", "long").add("url", "string").add("record_type", "string")
           .add("payload_digest", "string").add("refers_to", "long").add("payload", "binary"))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location; a ``file:`` prefix may have any number of slashes."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def record_bytes(row: dict) -> bytes:
    """A WARC record of a page: its HTTP response, or for a revisit the headers alone."""
    payload = row["payload"] if row["record_type"] == "response" else b""
    head = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<urn:page:{row['page_id']}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
            ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"), ("Content-Type", "application/http;msgtype=response")]
    if row["url"] is not None:
        head.append(("WARC-Target-URI", quote(row["url"], safe=":/?#[]@!$&'()*+,;=~")))
    if row["refers_to"] is not None:
        head += [("WARC-Refers-To", f"<urn:page:{row['refers_to']}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\n\r\n" + payload
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*head, ("Content-Length", len(block))])
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """The fields that ``record_bytes`` wrote; a revisit's payload is null."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields and "None" not in fields[name] else None
    block = rest[:int(fields["Content-Length"])]
    kind = fields["WARC-Type"]
    return {"page_id": number("WARC-Record-ID"), "url": unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None, "record_type": kind,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": number("WARC-Refers-To"),
            "payload": block.partition(b"\r\n\r\n")[2] if kind == "response" else None}


def _package(records: list[bytes], index: list[str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(DATA, b"".join(records))
        package.writestr(INDEX, "\n".join(index))
    return out.getvalue()


def write_archives(pages: DataFrame, folder: str, size: int = PACKAGE) -> DataFrame:
    """Write records (page_id, url, record_type, payload_digest, refers_to, payload) as packages below
    ``folder``; returns their paths, lazily. Each attempt of a task writes files of its own, and only those
    of the attempt that counts are returned, so a repeated task leaves no record twice."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root)
        records, index, at = [], [], 0

        def close() -> pa.RecordBatch:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            with system.open_output_stream(f"{root}/{name}") as out:
                out.write(_package(records, index))
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data = gzip.compress(record_bytes(row), 1, mtime=0)
                records.append(data)
                index.append(f"{quote(row['url'] or '-')} 19700101000000 {json.dumps({'offset': at, 'length': len(data)})}")
                at += len(data)
                if at >= size:
                    yield close()
                    records, index, at = [], [], 0
        if records:
            yield close()
    return pages.mapInArrow(write, "path string")


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where a ZIP file's stored members are: name to (offset, length), from its central directory.

    Reads the end record, its 64-bit form if there is one, and the members' 64-bit sizes and offsets.
    A compressed member can't be read by ranges and raises a ValueError."""
    size = file.size()
    start = max(0, size - 65_557 - 76)
    tail = file.read_at(size - start, start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file")
    length, offset = struct.unpack_from("<II", tail, at + 12)
    if at >= 20 and tail[at - 20:at - 16] == b"PK\x06\x07":
        far = file.read_at(56, struct.unpack_from("<Q", tail, at - 12)[0])
        length, offset = struct.unpack_from("<QQ", far, 40)
    directory, at, found = file.read_at(length, offset), 0, {}
    while at < length:
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, n_name, n_extra, n_note = struct.unpack_from("<IIHHH", directory, at + 20)
        where = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, end = at + 46 + n_name, at + 46 + n_name + n_extra
        while extra < end:
            kind, n = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # the fields that don't fit in 32 bits, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                where = next(wide) if where == 0xFFFFFFFF else where
            extra += 4 + n
        if method:
            raise ValueError(f"{name} is compressed")
        own_name, own_extra = struct.unpack("<HH", file.read_at(4, where + 26))
        found[name] = where + 30 + own_name + own_extra, packed
        at = end + n_note
    return found


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of packages, given a table of their paths: page_id, url, record_type, payload_digest,
    refers_to and payload, which is null for revisits. Indexes are read first; their records are then dealt
    out as ranges of bytes, so a large package is read by many tasks. No paths give no rows."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for frame in frames for p in frame["path"]):
            system, name = _open(path)
            with system.open_input_file(name) as file:
                inside = members(file)
                data, _ = inside[DATA]
                places = [json.loads(line.split(" ", 2)[2]) for line in file.read_at(inside[INDEX][1], inside[INDEX][0]).decode().splitlines()]
            rows, held, size = [], [], 0
            for place in places:
                held.append(place["length"])
                size += place["length"]
                if size >= RANGE or place is places[-1]:
                    rows.append((path, data + place["offset"] + place["length"] - size, held))
                    held, size = [], 0
            yield pd.DataFrame(rows, columns=["path", "start", "lengths"])

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start, lengths in frame.itertuples(index=False):
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    data, at, rows = file.read_at(int(sum(lengths)), int(start)), 0, []
                for n in lengths:
                    rows.append(read_record(gzip.decompress(data[at:at + n])))
                    at += n
                yield pd.DataFrame(rows, columns=_RECORD.names).astype({"page_id": "Int64", "refers_to": "Int64"})
    # Rows are tiny but stand for megabytes each, so their number of tasks must not follow their size.
    tasks = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = paths.repartition(tasks, "path").mapInPandas(find, "path string, start long, lengths array<long>")
    return ranges.repartition(tasks, "path", "start").mapInPandas(read, _RECORD)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None, least: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) to packages below ``folder`` and list them as read back: page_id,
    ``payload_bytes``, ``payload_digest`` (SHA-1 in base 32), ``record_type`` and ``refers_to``.

    Of equal payloads of at least ``least`` bytes only the page with the largest id is a response; the others
    are revisits that refer to it and hold no payload. Null html counts as empty. Equal rows with the largest
    id are both responses, and so are pages without an id. Other columns are ignored."""
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests = pages.select("page_id", F.sha1(body).alias("digest"), F.length(body).alias("n"))
    last = digests.filter(F.col("n") >= least).groupBy("digest").agg(F.max("page_id").alias("last"))

    @F.pandas_udf("string")
    def base32(hexes: pd.Series) -> pd.Series:
        return pd.Series([base64.b32encode(bytes.fromhex(x)).decode() for x in hexes], dtype=object)
    # A page id may come with several payloads; each keeps its own record.
    known = digests.join(last, "digest").filter("page_id < last").select("page_id", "digest", "last").distinct()
    named = pages.select("page_id", "url", body.alias("payload"), F.sha1(body).alias("digest")).join(known, ["page_id", "digest"], "left")
    records = named.select("page_id", "url", F.when(F.col("last").isNull(), "response").otherwise("revisit").alias("record_type"),
                           base32("digest").alias("payload_digest"), F.col("last").alias("refers_to"),
                           F.when(F.col("last").isNull(), F.col("payload")).alias("payload"))
    paths = stored(spark, write_archives(records, folder or scratch_folder(spark, "archives")), "packages")
    read = stored(spark, read_archives(paths).select("page_id", F.length("payload").cast("long").alias("own"), "payload_digest", "record_type", "refers_to"), "records")
    full = read.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("own").alias("full"))
    return read.join(full, ["refers_to", "payload_digest"], "left").select("page_id", F.coalesce("own", "full").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
