"""WARC archives of web pages: writing them, and reading any archive record by record.

Archives are ``.warc.gz`` files with one gzip member per record, as crawlers write
them.  A page whose payload is stored elsewhere becomes a revisit record, which names
the record that holds the payload.  Readers go through a file in order, decompress it
bit by bit, take each record's length from its header and check its digests.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import math
import re
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteplan.sources.tables import checkpoint_root, materialize, path_exists, read_table

#: Payload that goes into one archive.
ARCHIVE_BYTES = 64 << 20
_CHUNK = 1 << 20
_MEMBER = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema({
    "archive": pa.string(), "position": pa.int64(), "record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(),
    "date": pa.string(), "refers_to": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
    "intact": pa.bool_(),
})
_RECORD_COLUMNS = (
    "archive string, position long, record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, intact boolean"
)


def write_archives(pages: DataFrame, path: str, least_shared: int = 1000, written_at: dt.datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in a new folder ``path``.

    Payloads are the html in UTF-8 (null: empty).  Of the rows with one payload of
    ``least_shared`` bytes or more, that with the largest page_id holds it and the others
    revisit it.  Rows that repeat this id hold it too, and so does every copy where no id
    is known.  Record ids are ``<urn:page:ID>``, without ID where it is null; records of a
    null url have no target.  Other columns are ignored.  No rows give no archives.

    A task writes its archive under a temporary name and renames it when it is complete,
    so a lost executor leaves no half-written archive, and its task's next attempt
    replaces the file.
    """
    spark = pages.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    store, folder = file_system(path)
    store.create_dir(folder, recursive=True)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    size = F.octet_length("payload")
    number, total = rows.agg(F.count("*"), F.sum(size)).first()
    shared = rows.where(size >= least_shared).groupBy("digest").agg(F.count("*").alias("copies"), F.max("page_id").alias("holder"))
    shared = materialize(shared.where("copies > 1 and holder is not null"), "shared-payloads")
    # Payloads of over a thousandth of all pages are a thousand at most: every task gets that list, and
    # their pages may go anywhere.  The others meet by digest, with no more than a thousandth on one.
    frequent = F.col("copies") > number / 1000
    rows = rows.join(F.broadcast(shared.where(frequent).select("digest", "holder")), "digest", "left")
    revisits = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id"))
    anywhere = (size < least_shared) | F.col("holder").isNotNull()
    place = F.when(anywhere, F.xxhash64("page_id", "url").cast("string")).otherwise(F.col("digest")).alias("place")
    rows = rows.select("page_id", "url", "digest", "holder", size.cast("long").alias("size"), F.when(~revisits, F.col("payload")).alias("payload"), place)
    archives = max(1, math.ceil((total or 0) / ARCHIVE_BYTES))
    rare = shared.where(~frequent).select(F.col("digest").alias("place"), F.col("holder").alias("other"))
    rows = rows.repartition(archives, "place").join(rare.repartition(archives, "place"), "place", "left")
    rows = rows.withColumn("holder", F.coalesce("holder", "other").cast("string")).withColumn("page_id", F.col("page_id").cast("string"))
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = rows.select("page_id", "url", "digest", "holder", "size", "payload").mapInArrow(
        lambda batches: _write_archive(batches, path, date), "records long"
    )
    written.agg(F.sum("records")).first()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all ``.warc.gz`` files in a folder, but for the files' own descriptions.

    archive and position say where a record begins; digests are hexadecimal.  A revisit
    has the size and digest of the payload that it refers to, but no payload.  ``intact``
    is false where length or digests don't fit, and on a row without other values for each
    stretch that can't be decompressed; reading goes on at the next record.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path).select("path")
    return files.mapInArrow(_read_files, _RECORD_COLUMNS).where("record_type is null or record_type <> 'warcinfo'")


def page_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive a folder's ``pages`` table and report what its archives say about every page."""
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, "^<urn:page:(.+)>$", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path, and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def record_bytes(headers: dict[str, str | None], block: bytes) -> bytes:
    """A record as its own gzip member."""
    headers |= {"WARC-Block-Digest": _base32(hashlib.sha1(block)), "Content-Length": str(len(block))}
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    return gzip.compress("".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def records_of(stream, archive: str = ""):
    """The records of an open archive, in order."""
    data, position = stream.read(_CHUNK), 0
    while data:
        member, parts, read = zlib.decompressobj(31), [], [data]
        try:
            parts.append(member.decompress(data))
            while not member.eof:
                read.append(stream.read(_CHUNK))
                if not read[-1]:
                    raise EOFError
                parts.append(member.decompress(read[-1]))
        except (zlib.error, EOFError):
            yield {"archive": archive, "position": position, "intact": False}
            data, skipped = _next_member(b"".join(read), stream)
            position += skipped
            continue
        yield from (record | {"archive": archive, "position": position} for record in _records_in(b"".join(parts)))
        position += sum(map(len, read)) - len(member.unused_data)
        data = member.unused_data or stream.read(_CHUNK)


def _next_member(data: bytes, stream) -> tuple[bytes, int]:
    """What follows from the next start of a member on, and the bytes before it."""
    skipped, at = 0, data.find(_MEMBER, 1)
    while at < 0:
        more = stream.read(_CHUNK)
        if not more:
            return b"", skipped + len(data)
        keep = data[-2:] if len(data) > 2 else b""  # a start may lie across two chunks
        skipped += len(data) - len(keep)
        data = keep + more
        at = data.find(_MEMBER)
    return data[at:], skipped + at


def _records_in(data: bytes):
    """The records of one member; careless writers put several into it."""
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = _headers(head)
        length = headers.get("content-length", "")
        if not head.startswith(b"WARC/") or not length.isdecimal():
            yield {"intact": False}
            return
        block, end, data = rest[: int(length)], rest[int(length) : int(length) + 4], rest[int(length) + 4 :]
        kind, payload = headers.get("warc-type"), block
        size = None
        if headers.get("content-type", "").replace(" ", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            declared = _headers(http).get("content-length", "")
            size = int(declared) if declared.isdecimal() else None
        digest, intact = headers.get("warc-payload-digest"), len(block) == int(length) and end == b"\r\n\r\n"
        if kind == "revisit":
            payload = None
        else:
            size, own = len(payload), hashlib.sha1(payload)
            intact &= digest is None or _hex(digest) == own.hexdigest()
            digest = own.hexdigest()
        block_digest = headers.get("warc-block-digest")
        intact &= block_digest is None or _hex(block_digest) == hashlib.sha1(block).hexdigest()
        yield {
            "record_id": headers.get("warc-record-id"), "record_type": kind, "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"), "refers_to": headers.get("warc-refers-to"), "payload_bytes": size,
            "payload_digest": digest and _hex(digest), "payload": payload, "intact": intact,
        }


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _base32(digest) -> str:
    return "sha1:" + base64.b32encode(digest.digest()).decode()


def _hex(digest: str) -> str:
    """A labelled SHA-1 digest, in base 32 or hexadecimal, as hexadecimal digits."""
    value = digest.rpartition(":")[2]
    return base64.b32decode(value.upper()).hex() if re.fullmatch("[A-Za-z2-7]{32}", value) else value.lower()


def _write_archive(batches, path: str, date: str):
    store, folder = file_system(path)
    name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    unfinished, records = f"{folder}/.{name}.{uuid.uuid4().hex}", 0
    with store.open_output_stream(unfinished) as out:
        about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Filename": name,
                 "Content-Type": "application/warc-fields"}
        out.write(record_bytes(about, b"format: WARC File Format 1.1\r\n"))
        for batch in batches:
            for row in batch.to_pylist():
                out.write(_page_record(row, date))
                records += 1
    store.move(unfinished, f"{folder}/{name}")
    yield pa.RecordBatch.from_arrays([pa.array([records], pa.int64())], ["records"])


def _page_record(row: dict, date: str) -> bytes:
    revisit = row["holder"] is not None and row["holder"] != row["page_id"]
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page_uri(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), row["url"]),
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": _page_uri(row["holder"]) if revisit else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    return record_bytes(headers, http.encode() + (b"" if revisit else row["payload"]))


def _page_uri(page_id: str | None) -> str:
    return f"<urn:page:{quote(page_id or '', safe='')}>"


def _read_files(batches):
    rows, size = [], 0
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = file_system(path)
            with store.open_input_stream(name, compression=None) as stream:
                for record in records_of(stream, path):
                    rows.append(record)
                    size += len(record.get("payload") or b"") + 500
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD)
