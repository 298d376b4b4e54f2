"""Web pages as dictionary-compressed WARC archives, and back."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscore.session import cut_lineage, new_run_dir

#: The frame that holds an archive's dictionary, before all records.
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An archive is closed after this many compressed bytes.
ARCHIVE_BYTES = 256 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit that names the response with an equal one."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    block = _HTTP % len(payload)
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, records: int = 1_000, size: int = 64 << 10) -> bytes:
    """A Zstandard dictionary from at most `records` pages, chosen by a hash; empty if they are too few to train on.

    The dictionary only affects the size of the archives, so a bounded sample does.
    """
    rows = pages.select("page_id", "url", F.substring("html", 1, 16 << 10).alias("html"), F.xxhash64("page_id", "url").alias("hash"))
    rows = rows.filter("html IS NOT NULL")
    # Tasks send hashes to be ranked, not pages.
    chosen = rows.select("hash").orderBy("hash").limit(records).distinct()
    sample = rows.join(F.broadcast(chosen), "hash").limit(records).collect()
    if len(sample) < 100:
        return b""
    texts = [record(r.page_id, r.url, r.html.encode(), None, "2000-01-01T00:00:00Z") for r in sample]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, texts)) // 10), texts).as_bytes()
    except zstandard.ZstdError:  # the sample has too little in common
        return b""


def mark_revisits(pages: DataFrame, least_bytes: int = 1_000) -> DataFrame:
    """Add `refers_to`: for pages whose payload another page repeats, the greatest page_id with it; null on that page.

    Payloads shorter than `least_bytes` refer to nothing, nor do pages without an id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.when(F.length(payload) >= least_bytes, F.sha1(payload))
    rows = pages.select("page_id", "url", "html", digest.alias("digest"))
    last = rows.filter("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("last"), F.min("page_id").alias("first"))
    copied = cut_lineage(last.filter("first < last").select("digest", "last"), "copied_payloads")
    # Short pages have no digest; keys of their own, which match nothing, keep them from meeting in one task.
    spread = rows.withColumn("digest", F.coalesce("digest", F.concat(F.lit("short "), F.xxhash64("page_id", "url").cast("string"))))
    return spread.join(copied, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("last"), F.col("last")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 1_000) -> DataFrame:
    """Write a WARC record per page (page_id, url, html) and return the archives as rows (path, records, bytes).

    Every record is a Zstandard frame of its own, so it can be read by its
    offset; all share a dictionary, which a skippable frame at the start of each
    archive holds. Equal payloads are stored once, see `mark_revisits`. Null html
    is an empty payload. The returned list is what counts: a task that runs
    again writes a file with a new name, and files not listed are leftovers.
    """
    spark = pages.sparkSession
    folder = folder or new_run_dir(spark, "archives")
    dictionary = train_dictionary(pages)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        system.create_dir(base)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        out, name, count, size, done = None, "", 0, 0, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                    frame = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
                    out.write(frame)
                    count, size = 0, len(frame)
                data = compressor.compress(record(page_id, url, (html or "").encode(), refers_to, date))
                out.write(data)
                count, size = count + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done.append((f"{folder}/{name}", count, size))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", count, size))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["path", "records", "bytes"])

    written = mark_revisits(pages, least_bytes).mapInArrow(write, "path string, records long, bytes long")
    return cut_lineage(written, "archive_list")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and the block of every record of an open archive."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = stream.read(size)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    frames = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(stream, read_across_frames=True)
    data = b""
    while True:
        while b"\r\n\r\n" not in data:
            more = frames.read(1 << 16)
            if not more:
                if data.strip():
                    raise ValueError("the archive ends within a record")
                return
            data += more
        head, data = data.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        length = int(fields["content-length"])
        parts, there = [data], len(data)
        while there < length + 4:
            more = frames.read(max(1 << 16, length + 4 - there))
            if not more:
                raise ValueError("the archive ends within a record")
            parts.append(more)
            there += len(more)
        data = b"".join(parts)
        yield fields, data[:length]
        data = data[length + 4 :]


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of archives given by `path`: page_id, url, payload_bytes, payload_digest, record_type, refers_to.

    The digest of a response is taken from its payload and must equal the stored
    one; a revisit has the size and digest of the payload that it stands for.
    With `payloads`, column payload has the stored bytes (null for revisits).
    """
    kind = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload", pa.binary()),
        ]
    )

    def number(uri: str | None) -> int | None:
        digits = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def row(fields: dict[str, str], block: bytes) -> tuple:
        head, payload = block.split(b"\r\n\r\n", 1)
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        revisit = fields["warc-type"] == "revisit"
        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
        size = int(head.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
        ids = number(fields["warc-record-id"]), fields.get("warc-target-uri")
        return *ids, size, digest, fields["warc-type"], number(fields.get("warc-refers-to")), payload if payloads and not revisit else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = _open(path)
                rows, size = [], 0
                with system.open_input_stream(name, compression=None) as stream:
                    for fields, block in read_records(stream):
                        rows.append(row(fields, block))
                        size += len(block) if payloads else 200
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kind.types, strict=True)], schema=kind)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kind.types, strict=True)], schema=kind)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    paths = archives.select("path")
    found = paths.repartition(max(1, archives.count()), "path").mapInArrow(read, schema)
    return found if payloads else found.drop("payload")
