"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is one ``.zst`` stream of independent frames. Records are grouped into
frames of about ``FRAME_BYTES``, and a seek table in the standard skippable
frame closes the bundle, so a reader fetches one record by decompressing one
frame. Any Zstandard tool can still decompress a bundle from end to end.

Payloads that occur several times are stored once, in the record with the
largest identifier; the other records revisit it.

Spark's own file writer stores the bundles, so they reach any file system that
Spark can write, and failed or repeated tasks leave no stray files. The writer
ends each row with a separator; the separator is the seek table's closing magic
number, and one row makes one file.

Defined results for odd input: a NULL page is an empty payload; a NULL address
leaves the header out; a NULL identifier is kept as such; repeated rows are
written each, and the copies that share the largest identifier are all
responses; an empty table gives no records. Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.llm.common import read_stored
from advisorlake.session import new_run_dir

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 24
# Seekable format: a skippable frame with two sizes per frame, the number of
# frames, a descriptor byte without checksums, and the closing magic number.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = struct.pack("<I", 0x8F92EAB1)
FOOTER_BYTES = 9
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
URL_CHARACTERS = "%/:?#[]@!$&'()*+,;=-._~"

RECORDS = ("bundle string, frame int, frame_start long, record_offset long, record_bytes long, page_id long, "
           "payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def _urn(page_id) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id, url: str | None, payload: bytes, sha1_hex: str, refers_to, date: str = UNKNOWN_DATE) -> bytes:
    """One record; with ``refers_to`` a revisit, which keeps the HTTP header and no payload."""
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=URL_CHARACTERS),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode(),
        "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def bundle_records(records: Iterator[bytes], frame_bytes: int = FRAME_BYTES,
                   bundle_bytes: int = BUNDLE_BYTES) -> Iterator[bytes]:
    """Pack records into bundles; memory holds one bundle at a time."""
    compressor = zstandard.ZstdCompressor(level=3)
    frames, sizes, waiting, size = [], [], [], 0

    def close_frame() -> None:
        nonlocal waiting, size
        if waiting:
            frames.append(compressor.compress(b"".join(waiting)))
            sizes.append((len(frames[-1]), size))
            waiting, size = [], 0

    def close_bundle() -> bytes:
        table = b"".join(struct.pack("<II", *pair) for pair in sizes)
        footer = struct.pack("<IB", len(sizes), 0) + SEEK_TABLE_MAGIC
        bundle = b"".join(frames) + struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer
        frames.clear()
        sizes.clear()
        return bundle

    for record in records:
        waiting.append(record)
        size += len(record)
        if size >= frame_bytes:
            close_frame()
            if sum(whole for _, whole in sizes) >= bundle_bytes:
                yield close_bundle()
    close_frame()
    if frames:
        yield close_bundle()


def seek_table(bundle: BinaryIO) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, read from the end of an open bundle."""
    bundle.seek(-FOOTER_BYTES, 2)
    count, _, magic = struct.unpack("<IB4s", bundle.read(FOOTER_BYTES))
    if magic != SEEK_TABLE_MAGIC:
        raise ValueError("not a seekable bundle: its seek table is missing")
    bundle.seek(-FOOTER_BYTES - 8 * count, 2)
    table, start = [], 0
    for compressed, _ in struct.iter_unpack("<II", bundle.read(8 * count)):
        table.append((start, compressed))
        start += compressed
    return table


def read_frame(bundle: BinaryIO, start: int, compressed: int) -> bytes:
    bundle.seek(start)
    return zstandard.ZstdDecompressor().decompress(bundle.read(compressed))


def parse_record(frame: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and the offset after the record that starts at ``offset``."""
    head_end = frame.index(b"\r\n\r\n", offset)
    lines = frame[offset:head_end].decode().split("\r\n")[1:]
    headers = dict(line.split(": ", 1) for line in lines)
    start = head_end + 4
    end = start + int(headers["Content-Length"])
    http_end = frame.index(b"\r\n\r\n", start) + 4
    headers["Payload-Length"] = frame[start:http_end].rpartition(b"Content-Length: ")[2].decode().strip()
    return headers, frame[http_end:end], end + 4


def read_record(bundle: BinaryIO, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record of an open bundle by its place in the index; reads a single frame."""
    headers, payload, _ = parse_record(read_frame(bundle, *seek_table(bundle)[frame]), offset)
    return headers, payload


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write ``page_id``, ``url``, ``html`` as WARC bundles below ``folder``.

    Equal payloads of at least ``min_revisit_bytes`` are stored once.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    shared = (hashed.where(F.octet_length("payload") >= min_revisit_bytes)
              .groupBy("sha1").agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    typed = hashed.join(shared, "sha1", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id")))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (warc_record(*row) for batch in batches for row in zip(
            batch["page_id"], batch["url"], batch["payload"], batch["sha1"], batch["refers_to"], strict=True))
        for bundle in bundle_records(records):
            yield pd.DataFrame({"bundle": [bundle.removesuffix(SEEK_TABLE_MAGIC)]})

    # Identifiers travel as text: pandas would turn a NULL among integers into floats.
    columns = [F.col("page_id").cast("string"), "url", "payload", "sha1", F.col("refers_to").cast("string")]
    (typed.select(*columns).mapInPandas(pack, "bundle binary")
     .select(F.col("bundle").cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", SEEK_TABLE_MAGIC.decode("ISO-8859-1"))
     .option("maxRecordsPerFile", 1).text(folder))


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record back: its place (bundle, frame, offset in the frame) and what it holds.

    Payload figures of a response are taken from its payload; a payload that
    does not match its recorded digest stops the job.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import io

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                bundle = io.BytesIO(content)
                for number, (start, compressed) in enumerate(seek_table(bundle)):
                    frame, offset, rows = read_frame(bundle, start, compressed), 0, []
                    while offset < len(frame):
                        headers, payload, after = parse_record(frame, offset)
                        digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["Payload-Length"])
                        if headers["WARC-Type"] == "response":
                            found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                            if (found, len(payload)) != (digest, size):
                                raise ValueError(f"{path}, frame {number}, offset {offset}: damaged payload")
                        rows.append((path, number, start, offset, after - offset, _page_id(headers["WARC-Record-ID"]),
                                     size, digest, headers["WARC-Type"], _page_id(headers.get("WARC-Refers-To")),
                                     headers.get("WARC-Target-URI")))
                        offset = after
                    names = [column.split()[0] for column in RECORDS.split(", ")]
                    yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return (spark.read.format("binaryFile").load(folder).select("path", "content")
            .mapInPandas(scan, RECORDS))


def run_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all stored pages and read the archives back, one row per page."""
    archives = new_run_dir(spark, "warc")
    write_archives(read_stored(spark, folder, "pages"), archives)
    return index_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "bundle", "frame", "record_offset")
