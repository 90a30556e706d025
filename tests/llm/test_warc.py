"""WARC bundles: exact round trip, single-record reads, revisits and odd rows."""

from __future__ import annotations

import base64
import hashlib

import pytest
import zstandard

from advisorlake.llm import warc
from tests.conftest import data_dir


def expected(pages):
    """Digest, size and type of every page, worked out in plain Python."""
    payload = {r.page_id: (r.html or "").encode() for r in pages}
    last = {}
    for i, p in payload.items():
        last[p] = max(i, last.get(p, i))
    return {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                "response" if last[p] == i else "revisit", None if last[p] == i else last[p])
            for i, p in payload.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_pages_round_trip(spark, folder):
    pages = spark.read.parquet(f"{data_dir(folder)}/pages.parquet").collect()
    rows = warc.run_page_archive(spark, data_dir(folder)).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected(pages)
    assert len(rows) == len(pages)
    for r in rows[::25]:
        with open(r.bundle.removeprefix("file:"), "rb") as bundle:
            headers, payload = warc.read_record(bundle, r.frame, r.record_offset)
        assert headers["WARC-Record-ID"] == f"<urn:page:{r.page_id}>"
        if r.record_type == "response":
            assert payload == (next(p.html for p in pages if p.page_id == r.page_id) or "").encode()


def test_bundles_are_plain_zstandard_with_several_frames():
    records = [bytes([65 + i]) * 400 for i in range(10)]
    bundles = list(warc.bundle_records(iter(records), frame_bytes=1000, bundle_bytes=2400))
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(b, read_across_frames=True).read() for b in bundles)
    assert whole == b"".join(records) and len(bundles) == 2


def test_odd_pages(spark, tmp_path):
    schema = "page_id long, url string, html string, payload int, sha1 int"
    rows = [(1, None, None, 1, 1), (2, "http://a/ü\r\nX: y", "", 1, 1), (3, "u", "é\r\n\r\n", 1, 1),
            (3, "u", "é\r\n\r\n", 1, 1), (None, "u", "x" * 3_000_000, 1, 1)]
    warc.write_archives(spark.createDataFrame(rows, schema), f"{tmp_path}/some")
    got = warc.index_archives(spark, f"{tmp_path}/some").collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in got) == [
        (0, 3_000_000, "response", None), (1, 0, "revisit", 2), (2, 0, "response", None),
        (3, 6, "response", None), (3, 6, "response", None)]
    warc.write_archives(spark.createDataFrame([], schema), f"{tmp_path}/none")
    assert warc.index_archives(spark, f"{tmp_path}/none").count() == 0
