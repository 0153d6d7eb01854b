import base64
import hashlib

import pytest
import zstandard

from opslens.llm import warc
from opslens.llm.files import open_for_reading

# Made-up pages: equal and null payloads, a very long one, missing ids and urls with line breaks.
PAGES = [(3, "http://a/1", "<p>same</p>"), (1, "http://a/2", "<p>same</p>"), (None, None, "<p>same</p>"), (4, "http://a/ü %41\r\nX: y", None),
         (5, "u", ""), (6, "u", "<b>é</b>" * 400_000), (7, "u", "\r\n\r\nWARC/1.1\r\n"), (8, "u", "x"), (8, "u", "x"), (9, "u", "x")]
SCHEMA = "page_id long, url string, html string, path string"


def frame(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)


@pytest.mark.parametrize("least", [0, 5])
def test_pages_come_back(spark, least):
    got = warc.read_archives(warc.write_archives(frame(spark), min_revisit_bytes=least)).collect()
    key = lambda t: str(t[:2])
    want = []
    for i, url, html in PAGES:
        body = (html or "").encode()
        same = [j for j, _, other in PAGES if (other or "") == (html or "") and j is not None]
        first = min(same) if same and len(body) >= least else i
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want.append((i, url, len(body), digest, None if first == i else first, body if first == i else None))
    assert sorted([(r.page_id, r.url, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload) if r.payload else r.payload)
                   for r in got], key=key) == sorted(want, key=key)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)


def test_single_records_are_found(spark):
    index = warc.write_archives(frame(spark)).collect()
    assert len(index) == len(PAGES)
    for r in index:
        assert warc.read_record(r.path, r.frame, r.offset)["page_id"] == r.page_id


def test_archives_are_ordinary_zstandard(spark):
    for path in {r.path for r in warc.write_archives(frame(spark)).collect()}:
        data = open_for_reading(path).read()
        text = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\n")
        assert len(text) == sum(full for _, _, full in warc.seek_table(path))


def test_empty_table(spark):
    assert warc.read_archives(warc.write_archives(frame(spark, []))).collect() == []
