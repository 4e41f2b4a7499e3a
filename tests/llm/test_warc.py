"""WARC archives: round trips, and records damaged on purpose for these tests."""

import base64
import datetime as dt
import gzip
import hashlib
import io

import pytest

from feedlens.llm import warc

NOW = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
SCHEMA = "page_id long, url string, html string, sha1 string, first int"


def _pages():
    html = ["<p>one</p>", "", None, "é\r\n\r\nWARC/1.1\r\n", "x" * 300_000, "<p>one</p>", "WARC-Type: revisit", "\x00\n"]
    pages = [(i, f"https://example.org/{i} ü\r\n", t, "clash", i) for i, t in enumerate(html)]
    return pages + [(90 - i, None, "everywhere", "clash", 0) for i in range(30)] + [(None, "", "everywhere", None, None), (None, "", "no number", None, None), (61, "", "everywhere", None, None)]


@pytest.mark.parametrize("least", [0, 9])
def test_pages_come_back(spark, scratch, least):
    pages = _pages()
    df = spark.createDataFrame(pages, SCHEMA).repartition(4)
    found = warc.read_archives(warc.write_archives(df, scratch, NOW, least)).collect()
    expected = []
    for page_id, _, text, *_ in pages:
        payload = (text or "").encode()
        same = [p for p, _, t, *_ in pages if (t or "") == (text or "") and p is not None]
        first = min(same, default=None) if len(payload) >= least else None
        refers_to = None if first == page_id else first
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, (text or "") if refers_to is None else None, len(payload), sha1, "response" if refers_to is None else "revisit", refers_to))
    assert sorted(map(str, expected)) == sorted(str((r["page_id"], r["html"], *r[3:])) for r in found)
    assert warc.read_archives(warc.write_archives(df.where("false"), scratch, NOW)).count() == 0


def _archive(*blocks):
    return b"".join(warc.write_record({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:page:{i}>"}, b) for i, b in enumerate(blocks))


def test_every_record_is_a_gzip_member():
    blocks = [b"first", b"", b"\r\n\r\n", bytes(range(256)) * 1000]
    data = _archive(*blocks)
    assert [r.block for r in warc.read_records(io.BytesIO(data))] == blocks
    second = len(_archive(blocks[0]))
    assert [r.block for r in warc.read_records(io.BytesIO(data[second:]))] == blocks[1:]
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 4


@pytest.mark.parametrize(
    "damage",
    [
        lambda d: d[:-5],
        lambda d: d[:30],
        lambda d: d + b"tail",
        lambda d: gzip.compress(gzip.decompress(d).replace(b"payload", b"paYload")),
        lambda d: gzip.compress(gzip.decompress(d).replace(b"Content-Length: 12", b"Content-Length: 11")),
        lambda d: gzip.compress(gzip.decompress(d).replace(b"Content-Length: 12", b"Content-Length: 13")),
        lambda d: gzip.compress(gzip.decompress(d).replace(b"WARC/1.1", b"HTTP/1.1")),
    ],
)
def test_damage_is_found(damage):
    whole = _archive(b"payload \r\n\r\n")
    assert next(warc.read_records(io.BytesIO(whole))).block == b"payload \r\n\r\n"
    with pytest.raises(warc.BadRecord):
        list(warc.read_records(io.BytesIO(damage(whole))))
