"""Archives written and read back, and records that others wrote."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from fleetspark.llm import warc

# Made-up pages: repeats, payloads that look like records, and one that needs several segments.
LONG = "<p>" + "äöü \r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9000
SAME = "<html>" + "same words " * 20
PAGES = [(1, "http://a.example/x y\r\nHost: b", LONG), (2, None, None), (3, "", ""), (4, "http://b.example/%20", SAME),
         (5, "u", SAME), (10, "u", SAME), (6, "u", "short"), (7, "u", "short"), (8, "u", LONG), (9, "u", LONG + "!")]


def test_pages_come_back_whole(spark, tmp_path):
    rows = [(*p, "extra") for p in [*PAGES, PAGES[6]]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    folder = str(tmp_path / "archive")
    warc.write_archives(pages, folder)
    found = warc.follow_revisits(warc.read_pages(spark, folder), ["payload"]).collect()
    assert sorted(int(r.page_id) for r in found) == sorted(r[0] for r in rows)
    html = {p[0]: (p[2] or "").encode() for p in PAGES}
    for r in found:
        n = int(r.page_id)
        assert r.damage is None
        assert bytes(r.payload) == html[n]
        assert r.stated_digest == hashlib.sha256(html[n]).hexdigest()
        first = min(i for i, h in html.items() if h == html[n])
        revisit = len(html[n]) >= 100 and n != first
        assert (r.record_type, r.refers_to) == (("revisit", str(first)) if revisit else ("response", None))
    urls = {int(r.page_id): r.url for r in found}
    assert urls[1] == "http://a.example/x%20y%0D%0AHost:%20b"
    assert (urls[2], urls[3], urls[4]) == (None, "", "http://b.example/%20")


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_pages(spark, folder).count() == 0


def made_up_record(kind, name, block, **more):
    extra = [(k.replace("_", "-"), v) for k, v in more.items()]
    return warc.record([("WARC-Type", kind), ("WARC-Record-ID", name), *extra], block) + b"\r\n\r\n"


@pytest.mark.parametrize("fault, damage", [
    (None, None), ("gap", "segments are missing"), ("length", "the segments' length differs from the stated total"),
    ("chunk", "a chunk doesn't end where it should")])
def test_segments_from_other_writers(spark, tmp_path, fault, damage):
    body = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n5;note=x\r\nhello\r\nA\r\n, reader!!\r\n0\r\n\r\n"
    if fault == "chunk":
        body = body.replace(b"5;", b"4;")
    parts = [body[:20], body[20:60], body[60:]]
    total = len(body) + (fault == "length")
    records = [made_up_record("warcinfo", "<i>", b"software: x\r\n"),
               made_up_record("continuation", "<c>", parts[2], WARC_Segment_Origin_ID="<a>", WARC_Segment_Number=3,
                              WARC_Segment_Total_Length=total),
               made_up_record("response", "<a>", parts[0], WARC_Segment_Number=1, Page_Number=1),
               made_up_record("response", "<p>", b"HTTP/1.0 200 OK\r\n\r\nplain")]
    if fault != "gap":
        records.append(made_up_record("continuation", "<b>", parts[1], WARC_Segment_Origin_ID="<a>",
                                      WARC_Segment_Number=2))
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, records[::2])))
    (tmp_path / "two.warc").write_bytes(b"".join(records[1::2]))
    found = {r.page_id: r for r in warc.read_pages(spark, str(tmp_path)).collect()}
    assert len(found) == 2
    assert bytes(found[None].payload) == b"plain"
    assert found["1"].damage == damage
    assert found["1"].payload == (None if damage else b"hello, reader!!")
