"""Archives: what is written comes back, whatever the payloads hold."""

import gzip
import hashlib
import uuid

from eventlens.llm.warc import read_captures, read_records, write_archives
from eventlens.sources.storage import job_dir


def test_round_trip(spark):
    """Made-up pages whose payloads look like archive records, or repeat each other."""
    tricky = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" + "é" * 50
    same = "<html>" + "same " * 30
    rows = [
        (1, "http://a.example/", tricky), (2, "http://a.example/\r\nX: y", tricky), (9, None, same), (7, "u", same), (8, "u", same),
        (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (10, "u", "z" * 100), (11, "u", "z" * 99), (12, "u", "z" * 99),
        (13, "u", "line\nends\r\n"), (None, "u", same), (14, "u", "x" * 3_000_000),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as digest", "1 as payload")
    path = job_dir(spark, "warc-test")
    write_archives(pages, path, records_per_file=7)
    captures = {r.metadata.page_id: r for r in read_captures(spark, path).collect()}
    assert len(captures) == len(rows)
    referred = {2: 1, 8: 7, 9: 7, None: 7}
    for page, _, html in rows:
        r, data = captures[page], (html or "").encode()
        assert r.response.payload_bytes == len(data) and r.response.payload_digest == hashlib.sha256(data).hexdigest()
        assert r.metadata.refers_to == referred.get(page)
        assert (r.response.kind, r.response.payload) == (("revisit", None) if page in referred else ("response", html or ""))
        assert r.request.head.startswith("GET ") and r.request.url == r.response.url
    assert captures[2].response.url == "http://a.example/%0D%0AX: y"
    ids = [r.record_id for r in read_records(spark, path, "request", "response", "revisit", "metadata").collect()]
    assert len(set(ids)) == len(ids) == 3 * len(rows) and all(uuid.UUID(i[10:-1]) for i in ids)


def test_archives_follow_the_format(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", "é")], "page_id long, url string, html string"), str(tmp_path / "w"))
    text = b"".join(gzip.decompress(f.read_bytes()) for f in sorted((tmp_path / "w").glob("*.gz")))
    assert text.count(b"WARC/1.1\r\n") == 3 and text.endswith(b"\r\n\r\n")
    assert b"Content-Length: 2\r\n\r\n\xc3\xa9\r\n\r\nWARC/1.1" in text


def test_every_record_has_the_required_headers(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        pages = spark.sql("select id as page_id, 'u' as url, repeat('a', 200) as html, timestamp'2024-01-01 08:30:00' as seen from range(2)")
        write_archives(pages, str(tmp_path / "w"), fetched_at="seen")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    text = b"".join(gzip.decompress(f.read_bytes()) for f in sorted((tmp_path / "w").glob("*.gz"))).decode()
    heads = [dict(line.split(": ", 1) for line in part.split("\r\n\r\n")[0].split("\r\n")[1:]) for part in text.split("WARC/1.1")[1:]]
    assert sorted(h["WARC-Type"] for h in heads) == ["metadata"] * 2 + ["request"] * 2 + ["response", "revisit"]
    for head in heads:
        assert {"WARC-Record-ID", "Content-Length", "Content-Type"} <= set(head) and head["WARC-Date"] == "2023-12-31T23:30:00Z"
        assert ("WARC-Profile" in head) == ("WARC-Refers-To" in head) == (head["WARC-Type"] == "revisit")


def test_repeated_and_missing_rows(spark):
    pages = spark.createDataFrame([(1, "u", "a" * 200)] * 2 + [(2, "u", "a" * 200)], "page_id long, url string, html string")
    path = job_dir(spark, "warc-test")
    write_archives(pages, path)
    got = sorted((r.metadata.page_id, r.response.kind) for r in read_captures(spark, path).collect())
    assert got == [(1, "response"), (1, "response"), (2, "revisit")]
    empty = job_dir(spark, "warc-test")
    write_archives(pages.limit(0), empty)
    assert read_captures(spark, empty).count() == 0
