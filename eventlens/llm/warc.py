"""Write web pages as WARC archives, and put the records of each capture back together.

A capture is three records: the request, the response (or a revisit, when an earlier page
had the same payload) and metadata.  Request and metadata name the response they belong
to as concurrent.  Spark writes the archives, so any storage that it can write to will
do; each record ends with the blank lines that the format asks for.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are always stored again.
MIN_SHARED_BYTES = 100
#: What a record's block holds, and the rule by which a revisit stands for an earlier response.
TYPES = {
    "request": "application/http; msgtype=request", "response": "application/http; msgtype=response",
    "revisit": "application/http; msgtype=response", "metadata": "application/warc-fields",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "kind string, record_id string, concurrent_to string, url string, declared_digest string, block string"


def _record(kind: str, record_id: Column, headers: list[Column], block: Column) -> Column:
    """A record without its closing blank lines, which are the writer's line separator."""
    lines = [F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit(f"Content-Type: {TYPES[kind]}"), *headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block))
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length, F.lit(""), block)


def _id(role: str, digest: Column, page: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(role), digest, page.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, path: str, *, fetched_at: str | None = None, records_per_file: int = 30_000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to compressed archives under ``path``.

    Of pages with equal payloads of at least ``MIN_SHARED_BYTES``, the one with the smallest
    id holds the response; the others are revisits of it.  A NULL payload is empty, a page
    without an id can be a revisit but is never revisited, and line ends in a URL are
    percent-encoded.  ``fetched_at`` names a timestamp column with the moment of each capture;
    without one, or where it is NULL, the moment of writing is used.  Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    moment = F.coalesce(F.col(fetched_at), F.current_timestamp()) if fetched_at else F.current_timestamp()
    utc = F.date_format(F.to_utc_timestamp(moment, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    sized = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.concat(F.lit("WARC-Date: "), utc).alias("date")
    )
    first = (
        sized.where((F.octet_length("payload") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    page = sized.join(first, "digest", "left").withColumn("revisit", F.expr("first is not null and not (first <=> page_id)"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"))
    url = F.concat(F.lit("WARC-Target-URI: "), F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")))
    response = _id("response", F.col("digest"), F.col("page_id"))
    beside = F.concat(F.lit("WARC-Concurrent-To: "), response)
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n")
    )
    records = F.array(
        _record("request", _id("request", F.col("digest"), F.col("page_id")), ["date", beside, url], F.lit("GET / HTTP/1.1\r\n\r\n")),
        F.when(
            F.col("revisit"),
            _record("revisit", response, ["date", F.lit(f"WARC-Profile: {SAME_PAYLOAD}"), digest, url, F.concat(F.lit("WARC-Refers-To: "), _id("response", F.col("digest"), F.col("first")))], http),
        ).otherwise(_record("response", response, ["date", digest, url], F.concat(http, "payload"))),
        _record(
            "metadata", _id("metadata", F.col("digest"), F.col("page_id")), ["date", beside],
            F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")), F.when(F.col("revisit"), F.concat(F.lit("same-as-page: "), F.col("first").cast("string")))),
        ),
    )
    lines = page.select(F.explode(records).alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def _parsed(stream: io.BufferedIOBase, kinds: set[str]) -> Iterator[tuple]:
    """The records of the wanted kinds.  Lengths are followed, so payloads may hold anything."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if headers["WARC-Type"] in kinds:
            yield (
                headers["WARC-Type"], headers["WARC-Record-ID"], headers.get("WARC-Concurrent-To"), headers.get("WARC-Target-URI"),
                headers.get("WARC-Payload-Digest"), block.decode("utf-8", "replace"),
            )


def read_records(spark: SparkSession, path: str, *kinds: str) -> DataFrame:
    """The records of some kinds under ``path``, one row each."""
    names = [part.split()[0] for part in RECORD.split(", ")]

    def parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for content in batch["content"]:
                rows, size = [], 0
                for row in _parsed(gzip.GzipFile(fileobj=io.BytesIO(content)), set(kinds)):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 4_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parse, RECORD)


def read_captures(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """One nested row per capture under ``path``: ``request``, ``response`` and ``metadata``.

    ``response`` has the record's kind, the payload (NULL for a revisit), and the payload's
    size and SHA-256; ``metadata`` has the page's id and that of the page a revisit refers
    to.  A record id stands for one record, so a page that was archived twice over, same id
    and same payload, has one request and one metadata record and still two captures.
    """
    field = lambda name: F.regexp_extract("block", rf"(?:^|\n){name}: ([^\r\n]*)", 1)
    body = F.when(F.col("kind") == "response", F.expr("substring(block, instr(block, '\\r\\n\\r\\n') + 4)"))
    response = read_records(spark, path, "response", "revisit").withColumn("payload", body)
    response = response.select(
        "record_id",
        F.struct(
            "kind", "url", "payload",
            F.coalesce(F.octet_length("payload"), field("Content-Length").cast("long")).cast("long").alias("payload_bytes"),
            F.coalesce(F.sha2("payload", 256), F.substring_index("declared_digest", ":", -1)).alias("payload_digest"),
        ).alias("response"),
    )
    page = F.struct(
        F.nullif(field("page-id"), F.lit("")).cast(id_type).alias("page_id"),
        F.nullif(field("same-as-page"), F.lit("")).cast(id_type).alias("refers_to"),
    )
    beside = read_records(spark, path, "request", "metadata").groupBy(F.col("concurrent_to").alias("record_id")).agg(
        F.any_value(F.when(F.col("kind") == "request", F.struct("url", F.col("block").alias("head"))), True).alias("request"),
        F.any_value(F.when(F.col("kind") == "metadata", page), True).alias("metadata"),
    )
    return response.join(beside, "record_id").select("request", "response", "metadata")
