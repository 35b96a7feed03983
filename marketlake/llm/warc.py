"""WARC archives in which repeated payloads are stored once.

A record whose payload was seen before becomes a revisit record, which has
headers only and refers to the original response.  Payload digests are
shuffled without the payloads.  Archives are gzip files of bounded record
number, written by Spark next to each other in one folder and read back whole.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads under this many bytes are stored each time.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 1000
ID_PREFIX = "urn:marketlake:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """``page_id``, ``payload_digest`` and ``refers_to`` of every record that repeats another's payload.

    ``headers`` has ``page_id``, ``payload_digest`` and ``payload_bytes``.  The
    original is the record with the smallest page_id.  Repeated rows of the
    original stay responses, and so do other payloads of a repeated page_id.
    """
    large = headers.where(F.col("payload_bytes") >= REVISIT_BYTES)
    originals = large.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    repeats = large.join(originals.drop("n"), "payload_digest").where("page_id != refers_to")
    return repeats.select("page_id", "payload_digest", "refers_to").distinct()


def _lines(*fields: Column) -> Column:
    """Header lines; fields that are null are left out."""
    return F.concat(F.concat_ws(LINE, *fields), F.lit(LINE))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Null payloads count as empty, null urls are left out, and an empty table
    gives an archive without records.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"), html.alias("html"),
        F.sha2(html.cast("binary"), 256).alias("payload_digest"), F.octet_length(html).alias("payload_bytes"),
    )
    revisits = resolve_revisits(rows.select("page_id", "payload_digest", "payload_bytes"))
    again = F.col("refers_to").isNotNull()
    named = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    uri = lambda id_: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(id_.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), named("Content-Length", F.col("payload_bytes").cast("string"))),
        F.lit(LINE),
    )
    header = _lines(
        F.lit("WARC/1.1"),
        named("WARC-Type", F.when(again, "revisit").otherwise("response")),
        named("WARC-Record-ID", uri(F.col("page_id"))),
        named("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        named("WARC-Target-URI", F.col("url")),
        named("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(again, named("WARC-Refers-To", uri(F.col("refers_to")))),
        F.when(again, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        named("Content-Length", F.octet_length("block").cast("string")),
    )
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))
    records = rows.join(revisits, ["page_id", "payload_digest"], "left").withColumn("block", block)
    lines = records.select(F.concat(header, F.lit(LINE), F.col("block")).alias("value"))
    # A record ends with two line ends, which the text writer puts after each row.
    lines.write.option("lineSep", LINE * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""

    def fields() -> dict[str, str]:
        found = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found

    while line := stream.readline():
        if line.startswith(b"WARC/"):
            headers = fields()
            yield headers, stream.read(int(headers["content-length"]))


def _row(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next((int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
    page = lambda uri: int(uri.strip("<>").removeprefix(ID_PREFIX) or -1) if uri else None
    own = headers.get("warc-record-id", "").strip("<>").removeprefix(ID_PREFIX)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    revisit = headers["warc-type"] == "revisit"
    return int(own) if own else None, headers.get("warc-target-uri"), headers["warc-type"], digest, length, page(headers.get("warc-refers-to")), None if revisit else payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``; ``payload`` is null for revisits."""
    fields = [
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ]
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))):
                    rows.append(_row(headers, block))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")
