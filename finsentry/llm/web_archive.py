"""A content-addressed web archive.

``payloads`` holds every distinct payload once, under its SHA-256.  ``records``
holds each record's exact WARC header block and the digest of its payload.
Joining the two gives back the original WARC records, revisits with the payload
that they refer to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED_BYTES = 100  # equal payloads below this size are all stored as responses
_PAGE = "urn:page:"


def _payload(html: Column) -> Column:
    return F.encode(F.coalesce(html, F.lit("")), "UTF-8")


def _header(name: str, value: Column) -> Column:
    """One header line; empty for a null value, and with line breaks in the value taken out."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z", least_shared: int = LEAST_SHARED_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the folder ``path``, which must not exist yet.

    Of records with equal payloads of at least ``least_shared`` bytes, the one
    with the smallest page_id is a response, and the others are revisits of it.
    A null html is an empty payload.  Rows that repeat a page_id are written as
    often as they occur.
    """
    payload = _payload(F.col("html"))
    stored = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
    # A second hash and the size must agree too, so a clash of digests stops the job instead of losing a payload.
    check = F.struct(F.xxhash64("payload"), F.octet_length("payload"))
    once = stored.groupBy("digest").agg(F.first("payload").alias("payload"), F.min(check).alias("low"), F.max(check).alias("high"))
    agreed = F.when(F.col("low") == F.col("high"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("different payloads share the digest "), "digest")).cast("binary")
    )
    once.select("digest", agreed.alias("payload")).write.parquet(f"{path}/payloads")

    rows = pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    firsts = rows.filter(F.col("size") >= least_shared).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(firsts.filter("n > 1").drop("n"), "digest", "left")
    revisit = F.col("page_id") != F.col("first")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{_PAGE}"), F.col("page_id").cast("string"), F.lit(">"))),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{_PAGE}"), F.col("first").cast("string"), F.lit(">")))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.lit(captured_at)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("Content-Type", F.lit("text/html; charset=utf-8")),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"),
    )
    rows.select("digest", header.alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: header fields, payload and the whole WARC record as bytes.

    Returns page_id, url, record_type, refers_to, payload_digest, payload_bytes,
    payload and record.  Digests are worked out anew from the stored payloads; a
    damaged payload or a missing one stops the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        F.col("digest").alias("stored"), F.sha2("payload", 256).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), "payload",
    )
    records = spark.read.parquet(f"{path}/records")

    def field(name: str, value: str = r"([^\r\n]*)") -> Column:
        found = F.regexp_extract("header", rf"(?:^|\n){name}: {value}\r\n", 1)
        return F.when(found != "", found)

    joined = records.join(payloads, records["digest"] == payloads["stored"], "left")
    sound = F.when(F.col("payload_digest") == field("WARC-Payload-Digest", "sha256:([0-9a-f]+)"), F.col("payload_digest"))
    kind = field("WARC-Type")
    return joined.select(
        field("WARC-Record-ID", f"<{_PAGE}([^>]*)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        kind.alias("record_type"),
        field("WARC-Refers-To", f"<{_PAGE}([^>]*)>").cast("long").alias("refers_to"),
        F.coalesce(sound, F.raise_error(F.concat(F.lit("missing or damaged payload "), "digest")).cast("string")).alias("payload_digest"),
        "payload_bytes",
        "payload",
        F.concat(
            F.encode("header", "UTF-8"), F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload")), F.lit(b"\r\n\r\n")
        ).alias("record"),
    )
