"""Web archive records with each payload stored once.

Records are kept in two tables below one folder. ``payloads`` holds the bytes of every
distinct payload under its SHA-256 digest. ``headers`` holds one WARC header a record,
byte for byte, with the digest of its payload. Among records with equal payloads, the one
with the largest id is a ``response`` and the others are ``revisit`` records that refer to
it. Joining the tables on the digest gives the original records; digests are computed
again from the stored bytes, so a damaged payload is found on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest as WARC headers write it: 32 upper-case base32 letters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), HEX_DIGITS, BASE32_DIGITS)


def _header(record_date: str) -> Column:
    """The record's header lines, from columns id, url, digest, payload_bytes and refers_to."""

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    def urn(key: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("id")),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        line("WARC-Date", record_date),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", REVISIT_PROFILE), line("WARC-Refers-To", urn("refers_to"))))
        .otherwise(line("Content-Type", "text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit("\r\n"),
    )


def write_records(
    pages: DataFrame, folder: str, min_bytes: int = 0, record_date: str = "2026-01-01T00:00:00Z",
    key: str = "page_id", url: str = "url", payload: str = "html",
) -> None:
    """Archive each row of ``pages`` below ``folder``.

    A null payload is an empty one and a null address is left out of the header. Payloads
    under ``min_bytes`` are all responses. Rows that share the largest id of their payload
    are all responses; a null id never is the largest, unless the payload has no other. An
    empty table gives an empty archive. Other columns are not read.
    """
    data = F.coalesce(pages[payload].cast("binary"), F.lit(b""))
    records = pages.select(
        pages[key].alias("id"), pages[url].cast("string").alias("url"), data.alias("payload")
    ).withColumns({"address": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    # Copies meet before the shuffle, so a payload with very many copies moves once a task.
    stored = records.groupBy("address").agg(F.first("payload").alias("payload"))
    stored.write.mode("errorifexists").parquet(f"{folder}/payloads")

    latest = records.groupBy("address").agg(F.max("id").alias("latest"))
    narrow = records.withColumn("digest", base32_sha1(F.col("payload"))).drop("payload")
    other = (F.col("payload_bytes") >= min_bytes) & ~F.col("id").eqNullSafe(F.col("latest"))
    headers = narrow.join(latest, "address").withColumn("refers_to", F.when(other, F.col("latest")))
    headers.select("id", "address", _header(record_date).cast("binary").alias("header")).write.mode(
        "errorifexists"
    ).parquet(f"{folder}/headers")


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, payload_bytes, payload_digest, record_type, refers_to)`` of every record.

    Sizes and digests come from the stored payloads. A record whose header names another
    digest than its payload has raises an error.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "address", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("address")).alias("sound"),
    )
    text = F.col("header").cast("string")
    named = F.regexp_extract(text, r"\r\nWARC-Payload-Digest: sha1:([A-Z2-7]+)\r\n", 1)
    refers = F.regexp_extract(text, rf"\r\nWARC-Refers-To: <{RECORD_ID}([^>]*)>\r\n", 1)
    checked = F.when(F.col("sound") & (named == F.col("payload_digest")), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))
    )
    return headers.join(payloads, "address", "left").select(
        "id", "payload_bytes", checked.alias("payload_digest"),
        F.regexp_extract(text, r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.nullif(refers, F.lit("")).cast(headers.schema["id"].dataType).alias("refers_to"),
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, record, payload)``: each record's original bytes, and the full payload it stands for."""
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads")
    revisit = F.col("header").cast("string").contains("\r\nWARC-Type: revisit\r\n")
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(F.col("header"), body, F.lit(b"\r\n\r\n"))
    return headers.join(payloads, "address").select("id", record.alias("record"), "payload")
