"""A content-addressed web archive: each payload stored once, record headers kept apart.

An archive folder holds two Parquet tables. ``payloads`` has one row per distinct payload, under
its SHA-256 address. ``records`` has one row per page with the exact WARC header block and the
address of its payload. Joining the two gives back the original records. Every payload read is
hashed again and must match its address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.session import shared_output_dir
from saleslens.sources.tables import read_table

CRLF = "\r\n"
RECORD_SCHEMA = "page_id bigint, headers string, address binary"
PAYLOAD_SCHEMA = "address binary, payload binary"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of ``data`` in upper-case base32, as WARC headers write it.

    Five hexadecimal digits are 20 bits, which are four base32 digits.
    """
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    """A stable URN for a page's record, a UUID made from its id."""
    digest = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit("none"))))
    parts = [F.substring(digest, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write one WARC record per page into the new archive ``folder``.

    Takes ``page_id``, ``url`` and ``html``. Among pages with equal payloads of at least
    ``min_bytes`` bytes, the one with the largest page_id is the response and the others are
    revisits that refer to it. Smaller payloads are always responses.

    A null html is an empty payload and a null url an empty target. Rows that repeat the largest
    page_id are all responses. A null page_id ranks below every other. Other columns are ignored.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    facts = pages.select(
        "page_id",
        F.translate(F.coalesce("url", F.lit("")), CRLF, "").alias("url"),
        F.unhex(F.sha2(payload, 256)).alias("address"),
        base32_sha1(payload).alias("digest"),
        F.octet_length(payload).cast("bigint").alias("bytes"),
    )
    newest = facts.groupBy(F.col("address").alias("of")).agg(F.max("page_id").alias("newest"))
    paired = facts.join(newest, facts["address"] == newest["of"])
    revisit = (F.col("bytes") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("newest"))
    kind = F.when(revisit, "revisit").otherwise("response")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("newest")))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))),
    ]
    headers = F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF))
    paired.select("page_id", headers.alias("headers"), "address").write.parquet(f"{folder}/records")
    # Copies of a payload collapse within each task before anything is shuffled.
    pages.select(F.unhex(F.sha2(payload, 256)).alias("address"), payload.alias("payload")).groupBy("address").agg(
        F.first("payload").alias("payload")
    ).write.parquet(f"{folder}/payloads")


def header_field(name: str) -> Column:
    """The value of a named header field, null where the record lacks it."""
    return F.nullif(F.regexp_extract("headers", f"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads. Reading fails if one no longer matches its address."""
    stored = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{folder}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("address")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("address")))
    return stored.select("address", F.when(intact, F.col("payload")).otherwise(damaged.cast("binary")).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as it was written: page_id, headers and the full payload, revisits included."""
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/records")
    return records.join(read_payloads(spark, folder), "address").select("page_id", "headers", "payload")


def export_warc(spark: SparkSession, folder: str, target: str) -> None:
    """Write the archive as plain WARC files. Revisit records carry no payload."""
    body = F.when(header_field("WARC-Type") == "revisit", F.lit("")).otherwise(F.decode("payload", "UTF-8"))
    records = read_records(spark, folder).select(F.concat("headers", body).alias("value"))
    records.write.option("lineSep", CRLF + CRLF).text(target)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, read back: payload size and digest, record type and what it refers to.

    Sizes and digests are taken from the stored bytes, once per payload. ``refers_to`` is the
    page_id of the response, found through the record id in the revisit's header.
    """
    payloads = read_payloads(spark, folder).select(
        "address", F.octet_length("payload").cast("bigint").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/records").select(
        "page_id",
        "address",
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Record-ID").alias("id"),
        header_field("WARC-Refers-To").alias("refers"),
    )
    responses = records.where("record_type = 'response'").groupBy("id").agg(F.max("page_id").alias("refers_to"))
    return (
        records.drop("id")
        .join(payloads, "address")
        .join(responses, F.col("refers") == F.col("id"), "left")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archive."""
    folder = shared_output_dir(spark, "web-archive")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_index(spark, folder)
