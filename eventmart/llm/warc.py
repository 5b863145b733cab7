"""Write web pages to WARC archives with deduplicated payloads, and list archive contents."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.documents import bind_once
from eventmart.llm.warc_source import read_warc, write_warc
from eventmart.operators.joins import materialize_lookup, skew_join
from eventmart.session import materialize

PAGE_ID_HEADER = "Page-ID"
HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"

# WARC profile URI for a revisit whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record with a UTF-8 payload per (``page_id``, ``url``, ``html``) row.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id becomes a ``response`` and the rest become ``revisit`` records that reference it.
    Duplicates are found by grouping on digests rather than full payloads.

    Null HTML becomes an empty payload, and long pages are not truncated. A null or empty URL
    becomes ``about:blank``. Null ids sort first, and all rows that tie for the largest id are
    responses. Other columns are ignored, and empty input produces an empty directory.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )
    duplicates = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = F.expr(
        "response_id IS NOT NULL AND page_id IS DISTINCT FROM response_id"
    )
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.when(F.trim("url") != "", F.col("url")).otherwise(
            "about:blank"
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1("payload")),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD),
        "WARC-Refers-To": F.when(is_revisit, _record_id("response_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
    }
    records = hashed_pages.join(
        materialize_lookup(duplicates.drop("copies")), "content", "left"
    ).select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.lit(HTTP_HEADERS).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, output_dir)


def archive_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per response or revisit, with the size and digest of the stored payload.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (for a revisit, its response's page id), ``target_uri``, and ``is_intact``
    (whether the payload was found and matches the digest declared in the record's header).
    """
    header_cols = (
        "record_type",
        "record_id",
        "refers_to",
        "target_uri",
        "payload_digest",
        "headers",
    )
    common_cols = (
        F.col("headers")[PAGE_ID_HEADER].try_cast("long").alias("page_id"),
        "record_type",
        "target_uri",
        F.col("payload_digest").alias("declared"),
    )
    responses = materialize(
        read_warc(spark, archive_dir, [*header_cols, "payload"])
        .where("record_type = 'response'")
        .select(
            *common_cols,
            "record_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            base32_sha1("payload").alias("payload_digest"),
        )
    )
    response_lookup = responses.select(
        "record_id",
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = (
        read_warc(spark, archive_dir, header_cols)
        .where("record_type = 'revisit'")
        .select(*common_cols, F.col("refers_to").alias("record_id"))
    )
    resolved_revisits = skew_join(
        revisits, response_lookup.distinct(), ["record_id"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "target_uri",
        F.expr("(declared = 'sha1:' || payload_digest) IS TRUE").alias("is_intact"),
    )


def base32_sha1(column: str) -> Column:
    """Return a binary column's SHA-1 in uppercase Base32 (eight digits per ten hex digits)."""

    def hex_to_radix32(digest: Column) -> Column:
        parts = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    return F.translate(
        bind_once(F.sha1(column), hex_to_radix32), RADIX_DIGITS, BASE32_DIGITS
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID so that a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat_ws(":", page_id_col, F.hex("content")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
