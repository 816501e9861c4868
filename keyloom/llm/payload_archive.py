"""Content-addressed web archive: payload bytes stored once, record headers apart.

``store`` writes two Parquet folders: ``payloads`` (SHA-256 digest and bytes, one row per
distinct payload) and ``headers`` (record key, exact header text, digest).  ``restore``
joins them again; it digests the stored bytes anew, so a damaged payload shows.

``page_records`` writes the WARC headers of crawled pages: among equal payloads of at
least ``least_bytes`` the one with the smallest page id is the response and the others
revisit it.  A null page counts as an empty payload; a null id sorts last.  Repeated rows
are records of their own: one may be the response, its copies revisit it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digested(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """page_id, url, payload and its digest and size; other columns are left out."""
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    return pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("bytes")
    )


def _line(name: str, value) -> F.Column:
    """A header line; none if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def page_records(pages: DataFrame, date: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """One row per page: page_id, header, digest.  ``pages`` comes from ``digested``.

    Only ids and digests are shuffled.  Equal rows travel as one row with a count, and each
    digest's response is a minimum, so a page copied a billion times is no hot group.
    """
    rows = pages.groupBy("page_id", "url", "digest", "bytes").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")
    first = (
        rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min(order).alias("first"))
    )
    each = (
        rows.join(first, "digest", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .withColumn(
            "revisit",
            F.col("first").isNotNull() & ~(order.eqNullSafe(F.col("first")) & (F.col("copy") == 1)),
        )
    )
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")))
    copy = F.when(F.col("copy") > 1, F.concat(F.lit(":"), F.col("copy").cast("string"))).otherwise("")
    refers = F.coalesce(F.col("first.page_id").cast("string"), F.lit("none"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(name, copy, F.lit(">"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", "")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Refers-To", F.when(F.col("revisit"), F.concat(F.lit("<urn:page:"), refers, F.lit(">")))),
        _line("WARC-Profile", F.when(F.col("revisit"), REVISIT_PROFILE)),
        _line("Content-Type", F.lit("text/html")),
        _line("Content-Length", F.when(F.col("revisit"), "0").otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"),
    )
    return each.select("page_id", header.alias("header"), "digest")


def store(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write records (any columns with a ``digest``) and each distinct payload once."""
    headers.write.parquet(f"{path}/headers")
    payloads.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")


def restore(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its header, full payload, and the payload's size and digest anew."""
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    return (
        spark.read.parquet(f"{path}/headers")
        .join(payloads, "digest", "left")
        .withColumn("intact", F.coalesce(F.col("payload_digest") == F.col("digest"), F.lit(False)))
    )


def header_value(name: str, header: str = "header") -> F.Column:
    """A header field of a record, null where it is absent."""
    value = F.regexp_extract(header, rf"(?m)^{name}: (.*)$", 1)
    return F.when(value != "", value)


def warc_bytes() -> F.Column:
    """The whole WARC record of a restored row; a revisit holds no payload of its own."""
    body = F.when(header_value("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))
