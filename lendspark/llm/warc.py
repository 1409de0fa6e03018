"""WARC archives in which repeated payloads are stored once.

Payloads are compared by shuffling record headers, and revisits are written from headers
alone. The page with the largest
id keeps a payload as its ``response``; every other page with the same payload becomes a
``revisit`` record that points to it. Records get fresh headers and are written by Spark as
gzip files, so archives can lie wherever Spark can write.
"""

from __future__ import annotations

import gzip
import io
import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.storage import stored
from lendspark.session import ship_package, work_dir
from lendspark.sources.tables import read_table

#: Payloads of fewer bytes are stored again instead of being referred to.
LEAST_SHARED_BYTES = 0
#: Mean size of an archive before compression, and of a record's headers.
FILE_BYTES, HEADER_BYTES = 1 << 27, 500
#: Groups in which the pages of one payload are gathered.
SALTS = 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD_SCHEMA = ("page_id long, record_type string, refers_to long, target_uri string, "
                 "payload_digest string, payload_bytes long")


def base32_sha1(value: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers carry it."""
    digest = F.sha1(value)
    # Five hexadecimal digits are four of base 32; conv() writes these as 0-9 and A-V.
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(pages: DataFrame) -> DataFrame:
    """Every page's id and address with its payload."""
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("payload"))


def resolved(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> tuple[DataFrame, DataFrame]:
    """The headers of all pages, with the ``original`` that each revisits or NULL, and the
    responses among the pages with their payloads.

    Headers meet by payload digest. A digest that much of the table shares is gathered in
    salted groups first, and its original goes back to each of them. Payloads are only
    dealt by page, to leave out those that are stored elsewhere.
    """
    content, salt = F.sha2("payload", 256), F.pmod(F.xxhash64("page_id"), F.lit(SALTS))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page")
    mark = F.xxhash64("payload").alias("mark")  # tells apart the payloads of one page
    headers = stored(_header(pages).select(
        "page_id", "url", content.alias("content"), base32_sha1(F.col("payload")).alias("digest"), page, mark,
        F.octet_length("payload").alias("bytes"), salt.alias("salt")), "page-headers")
    known = headers.where(F.col("bytes") >= least_bytes)
    originals = (known.groupBy("content", "salt").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                 .groupBy("content").agg(F.max("original").alias("original"), F.sum("n").alias("n"), F.collect_list("salt").alias("salts"))
                 .where("n > 1").select("content", "original", F.explode("salts").alias("salt")))
    headers = headers.join(originals, ["content", "salt"], "left").withColumn(
        "original", F.when((F.col("bytes") >= least_bytes) & ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")))
    kept_here = headers.where("original IS NULL").select("page", "mark", "digest").distinct()
    responses = (_header(pages).select("*", page, mark).join(kept_here, ["page", "mark"])
                 .select("page_id", "url", "payload", "digest"))
    return headers.select("page_id", "url", "digest", "bytes", "original"), responses


def _record(archive: str) -> Column:
    """The text of one WARC record, without the two line ends that close it."""
    name = lambda page: F.concat(F.lit(f"<urn:page:{archive}:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    header = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    revisit = F.col("original").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    return F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name(F.col("page_id"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")),
        F.when(revisit, F.concat(header("WARC-Refers-To", name(F.col("original"))),
                                 header("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write one record for every row of ``pages`` to gzip files in the new folder ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``. A NULL payload is empty. Rows that
    repeat the id of a payload's original are responses as well.
    """
    archive = re.sub(r"\W", "", path.rsplit("/", 1)[-1])
    headers, responses = resolved(pages, least_bytes)
    revisits = headers.where("original IS NOT NULL").select("page_id", "url", F.lit("").alias("payload"), "digest", "original")
    mean_bytes = headers.agg(F.avg("bytes")).first()[0] or 0
    records = responses.withColumn("original", F.lit(None).cast("long")).unionByName(revisits)
    (records.select(_record(archive).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", int(FILE_BYTES / (mean_bytes + HEADER_BYTES))).text(path))


def parse(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each WARC record of a stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # line ends between records
        headers = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            headers[key.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _page(name: str | None) -> int | None:
    number = (name or "").rstrip(">").rpartition(":")[2]
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``, one row each; digest and size are those of the payload
    as read, and for a revisit the digest of its header and no size."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found = []
                for headers, block in parse(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    digest, size = headers.get("warc-payload-digest", "").removeprefix("sha1:"), None
                    if headers["warc-type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        digest, size = b32encode(sha1(payload).digest()).decode(), len(payload)
                    found.append((_page(headers["warc-record-id"]), headers["warc-type"], _page(headers.get("warc-refers-to")),
                                  headers.get("warc-target-uri"), digest, size))
                columns = zip(*found, strict=True) if found else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)

    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(records, RECORD_SCHEMA)


def resolve(records: DataFrame) -> DataFrame:
    """``records`` with the payload size of each revisit taken from the response it names."""
    originals = (records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
                 .agg(F.first("payload_bytes").alias("original_bytes")))
    return (records.join(originals, ["refers_to", "payload_digest"], "left")
            .select("page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to"))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to archives with repeated payloads stored once, and read back."""
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return resolve(read_archives(spark, path))
