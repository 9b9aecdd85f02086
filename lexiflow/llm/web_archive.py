"""Web archives (WARC 1.1) that store each payload once.

Headers alone are shuffled by payload digest to find the first record of each payload.  That one is written as a
response, all others as revisits that name it.  Spark's text writer makes the files: a record is one value, and the
line separator is the blank line that ends it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.session import run_folder

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_EOL = "\r\n"


def base32(hexadecimal: Column) -> Column:
    """A SHA-1 of 40 hexadecimal digits as 32 base32 digits: five of the former make four of the latter."""
    digits = []
    for group in range(8):
        value = F.conv(F.substring(hexadecimal, 5 * group + 1, 5), 16, 10).cast("int")
        digits += [F.substring(F.lit(_BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*digits)


def _uuid(row: Column) -> Column:
    digits = F.md5(F.concat(F.lit("record "), row.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(digits, at, n) for at, n in (
        (1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> None:
    """Writes one record per row of ``pages`` into gzipped archives in ``folder``.

    Of records with equal payloads of at least ``least_bytes`` bytes, that with the smallest id (null last) is the
    response.  The others revisit it, also rows that repeat its id.  A null payload is empty.  Control characters
    and spaces in a url are percent-encoded, so that they can't end a header.
    """
    spark = pages.sparkSession
    work = run_folder(spark, "archive")
    numbered = pages.select(F.col(id_column).cast("long").alias("page_id"), F.coalesce(url_column, F.lit("")).alias("url"),
                            F.coalesce(html_column, F.lit("")).alias("html"), F.monotonically_increasing_id().alias("row"))
    numbered.write.parquet(f"{work}/pages")
    numbered = spark.read.parquet(f"{work}/pages")
    size = F.octet_length("html")
    headers = numbered.where(size >= least_bytes).select("page_id", "row", F.sha2("html", 256).alias("digest"))
    (headers.groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row")).alias("first"),
                                   F.count("*").alias("n"))
     .where("n > 1").select("digest", F.col("first.page_id").alias("first_id"), F.col("first.row").alias("first_row"))
     .write.parquet(f"{work}/originals"))
    # Read back, the originals have no partitioning of their own, so the join can split a very common payload.
    originals = spark.read.parquet(f"{work}/originals")
    revisits = (headers.join(originals, "digest").where("row <> first_row")
                .select("row", "first_id", "first_row"))
    records = numbered.join(revisits, "row", "left")
    again = F.col("first_row").isNotNull()
    url = F.col("url")
    for code in (*range(33), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}Content-Length: "),
                    size.cast("string"), F.lit(_EOL * 2))
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))

    def header(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(_EOL))).otherwise("")

    head = F.concat(
        F.lit(f"WARC/1.1{_EOL}"), header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", _uuid(F.col("row"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", url), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.sha1("html")))),
        header("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("WARC-Refers-To", F.when(again, _uuid(F.col("first_row")))),
        header("X-Page-ID", F.col("page_id").cast("string")), header("X-Refers-To-Page-ID", F.col("first_id").cast("string")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")))
    (records.select(F.concat(head, F.lit(_EOL), block, F.lit(_EOL)).alias("value"))
     .write.option("lineSep", _EOL).option("compression", "gzip").text(folder))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the next blank one, names in lower case."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def records_of(content: bytes) -> Iterator[dict]:
    """The records of one gzipped archive, read one after another by their stated lengths."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"a record starts with its version, not {version[:40]!r}")
            head = _headers(stream)
            block = io.BytesIO(stream.read(int(head["content-length"])))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {head['warc-record-id']} is longer than it states")
            block.readline()
            http, payload, kind = _headers(block), block.read(), head["warc-type"]
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            if kind == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                raise ValueError(f"the payload of record {head['warc-record-id']} doesn't match its digest")
            number = lambda name: int(head[name]) if name in head else None
            yield {"page_id": number("x-page-id"), "url": head.get("warc-target-uri"), "record_type": kind,
                   "payload_bytes": int(http["content-length"]), "payload_digest": digest,
                   "refers_to": number("x-refers-to-page-id"), "payload": payload if kind == "response" else None}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``; every response is checked against its digest.

    Columns: ``page_id, url, record_type, payload_bytes, payload_digest, refers_to`` and, with ``payloads``, the bytes.
    """
    schema = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
              + ", payload binary" * payloads)
    names = [part.split()[0] for part in schema.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for record in records_of(content):
                    rows.append([record[name] for name in names])
                    size += record["payload_bytes"] * payloads + 200
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInPandas(parse, schema)
