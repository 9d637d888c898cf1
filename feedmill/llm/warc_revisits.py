"""WARC archives in which repeated payloads are stored once.

Headers of all pages (id, digest, size) are shuffled by payload digest; the
page with the smallest id keeps the payload and the others become revisit
records that refer to it.  The archives are written anew with fresh headers,
through Spark's text writer: a record's text ends in two line breaks, which is
just what WARC puts between records.  Files are gzip-compressed as a whole.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.common import read_table, run_dir, text_of

# Payload bytes in one archive, about; pages are dealt to archives by hash.
ARCHIVE_BYTES = 32 << 20

# Digits that Spark's conv writes in base 32, and those of RFC 4648.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers write it: 4 times 40 bits make 8 digits each."""
    sha = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(sha, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), CONV_DIGITS, BASE32)


def record_id(page: Column) -> Column:
    md5 = F.md5(F.concat(F.lit("page "), F.coalesce(page.cast("string"), F.lit("none"))))
    parts = [F.substring(md5, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def revisits(headers: DataFrame, least: int = 0) -> DataFrame:
    """Pages whose payload an earlier page holds: digest, page and original.

    Only payloads of at least ``least`` bytes are shared.
    """
    firsts = (
        headers.where(F.col("bytes") >= least).groupBy("digest")
        .agg(F.min("page").alias("original"), F.min_by("url", "page").alias("original_url"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1").drop("pages")
    )
    return headers.select("digest", "page").distinct().join(firsts, "digest").where(~F.col("page").eqNullSafe(F.col("original")))


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing when the value is NULL; line breaks in it are escaped."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(BREAK)), F.lit(""))


def write_archives(
    pages: DataFrame, folder: str, date: str, least: int = 0,
    id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> None:
    """Write one record for every page; ``date`` (ISO 8601, UTC) is the date of all records.

    NULL payloads count as empty.  Without an id a page is never an original.
    Rows that repeat the id and payload of an original are responses too.  An
    empty table gives an archive without records.
    """
    payload = text_of(payload_col)
    base = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    base = base.withColumns({"digest": payload_digest(F.col("payload")), "bytes": F.octet_length("payload").cast("bigint")})
    headers = base.select("page", "url", "digest", "bytes")
    again = revisits(headers, least).select(
        F.concat_ws(" ", "digest", F.coalesce(F.col("page").cast("string"), F.lit("none"))).alias("key"), "original", "original_url"
    )
    total = headers.agg(F.sum("bytes")).first()[0] or 0
    dealt = base.withColumn("key", F.concat_ws(" ", "digest", F.coalesce(F.col("page").cast("string"), F.lit("none"))))
    rows = dealt.repartition(total // ARCHIVE_BYTES + 1, "key").join(again, "key", "left")
    is_revisit = F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("bytes").cast("string"), F.lit(BREAK * 2))
    block = F.when(is_revisit, http).otherwise(F.concat(http, "payload"))
    original = lambda value: F.when(is_revisit, value)
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        _line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", record_id(F.col("page"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Profile", original(F.lit(PROFILE))),
        _line("WARC-Refers-To", original(record_id(F.col("original")))),
        _line("WARC-Refers-To-Target-URI", original(F.col("original_url"))),
        _line("WARC-Refers-To-Date", original(F.lit(date))),
        _line("Page-ID", F.col("page")),
        _line("Refers-To-Page-ID", F.col("original")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(block)),
        F.lit(BREAK), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(folder)


def parse_archive(data: bytes):
    """Records of a gzip-compressed archive as (headers, block); lengths decide where they end."""
    unzip, held = zlib.decompressobj(wbits=31), bytearray()
    at = 0

    def fill(upto: int) -> bool:
        nonlocal at
        while len(held) < upto and not unzip.eof and (at < len(data) or unzip.unconsumed_tail):
            part = unzip.unconsumed_tail or data[at : at + (1 << 16)]
            at += 0 if unzip.unconsumed_tail else len(part)
            held.extend(unzip.decompress(part, 1 << 20))
        return len(held) >= upto

    while fill(1):
        end = -1
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill(len(held) + 1):
                raise ValueError("an archive ends inside a record's headers")
        lines = held[:end].decode("utf-8").split(BREAK)
        headers = dict(line.split(": ", 1) for line in lines[1:])
        size = int(headers["Content-Length"])
        if not fill(end + 4 + size + 4):
            raise ValueError("an archive ends inside a record")
        yield headers, bytes(held[end + 4 : end + 4 + size])
        del held[: end + 8 + size]


def read_archives(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Every record of the archives: page_id, url, payload_bytes, payload_digest, record_type,
    refers_to and payload (NULL for revisits)."""
    files = spark.read.format("binaryFile").load(folder).select("content")

    def run(batches):
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, block in parse_archive(content.as_buffer().to_pybytes()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    full = headers["WARC-Type"] == "response"
                    if full and len(payload) != length:
                        raise ValueError(f"page {headers.get('Page-ID')}: the payload has {len(payload)} bytes, not {length}")
                    rows.append((headers.get("Page-ID"), headers.get("WARC-Target-URI"), length, headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"], headers.get("Refers-To-Page-ID"), payload if full else None))
                    size += len(payload)
                    if size > 1 << 23:
                        yield _batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, names)

    kinds = "page_id string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, payload binary"
    return files.mapInArrow(run, kinds).withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as deduplicated archives, then read every record back."""
    folder = f"{run_dir(spark, 'warc')}/archives"
    date = spark.sql("select date_format(to_utc_timestamp(now(), current_timezone()), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    write_archives(read_table(spark, tables_dir, "pages"), folder, date)
    return read_archives(spark, folder).drop("url", "payload")
