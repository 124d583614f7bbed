"""Web archives (WARC 1.1) in which repeated payloads are stored once.

Records that carry a payload seen elsewhere become revisit records, which name the original.
Archives are written by Spark's text writer: a record is text that ends with two line breaks, the
writer's separator. So commits, retries and compression are Spark's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.llm.common import stored
from fusewatch.session import ship_package, work_folder
from fusewatch.sources.tables import read_table

END = "\r\n"
#: Rows per archive file, at most. A file is read back by one task.
FILE_ROWS = 2_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of ``payload``: five hex digits make four base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``digest, size`` and ``original`` to pages (``page_id, url, html``).

    Of equal payloads of at least ``least_bytes`` bytes, the page with the largest id is the
    original; it and smaller payloads have NULL there. Only digests are shuffled to find
    originals. NULL html is an empty payload.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", body.alias("html"), base32_sha1(body.cast("binary")).alias("digest"),
                         F.octet_length(body).cast("long").alias("size"))
    repeated = stored(pages.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"), "digests")
    out = pages.join(repeated, "digest", "left")
    return out.withColumn("original", F.when(F.col("latest") != F.col("page_id"), F.col("latest"))).drop("latest")


def records(resolved: DataFrame, date: str = "2026-03-02T00:00:00Z") -> DataFrame:
    """One WARC record per row as ``value``, without its closing line breaks.

    Line breaks and other white space in a URL are percent-encoded, since they would end the header.
    """
    url = F.coalesce("url", F.lit(""))
    for mark, code in ((" ", "%20"), ("\t", "%09"), ("\r", "%0D"), ("\n", "%0A")):
        url = F.replace(url, F.lit(mark), F.lit(code))
    revisit = F.col("original").isNotNull()
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
             F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), url),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "original", F.lit(">"))),
             F.when(revisit, F.lit(f"WARC-Profile: {REVISIT}")),
             F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")))]
    return resolved.select(F.concat(F.concat_ws(END, *lines), F.lit(END * 2),
                                    F.when(revisit, "").otherwise(F.col("html"))).alias("value"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write deduplicated archives of ``pages`` to the new folder ``path``."""
    (records(resolve(pages, least_bytes)).write.option("lineSep", END * 2)
     .option("maxRecordsPerFile", FILE_ROWS).option("compression", "gzip").text(path))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import gzip

    names = ["page_id", "url", "record_type", "digest", "refers_to", "size", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            data, at, rows = gzip.decompress(content.as_py()), 0, []
            while at < len(data):
                body = data.index(b"\r\n\r\n", at) + 4
                head = dict(x.split(": ", 1) for x in data[at:body - 4].decode().split(END)[1:])
                size = int(head["Content-Length"])
                number = [int(head[k][10:-1]) if k in head else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                rows.append((number[0], head["WARC-Target-URI"], head["WARC-Type"],
                             head["WARC-Payload-Digest"][5:], number[1], size, data[body:body + size]))
                at = body + size + 4
                if len(rows) == 500 or at >= len(data):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives in ``path``: ``page_id, url, record_type, digest, refers_to, size, payload``.

    Revisit records have an empty payload; join them on ``refers_to`` to get the original's.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(_parsed, "page_id long, url string, record_type string, digest string,"
                                     " refers_to long, size long, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to deduplicated archives, read them back and resolve the revisits."""
    path = work_folder(spark, "llm-archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    found = read_archives(spark, path).select(
        "page_id", "record_type", "refers_to", F.when(F.col("record_type") == "response", F.col("size")).alias("own"),
        F.when(F.col("record_type") == "response", base32_sha1(F.col("payload"))).otherwise(F.col("digest"))
        .alias("payload_digest"))
    originals = found.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("own").alias("referred"))
    return found.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("own", "referred").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
