"""Web archives (WARC 1.1) in which a payload is stored once and repeated captures refer to it.

Records are decided on by their headers: these are shuffled by payload digest,
and each payload moves once, to the archive that it is written to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.sources.tables import materialize, new_work_dir, read_table

#: Bytes of payload per archive file, about.
ARCHIVE_BYTES = 32 << 20
#: Payloads smaller than this are stored with every capture.
LEAST_REVISIT_BYTES = 0

_END = "\r\n"
_RECORD_END = _END * 2
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(content: Column) -> Column:
    """SHA-1 in base 32, the usual form of payload digests."""
    digest = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def capture_headers(
    pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = LEAST_REVISIT_BYTES
) -> DataFrame:
    """``id``, ``digest`` and ``original`` of each capture.

    The original is the largest id with an equal payload, if that has
    ``least_bytes`` or more, and else the capture itself.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    headers = pages.select(
        F.col(id_col).cast("long").alias("id"), base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")
    ).filter("id IS NOT NULL")
    headers = materialize(headers.distinct(), "capture-headers")
    originals = headers.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("id").alias("original"))
    return headers.join(originals, "digest", "left").withColumn("original", F.coalesce("original", "id"))


def _record(
    kind: Column, capture: Column, original: Column, url: Column, digest: Column, payload: Column, date: str
) -> Column:
    """The text of a WARC record up to its closing line ends."""
    revisit = kind == "revisit"
    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length(payload).cast("string"),
        F.lit(_RECORD_END),
        F.when(revisit, "").otherwise(payload),
    )
    # Characters that would end or break a header line are written as in any URL.
    safe_url = F.regexp_replace(F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A"), " ", "%20")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.format_string("WARC-Record-ID: <urn:capture:%d>", capture),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), safe_url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.when(revisit, f"WARC-Profile: {_SAME_PAYLOAD}"),
        F.when(revisit, F.format_string("WARC-Refers-To: <urn:capture:%d>", original)),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(answer).cast("string")),
    ]
    return F.concat(F.concat_ws(_END, *lines), F.lit(_RECORD_END), answer)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = LEAST_REVISIT_BYTES,
) -> None:
    """Write one record per capture to compressed archives in the new folder ``path``.

    Of captures with equal payloads the one with the largest id becomes a
    response, the others revisits of it. A missing payload is empty and a missing
    URL leaves its header out. Rows without an id are left out, and repeated rows
    give repeated records. An empty table gives archives without a record.
    """
    headers = capture_headers(pages, id_col, payload_col, least_bytes)
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    captures = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")
    )
    total = captures.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    files = 1 + total // ARCHIVE_BYTES
    captures = captures.withColumn("digest", base32_sha1(F.col("payload")))
    placed = captures.repartition(files, "id", "digest").join(headers.repartition(files, "id", "digest"), ["id", "digest"])
    kind = F.when(F.col("id") == F.col("original"), "response").otherwise("revisit")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = _record(kind, F.col("id"), F.col("original"), F.col("url"), F.col("digest"), F.col("payload"), date)
    # The text writer ends each row with the line ends that close a WARC record.
    placed.select(record).write.option("lineSep", _RECORD_END).option("compression", "gzip").text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split(_END)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, content[start:at]
        at += 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``type``, ``digest``, ``bytes`` and ``refers_to`` of each record, with revisits resolved.

    Digest and size of a response are taken from its payload; one that does not
    match its header stops the job. A revisit has the size of the response that
    it refers to.
    """

    def number(urn: str | None) -> int | None:
        return int(urn.strip("<>").rpartition(":")[2]) if urn else None

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in parse_archive(gzip.decompress(content)):
                    digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), None
                    if headers["warc-type"] == "response":
                        payload = memoryview(block)[block.index(b"\r\n\r\n") + 4 :]
                        size = len(payload)
                        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
                    own, other = number(headers["warc-record-id"]), number(headers.get("warc-refers-to"))
                    rows.append((own, headers["warc-type"], digest, size, other))
                table = pd.DataFrame(rows, columns=["id", "type", "digest", "bytes", "refers_to"])
                yield table.astype({"bytes": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    schema = "id long, type string, digest string, bytes long, refers_to long"
    records = materialize(files.mapInPandas(parse, schema), "archive-headers")
    responses = records.filter("type = 'response'")
    originals = responses.select(F.col("id").alias("refers_to"), F.col("bytes").alias("original_bytes")).distinct()
    resolved = records.filter("type = 'revisit'").join(originals, "refers_to", "left")
    columns = ["id", "type", "digest", "bytes", "refers_to"]
    resolved = resolved.withColumn("bytes", F.col("original_bytes"))
    return responses.select(columns).union(resolved.select(columns))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once, and list the records as read back."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        F.col("id").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )
