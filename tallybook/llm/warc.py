"""Write web pages as WARC archives and read archives as a table of chunks.

Equal payloads are stored once: the page with the largest id is a ``response``
record, the others are ``revisit`` records that refer to it. Archives are read
as a stream of lines. A payload becomes rows of at most ``chunk_bytes``, each with
the digest of everything up to its end, so no task holds a whole record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.common import new_path, sized, stored

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"
CHUNK_BYTES = 1 << 20
LINE_BYTES = 1 << 26  # a longer header line is not WARC
CHUNKS = ("record_id string, record_type string, refers_to string, uri string, chunk_no int, data binary, "
          "payload_bytes long, payload_digest string, is_last boolean")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary column as 32 upper-case base-32 digits."""
    hexed = F.sha1(data)
    groups = [F.conv(F.substring(hexed, 1 + 5 * g, 5), 16, 10).cast("int") for g in range(8)]
    return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(g, shift).bitwiseAND(31) + 1, F.lit(1))
                      for g in groups for shift in (15, 10, 5, 0)])


def repeated_payloads(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``digest``, ``refers_to`` for pages whose payload a larger page id also has.

    Payloads under ``least_bytes`` are never referred to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = stored(pages.where(F.length(payload) >= least_bytes).select("page_id", base32_sha1(payload).alias("digest")), "digests")
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(last.drop("n"), "digest").where("page_id <> refers_to").distinct()


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``page_id``, ``url``, ``html`` rows as gzipped WARC 1.1 files in a new folder.

    A null payload is empty. Line breaks in a URL are dropped; a null URL gives no
    target field. Other columns are ignored. Rows that repeat a ``page_id`` are records of
    their own with the same record id; if they repeat its payload too, all of them hold it
    or all refer to the same page. A table without rows gives archives without records.
    """
    repeats = sized(stored(repeated_payloads(pages, least_bytes), "revisits"))
    html = F.coalesce("html", F.lit(""))
    rows = (pages.select("page_id", "url", html.alias("html"), base32_sha1(F.encode(html, "UTF-8")).alias("digest"))
            .join(repeats, ["page_id", "digest"], "left"))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    def field(key: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{key}: "), value, F.lit(CRLF)), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF),
                    field("Content-Length", F.octet_length("html").cast("string")), F.lit(CRLF))
    body = F.when(F.col("refers_to").isNull(), F.col("html")).otherwise("")
    head = F.concat(
        F.lit("WARC/1.1" + CRLF),
        field("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        field("WARC-Record-ID", name("page_id")),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Refers-To", name("refers_to")),
        field("WARC-Profile", F.when(F.col("refers_to").isNotNull(),
                                     "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit(CRLF))
    # The writer ends each record with the two line breaks that part records.
    rows.select(F.concat(head, http, body).alias("value")).write.options(compression="gzip", lineSep=CRLF * 2).text(path)


def header_fields(archive: BinaryIO, size: int | None = None) -> tuple[dict[str, str], int]:
    """The fields up to the next empty line, with lower-case names, and the bytes read.

    The first line, which has the version or status, is no field. At most ``size`` bytes are read.
    """
    lines, read = [], 0
    while size is None or read < size:
        line = archive.readline(LINE_BYTES if size is None else min(LINE_BYTES, size - read))
        read += len(line)
        if not line.strip() and (lines or not line or size is not None):
            break
        if len(line) == LINE_BYTES:
            raise ValueError(f"a header line has over {LINE_BYTES} bytes")
        if line.strip():
            lines.append(line.decode("utf-8", "replace"))
    pairs = (line.partition(":") for line in lines[1:])
    return {key.strip().lower(): value.strip() for key, _, value in pairs}, read


def chunks_of(archive: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` of an unpacked archive, read one chunk at a time."""
    while True:
        fields, _ = header_fields(archive)
        if not fields:
            return
        left = int(fields.get("content-length", 0))
        declared: dict[str, str] = {}
        if fields.get("content-type", "").startswith("application/http"):
            declared, read = header_fields(archive, left)
            left -= read
        revisit = fields["warc-type"] == "revisit"  # the payload itself is in the record referred to
        digest, size, chunk_no = hashlib.sha1(), 0, 0
        while left or not chunk_no:
            data = archive.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"the archive ends inside record {fields.get('warc-record-id')}")
            digest.update(data)
            size, left = size + len(data), left - len(data)
            if revisit:
                total = int(declared["content-length"]) if "content-length" in declared else None
                code = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            else:
                total, code = size, base64.b32encode(digest.digest()).decode()
            yield (fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-refers-to"),
                   fields.get("warc-target-uri"), chunk_no, data, total, code, not left)
            chunk_no += 1


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of gzipped WARC files, as rows of at most ``chunk_bytes`` of payload.

    ``payload_bytes`` and ``payload_digest`` are over the payload up to the end of the
    chunk; the row with ``is_last`` has them for the whole. An empty payload is one
    empty chunk. A revisit has the size and digest that it declares. The archives must
    be in storage that ``pyarrow.fs`` can open: shared folders, HDFS, S3 or GCS.
    """

    def parse(batches: Iterator) -> Iterator:
        from pyarrow import fs

        for batch in batches:
            for url in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", url), safe="/:@"))
                with store.open_input_stream(name, compression=None) as packed, gzip.GzipFile(fileobj=packed) as archive:
                    out: list[tuple] = []
                    held = 0
                    for chunk in chunks_of(archive, chunk_bytes):
                        out.append(chunk)
                        held += len(chunk[5])
                        if held >= 4 * CHUNK_BYTES or len(out) >= 1000:
                            yield table(out)
                            out, held = [], 0
                    if out:
                        yield table(out)

    def table(rows: list[tuple]):
        import pyarrow as pa

        kinds = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [column.split()[0] for column in CHUNKS.split(", ")]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    # Only the names are read here: Spark deals the files out by their size.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path")
    return files.mapInArrow(parse, CHUNKS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``pages`` table as WARC archives and list the records read back."""
    path = new_path(spark, "warc")
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, "([0-9-]+)>$", 1)

    return (read_chunks(spark, path).where("is_last")
            .select(page("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.when(F.col("refers_to").isNotNull(), page("refers_to")).cast("long").alias("refers_to")))
