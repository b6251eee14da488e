"""Token ids of a corpus as Parquet files that can be read selectively.

One row per document, in ascending ``doc_id`` order over the files by name:
``doc_id``, ``start`` (ids before it in its file), ``n_tokens`` and ``ids``. Ids
are dictionary-encoded lists. Row groups are bounded and pages small and
indexed, so a reader can fetch lengths without ids, or the ids of a few documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.llm.common import new_path
from tallybook.llm.tokens import encoded, load_tokenizer, tokenizer_path

SCHEMA = "doc_id long, start long, n_tokens long, ids array<int>"
LAYOUT = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),  # holds every id of a 50,000-word vocabulary many times over
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode whole texts, end each with ``end_id`` and write them to a new folder.

    A null or empty text has the end id alone. Repeated ids stay as rows of their own.
    """
    definition = load_tokenizer(docs.sparkSession.sparkContext, tokenizer)
    end = end_id.to_bytes(4, "little")

    def rows(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        start = 0
        for batch, texts in encoded(batches, definition.value):
            # Some documents at a time, so that long texts do not pile up.
            for at in range(0, batch.num_rows, 256):
                ids = [t + end for _, t in zip(range(min(256, batch.num_rows - at)), texts)]
                ends = np.cumsum([0, *(len(t) // 4 for t in ids)])
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.record_batch([batch.column("doc_id").slice(at, len(ids)), pa.array(start + ends[:-1]), pa.array(np.diff(ends)),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "start", "n_tokens", "ids"])
                start += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(rows, SCHEMA).write.options(**LAYOUT).parquet(path)


def read_starts(spark: SparkSession, path: str) -> DataFrame:
    """Each file's name and the number of ids in all files before it."""
    files = (spark.read.schema(SCHEMA).parquet(path).select(F.col("_metadata.file_name").alias("file"), "n_tokens")
             .groupBy("file").agg(F.sum("n_tokens").alias("n")))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    table = spark.read.schema(SCHEMA).parquet(path).select(F.col("_metadata.file_name").alias("file"), "*")
    return (table.join(F.broadcast(read_starts(spark, path)), "file")  # a row for each file
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"))


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids, without the ids."""

    def digest(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            ids = batch.column("ids")
            raw, ends = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B"), ids.offsets.to_pylist()
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()),
                                   pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``documents`` table as token files, read them back and digest the ids."""
    path = new_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_path())
    return token_digests(read_tokens(spark, path))
