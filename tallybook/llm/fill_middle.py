"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two places between units: words with the white space before them, and
white space at the end. The places are found on the UTF-8 bytes, eight at a time as one
64-bit number. Arithmetic marks the last byte of every unit, the marks are counted for
each number and summed up, and a search in the sums leads to the number that holds the
wanted mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
ROWS_AT_ONCE = 256
EACH = np.uint64(0x0101010101010101)
LOW, HIGH = EACH * np.uint64(0x7F), EACH * np.uint64(0x80)


def white_space(numbers: np.ndarray) -> np.ndarray:
    """The top bit of every byte that is an ASCII white space character.

    Adding a constant to the lower seven bits carries into the top bit from a certain
    value on, and never into the next byte.
    """
    low = numbers & LOW
    from_tab, above_return = low + EACH * np.uint64(0x80 - 0x09), low + EACH * np.uint64(0x80 - 0x0E)
    not_space = (low ^ EACH * np.uint64(0x20)) + LOW
    return (from_tab & ~above_return | ~not_space) & ~numbers & HIGH


class Units:
    """Where the units of a UTF-8 text end."""

    def __init__(self, text: bytes):
        numbers = np.frombuffer(text + b" " * (8 - len(text) % 8), "<u8")
        white = white_space(numbers)
        after = white >> np.uint64(8)
        after[:-1] |= white[1:] << np.uint64(56)
        self.marks = ~white & HIGH & after
        self.sums = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)
        self.size = len(text)
        self.count = int(self.sums[-1]) + text[-1:].isspace()

    def end(self, units: int) -> int:
        """The number of bytes in the first ``units`` units."""
        if units == 0:
            return 0
        if units > self.sums[-1]:
            return self.size  # white space at the end
        at = int(np.searchsorted(self.sums, units))
        mark = int(self.marks[at])
        for _ in range(units - (int(self.sums[at - 1]) if at else 0) - 1):
            mark &= mark - 1
        return 8 * at + (mark & -mark).bit_length() // 8


def rearranged(doc_id: int | None, text: bytes, seed: int, percent: int, suffix_first: int) -> tuple:
    """Units, form, code points of prefix and middle, and the new text."""
    units = Units(text)
    draw = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, changed, order = (int(draw[at:at + 8], 16) for at in (0, 8, 16, 24))
    if not text or changed % 100 >= percent or any(mark.encode() in text for mark in MARKS):
        return units.count, "plain", None, None, text
    start, end = sorted(units.end(place % (units.count + 1)) for place in (first, second))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        form, parts = "spm", (b"<S>", suffix, b"<P>", prefix, b"<M>", middle)
    else:
        form, parts = "psm", (b"<P>", prefix, b"<S>", suffix, b"<M>", middle)
    return units.count, form, len(prefix.decode()), len(middle.decode()), b"".join(parts)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every row.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these with the
    suffix in front (``spm``, else ``psm``). ``seed`` and ``doc_id`` decide it, so reruns
    agree and repeated rows are treated alike. A null text is empty. Empty texts and
    texts that contain a mark stay as they are (``plain``). Uses ``doc_id`` and ``text`` only.
    """

    def rows(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.large_binary())
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = ids.slice(at, ROWS_AT_ONCE)
                found = [rearranged(i, t.as_buffer().to_pybytes() if t.is_valid else b"", seed, percent, suffix_first)
                         for i, t in zip(some.to_pylist(), texts.slice(at, ROWS_AT_ONCE))]
                n, form, prefix, middle, output = zip(*found)
                yield pa.record_batch([some, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                                       pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                                      ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one. Every mark stands in it once."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange the whole ``documents`` table; return digests of the new and the restored texts."""
    texts = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
