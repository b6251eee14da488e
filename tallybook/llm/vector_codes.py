"""Compress vectors to one code per part, with codebooks fitted on all of them.

Components become whole numbers and vectors are cut into equal parts. The parts at one
position share a codebook; every round assigns each part to its nearest entry and moves
the entries to the means of their parts. All arithmetic is on whole numbers.

Vectors are stored in chunks. Within a chunk, the parts at one position lie sorted along a
Hilbert curve in flat blocks, each with its bounding box and sum. In every round, distances
between box and entries leave a block a short list of entries that can be nearest to any of
its parts. With one entry left, the block counts as a whole by its sum; otherwise small
exact kernels compare its parts with the short list.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.common import sized, stored

CHUNK = 8192  # vectors; a stored row has one chunk
BLOCK = 32
LARGEST = 1 << 26  # whole components; squared distances then fit 64 bits
CHUNK_FILES = {"parquet.block.size": str(16 << 20), "compression": "zstd"}


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component."""
    numbers = np.floor(values.astype(np.float64) * scale)
    if numbers.size and np.abs(numbers).max() >= LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST // scale}")
    return numbers.astype(np.int64)


def check_lengths(lengths: np.ndarray, parts: int) -> None:
    if (lengths != lengths[0]).any() or lengths[0] % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of points along a Hilbert curve through their bounding box."""
    dims = points.shape[1]
    bits = max(1, min(8, 62 // dims))
    low = points.min(axis=0)
    span = max(1, int((points.max(axis=0) - low).max()) + 1)
    x = [((points[:, d] - low[d]) << bits) // span for d in range(min(dims, 62))]
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns of every level, the coarsest first
        below = level - 1
        for d in range(len(x)):
            on = (x[d] & level) > 0
            swap = np.where(on, 0, (x[0] ^ x[d]) & below)
            x[0] = np.where(on, x[0] ^ below, x[0] ^ swap)
            if d:
                x[d] = x[d] ^ swap
        level >>= 1
    for d in range(1, len(x)):
        x[d] = x[d] ^ x[d - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn = np.where(x[-1] & level, turn ^ (level - 1), turn)
        level >>= 1
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(len(x)):
            key = key << 1 | ((x[d] ^ turn) >> bit & 1)
    return np.argsort(key, kind="stable")


class Blocks:
    """The parts of a chunk at one position: sorted points, block boxes and sums."""

    def __init__(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.size, self.width = points.shape
        short = -self.size % BLOCK
        self.points = np.concatenate([points, np.repeat(points[-1:], short, axis=0)]).reshape(-1, BLOCK, self.width)
        self.low, self.high, self.sums = low, high, sums
        self.counts = np.full(len(low), BLOCK)
        self.counts[-1] -= short

    def short_lists(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every block, the entries that may be nearest in front, in order, and their number.

        An entry is out if another is nearer to every corner of the box than it is to
        the box itself.
        """
        below, above = self.low[:, None] - book, book - self.high[:, None]
        near = (np.maximum(0, np.maximum(below, above)) ** 2).sum(axis=2)
        far = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        out = near > far.min(axis=1, keepdims=True)
        return np.argsort(out, axis=1, kind="stable"), (~out).sum(axis=1)

    def compared(self, book: np.ndarray, single: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Numbers of blocks with the entry and squared distance of each of their points.

        Blocks go together by the length of their short lists. Those with one entry
        are left out unless ``single``.
        """
        entries, lengths = self.short_lists(book)
        longest = 1
        while True:
            some = np.flatnonzero((lengths <= longest) & (lengths > longest // 2))
            if len(some) and (single or longest > 1):
                # Beyond a short list's end come entries that are farther, so they never win.
                own = entries[some, :longest]
                distance = np.zeros((len(some), BLOCK, own.shape[1]), np.int64)
                for d in range(self.width):
                    distance += (self.points[some, :, None, d] - book[own, d][:, None, :]) ** 2
                best = distance.argmin(axis=2)
                yield some, np.take_along_axis(own, best, axis=1), np.take_along_axis(distance, best[:, :, None], axis=2)[:, :, 0]
            if longest >= len(book):
                return
            longest *= 2

    def add_to(self, book: np.ndarray, totals: np.ndarray) -> None:
        """Add the sums (first columns) and the number (last one) of the points nearest to each entry."""
        entries, lengths = self.short_lists(book)
        alone = lengths == 1
        np.add.at(totals, entries[alone, 0], np.column_stack([self.sums, self.counts])[alone])
        for some, entry, _ in self.compared(book, single=False):
            real = np.arange(BLOCK) < self.counts[some][:, None]
            np.add.at(totals, entry[real], np.column_stack([self.points[some][real], np.ones(real.sum(), np.int64)]))

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point and its squared distance."""
        entry, distance = np.zeros((2, *self.points.shape[:2]), np.int64)
        for some, own, how_far in self.compared(book, single=True):
            entry[some], distance[some] = own, how_far
        return entry.ravel()[:self.size], distance.ravel()[:self.size]


def chunked(vectors: DataFrame, column: str, parts: int, scale: int) -> DataFrame:
    """Chunks of ``vec_id``, ``label`` and, for each part position, the order and the blocks of its parts."""

    def rows(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                some = batch.slice(at, CHUNK)
                lists = some.column(column)
                lengths = np.diff(lists.offsets.to_numpy())
                check_lengths(lengths, parts)
                values = whole_numbers(lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lengths), parts, -1), scale)
                starts = np.arange(0, len(values), BLOCK)
                orders, flat, boxes = [], [], []
                for part in range(parts):
                    order = hilbert_order(values[:, part])
                    points = values[order, part]
                    orders.append(order.astype("<i4").tobytes())
                    flat.append(points.astype("<i4").tobytes())
                    boxes.append(np.stack([f.reduceat(points, starts) for f in (np.minimum, np.maximum, np.add)]).astype("<i8").tobytes())
                ids, labels = (pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), some.column(c)) for c in ("vec_id", "label"))
                yield pa.record_batch([ids, labels, *(pa.array([x], pa.list_(pa.binary())) for x in (orders, flat, boxes))],
                                      ["vec_id", "label", "orders", "points", "boxes"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", column).mapInArrow(
        rows, f"vec_id array<long>, label array<{label}>, orders array<binary>, points array<binary>, boxes array<binary>")


def blocks_of(batch, row: int, width: int) -> Iterator[Blocks]:
    """The blocks of each part position in a stored chunk."""
    for points, boxes in zip(batch.column("points")[row], batch.column("boxes")[row]):
        low, high, sums = np.frombuffer(boxes.as_buffer(), "<i8").reshape(3, -1, width)
        yield Blocks(np.frombuffer(points.as_buffer(), "<i4").reshape(-1, width).astype(np.int64), low, high, sums)


def moved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round over all chunks; entries without parts stay."""
    parts, entries, width = books.shape

    def totals(batches: Iterator) -> Iterator:
        import pyarrow as pa

        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, blocks in enumerate(blocks_of(batch, row, width)):
                    blocks.add_to(books[part], sums[part])
        yield pa.record_batch([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    summed = chunks.select("points", "boxes").mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros((parts, entries, width + 1), np.int64)
    for place, total in summed.collect():  # one row for each component of the codebooks
        sums.flat[place] = total
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)


def assigned(chunks: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector in the chunks."""
    width = books.shape[2]

    def rows(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = batch.column("vec_id")[row].values, batch.column("label")[row].values
                codes, error = np.zeros((len(ids), len(books)), np.uint8), np.zeros(len(ids), np.int64)
                for part, blocks in enumerate(blocks_of(batch, row, width)):
                    order = np.frombuffer(batch.column("orders")[row][part].as_buffer(), "<i4")
                    codes[order, part], distance = blocks.nearest(books[part])
                    error[order] += distance
                text = codes.tobytes().hex()
                step = 2 * len(books)
                yield pa.record_batch([ids, labels, pa.array([text[i:i + step] for i in range(0, len(text), step)], pa.string()), pa.array(error)],
                                      ["vec_id", "label", "code", "error"])

    label = chunks.schema["label"].dataType.elementType.simpleString()
    return chunks.mapInArrow(rows, f"vec_id long, label {label}, code string, error long")


def compress_vectors(vectors: DataFrame, column: str = "embedding", parts: int = 16, entries: int = 64,
                     rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector, and the codebooks.

    ``code`` has two hex digits for each part, the number of its entry; ``error`` is the
    sum of the squared distances. ``entries`` is 256 at most. Codebooks, an array of part,
    entry and component, start from the vectors with the smallest ids (equal ids: the
    smaller vector first); fewer vectors than ``entries`` make smaller codebooks. Vectors that are
    null, empty or hold null or non-finite components are left out; repeated rows count
    each time. Other columns are ignored. No vectors give no rows and no entries.
    """
    finite = F.forall(column, lambda x: F.abs(x) < float("inf"))
    kept = vectors.select(F.col("vec_id").cast("long"), "label", column).where((F.size(column) > 0) & finite)
    first = [r[0] for r in kept.orderBy("vec_id", column).select(column).limit(entries).collect()]
    if not first:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    check_lengths(np.array([len(x) for x in first]), parts)
    books = whole_numbers(np.array(first), scale).reshape(len(first), parts, -1).transpose(1, 0, 2)
    chunks = stored(chunked(kept, column, parts, scale), "vector-chunks", CHUNK_FILES)
    for _ in range(rounds):
        books = moved(chunks, books)
    return assigned(chunks, books), books


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table, with the errors of each label and a digest of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = stored(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(sized(stored(totals, "label-errors")), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
