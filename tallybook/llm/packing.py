"""Pack documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths). Pieces are placed from the longest to the
shortest, each into the open sequence that holds it under every capacity and is
left with the smallest weighted norm of unused capacity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.common import sized, stored
from tallybook.llm.tokens import encoded, load_tokenizer, tokenizer_path

SEQUENCE_TOKENS = 2048
# Pieces that one task packs together. More would hardly fill sequences better.
SHARD_PIECES = 16384
# What unused capacity counts: tokens most, as they decide the number of sequences.
WEIGHTS = (1.0, 0.01, 0.01)

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those over ``max_tokens``.

    Only the last piece of a document may be shorter than ``max_tokens``. A null
    or empty text is a piece of the end id alone. ``start`` counts the document's
    ids before the piece; ``ids`` has its own as little-endian unsigned 32-bit integers.
    """
    definition = load_tokenizer(docs.sparkSession.sparkContext, tokenizer)
    end, width = end_id.to_bytes(4, "little"), 4 * max_tokens

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch, texts in encoded(batches, definition.value):
            rows = [(doc, i // width, i // 4, len(part) // 4, part)
                    for doc, ids in zip(batch.column("doc_id").to_pylist(), texts)
                    for ids in [ids + end] for i in range(0, len(ids), width) for part in [ids[i:i + width]]]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``capacity``: tokens, documents, attention cost."""
    caps = np.array(capacity, float)
    scale = np.sqrt(np.array(weights)) / caps
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.zeros((3, len(lengths)))  # unused capacities of the open sequences
    number = np.zeros(len(lengths), np.int64)
    n_open = made = 0
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths.min(initial=0)
    for turn, i in enumerate(order):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        if (need > caps).any():
            raise ValueError(f"a piece of {lengths[i]} tokens exceeds a sequence's capacity")
        if turn % 256 == 0:  # full sequences leave the search
            keep = (left[0, :n_open] >= smallest) & (left[1, :n_open] >= 1)
            k = int(keep.sum())
            left[:, :k], number[:k], n_open = left[:, :n_open][:, keep], number[:n_open][keep], k
        rest = left[:, :n_open] - need[:, None]
        fits = np.flatnonzero((rest >= 0).all(axis=0))
        if len(fits):
            at = fits[np.argmin((np.square(rest[:, fits] * scale[:, None])).sum(axis=0))]
        else:
            at, n_open = n_open, n_open + 1
            left[:, at], number[at], made = caps, made, made + 1
        sequence[i], offset[i] = number[at], caps[0] - left[0, at]
        left[:, at] -= need
    return sequence, offset


def pack_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, max_docs: int | None = None,
                max_cost: float | None = None, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are dealt out at random into shards of about ``shard_pieces``, which
    are packed side by side. A piece over a capacity by itself is an error.
    Unset capacities do not bind. Repeated rows are pieces of their own.
    """
    shards = max(1, -(-pieces.count() // shard_pieces))
    capacity = (max_tokens, max_docs or max_tokens, max_cost or float(max_tokens) ** 2)

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(shard["length"].to_numpy(), capacity)
        return shard.assign(sequence_id=shard["shard"] * (1 << 32) + sequence, offset=offset).drop(columns="shard")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    shard = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(shards)).alias("shard")
    return pieces.select("*", shard).groupBy("shard").applyInPandas(pack, schema)


def id_arrays(packed: DataFrame) -> DataFrame:
    """Turn ``ids`` from bytes into an array of integers."""

    def convert(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            ids = batch.column("ids").to_pylist()
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.ListArray.from_arrays(pa.array(ends), values))

    schema = ", ".join(f"`{f.name}` {'array<int>' if f.name == 'ids' else f.dataType.simpleString()}" for f in packed.schema)
    return packed.mapInArrow(convert, schema)


def packed_bytes(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, max_tokens: int = SEQUENCE_TOKENS,
                 max_docs: int | None = None, max_cost: float | None = None) -> DataFrame:
    """As ``pack_documents``, with the ids still as bytes.

    Packing sees lengths only; the ids stay where they are stored and get their place by a join.
    """
    pieces = token_pieces(docs, tokenizer or tokenizer_path(), end_id, max_tokens)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = pack_pieces(pieces.select("row", "doc_id", "piece", "length"), max_tokens, max_docs, max_cost)
    places = stored(places.select("row", "sequence_id", "offset"), "places")
    return pieces.join(sized(places), "row").drop("row")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, max_tokens: int = SEQUENCE_TOKENS,
                   max_docs: int | None = None, max_cost: float | None = None) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with its ids, sequence and offset.

    The ``ids`` of a sequence's pieces, joined by ``offset``, are the sequence to
    train on. Uses ``doc_id`` and ``text``; other columns are ignored. An empty
    table gives an empty result.
    """
    return id_arrays(packed_bytes(docs, tokenizer, end_id, max_tokens, max_docs, max_cost))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens.

    ``ids_crc32`` is over a piece's ids as little-endian unsigned 32-bit integers.
    """
    packed = packed_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return id_arrays(packed.withColumn("ids_crc32", F.crc32("ids")))
