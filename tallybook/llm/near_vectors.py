"""Exact near-duplicate join of embedding vectors by cosine, in subspaces.

Unit vectors with a cosine of at least c are at most ``2 - 2c`` apart in squared
distance. Rotated and split into m subspaces, a linked pair is within 1/m of
that budget in at least one of them. Each subspace is range-joined under its
budget; the union of what they find is verified on whole vectors in double
precision.

Vectors are packed into tiles along their first rotated coordinate. Only tiles
that this coordinate does not part are joined. Their pairs grow with the square of
the input, so tiles are stored once and read for each pair, never copied to disk for it.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.common import components, sized, stored

TILE_VECTORS = 2048
SUBSPACES = 4
SLACK = 1e-5  # for single precision in the range joins


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation, which spreads differences evenly over the subspaces."""
    q, r = np.linalg.qr(np.random.default_rng(17).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def unit_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """``vec_id``, ``lead`` (first coordinate) and ``unit`` (rotated unit vector, doubles) of vectors that have a direction."""

    def rotate(batches):
        import pyarrow as pa

        turn = rotation(dims)
        for batch in batches:
            x = np.zeros((batch.num_rows, dims))
            for i, v in enumerate(batch.column("embedding").to_pylist()):
                x[i, :len(v)] = v
            x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
            x = x / np.linalg.norm(x, axis=1, keepdims=True) @ turn
            yield pa.record_batch([batch.column("vec_id"), pa.array(x[:, 0].copy()), pa.array([r.tobytes() for r in x], pa.binary())],
                                  ["vec_id", "lead", "unit"])

    v = F.col("embedding")
    usable = (v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
              & F.exists(v, lambda x: x != 0))
    return (vectors.where(usable).select("vec_id", v.cast("array<double>").alias("embedding"))
            .mapInArrow(rotate, "vec_id long, lead double, unit binary"))


def linked_pairs(a: np.ndarray, b: np.ndarray, cosine: float, subspaces: int = SUBSPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a``, rows of ``b`` and which of their pairs reach the cosine."""
    budget = (2 - 2 * cosine) / subspaces + SLACK
    near = np.zeros((len(a), len(b)), bool)
    for x, y in zip(np.array_split(a, subspaces, axis=1), np.array_split(b, subspaces, axis=1)):
        # One product gives minus half the squared distance.
        left = np.column_stack([x, -(x**2).sum(axis=1) / 2, np.ones(len(x))]).astype(np.float32)
        right = np.column_stack([y, np.ones(len(y)), -(y**2).sum(axis=1) / 2]).astype(np.float32)
        near |= left @ right.T >= -budget / 2
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    return rows, columns, near[np.ix_(rows, columns)] & (a[rows] @ b[columns].T >= cosine)


def spanning(a: np.ndarray, b: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Pairs of ids that connect rows ``a`` and columns ``b`` as all their links do."""
    label = np.arange(len(a))
    while True:
        over = np.where(linked, label[:, None], len(a)).min(axis=0)  # smallest label that a column sees
        new = np.minimum(label, np.where(linked, over, len(a)).min(axis=1))
        new = new[new]
        if (new == label).all():
            seen = over < len(a)
            return np.concatenate([np.column_stack([a, a[label]]), np.column_stack([b[seen], a[over[seen]]])])
        label = new


def task_files(spark: SparkSession, tiles: int) -> int:
    """Files to store tiles in: enough for all cores, and no more than 32 tiles in one."""
    return min(tiles, max(spark.sparkContext.defaultParallelism, tiles // 32))


def near_vectors(vectors: DataFrame, cosine: float = 0.9, tile: int = TILE_VECTORS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    ``vectors`` has ``vec_id`` and ``embedding``. Null and zero vectors and those with null
    or non-finite components have no links. Shorter vectors count as padded with
    zeros. The component is the smallest id reachable by links; that vector is kept.
    """
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    units = stored(unit_vectors(vectors, max(1, dims)), "units")
    # Equal first coordinates are told apart by a tiny shift, so that tiles stay small.
    shift = 1e-9
    units = units.withColumn("lead", F.col("lead") + F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) * (shift / (1 << 20)))
    tiles = max(1, -(-units.count() // tile))
    edges = units.approxQuantile("lead", [i / tiles for i in range(1, tiles)], 1 / (4 * tiles)) if tiles > 1 else []
    edges = sorted(set(edges))
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 2 * shift
    last = [bisect.bisect_right(edges, edge + reach) for edge in edges] + [len(edges)]  # the farthest tile to join with

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        mine = int(frame["tile"].iloc[0])
        return pd.DataFrame({"tile": [mine], "last": [last[mine]], "ids": [frame["vec_id"].to_numpy().tobytes()], "units": [b"".join(frame["unit"])]})

    def links(i: int, j: int, ids: list[bytes], units: list[bytes]) -> pd.DataFrame:
        own, other = (np.frombuffer(x, np.int64) for x in ids)
        rows, columns, linked = linked_pairs(*(np.frombuffer(x).reshape(len(n), -1) for x, n in zip(units, (own, other))), cosine)
        same = i == j
        if same:
            linked &= rows[:, None] != columns
        a, b = own[rows], other[columns]
        counts = [(a, linked.sum(axis=1))] + ([] if same else [(b, linked.sum(axis=0))])
        ties = [spanning(a, b, linked)] if linked.any() else []
        out = [np.column_stack([x, x, n]) for x, n in counts]
        out += [np.column_stack([t, np.zeros(len(t), np.int64)]) for t in ties]
        return pd.DataFrame(np.concatenate(out), columns=["a", "b", "n"]).astype("int64").query("n > 0 or a != b")

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, j, ids, other_ids, units, other_units in frame.itertuples(index=False):
                yield links(i, j, [ids, other_ids], [units, other_units])

    bounds = np.array(edges)

    @F.pandas_udf("int")
    def tile_of(lead: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, lead.to_numpy(), side="left").astype(np.int32))

    packed = units.withColumn("tile", tile_of("lead")).groupBy("tile").applyInPandas(pack, "tile int, last int, ids binary, units binary")
    own = stored(packed.repartition(task_files(vectors.sparkSession, tiles)), "tiles")
    other = own.select(F.col("tile").alias("other"), F.col("ids").alias("other_ids"), F.col("units").alias("other_units"))
    pairs = own.join(other.hint("shuffle_replicate_nl"), F.col("other").between(F.col("tile"), F.col("last")))  # a product without a shuffle
    found = stored(pairs.select("tile", "other", "ids", "other_ids", "units", "other_units").mapInPandas(join, "a long, b long, n long"), "vector-links")
    counts = found.where("n > 0").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = components(found.where("n = 0").select("a", "b")).withColumnRenamed("node", "vec_id")
    return (vectors.select("vec_id").join(sized(stored(counts.join(groups, "vec_id", "left"), "vector-groups")), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def grouped_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table at a cosine of 0.9."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
