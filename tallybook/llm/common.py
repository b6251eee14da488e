"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words are runs of anything but the ASCII white space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A table of at most this many narrow rows is sent whole to every executor
# (about 50 MB); a larger one is joined by shuffling.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE))


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, from ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not folder and not current:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
    if current is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder or current


def new_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, layout: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    ``layout`` has options of the Parquet writer.

    Later steps read the table instead of computing ``df`` again, also after
    executors are lost.
    """
    path = new_path(df.sparkSession, label)
    df.write.options(**(layout or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def running_sum(df: DataFrame, keys: list[str], order: list[str], part: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same keys.

    Rows are ordered by ``part``, then by ``order``. Each part is summed first,
    so that no task holds more than one part of one key. Keys may be null.
    """
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carry = df.groupBy(*keys, part).agg(F.sum(value).alias("_sum"))
    carry = carry.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(part).alias("_part"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carry"))
    same = df[part].eqNullSafe(carry["_part"])
    for k in keys:
        same = same & df[k].eqNullSafe(carry[f"_{k}"])
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(carry, same)
    total = F.col("_carry") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return joined.withColumn(out, total.cast("long")).drop("_part", "_carry", *[f"_{k}" for k in keys])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``a``, ``b`` (long) rows.

    Returns ``node``, ``component`` for every node with an edge to another; the
    component is its smallest node. Each round links the larger neighbours of a
    node, then its smaller ones, to the smallest, until nothing changes. No
    node's neighbours are gathered in one place: minima are aggregated, and a
    node with very many edges is an ordinary skewed join.
    """
    shared_folder(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = links.checkpoint()
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = small.select("e.*").where("u <> v").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
