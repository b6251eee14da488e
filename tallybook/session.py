"""Spark session settings the ledger relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every ledger job needs, whatever the cluster: UTC day boundaries,
# adaptive execution (runtime broadcast of measured-small sides, skewed-join
# splitting, partition coalescing) and ANSI arithmetic so that a decimal
# overflow fails the job instead of turning into a silent null.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallybook") -> SparkSession:
    """A local session for tests and development runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def task_count(spark: SparkSession, rows: int, rows_per_task: int = 500_000) -> int:
    """How many tasks to share rows out to, so that each sorts its own in memory."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    ``fallback`` is used only when the session does not name one (local tests);
    it is then also installed as the session's checkpoint folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_path(spark: SparkSession, label: str) -> str:
    """A path that nothing else uses, in the folder that all executors share.

    Only a local session that names no checkpoint folder gets a temporary one.
    """
    local = spark.sparkContext.master.startswith("local")
    named = spark.conf.get("spark.checkpoint.dir", None)
    folder = checkpoint_dir(spark, None if named or not local else tempfile.mkdtemp(prefix="tallybook-"))
    return f"{folder.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    What builds on it neither computes ``df`` again nor loses it with an executor.
    """
    path = new_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
