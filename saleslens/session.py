"""Session-level helpers: shared work folders and materialisation."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Uses a reliable checkpoint in the shared checkpoint folder. Without one (a bare local
    session) the frame is persisted to memory and disk instead; a lost block is then recomputed
    from lineage.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        # Persist first: writing a checkpoint otherwise computes the frame a second time.
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return df.checkpoint(eager=True)
        finally:
            df.unpersist()
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored.count()
    return stored


def store_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Unlike a checkpoint, later readers fetch only the columns that they use.
    """
    path = shared_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def balance_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it arrives in fewer splits than that.

    A small file with one row group is read by one task, which would then run all the
    per-row text and price parsing alone. Large inputs already come in many splits, and are
    returned unchanged, so no shuffle is added at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def shared_output_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for job output under the shared checkpoint or warehouse folder."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base.rstrip("/"), "saleslens", f"{purpose}-{uuid.uuid4().hex}")


def local_session(app_name: str = "saleslens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (adaptive execution on, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
