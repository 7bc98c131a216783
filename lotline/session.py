"""Session helpers: shared storage locations and lineage cuts.

A cluster names its shared folder in ``spark.checkpoint.dir``. The library only
reads that setting; code that owns the session (tests, command line) sets it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    conf_root = spark.conf.get("spark.checkpoint.dir", None)
    if conf_root:
        spark.sparkContext.setCheckpointDir(conf_root)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the session's shared storage.

    Uses the checkpoint folder when the session names one, else the SQL
    warehouse folder; both are cluster-wide locations, never a local temp dir.
    """
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/lotline-{name}-{uuid.uuid4().hex[:12]}"


def lasting_location(spark: SparkSession, name: str) -> str:
    """A folder under the session's shared storage that later sessions find again by the same name."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/lotline-{name}"


def materialize(df: DataFrame, cut_lineage: bool = True) -> DataFrame:
    """Compute ``df`` once; with ``cut_lineage``, also cut its lineage.

    With a checkpoint folder and ``cut_lineage`` the rows are written there as
    Parquet and read back, so a lost executor never forces the whole build to be
    recomputed, and later jobs read only the columns and rows that they need.
    Otherwise they are persisted to memory and disk, and a lost block is
    recomputed from its (short) lineage.
    """
    if cut_lineage and checkpoint_root(df.sparkSession):
        place = shared_location(df.sparkSession, "table")
        df.write.parquet(place)
        return df.sparkSession.read.schema(df.schema).parquet(place)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def local_session(cores: int = 8, checkpoint_dir: str | None = None, app: str = "lotline") -> SparkSession:
    """A local session configured like a small cluster (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
