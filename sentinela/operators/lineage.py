"""Cutting lineage of small intermediate tables that several joins reuse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, stable across applications.

    Read from ``spark.checkpoint.dir``.  When only the context has a folder
    (set with ``setCheckpointDir``, which appends a per-application id), its
    parent is used; when neither is set, a folder under the warehouse is
    registered.  The context always ends up with a folder for checkpoints."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not root and context_dir:
        root = context_dir.rstrip("/").rsplit("/", 1)[0]
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and read it from there.

    For small results reused by several joins and size checks: later actions
    read the saved rows instead of re-running the plan, and a lost executor
    cannot force a recomputation from the raw tables."""
    checkpoint_root(df.sparkSession)
    # Persist first: an eager checkpoint counts the rows and then writes
    # them, and without a cached copy the plan would run twice.
    df.persist()
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def stored(df: DataFrame, *partitions: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it from there.

    Like ``materialize``, and Spark knows the size in bytes of what it then
    joins, so it broadcasts a small side by itself and shuffles a large one.
    ``partitions`` name columns by whose values the files are divided.
    The folder goes when the application ends."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/stored-{uuid.uuid4().hex}"
    df.write.partitionBy(*partitions).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
