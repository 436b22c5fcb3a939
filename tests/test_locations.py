"""Streaming jobs keep their state in a stable folder per job and input."""

from __future__ import annotations

from sentinela.operators.lineage import checkpoint_root
from sentinela.streaming.locations import job_folder, stream_source_path


def test_checkpoint_root_is_stable(spark):
    root = checkpoint_root(spark)
    assert root == checkpoint_root(spark)
    context_dir = spark.sparkContext.getCheckpointDir()
    assert context_dir is not None
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert context_dir.rstrip("/").startswith(root)


def test_job_folders(spark):
    a = job_folder(spark, "job", "/data/a")
    assert a == job_folder(spark, "job", "/data/a")
    assert a != job_folder(spark, "job", "/data/b")
    assert a.startswith(checkpoint_root(spark) + "/sentinela/job/")


def test_single_file_tables_become_globs(spark, small):
    path = f"{small}/states.parquet"
    assert stream_source_path(spark, path) == f"{small}/states.parque[t]"
    assert stream_source_path(spark, small) == small
