"""Where streaming jobs keep their checkpoints and output tables.

Both live under the shared folder the cluster names in ``spark.checkpoint.dir``
so that a restarted driver, on any machine, resumes from the same state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from sentinela import __version__
from sentinela.operators.lineage import checkpoint_root

#: Option of file streams: Spark skips files much older than the newest one it
#: has seen, unless told how old an archive can be.
KEEP_LATE_FILES = {"maxFileAge": "36500d"}


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job over one set of inputs: a rerun over the same
    inputs resumes its own checkpoint, different inputs never mix."""
    digest = hashlib.sha1("\n".join((__version__, *inputs)).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/sentinela/{job}/{digest}"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    File stream sources watch a directory or a glob.  A table stored as one
    file is turned into a glob matching just that file (its last character
    in brackets); directories and globs are returned unchanged."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
