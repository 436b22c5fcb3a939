"""Helpers the text operators share: table access, folds, working tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space; a word is a longest run of anything else.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(doc_id: str, modulus: int, remainder: int) -> Column:
    """True for rows whose crc32 of the id's text falls in one fold; NULL ids never do."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus
    return F.coalesce(fold == remainder, F.lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A value used inside a higher-order function would otherwise be computed
    again for each element."""
    return F.transform(F.array(value), body)[0]


def work_folder(spark: SparkSession) -> str:
    """A new folder for intermediate tables under ``spark.checkpoint.dir``.

    The folder is removed when the application ends.  Only a local session
    may leave the setting out; it then gets a temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="sentinela-")
        spark.conf.set("spark.checkpoint.dir", root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/work-{uuid.uuid4().hex}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return path.toString()


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to a working table and read it from there.

    Later steps start from files that every machine can read, so neither a
    lost executor nor a second use computes the rows again."""
    path = f"{work_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``max_bytes`` of text
    (a longer text stands alone), which bounds a task's working memory.
    Arrow gives back what the slice before needed."""
    pool = pa.default_memory_pool()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, row - start)
                pool.release_unused()
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
            pool.release_unused()


def flat_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one array, and where each text's words begin
    (one entry more than there are texts)."""
    # Trimming comes first: it copies, and lower-casing misreads a slice of a longer array.
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    blank = pc.equal(words, "")
    if pc.any(blank).as_py():
        dropped = np.concatenate([[0], np.cumsum(blank.to_numpy(zero_copy_only=False))])
        words, offsets = words.filter(pc.invert(blank)), offsets - dropped[offsets]
    return words, offsets
