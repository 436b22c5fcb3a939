"""Exact repeated rows without shuffling whole rows.

Grouping a table by all of its columns shuffles every row in full (here
including free-text remarks of several kilobytes).  Instead a 96-bit
fingerprint of each row (xxHash64 and Murmur3) is counted first, which
shuffles 12 bytes per row; only rows whose fingerprint repeats (copies plus
rare hash collisions) are then grouped on their full content, so the answer
stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.operators.lineage import materialize


def repeated_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Rows occurring more than once (equal in every column, NULL equal to
    NULL), one row per group with the number of copies."""
    cols = df.columns
    keyed = df.withColumn("_fp", F.struct(F.xxhash64(*cols).alias("a"), F.hash(*cols).alias("b")))
    repeated_fp = materialize(
        keyed.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_fp"))
    candidates = keyed.join(repeated_fp, "_fp", "left_semi")
    return (candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))
