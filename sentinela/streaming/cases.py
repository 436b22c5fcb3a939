"""Stage 1 and the regional counts as Structured Streaming jobs.

The yearly extracts are read as file streams (any number of files, any batch
split); geography is a static table joined to the stream.  Sinks are
exactly-once across restarts: the parquet file sink commits each batch in its
own metadata log, and the counts changelog writes each batch to a folder named
by its batch id, so a replayed batch overwrites its own output.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentinela.operators.cases import attach_geography, clean_cases, is_confirmed
from sentinela.operators.seasonal import monthly_counts
from sentinela.plans.inputs import geography, source
from sentinela.sources.extracts import typed_case_fields
from sentinela.sources.tables import EXTRACT_YEARS, extract_name
from sentinela.streaming.locations import KEEP_LATE_FILES, job_folder, stream_source_path


def extract_path(data_dir: str, year: int) -> str:
    """Location of one yearly extract under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{extract_name(year)}.parquet"


def stream_extracts(spark: SparkSession, paths: dict[int, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The yearly extracts as one stream of the 20 typed case fields.

    Each extract's schema is taken from its own files (footers only); a stream
    lacking a required field raises before the query starts."""
    parts = []
    for year, path in sorted(paths.items()):
        reader = spark.readStream.options(**KEEP_LATE_FILES).schema(spark.read.parquet(path).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        parts.append(typed_case_fields(reader.parquet(stream_source_path(spark, path)), year,
                                       extract_name(year)))
    return functools.reduce(DataFrame.unionByName, parts)


def prepared_stream(spark: SparkSession, paths: dict[int, str], geo: DataFrame,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Prepared case rows as a stream: the batch rules of stage 1 applied to
    each micro-batch, with the static geography broadcast to the stream."""
    typed = stream_extracts(spark, paths, max_files_per_trigger)
    return attach_geography(clean_cases(typed), geo)


def start_prepare(spark: SparkSession, paths: dict[int, str], geo: DataFrame, output: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Append prepared rows to the parquet table at ``output``."""
    writer = (prepared_stream(spark, paths, geo, max_files_per_trigger).writeStream
              .format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_regional_counts(spark: SparkSession, paths: dict[int, str], geo: DataFrame, output: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep confirmed counts per region and month up to date.

    No watermark: a late notification updates its month whenever it arrives.
    The state holds one row per (region, month).  Each batch writes the
    updated groups to ``output/batch_id=<id>``; ``read_latest_counts`` takes
    the latest row of every group."""
    confirmed = prepared_stream(spark, paths, geo, max_files_per_trigger).where(is_confirmed())
    counts = monthly_counts(confirmed, by=["regiao"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current count of every (region, month) from the changelog."""
    log = spark.read.parquet(output)
    latest = log.groupBy("regiao", "Mes").agg(F.max_by("y", "batch_id").alias("y"))
    return latest.select("regiao", "Mes", F.col("y").cast("long").alias("y"))


# ---------------------------------------------------------------------------
# Jobs (spark, data_dir)


def streaming_prepare_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 as a stream over every available extract file and return
    the prepared table it appended to."""
    paths = {y: extract_path(data_dir, y) for y in EXTRACT_YEARS}
    folder = job_folder(spark, "streaming_prepare_cases", data_dir)
    query = start_prepare(spark, paths, geography(source(spark, data_dir)),
                          f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/table")


def streaming_regional_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regional counts stream over every available extract file and
    return the current counts."""
    paths = {y: extract_path(data_dir, y) for y in EXTRACT_YEARS}
    folder = job_folder(spark, "streaming_regional_monthly_counts", data_dir)
    query = start_regional_counts(spark, paths, geography(source(spark, data_dir)),
                                  f"{folder}/counts", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_latest_counts(spark, f"{folder}/counts")
