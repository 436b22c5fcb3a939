"""Weather fetches and case enrichment as Structured Streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentinela.functions.columns import is_finite_position, month_start
from sentinela.operators.lineage import materialize
from sentinela.operators.nearest import nearest_station
from sentinela.operators.weather import (
    MEASURES,
    ConflictingObservationError,
    fetched_days,
    validate_observations,
)
from sentinela.plans.inputs import source
from sentinela.plans.weather import ENRICHED_COLUMNS, POSITION, attach_station
from sentinela.sources.sinks import path_exists
from sentinela.streaming.cases import streaming_prepare_cases
from sentinela.streaming.locations import KEEP_LATE_FILES, job_folder, stream_source_path

OBSERVATION_KEY = ["station_id", "obs_date"]


def observation_stream(fetches: DataFrame) -> DataFrame:
    """Distinct daily observations from a stream of fetches.

    ``dropDuplicates`` on the whole observation (NaN read as NULL, NULL equal
    to NULL) keeps one small state row per observation ever seen, with no
    watermark, so an exact repeat is never emitted again, even when a month
    is re-fetched more than a year later.  A station-day that comes back with
    other values is emitted and caught by the batch check of
    ``start_observations``."""
    days = fetched_days(fetches).drop("fetch_id")
    return days.dropDuplicates([*OBSERVATION_KEY, *MEASURES])


def _check_batch(spark: SparkSession, batch: DataFrame, output: str, batch_id: int) -> None:
    """Raise when a station-day of this batch has two observations, or was
    already stored by an earlier batch (any stored value differs, since exact
    repeats never reach here).  The earlier batches are read only for the
    months this batch touches (partition pruning on ``month``)."""
    twice = batch.groupBy(*OBSERVATION_KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    clash = twice.select(*OBSERVATION_KEY).limit(1).collect()
    if not clash and path_exists(spark, output):
        months = [r.month for r in batch.select("month").distinct().collect()]
        # The schema is given, as batches without observations leave no file to read it from.
        stored = (spark.read.schema(batch.schema.add("batch_id", "long")).parquet(output)
                  .where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
                  .select(*OBSERVATION_KEY))
        clash = batch.select(*OBSERVATION_KEY).join(stored, OBSERVATION_KEY, "left_semi").limit(1).collect()
    if clash:
        raise ConflictingObservationError(
            f"station {clash[0].station_id} on {clash[0].obs_date} has a different observation")


def start_observations(spark: SparkSession, fetches_path: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Append each newly seen station-day observation to the table at
    ``output``; a changed observation stops the query before it is written.

    Each micro-batch is written to ``output/batch_id=<id>`` (partitioned by
    month), replacing that folder on a replay, so a restart from the
    checkpoint neither drops nor repeats an observation."""
    reader = spark.readStream.options(**KEEP_LATE_FILES).schema(spark.read.parquet(fetches_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = observation_stream(reader.parquet(stream_source_path(spark, fetches_path)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("month", month_start("obs_date")).persist()
        _check_batch(spark, batch, output, batch_id)
        batch.write.mode("overwrite").partitionBy("month").parquet(f"{output}/batch_id={batch_id}")
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_observations(spark: SparkSession, output: str) -> DataFrame:
    """The observation table written by ``start_observations``."""
    return spark.read.parquet(output).select(*OBSERVATION_KEY, *MEASURES)


def streaming_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every available weather fetch as a stream and return the
    observation table it appended to."""
    path = f"{data_dir.rstrip('/')}/weather_fetches.parquet"
    folder = job_folder(spark, "streaming_weather_observations", data_dir)
    start_observations(spark, path, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return read_observations(spark, f"{folder}/table")


# ---------------------------------------------------------------------------
# Enrichment of a prepared-case stream


def enrich_batch(cases: DataFrame, stations: DataFrame, observations: DataFrame) -> DataFrame:
    """One micro-batch of prepared cases -> enriched rows.

    Every finite position of the batch gets its station by the nearest-station
    rule, whether or not a case there has a date.  A row depends on no other
    case, so it is final, whatever the batches and their order."""
    positions = cases.where(is_finite_position(*POSITION)).select(*POSITION).distinct()
    with_station = attach_station(cases, materialize(nearest_station(positions, stations)))
    obs = observations.select("station_id", F.col("obs_date").alias("data_notificacao"),
                              F.col("tavg").alias("temperatura_media"),
                              F.col("prcp").alias("precipitacao"))
    out = with_station.join(obs, ["station_id", "data_notificacao"], "left")
    return out.select(*ENRICHED_COLUMNS)


def start_enrichment(spark: SparkSession, prepared_path: str, stations: DataFrame,
                     observations: DataFrame, output: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Append enriched rows for prepared cases as they arrive.

    Each batch writes to ``output/batch_id=<id>``, overwriting on replay, so a
    restart from the checkpoint neither drops nor repeats a case."""
    obs = materialize(observations)
    reader = spark.readStream.options(**KEEP_LATE_FILES).schema(spark.read.parquet(prepared_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(spark, prepared_path))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Reading a batch twice, for its positions and its rows, costs less than keeping all its rows.
        enrich_batch(batch, stations, obs).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    """The enriched table written by ``start_enrichment``."""
    return spark.read.parquet(output).select(*ENRICHED_COLUMNS)


def streaming_cases_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 as a stream, then stage 2 as a stream over its output, and
    return the enriched table."""
    src = source(spark, data_dir)
    observations = validate_observations(src.weather_fetches())
    streaming_prepare_cases(spark, data_dir)
    prepared_path = job_folder(spark, "streaming_prepare_cases", data_dir) + "/table"
    folder = job_folder(spark, "streaming_cases_with_weather", data_dir)
    query = start_enrichment(spark, prepared_path, src.stations(), observations,
                             f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_enriched(spark, f"{folder}/out")
