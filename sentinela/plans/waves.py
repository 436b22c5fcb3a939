"""Outbreak waves: municipal outbreaks joined over neighbouring places and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.columns import EARTH_RADIUS_KM, haversine_km, is_finite_position, unit_vector
from sentinela.operators.lineage import materialize
from sentinela.plans.inputs import geography, source
from sentinela.plans.risk import outbreak_months
from sentinela.plans.series import municipality_monthly_counts

NEAR_KM = 100.0


def near_places(places: DataFrame, km: float = NEAR_KM) -> DataFrame:
    """Pairs (id_municipio, other) of places at most ``km`` apart, each place with itself too.

    Places meet only in the same or adjoining cells of a grid as wide as ``km``."""
    cell = [F.floor(axis * F.lit(EARTH_RADIUS_KM / km)) for axis in unit_vector(F.col("lat"), F.col("lon"))]
    cells = places.where(is_finite_position("lat", "lon")).select(
        "id_municipio", "lat", "lon", *[c.alias(name) for c, name in zip(cell, "xyz")])
    around = cells
    for axis in "xyz":
        around = around.withColumn("_step", F.explode(F.array(*[F.lit(k) for k in (-1, 0, 1)]))) \
            .withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    others = cells.select(*"xyz", F.col("id_municipio").alias("other"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    pairs = around.join(others, list("xyz")).where(
        (F.col("id_municipio") != F.col("other"))
        & (haversine_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) <= km))
    return pairs.select("id_municipio", "other").union(places.select("id_municipio", "id_municipio"))


def label_groups(links: DataFrame) -> DataFrame:
    """Columns node and wave, the smallest node that links reach.

    ``links`` has node and other in both directions, each node linked with
    itself.  Every step takes the smallest label among neighbours, and then the
    label of that label.  The node that was the label so far takes it as well:
    so all nodes that share a label soon follow the first of them that met a
    smaller one, however far apart they are."""
    labels = materialize(links.groupBy("node").agg(F.min("other").alias("wave")))
    while True:
        near = links.join(labels.select(F.col("node").alias("other"), "wave"), "other").groupBy("node").agg(
            F.min("wave").alias("_near"))
        jump = labels.select(F.col("node").alias("_near"), F.col("wave").alias("_next"))
        found = near.join(jump, "_near").join(labels, "node")
        takers = F.explode(F.array(F.struct("node", F.col("wave").alias("_before")),
                                   F.struct(F.col("wave").alias("node"), F.lit(None).cast("string").alias("_before"))))
        after = materialize(found.select(takers.alias("_taker"), "_next").groupBy("_taker.node").agg(
            F.min("_next").alias("wave"), F.max("_taker._before").alias("_before")))
        labels = after.select("node", "wave")
        if after.where("wave < _before").isEmpty():
            return labels


def waves(outbreaks: DataFrame, places: DataFrame) -> DataFrame:
    """One row per wave, from outbreaks (id_municipio, Mes, y) and places
    (id_municipio, lat, lon).

    Outbreaks in the same or adjoining months are linked if their places are
    near; a place without a position is near itself only."""
    node = lambda month, place: F.concat_ws(" ", month.cast("string"), place)
    nodes = materialize(outbreaks.select("id_municipio", "Mes", "y", node(F.col("Mes"), F.col("id_municipio")).alias("node")))
    hit = places.join(nodes.select("id_municipio").distinct(), "id_municipio", "left_semi")
    steps = F.explode(F.array(*[F.add_months("Mes", k) for k in (-1, 0, 1)]))
    links = nodes.join(near_places(hit), "id_municipio").withColumn("_month", steps).select(
        "node", node(F.col("_month"), F.col("other")).alias("other"))
    links = materialize(links.join(nodes.select(F.col("node").alias("other")), "other", "left_semi"))
    members = nodes.join(label_groups(links), "node").join(hit, "id_municipio", "left")
    first = F.min("Mes").over(Window.partitionBy("wave"))
    members = members.withColumn("first_month", first)
    start = members.where("Mes = first_month").groupBy("wave").agg(
        F.min(F.struct((-F.col("y")).alias("_y"), "id_municipio", "lat", "lon")).alias("o"))
    away = haversine_km(F.col("o.lat"), F.col("o.lon"), F.col("lat"), F.col("lon"))
    return members.join(start, "wave").groupBy("wave", "first_month", F.col("o.id_municipio").alias("origin")).agg(
        F.max("Mes").alias("last_month"), F.count_distinct("id_municipio").alias("municipalities"),
        F.sum("y").alias("cases"),
        F.coalesce(F.max(F.when(F.col("id_municipio") != F.col("o.id_municipio"), away)), F.lit(0.0)).alias("reach_km")
    ).drop("wave")


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each wave of municipal outbreaks began, how far it spread and how long it lasted."""
    counts = materialize(municipality_monthly_counts(spark, data_dir).select("id_municipio", "Mes", "y"))
    places = geography(source(spark, data_dir)).select(
        F.col("id_municipio_6_digitos").alias("id_municipio"), F.col("lat_municipio").alias("lat"),
        F.col("lon_municipio").alias("lon"))
    return waves(outbreak_months(counts).where("outbreak"), places)
