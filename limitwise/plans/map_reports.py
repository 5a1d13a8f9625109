"""Export job and the map-layer reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise.operators import layers
from limitwise.plans import score_reports
from limitwise.plans.tables import Workspace

log = logging.getLogger(__name__)


def _scored_layer(ws: Workspace) -> DataFrame:
    return ws.store.get_or_build("map_layer_scored", lambda: layers.scored_layer(ws.scored()))


def _low_layer(ws: Workspace) -> DataFrame:
    return ws.store.get_or_build("map_layer_low", lambda: layers.low_layer(ws.low_confidence()))


def map_layer_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored reliable segments ready for the map: simplified lines, rounded fields, popup."""
    return _scored_layer(Workspace.of(spark, data_dir))


def map_layer_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-confidence segments for the lighter map layer."""
    return _low_layer(Workspace.of(spark, data_dir))


def degenerate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and layer, segments left off the map because their line collapses."""
    ws = Workspace.of(spark, data_dir)
    return layers.degenerate_counts(ws.reliable(), ws.low_confidence()).select(
        "country", "layer", F.col("dropped").cast("long")
    )


def geojson_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored map layer as one GeoJSON Feature text per segment; also written per country."""
    ws = Workspace.of(spark, data_dir)
    scored_layer = _scored_layer(ws)
    lines = scored_layer.select("country", "segment_id", layers.feature_text(scored_layer).alias("feature"))
    if not ws.store.is_complete("geojson_scored"):
        ws.store.write_partitioned(
            "geojson_scored", lines.select("country", F.col("feature").alias("value")), ["country"], fmt="text"
        )
    return lines


def export_scored_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export job: GeoJSON features per country and layer, scored table, summary CSV.

    Returns per (country, layer) the features written and the lines dropped
    as degenerate; the two add up to the layer's segments of the country.
    """
    ws = Workspace.of(spark, data_dir)
    scored_layer = _scored_layer(ws)
    low_layer = _low_layer(ws)
    features = scored_layer.select(
        "country", F.lit("scored").alias("layer"), layers.feature_text(scored_layer).alias("value")
    ).unionByName(
        low_layer.select("country", F.lit("low_confidence").alias("layer"), layers.feature_text(low_layer).alias("value"))
    )
    if not ws.store.is_complete("map_features"):
        ws.store.write_partitioned("map_features", features, ["country", "layer"], fmt="text")
    if not ws.store.is_complete("scored_with_geometry"):
        ws.store.write("scored_with_geometry", ws.scored())
    score_reports.summary_metrics(spark, data_dir)

    dropped = degenerate_counts(spark, data_dir)
    written = ws.store.read_partitioned("map_features", fmt="text").groupBy("country", "layer").agg(
        F.count(F.lit(1)).alias("features")
    )
    segments = ws.landed().select(
        "country", F.when(F.col("ok"), F.lit("scored")).otherwise(F.lit("low_confidence")).alias("layer")
    ).distinct()
    report = segments.join(written, ["country", "layer"], "left").join(dropped, ["country", "layer"], "left").select(
        "country", "layer",
        F.coalesce("features", F.lit(0)).cast("long").alias("features"),
        F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
    )
    for row in dropped.collect():
        log.warning("dropped %d degenerate %s lines of %s from the map", row["dropped"], row["layer"], row["country"])
    return report
