"""The feature chain over reliable segments.

Row-local features are Column expressions; the three global scalings (speed
gap, helmet risk, density) share one aggregate over all reliable rows of both
countries, joined back as a broadcast one-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions import geometry as geo
from limitwise.functions import risk
from limitwise.functions.numeric import minmax_scale


def row_features(df: DataFrame) -> DataFrame:
    """Features that need nothing but the row itself."""
    return df.withColumns({
        "speed_gap": risk.speed_gap(F.col("f85"), F.col("speed_limit")),
        "road_mismatch": risk.road_mismatch(F.col("speed_limit"), F.col("road_class")),
        "urban_flag": risk.urban_flag(F.col("urban_pc")),
        "band": risk.fatality_band(F.col("speed_limit")),
        "confidence": risk.confidence_weight(F.col("road_length_km")),
        "url": risk.imagery_url(F.col("link")),
    })


def line_points(segments: DataFrame) -> DataFrame:
    """(country, segment_id, lon, lat): the representative point of each line."""
    point = geo.line_point(F.col("geometry"))
    return segments.select("country", "segment_id", point["lon"].alias("lon"), point["lat"].alias("lat"))


def _mean_filled_bounds(col: str, prefix: str) -> list:
    value = F.col(col)
    mean = F.avg(value)
    return [
        mean.alias(f"{prefix}_mean"),
        F.least(F.min(value), mean).alias(f"{prefix}_lo"),
        F.greatest(F.max(value), mean).alias(f"{prefix}_hi"),
    ]


def scale_globally(df: DataFrame, has_zones: bool, has_density: bool) -> DataFrame:
    """Min-max scale gap, helmet risk and density over all rows of `df`.

    Gap: NULL counts as 0. Helmet risk and density: NULL filled by the mean of
    present values first; a column without any value stays NULL.
    """
    gap = F.coalesce(F.col("speed_gap"), F.lit(0.0))
    stats = [F.min(gap).alias("gap_lo"), F.max(gap).alias("gap_hi")]
    if has_zones:
        stats += _mean_filled_bounds("helmet_risk", "hr")
    if has_density:
        stats += _mean_filled_bounds("pop_density_raw", "pd")
    one_row = df.agg(*stats)
    joined = df.crossJoin(F.broadcast(one_row))
    out = joined.withColumn("speed_gap_norm", minmax_scale(gap, F.col("gap_lo"), F.col("gap_hi")))
    if has_zones:
        filled = F.coalesce(F.col("helmet_risk"), F.col("hr_mean"))
        out = out.withColumn("helmet_risk_norm", minmax_scale(filled, F.col("hr_lo"), F.col("hr_hi")))
    if has_density:
        filled = F.coalesce(F.col("pop_density_raw"), F.col("pd_mean"))
        out = out.withColumn("pop_density_norm", minmax_scale(filled, F.col("pd_lo"), F.col("pd_hi")))
    return out.drop(*[f.name for f in one_row.schema.fields])


def vru_components(has_zones: bool, has_density: bool) -> list:
    comps = [(F.col("urban_flag"), config.VRU_WEIGHTS["urban_flag"])]
    if has_zones:
        comps.append((F.col("helmet_risk_norm"), config.VRU_WEIGHTS["helmet_risk_norm"]))
    if has_density:
        comps.append((F.col("pop_density_norm"), config.VRU_WEIGHTS["pop_density_norm"]))
    return comps


def exposure_features(df: DataFrame, has_zones: bool, has_density: bool) -> DataFrame:
    """Exposure and the features built on it: recommended limit, gap to it, bio risk."""
    out = df.withColumn("vru_exposure", risk.vru_exposure(vru_components(has_zones, has_density)))
    return out.withColumns({
        "recommended": risk.recommended_limit(F.col("road_class"), F.col("vru_exposure")),
    }).withColumns({
        "limit_gap": F.col("speed_limit") - F.col("recommended"),
        "bio_risk": F.col("band") * F.col("vru_exposure"),
    })


def surrounded_features(df: DataFrame, has_zones: bool, has_density: bool) -> DataFrame:
    """All risk features of reliable rows that carry what is known of their surroundings: helmet_rate, pop_density_raw."""
    df = row_features(df)
    if has_zones:
        df = df.withColumn("helmet_risk", F.lit(1.0) - F.col("helmet_rate"))
    return exposure_features(scale_globally(df, has_zones, has_density), has_zones, has_density)


def segment_features(
    reliable_rows: DataFrame,
    placements: DataFrame | None = None,
    densities: DataFrame | None = None,
) -> DataFrame:
    """All risk features of the reliable segments.

    placements: the zone of each segment (`zones.zone_nearest` over its line
    point), or None when no helmet layer is available. densities: the
    population density beside each segment (`density.zonal_mean`), or None
    when no raster is available. Either missing component drops out of the
    exposure blend.
    """
    df = reliable_rows
    for surroundings in (placements, densities):
        if surroundings is not None:
            df = df.join(surroundings, ["country", "segment_id"], "left")
    return surrounded_features(df, placements is not None, densities is not None)


FEATURE_COLUMNS = [
    "country",
    "segment_id",
    "speed_gap",
    "speed_gap_norm",
    "road_mismatch",
    "urban_flag",
    "helmet_risk_norm",
    "pop_density_raw",
    "pop_density_norm",
    "vru_exposure",
    "recommended",
    "limit_gap",
    "bio_risk",
    "confidence",
    "url",
]
