"""Landing: current deliveries, schema harmonisation and the reliability split.

The two feeds name the same facts differently. Each is mapped onto one
unified segment schema keyed by (country, segment_id), stacked, and flagged
as reliable (`ok`) or low-confidence. Global decisions (the rank rescale)
are one-row aggregates joined back by broadcast, never driver round trips.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions.numeric import nan_to_null, parse_decimal
from limitwise.sources import feeds

UNIFIED_COLUMNS = [
    "country",
    "segment_id",
    "road_class",
    "speed_limit",
    "f85",
    "sample_size",
    "road_length_km",
    "urban_pc",
    "rank_pct",
    "ok",
    "delivered_at",
]
PASS_THROUGH = ["exclude_flag", "analysis_status", "percent_over", "link", "province_id", "geometry", "measured_to"]


def current_deliveries(raw: DataFrame, id_col: str) -> DataFrame:
    """Per id the row with the latest `delivered_at`; exact repeats become one row.

    A grouped `max_by` aggregates partially on the map side, so an id (or a
    few ids) holding a large share of the rows shrinks to one row per map
    task before the shuffle.
    """
    cols = raw.columns
    latest = raw.groupBy(id_col).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("delivered_at")).alias("_row"))
    return latest.select("_row.*")


def rank_factor(df: DataFrame, rank_col: str = "RankedPercentile") -> DataFrame:
    """One row: the column maximum (NaN and NULL ignored), factor 100 if it is at most 1.

    Columns: max_raw, factor, non_null.
    """
    value = nan_to_null(F.col(rank_col))
    stats = df.agg(F.max(value).alias("max_raw"), F.count(value).alias("non_null"))
    return stats.select(
        "max_raw",
        F.when(F.col("max_raw") <= 1.0, F.lit(100.0)).otherwise(F.lit(1.0)).alias("factor"),
        "non_null",
    )


def current_rank_factor(raw: DataFrame, id_col: str, rank_col: str = "RankedPercentile") -> DataFrame:
    """`rank_factor` over the current rows of `raw`, from three columns only.

    Per id the rank of the latest delivery (copies share it), then the
    maximum. Only (id, delivered_at, rank) are scanned and shuffled, so this
    costs a small fraction of deduplicating the full rows a second time.
    """
    latest = raw.groupBy(id_col).agg(
        F.max_by(nan_to_null(F.col(rank_col)), F.col("delivered_at")).alias(rank_col)
    )
    return rank_factor(latest, rank_col)


def _with_rank(df: DataFrame, factor: DataFrame | None = None) -> DataFrame:
    """`df` plus rank_pct; the factor is decided over `df` unless given (one-row table)."""
    factor = (factor if factor is not None else rank_factor(df)).select(F.col("factor").alias("_rank_factor"))
    return df.crossJoin(F.broadcast(factor)).withColumn(
        "rank_pct", nan_to_null(F.col("RankedPercentile")) * F.col("_rank_factor")
    ).drop("_rank_factor")


def india_columns() -> dict[str, Column]:
    """Unified columns of an India feed row (no rank: its rescale is decided over a table)."""
    return {
        "country": F.lit("India"),
        "segment_id": F.col("DISSOLVE_ID"),
        "road_class": F.col("class"),
        "speed_limit": parse_decimal(F.col("SpeedLimit")),
        "f85": nan_to_null(F.col("F85thPercentileSpeed")),
        "sample_size": F.col("Sample_Size_Total").cast("double"),
        "road_length_km": nan_to_null(F.col("Shape_Length")) / 1000.0,
        "urban_pc": nan_to_null(F.col("UrbanPC")),
        "exclude_flag": F.col("ExcludeFromSpeedSPI"),
        "analysis_status": F.lit(None).cast("string"),
        "percent_over": nan_to_null(F.col("PercentOverLimit")),
        "link": F.col("StreetImageLink"),
        "province_id": F.lit(None).cast("int"),
    }


def thailand_columns() -> dict[str, Column]:
    """Unified columns of a Thailand feed row (no rank: its rescale is decided over a table)."""
    return {
        "country": F.lit("Thailand"),
        "segment_id": F.col("OBJECTID").cast("string"),
        "road_class": F.col("RoadClass"),
        "speed_limit": nan_to_null(F.col("SpeedLimit")),
        "f85": nan_to_null(F.col("F85thPercentileSpeed")),
        "sample_size": F.col("SampleSizeTotal").cast("double"),
        "road_length_km": nan_to_null(F.col("Shape_Length")) / 1000.0,
        "urban_pc": F.when(F.col("LandUse") == "URBAN", F.lit(1.0)).otherwise(F.lit(0.0)),
        "exclude_flag": F.lit(None).cast("int"),
        "analysis_status": F.col("AnalysisStatus"),
        "percent_over": nan_to_null(F.col("PercentOverLimit")),
        "link": F.col("StreetImageLink"),
        "province_id": F.col("ProvinceCode"),
    }


def reliable_flag(country: Column, unfiltered: Collection[str] = ()) -> Column:
    """The reliability rule; any NULL in it counts as not reliable.

    For the countries of `unfiltered`, whose feeds have no filter column, the
    sample size alone decides.
    """
    gate = F.when(country.isin(*unfiltered), F.lit(True)) if unfiltered else F
    gate = gate.when(country == "India", F.col("exclude_flag") == 0).otherwise(F.col("analysis_status") == "Valid")
    return F.coalesce(gate & (F.col("sample_size") >= config.MIN_SAMPLE), F.lit(False))


def _with_filter_column(raw: DataFrame, feed: str) -> DataFrame:
    """`raw` with its feed's filter column, NULL where the feed lacks it."""
    name = feeds.FILTER_COLUMNS[feed]
    return raw if name in raw.columns else raw.withColumn(name, F.lit(None).cast(feeds.SCHEMAS[feed][name].dataType))


def harmonise_india(raw: DataFrame, factor: DataFrame | None = None) -> DataFrame:
    """Every India row in unified names; the rank rescale is decided over `raw` unless given."""
    cols = india_columns()
    out = _with_rank(_with_filter_column(raw, feeds.INDIA_FEED), factor).select(*[c.alias(n) for n, c in cols.items()], "rank_pct", "delivered_at", "geometry", "measured_to")
    return out


def harmonise_thailand(raw: DataFrame, factor: DataFrame | None = None) -> DataFrame:
    """Every Thailand row in unified names; the rank rescale is decided over `raw` unless given."""
    cols = thailand_columns()
    out = _with_rank(_with_filter_column(raw, feeds.THAILAND_FEED), factor).select(*[c.alias(n) for n, c in cols.items()], "rank_pct", "delivered_at", "geometry", "measured_to")
    return out


def _unfiltered(india_raw: DataFrame, thailand_raw: DataFrame) -> list[str]:
    """Countries whose feed has no filter column."""
    given = {feeds.INDIA_FEED: india_raw, feeds.THAILAND_FEED: thailand_raw}
    return [feeds.FEED_COUNTRY[feed] for feed, raw in given.items() if feeds.FILTER_COLUMNS[feed] not in raw.columns]


def unified_deliveries(india_raw: DataFrame, thailand_raw: DataFrame) -> DataFrame:
    """Every delivered row of both feeds in unified terms, without rank, and whether it is reliable (`ok`)."""
    india = _with_filter_column(india_raw, feeds.INDIA_FEED).select(*[c.alias(n) for n, c in india_columns().items()], "delivered_at")
    thailand = _with_filter_column(thailand_raw, feeds.THAILAND_FEED).select(
        *[c.alias(n) for n, c in thailand_columns().items()], "delivered_at"
    )
    return india.unionByName(thailand).withColumn("ok", reliable_flag(F.col("country"), _unfiltered(india_raw, thailand_raw)))


def land_feeds(india_raw: DataFrame, thailand_raw: DataFrame) -> DataFrame:
    """Current segments of both feeds, harmonised, stacked and flagged.

    One row per (country, segment_id): unified columns plus the pass-through
    columns needed later (flags, percent over, link, geometry, measurement).
    A feed without its filter column (see `feeds.resolve_columns`) has no
    segment excluded by it.
    """
    india = harmonise_india(
        current_deliveries(india_raw, "DISSOLVE_ID"), current_rank_factor(india_raw, "DISSOLVE_ID")
    )
    thailand = harmonise_thailand(
        current_deliveries(thailand_raw, "OBJECTID"), current_rank_factor(thailand_raw, "OBJECTID")
    )
    stacked = india.unionByName(thailand)
    return stacked.withColumn("ok", reliable_flag(F.col("country"), _unfiltered(india_raw, thailand_raw))).select(*UNIFIED_COLUMNS, *PASS_THROUGH)


def reliable(landed: DataFrame) -> DataFrame:
    return landed.filter(F.col("ok"))


def low_confidence(landed: DataFrame) -> DataFrame:
    """Rows failing the rule; with `reliable` they partition the landed rows."""
    return landed.filter(~F.col("ok")).withColumn("low_confidence", F.lit(True))
