"""Declared schemas and readers for the raw segment feeds, zone layers and cells.

Feeds are read with their declared types rather than inferred ones, so a file
with a drifted type fails loudly at the scan instead of deep in a job. Exports
differ in some column names and leave others out; names are resolved from the
file's own schema while the plan is built.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limitwise import config
from limitwise.functions.numeric import parse_decimal

VERTEX = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
LINE = T.ArrayType(VERTEX)
POLYGON = T.ArrayType(T.ArrayType(VERTEX))

INDIA_FEED = "road_segments_in"
THAILAND_FEED = "road_segments_th"
INDIA_ZONES = "helmet_zones_in"
THAILAND_ZONES = "helmet_zones_th"
DENSITY_CELLS = "density_cells_in"
THAILAND_DENSITY_CELLS = "density_cells_th"
PLACES = "places"


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in spec])


# Source A (India) names and types.
INDIA_SCHEMA = _fields([
    ("DISSOLVE_ID", T.StringType()),
    ("class", T.StringType()),
    ("SpeedLimit", T.StringType()),
    ("F85thPercentileSpeed", T.DoubleType()),
    ("Sample_Size_Total", T.LongType()),
    ("SampleSize_avg", T.DoubleType()),
    ("ExcludeFromSpeedSPI", T.IntegerType()),
    ("UrbanPC", T.DoubleType()),
    ("RankedPercentile", T.DoubleType()),
    ("Shape_Length", T.DoubleType()),
    ("RoadLength", T.DoubleType()),
    ("PercentOverLimit", T.DoubleType()),
    ("StreetImageLink", T.StringType()),
    ("geometry", LINE),
    ("measured_to", T.TimestampType()),
    ("delivered_at", T.TimestampType()),
])

# Source B (Thailand) names and types.
THAILAND_SCHEMA = _fields([
    ("OBJECTID", T.LongType()),
    ("RoadClass", T.StringType()),
    ("SpeedLimit", T.DoubleType()),
    ("F85thPercentileSpeed", T.DoubleType()),
    ("SampleSizeTotal", T.LongType()),
    ("SampleSize_avg", T.DoubleType()),
    ("AnalysisStatus", T.StringType()),
    ("LandUse", T.StringType()),
    ("RankedPercentile", T.DoubleType()),
    ("Shape_Length", T.DoubleType()),
    ("RoadLength", T.DoubleType()),
    ("PercentOverLimit", T.DoubleType()),
    ("StreetImageLink", T.StringType()),
    ("ProvinceCode", T.IntegerType()),
    ("geometry", LINE),
    ("measured_to", T.TimestampType()),
    ("delivered_at", T.TimestampType()),
])

INDIA_ZONES_SCHEMA = _fields([
    ("zone_id", T.IntegerType()),
    ("zone_name", T.StringType()),
    ("AllRidersSPI", T.DoubleType()),
    ("geometry", POLYGON),
])

THAILAND_ZONES_SCHEMA = _fields([
    ("province_id", T.IntegerType()),
    ("province_name", T.StringType()),
    ("INCLUDE", T.StringType()),
    ("overall_helmet_use_pct", T.DoubleType()),
    ("geometry", POLYGON),
])

DENSITY_SCHEMA = _fields([
    ("cell_id", T.LongType()),
    ("country", T.StringType()),
    ("lon", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("density", T.FloatType()),
])

PLACES_SCHEMA = _fields([
    ("place_id", T.LongType()),
    ("country", T.StringType()),
    ("category", T.StringType()),
    ("lon", T.DoubleType()),
    ("lat", T.DoubleType()),
])

SCHEMAS = {
    INDIA_FEED: INDIA_SCHEMA,
    THAILAND_FEED: THAILAND_SCHEMA,
    INDIA_ZONES: INDIA_ZONES_SCHEMA,
    THAILAND_ZONES: THAILAND_ZONES_SCHEMA,
    DENSITY_CELLS: DENSITY_SCHEMA,
    THAILAND_DENSITY_CELLS: DENSITY_SCHEMA,
    PLACES: PLACES_SCHEMA,
}

# Which feed table holds which country's segments, and its id column.
FEED_COUNTRY = {INDIA_FEED: "India", THAILAND_FEED: "Thailand"}
FEED_ID = {INDIA_FEED: "DISSOLVE_ID", THAILAND_FEED: "OBJECTID"}

# Columns a feed may lack. Without a filter column nothing is excluded by it.
FILTER_COLUMNS = {INDIA_FEED: "ExcludeFromSpeedSPI", THAILAND_FEED: "AnalysisStatus"}
OPTIONAL_COLUMNS = {
    *FILTER_COLUMNS.values(), "SampleSize_avg", "UrbanPC", "LandUse", "RoadLength", "PercentOverLimit",
    "StreetImageLink", "ProvinceCode", "measured_to",
}


def column_names(present: Collection[str], feed: str) -> dict[str, str | None]:
    """For each declared column of a feed, the name it has among `present`, or None where it may be missing.

    Raises ValueError, naming the field, when the feed has none of the names
    of a field it can't do without.
    """
    found: dict[str, str | None] = {}
    for column in SCHEMAS[feed].fieldNames():
        field, names = next(((f, n) for f, n in config.FIELD_NAMES.items() if column in n), (column, [column]))
        found[column] = next((name for name in names if name in present), None)
        if found[column] is None and column not in OPTIONAL_COLUMNS:
            raise ValueError(f"{feed}: no column for the {field}; expected {' or '.join(names)}")
    return found


def resolve_columns(raw: DataFrame, feed: str) -> DataFrame:
    """A feed under its declared names and types, whatever its export calls them.

    Missing optional columns become NULL, but a missing filter column stays
    away, which tells landing not to filter by it. Text in a numeric column is
    read as a number where it is one.
    """
    columns = []
    for column, name in column_names(raw.columns, feed).items():
        kind = SCHEMAS[feed][column].dataType
        if name is not None:
            value = F.col(f"`{name}`")
            if isinstance(kind, T.NumericType) and isinstance(raw.schema[name].dataType, T.StringType):
                value = parse_decimal(value)
            columns.append(value.cast(kind).alias(column))
        elif column != FILTER_COLUMNS[feed]:
            columns.append(F.lit(None).cast(kind).alias(column))
    return raw.select(*columns)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_cells(spark: SparkSession, data_dir: str, rasters: Collection[str]) -> DataFrame:
    """The cells of all given density tables; a table that is not there has none."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    found = spark.createDataFrame([], DENSITY_SCHEMA)
    for name in rasters:
        path = files.Path(table_path(data_dir, name))
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            found = found.unionByName(read_table(spark, data_dir, name))
    return found


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """A segment feed from `data_dir` with its declared names and types, under whichever names its files have."""
    path = table_path(data_dir, feed)
    names = column_names(spark.read.parquet(path).columns, feed)
    stored = T.StructType([T.StructField(name, SCHEMAS[feed][column].dataType) for column, name in names.items() if name])
    return resolve_columns(spark.read.schema(stored).parquet(path), feed)


def read_india(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, INDIA_FEED)


def read_thailand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, THAILAND_FEED)
