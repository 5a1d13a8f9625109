"""GeoJSON segment files read into the raw feed schemas.

Two layouts are read:

* ``lines``: newline-delimited GeoJSON, one Feature object per line. Spark
  splits these files like any text file, so a single large file still spreads
  over many tasks; this is the layout for large deliveries.
* ``collection``: one FeatureCollection object per file. A file is parsed
  whole by one task, so deliveries in this layout should come as many
  moderate files rather than one huge one.

A single large collection is read by `read_collections` instead: many tasks
read it in byte ranges cut between features, and damaged features are kept
apart with the reason.

Feature ``properties`` are parsed with the feed's declared schema (a field of
the wrong type becomes NULL instead of changing the table's schema), and the
LineString ``coordinates`` become the library's line type,
``array<struct<lon,lat>>`` in WGS84 degrees.

Coordinates arrive in a declared coordinate reference system: the ``crs``
argument when given, else the collection's own ``crs`` member, else WGS84.
WGS84 longitude/latitude (EPSG:4326, OGC CRS84) is kept as is; UTM zones on
WGS84 (EPSG:326zz north, EPSG:327zz south) are converted back to degrees.
Any other system stops the job with an error naming it. Geometries other
than LineString read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limitwise.functions import utm
from limitwise.sources import feeds

LAYOUTS = ("lines", "collection")
WGS84 = "EPSG:4326"

# Names of WGS84 longitude/latitude accepted as is.
WGS84_NAMES = (
    "EPSG:4326",
    "urn:ogc:def:crs:EPSG::4326",
    "urn:ogc:def:crs:OGC:1.3:CRS84",
    "urn:ogc:def:crs:OGC::CRS84",
    "OGC:CRS84",
    "CRS84",
)
# EPSG codes of WGS84 UTM zones: 32601-32660 north, 32701-32760 south.
UTM_NORTH_BASE = 32600
UTM_SOUTH_BASE = 32700

_LINE_GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.DoubleType()))),
])
_CRS = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StructType([T.StructField("name", T.StringType())])),
])


def properties_schema(feed: str) -> T.StructType:
    """The feed's declared columns other than its geometry."""
    return T.StructType([f for f in feeds.SCHEMAS[feed].fields if f.name != "geometry"])


def feature_schema(properties: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", properties),
        T.StructField("geometry", _LINE_GEOMETRY),
    ])


def collection_schema(properties: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("crs", _CRS),
        T.StructField("features", T.ArrayType(feature_schema(properties))),
    ])


def _epsg_code(name: Column) -> Column:
    """The trailing EPSG number of a CRS name, e.g. 32647 of 'EPSG:32647'."""
    return F.regexp_extract(name, r"EPSG:+([0-9]+)$", 1).try_cast("int")


def to_wgs84(coordinates: Column, crs_name: Column) -> Column:
    """LineString coordinates in the named CRS as array<struct<lon,lat>> degrees.

    A vertex with fewer than two numbers makes the whole line NULL.
    """
    pairs = F.transform(coordinates, lambda c: F.struct(F.get(c, 0).alias("x"), F.get(c, 1).alias("y")))
    complete = F.forall(pairs, lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    code = _epsg_code(crs_name)
    is_wgs84 = crs_name.isin(*WGS84_NAMES)
    north = (code > UTM_NORTH_BASE) & (code <= UTM_NORTH_BASE + 60)
    south = (code > UTM_SOUTH_BASE) & (code <= UTM_SOUTH_BASE + 60)
    zone = F.when(north, code - UTM_NORTH_BASE).when(south, code - UTM_SOUTH_BASE)
    meridian = F.lit(-183.0) + F.lit(6.0) * zone
    false_northing = F.when(south, F.lit(utm.SOUTH_FALSE_NORTHING_M)).otherwise(F.lit(utm.FALSE_NORTHING_M))
    degrees = F.transform(pairs, lambda p: F.struct(p["x"].alias("lon"), p["y"].alias("lat")))
    converted = (
        F.when(is_wgs84, degrees)
        .when(north | south, utm.unproject_points(pairs, meridian, false_northing))
        .otherwise(F.raise_error(F.concat(F.lit("unsupported coordinate reference system: "), crs_name)))
    )
    return F.when(complete, converted).cast(feeds.LINE)


def _features(spark: SparkSession, paths: list[str], properties: T.StructType, layout: str) -> DataFrame:
    """(feature, file_crs) rows of the files; file_crs is NULL for the lines layout."""
    if layout == "lines":
        rows = spark.read.schema(feature_schema(properties)).option("mode", "PERMISSIVE").json(paths)
        return rows.select(F.struct(*rows.columns).alias("feature"), F.lit(None).cast("string").alias("file_crs"))
    if layout == "collection":
        files = spark.read.schema(collection_schema(properties)).option("multiLine", True).json(paths)
        return files.select(F.explode("features").alias("feature"), F.col("crs.properties.name").alias("file_crs"))
    raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")


def read_feature_files(
    spark: SparkSession,
    paths: str | list[str],
    feed: str,
    layout: str = "lines",
    crs: str | None = None,
) -> DataFrame:
    """Segment features of `paths` as rows of `feed`'s raw schema (declared column order).

    feed: a raw feed table name (`road_segments_in` or `road_segments_th`).
    crs: the coordinate reference system of the coordinates; None takes the
    collection's `crs` member, and WGS84 where there is none.
    """
    if feed not in feeds.FEED_COUNTRY:
        raise ValueError(f"not a segment feed: {feed}")
    paths = [paths] if isinstance(paths, str) else list(paths)
    props = properties_schema(feed)
    rows = _features(spark, paths, props, layout)
    declared = F.lit(crs) if crs is not None else F.coalesce(F.col("file_crs"), F.lit(WGS84))
    line = F.when(
        F.col("feature.geometry.type") == "LineString",
        to_wgs84(F.col("feature.geometry.coordinates"), declared),
    )
    out = rows.select(*[F.col(f"feature.properties.{f.name}").alias(f.name) for f in props.fields], line.alias("geometry"))
    return out.select(*[f.name for f in feeds.SCHEMAS[feed].fields])


# Every feature follows this member value, whatever line breaks and blanks a file has.
_FEATURE_MARK = '"Feature"'
_CRS_NAME = r'"crs"\s*:\s*\{.*?"name"\s*:\s*"([^"]+)"'


def read_collections(spark: SparkSession, paths: str | list[str], feed: str, crs: str | None = None) -> DataFrame:
    """Features of FeatureCollection files of any size: (file, refused, text, row).

    `row` is a struct of `feed`'s raw schema. `refused` is NULL for good
    features, else the reason: the text is no JSON object, or the geometry is
    neither null nor a line of number pairs. Each feature must name its type
    first, as map exports do. Coordinates are in `crs`, else in the system
    that the file names, else in WGS84 degrees.
    """
    files = spark.read.option("lineSep", _FEATURE_MARK).text(paths).select(F.col("_metadata.file_path").alias("file"), "value")
    properties = properties_schema(feed)
    geometry = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])
    schema = T.StructType([
        T.StructField("properties", properties), T.StructField("geometry", geometry), T.StructField("_damaged", T.StringType()),
    ])
    # What precedes the first feature of a file is the head of its collection.
    texts = files.filter(~F.col("value").rlike(r'^\s*\{')).withColumn("text", F.concat(F.lit('{"type":"Feature"'), "value"))
    parsed = texts.withColumn("_f", F.from_json("text", schema, {"columnNameOfCorruptRecord": "_damaged"}))
    points = F.from_json("_f.geometry.coordinates", T.ArrayType(T.ArrayType(T.DoubleType())))
    parsed = parsed.withColumn("_points", F.when(F.col("_f.geometry.type") == "LineString", points))
    is_line = (F.size("_points") > 0) & F.forall("_points", lambda p: F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())
    refused = F.when(F.col("_f").isNull() | F.col("_f._damaged").isNotNull(), F.lit("no JSON object")).when(
        F.col("_f.geometry").isNotNull() & ~F.coalesce(is_line, F.lit(False)), F.lit("geometry is no line of number pairs")
    )
    if crs is None:
        named = files.filter(F.col("value").contains('"crs"')).select("file", F.regexp_extract("value", _CRS_NAME, 1).alias("_crs"))
        named = named.filter("_crs != ''").groupBy("file").agg(F.first("_crs").alias("_crs"))
        # One row per file: sent to every task, so that the features of a large file stay spread out.
        parsed = parsed.join(F.broadcast(named), "file", "left")
    else:
        parsed = parsed.withColumn("_crs", F.lit(crs))
    judged = parsed.withColumn("refused", refused)
    line = F.when(F.col("refused").isNull(), to_wgs84(F.col("_points"), F.coalesce("_crs", F.lit(WGS84))))
    values = [line.alias(f.name) if f.name == "geometry" else F.col(f"_f.properties.{f.name}").alias(f.name) for f in feeds.SCHEMAS[feed]]
    return judged.select("file", "refused", "text", F.struct(*values).alias("row"))


def features_by_file(features: DataFrame) -> DataFrame:
    """(file, kept, refused): how many features of each file `read_collections` kept and refused."""
    return features.groupBy("file").agg(
        F.count_if(F.col("refused").isNull()).alias("kept"), F.count_if(F.col("refused").isNotNull()).alias("refused")
    )
