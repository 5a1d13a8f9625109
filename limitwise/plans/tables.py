"""Shared building blocks of the jobs: inputs, landed segments, features, scores.

The stage tables every report starts from (landed segments, features,
scores) are written once per input and session as committed hand-off tables
under the shared checkpoint folder, then read by each report. This cuts the
lineage at the same boundaries where the work naturally splits, keeps global
statistics from recomputing their upstream, and lets a lost executor cost a
stage rather than the whole chain. A new session whose input files differ
(size or modification time) gets a new set of hand-offs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise.operators import density as density_ops
from limitwise.operators import features as feature_ops
from limitwise.operators import landing, scoring
from limitwise.operators import zones as zone_ops
from limitwise.session import new_run_folder
from limitwise.sources import feeds
from limitwise.sources.handoff import HandoffStore

_WORKSPACES: dict[tuple, "Workspace"] = {}
_FINGERPRINTS: dict[tuple, str] = {}


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Size and modification time of the input tables, hashed; listed once per session and folder.

    Input folders are treated as fixed for the life of a session: the
    recursive size listing is costly on object stores holding many files,
    so it is not repeated for every report.
    """
    memo_key = (spark.sparkContext.applicationId, data_dir)
    if memo_key not in _FINGERPRINTS:
        _FINGERPRINTS[memo_key] = _list_fingerprint(spark, data_dir)
    return _FINGERPRINTS[memo_key]


def _list_fingerprint(spark: SparkSession, data_dir: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in feeds.SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(feeds.table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            status = fs.getFileStatus(path)
            size = fs.getContentSummary(path).getLength()
            parts.append(f"{name}:{size}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


class Workspace:
    """Stage tables of one input folder, built lazily and shared by the reports."""

    def __init__(self, spark: SparkSession, data_dir: str, store: HandoffStore | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store or HandoffStore(spark, new_run_folder(spark, "stages"))
        # Per-segment sensitivity flags of this input, once computed (see score reports).
        self.sensitivity = None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        key = (spark.sparkContext.applicationId, data_dir, _fingerprint(spark, data_dir))
        ws = _WORKSPACES.get(key)
        if ws is None:
            ws = cls(spark, data_dir)
            _WORKSPACES[key] = ws
        return ws

    # raw inputs
    def india_raw(self) -> DataFrame:
        return feeds.read_india(self.spark, self.data_dir)

    def thailand_raw(self) -> DataFrame:
        return feeds.read_thailand(self.spark, self.data_dir)

    def zones(self) -> DataFrame:
        return zone_ops.zone_rates(
            feeds.read_table(self.spark, self.data_dir, feeds.INDIA_ZONES),
            feeds.read_table(self.spark, self.data_dir, feeds.THAILAND_ZONES),
        )

    def all_zones(self) -> DataFrame:
        """Both zone layers, those without a usable helmet rate included."""
        return zone_ops.zone_rates(
            feeds.read_table(self.spark, self.data_dir, feeds.INDIA_ZONES),
            feeds.read_table(self.spark, self.data_dir, feeds.THAILAND_ZONES).withColumn("INCLUDE", F.lit("Y")),
        )

    def cells(self, rasters: Collection[str] = (feeds.DENSITY_CELLS,)) -> DataFrame:
        """Cells of the given density tables, none for a table that is absent."""
        return feeds.read_cells(self.spark, self.data_dir, rasters)

    # stages
    def landed(self) -> DataFrame:
        """Current segments of both feeds, harmonised and flagged (`ok`)."""
        return self.store.get_or_build("landed", lambda: landing.land_feeds(self.india_raw(), self.thailand_raw()))

    def reliable(self) -> DataFrame:
        return landing.reliable(self.landed())

    def low_confidence(self) -> DataFrame:
        return landing.low_confidence(self.landed())

    def placements(self) -> DataFrame:
        """The zone of each reliable segment."""
        return self.store.get_or_build(
            "zone_placements", lambda: zone_ops.zone_nearest(feature_ops.line_points(self.reliable()), self.zones())
        )

    def densities(self, rasters: Collection[str] = (feeds.DENSITY_CELLS,)) -> DataFrame:
        """The population density beside each reliable segment, from the given density tables."""
        lines = self.reliable().select("country", "segment_id", "geometry")
        return self.store.get_or_build(
            "-".join(["densities", *rasters]), lambda: density_ops.zonal_mean(lines, self.cells(rasters))
        )

    def features(
        self, with_zones: bool = True, with_density: bool = True, rasters: Collection[str] = (feeds.DENSITY_CELLS,)
    ) -> DataFrame:
        """All features of the reliable segments, with the chosen exposure layers."""
        name = "-".join([f"features_z{int(with_zones)}", *(rasters if with_density else ["no_density"])])
        return self.store.get_or_build(
            name,
            lambda: feature_ops.segment_features(
                self.reliable(),
                self.placements() if with_zones else None,
                self.densities(rasters) if with_density else None,
            ),
        )

    def scored(
        self, with_zones: bool = True, with_density: bool = True, rasters: Collection[str] = (feeds.DENSITY_CELLS,)
    ) -> DataFrame:
        """Features plus score and risk tier of the reliable segments."""
        return scoring.score_segments(self.features(with_zones, with_density, rasters))
