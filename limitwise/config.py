"""Fixed parameters of the speed-limit review.

Every value here is part of the method: changing one changes the results.
They are plain Python constants; functions turn them into Spark literals.
"""

from __future__ import annotations

# Safe System posted-speed range (min, max) in km/h per road class; exact
# lower-case class names, any other class text has no range.
SAFE_SYSTEM_RANGES: dict[str, tuple[int, int]] = {
    "motorway": (80, 110),
    "trunk": (60, 90),
    "primary": (50, 70),
    "secondary": (40, 60),
    "tertiary": (30, 50),
    "residential": (10, 30),
    "living_street": (5, 20),
    "unclassified": (20, 40),
}

# Pedestrian fatality probability by posted limit: (ceiling km/h, probability),
# the first ceiling not below the limit wins; above the last ceiling -> 1.00.
FATALITY_BANDS: list[tuple[int, float]] = [
    (20, 0.05),
    (30, 0.10),
    (40, 0.30),
    (50, 0.80),
    (60, 0.90),
]
FATALITY_ABOVE_LAST = 1.00

# Vulnerable-road-user exposure components and their blend weights.
VRU_WEIGHTS: dict[str, float] = {
    "urban_flag": 0.24,
    "helmet_risk_norm": 0.36,
    "pop_density_norm": 0.40,
}

# Score weights, in summation order.
BASE_WEIGHTS: dict[str, float] = {
    "speed_gap_norm": 0.30,
    "road_mismatch": 0.25,
    "bio_risk": 0.30,
    "vru_exposure": 0.15,
}

# Risk tiers: score thresholds, highest first.
TIER_HIGH = "High risk"
TIER_MEDIUM = "Medium risk"
TIER_LOW = "Low risk"
TIER_INSUFFICIENT = "Insufficient data"
TIER_THRESHOLDS: list[tuple[float, str]] = [(70.0, TIER_HIGH), (40.0, TIER_MEDIUM)]

# Map colour per tier, default colour for any other tier, and line weights.
TIER_COLOURS: dict[str, str] = {
    TIER_HIGH: "#E24B4A",
    TIER_MEDIUM: "#EF9F27",
    TIER_LOW: "#1D9E75",
    TIER_INSUFFICIENT: "#B4B2A9",
}
DEFAULT_COLOUR = "#B4B2A9"
HIGH_WEIGHT = 8
OTHER_WEIGHT = 6
LINE_OPACITY = 0.85

# Names under which exports deliver the fields a feed can't do without; the
# first one that a feed has is read.
FIELD_NAMES: dict[str, list[str]] = {
    "segment id": ["DISSOLVE_ID", "OBJECTID"],
    "road class": ["RoadClass", "class"],
    "sample size": ["Sample_Size_Total", "SampleSizeTotal"],
}

# Country boxes for feed detection, tested in this order; edges inclusive.
COUNTRY_BOXES: list[tuple[str, tuple[float, float], tuple[float, float]]] = [
    ("India", (68.0, 97.0), (8.0, 37.0)),
    ("Thailand", (97.0, 106.0), (5.0, 21.0)),
]

# Metric grid per country: UTM zone number (northern hemisphere).
UTM_ZONES: dict[str, int] = {"India": 43, "Thailand": 47}

# Reliability rule.
MIN_SAMPLE = 1000
LONG_SEGMENT_KM = 10.0
LONG_SEGMENT_CONFIDENCE = 0.5

# Anomaly rule: raw gap above this while no vehicle is reported over the limit.
ANOMALY_GAP_KMH = 20.0

# Sensitivity analysis: share of segments in the top set, grid step and range.
TOP_SHARE = 0.20
GRID_STEP = 0.05
GRID_MAX_DELTA = 0.10
ROBUST_OVERLAP_PCT = 70.0
WEAK_CORRELATION = 0.3

# Population density: buffer around each line, and the raster's nodata value.
DENSITY_BUFFER_M = 100.0
DENSITY_NODATA = -99999.0
# Area of a raster cell at the equator, in square kilometres; it shrinks with the cosine of the latitude.
DENSITY_CELL_KM2 = 0.0123643

# Map layers: simplification tolerance and snapping grid, in degrees.
SCORED_SIMPLIFY_DEG = 0.0003
SCORED_GRID_DEG = 0.00001
LOW_SIMPLIFY_DEG = 0.0015
LOW_GRID_DEG = 0.0001

# Street imagery link.
IMAGERY_URL_PREFIX = "https://www.mapillary.com/app/?lat="
IMAGERY_ZOOM = 16
POPUP_TEXT = "View street imagery"

# Models.
SPLIT_SEED = 42
HELD_OUT_SHARE = 0.2
MIN_LEAF_ROWS = 20
FOREST_TREES = 100
# Spark's trees need a limit; at 12 levels leaves reach their least size first on most paths.
FOREST_MAX_DEPTH = 12
# Trees tell so many ranges of a continuous feature apart.
FOREST_BUCKETS = 32
DISTILL_FEATURES = [
    "speed_gap_norm",
    "road_mismatch",
    "urban_flag",
    "vru_exposure",
    "bio_risk",
    "confidence",
]
DISTILL_CONTINUOUS = ["speed_gap_norm", "vru_exposure", "bio_risk"]
CONTEXT_CATEGORIES = ["road_class", "country"]
CONTEXT_NUMERICS = ["urban_flag", "road_length_km"]
CONTEXT_CONTINUOUS = ["road_length_km"]
