"""Reports whose result plain SQL can state agree with an independent DuckDB statement."""

from __future__ import annotations

import pytest

from agreement import duck, rows_of, same_rows, spark_rows
from limitwise.plans import audit_reports as ar
from limitwise.plans import feature_reports as fr
from limitwise.plans import landing_reports as lr
from limitwise.plans import profile_reports as pr
from limitwise.plans import score_reports as sr
from limitwise.plans import stream_reports as st

CASES = {
    "landed": (lr.land_segment_feeds, lr.LANDED_SEGMENTS_SQL),
    "low_confidence": (lr.low_confidence_segments, lr.LOW_CONFIDENCE_SQL),
    "deliveries": (lr.upsert_segment_deliveries, lr.DELIVERY_TABLE_SQL),
    "limits": (lr.parse_speed_limit, lr.PARSED_LIMITS_SQL),
    "id_overlap": (lr.id_overlap, lr.ID_OVERLAP_SQL),
    "speed_gap": (fr.speed_gap, fr.SPEED_GAP_SQL),
    "speed_gap_norm": (fr.speed_gap_norm, fr.SPEED_GAP_NORM_SQL),
    "road_mismatch": (fr.road_mismatch, fr.ROAD_MISMATCH_SQL),
    "urban_flag": (fr.urban_flag, fr.URBAN_FLAG_SQL),
    "confidence": (fr.confidence_weight, fr.CONFIDENCE_WEIGHT_SQL),
    "band": (fr.fatality_band, fr.FATALITY_BAND_SQL),
    "urban_only": (fr.vru_urban_only, fr.URBAN_ONLY_EXPOSURE_SQL),
    "secondary_55": (fr.class_limit_check, fr.SECONDARY_AT_55_SQL),
    "scores_no_layers": (sr.score_without_layers, sr.URBAN_ONLY_SCORES_SQL),
    "anomaly_flag": (pr.anomaly_flag, pr.ANOMALY_FLAG_SQL),
    "anomaly_share": (pr.anomaly_share, pr.ANOMALY_SHARE_SQL),
    "long_share": (pr.long_share, pr.LONG_SHARE_SQL),
    "layer_bounds": (pr.layer_bounds, pr.LAYER_BOUNDS_SQL),
    "lag_profile": (pr.delivery_lag_profile, pr.DELIVERY_LAG_SQL),
    "harmonised_india": (lr.harmonise_india, lr.HARMONISED_INDIA_SQL),
    "harmonised_thailand": (lr.harmonise_thailand, lr.HARMONISED_THAILAND_SQL),
    "rank_rescale": (lr.rescale_rank, lr.RANK_RESCALE_SQL),
    "detected_country": (lr.detect_country, lr.DETECTED_COUNTRY_SQL),
    "layer_countries": (lr.layer_countries, lr.LAYER_COUNTRIES_SQL),
    "null_counts": (pr.null_counts, pr.NULL_COUNTS_SQL),
    "province_load": (ar.province_load, ar.PROVINCE_LOAD_SQL),
    "redelivery_changes": (ar.redelivery_changes, ar.REDELIVERY_CHANGES_SQL),
    "stream_segments": (st.stream_segment_deliveries, lr.DELIVERY_TABLE_SQL),
    "stream_counts": (st.stream_reliability_counts, st.STREAM_RELIABILITY_SQL),
    "stream_windows": (st.stream_delivery_windows, st.STREAM_WINDOWS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_agrees_with_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    data_dir = str(data_root / folder)
    got = fn(spark, data_dir)
    cols = got.columns
    want = duck(data_dir, sql)
    ok, why = same_rows(spark_rows(got, cols), rows_of(want, cols))
    assert ok, why
