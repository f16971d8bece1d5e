"""Every report with an exact SQL statement matches it on the small tables and
on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from compare import diff, duck, duck_rows, spark_rows

from likewise.plans import catalog
from likewise.plans import reference_sql as sql

CASES = {
    "scan_day_window": sql.SCAN_DAY_WINDOW_SQL,
    "scan_aligned_sources": sql.SCAN_ALIGNED_SOURCES_SQL,
    "union_sources": sql.UNION_SOURCES_SQL,
    "read_app_tag_dictionary": sql.READ_APP_TAG_DICTIONARY_SQL,
    "read_aoi_dictionary": sql.READ_AOI_DICTIONARY_SQL,
    "read_model_dictionary": sql.READ_MODEL_DICTIONARY_SQL,
    "read_top_app_dictionary": sql.READ_TOP_APP_DICTIONARY_SQL,
    "read_model_weights": sql.READ_MODEL_WEIGHTS_SQL,
    "extract_apps": sql.EXTRACT_APPS_SQL,
    "extract_models": sql.EXTRACT_MODELS_SQL,
    "extract_aois": sql.EXTRACT_AOIS_SQL,
    "extract_ad_events": sql.EXTRACT_AD_EVENTS_SQL,
    "quarantine_bad_log_rows": sql.QUARANTINE_BAD_LOG_ROWS_SQL,
    "daily_app_sets": sql.DAILY_APP_SETS_SQL,
    "daily_aoi_sets": sql.DAILY_AOI_SETS_SQL,
    "daily_model_sets": sql.DAILY_MODEL_SETS_SQL,
    "period_app_sets": sql.PERIOD_APP_SETS_SQL,
    "period_aoi_sets": sql.PERIOD_AOI_SETS_SQL,
    "period_model_sets": sql.PERIOD_MODEL_SETS_SQL,
    "merge_set_tables": sql.MERGE_SET_TABLES_SQL,
    "encode_app_tags": sql.ENCODE_APP_TAGS_SQL,
    "encode_aois": sql.ENCODE_AOIS_SQL,
    "encode_models": sql.ENCODE_MODELS_SQL,
    "encode_top_apps": sql.ENCODE_TOP_APPS_SQL,
    "assemble_features": sql.ASSEMBLE_FEATURES_SQL,
    "standard_feature_table": sql.FEATURE_TABLE_SQL,
    "build_feature_table": sql.FEATURE_TABLE_SQL,
    "build_top_app_feature_table": sql.BUILD_TOP_APP_FEATURE_TABLE_SQL,
    "record_count": sql.RECORD_COUNT_SQL,
    "feature_frequencies": sql.FEATURE_FREQUENCIES_SQL,
    "feature_pair_counts": sql.FEATURE_PAIR_COUNTS_SQL,
    "describe_features": sql.DESCRIBE_FEATURES_SQL,
    "export_feature_report": sql.EXPORT_FEATURE_REPORT_SQL,
    "export_pair_report": sql.EXPORT_PAIR_REPORT_SQL,
    "seed_feature_lift": sql.SEED_FEATURE_LIFT_SQL,
    "score_devices": sql.SCORE_DEVICES_SQL,
    "rank_devices": sql.RANK_DEVICES_SQL,
    "top_k_devices": sql.TOP_K_DEVICES_SQL,
    "lookalike_scoring": sql.LOOKALIKE_SCORING_SQL,
    "export_scores": sql.EXPORT_SCORES_SQL,
    "filter_genuine_macs": sql.FILTER_GENUINE_MACS_SQL,
    "resolve_device_ids": sql.RESOLVE_DEVICE_IDS_SQL,
    "seed_macs_to_devices": sql.SEED_MACS_TO_DEVICES_SQL,
    "match_seeds": sql.MATCH_SEEDS_SQL,
    "sample_devices": sql.SAMPLE_DEVICES_SQL,
    "build_training_set": sql.BUILD_TRAINING_SET_SQL,
    "export_libsvm": sql.EXPORT_LIBSVM_SQL,
    "labelled_training_export": sql.LABELLED_TRAINING_EXPORT_SQL,
    "seed_macs_to_training_set": sql.SEED_MACS_TO_TRAINING_SET_SQL,
    "package_launch_counts": sql.PACKAGE_LAUNCH_COUNTS_SQL,
    "day_ordinals": sql.DAY_ORDINALS_SQL,
    "launch_timeline": sql.LAUNCH_TIMELINE_SQL,
    "export_timeline": sql.EXPORT_TIMELINE_SQL,
    "build_activity_features": sql.BUILD_ACTIVITY_FEATURES_SQL,
    "active_hours": sql.ACTIVE_HOURS_SQL,
    "device_hour_profile": sql.DEVICE_HOUR_PROFILE_SQL,
    "active_hours_text_io": sql.ACTIVE_HOURS_TEXT_IO_SQL,
    "build_hour_profiles": sql.BUILD_HOUR_PROFILES_SQL,
    "app_sets_text_io": sql.APP_SETS_TEXT_IO_SQL,
    "aoi_sets_text_io": sql.AOI_SETS_TEXT_IO_SQL,
    "model_sets_text_io": sql.MODEL_SETS_TEXT_IO_SQL,
    "daily_store_roundtrip": sql.DAILY_STORE_ROUNDTRIP_SQL,
    "incremental_period_refresh": sql.INCREMENTAL_PERIOD_REFRESH_SQL,
    "weekday_window_build": sql.WEEKDAY_WINDOW_BUILD_SQL,
    "legacy_hash_feature_build": sql.FEATURE_TABLE_SQL,
}

# The odd tables (nulls, repeated rows, repeated keys) run every report too.
ODD = sorted(CASES)

_cons = {}


def _con(folder: str):
    if folder not in _cons:
        _cons[folder] = duck(folder)
    return _cons[folder]


def _check(spark, folder: str, name: str) -> None:
    got = spark_rows(getattr(catalog, name)(spark, folder))
    want = duck_rows(_con(folder), CASES[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)
