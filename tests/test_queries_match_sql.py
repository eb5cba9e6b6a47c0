"""Every deterministic query equals its reference SQL, run in DuckDB over the same inputs.

Runs on a regular scale and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir, duckdb_rows
from venuelens.plans import exports, modeling, queries
from venuelens.plans import reference_sql as sql

CASES = {
    "clean_survey_export": (exports.clean_survey_export, sql.CLEAN_SURVEY_EXPORT_SQL),
    "census_non_null_counts": (queries.census_non_null_counts, sql.CENSUS_NON_NULL_COUNTS_SQL),
    "wide_business_score": (queries.wide_business_score, sql.WIDE_BUSINESS_SCORE_SQL),
    "population_shares": (queries.population_shares, sql.POPULATION_SHARES_SQL),
    "established_businesses": (queries.established_businesses, sql.ESTABLISHED_BUSINESSES_SQL),
    "fact_non_null_counts": (queries.fact_non_null_counts, sql.FACT_NON_NULL_COUNTS_SQL),
    "preview_fact": (queries.preview_fact, sql.PREVIEW_FACT_SQL),
    "price_range_success": (queries.price_range_success, sql.PRICE_RANGE_SUCCESS_SQL),
    "flag_success_rates": (queries.flag_success_rates, sql.FLAG_SUCCESS_RATES_SQL),
    "success_threshold_exact": (queries.success_threshold_exact, sql.SUCCESS_THRESHOLD_EXACT_SQL),
    "corr_attributes_metric": (queries.corr_attributes_metric, sql.CORR_ATTRIBUTES_METRIC_SQL),
    "corr_attributes_class": (queries.corr_attributes_class, sql.CORR_ATTRIBUTES_CLASS_SQL),
    "corr_census_class": (queries.corr_census_class, sql.CORR_CENSUS_CLASS_SQL),
    "corr_census_metric": (queries.corr_census_metric, sql.CORR_CENSUS_METRIC_SQL),
    "corr_area_class": (queries.corr_area_class, sql.CORR_AREA_CLASS_SQL),
    "correlation_report": (queries.correlation_report, sql.CORRELATION_REPORT_SQL),
    "corr_price_mean_score": (queries.corr_price_mean_score, sql.CORR_PRICE_MEAN_SCORE_SQL),
    "area_mean_score": (queries.area_mean_score, sql.AREA_MEAN_SCORE_SQL),
    "area_class_by_mean": (queries.area_class_by_mean, sql.AREA_CLASS_BY_MEAN_SQL),
    "business_scores_by_county": (queries.business_scores_by_county, sql.BUSINESS_SCORES_BY_COUNTY_SQL),
    "county_mean_score": (queries.county_mean_score, sql.COUNTY_MEAN_SCORE_SQL),
    "county_score_normalized": (queries.county_score_normalized, sql.COUNTY_SCORE_NORMALIZED_SQL),
    "business_feature_vectors": (queries.business_feature_vectors, sql.BUSINESS_FEATURE_VECTORS_SQL),
    "train_test_split_fact": (queries.train_test_split_fact, sql.TRAIN_TEST_SPLIT_FACT_SQL),
    "area_regression_split": (queries.area_regression_split, sql.AREA_REGRESSION_SPLIT_SQL),
    "county_success_map": (exports.county_success_map, sql.COUNTY_SUCCESS_MAP_SQL),
    "class_scatter_points": (exports.class_scatter_points, sql.CLASS_SCATTER_POINTS_SQL),
    "export_zip_success_file": (exports.export_zip_success_file, sql.EXPORT_ZIP_SUCCESS_FILE_SQL),
    "export_mean_success_housing": (exports.export_mean_success_housing, sql.EXPORT_MEAN_SUCCESS_HOUSING_SQL),
    "export_business_scores": (exports.export_business_scores, sql.EXPORT_BUSINESS_SCORES_SQL),
    "register_source_tables": (exports.register_source_tables, sql.REGISTER_SOURCE_TABLES_SQL),
    "build_all_tables": (exports.build_all_tables, sql.BUILD_ALL_TABLES_SQL),
    "build_census": (exports.build_census, sql.CENSUS_SQL),
    "read_census_csv": (exports.read_census_csv, sql.CENSUS_SQL),
    "business_flags": (exports.business_flags, sql.BUSINESS_FLAGS_SQL),
    "review_summary": (exports.review_summary, sql.REVIEW_SUMMARY_SQL),
    "business_review_span": (exports.business_review_span, sql.BUSINESS_REVIEW_SPAN_SQL),
    "business_census_merge": (exports.business_census_merge, sql.BUSINESS_CENSUS_MERGE_SQL),
    "build_success_table": (exports.build_success_table, sql.SUCCESS_TABLE_SQL),
    "area_success": (exports.area_success, sql.AREA_SUCCESS_SQL),
    "area_census_merge": (exports.area_census_merge, sql.AREA_CENSUS_MERGE_SQL),
    "fit_area_ols": (modeling.fit_area_ols, sql.FIT_AREA_OLS_SQL),
    "fit_area_ridge": (modeling.fit_area_ridge, sql.FIT_AREA_RIDGE_SQL),
    "fit_area_lasso": (modeling.fit_area_lasso, sql.FIT_AREA_LASSO_SQL),
    "area_regression_predictions": (modeling.area_regression_predictions, sql.AREA_REGRESSION_PREDICTIONS_SQL),
    "area_regression_metrics": (modeling.area_regression_metrics, sql.AREA_REGRESSION_METRICS_SQL),
    "area_price_regression_job": (modeling.area_price_regression_job, sql.AREA_PRICE_REGRESSION_JOB_SQL),
    "save_and_reload_model": (modeling.save_and_reload_model, sql.SAVE_AND_RELOAD_MODEL_SQL),
    "success_by_state": (queries.success_by_state, sql.SUCCESS_BY_STATE_SQL),
    "county_success_weighted": (queries.county_success_weighted, sql.COUNTY_SUCCESS_WEIGHTED_SQL),
    "review_votes_success": (queries.review_votes_success, sql.REVIEW_VOTES_SUCCESS_SQL),
    "review_rating_drift": (queries.review_rating_drift, sql.REVIEW_RATING_DRIFT_SQL),
    "area_success_by_price_band": (queries.area_success_by_price_band, sql.AREA_SUCCESS_BY_PRICE_BAND_SQL),
    "hours_success": (queries.hours_success, sql.HOURS_SUCCESS_SQL),
    "lost_businesses": (queries.lost_businesses, sql.LOST_BUSINESSES_SQL),
    "review_words_by_success": (queries.review_words_by_success, sql.REVIEW_WORDS_BY_SUCCESS_SQL),
    "flag_effect_within_area": (queries.flag_effect_within_area, sql.FLAG_EFFECT_WITHIN_AREA_SQL),
    "duplicate_businesses": (queries.duplicate_businesses, sql.DUPLICATE_BUSINESSES_SQL),
    "similar_restaurants": (queries.similar_restaurants, sql.SIMILAR_RESTAURANTS_SQL),
    "business_survival": (queries.business_survival, sql.BUSINESS_SURVIVAL_SQL),
    "review_bursts": (queries.review_bursts, sql.REVIEW_BURSTS_SQL),
    "matched_flag_effect": (queries.matched_flag_effect, sql.MATCHED_FLAG_EFFECT_SQL),
    "effect_intervals": (queries.effect_intervals, sql.EFFECT_INTERVALS_SQL),
    "area_autocorrelation": (queries.area_autocorrelation, sql.AREA_AUTOCORRELATION_SQL),
    "attribute_rules": (queries.attribute_rules, sql.ATTRIBUTE_RULES_SQL),
    "cuisine_success": (queries.cuisine_success, sql.CUISINE_SUCCESS_SQL),
    "price_score_points": (queries.price_score_points, sql.PRICE_SCORE_POINTS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, dataset):
    query, reference = CASES[name]
    root = data_dir(dataset)
    cols, rows = duckdb_rows(root, reference)
    assert_same_rows(query(spark, root), cols, rows)
