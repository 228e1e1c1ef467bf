"""Test that each deterministic query exactly matches its reference SQL."""

import pytest

from riskloom.plans import (
    encoding,
    encoding_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    files,
    files_sql,
    labeling,
    labeling_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    exploration.profile_transactions: exploration_sql.COLUMN_SUMMARY_SQL,
    exploration.table_overview: exploration_sql.TABLE_OVERVIEW_SQL,
    exploration.preview_rows: exploration_sql.PREVIEW_ROWS_SQL,
    exploration.amount_histograms: exploration_sql.AMOUNT_HISTOGRAMS_SQL,
    exploration.amount_density: exploration_sql.AMOUNT_DENSITY_SQL,
    exploration.category_counts: exploration_sql.CATEGORY_COUNTS_SQL,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX_SQL,
    exploration.amount_box_stats: exploration_sql.AMOUNT_BOX_STATS_SQL,
    exploration.amount_outliers: exploration_sql.AMOUNT_OUTLIERS_SQL,
    exploration.category_amount_summary: exploration_sql.CATEGORY_AMOUNT_SUMMARY_SQL,
    exploration.varying_columns: exploration_sql.VARYING_COLUMNS_SQL,
    exploration.amount_percentile_ranks: exploration_sql.AMOUNT_PERCENTILE_RANKS_SQL,
    exploration.exact_amount_quantiles: exploration_sql.AMOUNT_QUANTILES_SQL,
    files.ingest_csv_exports: files_sql.INGESTED_LINES_SQL,
    files.infer_csv_schema: files_sql.INFERRED_SCHEMA_SQL,
    files.export_transactions_csv: files_sql.EXPORTED_TRANSACTIONS_SQL,
    features.time_features: features_sql.TIME_FEATURES_SQL,
    features.snapshot_time: features_sql.SNAPSHOT_TIME_SQL,
    features.attach_customer_stats: features_sql.ATTACHED_CUSTOMER_STATS_SQL,
    features.customer_features: features_sql.CUSTOMER_FEATURES_SQL,
    features.customer_activity_span: features_sql.ACTIVITY_SPAN_SQL,
    features.rfm_metrics: features_sql.RFM_METRICS_SQL,
    features.rfm_quintiles: features_sql.RFM_QUINTILES_SQL,
    features.customer_feature_correlations: features_sql.FEATURE_CORRELATIONS_SQL,
    features.monthly_feature_snapshots: features_sql.MONTHLY_SNAPSHOTS_SQL,
    features.refresh_customer_features: features_sql.REFRESHED_FEATURES_SQL,
    encoding.impute_missing_values: encoding_sql.IMPUTED_TRANSACTIONS_SQL,
    encoding.fit_preprocessor: encoding_sql.MATRIX_LAYOUT_SQL,
    encoding.encode_transactions: encoding_sql.ENCODED_TRANSACTIONS_SQL,
    encoding.encode_new_transactions: encoding_sql.ENCODED_MESSAGES_SQL,
    encoding.apply_saved_preprocessor: encoding_sql.PILOT_MATRIX_SQL,
    encoding.woe_encode_transactions: encoding_sql.EVIDENCE_ENCODING_SQL,
    encoding.bin_target_rates: encoding_sql.BIN_TARGET_RATES_SQL,
    encoding.feature_importance: encoding_sql.FEATURE_IMPORTANCE_SQL,
    labeling.assign_saved_segments: labeling_sql.ASSIGNED_SEGMENTS_SQL,
    labeling.segment_profiles: labeling_sql.SEGMENT_PROFILES_SQL,
    labeling.label_transactions: labeling_sql.TRANSACTION_LABELS_SQL,
    labeling.rank_risk_labels: labeling_sql.RANK_RISK_LABELS_SQL,
    labeling.customer_label: labeling_sql.CUSTOMER_LABEL_SQL,
    labeling.label_sufficiency: labeling_sql.LABEL_SUFFICIENCY_SQL,
    labeling.training_table: labeling_sql.TRAINING_TABLE_SQL,
    labeling.proxy_label_agreement: labeling_sql.LABEL_AGREEMENT_SQL,
    training.backtest_risk_signals: training_sql.BACKTEST_SQL,
    training.stratified_folds: training_sql.STRATIFIED_FOLDS_SQL,
    training.evaluate_models: training_sql.MODEL_METRICS_SQL,
    training.threshold_sweep: training_sql.THRESHOLD_SWEEP_SQL,
    training.score_decile_lift: training_sql.DECILE_LIFT_SQL,
    serving.validate_requests: serving_sql.VALIDATED_REQUESTS_SQL,
    serving.score_requests_batch: serving_sql.REQUEST_ANSWERS_SQL,
    serving.predict_with_latest_model: serving_sql.LATEST_PREDICTIONS_SQL,
    serving.score_customers: serving_sql.CUSTOMER_SCORES_SQL,
    serving.explain_scores: serving_sql.SCORE_EXPLANATIONS_SQL,
    serving.riskiest_customers: serving_sql.RISKIEST_CUSTOMERS_SQL,
    serving.risk_exposure_by_category: serving_sql.RISK_EXPOSURE_SQL,
    serving.risk_band_migration: serving_sql.BAND_MIGRATION_SQL,
    serving.request_rejection_summary: serving_sql.REJECTION_SUMMARY_SQL,
    serving.model_swap_matrix: serving_sql.MODEL_SWAP_SQL,
    serving.request_feature_drift: serving_sql.FEATURE_DRIFT_SQL,
    serving.request_history_gap: serving_sql.HISTORY_GAP_SQL,
    streams.score_requests_stream: streams_sql.RESPONSES_SQL,
    streams.stream_latest_scores: streams_sql.LATEST_DECISIONS_SQL,
    streams.stream_scoring_monitor: streams_sql.HOURLY_FIGURES_SQL,
    streams.stream_customer_features: streams_sql.FEED_FEATURES_SQL,
    streams.stream_rescore_customers: streams_sql.RESCORED_CUSTOMERS_SQL,
    streams.stream_amount_outliers: streams_sql.OUTLIER_ALERTS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_with_large_table_code_paths(
    spark, configure, awkward_dir, query
):
    configure(
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.files.maxPartitionBytes": "8k",
        }
    )
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)
