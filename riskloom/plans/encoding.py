"""Queries for transaction feature encoding and feature importance."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.encode import apply_preprocessor, encode_with_woe
from riskloom.operators import importance
from riskloom.operators.customers import attach_customer_stats, customer_stats
from riskloom.operators.evidence import EvidenceWeights
from riskloom.operators.logistic import fit_encoded_matrix
from riskloom.operators.preprocessing import (
    MATRIX_NUMERIC_COLUMNS,
    Preprocessor,
    impute,
)
from riskloom.operators.timeline import with_time_features
from riskloom.plans.inputs import labeled_transactions, raw_transactions
from riskloom.schema import CATEGORY_COLUMNS, CUSTOMER_KEY, MONEY_COLUMNS
from riskloom.sources.tables import read_table, table_path
from riskloom.storage.scratch import materialize, new_scratch_path

_FLAG_NAMES = {
    "product_category_flags": "category_flags",
    "channel_id_flags": "channel_flags",
}


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monetary values with the median and missing categories with a placeholder."""
    transactions = raw_transactions(spark, data_dir).select(
        "transaction_id", *MONEY_COLUMNS, *CATEGORY_COLUMNS
    )
    return impute(transactions, MONEY_COLUMNS, CATEGORY_COLUMNS)


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save medians, scaling parameters and vocabularies, then return the saved matrix layout."""
    return Preprocessor.load(spark, _save_preprocessor(spark, data_dir)).layout()


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode transactions as imputed, standardised numeric features and one-hot categories."""
    enriched_df, preprocessor = _enrich_and_fit(raw_transactions(spark, data_dir))
    return preprocessor.matrix(enriched_df, "transaction_id").withColumnsRenamed(
        _FLAG_NAMES
    )


def encode_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed messages and encode them with the saved preprocessor fitted on historical data."""
    feed = read_table(spark, data_dir, "transaction_feed")
    messages = materialize(
        feed.select(
            "message_id", CUSTOMER_KEY, *MONEY_COLUMNS, *CATEGORY_COLUMNS
        ).distinct()
    )
    preprocessor = Preprocessor.load(spark, _save_preprocessor(spark, data_dir))
    return preprocessor.matrix(
        attach_customer_stats(messages), "message_id"
    ).withColumnsRenamed(_FLAG_NAMES)


def apply_saved_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the encoding job on pilot transactions with the saved preprocessor fitted on historical data."""
    input_path = table_path(data_dir, "pilot_transactions")
    preprocessor_path = _save_preprocessor(spark, data_dir)
    version = apply_preprocessor(
        spark, input_path, preprocessor_path, new_scratch_path(spark, "matrix")
    )
    return spark.read.parquet(version.path("matrix")).selectExpr(
        "transaction_id",
        *(f"{name}_z" for name in MATRIX_NUMERIC_COLUMNS),
        "filled_count",
        "product_category_slot AS category_slot",
        "channel_id_slot AS channel_slot",
    )


def woe_encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weight-of-evidence (WoE) job on labelled transactions and return the encoded rows."""
    version = encode_with_woe(
        spark,
        table_path(data_dir, "labeled_transactions"),
        new_scratch_path(spark, "evidence"),
    )
    return spark.read.parquet(version.path("encoded"))


def information_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate features by information value (IV), computed from their weights of evidence."""
    return EvidenceWeights.fit(
        _load_predictor_tables(spark, data_dir)
    ).information_values()


def encoded_matrix_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression coefficients on encoded transactions to assess what categorical features add."""
    return fit_encoded_matrix(*_enrich_and_fit(labeled_transactions(spark, data_dir)))


def bin_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-risk transaction rate for each bin of each candidate feature."""
    return importance.compute_bin_target_rates(_load_predictor_tables(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate features by how much the target rate varies across bins."""
    return importance.compute_feature_importance(
        _load_predictor_tables(spark, data_dir)
    )


def approx_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance using histogram-based bin edges with at most 5% rank error."""
    predictor_tables = _load_predictor_tables(spark, data_dir)
    bins = importance.fit_predictor_bins(predictor_tables, rank_error=0.05)
    return importance.compute_feature_importance(predictor_tables, bins=bins)


def _enrich_and_fit(transactions: DataFrame) -> tuple[DataFrame, Preprocessor]:
    stats = customer_stats(transactions)
    return attach_customer_stats(transactions, stats), Preprocessor.fit(
        [transactions, stats]
    )


def _save_preprocessor(spark: SparkSession, data_dir: str) -> str:
    history = raw_transactions(spark, data_dir)
    path = new_scratch_path(spark, "preprocessor")
    Preprocessor.fit([history, customer_stats(history)]).save(path)
    return path


def _load_predictor_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    transactions = labeled_transactions(spark, data_dir)
    return [with_time_features(transactions), customer_stats(transactions)]
