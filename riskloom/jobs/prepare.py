"""Prepare training data from raw transactions: time features, customer aggregates and a proxy label."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.customers import materialize_summary
from riskloom.operators.importance import compute_feature_importance
from riskloom.operators.joins import join_lookup
from riskloom.operators.preprocessing import PREPROCESSOR_FOLDER, Preprocessor
from riskloom.operators.segments import Segmentation
from riskloom.operators.series import ROW_WEIGHT
from riskloom.operators.timeline import with_time_features
from riskloom.schema import (
    AMOUNT_STATS,
    CATEGORY_COLUMNS,
    CUSTOMER_KEY,
    RFM_MEASURES,
    MONEY_COLUMNS,
    TARGET,
    require_columns,
)
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import write_csv
from riskloom.sources.tables import (
    MAIN_TABLE,
    STRICT_READ_OPTIONS,
    ReadOptions,
    read_materialized_transactions,
    resolve_input_path,
)
from riskloom.storage.scratch import materialize
from riskloom.storage.versions import Version, VersionedFolder

log = logging.getLogger(__name__)


def prepare(
    spark: SparkSession,
    source: str,
    output: str,
    options: ReadOptions = STRICT_READ_OPTIONS,
) -> Version:
    """Publish all transactions enriched with time features, customer statistics and a cluster label.

    The rows are written as CSV to ``prepared``, which is the training input. The version also contains
    the ``segment_centers`` used for labelling, the ``feature_ranking`` against the label, the encoded
    ``matrix`` and its ``preprocessor``. The manifest records the row, column and label counts. The
    label is null if the customer key is null or the customer has no valid timestamp.
    """
    source = resolve_input_path(spark, source)
    transactions = read_materialized_transactions(spark, source, options).drop(
        *AMOUNT_STATS, TARGET
    )
    require_columns(
        transactions, "transaction_id", CUSTOMER_KEY, *MONEY_COLUMNS, *CATEGORY_COLUMNS
    )

    # Aggregate once for the statistics, the clustering and the counts. Join back to the transactions
    # once, and materialize the result so that all outputs can reuse it.
    summary = materialize_summary(
        transactions, [*AMOUNT_STATS, *RFM_MEASURES, "row_count"]
    )
    keyed_df = summary.filter(F.isnotnull(CUSTOMER_KEY))
    null_key_df = summary.filter(F.isnull(CUSTOMER_KEY))
    segmentation = Segmentation.fit(keyed_df)
    customers = segmentation.label(keyed_df).select(
        CUSTOMER_KEY, *AMOUNT_STATS, TARGET, "row_count"
    )
    all_customers = customers.unionByName(
        null_key_df.select("row_count"), allowMissingColumns=True
    )
    joined_df = join_lookup(
        with_time_features(transactions),
        customers.drop("row_count"),
        CUSTOMER_KEY,
        customers,
    )
    prepared_df, counts = run_concurrently(
        spark, lambda: materialize(joined_df), lambda: _collect_counts(all_customers)
    )
    # Customer-level features are constant per customer, so fit them on one weighted row per customer.
    feature_dfs = [prepared_df.drop(*AMOUNT_STATS), _get_weighted_stats(all_customers)]

    with VersionedFolder(spark, output).replace() as version:

        def write_matrix() -> None:
            preprocessor = Preprocessor.fit(feature_dfs)
            preprocessor.save(version.path(PREPROCESSOR_FOLDER))
            preprocessor.matrix(prepared_df, "transaction_id", TARGET).write.parquet(
                version.path("matrix")
            )

        run_concurrently(
            spark,
            lambda: segmentation.to_table(spark).write.parquet(
                version.path("segment_centers")
            ),
            lambda: write_csv(prepared_df, version.path("prepared")),
            lambda: compute_feature_importance(feature_dfs).write.parquet(
                version.path("feature_ranking")
            ),
            write_matrix,
        )
        version.notes[MAIN_TABLE] = "prepared"
        version.notes.update(source=source, columns=len(prepared_df.columns), **counts)
    log.info("prepared %s: %s", version.folder, version.notes)
    return version


def _collect_counts(all_customers: DataFrame) -> dict[str, int]:
    conditions = {
        "rows": "true",
        "high_risk_rows": f"{TARGET} = 1",
        "low_risk_rows": f"{TARGET} = 0",
        "rows_of_untimed_customers": f"{TARGET} IS NULL AND {CUSTOMER_KEY} IS NOT NULL",
        "rows_without_customer": f"{CUSTOMER_KEY} IS NULL",
    }
    sum_exprs = [
        f"sum(if({condition}, row_count, 0)) AS {name}"
        for name, condition in conditions.items()
    ]
    return all_customers.selectExpr(*sum_exprs).first().asDict()


def _get_weighted_stats(all_customers: DataFrame) -> DataFrame:
    """Derive the ``customer_stats`` of the labelled rows from the existing aggregates."""
    row_count = F.col("row_count")
    return all_customers.select(
        *AMOUNT_STATS,
        row_count.alias(ROW_WEIGHT),
        F.when(F.isnotnull(TARGET), row_count).otherwise(0).alias("labeled_rows"),
        (row_count * F.col(TARGET)).alias("positive_rows"),
    )
