"""Jobs that encode transactions as model features."""

from pyspark.sql import SparkSession

from riskloom.operators.customers import attach_customer_stats, customer_stats
from riskloom.operators.evidence import EvidenceWeights
from riskloom.operators.preprocessing import Preprocessor, missing_count
from riskloom.operators.timeline import with_time_features
from riskloom.schema import AMOUNT_STATS, CUSTOMER_KEY, TARGET, require_columns
from riskloom.sources.tables import (
    STRICT_READ_OPTIONS,
    ReadOptions,
    read_materialized_transactions,
)
from riskloom.storage.versions import Version, VersionedFolder


def apply_preprocessor(
    spark: SparkSession,
    source: str,
    preprocessor_path: str,
    output: str,
    options: ReadOptions = STRICT_READ_OPTIONS,
) -> Version:
    """Apply a saved preprocessor to transactions, without refitting, and publish the feature ``matrix``.

    ``preprocessor_path`` is a saved preprocessor or the prepare job's output folder. Encoded columns
    keep their saved order, followed by each category index and the count of imputed numeric values.
    """
    preprocessor = Preprocessor.load(spark, preprocessor_path)
    transactions = read_materialized_transactions(spark, source, options).drop(
        *AMOUNT_STATS
    )
    required_columns = [
        name
        for name in (*preprocessor.numbers, *preprocessor.vocabulary_sizes)
        if name not in AMOUNT_STATS
    ]
    require_columns(
        transactions, "transaction_id", CUSTOMER_KEY, "amount", *required_columns
    )

    encoded = preprocessor.transform(attach_customer_stats(transactions))
    index_columns = [f"{name}_slot" for name in preprocessor.vocabulary_sizes]
    imputed_count = missing_count(preprocessor.numbers).alias("filled_count")
    with VersionedFolder(spark, output).publish() as version:
        encoded.select(
            "transaction_id",
            *preprocessor.matrix_columns,
            *index_columns,
            imputed_count,
        ).write.parquet(version.path("matrix"))
        version.notes.update(
            source=source, preprocessor=preprocessor_path, width=preprocessor.width
        )
    return version


def encode_with_woe(
    spark: SparkSession,
    source: str,
    output: str,
    options: ReadOptions = STRICT_READ_OPTIONS,
) -> Version:
    """Fit a weight of evidence (WoE) encoder on labelled transactions and publish all rows as ``encoded``.

    The bins and weights are saved as ``evidence``. The manifest lists the information values, highest first.
    """
    transactions = read_materialized_transactions(spark, source, options).drop(
        *AMOUNT_STATS
    )
    require_columns(transactions, "transaction_id", CUSTOMER_KEY, "amount", TARGET)
    features_df = with_time_features(transactions)
    stats_df = customer_stats(transactions)
    woe_encoder = EvidenceWeights.fit([features_df, stats_df])
    encoded = woe_encoder.encode(attach_customer_stats(features_df, stats_df))
    with VersionedFolder(spark, output).publish() as version:
        woe_columns = [f"{name}_woe" for name in woe_encoder.features]
        encoded.select("transaction_id", TARGET, *woe_columns).write.parquet(
            version.path("encoded")
        )
        woe_encoder.save(version.path("evidence"))
        ranking = woe_encoder.information_values().collect()
        version.notes.update(
            source=source,
            information_values={row.feature: row.information_value for row in ranking},
        )
    return version
