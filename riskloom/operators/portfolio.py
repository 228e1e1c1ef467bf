"""Portfolio-level risk reports: exposure by category and monthly risk band migration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite, zero_if_missing
from riskloom.operators.customers import build_customer_table
from riskloom.operators.joins import join_lookup
from riskloom.operators.preprocessing import fill_missing_category
from riskloom.operators.scoring import UNSCORED, RiskModel, risk_band
from riskloom.schema import CATEGORY_COLUMNS, CUSTOMER_KEY, FEATURES

NEW_CUSTOMER = "NEW"


def compute_exposure_by_category(
    transactions_df: DataFrame, model: RiskModel
) -> DataFrame:
    """Aggregate row count, customer count and net amount by product category, channel and customer risk band."""
    customers_df = build_customer_table(transactions_df, [*FEATURES, "row_count"])
    margins_df = customers_df.select(CUSTOMER_KEY, model.margin().alias("margin"))
    # Pre-aggregate to reduce join skew: even a high-volume customer has one row per category and channel.
    totals_df = transactions_df.groupBy(
        CUSTOMER_KEY,
        *(fill_missing_category(name).alias(name) for name in CATEGORY_COLUMNS)
    ).agg(F.count("*").alias("rows"), F.sum(finite("amount")).alias("net"))
    return (
        join_lookup(totals_df, margins_df, CUSTOMER_KEY, customers_df)
        .groupBy(
            *CATEGORY_COLUMNS, risk_band(F.col("margin"), UNSCORED).alias("risk_band")
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.count(CUSTOMER_KEY).alias("customers"),
            F.round(zero_if_missing(F.sum("net")), 2).alias("net_amount"),
        )
    )


def compute_band_migration(snapshots_df: DataFrame, model: RiskModel) -> DataFrame:
    """Count customer transitions between risk bands across consecutive monthly snapshots."""
    previous_band = F.lag("to_band", default=NEW_CUSTOMER).over(
        Window.partitionBy(CUSTOMER_KEY).orderBy("snapshot_month")
    )
    from_band_total = F.sum("customers").over(
        Window.partitionBy("snapshot_month", "from_band")
    )
    return (
        snapshots_df.withColumn("to_band", risk_band(model.margin(), UNSCORED))
        .withColumn("from_band", previous_band)
        .groupBy("snapshot_month", "from_band", "to_band")
        .agg(F.count("*").alias("customers"))
        .withColumn("from_share", F.col("customers") / from_band_total)
    )
