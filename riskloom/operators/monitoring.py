"""Monitoring metrics for a deployed model, computed from its scoring requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import create_local_df
from riskloom.functions.numbers import sigmoid
from riskloom.operators.binning import QuantileBins
from riskloom.operators.customers import customer_features
from riskloom.operators.joins import join_lookup
from riskloom.operators.reports import fill_missing_combinations
from riskloom.operators.scoring import RiskModel, is_high_risk
from riskloom.operators.series import union
from riskloom.schema import CUSTOMER_KEY, FEATURES, TARGET
from riskloom.session import run_concurrently
from riskloom.storage.scratch import materialize


def summarize_rejections(validated_df: DataFrame) -> DataFrame:
    """Count rejected requests by day, field and reason, with their share of that day's requests."""
    # Append a null error to every request so that the same pass also yields the daily total.
    errors_df = validated_df.select(
        F.col("received_at").cast("date").alias("request_day"),
        "request_id",
        F.explode(F.array_append("errors", F.lit(None).cast("string"))).alias("error"),
    )
    daily_total = F.max("requests").over(Window.partitionBy("request_day"))
    return (
        errors_df.groupBy("request_day", "error")
        .agg(
            F.count("*").alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
        .withColumn("day_share", F.col("requests") / daily_total)
        .filter(F.isnotnull("error"))
        .select(
            "request_day",
            F.substring_index("error", ":", 1).alias("field_name"),
            F.substring_index("error", ":", -1).alias("reason"),
            "requests",
            "day_share",
            "first_request_id",
        )
    )


def compute_hourly_metrics(validated_df: DataFrame, model: RiskModel) -> DataFrame:
    """Compute hourly request volume, rejections, high-risk decisions and mean score for a batch or stream."""
    return (
        model.decide(validated_df)
        .groupBy(F.window("received_at", "1 hour"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("accepted")).alias("rejected"),
            F.count_if(TARGET).alias("high_risk"),
            F.avg("risk_score").alias("mean_score"),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            "requests",
            "rejected",
            "high_risk",
            "mean_score",
        )
    )


def get_latest_decisions(valid_df: DataFrame, model: RiskModel) -> DataFrame:
    """Return each customer's latest decision and valid request count, for a batch or stream."""
    latest_decision = F.max(
        F.struct("received_at", "request_id", "risk_score", TARGET)
    ).alias("latest")
    fields = [
        f"latest.{name}" for name in ("request_id", "received_at", "risk_score", TARGET)
    ]
    grouped_df = (
        model.decide(valid_df)
        .groupBy(CUSTOMER_KEY)
        .agg(latest_decision, F.count("*").alias("requests"))
    )
    return grouped_df.select(CUSTOMER_KEY, *fields, "requests")


def compute_swap_matrix(
    valid_df: DataFrame, serving_model: RiskModel, latest_model: RiskModel
) -> DataFrame:
    """Cross-tabulate the decisions of ``serving_model`` and ``latest_model`` on the same requests."""
    margins_df = valid_df.select(
        CUSTOMER_KEY,
        serving_model.margin().alias("serving"),
        latest_model.margin().alias("latest"),
    )
    roles = ("serving", "latest")
    counts_df = margins_df.groupBy(
        *(is_high_risk(F.col(role)).alias(f"{role}_high_risk") for role in roles)
    ).agg(
        F.count("*").alias("requests"),
        F.count_distinct(CUSTOMER_KEY).alias("customers"),
        *(F.avg(sigmoid(F.col(role))).alias(f"mean_{role}_score") for role in roles),
    )
    keys = [f"{role}_high_risk" for role in roles]
    return fill_missing_combinations(counts_df, keys).fillna(
        0, ["requests", "customers"]
    )


def compare_request_and_history_scores(
    valid_df: DataFrame, transactions_df: DataFrame, model: RiskModel
) -> DataFrame:
    """Compare each request's score with the score computed from the customer's transaction history."""
    margin = model.margin()
    # Materialize the request margins so that detecting skewed join keys does not re-parse the payloads.
    customers_df, requests_df = run_concurrently(
        valid_df.sparkSession,
        lambda: customer_features(transactions_df),
        lambda: materialize(
            valid_df.select("request_id", CUSTOMER_KEY, margin.alias("claimed"))
        ),
    )
    history_df = customers_df.select(
        CUSTOMER_KEY, F.lit(True).alias("is_known"), margin.alias("recorded")
    )
    request_margin = F.col("claimed")
    history_margin = F.col("recorded")
    return join_lookup(requests_df, history_df, CUSTOMER_KEY).select(
        "request_id",
        CUSTOMER_KEY,
        F.isnotnull("is_known").alias("known_customer"),
        sigmoid(request_margin).alias("request_score"),
        sigmoid(history_margin).alias("history_score"),
        (is_high_risk(request_margin) != is_high_risk(history_margin)).alias(
            "decision_differs"
        ),
    )


def compute_feature_drift(customers_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Count customers and requests per feature bin, using quantile bins fitted on the customers.

    A feature's ``drift`` values sum to its population stability index (PSI).
    """
    bins = QuantileBins.fit(customers_df, FEATURES)
    bin_exprs = [bins.number(name).alias(name) for name in FEATURES]

    def assign_bins(df: DataFrame, population: str) -> DataFrame:
        unpivoted_df = df.select(*bin_exprs).unpivot([], None, "feature", "bin_no")
        return unpivoted_df.dropna().withColumn("side", F.lit(population))

    def bin_share(population: str) -> Column:
        return F.col(population) / F.sum(population).over(Window.partitionBy("feature"))

    all_bins_df = create_local_df(
        customers_df.sparkSession,
        [
            (name, bin_index + 1, None)
            for name in FEATURES
            for bin_index in range(bins.count(name))
        ],
        "feature string, bin_no int, side string",
    )
    expected = bin_share("customers")
    actual = bin_share("requests")
    psi_term = F.when(
        F.least("customers", "requests") > 0,
        (actual - expected) * F.log(actual / expected),
    )
    return (
        union(
            [
                assign_bins(customers_df, "customers"),
                assign_bins(valid_df, "requests"),
                all_bins_df,
            ]
        )
        .groupBy("feature", "bin_no")
        .agg(
            *(
                F.count_if(F.col("side") == population).alias(population)
                for population in ("customers", "requests")
            )
        )
        .withColumn("drift", psi_term)
    )
