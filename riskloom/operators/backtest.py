"""Backtest risk signals against a later outcome: which customers stopped transacting.

The proxy labels are derived from the model's own features, so agreement with them is weak evidence.
A lapse is an out-of-time outcome that was unknown when the signals were computed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import create_local_df
from riskloom.functions.numbers import to_indicator
from riskloom.functions.times import time_literal, transaction_time
from riskloom.operators.customers import build_customer_table
from riskloom.operators.labels import with_rank_labels
from riskloom.operators.metrics import evaluate
from riskloom.operators.scoring import RiskModel, round_for_ordering
from riskloom.operators.segments import Segmentation
from riskloom.schema import CUSTOMER_KEY, FEATURES, RFM_MEASURES, TARGET

HORIZON_DAYS = 90


def label_lapsed_customers(
    transactions: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return customer features as of ``horizon_days`` before the latest transaction, with a ``lapsed`` label.

    Rows without a parseable timestamp are dropped. Rows after the cutoff only mark the customer as
    retained, so a single aggregation yields both the features and the label.
    """
    parsed = transactions.select(
        "transaction_id",
        CUSTOMER_KEY,
        "amount",
        transaction_time(transactions).alias("time"),
    )
    cutoff = parsed.selectExpr(
        f"string(max(time) - make_dt_interval({horizon_days}))"
    ).first()[0]
    is_past = F.col("time") <= time_literal(cutoff)
    source_columns = {
        "transaction_id": "transaction_id",
        "amount": "amount",
        "transaction_time": "time",
    }
    history_columns = [
        F.when(is_past, F.col(source)).alias(name)
        for name, source in source_columns.items()
    ]
    columns = [*FEATURES, *RFM_MEASURES]
    retained = to_indicator(~is_past).alias(TARGET)
    customers = build_customer_table(
        parsed.select(CUSTOMER_KEY, *history_columns, retained),
        [*columns, "given_label"],
    )
    return customers.dropna(subset="recency").select(
        CUSTOMER_KEY, *columns, (1 - F.col("given_label")).alias("lapsed")
    )


def backtest(
    customers: DataFrame, models: Sequence[RiskModel], segmentation: Segmentation
) -> DataFrame:
    """Evaluate each model's margin and each proxy label against the :func:`label_lapsed_customers` outcome.

    Proxy labels are computed over all customers; those with a null feature are dropped afterwards.
    """
    labeled = with_rank_labels(
        segmentation.label(customers).withColumnRenamed(TARGET, "segment_label")
    )
    signals = {
        f"model_{model.version}": round_for_ordering(model.margin()) for model in models
    }
    signals |= {"rank_proxy": F.col(TARGET), "segment_proxy": F.col("segment_label")}
    exploded_signals = F.posexplode(F.array(*signals.values())).alias(
        "signal_no", "margin"
    )
    metrics = evaluate(
        labeled.dropna(subset=FEATURES).select(
            F.col("lapsed").alias(TARGET), exploded_signals
        ),
        "signal_no",
    )
    signal_names = create_local_df(
        customers.sparkSession, enumerate(signals), "signal_no int, signal string"
    )
    report = signal_names.join(metrics, "signal_no", "left").selectExpr(
        "signal",
        "tp + fp + fn + tn AS customers",
        "tp + fn AS lapsed",
        "tp + fp AS flagged",
        "tp AS caught",
        "precision",
        "recall",
        "roc_auc",
    )
    return report.fillna(0, report.drop("signal", "roc_auc").columns)
