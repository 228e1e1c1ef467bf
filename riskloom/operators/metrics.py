"""Binary classification metrics for risk models. Class 1 (high risk) is the positive class."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import create_local_df
from riskloom.functions.numbers import magnitude_bucket, ratio_or_zero
from riskloom.operators.ranking import with_running_totals, with_group_positions
from riskloom.operators.scoring import (
    ORDERING_DECIMALS,
    RiskModel,
    round_for_ordering,
    is_high_risk,
    with_model_margins,
)
from riskloom.schema import CUSTOMER_KEY, TARGET
from riskloom.storage.scratch import materialize

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = ("roc_auc", "precision", "recall", "f1", "accuracy")

_MARGIN_BANDS_PER_UNIT = 4096


def evaluate(
    scored_df: DataFrame,
    group_col: str,
    as_score: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute confusion counts, exact ROC AUC, precision, recall, F1 and accuracy per ``group_col``.

    A row is predicted positive if its ``margin`` is above 0. The AUC ranks rows by margin, transformed
    by ``as_score`` if given. Margins equal to nine decimals are ties and get half credit. The AUC is
    null if only one class is present; the other metrics are 0 where undefined.
    """
    margin = round_for_ordering(F.col("margin"))
    score = (as_score(margin) if as_score else margin).alias("score")
    is_flagged = is_high_risk(F.col("margin"))
    tp_fp_aggs = [
        F.count_if(is_flagged & (F.col(TARGET) == label)).alias(name)
        for label, name in ((1, "tp"), (0, "fp"))
    ]
    counts_df = materialize(
        scored_df.groupBy(group_col, score).agg(*_class_count_aggs(), *tp_fp_aggs)
    )
    confusion_aggs = map(
        F.expr,
        (
            "sum(tp) tp",
            "sum(fp) fp",
            "sum(positives - tp) fn",
            "sum(negatives - fp) tn",
        ),
    )
    metrics_df = (
        with_running_totals(counts_df, [group_col], ["score"], ["negatives"])
        .groupBy(group_col)
        .agg(*confusion_aggs, _roc_auc_agg())
    )
    return metrics_df.select("*", *_metric_exprs(METRICS[1:]))


def compare_models(customers_df: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Run :func:`evaluate` for each stored model in a single pass over the labelled customers."""
    metrics_df = evaluate(with_model_margins(customers_df, models), "model_no")
    return _join_model_versions(metrics_df, models).fillna(
        0, [*CONFUSION_COLUMNS, *METRICS[1:]]
    )


def estimate_aucs(
    customers_df: DataFrame, models: Sequence[RiskModel], max_error: float = 0.002
) -> DataFrame:
    """Estimate each model's ROC AUC within ``max_error`` from class counts in narrow margin buckets.

    Only positive-negative pairs in a bucket with differing margins have an unknown order, so their
    count bounds the error. Models whose bound exceeds ``max_error`` fall back to the exact AUC.
    """
    scored_df = with_model_margins(customers_df, models)
    margin = round_for_ordering(F.col("margin"))
    buckets_df = scored_df.groupBy(
        "model_no", magnitude_bucket(margin, _MARGIN_BANDS_PER_UNIT).alias("band")
    ).agg(*_class_count_aggs(), (F.min(margin) < F.max(margin)).alias("is_mixed"))
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("model_no").orderBy("band")
    )
    estimates = (
        buckets_df.withColumn(
            "negatives_before", cumulative_negatives - F.col("negatives")
        )
        .groupBy("model_no")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _roc_auc_agg(),
            F.expr("sum(if(is_mixed, double(positives) * negatives / 2, 0)) AS doubt"),
        )
        .collect()
    )
    auc_by_model = {row.model_no: row.roc_auc for row in estimates}
    if fallback_models := [
        row.model_no
        for row in estimates
        if row.doubt > max_error * row.positives * row.negatives
    ]:
        exact_df = evaluate(
            scored_df.filter(F.col("model_no").isin(fallback_models)), "model_no"
        )
        auc_by_model.update(exact_df.select("model_no", "roc_auc").collect())
    metrics_df = create_local_df(
        customers_df.sparkSession,
        [
            (row.model_no, row.positives, row.negatives, auc_by_model[row.model_no])
            for row in estimates
        ],
        "model_no int, positives bigint, negatives bigint, roc_auc double",
    )
    return _join_model_versions(metrics_df, models).fillna(
        0, ["positives", "negatives"]
    )


def sweep_thresholds(scored_df: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics at thresholds of 1% to 99%, flagging scores strictly above each."""
    # Compare the score with the nearest threshold directly, since score * 100 can round across it.
    nearest_pct_sql = "int(risk_score * 100 + 0.5D)"
    max_exceeded_pct = F.expr(
        f"{nearest_pct_sql} - int(risk_score <= {nearest_pct_sql} / 100) AS exceeded"
    )
    counts_df = scored_df.groupBy(max_exceeded_pct).agg(*_class_count_aggs())
    zero_counts_df = create_local_df(
        scored_df.sparkSession,
        [(0, 0, 0)],
        "exceeded int, positives bigint, negatives bigint",
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy("threshold_pct")
        .agg(*_confusion_aggs(F.col("exceeded") >= F.col("threshold_pct")))
        .select(
            "*", *_metric_exprs(["precision", "recall", "f1", "false_positive_rate"])
        )
    )


def compute_decile_lift(customers_df: DataFrame, model: RiskModel) -> DataFrame:
    """Compute predicted risk, observed risk and lift for each customer decile, highest risk first."""
    negated_margin = -F.round("margin", ORDERING_DECIMALS)
    scored_df = materialize(
        model.score(customers_df).select(
            CUSTOMER_KEY,
            TARGET,
            "risk_score",
            F.lit(0).alias("book"),
            negated_margin.alias("safety"),
        )
    )
    deciles = sorted(
        with_group_positions(scored_df, ["book"], ["safety", CUSTOMER_KEY])
        .groupBy(F.expr("10 * place div group_size + 1 AS decile"))
        .agg(
            F.count("*").alias("customers"),
            F.sum(TARGET).alias("positives"),
            F.avg("risk_score"),
        )
        .collect()
    )
    total_customers = sum(row.customers for row in deciles)
    total_positives = sum(row.positives for row in deciles)
    rows, cumulative_positives = [], 0
    for row in deciles:
        cumulative_positives += row.positives
        positive_rate = row.positives / row.customers
        lift_and_gain = (
            (
                positive_rate * total_customers / total_positives,
                cumulative_positives / total_positives,
            )
            if total_positives
            else (None, None)
        )
        rows.append((*row, positive_rate, *lift_and_gain))
    schema = (
        "decile int, customers bigint, positives bigint, mean_score double,"
        " positive_rate double, lift double, captured_share double"
    )
    return create_local_df(customers_df.sparkSession, rows, schema)


def _class_count_aggs() -> list[Column]:
    return [
        F.expr(f"count_if({TARGET} = 1) AS positives"),
        F.expr(f"count_if({TARGET} = 0) AS negatives"),
    ]


def _confusion_aggs(is_flagged: Column) -> list[Column]:
    cells = [
        (condition, count_col)
        for condition in (is_flagged, ~is_flagged)
        for count_col in ("positives", "negatives")
    ]
    return [
        F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in zip(CONFUSION_COLUMNS, cells)
    ]


def _roc_auc_agg() -> Column:
    """Aggregate ROC AUC as the share of concordant positive-negative pairs, in doubles to avoid bigint overflow."""
    concordant_pairs_sql = "sum(positives * (negatives_before + negatives / 2))"
    return F.expr(
        f"try_divide({concordant_pairs_sql}, double(sum(positives)) * sum(negatives)) AS roc_auc"
    )


def _metric_exprs(names: Sequence[str]) -> list[Column]:
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    fractions = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "false_positive_rate": (fp, fp + tn),
    }
    return [ratio_or_zero(*fractions[name]).alias(name) for name in names]


def _join_model_versions(
    metrics_df: DataFrame, models: Sequence[RiskModel]
) -> DataFrame:
    versions_df = create_local_df(
        metrics_df.sparkSession,
        enumerate(model.version for model in models),
        "model_no int, model_version bigint",
    )
    return versions_df.join(metrics_df, "model_no", "left").drop("model_no")
