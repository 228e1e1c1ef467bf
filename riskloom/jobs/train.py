"""Train, tune, evaluate and register a customer-level model from labelled transactions."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import create_local_df
from riskloom.functions.numbers import sigmoid
from riskloom.operators.labels import build_training_table
from riskloom.operators.metrics import CONFUSION_COLUMNS, METRICS, evaluate
from riskloom.operators.scoring import RiskModel
from riskloom.operators.splits import holdout_split
from riskloom.operators.tuning import grid_search
from riskloom.schema import CUSTOMER_KEY, TARGET, require_columns
from riskloom.session import run_concurrently
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.tables import (
    STRICT_READ_OPTIONS,
    ReadOptions,
    read_transactions,
    resolve_input_path,
)

log = logging.getLogger(__name__)

_RECORD_TYPES = {
    "label_source": "string",
    **dict.fromkeys(
        ("given_positives", "customers", "positives", "test_customers"), "bigint"
    ),
    "best_c": "double",
    **dict.fromkeys(CONFUSION_COLUMNS, "bigint"),
    **dict.fromkeys(METRICS, "double"),
}


@dataclass(frozen=True)
class TrainingRun:
    """A registered model with its dataset and run metadata.

    ``customers`` holds the features, target and ``in_test`` flag of all train and test customers.
    ``record`` holds the label source, the positive counts before and after any label fallback, the
    cross-validation results and the test metrics.
    """

    model: RiskModel
    customers: DataFrame
    record: dict[str, Any]

    def record_table(self) -> DataFrame:
        """Return the run's counts and metrics as a single-row DataFrame."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _RECORD_TYPES.items()
        )
        return create_local_df(
            self.customers.sparkSession,
            [[self.record[name] for name in _RECORD_TYPES]],
            schema,
        )


def train(
    spark: SparkSession,
    source: str,
    registry: str,
    alias: str | None = None,
    options: ReadOptions = STRICT_READ_OPTIONS,
) -> TrainingRun:
    """Train on a table, a CSV file or the preparation job's output, and register a new model version.

    The test set holds 20% of the customers, and C is tuned by cross-validation on the rest. Proxy
    labels are derived from the model's own inputs, so metrics on them measure how well the model
    recovers the proxy, not how well it predicts default.
    """
    source = resolve_input_path(spark, source)
    transactions = read_transactions(spark, source, options)
    require_columns(transactions, CUSTOMER_KEY, "amount")
    training_table = build_training_table(transactions)
    customers = holdout_split(training_table.rows)
    search, class_counts = run_concurrently(
        spark,
        lambda: grid_search(customers.filter("NOT in_test")),
        lambda: dict(customers.groupBy(TARGET).count().collect()),
    )
    model = search.best_model()
    test_metrics = evaluate(
        model.score(customers.filter("in_test")), "in_test", as_score=sigmoid
    ).first()
    record = {
        "source": source,
        "label_source": training_table.label_source,
        "given_positives": training_table.given_positives,
        "customers": sum(class_counts.values()),
        "positives": class_counts[1],
        "test_customers": sum(test_metrics[name] for name in CONFUSION_COLUMNS),
        "fold_aucs": {
            f"{c_value:g}": aucs for c_value, aucs in search.fold_aucs.items()
        },
        "best_c": search.best_c,
        **{name: test_metrics[name] for name in (*CONFUSION_COLUMNS, *METRICS)},
    }
    if training_table.label_source == "rank":
        log.warning(
            "%d risky customers are fewer than the %d needed; the rank proxy gave %d instead",
            training_table.given_positives,
            training_table.min_positives,
            record["positives"],
        )
    model = ModelRegistry(spark, registry).register(model, alias, record)
    log.info("registered version %d: %s", model.version, record)
    return TrainingRun(model, customers, record)
