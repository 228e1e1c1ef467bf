"""Query plans for training models and evaluating them on labeled customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import sigmoid
from riskloom.jobs.retrain import retrain
from riskloom.jobs.train import train
from riskloom.operators import metrics, splits
from riskloom.operators.backtest import backtest, label_lapsed_customers
from riskloom.operators.logistic import fit_logistic
from riskloom.operators.tuning import grid_search
from riskloom.plans.inputs import (
    raw_transactions,
    registry,
    load_segmentation,
    load_training_customers,
)
from riskloom.schema import CUSTOMER_KEY, TARGET
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.tables import table_path
from riskloom.storage.scratch import new_scratch_path


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and score its customers with the newly registered model."""
    registry_path = new_scratch_path(spark, "registry")
    run = train(spark, table_path(data_dir, "labeled_transactions"), registry_path)
    return (
        ModelRegistry(spark, registry_path)
        .latest()
        .predict(run.customers)
        .select(
            CUSTOMER_KEY,
            TARGET,
            "in_test",
            "risk_score",
            "predicted",
            F.lit(run.record["best_c"]).alias("best_c"),
            F.lit(run.record["roc_auc"]).cast("double").alias("test_auc"),
        )
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job on the training extract and return the run summary."""
    return train(
        spark,
        table_path(data_dir, "labeled_transactions"),
        new_scratch_path(spark, "registry"),
    ).record_table()


def train_with_proxy_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the pilot dataset, where positive labels are rare, and return the run summary."""
    run = train(
        spark,
        table_path(data_dir, "pilot_transactions"),
        new_scratch_path(spark, "registry"),
    )
    return run.record_table().drop("given_positives")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger, promote it if it outperforms the serving model, and return both models' scores."""
    model_registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    model_registry.start_from(table_path(data_dir, "risk_models"))
    result = retrain(
        spark, table_path(data_dir, "labeled_transactions"), model_registry.path
    )
    champion = model_registry.get(result.old_version)
    challenger = model_registry.latest()
    auc_metrics = {"old_auc": result.old_auc, "new_auc": result.new_auc}
    models_by_column = {
        "old_version": champion,
        "serving_version": model_registry.serving(),
        "latest_version": challenger,
    }
    return result.run.customers.select(
        CUSTOMER_KEY,
        TARGET,
        "in_test",
        F.lit(result.run.record["best_c"]).alias("best_c"),
        sigmoid(champion.margin()).alias("old_score"),
        sigmoid(challenger.margin()).alias("new_score"),
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in auc_metrics.items()
        ),
        *(
            model.version_column().alias(name)
            for name, model in models_by_column.items()
        ),
    )


def backtest_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well each registered model and proxy label predicts inactivity in the last 90 days."""
    models = registry(spark, data_dir).all_models()
    return backtest(
        label_lapsed_customers(raw_transactions(spark, data_dir)),
        models,
        load_segmentation(spark, data_dir),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of customers to the test set."""
    return splits.holdout_split(
        load_training_customers(spark, data_dir).select(CUSTOMER_KEY, TARGET)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to three cross-validation folds, stratified by label."""
    return splits.assign_stratified_folds(
        load_training_customers(spark, data_dir).select(CUSTOMER_KEY, TARGET)
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all training customers and return its scaling parameters and coefficients."""
    return fit_logistic(load_training_customers(spark, data_dir)).coefficients(spark)


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated ROC AUC for three regularization strengths and flag the best."""
    return grid_search(load_training_customers(spark, data_dir)).scores(spark)


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, precision, recall, F1 and accuracy for every registered model."""
    models = registry(spark, data_dir).all_models()
    return metrics.compare_models(load_training_customers(spark, data_dir), models)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each registered model's ROC AUC to within 0.002 without ranking customers."""
    models = registry(spark, data_dir).all_models()
    return metrics.estimate_aucs(load_training_customers(spark, data_dir), models)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's classification metrics across decision thresholds."""
    model = registry(spark, data_dir).serving()
    return metrics.sweep_thresholds(
        model.score(load_training_customers(spark, data_dir))
    )


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's predicted and observed risk, lift and capture rate by score decile."""
    model = registry(spark, data_dir).serving()
    return metrics.compute_decile_lift(load_training_customers(spark, data_dir), model)
