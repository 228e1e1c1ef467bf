"""Train a challenger model and promote it if it outperforms the serving (champion) model."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from riskloom.jobs.train import TrainingRun, train
from riskloom.operators.metrics import compare_models
from riskloom.sources.registry import SERVING_ALIAS, ModelRegistry
from riskloom.sources.tables import STRICT_READ_OPTIONS, ReadOptions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetrainResult:
    """The challenger's training run, with champion and challenger ROC AUC on that run's test set."""

    run: TrainingRun
    old_version: int
    old_auc: float | None
    new_auc: float | None

    @property
    def winner(self) -> int:
        """The version to serve: the challenger if its AUC is strictly higher, otherwise the champion.

        AUC is undefined on a single-class test set, so the champion is kept in that case.
        """
        is_better = self.new_auc is not None and self.new_auc > self.old_auc
        return self.run.model.version if is_better else self.old_version


def retrain(
    spark: SparkSession,
    source: str,
    registry: str,
    alias: str = SERVING_ALIAS,
    options: ReadOptions = STRICT_READ_OPTIONS,
) -> RetrainResult:
    """Train and register a new model version, and point the alias to it if it outperforms the champion."""
    model_registry = ModelRegistry(spark, registry)
    # Pin the champion first: without the alias, the registry would serve the new model before it is evaluated.
    champion = model_registry.promote(model_registry.serving(alias).version, alias)
    run = train(spark, source, registry, options=options)
    metrics = compare_models(run.customers.filter("in_test"), [champion, run.model])
    auc_by_version = dict(metrics.select("model_version", "roc_auc").collect())
    result = RetrainResult(
        run,
        champion.version,
        auc_by_version[champion.version],
        auc_by_version[run.model.version],
    )
    if result.winner != champion.version:
        model_registry.promote(result.winner, alias)
    log.info(
        "%s names version %d; held-out ROC AUC by version: %s",
        alias,
        result.winner,
        auc_by_version,
    )
    return result
