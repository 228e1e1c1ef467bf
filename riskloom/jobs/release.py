"""Run the end-to-end batch pipeline, from CSV exports to a registered model and its scores."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.exchange import ingest_exports
from riskloom.jobs.prepare import prepare
from riskloom.jobs.train import train
from riskloom.schema import CUSTOMER_KEY, FEATURES, TARGET
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.tables import compute_fingerprint, resolve_input_path
from riskloom.storage.versions import Version, VersionedFolder

log = logging.getLogger(__name__)


def release_model(
    spark: SparkSession,
    exports: str,
    registry: str,
    output: str,
    alias: str | None = None,
) -> Version:
    """Ingest, prepare, train and register, then publish ``customers`` scored by the registered model.

    The jobs write to ``ingested``, ``prepared`` and ``scored`` under the output folder.
    If the exports have not changed, a rerun reuses the ingested and prepared data and starts at
    training.
    """
    ingested_path, prepared_path, scored_path = (
        f"{output.rstrip('/')}/{step}" for step in ("ingested", "prepared", "scored")
    )
    if not _is_up_to_date(
        spark, ingested_path, "fingerprint", compute_fingerprint(spark, exports)
    ):
        ingest_exports(spark, exports, ingested_path)
    if not _is_up_to_date(
        spark, prepared_path, "source", resolve_input_path(spark, ingested_path)
    ):
        prepare(spark, ingested_path, prepared_path)
    run = train(spark, prepared_path, registry, alias)

    model = ModelRegistry(spark, registry).get(run.model.version)
    customers = model.score(run.customers).select(
        CUSTOMER_KEY,
        *FEATURES,
        F.col("given_label").alias("cluster_label"),
        TARGET,
        "in_test",
        F.lit(run.record["best_c"]).alias("best_c"),
        "risk_score",
    )
    with VersionedFolder(spark, scored_path).publish() as version:
        customers.write.parquet(version.path("customers"))
        version.notes.update(model_version=model.version, **run.record)
    return version


def _is_up_to_date(spark: SparkSession, folder: str, note: str, expected: str) -> bool:
    latest_version = VersionedFolder(spark, folder).latest()
    if latest_version is None or latest_version.notes.get(note) != expected:
        return False
    log.info("%s is up to date", latest_version.folder)
    return True
