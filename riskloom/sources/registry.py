"""Model registry backed by an append-only Parquet table with one row per version.

A version can be assigned an alias at registration. Later alias reassignments are logged separately,
so rolling back to an older model neither adds a version nor changes the latest one.
"""

import dataclasses
import datetime
import json
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import InvalidInputError, ModelNotFoundError
from riskloom.functions.columns import create_local_df
from riskloom.operators.metrics import METRICS
from riskloom.operators.moments import Scaling
from riskloom.operators.scoring import RiskModel, FeatureTerm
from riskloom.schema import FEATURES
from riskloom.storage import filesystem
from riskloom.storage.versions import VersionedFolder

SERVING_ALIAS = "production"

# Training run fields stored in their own columns; the full record is stored as JSON in `run_record`.
# Imported models may lack these columns.
RUN_METRICS = ("best_c", *METRICS)

_NUMERIC_COLUMNS = (
    "intercept",
    *(f"{name}_{param}" for name in FEATURES for param in ("mean", "scale", "weight")),
)
_DOUBLE_COLUMNS_DDL = ", ".join(
    f"{name} double" for name in (*_NUMERIC_COLUMNS, *RUN_METRICS)
)
_SCHEMA = f"model_version bigint, model_alias string, registered_at timestamp_ntz, {_DOUBLE_COLUMNS_DDL}, run_record string"


class ModelRegistry:
    """Registry of models that use the five customer features. Every lookup re-reads the table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table(self) -> DataFrame:
        """Return all versions with their coefficients, metrics and the alias assigned at registration."""
        if not filesystem.exists(self.spark, self.path):
            return create_local_df(self.spark, [], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def start_from(self, source_path: str) -> None:
        """Initialize an empty registry by copying a model table, which may be a single file."""
        self._require_folder()
        if not self.table().isEmpty():
            raise InvalidInputError(f"the registry {self.path} already has models")
        filesystem.require_path_exists(self.spark, source_path)
        ModelRegistry(self.spark, source_path).table().write.mode("append").parquet(
            self.path
        )

    def latest(self) -> RiskModel:
        """Return the model with the highest version."""
        return _row_to_model(self._rows()[-1])

    def serving(self, alias: str = SERVING_ALIAS) -> RiskModel:
        """Return the model most recently assigned the alias. Only ``production`` falls back to the latest model."""
        rows = self._rows()
        promotion = self._moves(alias).latest()
        cutoff_version = (
            promotion.notes["latest_version"]
            if promotion
            else rows[0].model_version - 1
        )
        if aliased_rows := [
            row
            for row in rows
            if row.model_alias == alias and row.model_version > cutoff_version
        ]:
            return _row_to_model(aliased_rows[-1])
        if promotion:
            return self.get(promotion.notes["model_version"])
        if alias != SERVING_ALIAS:
            raise ModelNotFoundError(f"no model in {self.path} has the alias {alias}")
        return _row_to_model(rows[-1])

    def get(self, version: int) -> RiskModel:
        """Return the model with the given version."""
        for row in self._rows():
            if row.model_version == version:
                return _row_to_model(row)
        raise ModelNotFoundError(f"there is no model version {version} in {self.path}")

    def all_models(self) -> list[RiskModel]:
        """Return all model versions, oldest first."""
        return [_row_to_model(row) for row in self._rows()]

    def register(
        self,
        model: RiskModel,
        alias: str | None = None,
        record: dict[str, Any] | None = None,
    ) -> RiskModel:
        """Store the model and its training record as the next version, and return it with that version."""
        if tuple(term.feature for term in model.terms) != FEATURES:
            raise InvalidInputError(
                f"a registered model must use the features {FEATURES}"
            )
        self._require_folder()
        version = (self.table().agg(F.max("model_version")).first()[0] or 0) + 1
        # Reserve the version with a marker file so concurrent runs cannot use the same number.
        while not filesystem.create_if_absent(
            self.spark, f"{self.path}/_versions/{version}"
        ):
            version += 1
        row = (
            version,
            alias,
            datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None),
            *model.parameters(),
            *map((record or {}).get, RUN_METRICS),
            json.dumps(record) if record else None,
        )
        create_local_df(self.spark, [row], _SCHEMA).write.mode("append").parquet(
            self.path
        )
        return dataclasses.replace(model, version=version)

    def promote(self, version: int, alias: str = SERVING_ALIAS) -> RiskModel:
        """Promote or roll back to a version by reassigning the alias."""
        self._require_folder()
        model = self.get(version)
        latest_model = self.latest()
        with self._moves(alias).publish() as promotion:
            promotion.notes.update(
                model_version=version, latest_version=latest_model.version
            )
        return model

    def _moves(self, alias: str) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self.path}/_aliases/alias-{quote(alias, safe='')}"
        )

    def _rows(self) -> list[Row]:
        """Collect one small row per training run to the driver, oldest first."""
        rows = (
            self.table()
            .select("model_version", "model_alias", *_NUMERIC_COLUMNS)
            .collect()
        )
        if not rows:
            raise ModelNotFoundError(f"no model is registered in {self.path}")
        return sorted(rows, key=lambda row: row.model_version)

    def _require_folder(self) -> None:
        if filesystem.is_file(self.spark, self.path):
            raise InvalidInputError(
                f"{self.path} is a single file, which can only be read; start a registry from it"
            )


def _row_to_model(row: Row) -> RiskModel:
    terms = tuple(
        FeatureTerm(
            name,
            Scaling(row[f"{name}_mean"], row[f"{name}_scale"]),
            row[f"{name}_weight"],
        )
        for name in FEATURES
    )
    return RiskModel(row.intercept, terms, row.model_version)
