"""Model persistence: a Parquet table with one row per model, partitioned by model id."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohorta.errors import ModelNotFoundError
from cohorta.model import Scaler, SegmentModel, utc_now
from cohorta.operators.models import models_table
from cohorta.schema import FEATURES, STORED_MODELS

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelStore:
    """Saves and loads models under ``path``.

    Each model is a single row in a single file that becomes visible only on commit, so readers never see a partial
    model. Doubles are stored in binary and round-trip exactly. Models without a feature list default to ``FEATURES``.
    """

    spark: SparkSession
    path: str

    def save(self, *models: SegmentModel) -> None:
        """Overwrite each model's ``model_id=<id>`` partition, leaving other partitions unchanged."""
        writer = (
            models_table(self.spark, models)
            .coalesce(1)
            .write.option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path, mode="overwrite", partitionBy="model_id")

    def add_missing(self, models: Iterable[SegmentModel]) -> None:
        """Save only the models that do not already have a valid copy in the store."""
        existing_ids = {model.model_id for model in self.usable()}
        if missing_models := [
            model for model in models if model.model_id not in existing_ids
        ]:
            self.save(*missing_models)

    def put_into_service(self, model: SegmentModel) -> SegmentModel:
        """Deploy a model as the latest version, effective immediately, and return it with its assigned id."""
        try:
            max_id = self.table().selectExpr("coalesce(max(model_id), 0)").first()[0]
        except ModelNotFoundError:
            max_id = 0
        deployed_model = replace(model, model_id=max_id + 1, saved_at=utc_now())
        self.save(deployed_model)
        return deployed_model

    def table(self, skip_damaged_files: bool = False) -> DataFrame:
        """Return all stored models as a DataFrame."""
        reader = self.spark.read.options(
            ignoreCorruptFiles=skip_damaged_files, ignoreMissingFiles=skip_damaged_files
        )
        try:
            return reader.schema(STORED_MODELS).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise ModelNotFoundError(
                f"no model has been saved to {self.path}"
            ) from error

    def newest(self) -> SegmentModel:
        """Load the model with the highest id."""
        return self.recent(1)[0]

    def recent(self, count: int) -> list[SegmentModel]:
        """Load up to ``count`` models with the highest ids, newest first."""
        return self._load(self.table().orderBy(F.desc("model_id")).limit(count))[::-1]

    def load(self, model_id: int) -> SegmentModel:
        """Load the model with the given id."""
        return self.load_all([model_id])[0]

    def load_all(self, model_ids: Collection[int] | None = None) -> list[SegmentModel]:
        """Load the models with the given ids, or all models by default, oldest first.

        Collecting them to the driver is safe because there is only one model per training run.
        """
        if model_ids is None:
            return self._load(self.table())
        models = self._load(self.table().filter(F.col("model_id").isin(*model_ids)))
        if missing_ids := set(model_ids) - {model.model_id for model in models}:
            raise ModelNotFoundError(
                f"models {sorted(missing_ids)} are missing from {self.path}"
            )
        return models

    def usable(self) -> list[SegmentModel]:
        """Load all valid models, for jobs that must tolerate a missing store or a partially written model."""
        try:
            rows = (
                self.table(skip_damaged_files=True)
                .filter("model_id IS NOT NULL AND saved_at IS NOT NULL")
                .collect()
            )
        except ModelNotFoundError:
            return []
        models = []
        for row in rows:
            try:
                models.append(self._model(row))
            except ModelNotFoundError as error:
                _log.warning("%s, and is passed over", error)
        return models

    def _load(self, df: DataFrame) -> list[SegmentModel]:
        models = sorted(
            map(self._model, df.collect()), key=lambda model: model.model_id
        )
        if not models:
            raise ModelNotFoundError(f"no such model in {self.path}")
        return models

    def _model(self, row: Row) -> SegmentModel:
        features = tuple(row.features or FEATURES)
        vectors = [
            row.means,
            row.scales,
            *(row.centroids or [None]),
            *(row.axes or [None]),
        ]
        is_complete = all(
            vector is not None and len(vector) == len(features) for vector in vectors
        )
        if not (
            is_complete
            and np.isfinite(np.array(vectors, dtype=float)).all()
            and min(row.scales) > 0
        ):
            raise ModelNotFoundError(
                f"model {row.model_id} in {self.path} is incomplete"
            )
        scaler = Scaler(np.array(row.means), np.array(row.scales), features)
        return SegmentModel(
            scaler,
            np.array(row.centroids),
            np.array(row.axes),
            row.model_id,
            row.saved_at,
        )
