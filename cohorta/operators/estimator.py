"""Spark ML pipeline stages for segmentation."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from cohorta.functions import sql
from cohorta.model import SegmentModel
from cohorta.operators.assignment import label
from cohorta.operators.cleaning import drop_incomplete
from cohorta.operators.segmentation import TrainingSettings, fit_segmentation
from cohorta.runtime import materialize
from cohorta.schema import KEY


class SegmentLabeller(Model):
    """Appends ``cluster``, ``pc1`` and ``pc2``. To persist the model, save its ``segments`` in a model store."""

    def __init__(self, segments: SegmentModel) -> None:
        super().__init__()
        self.segments = segments

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return label(dataset, self.segments)


class Segmenter(Estimator[SegmentLabeller]):
    """Fits a segmentation model on the rows that have a key and no missing features."""

    def __init__(self, settings: TrainingSettings = TrainingSettings()) -> None:
        super().__init__()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> SegmentLabeller:
        complete_df = drop_incomplete(
            dataset.selectExpr(KEY, *map(sql.column, self.settings.features))
        )
        return SegmentLabeller(
            fit_segmentation(materialize(complete_df, "features"), self.settings).model
        )
