"""Training, storing and reusing the mart's models.

Models and their parameters live in the table store next to the mart, each
save committed as a new version, so a scoring run always loads a complete model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from martcraft.operators import models, value
from martcraft.sources.store import TableStore

CHURN_MODEL = "churn_model"
CENTROIDS = "segment_centroids"
SCALING = "segment_scaling"
VALUE_MODEL = "customer_value_model"


def _stored(store: TableStore, name: str, model: PipelineModel) -> PipelineModel:
    path = store.new_path(name)
    model.write().save(path)
    store.commit(name, path)
    return model


def train_and_store_churn_model(store: TableStore, mart: DataFrame, labels: DataFrame) -> PipelineModel:
    return _stored(store, CHURN_MODEL, models.train_churn_model(mart, labels))


def load_churn_model(store: TableStore) -> PipelineModel:
    return PipelineModel.load(store.model_path(CHURN_MODEL))


def fit_and_store_segments(store: TableStore, mart: DataFrame, k: int = 5) -> DataFrame:
    assigned, centroids, scaling = models.fit_segments(mart, k)
    spark = store.spark
    store.write(CENTROIDS, spark.createDataFrame(models.centroid_rows(centroids), models.CENTROID_SCHEMA))
    store.write(SCALING, spark.createDataFrame([tuple(r) for r in scaling], models.SCALING_SCHEMA))
    return assigned


def load_segments(store: TableStore) -> tuple[list[list[float]], list]:
    """The stored centroids and scaling (a handful of rows each)."""
    return models.centroids_from_rows(store.read(CENTROIDS).collect()), store.read(SCALING).collect()


def train_and_store_value_model(store: TableStore, examples: DataFrame) -> PipelineModel:
    return _stored(store, VALUE_MODEL, value.train_value_model(examples))


def load_value_model(store: TableStore) -> PipelineModel:
    return PipelineModel.load(store.model_path(VALUE_MODEL))
