"""MLlib random forest estimators whose models load their trees lazily from the JVM.

To discover a new model's params, PySpark reads every attribute that is not a plain property. That
wraps each tree in a Python object, at about 90 Py4J calls per tree, so concurrent fits contend for
the GIL. These models avoid that by making ``trees`` a plain property. Fitting, prediction and the
saved model format are unchanged from MLlib.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor


class _LazyTreesMixin:
    @property
    def trees(self) -> list:
        return super().trees


class _ClassificationModel(_LazyTreesMixin, RandomForestClassificationModel):
    pass


class _RegressionModel(_LazyTreesMixin, RandomForestRegressionModel):
    pass


class ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: JavaObject) -> RandomForestClassificationModel:
        return _ClassificationModel(java_model)


class ForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model: JavaObject) -> RandomForestRegressionModel:
        return _RegressionModel(java_model)
