"""Fit and apply random forests (Breiman, Machine Learning 45, 2001).

*Examples* are rows of zero-filled feature columns with a ``label``. The key stays in the row but
is excluded from the feature vector, so predictions do not need to be joined back to their users.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.functions.chance import DEFAULT_SEED
from spyhop.functions.quoting import identifier
from spyhop.models.estimators import ForestClassifier, ForestRegressor
from spyhop.models.problems import Problem
from spyhop.scratch import materialize

_VECTOR_COL = "_vector"
_RESULT_COL = "_result"

_CLASSIFICATION_BINS = 32
_REGRESSION_BINS = 128

_TASK_ROWS = 250_000
# Splits a year of training data, capped at 36,000 users, across four tasks.
_SMALL_TASK_ROWS = 9_000
_MAX_SMALL_TASKS = 8


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a forest.

    Attributes:
        max_depth: At most 30. MLlib grows all trees level by level, and the cost doubles per level.
        max_bins: Number of quantile bins used to find splits. Defaults to 32 for classification
            and 128 for regression, where the error lies in a long tail that coarse bins merge.
        features_per_split: MLlib's ``featureSubsetStrategy``, such as ``onethird``. Defaults to
            ``sqrt`` for random forest classification and ``all`` otherwise.
        learning_rate: If set, train gradient-boosted trees (Friedman, Annals of Statistics 29,
            2001) instead of a random forest. Only supported for binary (whale) models.
    """

    trees: int = 50
    max_depth: int = 10
    max_bins: int | None = None
    features_per_split: str | None = None
    seed: int = DEFAULT_SEED
    learning_rate: float | None = None


@dataclass(frozen=True)
class Forest:
    """A fitted forest and its ordered input columns."""

    problem: Problem
    inputs: tuple[str, ...]
    model: (
        RandomForestClassificationModel
        | RandomForestRegressionModel
        | GBTClassificationModel
    )

    @property
    def boosted(self) -> bool:
        return isinstance(self.model, GBTClassificationModel)

    def outputs(self, rows: DataFrame, name: str = "outputs") -> DataFrame:
        """Add an array column with the class probabilities, or the single regression prediction."""
        outputs_col = (
            vector_to_array(F.col(_RESULT_COL))
            if self.problem.class_names
            else F.array(_RESULT_COL)
        )
        scored_df = self.model.transform(
            _with_feature_vector(rows, self.inputs)
        ).withColumn(name, outputs_col)
        return (
            scored_df.drop(_RESULT_COL)
            if _VECTOR_COL in rows.columns
            else scored_df.drop(_RESULT_COL, _VECTOR_COL)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. The model is sent to executors, so there is no shuffle."""
        prediction = self.problem.prediction(F.col("prediction"))
        return self.outputs(rows, "prediction").withColumn("prediction", prediction)

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances in descending order; ties keep input order."""
        importances = zip(self.inputs, self.model.featureImportances.toArray().tolist())
        return dict(sorted(importances, key=lambda pair: pair[1], reverse=True))

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).save(path)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        problem: Problem,
        inputs: Sequence[str],
        boosted: bool,
    ) -> Forest:
        is_classifier = bool(problem.class_names)
        model_cls = (
            RandomForestClassificationModel
            if is_classifier
            else RandomForestRegressionModel
        )
        reader = (GBTClassificationModel if boosted else model_cls).read()
        return cls(problem, tuple(inputs), reader.session(spark).load(path))


def repartition_deterministically(
    examples: DataFrame, rows: int, key: str = "user_id"
) -> DataFrame:
    """Repartition, sort and materialize the examples, given their approximate count ``rows``.

    MLlib draws bootstrap samples per partition, in row order. The layout here depends only on the
    keys and ``rows``, so a seed gives the same forest regardless of input partitioning or retries.

    Each partition adds a full set of split statistics to every tree level's shuffle, so partitions
    are large. Small datasets are still split to keep cores busy. All callers use the same rule, so
    a backtest fits exactly the same forest as training.
    """
    small_data_partitions = min(math.ceil(rows / _SMALL_TASK_ROWS), _MAX_SMALL_TASKS)
    num_partitions = max(1, small_data_partitions, math.ceil(rows / _TASK_ROWS))
    return materialize(
        examples.repartition(num_partitions, key).sortWithinPartitions(key)
    )


def assemble_features(
    examples: DataFrame, inputs: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Assemble the feature vector once, for reuse across forests with the same inputs."""
    return _with_feature_vector(examples, inputs).select(*keep, "label", _VECTOR_COL)


def is_trainable(examples: DataFrame, problem: Problem) -> bool:
    """Check for at least two classes (classification) or one labelled row (regression)."""
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    return min_label is not None and (
        min_label != max_label or problem is Problem.REGRESSION
    )


def fit_forest(
    examples: DataFrame,
    inputs: Sequence[str],
    problem: Problem,
    settings: ForestSettings = ForestSettings(),
    sample_counts: Column | None = None,
) -> Forest:
    """Fit a forest on non-empty ``examples``; call :func:`repartition_deterministically` first.

    Each tree draws its own bootstrap sample, unless ``sample_counts`` specifies the sample to use.
    """
    if settings.learning_rate is not None and problem is not Problem.BINARY:
        raise ValueError("only whale models can be boosted")
    params = {
        "featuresCol": _VECTOR_COL,
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins
        or (_CLASSIFICATION_BINS if problem.class_names else _REGRESSION_BINS),
        "seed": settings.seed,
    }
    if _VECTOR_COL not in examples.columns:
        # Materialize because MLlib scans its input four times before growing a tree.
        examples = materialize(assemble_features(examples, inputs))
    columns = [F.col(_VECTOR_COL)]
    if sample_counts is not None:
        examples = examples.filter(sample_counts > 0)
        columns.append(sample_counts.alias("_weight"))
        params |= {"weightCol": "_weight", "bootstrap": False}

    # Declaring the class count saves MLlib a pass and covers classes missing from the data.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": len(problem.class_names)}
    }
    label = F.col("label").cast("double")
    columns.append(
        label.alias("label", metadata=label_metadata if problem.class_names else None)
    )

    model = (
        _estimator(problem, settings).setParams(**params).fit(examples.select(*columns))
    )
    if isinstance(model, RandomForestClassificationModel):
        _drop_training_summary(model, examples.sparkSession)
    return Forest(problem, tuple(inputs), model)


def _estimator(
    problem: Problem, settings: ForestSettings
) -> ForestClassifier | ForestRegressor | GBTClassifier:
    strategy = settings.features_per_split
    # Cache node ids so rows do not traverse every tree again at each level. Lost node ids are
    # recomputed, so checkpointing is unnecessary.
    forest_params = {
        "numTrees": settings.trees,
        "cacheNodeIds": settings.trees > 1,
        "checkpointInterval": -1,
    }
    if not problem.class_names:
        return ForestRegressor(
            featureSubsetStrategy=strategy or "all",
            predictionCol=_RESULT_COL,
            **forest_params,
        )
    if settings.learning_rate is None:
        classifier = ForestClassifier(
            featureSubsetStrategy=strategy or "sqrt", **forest_params
        )
    else:
        classifier = GBTClassifier(
            maxIter=settings.trees,
            stepSize=settings.learning_rate,
            featureSubsetStrategy=strategy or "all",
        )
    return (
        classifier.setProbabilityCol(_RESULT_COL)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )


def _with_feature_vector(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Add the feature vector column unless it already exists.

    Values are cast to single precision to remove floating-point noise caused by summation order,
    which would otherwise shift split thresholds between runs.
    """
    dtypes = dict(rows.dtypes)
    if _VECTOR_COL in dtypes:
        return rows
    feature_exprs = (
        (
            f"float(greatest(least({identifier(name)}, 3e38), -3e38))"
            if dtypes[name] == "double"
            else f"float({identifier(name)})"
        )
        for name in inputs
    )
    return rows.withColumn(
        _VECTOR_COL, array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )


def _drop_training_summary(
    model: RandomForestClassificationModel, spark: SparkSession
) -> None:
    """Drop the summary: it holds the session, which is not serializable after ``observe``."""
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())
