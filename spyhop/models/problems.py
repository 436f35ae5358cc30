"""Supported problem types: binary classification, multiclass classification and regression."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.entities.labels import TIER_NAMES, WHALE_NAMES
from spyhop.functions.numbers import zero_if_null, try_to_bigint


class Problem(str, Enum):
    """A problem type. ``Problem("regression")`` parses a name; raises ``ValueError`` if unknown."""

    BINARY = "binary classification"
    MULTICLASS = "multiclass classification"
    REGRESSION = "regression"

    @classmethod
    def _missing_(cls, value: object) -> None:
        valid_values = ", ".join(repr(problem.value) for problem in cls)
        raise ValueError(
            f"unknown problem type {value!r}; expected one of {valid_values}"
        )

    @property
    def class_names(self) -> tuple[str, ...]:
        """Class names ordered by label index; empty for regression."""
        return {Problem.BINARY: WHALE_NAMES, Problem.MULTICLASS: TIER_NAMES}.get(
            self, ()
        )

    def target(self, truncate: bool = True) -> Column:
        """Return this problem's target column as ``label``. Null or invalid labels become 0.

        Regression targets are truncated to integers unless ``truncate`` is false.
        """
        if self is Problem.REGRESSION:
            value = F.col("reg_label")
            int_value = try_to_bigint(value)
            label = int_value if truncate else F.when(int_value.isNotNull(), value)
        else:
            label = F.col(
                "binaryclass_label" if self is Problem.BINARY else "multiclass_label"
            )
        return zero_if_null(label).alias("label")

    def prediction(self, outputs: Column) -> Column:
        """Extract the whale probability, most likely tier or amount from a forest's outputs."""
        if self is Problem.MULTICLASS:
            return (F.array_position(outputs, F.array_max(outputs)) - 1).cast("int")
        return outputs[1 if self is Problem.BINARY else 0]


def with_targets(
    feature_matrix: DataFrame,
    labels: DataFrame,
    problems: Sequence[Problem | str],
    key: str = "user_id",
) -> DataFrame:
    """Join features to labels, giving one row and ``label`` per labelled row and ``problem_type``.

    All other label columns are dropped to prevent target leakage.
    """
    targets = [
        F.struct(
            F.lit(p.value).alias("problem_type"),
            p.target().cast("bigint").alias("label"),
        )
        for p in map(Problem, problems)
    ]
    return (
        feature_matrix.join(
            labels.select(key, F.array(*targets).alias("_targets")), key
        )
        .select(*feature_matrix.columns, F.inline("_targets"))
        .select("problem_type", *feature_matrix.columns, "label")
    )
