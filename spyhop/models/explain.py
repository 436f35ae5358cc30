"""LIME explanations for individual predictions (Ribeiro, Singh and Guestrin, KDD 2016).

A user's prediction is explained by a linear surrogate model that approximates the forest on random
neighbours, weighted by how many quartile bins they share with the user.

Neighbours are sampled from the training bins independently of the user; only their weights and
indicators are user-specific, so one sample is reused for all users. The forest scores a fixed
number of neighbours regardless of the user count, and each user then needs one small regression
in the task that holds their row, with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities.labels import class_name
from spyhop.evaluation.distributions import compute_quartile_bins
from spyhop.functions.chance import DEFAULT_SEED
from spyhop.functions.quoting import identifier, literal
from spyhop.models import surrogate
from spyhop.models.forest import Forest

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(surrogate)

NUM_NEIGHBOURS = 5000
NUM_REASONS = 5
EXPLANATION_SCHEMA = (
    "weight_rank int, class_name string, feature string, feature_value double, bin_low double, "
    "bin_high double, weight double"
)


@dataclass(frozen=True)
class Bin:
    """One non-empty quartile bin of a feature in the training data."""

    bin_low: float | None
    bin_high: float | None
    frequency: float
    bin_mean: float
    bin_std: float
    bin_min: float
    bin_max: float


TrainingBins = Mapping[str, Sequence[Bin]]


def compute_training_bins(examples: DataFrame, inputs: Sequence[str]) -> TrainingBins:
    """Compute up to four quartile bins per input feature, in ascending order."""
    bins = defaultdict(list)
    for row in sorted(
        compute_quartile_bins(examples, inputs).collect(), key=lambda row: row.bin
    ):
        bins[row.feature].append(
            Bin(**{name: row[name] for name in Bin.__dataclass_fields__})
        )
    return dict(bins)


def explain(
    users: DataFrame,
    forest: Forest,
    bins: TrainingBins,
    keep: Sequence[str] = ("user_id",),
    *,
    num_neighbours: int = NUM_NEIGHBOURS,
    num_reasons: int = NUM_REASONS,
    seed: int = DEFAULT_SEED,
    with_fit: bool = False,
) -> DataFrame:
    """Return ``num_reasons`` rows per user, with the ``keep`` and ``EXPLANATION_SCHEMA`` columns.

    ``weight`` is how much having ``feature`` in (``bin_low``, ``bin_high``] adds to the
    probability of ``class_name``, the forest's predicted class for the user.
    ``with_fit`` adds the surrogate model's ``intercept`` and its ``r2`` on the user's neighbours.
    A lower ``r2`` means the explanation is less faithful to the forest.
    """
    if not forest.problem.class_names:
        raise ValueError("only the predictions of a classifier can be explained")
    spark = users.sparkSession
    bin_edges = [_get_bin_edges(bins[name]) for name in forest.inputs]
    num_reasons = min(num_reasons, len(forest.inputs))
    neighbours_bc = spark.sparkContext.broadcast(
        _score_neighbours(spark, forest, bins, num_neighbours, seed)
    )
    fit_surrogates = surrogate.fit_surrogates

    @F.pandas_udf(
        "positions array<int>, weights array<double>, intercept double, r2 double"
    )
    def fit_surrogates_udf(
        user_bins: pd.Series, user_classes: pd.Series
    ) -> pd.DataFrame:
        feature_indices, weights, intercepts, r2 = fit_surrogates(
            np.stack(user_bins.to_numpy()),
            user_classes.to_numpy(),
            *neighbours_bc.value,
            num_reasons,
        )
        top_features = {"positions": list(feature_indices), "weights": list(weights)}
        return pd.DataFrame({**top_features, "intercept": intercepts, "r2": r2})

    values_sql = ", ".join(f"double({identifier(name)})" for name in forest.inputs)
    edges_sql = ", ".join(
        f"array({', '.join(map(literal, edges))})" for edges in bin_edges
    )
    binned_df = (
        forest.outputs(users)
        .selectExpr(
            *keep,
            "tinyint(array_position(outputs, array_max(outputs)) - 1) AS likeliest",
            f"array({values_sql}) AS own",
        )
        .selectExpr(
            "*",
            f"zip_with(own, array({edges_sql}), "
            "(value, edges) -> tinyint(size(filter(edges, edge -> edge < value)))) AS bins",
        )
    )
    return (
        binned_df.withColumn("fit", fit_surrogates_udf("bins", "likeliest"))
        .selectExpr("*", "posexplode_outer(fit.positions) AS (reason, position)")
        .select(
            *keep,
            F.expr("reason + 1 AS weight_rank"),
            class_name(F.col("likeliest"), forest.problem.class_names).alias(
                "class_name"
            ),
            F.get(F.lit(list(forest.inputs)), "position").alias("feature"),
            F.expr("own[position] AS feature_value"),
            F.expr(f"get(array({edges_sql})[position], bins[position] - 1) AS bin_low"),
            F.expr(f"get(array({edges_sql})[position], bins[position]) AS bin_high"),
            F.expr("fit.weights[reason] AS weight"),
            *(["fit.intercept", "fit.r2"] if with_fit else []),
        )
    )


def _get_bin_edges(bins: Sequence[Bin]) -> list[float]:
    return sorted(
        {edge for b in bins for edge in (b.bin_low, b.bin_high) if edge is not None}
    )


def _score_neighbours(
    spark: SparkSession,
    forest: Forest,
    bins: TrainingBins,
    num_neighbours: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample and score random neighbours, returning their bins by feature and outputs by class."""
    rng = np.random.default_rng(seed)

    def sample_values(feature_bins: Sequence[Bin]) -> np.ndarray:
        bin_stats = np.array(
            [(b.bin_mean, b.bin_std, b.bin_min, b.bin_max) for b in feature_bins]
        )
        frequencies = [b.frequency for b in feature_bins]
        mean, std, bin_min, bin_max = rng.choice(
            bin_stats, num_neighbours, p=frequencies
        ).T
        return rng.normal(mean, std).clip(bin_min, bin_max)

    samples = {name: sample_values(bins[name]) for name in forest.inputs}
    neighbour_bins = [
        np.searchsorted(_get_bin_edges(bins[name]), samples[name])
        for name in forest.inputs
    ]
    neighbours_df = spark.createDataFrame(
        pa.table({"_number": np.arange(num_neighbours), **samples})
    )
    scored_table = (
        forest.outputs(neighbours_df)
        .select("_number", "outputs")
        .toArrow()
        .sort_by("_number")
    )
    return (
        np.array(neighbour_bins, dtype=np.int8),
        np.array(scored_table["outputs"].to_pylist()).T,
    )
