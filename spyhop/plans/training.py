"""The training job: generate all features, select the most important, refit and save the model.

:func:`train_on_entity` works on any entity set, and :func:`train` on the trading app's tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.entities.labels import (
    LABEL_DAYS,
    ValueTiers,
    build_forward_window_labels,
    build_labels_to_date,
    filter_paid_trades,
)
from spyhop.entities.linked import build_model_entity_set
from spyhop.entities.population import COHORT_SIZE, OBSERVED_DAYS, Population
from spyhop.features import primitives
from spyhop.features.audit import require_unique_keys
from spyhop.features.definitions import (
    Aggregated,
    Feature,
    Inherited,
    select_features,
    get_feature_names,
)
from spyhop.features.encoding import (
    fit_vocabulary,
    with_indicators,
    to_zero_filled_numeric,
)
from spyhop.features.matrix import feature_matrix
from spyhop.features.schema import Entity, EntitySet
from spyhop.features.synthesis import MAX_DEPTH, synthesize_features
from spyhop.functions.chance import DEFAULT_SEED, uniform
from spyhop.models.explain import compute_training_bins
from spyhop.models.forest import (
    ForestSettings,
    repartition_deterministically,
    is_trainable,
    fit_forest,
)
from spyhop.models.problems import Problem
from spyhop.models.saved import Model
from spyhop.models.selection import NUM_SELECTED_FEATURES
from spyhop.operators.sampling import TEST_FRACTION, assign_split
from spyhop.periods import DateRange, Grain
from spyhop.sources.label_files import read_labels
from spyhop.sources.tables import RawTables

log = logging.getLogger(__name__)

_COHORT_SIZE_DEPENDENT_PRIMITIVES = (primitives.COUNT, primitives.SUM)


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run.

    Attributes:
        cohort_size: Maximum number of users to sample per cohort; None uses all of them.
        grain: Whether signups are grouped into daily, weekly or monthly cohorts.
        cohort_totals: Whether to allow cohort sums and counts as features. For cohorts larger than
            ``cohort_size``, these are smaller in training than in scoring, which has no cap.
        whole_values: Whether to truncate a regression target to a whole number.
        validation_share: Fraction of the training rows held out for model comparison.
        explainable: Whether to save the quartile bins that explanations sample from.
        seed: Random seed for sampling and splitting. The forest is seeded separately.
    """

    problem: Problem | str = Problem.BINARY
    observed_days: int = OBSERVED_DAYS
    cohort_size: int | None = COHORT_SIZE
    grain: Grain | str = Grain.MONTH
    cohort_totals: bool = True
    tiers: ValueTiers = ValueTiers()
    whole_values: bool = True
    transforms: Sequence[primitives.Transform] = primitives.DEFAULT_TRANSFORMS
    aggregations: Sequence[primitives.Aggregation] = primitives.DEFAULT_AGGREGATIONS
    feature_depth: int = MAX_DEPTH
    kept_features: int = NUM_SELECTED_FEATURES
    test_share: float = TEST_FRACTION
    validation_share: float = 0.0
    forest: ForestSettings = ForestSettings()
    explainable: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        object.__setattr__(self, "problem", Problem(self.problem))
        object.__setattr__(self, "grain", Grain(self.grain))

    def draw(self, population: Population) -> Population:
        """Sample up to ``cohort_size`` users per cohort for training and testing."""
        if self.cohort_size is None:
            return population
        return population.capped(self.cohort_size, self.seed)

    def split(self, df: DataFrame, key: str = "user_id") -> DataFrame:
        """Add a ``subset`` column that assigns each row to train, validation or test.

        Both fits use the same split, so test rows do not leak into feature selection.
        """
        subset = assign_split(key, self.test_share, self.seed)
        is_validation = uniform(self.seed, "validation", key) < self.validation_share
        return df.withColumn(
            "subset",
            F.when((subset == "train") & is_validation, "validation").otherwise(subset),
        )

    def features(self, entities: EntitySet, target: str) -> list[Feature]:
        """Generate all feature definitions for ``target`` that these settings allow."""
        candidates = synthesize_features(
            entities, target, self.transforms, self.aggregations, self.feature_depth
        )
        return [
            feature
            for feature in candidates
            if self.cohort_totals or not _is_cohort_total(feature)
        ]


@dataclass(frozen=True)
class LabelPeriod:
    """A label window that covers the ``days`` days after each user's observation window.

    Users are labelled by their fees in this window once it has closed. Unlike fees to date, these
    labels share no trades with the features, which avoids target leakage. ``as_of`` is the run
    date and defaults to today.
    """

    days: int = LABEL_DAYS
    as_of: date | None = None


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run.

    Attributes:
        model: The fitted model, or None if the training rows were insufficient to fit one.
        key: Name of the primary key column.
        drawn: The sampled rows that have both features and a row in the label table, with ``key``,
            ``subset``, ``label`` and the model's inputs. Null labels get the subset ``open``.
        label_everyone: Returns the labels of all rows, whether sampled or not.
    """

    settings: TrainingSettings
    model: Model | None
    key: str
    drawn: DataFrame
    label_everyone: Callable[[], DataFrame]

    @property
    def examples(self) -> DataFrame:
        """The sampled rows with a non-null label."""
        return self.drawn.dropna(subset="label")

    def subset(self, name: str) -> DataFrame:
        return self.drawn.filter(F.col("subset") == name)

    def save(self, model_dir: str | None) -> TrainingResult:
        """Save the model if one was fitted and ``model_dir`` is set."""
        if self.model is None:
            log.warning("the train rows give nothing to learn")
        elif model_dir is not None:
            self.model.save(self.drawn.sparkSession, model_dir)
        return self

    def outcomes(self) -> DataFrame:
        """Return every row of the label table with ``subset``, ``label`` and ``prediction``.

        Rows that were not sampled have the subset ``unused`` and a null prediction.
        """
        if self.model is None:
            predictions = self.drawn.withColumn(
                "prediction", F.lit(None).cast("double")
            )
        else:
            predictions = self.model.forest.predict(self.drawn)
        return (
            self.label_everyone()
            .join(
                predictions.select(self.key, "subset", "prediction"), self.key, "left"
            )
            .fillna({"subset": "unused"})
            .select(self.key, "subset", "label", "prediction")
        )


def train_on_entity(
    entities: EntitySet,
    target: str,
    labels: DataFrame,
    model_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingResult:
    """Train on the rows of the ``target`` entity and save the model to ``model_dir``.

    ``labels`` must contain the target's key and ``label``, with unique keys. Rows with a missing
    or null label are excluded from training but still contribute to other rows' features. Sample
    the rows and filter their activity to the observation window before building the entity set.
    """
    if len(entities[target].key) != 1:
        raise ValueError(f"the target {target} needs a key of one column")
    (key,) = entities[target].key
    require_unique_keys(entities)
    features = settings.features(entities, target)

    labels = labels.select(key, "label")
    subset = F.when(F.isnull("label"), "open").otherwise(F.col("subset"))
    split_labels = settings.split(labels, key).withColumn("subset", subset)
    n_rows = entities[target].rows.count()
    matrix = feature_matrix(entities, target, features)
    examples = repartition_deterministically(
        matrix.join(split_labels, key, "left"), n_rows, key
    )
    if examples.count() > n_rows:
        raise ValueError(f"repeated keys: some {key} has several labels")

    model = select_and_fit(examples, features, settings)
    encoded_df = to_zero_filled_numeric(
        examples, model.features if model else [], [key, "subset", "label"]
    )
    result = TrainingResult(
        settings, model, key, encoded_df.dropna(subset="subset"), lambda: labels
    )
    return result.save(model_dir)


def train(
    tables: RawTables,
    signup_range: DateRange,
    model_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    label_path: str | None = None,
    label_period: LabelPeriod | None = None,
) -> TrainingResult:
    """Train on the users who signed up in ``signup_range`` and save the model to ``model_dir``.

    Labels come from fees to date, fees within ``label_period``, or the label files at
    ``label_path``. Users missing from those files are excluded from training but still contribute
    to their cohort's features.
    """
    if label_path is not None and label_period is not None:
        raise ValueError("labels come from files or from a period, not from both")
    full_population = Population.of(
        tables["app_users"], signup_range, settings.observed_days, settings.grain
    )
    sample = settings.draw(full_population)
    if settings.cohort_totals and sample.users.count() < full_population.users.count():
        log.warning(
            "the cohort cap binds: cohort sums and counts will be larger when scoring"
        )
    supplied_labels = (
        None if label_path is None else read_labels(tables.spark, label_path)
    )

    def build_labels(population: Population) -> DataFrame:
        if supplied_labels is not None:
            return select_supplied_labels(population, supplied_labels, settings)
        return _derive_fee_labels(population, tables["trades"], settings, label_period)

    entities = build_model_entity_set(tables, sample)
    result = train_on_entity(
        entities, "users", build_labels(sample), model_dir, settings
    )
    return replace(result, label_everyone=lambda: build_labels(full_population))


def select_supplied_labels(
    population: Population,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Return ``user_id`` and ``label`` for the users of ``population`` that appear in ``labels``.

    ``labels`` is expected to contain all three label columns.
    """
    population_labels = population.ever(labels)
    require_unique_keys(
        EntitySet([Entity("the table of labels", population_labels, ("user_id",))])
    )
    is_whale = F.col("binaryclass_label").eqNullSafe(1).cast("int")
    target = settings.problem.target(settings.whole_values)
    return population_labels.withColumn("binaryclass_label", is_whale).select(
        "user_id", target
    )


def build_all_features(
    tables: RawTables,
    population: Population,
    settings: TrainingSettings = TrainingSettings(),
    keep: Sequence[str] = (),
) -> tuple[DataFrame, list[Feature]]:
    """Build and validate the entity set, then return the unencoded matrix and its definitions."""
    entities = build_model_entity_set(tables, population)
    # Skip cohorts and tx: they were just grouped by their keys, so the keys are unique.
    require_unique_keys(entities, trusted=("cohorts", "tx"))
    features = settings.features(entities, "users")
    return feature_matrix(entities, "users", features, keep), features


def select_and_fit(
    examples: DataFrame, features: Sequence[Feature], settings: TrainingSettings
) -> Model | None:
    """Fit a random forest on all features, then refit on the most important ones.

    ``examples`` must be deterministically partitioned and contain ``subset``, ``label`` and the
    unencoded features. The category vocabulary is fitted on all rows, but the forests only on
    labelled training rows. Returns None if those are insufficient to fit a model.
    """
    is_train = (F.col("subset") == "train") & F.col("label").isNotNull()
    if not is_trainable(examples.filter(is_train), settings.problem):
        return None
    encoded_features = with_indicators(features, fit_vocabulary(examples, features))
    all_features_df = to_zero_filled_numeric(
        examples.filter(is_train), encoded_features, ["label"]
    )
    importances = fit_forest(
        all_features_df,
        get_feature_names(encoded_features),
        settings.problem,
        settings.forest,
    ).importances()

    selected_names = list(importances)[: settings.kept_features]
    train_df = to_zero_filled_numeric(
        examples.filter(is_train),
        select_features(encoded_features, selected_names),
        ["label"],
    )
    model = Model(
        features=select_features(encoded_features, selected_names),
        importances=[importances[name] for name in selected_names],
        forest=fit_forest(train_df, selected_names, settings.problem, settings.forest),
        observed_days=settings.observed_days,
        grain=settings.grain,
    )
    return (
        replace(model, bins=compute_training_bins(train_df, selected_names))
        if settings.explainable
        else model
    )


def _derive_fee_labels(
    population: Population,
    trades: DataFrame,
    settings: TrainingSettings,
    period: LabelPeriod | None,
) -> DataFrame:
    target = settings.problem.target(settings.whole_values)
    if period is None:
        return build_labels_to_date(population, trades, settings.tiers).select(
            "user_id", target
        )
    labels = build_forward_window_labels(
        population,
        filter_paid_trades(trades),
        "fee",
        distinct_on=("trade_id",),
        label_days=period.days,
        tiers=settings.tiers,
        as_of=period.as_of,
    )
    return labels.select(
        "user_id", F.when(F.col("window_closed"), target).alias("label")
    )


def _is_cohort_total(feature: Feature) -> bool:
    source = feature.source if isinstance(feature, Inherited) else None
    return (
        isinstance(source, Aggregated)
        and source.primitive in _COHORT_SIZE_DEPENDENT_PRIMITIVES
    )
