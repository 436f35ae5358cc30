"""Jobs that apply a saved model: monthly scoring, a full backfill and explanations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities.linked import build_model_entity_set
from spyhop.entities.population import Population
from spyhop.evaluation.thresholds import predict_class
from spyhop.features.encoding import compute_zero_filled_matrix
from spyhop.features.schema import EntitySet
from spyhop.models.explain import explain
from spyhop.models.problems import Problem
from spyhop.models.saved import Model
from spyhop.operators.skew import partitioned_writer
from spyhop.periods import DateRange, DateRanges
from spyhop.scratch import materialize
from spyhop.sources.destinations import Destination
from spyhop.sources.files import Journal
from spyhop.sources.predictions import (
    BOOSTED_MODEL_TYPE,
    record_columns,
    write_range_csv,
)
from spyhop.sources.tables import RawTables


@dataclass(frozen=True)
class ScoringResult:
    """The prediction records of a scoring run and the number of rows appended to the table."""

    records: DataFrame
    rows_written: int


def build_model_inputs(
    tables: RawTables,
    model: Model,
    signup_range: DateRange | DateRanges | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the model's features for users in ``signup_range``, or for all users if None.

    Cohort sizes are not capped and nothing is refitted. Cohort features are computed from the users
    in the range, so pass complete cohorts in which every user's observation window has ended.
    """
    return compute_zero_filled_matrix(
        _build_entities(tables, model, signup_range), "users", model.features, keep
    )


def score_entity(
    entities: EntitySet,
    target: str,
    model: Model,
    signup_range: DateRange,
    *,
    run_date: date | None = None,
    csv_folder: str | None = None,
    table: Destination | None = None,
    threshold: float | None = None,
) -> ScoringResult:
    """Score every row of the ``target`` entity, optionally writing to CSV, a table or both.

    Entity and relationship names must match those used in training. The target's key becomes the
    output ``user_id``, and ``signup_range`` determines the CSV directory name.

    A whale model outputs its probability in ``class_prediction``. If ``threshold`` is set, that
    column holds the predicted class instead, and the probability goes in ``prob``.
    """
    if threshold is not None and model.forest.problem is not Problem.BINARY:
        raise ValueError("a threshold applies to whale models only")
    features_df = compute_zero_filled_matrix(entities, target, model.features)
    records_df = build_prediction_records(
        model, features_df, run_date, *entities[target].key
    )
    if threshold is not None:
        probability = F.col("class_prediction")
        records_df = records_df.withColumns(
            {
                "class_prediction": predict_class(probability, threshold).cast(
                    "double"
                ),
                "prob": probability,
            }
        )
    records_df = materialize(records_df)
    if csv_folder is not None:
        write_range_csv(records_df, csv_folder, signup_range)
    return ScoringResult(records_df, 0 if table is None else table.load(records_df))


def score(
    tables: RawTables, model: Model, signup_range: DateRange, **options: Any
) -> ScoringResult:
    """Score trading app users in ``signup_range``, passing ``options`` to :func:`score_entity`."""
    return score_entity(
        _build_entities(tables, model, signup_range),
        "users",
        model,
        signup_range,
        **options,
    )


def build_prediction_records(
    model: Model,
    features_df: DataFrame,
    run_date: date | None = None,
    key: str = "user_id",
) -> DataFrame:
    """Return a six-column prediction record for each row of ``features_df``."""
    model_type = F.lit(BOOSTED_MODEL_TYPE) if model.forest.boosted else None
    columns = record_columns("prediction", run_date, model_type, key)
    return model.forest.predict(features_df).select(*columns)


def backfill(tables: RawTables, model: Model, folder: str) -> DataFrame:
    """Score all users, superseding all earlier scores. Output is partitioned by ``cohort_start``.

    Scores are written to a new version in ``folder``, which becomes current only once the write
    completes, so readers never see a mix of two runs. See :func:`read_backfill`.
    """
    columns = ["signup_ts", "cohort_start"]
    predictions_df = model.forest.predict(
        build_model_inputs(tables, model, keep=columns)
    )
    scores_df = predictions_df.select("user_id", "prediction", *columns)
    journal = Journal(tables.spark, f"{folder}/journal")
    version = journal.new_version()
    partitioned_writer(scores_df, "cohort_start").parquet(f"{folder}/{version}")
    journal.append({"version": version, "schema": scores_df.schema.toDDL()})
    return read_backfill(tables.spark, folder)


def read_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores from the latest completed :func:`backfill` in ``folder``."""
    entry = Journal(spark, f"{folder}/journal").last()
    if entry is None:
        raise FileNotFoundError(f"no backfill has been completed in {folder}")
    return spark.read.schema(entry["schema"]).parquet(f"{folder}/{entry['version']}")


def explain_signups(
    tables: RawTables,
    model: Model,
    signup_range: DateRange,
    path: str,
    with_fit: bool = False,
) -> DataFrame:
    """Write prediction explanations for all users in ``signup_range`` to a new Parquet table."""
    if model.bins is None:
        raise ValueError(
            "this model was saved without bins; train it with explainable=True"
        )
    features_df = build_model_inputs(tables, model, signup_range)
    explanations_df = explain(features_df, model.forest, model.bins, with_fit=with_fit)
    explanations_df.write.parquet(path)
    return tables.spark.read.schema(explanations_df.schema).parquet(path)


def _build_entities(
    tables: RawTables, model: Model, signup_range: DateRange | DateRanges | None
) -> EntitySet:
    population = Population.of(
        tables["app_users"], signup_range, model.observed_days, model.grain
    )
    return build_model_entity_set(tables, population, model.features)
