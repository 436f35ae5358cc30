"""Tests for data leakage, persistence and overwrites in the training, scoring and rolling jobs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spyhop.entities.labels import ValueTiers
from spyhop.features.definitions import get_feature_names
from spyhop.features.schema import Entity, EntitySet, Link
from spyhop.functions.chance import uniform
from spyhop.models.forest import ForestSettings
from spyhop.models.saved import Model
from spyhop.operators.sampling import assign_split
from spyhop.periods import Grain
from spyhop.plans import scoring
from spyhop.plans.comparison import compare_models
from spyhop.plans.reports import write_report
from spyhop.plans.training import TrainingSettings, train, train_on_entity
from spyhop.queries.standard import SCORING_SIGNUPS, TRAINING_SIGNUPS
from spyhop.sources.destinations import scratch_table
from spyhop.sources.predictions import read_range_csv
from spyhop.sources.tables import PREDICTION_SCHEMA, RawTables
from tests.helpers import assert_same_rows, pairwise_auc, to_pandas

FAST_SETTINGS = TrainingSettings(forest=ForestSettings(trees=8, max_depth=4))


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return RawTables.in_folder(spark, sample_dir)


@pytest.fixture(scope="module")
def training(tables):
    return train(tables, TRAINING_SIGNUPS, settings=FAST_SETTINGS)


def override_tables(tables, **overrides):
    return RawTables(tables.spark, lambda name: overrides.get(name, tables[name]))


def with_high_fee_late_trades(tables, user_filter):
    """Add a synthetic high-fee trade 21 days after signup for users matching ``user_filter``."""
    late_trades_df = (
        tables["app_users"]
        .where(user_filter)
        .selectExpr(
            "-user_id AS trade_id",
            "user_id",
            "signup_ts + INTERVAL 21 DAYS AS ts",
            "TIMESTAMP_NTZ '2018-03-01' AS loaded_ts",
            "CAST(999 AS DECIMAL(14, 2)) AS fee",
        )
    )
    return override_tables(
        tables,
        trades=tables["trades"].unionByName(late_trades_df, allowMissingColumns=True),
    )


def test_holdout_labels_do_not_leak_into_training(tables, training):
    relabelled_tables = with_high_fee_late_trades(
        tables, assign_split("user_id") == "test"
    )
    outcomes_df = train(
        relabelled_tables, TRAINING_SIGNUPS, settings=FAST_SETTINGS
    ).outcomes()
    assert outcomes_df.where("subset = 'test' AND label = 0").isEmpty()
    assert_same_rows(outcomes_df.drop("label"), training.outcomes().drop("label"))


def test_users_over_cohort_size_limit_are_labelled_but_unused(tables, training):
    settings = replace(
        FAST_SETTINGS, cohort_size=20, cohort_totals=False, kept_features=222
    )
    capped_run = train(tables, TRAINING_SIGNUPS, settings=settings)
    outcomes_pdf = to_pandas(capped_run.outcomes())
    assert (outcomes_pdf.subset != "unused").sum() == 12 * 20
    assert (outcomes_pdf.prediction.isna() == (outcomes_pdf.subset == "unused")).all()
    label_cols = ["user_id", "label"]
    assert_same_rows(
        capped_run.outcomes().select(label_cols), training.outcomes().select(label_cols)
    )
    selected_features = set(capped_run.model.forest.inputs)
    assert (
        "cohort_tx_mean_fee" in selected_features
        and not {"cohort_tx_sum_fee", "cohort_users_count"} & selected_features
    )


def test_single_class_training_produces_no_model_or_predictions(tables, tmp_path):
    settings = replace(FAST_SETTINGS, tiers=ValueTiers(high=10**9))
    training = train(tables, TRAINING_SIGNUPS, str(tmp_path), settings)
    assert training.model is None and not list(tmp_path.iterdir())
    assert to_pandas(training.outcomes()).prediction.isna().all()


def test_training_rejects_invalid_inputs(tables, tmp_path):
    with pytest.raises(ValueError, match="unknown problem type"):
        TrainingSettings("clustering")
    tables_with_duplicates = override_tables(
        tables, app_users=tables["app_users"].union(tables["app_users"])
    )
    with pytest.raises(ValueError, match="repeated keys: users"):
        train(tables_with_duplicates, TRAINING_SIGNUPS, settings=FAST_SETTINGS)
    path = str(tmp_path / "labels")
    tables["user_labels"].union(tables["user_labels"]).write.csv(path, header=True)
    with pytest.raises(ValueError, match="repeated keys: .*labels"):
        train(tables, TRAINING_SIGNUPS, settings=FAST_SETTINGS, label_path=path)


def test_scoring_ignores_activity_after_observation_window(tables, training):
    before_df, after_df = (
        scoring.score(source, training.model, SCORING_SIGNUPS).records
        for source in (tables, with_high_fee_late_trades(tables, F.lit(True)))
    )
    assert_same_rows(after_df, before_df)


def test_scoring_rerun_overwrites_csv_and_appends_to_table(
    spark, tables, training, tmp_path
):
    with scratch_table(spark, "scores", PREDICTION_SCHEMA) as table:
        for _ in range(2):
            result = scoring.score(
                tables,
                training.model,
                SCORING_SIGNUPS,
                csv_folder=str(tmp_path),
                table=table,
            )
        assert result.rows_written == result.records.count() > 0
        assert_same_rows(table.read(), result.records.union(result.records))
    assert [path.name for path in tmp_path.iterdir()] == [
        "results2018-04-01-2018-04-30"
    ]
    assert_same_rows(
        read_range_csv(spark, str(tmp_path)).drop("folder"), result.records
    )


def test_scoring_with_threshold_returns_classes_and_probabilities(tables, training):
    result = scoring.score(tables, training.model, SCORING_SIGNUPS, threshold=0.2)
    records_pdf = to_pandas(result.records)
    assert set(records_pdf.class_prediction) == {0, 1} and result.rows_written == 0
    assert (records_pdf.class_prediction == (records_pdf.prob > 0.2)).all()


def test_backfill_rerun_replaces_output_including_stale_partitions(
    spark, tables, training, tmp_path
):
    users_df = tables["app_users"].dropna(subset="signup_ts")
    assert (
        scoring.backfill(tables, training.model, str(tmp_path)).count()
        == users_df.count()
    )
    assert list(tmp_path.glob("*/cohort_start=2018-04-01"))
    remaining_users_df = users_df.where(~SCORING_SIGNUPS.contains(F.col("signup_ts")))
    rerun_df = scoring.backfill(
        override_tables(tables, app_users=remaining_users_df),
        training.model,
        str(tmp_path),
    )
    assert_same_rows(rerun_df.select("user_id"), remaining_users_df.select("user_id"))
    assert_same_rows(scoring.read_backfill(spark, str(tmp_path)), rerun_df)


def test_scoring_uses_weekly_cohort_grain_of_saved_model(spark, tables, tmp_path):
    settings = replace(FAST_SETTINGS, grain="week", kept_features=60)
    weekly_run = train(tables, TRAINING_SIGNUPS, str(tmp_path), settings)
    loaded_model = Model.load(spark, str(tmp_path))
    assert loaded_model.grain is Grain.WEEK and any(
        "cohort_" in name for name in loaded_model.forest.inputs
    )
    records_df = scoring.score(tables, loaded_model, TRAINING_SIGNUPS).records
    scores_df = records_df.selectExpr("user_id", "class_prediction AS prediction")
    assert_same_rows(scores_df, weekly_run.outcomes().select("user_id", "prediction"))


def test_custom_entity_set_supports_training_reporting_and_scoring(spark, tmp_path):
    """Use synthetic machines that are labelled as failed if any of their five readings is high."""

    def build_machine_dataset(start_id, stop_id):
        readings_df = spark.range(5 * start_id, 5 * stop_id).withColumn(
            "heat", uniform(0, "heat", "id")
        )
        readings_df = readings_df.withColumn("serial", F.expr("concat('M', id DIV 5)"))
        labels_df = readings_df.groupBy("serial").agg(
            (F.max("heat") > 0.9).cast("int").alias("label")
        )
        machines = Entity("machines", labels_df.select("serial"), ("serial",))
        link = Link("machines", "readings", "serial", role="machine")
        return (
            EntitySet([machines, Entity("readings", readings_df, ("id",))], [link]),
            labels_df,
        )

    entities, labels_df = build_machine_dataset(0, 600)
    run = train_on_entity(
        entities, "machines", labels_df, f"{tmp_path}/model", FAST_SETTINGS
    )
    report = write_report(run, f"{tmp_path}/report")
    assert (
        report["top_features"].where("place = 1").first().readable_name
        == "MAX(readings.heat)"
    )
    assert report["summary"].first().auc > 0.95
    assert {"serial", "intercept", "r2"} < set(report["explanations"].columns)

    holdout_entities, holdout_labels_df = build_machine_dataset(600, 900)
    model = Model.load(spark, f"{tmp_path}/model")
    records_df = scoring.score_entity(
        holdout_entities, "machines", model, SCORING_SIGNUPS
    ).records
    scored_pdf = to_pandas(
        records_df.join(holdout_labels_df, F.col("user_id") == F.col("serial"))
    )
    assert (
        len(scored_pdf) == 300
        and pairwise_auc(scored_pdf.label, scored_pdf.class_prediction) > 0.95
    )


def test_compare_models_saves_best_candidate_and_prefers_first_on_tie(
    spark, tables, tmp_path
):
    boosted_settings = ForestSettings(trees=6, max_depth=3, learning_rate=0.3)
    candidates = {
        "stump": ForestSettings(trees=1, max_depth=0),
        "first": boosted_settings,
        "same": boosted_settings,
    }
    run = train(
        tables, TRAINING_SIGNUPS, settings=replace(FAST_SETTINGS, validation_share=0.25)
    )
    chosen_df = compare_models(run, str(tmp_path), candidates).where("chosen")
    assert {row.candidate for row in chosen_df.collect()} == {"first"}
    records_df = scoring.score(
        tables, Model.load(spark, str(tmp_path)), TRAINING_SIGNUPS
    ).records
    assert records_df.first().model_type == "boostedtrees"
    scores_df = records_df.selectExpr("user_id", "class_prediction AS score")
    assert_same_rows(scores_df, chosen_df.select("user_id", "score"))
