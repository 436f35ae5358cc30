"""End-to-end jobs. Jobs that need a saved model train and save it first, then reload it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities.linked import build_full_entity_set
from spyhop.entities.population import Population
from spyhop.evaluation.thresholds import Nudge, predict_class, compute_profit_by_nudge
from spyhop.models.explain import EXPLANATION_SCHEMA
from spyhop.models.problems import Problem
from spyhop.models.saved import Model
from spyhop.operators.reshape import conform_to_schema, create_literal_df
from spyhop.operators.sampling import NUM_FOLDS
from spyhop.periods import DateRange
from spyhop.plans import reports, scoring
from spyhop.plans.comparison import VALIDATION_FRACTION, compare_models
from spyhop.plans.rolling import train_and_score_monthly
from spyhop.plans.training import (
    LabelPeriod,
    TrainingResult,
    TrainingSettings,
    select_supplied_labels,
    train,
    train_on_entity,
)
from spyhop.queries.standard import (
    ROLLING_CALENDAR,
    RUN_DATE,
    SCORING_SIGNUPS,
    TRAINING_SIGNUPS,
)
from spyhop.scratch import new_scratch_path
from spyhop.sources.destinations import scratch_table
from spyhop.sources.label_files import write_label_csv
from spyhop.sources.tables import PREDICTION_SCHEMA, RawTables
from spyhop.streaming.scores import read_streamed_scores, score_arriving_users
from spyhop.streaming.sources import replay

_LATER_VALUE_SIGNUPS = DateRange(date(2017, 1, 1), date(2017, 12, 31))
_NUDGES = (Nudge(revenue=25, cost=5), Nudge(revenue=40, cost=15))


def train_whale_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a binary classifier for future whales, and return each user's score."""
    training = _train(spark, data_dir, Problem.BINARY, new_scratch_path(spark, "model"))
    return training.outcomes().withColumnRenamed("prediction", "score")


def train_tier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a three-class value tier model, and return each user's predicted tier."""
    training = _train(
        spark, data_dir, Problem.MULTICLASS, new_scratch_path(spark, "model")
    )
    return training.outcomes().withColumn("prediction", F.col("prediction").cast("int"))


def train_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a customer value regression model, and return each user's predicted value."""
    return _train(
        spark, data_dir, Problem.REGRESSION, new_scratch_path(spark, "model")
    ).outcomes()


def train_from_label_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a whale model on labels supplied as CSV by the finance team."""
    tables = RawTables.in_folder(spark, data_dir)
    folder = new_scratch_path(spark, "labelled-model")
    write_label_csv(tables["user_labels"], f"{folder}/labels")
    training = train(
        tables, TRAINING_SIGNUPS, f"{folder}/model", label_path=f"{folder}/labels"
    )
    return training.outcomes().withColumnRenamed("prediction", "score")


def train_on_later_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a whale model on fees from weeks 4 to 25, using closed label windows only."""
    tables = RawTables.in_folder(spark, data_dir)
    folder = new_scratch_path(spark, "model")
    training = train(
        tables, _LATER_VALUE_SIGNUPS, folder, label_period=LabelPeriod(as_of=RUN_DATE)
    )
    return training.outcomes().withColumnRenamed("prediction", "score")


def whale_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three random forest depths and boosted trees on the validation set; save the best."""
    settings = TrainingSettings(validation_share=VALIDATION_FRACTION)
    training = train(
        RawTables.in_folder(spark, data_dir), TRAINING_SIGNUPS, settings=settings
    )
    return compare_models(training, new_scratch_path(spark, "model"))


def score_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whale probabilities for one month's signups and write them to CSV and a table."""
    return _score(spark, data_dir, Problem.BINARY)


def score_new_user_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict value tiers for one month's signups and write them to CSV and a table."""
    return _score(spark, data_dir, Problem.MULTICLASS)


def score_new_user_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict customer values for one month's signups and write them to CSV and a table."""
    return _score(spark, data_dir, Problem.REGRESSION)


def saved_model_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores for all users with the saved whale model, partitioned by signup month."""
    schema = (
        "user_id bigint, cohort_start date, in_training_range boolean, score double, "
        "predicted_class int"
    )
    tables = RawTables.in_folder(spark, data_dir)
    model = _train_and_reload_model(tables, TrainingSettings())
    if model is None:
        return create_literal_df(spark, [], schema)
    scores = scoring.backfill(
        tables, model, new_scratch_path(spark, "backfill")
    ).withColumns(
        {
            "in_training_range": TRAINING_SIGNUPS.contains(F.col("signup_ts")),
            "score": F.col("prediction"),
            "predicted_class": predict_class(F.col("prediction")),
        }
    )
    return conform_to_schema(scores, schema)


def stream_score_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the users who signed up after the training range and score each one once."""
    tables = RawTables.in_folder(spark, data_dir)
    folder = new_scratch_path(spark, "streamed-scores")
    model = _train_and_reload_model(tables, TrainingSettings())
    if model is None:
        return create_literal_df(spark, [], PREDICTION_SCHEMA)
    first_signup = TRAINING_SIGNUPS.afterwards().first
    replay(
        tables["app_users"].select("user_id", "signup_ts"),
        "signup_ts",
        lambda stream: score_arriving_users(
            stream, tables, model, first_signup, folder, RUN_DATE
        ),
    )
    return read_streamed_scores(spark, folder)


def rolling_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month's signups with a model selected and trained on point-in-time data."""
    tables = RawTables.in_folder(spark, data_dir)
    folder = new_scratch_path(spark, "rolling")
    return train_and_score_monthly(tables, ROLLING_CALENDAR, folder, run_date=RUN_DATE)


def local_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain whale scores (five reasons each) for ten test users at the top feature's extremes."""
    return _explain_extreme_users(_train(spark, data_dir, Problem.BINARY))


def tier_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain tiers (five reasons each) for ten test users at the top feature's extremes."""
    return _explain_extreme_users(_train(spark, data_dir, Problem.MULTICLASS))


def explain_scored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain whale scores (five reasons each) for one month's signups and save them as a table."""
    tables = RawTables.in_folder(spark, data_dir)
    model = _train_and_reload_model(tables, TrainingSettings(explainable=True))
    if model is None:
        return create_literal_df(spark, [], f"user_id bigint, {EXPLANATION_SCHEMA}")
    return scoring.explain_signups(
        tables, model, SCORING_SIGNUPS, new_scratch_path(spark, "reasons")
    )


def whale_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whale model report and return its outcomes, threshold, ROC AUC and fold metrics."""
    training = _train(spark, data_dir, Problem.BINARY)
    return _build_report_table(training, "summary", reports.WHALE_SUMMARY_SCHEMA)


def tier_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tier model report and return its confusion matrix and per-class metrics."""
    schema = (
        "tier string, drawn_users bigint, support bigint, predicted_low bigint, "
        "predicted_medium bigint, predicted_high bigint, precision double, recall double, f1 double"
    )
    return _build_report_table(
        _train(spark, data_dir, Problem.MULTICLASS), "classes", schema
    )


def value_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the value model report and return its cross-validated RMSE and R-squared."""
    schema = (
        "fold int, drawn_users bigint, fold_users bigint, label_variance double, rmse double, "
        "r2 double, r2_mean double, r2_std double, rmse_mean double, rmse_std double"
    )
    fold_metrics = _build_report_table(
        _train(spark, data_dir, Problem.REGRESSION), "cross_validation", schema
    )
    return fold_metrics.filter(F.col("drawn_users") >= NUM_FOLDS)


def deep_search_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all depth-three features, write the report and return the profit per threshold."""
    schema = (
        "nudge_revenue int, nudge_cost int, tenths int, labelled_users bigint, "
        "labelled_whales bigint, test_users bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
        "profit bigint, chosen boolean, auc double"
    )
    tables = RawTables.in_folder(spark, data_dir)
    folder = new_scratch_path(spark, "deep-search")
    settings = TrainingSettings(feature_depth=3)
    population = Population.of(tables["app_users"], TRAINING_SIGNUPS)
    sample = settings.draw(population)
    labels = select_supplied_labels(sample, tables["user_labels"])
    training = train_on_entity(
        build_full_entity_set(tables, sample),
        "users",
        labels,
        f"{folder}/model",
        settings,
    )
    if training.model is None:
        return create_literal_df(spark, [], schema)

    report = reports.write_report(training, f"{folder}/report", _NUDGES[0])
    population_labels = select_supplied_labels(population, tables["user_labels"])
    user_count, whale_count = population_labels.agg(
        F.count("*"), F.sum("label")
    ).first()
    summary_columns = {
        "labelled_users": F.lit(user_count),
        "labelled_whales": F.lit(whale_count),
        "test_users": F.expr("tn + fp + fn + tp"),
        "auc": F.lit(report["roc_area"].first().auc),
    }
    return conform_to_schema(
        compute_profit_by_nudge(report["thresholds"], _NUDGES).withColumns(
            summary_columns
        ),
        schema,
    )


def _train(
    spark: SparkSession, data_dir: str, problem: Problem, folder: str | None = None
) -> TrainingResult:
    tables = RawTables.in_folder(spark, data_dir)
    return train(tables, TRAINING_SIGNUPS, folder, TrainingSettings(problem))


def _train_and_reload_model(
    tables: RawTables, settings: TrainingSettings
) -> Model | None:
    folder = new_scratch_path(tables.spark, "model")
    training = train(tables, TRAINING_SIGNUPS, folder, settings)
    return None if training.model is None else Model.load(tables.spark, folder)


def _score(spark: SparkSession, data_dir: str, problem: Problem) -> DataFrame:
    tables = RawTables.in_folder(spark, data_dir)
    csv_folder = new_scratch_path(spark, "scores")
    model = _train_and_reload_model(tables, TrainingSettings(problem))
    if model is None:
        return create_literal_df(spark, [], PREDICTION_SCHEMA)
    with scratch_table(spark, "predictions", PREDICTION_SCHEMA) as table:
        return scoring.score(
            tables,
            model,
            SCORING_SIGNUPS,
            run_date=RUN_DATE,
            csv_folder=csv_folder,
            table=table,
        ).records


def _explain_extreme_users(training: TrainingResult) -> DataFrame:
    if training.model is None:
        schema = f"side string, place int, user_id bigint, {EXPLANATION_SCHEMA}"
        return create_literal_df(training.examples.sparkSession, [], schema)
    return reports.explain_extreme_users(training)


def _build_report_table(
    training: TrainingResult, table_name: str, schema: str
) -> DataFrame:
    spark = training.examples.sparkSession
    if training.model is None:
        return create_literal_df(spark, [], schema)
    table = reports.write_report(training, new_scratch_path(spark, "report"))[
        table_name
    ]
    return conform_to_schema(
        table.withColumn("drawn_users", F.lit(training.examples.count())), schema
    )
