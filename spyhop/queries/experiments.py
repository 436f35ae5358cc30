"""Model design experiments on all users: feature selection, cross-validation, out-of-bag scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities.labels import build_labels_to_date
from spyhop.entities.population import Population
from spyhop.entities.profiles import TRADE_FEATURES, build_trade_profiles
from spyhop.evaluation.metrics import regression_metrics
from spyhop.evaluation.thresholds import predict_class
from spyhop.features.definitions import (
    Feature,
    select_features,
    get_feature_names,
    save_definitions,
)
from spyhop.features.encoding import encode
from spyhop.models import selection, validation
from spyhop.models.forest import repartition_deterministically, is_trainable
from spyhop.models.problems import Problem, with_targets
from spyhop.operators.reshape import create_literal_df
from spyhop.operators.sampling import NUM_FOLDS
from spyhop.plans.training import TrainingSettings, build_all_features
from spyhop.scratch import materialize, new_scratch_path
from spyhop.sources.tables import RawTables


def labelled_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join five features to the finance team's labels, once for each of the three problem types."""
    tables = RawTables.in_folder(spark, data_dir)
    feature_names = ["age", "referred", "trade_count", "sum_fee", "mean_amount"]
    matrix = build_trade_profiles(
        Population.of(tables["app_users"]), tables["trades"], feature_names
    )
    return with_targets(matrix, tables["user_labels"], list(Problem))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 generated features by importance in a random forest whale classifier."""
    examples, features = _build_all_feature_examples(
        RawTables.in_folder(spark, data_dir)
    )
    importances = selection.rank_features(
        examples, get_feature_names(features), Problem.BINARY
    )
    rows = [(rank, *item) for rank, item in enumerate(importances.items(), start=1)]
    schema = "place int, feature string, importance double"
    return create_literal_df(spark, rows[: selection.NUM_SELECTED_FEATURES], schema)


def feature_elimination_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination and report the test AUC of each round.

    Halves the feature set until 20 features remain, then saves their definitions.
    """
    examples, features = _build_all_feature_examples(
        RawTables.in_folder(spark, data_dir)
    )
    train_df, test_df = (
        examples.filter(F.col("subset") == subset) for subset in ("train", "test")
    )
    if not is_trainable(train_df, Problem.BINARY):
        return create_literal_df(
            spark, [], f"{selection.ELIMINATION_SCHEMA}, test_auc double"
        )
    forests = list(
        selection.eliminate_features(
            train_df, get_feature_names(features), Problem.BINARY
        )
    )
    path = f"{new_scratch_path(spark, 'elimination')}/features.json"
    save_definitions(
        spark, path, select_features(features, list(forests[-1].importances()))
    )
    return selection.build_elimination_report(forests, test_df)


def whale_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified five-fold cross-validation of a whale classifier on the trade aggregates.

    Returns no rows unless there are enough users for every fold to contain both classes.
    """
    examples = _build_trade_examples(
        RawTables.in_folder(spark, data_dir), Problem.BINARY
    )
    user_count, whale_count = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    predictions = validation.cross_predict(examples, TRADE_FEATURES, Problem.BINARY)
    fold_metrics = validation.binary_fold_figures(predictions)
    return fold_metrics.filter(
        F.lit(min(whale_count, user_count - whale_count) >= NUM_FOLDS)
    ).select(
        "fold",
        F.lit(user_count).cast("bigint").alias("all_users"),
        F.lit(whale_count).cast("bigint").alias("all_whales"),
        *fold_metrics.drop("fold").columns,
    )


def out_of_bag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's out-of-bag whale score and the overall out-of-bag accuracy."""
    examples = _build_trade_examples(
        RawTables.in_folder(spark, data_dir), Problem.BINARY
    )
    scores = materialize(
        validation.out_of_bag_predict(examples, TRADE_FEATURES, Problem.BINARY)
    )
    is_correct = predict_class(F.col("prediction")) == F.col("label")
    accuracy = scores.agg(F.avg(is_correct.cast("int"))).first()[0]
    return scores.withColumnRenamed("prediction", "oob_score").withColumn(
        "oob_accuracy", F.lit(accuracy).cast("double")
    )


def out_of_bag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's out-of-bag value prediction and the overall out-of-bag R-squared."""
    problem = Problem.REGRESSION
    examples = _build_trade_examples(RawTables.in_folder(spark, data_dir), problem)
    predictions = materialize(
        validation.out_of_bag_predict(examples, TRADE_FEATURES, problem)
    )
    r2 = regression_metrics(predictions.dropna(subset="prediction")).first().r2
    return predictions.withColumnRenamed("prediction", "oob_value").withColumn(
        "oob_r2", F.lit(r2).cast("double")
    )


def _materialize_labels(
    tables: RawTables, population: Population, problem: Problem
) -> DataFrame:
    """Build and materialize the labels separately from the features.

    Otherwise a single task would hold its users' trades for both computations.
    """
    labels = build_labels_to_date(population, tables["trades"])
    return materialize(labels.select("user_id", problem.target()))


def _build_trade_examples(tables: RawTables, problem: Problem) -> DataFrame:
    population = Population.of(tables["app_users"]).with_hot_users_of(tables["trades"])
    matrix = build_trade_profiles(population, tables["trades"], TRADE_FEATURES)
    return materialize(
        matrix.join(_materialize_labels(tables, population, problem), "user_id")
    )


def _build_all_feature_examples(tables: RawTables) -> tuple[DataFrame, list[Feature]]:
    population = Population.of(tables["app_users"])
    matrix, features = build_all_features(tables, population)
    labelled_df = matrix.join(
        _materialize_labels(tables, population, Problem.BINARY), "user_id"
    )
    examples = repartition_deterministically(
        TrainingSettings().split(labelled_df), population.users.count()
    )
    return encode(examples, features, ["user_id", "subset", "label"])
