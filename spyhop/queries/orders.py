"""Queries that apply the library to a second domain: customers, orders and line items."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities.labels import ValueTiers, build_forward_window_labels
from spyhop.entities.population import Population
from spyhop.features.definitions import select_features
from spyhop.features.encoding import compute_zero_filled_matrix
from spyhop.features.schema import Entity, EntitySet, Link
from spyhop.features.synthesis import synthesize_features
from spyhop.functions.numbers import is_finite
from spyhop.models.saved import Model
from spyhop.operators.skew import hot_flag_column_name, join_parents
from spyhop.periods import DateRange
from spyhop.plans.scoring import score_entity
from spyhop.plans.training import TrainingSettings, train_on_entity
from spyhop.queries.standard import RUN_DATE
from spyhop.scratch import materialize, new_scratch_path
from spyhop.sources.tables import RawTables

FIRST_ORDERS = DateRange(date(1995, 1, 1), date(1996, 12, 31))
YEAR_DAYS = 52 * 7
SPEND_TIERS = ValueTiers(medium=100_000, high=600_000)

TRAINING_YEAR = DateRange(date(1995, 1, 1), date(1995, 12, 31))
BIG_SPENDER_TOTAL = 3_000_000

# Identifier columns, which carry no information as features.
_IDENTIFIERS = dict.fromkeys(
    [
        "c_name",
        "c_nationkey",
        "l_partkey",
        "l_suppkey",
        "l_linenumber",
        "signup_ts",
        "cohort_start",
    ]
)


def order_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build direct, stacked and inherited customer features from orders, line items and nations."""
    tables = RawTables.in_folder(spark, data_dir)
    nations = tables["customer"].select("c_nationkey").distinct()
    entities = EntitySet(
        [
            Entity("nations", nations, ("c_nationkey",)),
            Entity("customers", tables["customer"], ("c_custkey",)),
            Entity("orders", tables["orders"], ("o_orderkey",)),
            Entity("lines", tables["lineitem"]),
        ],
        [
            Link("nations", "customers", "c_nationkey", role="nation"),
            Link("customers", "orders", "o_custkey", role="customer"),
            Link("orders", "lines", "l_orderkey", role="order"),
        ],
    )
    aliases = {
        "orders_count": "order_count",
        "orders_sum_o_totalprice": "sum_price",
        "orders_std_o_totalprice": "std_price",
        "orders_num_unique_o_orderstatus": "num_unique_status",
        "lines_count": "line_count",
        "lines_mean_l_quantity": "mean_quantity",
        "orders_mean_lines_count": "mean_order_lines",
        "orders_max_lines_sum_l_extendedprice": "max_order_value",
        "nation_customers_count": "nation_customers",
        "nation_customers_mean_c_acctbal": "nation_mean_acctbal",
    }
    return compute_zero_filled_matrix(
        entities,
        "customers",
        select_features(synthesize_features(entities, "customers"), aliases),
    )


def order_value_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build first-year order features for new customers, labelled by their second-year spend."""
    tables = RawTables.in_folder(spark, data_dir)
    orders = tables["orders"].select(
        F.col("o_custkey").alias("user_id"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("ts"),
        F.col("o_totalprice").alias("price"),
        (F.col("o_orderpriority") == "1-URGENT").alias("urgent"),
    )
    customer_ids = tables["customer"].select(F.col("c_custkey").alias("user_id"))
    signups = orders.groupBy("user_id").agg(F.min("ts").alias("signup_ts"))
    customers = materialize(signups.join(customer_ids, "user_id", "semi"))
    population = Population.of(customers, FIRST_ORDERS, YEAR_DAYS).with_hot_users_of(
        orders
    )

    entities = EntitySet(
        [
            Entity("customers", population.users, ("user_id",)),
            Entity("orders", population.observed(orders), stems={"ts": ""}),
        ],
        [Link("customers", "orders", "user_id", role="customer")],
    )
    aggregates = [
        *(f"{statistic}_price" for statistic in ("sum", "std", "max", "min", "mean")),
        "percent_true_urgent",
        "percent_true_weekend",
        "num_unique_month",
    ]
    aliases = {
        "orders_count": "order_count",
        **{f"orders_{name}": name for name in aggregates},
    }
    feature_matrix = compute_zero_filled_matrix(
        entities,
        "customers",
        select_features(synthesize_features(entities, "customers"), aliases),
    )
    labels = build_forward_window_labels(
        population, orders, "price", label_days=YEAR_DAYS, tiers=SPEND_TIERS
    )
    training_df = feature_matrix.join(labels.drop("window_closed"), "user_id")
    return training_df.withColumnRenamed("user_id", "c_custkey")


def order_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a big-spender model on one year's new customers, reload it and score later ones."""
    tables = RawTables.in_folder(spark, data_dir)
    folder = new_scratch_path(spark, "order-model")
    orders = (
        tables["orders"]
        .dropna(subset="o_orderdate")
        .withColumnRenamed("o_custkey", "user_id")
    )
    orders = orders.withColumn("ts", F.col("o_orderdate").cast("timestamp_ntz")).drop(
        "o_orderdate"
    )
    total_spend = F.sum(
        F.when(is_finite(F.col("o_totalprice")), F.col("o_totalprice")).otherwise(0)
    )
    order_summary = orders.groupBy("user_id").agg(
        F.min("ts").alias("signup_ts"),
        (total_spend >= BIG_SPENDER_TOTAL).cast("int").alias("label"),
    )
    customer_attributes = tables["customer"].withColumnRenamed("c_custkey", "user_id")
    customers = materialize(customer_attributes.join(order_summary, "user_id"))

    def get_labels(signups: DateRange) -> DataFrame:
        customers_in_range = customers.filter(signups.contains(F.col("signup_ts")))
        return customers_in_range.select(F.col("user_id").alias("c_custkey"), "label")

    settings = TrainingSettings(observed_days=YEAR_DAYS)
    scoring_range = TRAINING_YEAR.afterwards()
    sample = settings.draw(
        Population.of(customers.drop("label"), TRAINING_YEAR, YEAR_DAYS)
    )
    entities = _build_first_year_entities(sample, orders, tables["lineitem"])
    labels = get_labels(TRAINING_YEAR)
    training = train_on_entity(
        entities, "customers", labels, f"{folder}/model", settings
    )

    scored_df = get_labels(scoring_range).withColumn("subset", F.lit("scored"))
    if training.model is not None:
        scoring_population = Population.of(
            customers.drop("label"), scoring_range, YEAR_DAYS
        )
        predictions = score_entity(
            _build_first_year_entities(scoring_population, orders, tables["lineitem"]),
            "customers",
            Model.load(spark, f"{folder}/model"),
            scoring_range,
            run_date=RUN_DATE,
            csv_folder=f"{folder}/scores",
        ).records
        scores = predictions.selectExpr(
            "user_id AS c_custkey", "class_prediction AS prediction"
        )
        scored_df = scored_df.join(scores, "c_custkey", "left")
    combined_df = training.outcomes().unionByName(scored_df, allowMissingColumns=True)
    return combined_df.withColumnRenamed("prediction", "score")


def _build_first_year_entities(
    population: Population, orders: DataFrame, lines: DataFrame
) -> EntitySet:
    """Build an entity set of customers with their observation-window orders and line items."""
    observed_orders = materialize(
        population.observed(orders).drop(hot_flag_column_name("user_id"))
    )
    order_keys = observed_orders.select(
        F.col("o_orderkey").alias("l_orderkey"), "user_id"
    )
    order_lines = join_parents(lines, order_keys, "l_orderkey")
    order_lines = materialize(order_lines.drop(hot_flag_column_name("l_orderkey")))
    customers = population.users.withColumnRenamed("user_id", "c_custkey")
    return EntitySet(
        [
            Entity("customers", customers, ("c_custkey",), _IDENTIFIERS),
            Entity(
                "orders",
                observed_orders,
                ("o_orderkey",),
                _IDENTIFIERS,
                stems={"ts": ""},
            ),
            Entity(
                "lines",
                order_lines,
                kinds=_IDENTIFIERS,
                ancestor_keys={"customers": "user_id"},
            ),
        ],
        [
            Link("customers", "orders", "user_id", role="customer"),
            Link("orders", "lines", "l_orderkey", role="order"),
        ],
    )
