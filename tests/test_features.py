"""Test feature generation against hand-computed values and a row-by-row pandas reference."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from spyhop.entities import linked
from spyhop.entities.population import Population
from spyhop.features import definitions as d
from spyhop.features.audit import require_unique_keys
from spyhop.features.encoding import encode, compute_zero_filled_matrix
from spyhop.features.matrix import feature_matrix
from spyhop.features.primitives import DEFAULT_TRANSFORMS, SAMPLE_STD, SUM, Transform
from spyhop.features.schema import Entity, EntitySet, Kind, Link
from spyhop.features.synthesis import synthesize_features
from spyhop.operators.reshape import cast_decimals_to_double, create_literal_df
from spyhop.queries import features as queries
from spyhop.sources.tables import RawTables
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    run_reference_sql,
    to_pandas,
)

LOG_TRANSFORM = Transform("log", Kind.NUMERIC, Kind.NUMERIC, "log1p({x})")
LINKS = [
    Link("weeks", "users", "week", role="week"),
    Link("users", "buys", "user_id", role="user"),
]


@pytest.fixture
def shop(spark):
    """Users 1 and 2 share a week. User 3 has no purchases, and one purchase has a null user ID."""
    users = [(1, 1, "b"), (2, 1, "a"), (3, 2, None)]
    buys = [
        (1, date(2024, 1, 1), 10.0, True),
        (1, date(2024, 1, 6), 30.0, False),
        (1, date(2024, 1, 13), float("nan"), None),
        (2, date(2024, 1, 7), 5.0, True),
        (None, date(2024, 1, 7), 99.0, True),
    ]
    user_schema = "user_id int, week int, plan string"
    buy_schema = "user_id int, day date, `net.price` double, flag boolean"
    return EntitySet(
        [
            Entity(
                "weeks", create_literal_df(spark, [(1,), (2,)], "week int"), ("week",)
            ),
            Entity("users", create_literal_df(spark, users, user_schema), ("user_id",)),
            Entity("buys", create_literal_df(spark, buys, buy_schema)),
        ],
        LINKS,
    )


def compute_features_by_label(entities, target, **options):
    features = synthesize_features(entities, target, **options)
    rows = (
        feature_matrix(entities, target, features)
        .orderBy(*entities[target].key)
        .collect()
    )
    return {feature.label: [row[feature.name] for row in rows] for feature in features}


def test_features_match_hand_computed_values(shop):
    actual = compute_features_by_label(shop, "users")
    expected = {
        "COUNT(buys)": [3, 1, 0],
        "SUM(buys.net.price)": [40, 5, 0],
        "MEAN(buys.net.price)": [20, 5, None],
        "STD(buys.net.price)": [10, 0, None],
        "MIN(buys.net.price)": [10, 5, None],
        "MAX(buys.net.price)": [30, 5, None],
        "PERCENT_TRUE(buys.flag)": [1 / 3, 1, None],
        "NUM_UNIQUE(buys.WEEKDAY(day))": [2, 1, 0],
        "PERCENT_TRUE(buys.WEEKEND(day))": [2 / 3, 1, None],
        "week.COUNT(users)": [2, 2, 1],
        "week.NUM_UNIQUE(users.plan)": [2, 2, 0],
        "week.SUM(buys.net.price)": [45, 45, 0],
        "week.MEAN(buys.net.price)": [15, 15, None],
    }
    assert {label: actual[label] for label in expected} == expected


def test_stacked_aggregations_treat_empty_sum_as_zero_and_skip_empty_mean(shop):
    actual = compute_features_by_label(shop, "weeks")
    assert actual["MIN(users.SUM(buys.net.price))"] == [5, 0]
    assert actual["MIN(users.MEAN(buys.net.price))"] == [5, None]


def test_hot_and_non_hot_users_aggregate_into_one_row_per_week(shop):
    skewed_buys = replace(shop["buys"], hot_parents={"user_id": [1]})
    with_hot_user = EntitySet([shop["weeks"], shop["users"], skewed_buys], LINKS)
    assert compute_features_by_label(with_hot_user, "weeks")["COUNT(buys)"] == [4, 0]


def test_sample_std_requires_two_values(shop):
    actual = compute_features_by_label(shop, "users", aggregations=[SAMPLE_STD])
    assert actual["SAMPLE_STD(buys.net.price)"] == [pytest.approx(200**0.5), None, None]


def test_custom_transform_also_applies_to_aggregates(shop):
    actual = compute_features_by_label(
        shop, "users", transforms=[LOG_TRANSFORM], aggregations=[SUM]
    )
    assert actual["LOG(SUM(buys.net.price))"] == pytest.approx(np.log1p([40, 5, 0]))
    assert actual["SUM(buys.LOG(net.price))"] == pytest.approx(
        [np.log(11 * 31), np.log(6), 0]
    )


def test_inherited_features_are_not_aggregated_back_to_parent(shop):
    labels = [
        feature.label for feature in synthesize_features(shop, "users", max_depth=4)
    ]
    assert not [
        label for label in labels if "buys.user." in label or "users.week." in label
    ]


def test_saved_definitions_apply_same_encoding_to_new_data(spark, shop, tmp_path):
    features = synthesize_features(shop, "users", [*DEFAULT_TRANSFORMS, LOG_TRANSFORM])
    encoded_df, encoded_features = encode(
        feature_matrix(shop, "users", features), features, ["user_id"]
    )
    path = str(tmp_path / "features.json")
    d.save_definitions(spark, path, encoded_features)
    with pytest.raises(ValueError, match="custom primitive log"):
        d.load_definitions(spark, path)
    loaded = d.load_definitions(spark, path, [LOG_TRANSFORM])
    assert loaded == encoded_features
    assert_same_rows(compute_zero_filled_matrix(shop, "users", loaded), encoded_df)

    new_users = replace(shop["users"], rows=shop["users"].rows.replace("a", "new plan"))
    new_df = compute_zero_filled_matrix(
        EntitySet([shop["weeks"], new_users, shop["buys"]], LINKS), "users", loaded
    )
    rows = (
        new_df.orderBy("user_id").select("plan_1", "plan_2", "plan_unknown").collect()
    )
    assert list(map(tuple, rows)) == [(0, 1, 0), (0, 0, 1), (0, 0, 1)]


def test_rejects_invalid_entity_and_feature_definitions(shop):
    weeks, users, buys = shop.entities.values()
    with pytest.raises(ValueError, match="no entity is named weeks"):
        EntitySet([users, buys], LINKS)
    with pytest.raises(ValueError, match="has no column week"):
        EntitySet([weeks, replace(users, rows=users.rows.drop("week")), buys], LINKS)
    with pytest.raises(ValueError, match="cycle"):
        EntitySet(
            [weeks, users, buys], [*LINKS, Link("users", "weeks", "week", role="owner")]
        )
    with pytest.raises(ValueError, match="users has 3"):
        require_unique_keys(
            EntitySet([weeks, replace(users, rows=users.rows.union(users.rows))])
        )
    conflicting_features = d.select_features(
        synthesize_features(shop, "users"), {"plan": "x", "buys_count": "x"}
    )
    with pytest.raises(ValueError, match="several features"):
        feature_matrix(shop, "users", conflicting_features)


def test_shuffle_count_is_independent_of_feature_count(shop, as_if_large):
    agg_features = [
        f for f in synthesize_features(shop, "users") if isinstance(f, d.Aggregated)
    ]
    single_plan, full_plan = (
        get_physical_plan(feature_matrix(shop, "users", subset))
        for subset in (agg_features[:1], agg_features)
    )
    assert len(agg_features) == 12
    assert single_plan.count(") Exchange") == full_plan.count(") Exchange") == 2


def test_default_model_has_112_features(spark):
    features = linked.get_default_model_features(spark)
    assert len({feature.name for feature in features}) == 112
    assert sum(feature.kind is Kind.DISCRETE for feature in features) == 11


@pytest.mark.parametrize(
    ("name", "other_tables"),
    [
        ("cohort_start_week", []),
        ("cohort_tx_mean_fee", ["trades"]),
        ("cohort_users_max_initial_deposit", ["deposits"]),
        ("reached_friend_invited", ["app_events"]),
        ("cohort_index_z_std", ["market_quotes"]),
    ],
)
def test_single_feature_reads_only_required_tables(spark, odd_dir, name, other_tables):
    source_tables = RawTables.in_folder(spark, odd_dir)
    tables_read = []
    tables = RawTables(
        spark, lambda table: tables_read.append(table) or source_tables[table]
    )
    features = d.select_features(linked.get_default_model_features(spark), [name])
    entities = linked.build_model_entity_set(
        tables, Population.of(tables["app_users"]), features
    )
    expected = run_reference_sql("feature_matrix", odd_dir).select(["user_id", name])
    assert_same_rows(feature_matrix(entities, "users", features), expected)
    assert tables_read == ["app_users", *other_tables]


def test_encoded_matrix_matches_pandas_encoding(spark, odd_dir):
    unencoded_pdf = (
        run_reference_sql("feature_matrix", odd_dir)
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    expected = {}
    for feature in linked.get_default_model_features(spark):
        column = unencoded_pdf[feature.name]
        if feature.kind is not Kind.DISCRETE:
            expected[feature.name] = column.astype(float).fillna(0)
            continue
        ranked = sorted(
            column.value_counts().items(), key=lambda pair: (-pair[1], pair[0])
        )
        top_values = [value for value, _ in ranked[:10]]
        expected |= {
            f"{feature.name}_{n + 1}": column.isin(top_values[n : n + 1])
            for n in range(10)
        }
        expected[f"{feature.name}_unknown"] = ~column.isin(top_values)

    actual = to_pandas(queries.encoded_feature_matrix(spark, odd_dir)).set_index(
        "user_id"
    )
    assert len(actual.columns) == 222
    pd.testing.assert_frame_equal(
        actual.sort_index().astype(float),
        pd.DataFrame(expected).astype(float),
        rtol=1e-9,
    )


TRANSFORMS = {
    "day": lambda time: time.day,
    "week": lambda time: time.isocalendar().week,
    "month": lambda time: time.month,
    "weekday": lambda time: time.weekday(),
    "weekend": lambda time: time.weekday() >= 5,
}
AGGREGATES = {
    "count": len,
    "sum": lambda values: values.astype(float).sum(),
    "std": lambda values: values.astype(float).std(ddof=0),
    "max": lambda values: values.astype(float).max(),
    "min": lambda values: values.astype(float).min(),
    "mean": lambda values: values.astype(float).mean(),
    "percent_true": lambda values: values.isin([True]).mean(),
    "num_unique": lambda values: values.nunique(),
}


class ReferenceEvaluator:
    """Evaluate feature definitions in pandas one parent row at a time, traversing every link."""

    def __init__(self, entities):
        self.keys = {name: entity.key for name, entity in entities.entities.items()}
        self.tables = {
            name: pd.DataFrame(
                cast_decimals_to_double(entity.rows).toArrow().to_pydict(), dtype=object
            )
            for name, entity in entities.entities.items()
        }
        self.known_values, self.known_families = {}, {}

    def values(self, entity, feature):
        if (entity, feature) not in self.known_values:
            result = pd.Series(list(self.compute(entity, feature)), dtype=object)
            self.known_values[entity, feature] = result
        return self.known_values[entity, feature]

    def compute(self, entity, feature):
        table = self.tables[entity]
        match feature:
            case None:
                return table.index
            case d.Stored():
                return (
                    None if x in (np.inf, -np.inf) else x for x in table[feature.column]
                )
            case d.Transformed():
                return map(
                    TRANSFORMS[feature.primitive.name],
                    self.values(entity, feature.source),
                )
            case d.Inherited():
                parent = feature.link.parent
                values_by_key = dict(
                    zip(self.key_of(parent), self.values(parent, feature.source))
                )
                return map(values_by_key.get, table[feature.link.column])
        source = self.values(feature.path[-1].child, feature.source)
        aggregate = AGGREGATES[feature.primitive.name]
        return (
            aggregate(source.iloc[indices]) for indices in self.families(feature.path)
        )

    def families(self, path):
        if path not in self.known_families:
            parent_keys = list(self.tables[path[-1].child][path[-1].column])
            for link in reversed(path[:-1]):
                child_to_parent = dict(
                    zip(self.key_of(link.child), self.tables[link.child][link.column])
                )
                parent_keys = [
                    child_to_parent.get(child_key) for child_key in parent_keys
                ]
            self.known_families[path] = [
                [
                    index
                    for index, parent_key in enumerate(parent_keys)
                    if parent_key == key
                ]
                for key in self.key_of(path[0].parent)
            ]
        return self.known_families[path]

    def key_of(self, entity):
        return self.tables[entity][self.keys[entity][0]]


def test_deep_feature_search_matches_reference_evaluator(spark, odd_dir):
    tables = RawTables.in_folder(spark, odd_dir)
    entities = linked.build_full_entity_set(tables, Population.of(tables["app_users"]))
    features = synthesize_features(entities, "users", max_depth=3)
    assert set(d.required_columns("users", features)) == set(entities.entities)
    assert {
        "cohort.MEAN(users.SUM(deposits.amount))",
        "MAX(trades.instrument.MEAN(trades.fee))",
        "cohort.STD(trades.instrument.spread_bps)",
    } <= {feature.label for feature in features}

    evaluator = ReferenceEvaluator(entities)
    result_pdf = to_pandas(queries.deep_feature_search(spark, odd_dir)).set_index(
        "user_id"
    )
    result_pdf = result_pdf.loc[list(evaluator.key_of("users"))]
    assert list(result_pdf.columns) == d.get_feature_names(features)
    for feature in features:
        actual = result_pdf[feature.name]
        expected = evaluator.values("users", feature)
        if feature.kind is Kind.NUMERIC:
            np.testing.assert_allclose(
                actual,
                expected.astype(float),
                rtol=1e-9,
                atol=1e-7,
                err_msg=feature.label,
            )
        else:
            assert list(actual) == list(expected), feature.label
