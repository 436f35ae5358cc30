"""Test source mixing against a reference implementation of budget allocation."""

import math
import random
from collections import Counter

import pytest

from spyhop.llm.mixing import (
    MixSettings,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)
from spyhop.operators.reshape import create_literal_df
from tests.helpers import assert_same_rows, run_concurrently
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {
    "hot": 1.0,
    "Zed": 2.5,
    "tiny": 9.0,
    "small": 2.0,
    "é": 0.0,
    "blank": 4.0,
    None: 0.5,
}


def generate_rows():
    rng = random.Random(4)
    sizes = {
        "hot": 900,
        "Zed": 300,
        "tiny": 5,
        "small": 130,
        "é": 20,
        "unnamed": 5,
        None: 60,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(n, source, "w " * rng.randint(1, 60)) for n, source in enumerate(sources)]
    rows += [(5000 + n, "hot", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        rows[3],
        (3, "hot", "other"),
        (None, "Zed", "no id"),
        (6000, "blank", None),
    ]


def compute_expected_targets(sizes, weights, max_epochs=3):
    targets, uncapped = dict.fromkeys(sizes, 0), {s for s in sizes if weights.get(s)}
    while True:
        allocated = sum(
            target for source, target in targets.items() if source not in uncapped
        )
        scale = (sum(sizes.values()) - allocated) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= {s: min(scale * weights[s], max_epochs * sizes[s]) for s in uncapped}
        if not capped:
            return targets
        uncapped -= capped


ROWS = generate_rows()


@pytest.fixture(scope="module")
def result(spark):
    docs = with_conflicting_columns(
        create_literal_df(spark, ROWS, SCHEMA), "id size copies weight target epoch"
    )
    weights = create_literal_df(spark, WEIGHTS.items(), "source string, weight double")
    empty_df = create_literal_df(spark, [], SCHEMA)
    long_doc_df = create_literal_df(spark, [(1, "hot", "word " * 10**6)], SCHEMA)
    jobs = {
        "plan": lambda: plan_mix(docs, weights),
        "divided otherwise": lambda: plan_mix(docs.repartition(5), weights),
        "other seed": lambda: plan_mix(docs, weights, MixSettings(seed=1)),
        "mix": lambda: mix_sources(docs, weights),
        "cycle": lambda: assign_round_robin_weights(docs, (5, 2, 1)),
        "empty": lambda: mix_sources(
            empty_df, assign_round_robin_weights(empty_df, (1,))
        ),
        "out of reach": lambda: plan_mix(long_doc_df, weights, MixSettings(budget=10)),
    }
    return run_concurrently(lambda name: jobs[name]().toArrow(), jobs)


def test_allocates_budget_and_samples_each_source_within_one_document_of_target(result):
    plan = result("plan").to_pylist()
    sizes = Counter()
    for _, source, text in ROWS:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes, WEIGHTS)
    assert (
        targets["tiny"] == 3 * sizes["tiny"] and targets["small"] == 3 * sizes["small"]
    )
    assert sum(row["n_rows"] for row in plan) == len(ROWS) == len(plan) + 1
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        max_doc_size = max(row["size"] * row["n_rows"] for row in source_rows)
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max_doc_size
        epochs = target / max(sizes[source], 1)
        assert {row["copies"] for row in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
        assert (
            abs(sum(row["copies"] for row in source_rows) - epochs * len(source_rows))
            < 1
        )


def test_sampling_depends_on_seed_but_not_partitioning(result):
    assert_same_rows(result("divided otherwise"), result("plan"))
    with pytest.raises(AssertionError):
        assert_same_rows(result("other seed"), result("plan"))


def test_mix_row_counts_match_plan(result):
    planned_counts = Counter()
    mixed_rows = result("mix").to_pylist()
    for row in result("plan").to_pylist():
        planned_counts[row["doc_id"], row["size"]] += row["copies"] * row["n_rows"]
    assert (
        Counter((row["doc_id"], len(split_words(row["text"]))) for row in mixed_rows)
        == +planned_counts
    )
    assert {row["epoch"] for row in mixed_rows} == {0, 1, 2}
    assert {row["copies"] for row in mixed_rows} == {"the caller's"}


def test_assigns_round_robin_weights_in_code_point_order(result):
    weight_by_source = {
        row["source"]: row["weight"] for row in result("cycle").to_pylist()
    }
    sorted_sources = ["Zed", "blank", "hot", "small", "tiny", "unnamed", "é", None]
    assert [weight_by_source[source] for source in sorted_sources] == [
        5,
        2,
        1,
        5,
        2,
        1,
        5,
        2,
    ]


def test_handles_empty_corpus_and_budget_exceeding_all_caps(result):
    assert result("empty").num_rows == 0
    (row,) = result("out of reach").to_pylist()
    assert (row["size"], row["target"], row["taken"]) == (10**6, 3e6, 3 * 10**6)
