"""Test tiled, early-exit embedding deduplication against brute-force cosine similarity."""

import itertools
from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from spyhop.llm.embedding_dedup import EarlyExitComparator, find_embedding_duplicates
from spyhop.operators.reshape import create_literal_df
from tests.helpers import run_concurrently
from tests.llm.corpus import find_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


def generate_rows():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(25, 12)) * np.linspace(3, 0.5, 12)
    samples = centroids[rng.integers(25, size=260) // 2] + rng.normal(
        0, 0.25, (260, 12)
    )
    arc = [[np.cos(angle), np.sin(angle)] + [0] * 10 for angle in np.arange(20) * 0.15]
    rows = [(vector, int(rng.integers(4) == 0)) for vector in samples]
    rows += (
        [(vector, 7) for vector in arc]
        + [(samples[0], 0)] * 30
        + [(samples[0] * 1e30, 0)]
    )
    rows += [
        ([1, 2], 0),
        ([1, 2.01], 0),
        ([1, 2, 0], 0),
        ([1, 2], None),
        ([1, 2], None),
    ]
    rows = [(np.float32(vector).tolist(), label) for vector, label in rows]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    return [
        (n, *row)
        for n, row in enumerate(rows + [(vector, 0) for vector in invalid * 2])
    ]


def brute_force_dedup(rows, threshold, by_label=True):
    normalised = {}
    for vec_id, vector, label in rows:
        values = np.array(vector or [], float)
        if (
            (label is not None or not by_label)
            and np.isfinite(values).all()
            and values.any()
        ):
            normalised[vec_id] = (
                by_label and label,
                len(values),
            ), values / np.linalg.norm(values)
    edges = [
        (src, dst)
        for src, dst in itertools.combinations(normalised, 2)
        if normalised[src][0] == normalised[dst][0]
        and normalised[src][1] @ normalised[dst][1] >= threshold
    ]
    degrees = Counter(itertools.chain(*edges))
    components = find_connected_components(range(len(rows)), edges)
    return [
        (node, degrees[node], components[node], node == components[node])
        for node in range(len(rows))
    ]


ROWS = generate_rows()


@pytest.fixture(scope="module")
def result(spark):
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, ROWS, SCHEMA), "id vector tile copies kept n_links"
    )
    extreme_rows = [(1, [1e300, 1e300], 0)] * 2 + [
        (2, [1e-320] * 2, 0),
        (None, [1.0, 1.0], 0),
    ]
    extremes_df = create_literal_df(
        spark, extreme_rows, SCHEMA.replace("float", "double")
    )
    jobs = {
        "one tile": lambda: find_embedding_duplicates(vectors_df),
        "many tiles": lambda: find_embedding_duplicates(vectors_df, tile_rows=16),
        "across labels": lambda: find_embedding_duplicates(
            vectors_df, 0.9, None, tile_rows=50
        ),
        "extremes": lambda: find_embedding_duplicates(extremes_df),
        "empty": lambda: find_embedding_duplicates(
            create_literal_df(spark, [], SCHEMA)
        ),
    }
    return run_concurrently(
        lambda name: sorted(map(tuple, jobs[name]().collect())), jobs
    )


@pytest.mark.parametrize("name", ["one tile", "many tiles"])
def test_degrees_and_components_match_brute_force(result, name):
    assert result(name) == brute_force_dedup(ROWS, 0.98)


def test_compares_all_same_dimension_vectors_without_label_column(result):
    assert result("across labels") == brute_force_dedup(ROWS, 0.9, by_label=False)


def test_handles_extreme_values_duplicates_null_ids_and_empty_input(result):
    assert result("extremes") == [(1, 1, 1, True), (2, 1, 1, False)]
    assert result("empty") == []


def test_early_exit_prunes_dissimilar_pairs_and_keeps_pair_at_threshold():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 64))
    vectors[[0, 100]] = 0
    vectors[0, 0], vectors[100, :2] = 1, (4, 3)
    axes, _ = np.linalg.qr(rng.normal(size=(64, 64)))
    comparator = EarlyExitComparator(vectors, axes, 0.8)
    halves = np.arange(200).reshape(2, 100)
    assert [indices.tolist() for indices in comparator.survivors(*halves)] == [
        [0],
        [100],
    ]
    assert [indices.tolist() for indices in comparator.links(*halves)] == [[0], [100]]
