"""Test array helpers, group batching and connected components against pure Python references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spyhop.llm.arrays import hash_slices, intersect_intervals, merge_intervals, mix
from spyhop.llm.learning import sample_examples, fit_logistic, in_fold, sigmoid
from spyhop.llm.links import LinkTally, connected_components
from spyhop.llm.minimizers import find_minimizer_runs
from spyhop.llm.perfect_hash import PerfectHash
from spyhop.llm.tasks import map_groups
from spyhop.operators.reshape import create_literal_df
from spyhop.scratch import ScratchSpace
from spyhop.session import session_settings
from tests.llm.corpus import (
    make_text_block,
    find_connected_components,
    documents,
    prose,
    split_words,
)

no_deadline = settings(deadline=None)
intervals_strategy = st.lists(st.tuples(st.integers(0, 60), st.integers(1, 9)))


def merge_interval_pairs(pairs):
    starts, lengths = np.array(pairs, np.int64).reshape(-1, 2).T
    return merge_intervals(starts, starts + lengths)


def points(starts, stops):
    return [point for start, stop in zip(starts, stops) for point in range(start, stop)]


@no_deadline
@given(st.lists(st.text("ab \t\n\x1c\xa0é")), st.integers(1, 20))
def test_word_splitting_is_independent_of_block_size(texts, max_bytes):
    actual = []
    for block in make_text_block(texts).split(max_bytes):
        words = block.words()
        decoded = [
            block.data[a:b].tobytes().decode()
            for a, b in zip(words.starts, words.stops)
        ]
        actual += [decoded[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
    assert actual == [split_words(text) for text in texts]


def test_slice_hashes_match_iff_slices_are_equal():
    slices = ["a" * n + suffix for n in range(90) for suffix in ("", "\x00", "b")] * 2
    block = make_text_block(slices)
    hashes = hash_slices(block.data, block.offsets[:-1], block.offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(slices)) == len(set(zip(slices, hashes)))


@no_deadline
@given(intervals_strategy, intervals_strategy)
def test_interval_merge_and_intersection_match_set_operations(left, right):
    (starts, stops), merged_right = merge_interval_pairs(left), merge_interval_pairs(
        right
    )
    assert points(starts, stops) == sorted(
        {p for a, n in left for p in range(a, a + n)}
    )
    assert (starts[1:] > stops[:-1]).all()
    intersection = intersect_intervals(starts, stops, *merged_right)[2:]
    assert points(*intersection) == sorted(
        set(points(starts, stops)) & set(points(*merged_right))
    )


@pytest.mark.parametrize(("window", "gram"), [(1, 1), (12, 4), (50, 16), (400, 267)])
def test_minimizer_runs_cover_each_window_once_with_consistent_fingerprints(
    window, gram
):
    texts = [prose(1, 7000), "", "ab" * 300, prose(2, 3), "x" + prose(1, 7000)]
    block, fingerprints = make_text_block(texts), {}
    runs = find_minimizer_runs(block, window, gram)
    expected = points(block.offsets[:-1], block.offsets[1:] - window + 1)
    assert points(runs.starts, runs.starts + runs.counts) == expected
    for start, fingerprint in zip(expected, np.repeat(runs.fingerprints, runs.counts)):
        window_bytes = block.data[start : start + window].tobytes()
        assert fingerprints.setdefault(window_bytes, fingerprint) == fingerprint


@pytest.mark.parametrize("size", [1, 2, 3, 4, 7, 100, 30_000])
def test_perfect_hash_uses_every_slot_once(size):
    keys = mix(np.arange(2 * size))
    slots = PerfectHash(keys[:size]).slots(keys)
    assert sorted(slots[:size]) == list(range(size))
    assert 0 <= slots.min() <= slots.max() < size


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="no key twice"):
        PerfectHash(np.array([5, 5], np.uint64))


def test_map_groups_does_not_split_groups_across_batches(spark):
    sizes = dict(enumerate([1, 4, 4, 9, 3, 1, 8, 4]))
    df = create_literal_df(
        spark, [(key,) for key, n in sizes.items() for _ in range(n)], "key long"
    )

    def count_by_key(batch):
        counts = batch["key"].value_counts()
        yield {"key": counts.field("values"), "size": counts.field("counts")}

    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    with session_settings(
        spark, {**small_batch_conf, "spark.sql.shuffle.partitions": "1"}
    ):
        actual = map_groups(df, ["key"], count_by_key, "key long, size long").collect()
    assert sorted(map(tuple, actual)) == sorted(sizes.items())


def test_link_tally_counts_duplicates_and_merges_components_incrementally():
    tally = LinkTally(np.array([50, 40, 30, 20, 10]), np.array([1, 3, 1, 1, 7]))
    tally.add(np.array([0, 2]), np.array([1, 3]))
    tally.add(np.array([1]), np.array([2]))
    summary = {name: values.tolist() for name, values in tally.summary().items()}
    assert summary == {
        "id": [50, 40, 30, 20],
        "n_links": [3, 2, 4, 1],
        "root": [20] * 4,
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(200), 200)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *zip(range(200, 300), range(201, 301)),
        *[(399, leaf) for leaf in range(310, 399)],
        *[(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)],
        *[(-5, 800), (800, -5), (801, 801)],
    ]
    edges_df = create_literal_df(spark, edges, "one long, other long")
    actual = connected_components(edges_df, ScratchSpace(spark, "test")).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_sample_examples_respects_limit_and_requires_valid_label_and_document(spark):
    docs = documents(spark, [None, "a", "b", "b", "c", "d", "e"])
    label_rows = [
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, None),
        (5, 2),
        (None, 1),
        (99, 1),
    ]
    labels = create_literal_df(spark, label_rows, "doc_id long, good int")

    def sample(df, limit):
        return sorted(
            sample_examples(df, labels, "good", limit, 0, "doc_id", "text").collect()
        )

    assert list(map(tuple, sample(docs.union(docs), 10))) == [
        (b"", 1),
        (b"a", 1),
        (b"b", 0),
    ]
    assert len(sample(docs, 1)) == 1 and sample(docs, 1) == sample(
        docs.repartition(5), 1
    )


def test_fold_assignment_uses_checksum_of_id_string(spark):
    ids_df = create_literal_df(spark, [(0,), (1,), (4,), (None,)], "id long")
    assert [row[0] for row in ids_df.select(in_fold("id", 4, 3)).collect()] == [
        0,
        1,
        0,
        0,
    ]


def test_fit_logistic_recovers_weights_and_stays_finite_on_separable_data():
    rng = np.random.default_rng(0)
    inputs = np.column_stack([np.ones(20_000), rng.normal(size=20_000)])
    labels = (rng.random(20_000) < sigmoid(inputs @ [-1.0, 2.0])).astype(int)
    assert fit_logistic(inputs, labels) == pytest.approx([-1, 2], abs=0.1)
    assert np.isfinite(fit_logistic(inputs, (inputs[:, 1] > 0).astype(int))).all()
