"""Test the MinHash join against brute-force Jaccard similarity of n-gram sets."""

import itertools
from collections import Counter

import numpy as np
import pytest

from spyhop.llm.jaccard_join import JaccardSettings, drop_near_duplicates, jaccard_join
from spyhop.llm.minhash import Banding, hash_word_ngrams
from spyhop.operators.reshape import create_literal_df
from tests.helpers import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_block,
    find_connected_components,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    split_words,
)


def make_numbered_text(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *("two words", "two\twords", "two other words"),
    *(apply_random_edits(prose(1, 200), seed, seed % 6) for seed in range(90)),
    *(make_numbered_text(start, start + 100) for start in range(300, 0, -8)),
    *(
        make_numbered_text(1000, 1104),
        make_numbered_text(1000, 1084),
        make_numbered_text(2000, 2104),
        make_numbered_text(2000, 2083),
    ),
    *(f"{prose(2, 80)} {prose(seed, 25)}" for seed in range(100, 140)),
    *(f"{prose(4, 40)} order{number} {prose(5, 40)}" for number in [*range(30), 0, 0]),
    *(f"{prose(6, 50)} {prose(seed, 8)}" for seed in range(200, 205)),
    *(
        prose(6, 50),
        prose(3, 60_000),
        apply_random_edits(prose(3, 60_000), 0, 50),
        "ha " * 50,
        "ha " * 9,
    ),
]

# ID 1 is duplicated, ID 2 has conflicting texts, and the two null-ID rows are identical.
EDGE_CASE_KEY_ROWS = [
    (1, "a b"),
    (1, "a b"),
    (2, "c"),
    (2, "d"),
    (-3, "a b"),
    (None, "e"),
    (None, "e"),
]


def brute_force_dedup(texts, n, threshold):
    def extract_ngrams(words):
        return {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }

    ngram_sets = [extract_ngrams(split_words(text)) for text in texts]
    edges = []
    for (src, src_ngrams), (dst, dst_ngrams) in itertools.combinations(
        enumerate(ngram_sets), 2
    ):
        overlap = len(src_ngrams & dst_ngrams)
        if (
            overlap
            and overlap / (len(src_ngrams) + len(dst_ngrams) - overlap) >= threshold
        ):
            edges.append((src, dst))
    degrees = Counter(itertools.chain(*edges))
    components = find_connected_components(range(len(texts)), edges)
    return [
        (node, degrees[node], components[node], node == components[node])
        for node in range(len(texts))
    ]


@pytest.fixture(scope="module")
def result(spark):
    conflicting_cols = "id digest bytes bands block kept class_id n_links"
    docs = with_conflicting_columns(documents(spark, TEXTS), conflicting_cols)
    edge_case_df = with_conflicting_columns(
        create_literal_df(spark, EDGE_CASE_KEY_ROWS, "doc_id long, text string"),
        conflicting_cols,
    )
    jobs = {
        "standard": lambda: jaccard_join(docs),
        "many tiles": lambda: jaccard_join(docs, JaccardSettings(block_ngrams=6000)),
        "pairs of words": lambda: jaccard_join(
            docs, JaccardSettings(n=2, threshold=0.6)
        ),
        "odd keys": lambda: jaccard_join(edge_case_df),
        "odd keys dropped": lambda: drop_near_duplicates(edge_case_df),
        "empty": lambda: drop_near_duplicates(documents(spark, [])),
    }
    return run_concurrently(lambda name: jobs[name]().collect(), jobs)


@pytest.mark.parametrize(
    ("name", "n", "threshold"),
    [("standard", 5, 0.8), ("many tiles", 5, 0.8), ("pairs of words", 2, 0.6)],
)
def test_degrees_and_components_match_brute_force(result, name, n, threshold):
    assert sorted(map(tuple, result(name))) == brute_force_dedup(TEXTS, n, threshold)


def test_matches_pair_at_threshold_but_not_below(result):
    degrees = {TEXTS[row.doc_id]: row.n_links for row in result("standard")}
    assert (
        degrees[make_numbered_text(1000, 1084)],
        degrees[make_numbered_text(2000, 2083)],
    ) == (1, 0)


def test_deduplicates_by_key_and_keeps_distinct_null_key_rows(result):
    expected = [(-3, 1, -3, True), (1, 1, -3, False), (2, 0, 2, True)]
    assert sorted(map(tuple, result("odd keys"))) == expected
    deduplicated = result("odd keys dropped")
    assert Counter(row.doc_id for row in deduplicated) == {-3: 1, 2: 1, None: 1}
    assert {row.kept for row in deduplicated} == {"the caller's"}
    assert result("empty") == []


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert JaccardSettings().banding == Banding(bands=40, rows=7)
    assert Banding(39, 7).recall(0.8) < 0.9999 <= Banding(40, 7).recall(0.8)
    assert Banding(40, 8).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, max_hashes=20)


@pytest.mark.parametrize("shared", [20, 50, 80])
def test_band_collision_rate_matches_theoretical_recall(shared):
    def hash_bands(n_words):
        texts = [
            make_numbered_text(start, start + n_words)
            for start in range(0, 200_000, 100)
        ]
        return banding.band_hashes(*hash_word_ngrams(make_text_block(texts), 1), seed=0)

    banding = Banding(bands=4, rows=3)
    collisions = np.any(hash_bands(100) == hash_bands(shared), axis=1)
    assert collisions.mean() == pytest.approx(banding.recall(shared / 100), abs=0.03)
