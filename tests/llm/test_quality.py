"""Test the quality classifier on held-out rows. Negative examples are corrupted synthetic text."""

from dataclasses import replace

import numpy as np
import pytest

from spyhop.llm.learning import sigmoid
from spyhop.llm.network import Network
from spyhop.llm.quality import QualitySettings, fit_quality_model, score_quality
from spyhop.llm.random_indexing import WordVectors
from spyhop.operators.reshape import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_block,
    documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
SMALL_SETTINGS = QualitySettings(known_words=2000, dimensions=64)
CORRUPTIONS = {
    0: lambda words: "### ".join(words),
    1: lambda words: "!! ".join(words).upper(),
    2: lambda words: " ".join(word for word in words[:5] for _ in range(20)),
}


def text(number):
    return CORRUPTIONS.get(number % 10, " ".join)(
        prose(number, 30 + number % 170).split()
    )


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*map(text, range(700)), *EDGE_CASE_TEXTS, text(3), prose(1, 300_000)]
    return with_conflicting_columns(
        documents(spark, texts), "score label id bytes pooled"
    )


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [
        (doc_id, int(doc_id % 10 not in CORRUPTIONS)) for doc_id in range(500)
    ]
    return create_literal_df(
        spark, [*label_rows, label_rows[0], (700, None), (None, 1)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality_model(docs, labels, SMALL_SETTINGS)


def test_classifies_held_out_rows_and_scores_edge_case_long_and_duplicate_texts(
    docs, model
):
    scores = np.array(
        [row["score"] for row in collect_sorted_rows(score_quality(docs, model))]
    )
    is_clean = np.arange(500, 700) % 10 >= len(CORRUPTIONS)
    assert ((scores[500:700] >= 0.7) == is_clean).mean() > 0.98
    assert ((scores >= 0) & (scores <= 1)).all()
    assert scores[700] == scores[701] and scores[-2] == scores[3] and scores[-1] > 0.7


def test_model_is_independent_of_partitioning(docs, labels, model):
    refit_model = fit_quality_model(
        docs.repartition(3), labels.repartition(2), SMALL_SETTINGS
    )
    assert np.array_equal(refit_model.network.hidden, model.network.hidden)


def test_chunked_pooling_matches_single_pass_pooling(model):
    words = prose(2, 2500).split()
    word_vectors = model.words.pool(make_text_block(words))[:, :64]
    unit_vectors = word_vectors / np.linalg.norm(word_vectors, axis=1, keepdims=True)
    (pooled,) = model.words.pool(make_text_block([" ".join(words)]))
    weight = np.exp(pooled[-1])
    similarity = unit_vectors @ unit_vectors.T
    sums = [
        (similarity.sum() - len(words)) / weight,
        similarity.trace(1),
        similarity.trace(2),
    ]
    assert pooled[:-1] * weight == pytest.approx(
        [*unit_vectors.sum(axis=0), *sums], abs=0.01
    )


def test_words_with_same_context_have_similar_vectors(spark):
    lines = [
        "we feed cats every day",
        "we feed dogs every day",
        "old rusty bolts hold it up",
    ]
    texts_df = create_literal_df(
        spark, [(line.encode(),) for line in lines * 2], "bytes binary"
    )
    vectors = WordVectors.learn(texts_df, 100, 256, 0)
    pooled = vectors.pool(make_text_block(["cats", "dogs", "bolts"]))[:, :256]
    cats, dogs, bolts = pooled / np.linalg.norm(pooled, axis=1, keepdims=True)
    assert cats @ dogs > 0.35 > 0.2 > cats @ bolts


def test_network_learns_nonlinear_boundary_and_temperature_scaling_reduces_loss():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(6000, 10))
    labels = (rng.random(6000) < sigmoid(3 * inputs[:, 0] * inputs[:, 1])).astype(int)
    network = Network.fit(inputs[:1000], labels[:1000], units=32, seed=0)

    def log_loss(classifier):
        probabilities = classifier.probabilities(inputs[1000:])
        return -np.log(np.where(labels[1000:], probabilities, 1 - probabilities)).mean()

    assert network.temperature > 1
    assert log_loss(network) < min(0.62, log_loss(replace(network, temperature=1.0)))


@pytest.mark.parametrize(
    ("known", "score"), [([], 1), ([(0, 0), (1, 0)], 0), ([(0, 1)], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, known, score):
    docs = documents(spark, ["a", "b", None])
    model = fit_quality_model(docs, create_literal_df(spark, known, LABELS_SCHEMA))
    assert [
        row["score"] for row in collect_sorted_rows(score_quality(docs, model))
    ] == [score] * 3


def test_fits_two_examples_with_no_shared_words_and_handles_empty_input(spark):
    labels = create_literal_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA)
    model = fit_quality_model(documents(spark, [None, "a"]), labels)
    empty_score, word_score = model.probabilities(make_text_block(["", "a"]))
    assert empty_score < 0.5 < word_score
    assert score_quality(documents(spark, []), model).count() == 0
