"""Tests for toxicity scoring. All insults, plain or obfuscated, are synthetic test data."""

import random

import pytest

from spyhop.llm.folding import fold
from spyhop.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from spyhop.operators.reshape import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_block,
    documents,
    apply_random_edits,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def measure(text, lexicon=Lexicon()):
    return {
        name: values[0]
        for name, values in lexicon.measure(make_text_block([text])).items()
    }


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER",
        "l0s3r",
        "1oser",
        "lo$er",
        "lоsеr",
        "ｌｏｓｅｒ",
        "𝐥𝐨𝐬𝐞𝐫",
        "lo​ser",
        "**loser$$$",
    ],
)
def test_obfuscated_word_scores_same_as_plain_word(disguise):
    assert measure(f"what a {disguise}, truly") == measure("what a loser, truly")
    assert measure(disguise)["toxic_terms"] == ["loser"]


def test_fold_preserves_accents_and_collapses_whitespace():
    assert fold("Ça-va?!\n\tÉTÉ é") == " ça va été é "
    assert fold("") == fold("...") == " "


def test_terms_match_whole_words_and_stems_match_prefixes():
    assert measure("a closer oxymoron, scumble")["toxic_terms"] == []
    assert measure("Idiotic! Go... to HELL")["toxic_terms"] == ["go to hell", "idiot*"]


def test_exception_phrase_suppresses_only_matches_within_it():
    assert measure("a knee-jerk fix to the garbage collector")["density"] == 0
    assert (
        measure("knee jerk jerk")["density"] == measure("knee nice jerk")["density"] > 0
    )


def test_density_uses_max_weight_per_word_and_is_normalized_by_length():
    lexicon = Lexicon({"bad*": 0.25, "badly": 1.0}, exceptions=())
    assert measure("badly badger fine", lexicon)["density"] == pytest.approx(1.25 / 103)
    assert (
        measure("you idiot")["score"]
        > 0.7
        > measure(f"you idiot {prose(1, 5000)}")["score"]
    )
    assert measure("idiot", Lexicon({}, ()))["density"] == 0


def test_scores_edge_case_long_and_duplicate_texts_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, "moron", "moron", prose(1, 300_000) + " moron"]
    docs = with_conflicting_columns(documents(spark, texts), "score density")
    *clean_scores, short_score, duplicate_score, long_score = [
        row["score"] for row in collect_sorted_rows(score_toxicity(docs))
    ]
    assert len(set(clean_scores)) == 1 and 0 < clean_scores[0] < long_score < 0.1
    assert 0.7 < short_score == duplicate_score < 1
    assert score_toxicity(documents(spark, [])).count() == 0


def test_fitted_lexicon_generalizes_to_unseen_synthetic_words(spark):
    rng = random.Random(3)

    def generate_text(doc_id):
        insults = [
            f"grxzk{prose(rng.random(), 1)}" for _ in range(3 * (doc_id % 8 == 0))
        ]
        return " ".join([prose(doc_id, 60), *insults, prose(-doc_id - 999, 40)])

    base_text = f"{generate_text(8)} harmless {prose(1000, 400)}"
    near_duplicates = [apply_random_edits(base_text, seed, 1) for seed in range(12)]
    docs = documents(
        spark, [*map(generate_text, range(600)), *near_duplicates, *EDGE_CASE_TEXTS]
    )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)] + [
        (612, 0),
        (613, None),
    ]
    labels += [(doc_id, 1) for doc_id in range(600, 612)]
    lexicon = fit_lexicon(
        docs, create_literal_df(spark, labels, "doc_id long, toxic int")
    )
    assert lexicon.weights["grxzk*"] > 0.9 and "harmless" not in lexicon.weights
    held_out_rows = collect_sorted_rows(score_toxicity(docs, lexicon))[400:600]
    assert [row["score"] >= 0.7 for row in held_out_rows] == [
        row["doc_id"] % 8 == 0 for row in held_out_rows
    ]


@pytest.mark.parametrize("known", [[], [(0, 1), (1, 1)]])
def test_fit_returns_initial_lexicon_when_a_class_is_missing(spark, known):
    labels_df = create_literal_df(spark, known, "doc_id long, toxic int")
    assert fit_lexicon(documents(spark, ["a", "b"]), labels_df) == Lexicon()
