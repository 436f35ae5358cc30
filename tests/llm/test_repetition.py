"""Compare repetition coverage with brute-force n-gram and line counts."""

import random
from collections import Counter

import pytest

from spyhop.llm.repetition import RepetitionRules, apply_repetition_rules
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)


def compute_expected_metrics(text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    repeated_chars = sum(
        (n - 1) * len("".join(split_words(line))) for line, n in line_counts.items()
    )
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": line_counts.total(),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "line_coverage": repeated_chars / max(word_chars, 1),
    }
    for n in range(5, 11):
        starts_by_ngram = {}
        for start in range(len(words) - n + 1):
            starts_by_ngram.setdefault(tuple(words[start : start + n]), []).append(
                start
            )
        repeat_positions = {
            start + offset
            for starts in starts_by_ngram.values()
            for start in starts[1:]
            for offset in range(n)
        }
        metrics[f"ngram_coverage_{n}"] = sum(
            len(words[pos]) for pos in repeat_positions
        ) / max(word_chars, 1)
        if n == 8:
            first_positions = {
                starts[0] + offset
                for starts in starts_by_ngram.values()
                if starts[1:]
                for offset in range(n)
            }
            metrics["n_repeat_words"] = len(repeat_positions | first_positions)
    return metrics


def test_metrics_match_brute_force_for_edge_case_random_long_and_duplicate_texts(spark):
    rng = random.Random(1)
    tokens = ["a ", "é ", "#b\n", "a\t", "\n"]
    random_texts = [
        "".join(rng.choices(tokens, k=rng.randrange(300))) for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        random_texts[0],
        prose(1, 60_000) + " " + prose(1, 500),
        "x" * 10**6,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "n_words KEPT failed_rules other"
    )
    for text, row in zip(
        texts, collect_sorted_rows(apply_repetition_rules(docs)), strict=True
    ):
        expected = compute_expected_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert (
            row["kept"] == (not row["failed_rules"]) and row["other"] == "the caller's"
        )


def test_each_rule_fails_only_beyond_its_threshold(spark):
    def make_repeated_text(n_repeated):
        words = [f"w{i:03d}" for i in range(100 - n_repeated)]
        return " ".join(words + words[:n_repeated])

    boilerplate = "\n".join(
        f"{prose(n, 3)}\nsubscribe-to-our-newsletter" for n in range(10)
    )
    texts = [
        prose(1, 19),
        prose(1, 20),
        make_repeated_text(10),
        make_repeated_text(11),
        make_repeated_text(15),
        make_repeated_text(16),
    ]
    texts += [boilerplate, prose(1, 30) + "#|>", prose(1, 30) + "#|>%"]
    failed_rules = [
        row["failed_rules"]
        for row in collect_sorted_rows(apply_repetition_rules(documents(spark, texts)))
    ]
    assert failed_rules[:4] == [["too_short"], [], [], ["repeated_10grams"]]
    assert (
        "repeated_words" not in failed_rules[4] and "repeated_words" in failed_rules[5]
    )
    assert failed_rules[6:] == [["repeated_lines"], [], ["many_symbols"]]


def test_ngram_sizes_and_thresholds_are_configurable(spark):
    rules = RepetitionRules(min_words=1, repeat_window=2, max_ngram_coverage={1: 0.5})
    (row,) = collect_sorted_rows(
        apply_repetition_rules(documents(spark, ["a b c a b"]), rules)
    )
    assert (row["n_repeat_words"], row["ngram_coverage_1"]) == (4, 0.4)


def test_empty_input_returns_no_rows_and_filter_evaluates_udf_once_without_shuffle(
    spark,
):
    assert apply_repetition_rules(documents(spark, [])).count() == 0
    plan = get_physical_plan(
        apply_repetition_rules(documents(spark, ["a"])).filter("kept")
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
