"""Test the licence scanner on synthetic notices, and its pinned phrases against a naive search."""

import random
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from spyhop.llm.licenses import (
    Rule,
    LicenseScanner,
    normalise,
    scan_licenses,
    standard_rules,
)
from spyhop.llm.queries import BASE_PHRASES, license_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

SCANNER = LicenseScanner(standard_rules())

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3-or-later"],
    "See https://www.apache.org/licenses/LICENSE-2.0.txt": ["apache-2"],
    "the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License v3": ["agpl-3"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2"
    " of the License, or (at your option) any later version": ["gpl-2-or-later"],
    "Dual: GPLv2 or BSD 3-Clause": ["gpl-2", "bsd-3-clause"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Copyright (c) 2019 Nobody. ALL RIGHTS\nRESERVED": [
        "copyright",
        "all-rights-reserved",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "This is not licensed under the Apache License, but under the ISC license": ["isc"],
    "It is compatible with the GNU General Public License, version 2": [],
    "Er kommt mit dem Zug. Submit license plates to the Apache helicopter desk.": [],
}


def detect_labels(text, scanner=SCANNER):
    return [
        detection.rule.label for detection in scanner.detect(normalise(text.encode()))
    ]


@pytest.mark.parametrize("notice", NOTICES)
def test_detects_most_specific_label(notice):
    assert detect_labels(notice) == NOTICES[notice]


@settings(
    max_examples=3,
    deadline=None,
    suppress_health_check=HealthCheck,
    phases=[Phase.generate],
)
@given(st.data())
@pytest.mark.parametrize("part", range(20))
def test_keyword_prefilter_has_no_false_negatives(part, data):
    for rule in standard_rules()[part::20]:
        match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert any(f" {keyword}" in f" {match} " for keyword in rule.keywords), (
            rule,
            match,
        )


def test_resolves_conflicts_by_priority_then_containment_and_keeps_partial_overlaps():
    def scan(*rule_specs):
        rules = [
            Rule(label, ("b",), pattern, priority)
            for label, pattern, priority in rule_specs
        ]
        return detect_labels("a b c d", LicenseScanner(rules))

    assert scan(("long", "a b c", 1), ("strong", "c d", 2)) == ["strong"]
    assert scan(("inner", "b c", 1), ("outer", "a b c", 1)) == ["outer"]
    assert scan(("right", "b c d", 1), ("left", "a b", 1)) == ["left", "right"]
    assert scan(("first", "b c", 1), ("second", "b c", 1)) == ["first"]
    assert scan() == []


def compute_expected_scan(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_finds_all_pinned_phrases_in_edge_case_random_and_long_texts(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "CC-BY",
        "nc",
        "ncé",
        "sa",
        "Under the",
        "MIT_license",
        "not licensed",
        "K",
        "2.0",
    ]
    fragments += ["apache\nLICENSE, version", "mit\xa0license"]
    random_texts = [" ".join(rng.choices(fragments, k=40)) for _ in range(80)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        random_texts[0],
        f"{prose(1, 100_000)} {'cc by nc ' * 5000}",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "score detections labels n_words"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts, collect_sorted_rows(license_scan(spark, str(tmp_path))), strict=True
    ):
        assert {
            name: row[name] for name in compute_expected_scan(None)
        } == compute_expected_scan(text)
        labels = row["labels"].split(",")
        assert labels == sorted({*labels, *filter(None, row["base_labels"].split(","))})
        assert (0 < row["score"] <= 1) if row["labels"] else row["score"] == 0


def test_reports_word_offsets_and_handles_empty_input(spark):
    (row,) = collect_sorted_rows(
        scan_licenses(documents(spark, ["Café 東京: the zlib license, really"]))
    )
    assert row["detections"] == [
        {
            "label": "zlib",
            "first_word": 3,
            "last_word": 4,
            "confidence": 0.9,
            "pinned": False,
        }
    ]
    assert scan_licenses(documents(spark, [])).count() == 0
