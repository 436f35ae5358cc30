"""Compare prefix-doubling deduplication with brute-force substring counts."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spyhop.llm.prefix_doubling import _split_into_segments
from spyhop.llm.suffix_dedup import remove_duplicate_substrings
from spyhop.operators.reshape import create_literal_df
from spyhop.scratch import ScratchSpace
from tests.helpers import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def brute_force_dedup(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    substrings_by_text = [
        [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(
        substring for substrings in substrings_by_text for substring in substrings
    )
    for data, substrings in zip(encoded, substrings_by_text):
        removal_mask = bytearray(len(data))
        for pos, substring in enumerate(substrings):
            if counts[substring] > 1:
                removal_mask[pos : pos + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(rows, length):
    for row, (expected_spans, expected_bytes) in zip(
        rows, brute_force_dedup([row["text"] for row in rows], length)
    ):
        assert [
            (span["start"], span["stop"]) for span in row["removed_spans"]
        ] == expected_spans
        assert row["kept_bytes"] == expected_bytes
        assert (
            row["n_bytes"]
            == len((row["text"] or "").encode())
            == len(expected_bytes) + row["n_removed"]
        )


def generate_two_letter_texts(seed, length):
    rng = random.Random(seed)
    base = "".join(rng.choices("ab", k=4 * length))
    parts = [
        base[pos : pos + rng.randint(1, 2 * length)] for pos in range(0, len(base), 3)
    ]
    return ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(40)]


def corpus():
    at_threshold = "".join(map(chr, range(256, 456)))
    below_threshold = "".join(map(chr, range(600, 799))) + "s"
    passage = prose(1, 150)
    long_text = prose(2, 12_000)
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{delimiter}{shared}{delimiter}"
            for shared in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        *(
            f"{prose(n, n % 50)} {passage[n % 7 * 40 :]} {prose(n + 99, 30)}"
            for n in range(30, 70)
        ),
        *(apply_random_edits(prose(3, 400), seed, 3) for seed in range(15)),
        *(prose(4, 200)[:300], prose(4, 200)[300:600], prose(4, 200)),
        *(
            "a" * 400,
            "b" * 401,
            "ha " * 300 + "ho " * 100,
            prose(5, 90) + "|" + prose(5, 90),
        ),
        *(long_text, apply_random_edits(long_text, 1, 4), f"<{'=' * 100_000}>"),
    ]


# Case name -> (texts, minimum duplicate length, initial prefix length for doubling).
CASES = {
    "prose": (corpus(), 400, 50),
    "from single bytes": (generate_two_letter_texts(1, 13), 13, 1),
    "uneven last step": (generate_two_letter_texts(2, 37), 37, 8),
    "no doubling": (generate_two_letter_texts(3, 12), 12, 50),
    "only near misses": (
        [f"{n}{prose(1, 99)[:330]}{prose(n, 99)}" for n in range(2, 6)],
        400,
        50,
    ),
    "nothing suspect": ([prose(1, 200), None], 400, 50),
    "empty": ([], 400, 50),
}


@pytest.fixture(scope="module")
def rows_of(spark):
    def run(name):
        texts, length, seed_length = CASES[name]
        docs = with_conflicting_columns(
            documents(spark, texts), "doc bytes spans n_removed start base"
        )
        return collect_sorted_rows(
            remove_duplicate_substrings(docs, length, seed_length=seed_length)
        )

    return run_concurrently(run, CASES)


@pytest.mark.parametrize("name", CASES)
def test_removed_bytes_match_brute_force(rows_of, name):
    texts, length, _ = CASES[name]
    assert [row["text"] for row in rows_of(name)] == texts
    assert all(row["spans"] == "the caller's" for row in rows_of(name))
    assert_matches_brute_force(rows_of(name), length)


def test_handles_bucket_collisions_and_null_or_duplicate_keys(spark, as_if_large):
    texts = generate_two_letter_texts(4, 24)
    rows = [(None if n % 5 == 0 else n % 3, text) for n, text in enumerate(texts)]
    rows += [(7, prose(1, 10))] * 2
    docs = create_literal_df(spark, rows, "doc_id long, text string")
    actual = remove_duplicate_substrings(docs, 24, seed_length=12).toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert_matches_brute_force(actual, 24)


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The characters before the shared substring have the same last UTF-8 byte,
    # and those after it have the same first byte.
    docs = documents(spark, ["1é shared part è2", "3ũ shared part ê4"])
    kept_bytes = [
        row["kept_bytes"]
        for row in collect_sorted_rows(
            remove_duplicate_substrings(docs, 8, whole_characters=True)
        )
    ]
    assert kept_bytes == [b"12", b"34"]


def test_texts_without_duplicates_are_not_shuffled(spark, as_if_large):
    texts = [*(prose(seed, 150) for seed in range(60)), prose(0, 150)]
    docs = ScratchSpace(spark, "texts").store(documents(spark, texts).coalesce(1))
    result_df = remove_duplicate_substrings(docs).withColumn(
        "place", F.monotonically_increasing_id()
    )
    rows = result_df.toArrow().sort_by("place").to_pylist()
    assert [row["text"] for row in rows if not row["n_removed"]] == texts[1:-1]
    assert_matches_brute_force(rows, 400)


def test_segmenting_periodic_text_uses_bounded_memory():
    # Synthetic regions in which every position starts a segment.
    regions = pa.record_batch(
        {"base": range(0, 2**21, 2**13), "bytes": [b"a" * 8_000] * 2**8}
    )
    tracemalloc.start()
    try:
        n_positions = sum(
            len(batch["copies"].flatten().flatten())
            for batch in _split_into_segments(regions, 50)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_positions == 2**8 * (8_000 - 49)
    assert peak_bytes < 200 * 2**20
