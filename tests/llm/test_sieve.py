"""Check that the Bloom filter has no false negatives, even when saturated."""

import pytest

from spyhop.llm.sieve import MAX_FILTER_WORDS, BloomFilter
from spyhop.scratch import ScratchSpace


@pytest.mark.parametrize(
    ("words", "most_passing"), [(MAX_FILTER_WORDS, 510), (4, 5000)]
)
def test_split_has_no_false_negatives_and_returns_each_row_once(
    spark, words, most_passing
):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key", "id")
    bloom_filter = BloomFilter.of(
        df.filter("id % 10 = 0"), "key", ScratchSpace(spark, "sieve"), words
    )
    matched_ids, unmatched_ids = (
        split_df.toArrow()["id"].to_pylist()
        for split_df in bloom_filter.split(df, "key")
    )
    assert bloom_filter.table.count() <= words
    assert (
        set(range(0, 5000, 10)) <= set(matched_ids) and len(matched_ids) <= most_passing
    )
    assert sorted(matched_ids + unmatched_ids) == list(range(5000))
