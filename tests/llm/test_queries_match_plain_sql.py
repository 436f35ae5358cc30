"""Compare corpus queries with their plain SQL in DuckDB on sample, edge-case and empty tables."""

import itertools
from math import inf, nan

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spyhop.llm import queries
from spyhop.llm.plain_sql import load_sql
from tests.helpers import assert_same_rows, run_concurrently
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, prose

# Maps each SQL statement to the query whose leading columns match it, in the same order.
QUERIES_BY_NAME = {
    "repeated_passages": queries.repeated_passages,
    "similar_documents": queries.similar_documents,
    "similar_embeddings": queries.similar_embeddings,
    "warc_round_trip": queries.warc_round_trip,
    "base_license_phrases": queries.license_scan,
    "base_repetition_counts": queries.repetition_rules,
}
CASES = list(itertools.product(QUERIES_BY_NAME, ["sample", "odd", "empty"]))


def generate_tables():
    """Generate texts, license lines and vectors with exact and near duplicates and invalid rows."""
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(prose(1, 300), seed, seed) for seed in range(6)),
        *(
            f"{prose(seed, 40)} {prose(2, 120)}{suffix}"
            for seed, suffix in [(3, ""), (4, " é")]
        ),
        *("ha " * 500, "é" * 200, "#* <a> | b\n" * 9),
        "Under the MIT License; CC-BY-NC cc by ncé, apache\nlicense (version 2.0) cc by",
    ]
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, nan],
        [1, inf],
        [1, 2],
        [1, 2.1],
        [1, 2, 0],
    ] * 3
    ids = range(len(texts))
    return {
        "documents": pa.table({"doc_id": ids, "text": texts}),
        "pages": pa.table({"page_id": ids, "url": texts[::-1], "html": texts}),
        "embeddings": pa.table(
            {
                "vec_id": range(len(vectors)),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
                "label": [1] * 18 + [None] * 9,
            }
        ),
    }


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory):
    edge_case_dir, empty_dir = (tmp_path_factory.mktemp("corpus") for _ in range(2))
    for name, table in generate_tables().items():
        pq.write_table(table, edge_case_dir / f"{name}.parquet")
        pq.write_table(table[:0], empty_dir / f"{name}.parquet")
    return {"sample": sample_dir, "odd": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def result(spark, folders):
    def run(case):
        name, dataset = case
        return QUERIES_BY_NAME[name](spark, folders[dataset]).toArrow()

    return run_concurrently(run, CASES)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_plain_sql(result, folders, name, tables):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{folders[tables]}/{table}.parquet").create_view(
                table
            )
        expected = pa.table(connection.sql(load_sql(name)))
    assert_same_rows(
        result((name, tables)).select(range(expected.num_columns)), expected
    )
