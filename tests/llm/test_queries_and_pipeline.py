"""Tests for the built-in corpus queries and pipeline on sample, edge-case and empty tables."""

import hashlib
import struct
import zlib
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from spyhop.llm import queries
from spyhop.operators.reshape import create_literal_df
from tests.helpers import assert_same_rows, run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_block,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Maps each query to its input table.
QUERIES = {
    queries.repeated_passages: "documents",
    queries.similar_documents: "documents",
    queries.source_mix: "documents",
    queries.toxicity_scores: "documents",
    queries.quality_scores: "documents",
    queries.license_scan: "documents",
    queries.repetition_rules: "documents",
    queries.bpe_round_trip: "documents",
    queries.warc_round_trip: "pages",
    queries.similar_embeddings: "embeddings",
}


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    return run_concurrently(lambda query: query(spark, sample_dir).toArrow(), QUERIES)


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: pd.read_parquet(f"{sample_dir}/{name}.parquet")


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row(result, table, query):
    assert sorted(result(query)[0].to_pylist()) == sorted(
        table(QUERIES[query]).iloc[:, 0]
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "least"),
    [
        (queries.quality_scores, "quality", (4, 2), 0.97),
        (queries.toxicity_scores, "toxic", (3, 1), 0.92),
    ],
)
def test_classifier_predicts_held_out_labels_without_leakage(
    spark, result, table, tmp_path, query, label, fold, least
):
    labels = table("labels")
    held_out = labels.doc_id.map(
        lambda key: zlib.crc32(str(key).encode()) % fold[0] == fold[1]
    )
    test_pdf = result(query).to_pandas().merge(labels[held_out])
    assert (
        test_pdf.held_out.all()
        and (test_pdf.predicted == test_pdf[label]).mean() > least
    )

    labels.loc[held_out, label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    table("documents").assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path)), result(query))


def test_bpe_digests_match_token_ids_and_text(result, table):
    actual = result(queries.bpe_round_trip).to_pandas().merge(table("documents"))
    token_ids = (
        queries.load_standard_vocabulary()
        .encode(make_text_block(actual.text))
        .to_pylist()
    )
    packed = [struct.pack(f"<{len(ids)}I", *ids) for ids in token_ids]
    assert list(actual.n_tokens) == list(map(len, token_ids))
    assert list(actual.ids_sha256) == [
        hashlib.sha256(ids).hexdigest() for ids in packed
    ]
    encoded = actual.text.str.encode("utf-8")
    assert list(actual.decoded_sha256) == [
        hashlib.sha256(text).hexdigest() for text in encoded
    ]


def generate_corpus():
    """Return synthetic document rows and quality labels for the clean and junk texts.

    The rows also include duplicates, a shared passage and edge cases.
    """
    clean = [prose(seed, 80 + seed % 60) for seed in range(200)]
    junk = ["%%% ".join(prose(seed, 80).split()) for seed in range(200, 260)]
    overlapping = [f"{prose(seed, 90)} {prose(999, 90)}" for seed in (300, 301)]
    texts = [
        *clean,
        *junk,
        clean[0],
        apply_random_edits(clean[59], 0, 1),
        *overlapping,
        prose(302, 50_000),
    ]
    rows = [
        (
            doc_id,
            text,
            None,
            [None, "a", "b", "c"][doc_id % 4],
            text and len(text) or None,
        )
        for doc_id, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(250)]
    return [*rows, rows[5], (None, prose(303, 100), "xx", "a", None)], labels


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    """Run each stage on the synthetic corpus, and the full pipeline on it and on empty input."""
    rows, labels = generate_corpus()
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA),
        "score kept n_removed epoch token_ids",
    )
    full_dir, empty_dir = (str(tmp_path_factory.mktemp("corpus")) for _ in range(2))
    for folder, limit in ((full_dir, len(rows)), (empty_dir, 0)):
        docs.limit(limit).write.parquet(f"{folder}/documents.parquet")
        labels_df = create_literal_df(spark, labels[:limit], "doc_id long, quality int")
        labels_df.write.parquet(f"{folder}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def run(name):
        if name in stages:
            return stages[name](spark, docs, full_dir).toArrow()
        return corpus_pipeline.run(
            spark, {"all": full_dir, "none": empty_dir}[name]
        ).toArrow()

    return docs.toArrow(), run_concurrently(run, ["all", "none", *stages])


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns(stage_results, name):
    docs, get_result = stage_results
    actual = get_result(name)
    assert (actual.schema.names, actual.schema.types) == (
        docs.schema.names,
        docs.schema.types,
    )
    for column in docs.schema.names[5:]:
        assert set(actual[column].to_pylist()) == {"the caller's"}


def test_each_stage_applies_its_filter_or_transformation(stage_results):
    docs, get_result = stage_results
    input_counts = Counter(docs["doc_id"].to_pylist())

    def count_ids(name):
        return Counter(get_result(name)["doc_id"].to_pylist())

    assert set(count_ids("quality_classifier")) & set(range(265)) == {
        *range(200),
        *range(260, 265),
    }
    assert input_counts - count_ids("ngram_jaccard_join") == {5: 1, 260: 1, 261: 1}
    assert count_ids("byte_level_bpe") == input_counts
    assert all(get_result("byte_level_bpe")["round_trip"].to_pylist())
    assert max(count_ids("source_mixing").values()) > 1 and set(
        count_ids("source_mixing")
    ) < set(input_counts)

    deduped = {
        row["doc_id"]: row for row in get_result("suffix_array_dedup").to_pylist()
    }
    assert set(input_counts) - set(deduped) == {0, 5, 260}
    assert (deduped[262]["text"], deduped[262]["n_chars"]) == (
        prose(300, 90),
        len(prose(300, 90)),
    )
    assert (deduped[1]["text"], deduped[265]["text"], deduped[266]["text"]) == (
        prose(1, 81),
        None,
        "",
    )


def test_pipeline_tokenizes_text_retained_by_all_stages(stage_results):
    _, get_result = stage_results
    actual = get_result("all")
    empty_result = get_result("none")
    texts = (
        queries.load_standard_vocabulary()
        .decode(actual["token_ids"].combine_chunks())
        .to_pylist()
    )
    assert len(set(texts)) > 100 and all(actual["round_trip"].to_pylist())
    assert not any(b"%%%" in text or prose(999, 90).encode() in text for text in texts)
    assert not {260, 261} & set(actual["doc_id"].to_pylist())
    assert (empty_result.num_rows, empty_result.schema.names) == (
        0,
        actual.schema.names,
    )


def test_has_repeats_depends_on_removed_bytes_not_document_length(spark, tmp_path):
    # Synthetic texts: one pair shares exactly 400 bytes (the threshold), another only 399.
    at_threshold, below_threshold, repeated = (
        hashlib.shake_128(seed).hexdigest(200)[:size]
        for seed, size in [(b"a", 400), (b"b", 399), (b"c", 400)]
    )
    texts = [
        f"({at_threshold})",
        f"[{at_threshold}]",
        f"{repeated} {repeated}",
        f"({below_threshold})",
        f"[{below_threshold}]",
    ]
    texts += [prose(1, 2_000), "", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_removed for row in rows] == [400, 400, 800, 0, 0, 0, 0, 0]
    assert [row.has_repeats for row in rows] == [True] * 3 + [False] * 5
