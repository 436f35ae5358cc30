"""From raw documents to token ids: filter, deduplicate, mix and tokenize a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return their input columns and
pass extra columns through unchanged, regardless of name. Every stage processes long texts without
truncation, accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.llm import bpe, mixing, queries
from spyhop.llm.jaccard_join import drop_near_duplicates
from spyhop.llm.suffix_dedup import remove_duplicate_substrings
from spyhop.scratch import ScratchSpace
from spyhop.sources.tables import RawTables

# Minimum length of a duplicate substring to remove, roughly fifty short words.
PASSAGE_BYTES = 250

_WORKING_COLUMNS = ("doc_id", "text", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on ``labels``, scores below 0.7.

    Null and empty texts are scored like any other, and duplicate rows are kept or dropped
    together. If there are no labelled documents, nothing is dropped.
    """
    scored = queries.with_quality_score(_rename_passthrough_columns(docs), sf_dir)
    return _restore_column_names(
        scored.filter(F.col("score") >= queries.DECISION_THRESHOLD), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Texts without words are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicate substring of at least ``PASSAGE_BYTES`` bytes.

    Multi-byte characters are never split, and ``n_chars`` is recomputed. Documents whose text is
    entirely removed are dropped. Those with nothing removed, even if null or empty, are unchanged.
    """
    deduplicated = remove_duplicate_substrings(
        _rename_passthrough_columns(docs), PASSAGE_BYTES, whole_characters=True
    )
    is_unchanged = F.col("n_removed") == 0
    remaining_text = F.col("kept_bytes").cast("string")
    cleaned = deduplicated.filter(
        is_unchanged | (F.length("kept_bytes") > 0)
    ).withColumns(
        {
            "text": F.when(is_unchanged, F.col("text")).otherwise(remaining_text),
            "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
                F.length(remaining_text)
            ),
        }
    )
    return _restore_column_names(cleaned, docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to weights 5, 2 and 1, assigned round-robin, preserving the word count.

    A document appears up to three times with the same id. Null is its own source, ordered last.
    """
    weights = mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return _restore_column_names(
        mixing.mix_sources(_rename_passthrough_columns(docs), weights), docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``; ``round_trip`` flags whether they decode back to it.

    Null and empty texts produce no tokens, and duplicate rows are preserved.
    """
    texts = docs.select("doc_id", "source", "text")
    return bpe.round_trip(texts, queries.load_standard_vocabulary()).select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded").cast("string") == F.coalesce("text", F.lit(""))).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each stage's output as Parquet."""
    scratch = ScratchSpace(spark, "corpus")
    docs = RawTables.in_folder(spark, sf_dir)["documents"]
    previous_outputs = []
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.discard(*previous_outputs)
        previous_outputs = [docs]
    return docs


def _rename_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that columns added by an operator cannot overwrite them."""
    indexed_columns = enumerate(docs.columns)
    return docs.toDF(
        *[name if name in _WORKING_COLUMNS else f"_{i}" for i, name in indexed_columns]
    )


def _restore_column_names(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*_rename_passthrough_columns(docs).columns).toDF(*docs.columns)
