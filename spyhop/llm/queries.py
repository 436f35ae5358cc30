"""Queries that run the corpus operators with standard settings, given ``(spark, data_dir)``.

Each returns one narrow row per input row, with digests in place of texts, token ids and payloads.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.llm import bpe, licenses, mixing, quality, repetition, toxicity
from spyhop.llm.embedding_dedup import find_embedding_duplicates
from spyhop.llm.jaccard_join import jaccard_join
from spyhop.llm.learning import in_fold
from spyhop.llm.suffix_dedup import remove_duplicate_substrings
from spyhop.llm.tasks import SMALL_BATCH_CONF
from spyhop.llm.warc import WarcCollection
from spyhop.scratch import ScratchSpace, new_scratch_path
from spyhop.session import session_settings
from spyhop.sources.tables import RawTables

SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_50k.tiktoken"
DECISION_THRESHOLD = 0.7

# The number of folds, and the index of the fold held out from training.
QUALITY_HOLD_OUT = (4, 2)
TOXICITY_HOLD_OUT = (3, 1)

# Phrases that the licence scan reports wherever they occur, mapped to their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampled word count, with round-robin source weights of 5, 2 and 1."""
    docs = _read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on two thirds of the labels."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *TOXICITY_HOLD_OUT)
    lexicon = toxicity.fit_lexicon(
        docs, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, lexicon), held_out)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and summarize the result for each document.

    ``n_bytes`` is the original length, and ``has_repeats`` indicates whether anything was removed.
    """
    return remove_duplicate_substrings(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.col("n_removed") > 0).alias("has_repeats"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC with deduplicated payloads, then read back the record metadata."""
    collection = WarcCollection.write(
        _read_table(spark, data_dir, "pages"), new_scratch_path(spark, "pages")
    )
    return collection.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and the positions of base phrase matches."""
    pinned = [
        licenses.Rule.for_phrase(phrase, label)
        for phrase, label in BASE_PHRASES.items()
    ]
    docs = _read_table(spark, data_dir, "documents")
    scanned = licenses.scan_licenses(docs, [*pinned, *licenses.standard_rules()])
    base_detections = F.filter("detections", lambda detection: detection["pinned"])

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(F.col("detections")).alias("labels"),
        "score",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches and cluster within its label, at cosine similarity >= 0.98."""
    return find_embedding_duplicates(_read_table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's match count and cluster, at Jaccard similarity >= 0.8 on word 5-grams."""
    clusters = jaccard_join(_read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on three quarters of the labels."""
    scored = with_quality_score(_read_table(spark, data_dir, "documents"), data_dir)
    return _select_predictions(scored, in_fold("doc_id", *QUALITY_HOLD_OUT))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality rules."""
    evaluated = repetition.apply_repetition_rules(
        _read_table(spark, data_dir, "documents")
    )
    base_rules = F.lit([repetition.TOO_SHORT, repetition.REPEATED_WORDS])
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *[
            name
            for name in evaluated.columns
            if name.startswith(("line_cov", "ngram_cov"))
        ],
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    vocabulary = load_standard_vocabulary()
    encoded = bpe.encode(
        _read_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    # Spark reads the batch size at execution time, so materialize the digests while it is set.
    with session_settings(spark, SMALL_BATCH_CONF):
        return ScratchSpace(spark, "tokens").store(
            compute_token_digests(bpe.decode(encoded, vocabulary))
        )


def with_quality_score(docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the training-fold labels in ``data_dir`` and score ``docs``."""
    labels = _read_table(docs.sparkSession, data_dir, "labels")
    model = quality.fit_quality_model(
        docs, labels.filter(~in_fold("doc_id", *QUALITY_HOLD_OUT))
    )
    return quality.score_quality(docs, model)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return bpe.Vocabulary.from_rank_file(Path(directory, RANK_FILE))


def compute_token_digests(decoded: DataFrame) -> DataFrame:
    """Count ``token_ids`` and compute the SHA-256 digests of ``packed_ids`` and ``decoded``."""
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return RawTables.in_folder(spark, data_dir)[name]
