"""A quality classifier that feeds pooled random-indexing word vectors to a two-layer network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.functions.chance import DEFAULT_SEED
from spyhop.llm.learning import sample_examples
from spyhop.llm.network import Network
from spyhop.llm.random_indexing import SUMMARY_FEATURES, WordVectors
from spyhop.llm.tasks import Columns, to_numpy_matrix, with_text_columns
from spyhop.llm.texts import TextBlock
from spyhop.scratch import ScratchSpace


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    ``max_examples`` caps the labelled texts used to fit the word vectors and the network. The other
    sizes limit the model size, and therefore its broadcast size: 16 MB with the defaults.
    """

    max_examples: int = 20_000
    known_words: int = 2**14
    dimensions: int = 128
    hidden_units: int = 32
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, training feature statistics (range, centre and scale), and the network.

    Features are clipped to the training range, so a text far longer than any training example is
    treated as having the length of the longest one.
    """

    words: WordVectors
    seen: tuple[np.ndarray, np.ndarray]
    centre: np.ndarray
    scale: np.ndarray
    network: Network

    def probabilities(self, texts: TextBlock) -> np.ndarray:
        features = self.words.pool(texts).clip(*self.seen)
        return self.network.probabilities((features - self.centre) / self.scale)


@dataclass(frozen=True)
class ConstantModel:
    """Fallback that gives every text the same score when the training data is missing a class."""

    score: float

    def probabilities(self, texts: TextBlock) -> np.ndarray:
        return np.full(len(texts), self.score)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel | ConstantModel:
    """Fit a binary classifier for ``label`` (0 or 1), joining ``labels`` to ``docs`` on ``key``.

    Counting, context sums and pooling run on Spark. Only one pooled vector per example is collected
    to the driver to fit the network. Null and duplicate labels are handled as in
    :func:`sample_examples`. If all examples have the same label, that label is every text's score.
    With no examples there is no evidence of low quality, so every text scores 1.
    """
    scratch = ScratchSpace(docs.sparkSession, "quality")
    sampled = sample_examples(
        docs, labels, label, settings.max_examples, settings.seed, key, text
    )
    examples = scratch.store(sampled)
    model = _fit(examples, settings)
    scratch.discard(examples)
    return model


def _fit(
    examples: DataFrame, settings: QualitySettings
) -> QualityModel | ConstantModel:
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return ConstantModel(1.0 if min_label is None else float(min_label))

    vectors = WordVectors.learn(
        examples, settings.known_words, settings.dimensions, settings.seed
    )
    broadcast_vectors = examples.sparkSession.sparkContext.broadcast(vectors)

    def pool_vectors(texts: TextBlock) -> Columns:
        pooled = broadcast_vectors.value.pool(texts)
        return {
            "pooled": pa.FixedSizeListArray.from_arrays(pooled.ravel(), pooled.shape[1])
        }

    table = (
        with_text_columns(examples, "bytes", pool_vectors, "pooled array<double>")
        .select(F.xxhash64("bytes").alias("order"), "label", "pooled")
        .toArrow()
        .sort_by("order")
    )
    features = to_numpy_matrix(table["pooled"].combine_chunks())
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-6
    # Scale the mean word vector as a group to balance it against the summary features combined.
    scale[: settings.dimensions] = np.linalg.norm(scale[: settings.dimensions]) / len(
        SUMMARY_FEATURES
    )
    network = Network.fit(
        (features - mean) / scale,
        table["label"].to_numpy(),
        settings.hidden_units,
        settings.seed,
    )
    return QualityModel(
        vectors, (features.min(axis=0), features.max(axis=0)), mean, scale, network
    )


def score_quality(
    docs: DataFrame, model: QualityModel | ConstantModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, scoring each text independently with no shuffle.

    Null or empty texts pool to the zero vector and are scored normally, and long texts are never
    truncated. Every row is scored, identical texts get identical scores, and empty input produces
    empty output. Input columns are preserved, except that an existing ``score`` is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        text,
        lambda texts: {"score": broadcast_model.value.probabilities(texts)},
        "score double",
    )
