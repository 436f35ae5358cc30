"""Score texts for toxicity with a weighted lexicon, matched by Aho-Corasick."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.functions.chance import DEFAULT_SEED
from spyhop.llm.folding import fold
from spyhop.llm.learning import sample_examples, fit_logistic, sigmoid
from spyhop.llm.minhash import min_ngram_hashes
from spyhop.llm.tasks import Columns, map_batches, with_text_columns
from spyhop.llm.texts import TextBlock
from spyhop.scratch import ScratchSpace

# English seed terms, grouped by weight: clearly abusive, usually abusive, and often harmless.
_SEED_TERMS = {
    1.0: "asshole*, bastard*, bitch*, cretin*, dickhead*, dumbass*, fuck*, go to hell, halfwit*, "
    "idiot*, imbecile*, kill yourself, moron*, piece of shit, scumbag*, waste of oxygen",
    0.7: "i hate you, jerk, loser, losers, pathetic, scum, shit*, shut up, stupid, vermin",
    0.4: "clown, creep, disgusting, dumb, fool, freak, garbage, trash, ugly, useless, worthless",
}
SEED_WEIGHTS = {
    term: weight for weight, terms in _SEED_TERMS.items() for term in terms.split(", ")
}

# Allowlist of phrases in which the seed terms are harmless.
ALLOWED_PHRASES = (
    *(
        "april fool",
        "bastard file",
        "circus clown",
        "clown fish",
        "dumb terminal",
        "feature creep",
    ),
    *(
        "freak accident",
        "garbage collect*",
        "garbage truck*",
        "idiot proof",
        "jerk chicken",
    ),
    *(
        "keep it simple stupid",
        "knee jerk",
        "pathetic fallacy",
        "scope creep",
        "soap scum",
    ),
    *(
        "take out the trash",
        "trash bag*",
        "trash bin*",
        "trash can",
        "trash cans",
        "ugly duckling",
    ),
)

# Smoothing added to the word count, so one mild term does not flag a short text as toxic.
_PRIOR_WORDS = 100
_STEM_LENGTHS = (3, 5, 7)
_MAX_TERM_LENGTH = 40
_NEAR_DUPLICATE_NGRAM = 5


@dataclass(frozen=True)
class LexiconSettings:
    """Training settings. ``max_examples`` caps labelled texts and ``max_terms`` learned terms.

    A word or stem is selected if the toxic rate of texts containing it is at least ``min_weight``
    of the way from the base rate to 1, with a log-likelihood ratio of at least ``min_evidence``
    against the base rate.
    """

    max_examples: int = 50_000
    max_terms: int = 20_000
    min_weight: float = 0.5
    min_evidence: float = 8.0
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases, and a linear model from term density to log-odds.

    Terms and phrases match whole words; a trailing ``*`` makes the last word a prefix match.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    exceptions: Sequence[str] = ALLOWED_PHRASES
    intercept: float = -4.0
    slope: float = 70.0

    def __post_init__(self) -> None:
        if not all(weight >= 0 for weight in self.weights.values()):
            raise ValueError("weights must not be negative")

    def measure(self, texts: TextBlock) -> Columns:
        densities = np.zeros(len(texts))
        matched_terms = []
        for row, text in enumerate(texts):
            normalized_text = _normalize_confusables(text.decode(errors="replace"))
            matches = self._matches(normalized_text)
            total_weight = sum(weight for weight, _ in matches)
            densities[row] = total_weight and total_weight / (
                normalized_text.count(" ") - 1 + _PRIOR_WORDS
            )
            matched_terms.append(sorted({term for _, term in matches}))
        scores = sigmoid(self.intercept + self.slope * np.sqrt(densities))
        return {"toxic_terms": matched_terms, "density": densities, "score": scores}

    def _matches(self, normalized_text: str) -> list[tuple[float, str]]:
        """Return the highest-weight match at each start position outside allowlisted phrases."""
        best_matches: dict[int, tuple[float, str]] = {}
        allowlisted_positions: set[int] = set()
        for end, (length, match) in (
            self._automaton.iter(normalized_text) if self._automaton else ()
        ):
            start = end + 1 - length
            if match is None:
                allowlisted_positions.update(range(start, end))
            else:
                best_matches[start] = max(match, best_matches.get(start, match))
        return [
            match
            for start, match in best_matches.items()
            if start not in allowlisted_positions
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(
            (weight, term) for term, weight in self.weights.items() if weight
        )
        entries = [(term, (weight, term)) for weight, term in terms_by_weight]
        for phrase, match in [
            *entries,
            *((phrase, None) for phrase in self.exceptions),
        ]:
            pattern = _normalize_confusables(phrase)[
                : -1 if phrase.endswith("*") else None
            ]
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), match))
        automaton.make_automaton()
        return automaton


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), text: str = "text"
) -> DataFrame:
    """Normalize each text with :func:`fold` and score it against the lexicon, without a shuffle.

    Adds ``toxic_terms`` (matched terms), ``density`` (total match weight per word) and ``score``
    (probability that the text is toxic). Null or empty texts score the same as any text with no
    matches; long texts are not truncated. Every row is scored, identical texts get identical
    scores, and empty input produces empty output. Existing columns are preserved unless an added
    column has the same name.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(replace(lexicon))
    schema = "toxic_terms array<string>, density double, score double"
    return with_text_columns(
        docs, text, lambda texts: broadcast_lexicon.value.measure(texts), schema
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    settings: LexiconSettings = LexiconSettings(),
    base_lexicon: Lexicon = Lexicon(),
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
) -> Lexicon:
    """Extend ``base_lexicon`` with words and stems that predict toxicity, then calibrate it.

    Terms can be in any language. Null and duplicate labels are handled as in
    :func:`sample_examples`. Returns ``base_lexicon`` unchanged if either class has no examples.
    """
    scratch = ScratchSpace(docs.sparkSession, "toxicity")
    sampled_df = sample_examples(
        docs, labels, label, settings.max_examples, settings.seed, key, text
    )
    examples = scratch.store(_drop_near_duplicates(sampled_df))
    lexicon = _fit(examples, base_lexicon, settings)
    scratch.discard(examples)
    return lexicon


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate by MinHash and label, so rare words in widely copied texts do not look toxic."""
    hashed_df = with_text_columns(
        examples,
        "bytes",
        lambda texts: {"family": min_ngram_hashes(texts, _NEAR_DUPLICATE_NGRAM)},
        "family long",
    )
    return hashed_df.groupBy("family", "label").agg(F.max("bytes").alias("bytes"))


def _fit(
    examples: DataFrame, base_lexicon: Lexicon, settings: LexiconSettings
) -> Lexicon:
    (base_rate,) = examples.agg(F.avg("label")).first()
    if base_rate in (None, 0, 1):
        return base_lexicon
    learned_terms = (
        _select_discriminative_terms(examples, base_rate, settings)
        .toArrow()
        .to_pydict()
    )
    lexicon = replace(
        base_lexicon,
        weights={**base_lexicon.weights, **dict(zip(*learned_terms.values()))},
    )

    scored = (
        score_toxicity(examples, lexicon, "bytes").select("density", "label").toArrow()
    )
    scored = scored.sort_by([("density", "ascending"), ("label", "ascending")])
    sqrt_densities = np.sqrt(scored["density"].to_numpy())
    design_matrix = np.column_stack([np.ones(len(sqrt_densities)), sqrt_densities])
    intercept, slope = fit_logistic(design_matrix, scored["label"].to_numpy())
    return replace(lexicon, intercept=intercept, slope=slope) if slope > 0 else lexicon


def _select_discriminative_terms(
    examples: DataFrame, base_rate: float, settings: LexiconSettings
) -> DataFrame:
    term_counts_df = (
        map_batches(examples, _count_terms, "term string, toxic long, texts long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    )
    toxic_count = F.col("toxic")
    doc_count = F.col("texts")

    def compute_class_llr(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (doc_count * expected_rate))
        ).otherwise(0.0)

    llr = compute_class_llr(toxic_count, base_rate) + compute_class_llr(
        doc_count - toxic_count, 1 - base_rate
    )
    weight = (toxic_count - doc_count * base_rate) / ((doc_count + 1) * (1 - base_rate))
    return (
        term_counts_df.filter(
            (weight >= settings.min_weight) & (llr >= settings.min_evidence)
        )
        .orderBy(llr.desc(), "term")
        .limit(settings.max_terms)
        .select("term", weight.alias("weight"))
    )


def _count_terms(examples: pa.RecordBatch) -> Iterator[Columns]:
    """Compute the document frequency of each word and stem, overall and in toxic texts."""
    labels = iter(examples["label"].to_pylist())
    for block in TextBlock.of(examples["bytes"]).split(2**22):
        doc_counts: Counter[str] = Counter()
        toxic_counts: Counter[str] = Counter()
        for text, label in zip(block, labels):
            words = set(fold(text.decode(errors="replace")).split())
            terms = {
                word[:n] + "*"
                for n in _STEM_LENGTHS
                for word in words
                if len(word) >= n
            }
            terms.update(word for word in words if len(word) <= _MAX_TERM_LENGTH)
            doc_counts.update(terms)
            if label:
                toxic_counts.update(terms)
        yield {
            "term": list(doc_counts),
            "toxic": [toxic_counts.get(term, 0) for term in doc_counts],
            "texts": list(doc_counts.values()),
        }


def _normalize_confusables(text: str) -> str:
    """Apply :func:`fold` and map "l" to "i", since "1" or "I" can represent either letter."""
    return fold(text).replace("l", "i")
