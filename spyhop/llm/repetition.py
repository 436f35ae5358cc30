"""Quality rules that flag texts that are too short, symbol-heavy or repetitive.

The metrics and default thresholds follow Rae et al., *Scaling Language Models* (2021), table A1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.llm.arrays import HASH_MULTIPLIER, factorize, mix, ngram_hashes, prefix_sums
from spyhop.llm.tasks import Columns, with_text_columns
from spyhop.llm.texts import TextSlices, TextBlock

TOO_SHORT = "too_short"
REPEATED_WORDS = "repeated_words"

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Quality thresholds. A text fails if it is under ``min_words`` or exceeds any maximum."""

    min_words: int = 20
    max_symbols_per_word: float = 0.1
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def __post_init__(self) -> None:
        if min([self.repeat_window, *self.max_ngram_coverage]) < 1:
            raise ValueError("an n-gram has at least one word")


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and rule results for each text, without a shuffle.

    Words are delimited by ASCII whitespace, and lines by line feeds. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words``: words in any ``repeat_window``-word window that occurs more than once,
      including its first occurrence;
    - ``line_coverage`` and, for each n, ``ngram_coverage_N``: the fraction of ``word_chars`` in
      lines or n-grams that duplicate an earlier one, counting each character once;
    - ``failed_rules`` (names of the violated rules) and ``kept`` (true if no rule failed).

    Null or empty texts get 0 for every metric and fail as too short; long texts are not truncated.
    Rows are evaluated independently, including duplicates, and empty input produces empty output.
    A metric exactly at its threshold passes. Existing columns are preserved unless an added column
    has the same name.
    """
    coverage_cols = [
        "line_coverage",
        *(f"ngram_coverage_{n}" for n in rules.max_ngram_coverage),
    ]
    schema = ", ".join(
        [f"{name} long" for name in _COUNT_COLUMNS]
        + [f"{name} double" for name in coverage_cols]
    )
    metrics_df = with_text_columns(
        docs, text, partial(_compute_repetition_metrics, rules=rules), schema
    )
    violations = [
        F.when(condition, name)
        for name, condition in _build_violation_conditions(rules).items()
    ]
    evaluated_df = metrics_df.withColumn(
        "failed_rules", F.array_compact(F.array(*violations))
    )
    return evaluated_df.withColumn("kept", F.size("failed_rules") == 0)


def _build_violation_conditions(rules: RepetitionRules) -> dict[str, Column]:
    return {
        TOO_SHORT: F.col("n_words") < rules.min_words,
        "many_symbols": F.try_divide("n_symbols", "n_words")
        > rules.max_symbols_per_word,
        REPEATED_WORDS: F.col("n_repeat_words") * 100
        > F.col("n_words") * rules.max_repeat_percent,
        "repeated_lines": F.col("line_coverage") > rules.max_line_coverage,
        **{
            f"repeated_{n}grams": F.col(f"ngram_coverage_{n}") > threshold
            for n, threshold in rules.max_ngram_coverage.items()
        },
    }


def _compute_repetition_metrics(block: TextBlock, rules: RepetitionRules) -> Columns:
    words = block.words()
    rows = words.rows()
    code_point_offsets = prefix_sums((block.data & 0xC0) != 0x80)
    cumulative_chars = prefix_sums(
        code_point_offsets[words.stops] - code_point_offsets[words.starts]
    )
    word_chars = np.diff(cumulative_chars[words.bounds])
    symbol_positions = np.flatnonzero(_IS_SYMBOL[block.data])

    def compute_coverage(
        starts: np.ndarray, n: int, cumulative_counts: np.ndarray
    ) -> np.ndarray:
        disjoint_starts = starts.copy()
        disjoint_starts[1:] = np.maximum(starts[1:], starts[:-1] + n)
        counts = cumulative_counts[starts + n] - cumulative_counts[disjoint_starts]
        return np.bincount(rows[starts], counts, len(block)).astype(np.int64)

    lines = block.runs(block.data != ord("\n"))
    line_word_starts, line_word_stops = np.searchsorted(
        words.starts, [lines.starts, lines.stops]
    )
    line_chars = cumulative_chars[line_word_stops] - cumulative_chars[line_word_starts]
    is_dup_line = line_chars > 0
    is_dup_line[factorize(lines.hashes() + mix(lines.rows()))[1]] = False

    metrics = {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, block.offsets)),
        "n_lines": lines.totals(line_chars > 0),
        "n_dup_lines": lines.totals(is_dup_line),
        "line_coverage": lines.totals(line_chars * is_dup_line)
        / np.maximum(word_chars, 1),
    }
    ngram_sizes = sorted({rules.repeat_window, *rules.max_ngram_coverage})
    for n, all_starts, duplicate_starts in _find_repeated_ngrams(
        words, rows, ngram_sizes
    ):
        duplicate_chars = compute_coverage(duplicate_starts, n, cumulative_chars)
        metrics[f"ngram_coverage_{n}"] = duplicate_chars / np.maximum(word_chars, 1)
        if n == rules.repeat_window:
            metrics["n_repeat_words"] = compute_coverage(
                all_starts, n, np.arange(len(rows) + 1)
            )
    return metrics


def _find_repeated_ngrams(
    words: TextSlices, rows: np.ndarray, ngram_sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find n-grams repeated within a text, for each n in ``ngram_sizes`` (sorted ascending).

    Yields n, the start indices of all occurrences, and the same without first occurrences. An
    n-gram can only repeat if its prefix does, so only those rolling hashes are extended.
    """
    word_hashes = words.hashes()
    remaining_words = words.bounds[1:][rows] - np.arange(len(rows))
    n = ngram_sizes[0]
    starts = np.flatnonzero(remaining_words >= n)
    hashes = ngram_hashes(word_hashes, n)[starts] + mix(rows[starts])
    for target_size in ngram_sizes:
        while n < target_size:
            can_extend = remaining_words[starts] > n
            starts = starts[can_extend]
            hashes = hashes[can_extend] * HASH_MULTIPLIER + word_hashes[starts + n]
            n += 1
        ngram_ids, first_indices = factorize(hashes)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        yield n, starts[is_repeated], np.delete(starts, first_indices)
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
