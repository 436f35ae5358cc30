"""Small test corpora. All texts are synthetic, including the edge cases and corrupted samples."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.llm.texts import TextBlock
from spyhop.operators.reshape import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "no\xa0break here \x1c or\x00there",
    "née à Zürich, 東京 \U0001f600 é",
    "\nline\n\nline\n \n \nline\r\nline",
]

_SYLLABLES = "ba ko ri ne su ta mi lo ve du fa ge ño é zü".split()


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text in which word 5-grams rarely repeat."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text_block(texts: Iterable[str | None]) -> TextBlock:
    return TextBlock.of(pa.array([text or "" for text in texts], pa.string()))


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of texts with a sequential ``doc_id`` starting at 0."""
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("the caller's") for name in column_names.split()}
    )


def collect_sorted_rows(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
