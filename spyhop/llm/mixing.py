"""Mix sources to target weights by systematic sampling (Madow, 1949)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.functions.chance import DEFAULT_SEED, random_bits, uniform
from spyhop.llm.tasks import temp_column_name, with_text_columns
from spyhop.operators.running import running_totals
from spyhop.operators.skew import broadcast_if_small
from spyhop.scratch import ScratchSpace

# Decimal sums are independent of summation order, which keeps sampling deterministic across runs.
_EXPECTED_COPIES_TYPE = "decimal(18, 12)"
_WEIGHT_TYPE = "decimal(27, 12)"


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings for a source mix.

    ``budget`` is the target size as a multiple of the corpus word count. ``max_epochs`` caps the
    number of passes over any one source.
    """

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.budget < 0 or not 0 < self.max_epochs < 10**6:
            raise ValueError(
                "the budget must not be negative, and max_epochs lies in (0, 1e6)"
            )


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    sources = docs.select(
        F.col(source).alias("source"), F.lit(1).alias("one")
    ).distinct()
    numbered = running_totals(
        sources, [], F.struct(F.isnull("source"), "source"), ["one"]
    )
    weight_idx = ((F.col("running_one") - 1) % len(cycle)).cast("int")
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select("source", weights[weight_idx].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute how many copies of each document to sample, without shuffling the text.

    ``weights`` has the columns ``source`` and ``weight``. The budget is allocated to sources by
    weight, and any share a source cannot supply within ``max_epochs`` is redistributed to the rest.
    A document's expected copy count is ``target / source_size``. These values are accumulated
    within each source and shifted by one random offset, and a document is sampled once for each
    integer its interval crosses. Accumulating in size order keeps a source's sampled word count
    within one document of its target.

    The result has ``key``, ``source``, ``fingerprint``, ``n_rows``, ``size`` (word count),
    ``source_size``, ``target``, ``copies`` and ``taken`` (sampled words, including repeats).

    Rows with the same key, source and text form one sampling unit: they produce one result row, and
    each of the ``n_rows`` is sampled ``copies`` times. Size ties are broken by a hash of the key.
    Null or empty texts have size 0, and long texts are never truncated. A null key or source is
    treated as a regular value. Sources with no words or no positive weight are not sampled; if a
    source has several weights, the largest is used. Other columns are ignored, and empty input
    produces an empty plan.
    """
    scratch = ScratchSpace(docs.sparkSession, "mix")
    projected = docs.select(
        F.col(key).alias("id"),
        F.col(source).alias("source"),
        _fingerprint(source, text).alias("fingerprint"),
        F.col(text).alias("text"),
    )
    doc_sizes = with_text_columns(
        projected, "text", lambda texts: {"size": texts.words().counts()}, "size long"
    )
    units = scratch.store(
        doc_sizes.groupBy("id", "source", "fingerprint", "size").agg(
            F.count("*").alias("n_rows")
        )
    ).withColumns(
        {"words": F.col("size") * F.col("n_rows"), "stratum": F.struct("source")}
    )

    source_sizes = units.groupBy("stratum").agg(F.sum("words").alias("source_size"))
    targets = scratch.store(_targets(source_sizes, weights, settings))
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _EXPECTED_COPIES_TYPE
    )
    steps = units.join(broadcast_if_small(targets), "stratum").withColumn(
        "step", expected_copies
    )
    sort_key = F.struct(
        "words", random_bits(settings.seed, "mix order", "id"), "id", "fingerprint"
    )
    cumulative = running_totals(steps.drop("stratum"), ["source"], sort_key, ["step"])

    offset = uniform(settings.seed, "mix offset", "source").cast(_EXPECTED_COPIES_TYPE)
    interval_end = F.col("running_step") + offset
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("step"))).cast("int")
    return cumulative.select(
        F.col("id").alias(key),
        F.col("source").alias(source),
        *("fingerprint", "n_rows", "size", "source_size", "target"),
        copies.alias("copies"),
        (copies * F.col("words")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Sample ``docs`` according to :func:`plan_mix`, numbering a row's copies from 0 in ``epoch``.

    Input columns are preserved, except that an existing ``epoch`` column is overwritten.
    """
    join_key_col = temp_column_name()
    copies_col = temp_column_name()

    def build_join_key(fingerprint: Column) -> Column:
        return F.struct(F.col(key).alias("id"), fingerprint.alias("fingerprint"))

    plan = plan_mix(docs, weights, settings, key, source, text).filter("copies > 0")
    copy_counts = plan.select(
        build_join_key(F.col("fingerprint")).alias(join_key_col),
        F.col("copies").alias(copies_col),
    )
    return (
        docs.withColumn(join_key_col, build_join_key(_fingerprint(source, text)))
        .join(copy_counts, join_key_col)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1)))
        .drop(join_key_col, copies_col)
    )


def _fingerprint(source: str, text: str) -> Column:
    return F.xxhash64(F.isnull(source), source, text)


def _targets(
    source_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets ``min(its cap, level * weight)``.

    Sources reach their caps in order of size per weight. Capping a prefix of that order and
    splitting the remaining budget among the rest gives a lower bound on the level. The bound is
    exact for the correct prefix, so the level is the maximum over all prefixes.
    """
    positive_weights = (
        weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
        .groupBy(F.struct("source").alias("stratum"))
        .agg(F.max("weight").cast(_WEIGHT_TYPE).alias("weight"))
    )
    weighted = source_sizes.join(positive_weights, "stratum", "left").fillna(
        0, "weight"
    )
    size_per_weight = F.try_divide("source_size", F.col("weight").cast("double"))
    sort_key = F.coalesce(size_per_weight, F.lit(float("inf")))
    cumulative = running_totals(weighted, [], sort_key, ["source_size", "weight"])

    budget = F.col("total_source_size") * settings.budget
    uncapped_level = F.try_divide(budget, F.col("total_weight"))
    capped_level = F.try_divide(
        budget - F.col("running_source_size") * settings.max_epochs,
        F.col("total_weight") - F.col("running_weight"),
    )
    level = (
        cumulative.select(F.max(F.greatest(uncapped_level, capped_level))).first()[0]
        or 0
    )
    target = F.least(
        F.col("source_size") * settings.max_epochs, F.col("weight") * float(level)
    )
    return cumulative.select("stratum", "source_size", target.alias("target"))
