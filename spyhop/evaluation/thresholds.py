"""Decision threshold tuning. A score strictly above the threshold predicts a whale."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.entities.labels import WHALE_NAMES
from spyhop.functions.numbers import zero_if_null
from spyhop.operators.reshape import union_all
from spyhop.operators.skew import broadcast_if_small
from spyhop.periods import RollingCalendar
from spyhop.scratch import materialize

DEFAULT_THRESHOLD = 0.5

# Maps each confusion matrix outcome to its (actual, predicted) classes.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


@dataclass(frozen=True)
class Nudge:
    """An offer with a ``cost`` per recipient and ``revenue`` per whale who receives it."""

    revenue: float = 25
    cost: float = 5

    def profit(self) -> Column:
        """Compute profit from ``tp``, ``fn`` and ``fp``. Missed whales are an opportunity cost."""
        return (self.revenue - self.cost) * (
            F.col("tp") - F.col("fn")
        ) - self.cost * F.col("fp")


def predict_class(
    score: Column, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """Return 1 for a predicted whale and 0 otherwise."""
    return (score > threshold).cast("int")


def count_outcomes_by_threshold(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` at each ``threshold`` from 0 to 9 ``tenths``.

    One aggregation covers all ten thresholds, so input rows are neither duplicated nor shuffled.
    """

    def build_counts_above_sql(label: int) -> str:
        counts = (
            f"count_if(label = {label} AND score > {tenths / 10}D)"
            for tenths in range(10)
        )
        return f"array({', '.join(counts)})"

    counts = predictions.groupBy(*group_cols).agg(
        F.expr("count_if(label = 1) AS whales"),
        F.expr("count_if(label = 0) AS others"),
        F.expr(f"{build_counts_above_sql(1)} AS found"),
        F.expr(f"{build_counts_above_sql(0)} AS alarms"),
    )
    return counts.selectExpr("*", "posexplode(found) AS (tenths, tp)").selectExpr(
        *group_cols,
        "tenths",
        "tenths / 10 AS threshold",
        "others - alarms[tenths] AS tn",
        "alarms[tenths] AS fp",
        "whales - tp AS fn",
        "tp",
    )


def select_most_profitable_threshold(
    outcomes: DataFrame, group_cols: Sequence[str] = (), nudge: Nudge = Nudge()
) -> DataFrame:
    """Select each group's most profitable row from :func:`count_outcomes_by_threshold`.

    Ties are broken by the lowest threshold. Threshold 0 is only used as a fallback when no other
    threshold has a positive profit, in which case the added ``profitable`` flag is false.
    """
    profit = F.when(F.col("tenths") > 0, nudge.profit()).otherwise(0)
    row = F.struct(*[name for name in outcomes.columns if name not in group_cols])
    best = outcomes.groupBy(*group_cols).agg(
        F.max_by(row, F.struct(profit, -F.col("tenths"))).alias("best")
    )
    return best.select(*group_cols, "best.*").withColumn(
        "profitable", F.col("tenths") > 0
    )


def compute_profit_by_nudge(outcomes: DataFrame, nudges: Sequence[Nudge]) -> DataFrame:
    """Compute one model's ``profit`` for each nudge at each of the nine nonzero thresholds.

    The best threshold is flagged as ``chosen``, unless the nudge is never profitable.
    """

    def compute_profits(nudge: Nudge) -> DataFrame:
        best_tenths = (
            select_most_profitable_threshold(outcomes, nudge=nudge)
            .select("tenths")
            .scalar()
        )
        return outcomes.filter("tenths > 0").select(
            F.lit(nudge.revenue).alias("nudge_revenue"),
            F.lit(nudge.cost).alias("nudge_cost"),
            "*",
            nudge.profit().alias("profit"),
            (F.col("tenths") == best_tenths).alias("chosen"),
        )

    return union_all(map(compute_profits, nudges))


def compute_confusion_by_stage(
    outcomes: DataFrame, group_cols: Sequence[str] = (), nudge: Nudge = Nudge()
) -> DataFrame:
    """Return the four confusion matrix cells at the ``default`` and ``tuned`` thresholds."""
    default = outcomes.filter(F.col("threshold") == DEFAULT_THRESHOLD)
    tuned = select_most_profitable_threshold(outcomes, group_cols, nudge).drop(
        "profitable"
    )
    cells = ", ".join(
        f"'{WHALE_NAMES[actual]}', '{WHALE_NAMES[predicted]}', threshold, {outcome}"
        for outcome, (actual, predicted) in OUTCOMES.items()
    )
    return (
        default.withColumn("stage", F.lit("default"))
        .unionByName(tuned.withColumn("stage", F.lit("tuned")))
        .selectExpr(
            *group_cols,
            "stage",
            f"stack(4, {cells}) AS (actual, predicted, threshold, user_count)",
        )
    )


def compute_nudge_decisions(
    scores: DataFrame,
    labelled_scores: DataFrame,
    group_cols: Sequence[str],
    nudge: Nudge = Nudge(),
) -> DataFrame:
    """Apply each group's most profitable threshold to all its ``scores``, labelled or not."""
    best = select_most_profitable_threshold(
        count_outcomes_by_threshold(labelled_scores, group_cols), group_cols, nudge
    )
    thresholds = broadcast_if_small(
        materialize(best.select(*group_cols, "threshold", "profitable"))
    )
    score = F.col("score")
    threshold = zero_if_null("threshold")
    return scores.join(thresholds, list(group_cols), "left").select(
        *scores.columns,
        threshold.alias("threshold"),
        F.col("profitable").eqNullSafe(True).alias("profitable"),
        predict_class(score).alias("default_class"),
        predict_class(score, threshold).alias("nudge"),
    )


def backtest_thresholds(
    predictions: DataFrame,
    group_cols: Sequence[str],
    calendar: RollingCalendar,
    nudge: Nudge = Nudge(),
) -> DataFrame:
    """Tune a threshold on each month's training range and apply it to that month's signups.

    ``predictions`` must include the user's ``cohort_start``. Rows are aggregated once per cohort;
    only those counts are replicated across the months that use them.
    """
    monthly_outcomes = count_outcomes_by_threshold(
        predictions, [*group_cols, "cohort_start"]
    )
    month_keys = [*group_cols, "score_month"]
    train_outcomes = (
        calendar.training_members(monthly_outcomes)
        .groupBy(*month_keys, "tenths")
        .agg(*[F.sum(outcome).alias(outcome) for outcome in OUTCOMES])
    )
    best_thresholds = select_most_profitable_threshold(
        train_outcomes, month_keys, nudge
    ).selectExpr(*month_keys, "tenths AS chosen", "tn + fp + fn + tp AS train_cases")
    return (
        monthly_outcomes.withColumnRenamed("cohort_start", "score_month")
        .join(best_thresholds, month_keys, "left")
        .filter(F.col("tenths") == zero_if_null("chosen"))
        .filter(F.col("score_month").between(calendar.first_month, calendar.last_month))
        .select(
            *month_keys,
            zero_if_null("train_cases").alias("train_cases"),
            "threshold",
            *OUTCOMES,
            nudge.profit().alias("profit"),
        )
    )
