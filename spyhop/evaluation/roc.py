"""ROC curves and AUC (Fawcett, Pattern Recognition Letters 27, 2006)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spyhop.functions.numbers import zero_if_null
from spyhop.operators.running import running_totals

SKETCH_POINTS = 1000
_SKETCH_ACCURACY = 10_000


def compute_cumulative_score_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count positives and negatives per distinct score, with running and overall totals.

    Running totals are in descending score order. The result feeds the exact ROC curve and AUC.
    """
    score_counts = predictions.groupBy(*group_cols, "score").agg(
        F.expr("count_if(label = 1) AS whales"),
        F.expr("count_if(label = 0) AS others"),
        F.lit(1).alias("steps"),
    )
    return running_totals(
        score_counts, group_cols, F.desc("score"), ["whales", "others", "steps"]
    )


def compute_roc_points(
    cumulative_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per distinct score, plus the origin as point 0.

    ``tpr`` is null if there are no positives, and ``fpr`` is null if there are no negatives.
    """
    point = (
        "named_struct('point_number', running_steps, 'score', score, "
        "'tp', running_whales, 'fp', running_others)"
    )
    origin = (
        "named_struct('point_number', 0L, 'score', double(NULL), 'tp', 0L, 'fp', 0L)"
    )
    return cumulative_counts.selectExpr(
        *group_cols,
        "total_whales",
        "total_others",
        f"inline(if(running_steps = 1, array({origin}, {point}), array({point})))",
    ).selectExpr(
        *group_cols,
        "point_number",
        "score",
        "tp",
        "fp",
        "try_divide(tp, total_whales) AS tpr",
        "try_divide(fp, total_others) AS fpr",
    )


def compute_auc(
    cumulative_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``auc``, the fraction of positive-negative pairs where the positive scores higher.

    Ties count as half, and the result is null if a class is absent. Pairs are never materialized.
    """
    return cumulative_counts.groupBy(*group_cols).agg(_auc_expr().alias("auc"))


def binary_decision_auc() -> Column:
    """Return the AUC of binary predictions from their ``tp``, ``fn``, ``tn`` and ``fp`` counts."""
    return F.expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")


def compute_approx_roc_curve(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Estimate ``auc`` and the best ``tpr`` at each ``fpr_percent`` (0-100) without a full sort.

    One mergeable sketch per group and class approximates the scores as ``SKETCH_POINTS`` evenly
    spaced quantiles. The error is below 0.001 for rates and below 0.002 for the AUC.
    Groups missing either class are dropped.
    """
    percentiles = ", ".join(
        f"{(point + 0.5) / SKETCH_POINTS}D" for point in range(SKETCH_POINTS)
    )
    sketches = predictions.groupBy(*group_cols, "label").agg(
        F.count("*").alias("cases"),
        F.expr(
            f"percentile_approx(score, array({percentiles}), {_SKETCH_ACCURACY}) AS scores"
        ),
    )
    score_counts = (
        sketches.withColumn("score", F.explode("scores"))
        .groupBy(*group_cols, "score")
        .agg(
            F.expr("count_if(label = 1) AS whales"),
            F.expr("count_if(label = 0) AS others"),
            F.expr("max(cases) FILTER (WHERE label = 1) AS all_whales"),
            F.expr("max(cases) FILTER (WHERE label = 0) AS all_others"),
        )
    )
    # Each window partition has at most 2 * SKETCH_POINTS rows.
    score_window = Window.partitionBy(*group_cols).orderBy(F.desc("score"))
    cumulative_counts = score_counts.withColumns(
        {
            f"running_{name}": F.sum(name).over(score_window)
            for name in ("whales", "others")
        }
    )
    curves = cumulative_counts.groupBy(*group_cols).agg(
        F.max("all_whales").alias("whales"),
        F.max("all_others").alias("non_whales"),
        _auc_expr().alias("auc"),
        F.collect_list(F.struct("running_whales", "running_others")).alias("points"),
    )
    points_within_fpr = F.filter(
        "points",
        lambda point: point.running_others * 100
        <= F.col("fpr_percent") * SKETCH_POINTS,
    )
    return (
        curves.dropna(subset="auc")
        .withColumn("fpr_percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .withColumn(
            "tpr",
            zero_if_null(F.array_max(points_within_fpr.running_whales)) / SKETCH_POINTS,
        )
        .select(*group_cols, "fpr_percent", "whales", "non_whales", "tpr", "auc")
    )


def _auc_expr() -> Column:
    concordant_pairs = "sum(others * (running_whales - whales / 2))"
    return F.expr(f"try_divide({concordant_pairs}, double(sum(whales)) * sum(others))")
