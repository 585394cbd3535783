"""Classification and ranking metrics of scores against confirmed outcomes.

All metrics are aggregations per model: confusion counts are conditional
counts in one pass, and the curve areas come from running totals of
positives and negatives in descending score order (computed as a
distributed prefix sum, never by sorting a whole model's rows in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions.columns import DEFAULT_THRESHOLD, nan_to_null, ratio, usable
from rarewatch.operators.order_stats import running_totals
from rarewatch.operators.small import settled


def label_scores(scores: DataFrame, labels: DataFrame, keys: Sequence[str], label: str,
                 score: str) -> DataFrame:
    """Scored rows with their confirmed label; unlabelled or unscored rows left out.

    The label table is first reduced to one row per key (the label is the
    same on all rows of a key), so the join never multiplies scored rows.
    """
    per_key = labels.groupBy(*keys).agg(F.max(label).alias("_label"))
    return (scores.where(usable(score))
            .join(per_key.where(F.col("_label").isNotNull()), on=list(keys), how="inner")
            .withColumn("_label", F.col("_label").cast("int")))


def confusion_counts(df: DataFrame, by: Sequence[str], label: str = "_label",
                     score: str = "score", threshold: float = DEFAULT_THRESHOLD,
                     prediction: str | None = None) -> DataFrame:
    """``tp, fp, tn, fn`` per group, predicting 1 at ``score >= threshold``.

    With ``prediction`` the given 0/1 column is used instead of a threshold.
    """
    pred = (F.col(prediction) == 1) if prediction else (nan_to_null(score) >= F.lit(threshold))
    y = F.col(label) == 1
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1; a zero denominator gives NULL."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    out = counts.withColumns({
        "accuracy": ratio(tp + tn, tp + fp + tn + fn),
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn)})
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", F.try_divide(F.lit(2.0) * p * r, p + r))


def classification_metrics(df: DataFrame, by: Sequence[str], label: str = "_label",
                           score: str = "score", threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion counts and the four rates per group."""
    return with_rates(confusion_counts(df, by, label, score, threshold))


def positive_recall(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Share of positives predicted positive: ``TP / (TP + FN)``, NULL without positives."""
    y = F.col(label) == 1
    p = F.col(prediction) == 1
    return df.agg(ratio(F.count_if(p & y), F.count_if(y)).alias("recall"))


def leaderboard(metrics: DataFrame, name_col: str, metric: str = "recall",
                tie_break: str = "precision") -> DataFrame:
    """Rank groups by ``metric`` then ``tie_break`` (both descending, NULL last), then name.

    One row per model or trial: a small table, ranked with ``row_number``.
    """
    metrics = settled(metrics)
    order = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(tie_break).desc_nulls_last(),
                           F.col(name_col).asc())
    return metrics.withColumn("rank", F.row_number().over(order).cast("int"))


def ranking_metrics(df: DataFrame, by: Sequence[str], label: str = "_label",
                    score: str = "score") -> DataFrame:
    """Areas under the ROC and precision-recall curves per group.

    Thresholds are the distinct scores; tied scores form one point. ROC runs
    from (0, 0) to (1, 1) through ``(FP/N, TP/P)``; the PR curve starts at
    recall 0 with the precision of the highest threshold. Both areas use the
    trapezoid rule and are NULL when a group lacks a class. Each threshold's
    trapezoid needs only its own running totals and counts, so the areas are
    plain sums after one distributed prefix sum.
    """
    by = list(by)
    s = F.col(score).cast("double")
    per_score = df.groupBy(*by, (-s).alias("_neg_score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    cum = running_totals(per_score, by, "_neg_score", ["pos", "neg"])
    totals = per_score.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    totals = settled(totals)
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 == 0, prec).otherwise(F.try_divide(tp0, tp0 + fp0))
    terms = cum.join(totals, on=by).select(
        *by, "P", "N",
        (F.col("neg") * (tp + tp0)).alias("roc_term"),
        (F.col("pos") * (prec + prec0)).alias("pr_term"))
    agg = terms.groupBy(*by).agg(F.first("P").alias("P"), F.first("N").alias("N"),
                                 F.sum("roc_term").alias("roc"), F.sum("pr_term").alias("pr"))
    valid = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(
        *by, (F.col("P") + F.col("N")).cast("long").alias("n"),
        F.when(valid, F.try_divide(F.col("roc"), F.lit(2.0) * F.col("P") * F.col("N"))).alias("auc_roc"),
        F.when(valid, F.try_divide(F.col("pr"), F.lit(2.0) * F.col("P"))).alias("auc_pr"))
