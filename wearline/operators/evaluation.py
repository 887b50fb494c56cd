"""Evaluation of binary scores: confusion counts, reports, curves, areas and thresholds.

Every operator takes a table of (group columns, label, score) rows, so several models
or versions are evaluated in one pass, and none needs a fitted model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import f_beta, null_ratio, ratio, valid_score
from wearline.operators.ranking import descending_running_totals, ranges_for
from wearline.session import checkpoint_dir

# Threshold grid: t = i / 100 for i = 5 .. 94 (0.95 excluded).
GRID_FIRST, GRID_LAST, GRID_SCALE = 5, 94, 100
DEFAULT_CUT = 0.5


def confusion(df: DataFrame, group_cols: Sequence[str], label: str, predicted: Column) -> DataFrame:
    """tp, fp, fn, tn per group from a 0/1 label and a boolean prediction."""
    y = F.col(label) == 1
    return df.groupBy(*group_cols).agg(
        F.count_if(y & predicted).alias("tp"),
        F.count_if(~y & predicted).alias("fp"),
        F.count_if(y & ~predicted).alias("fn"),
        F.count_if(~y & ~predicted).alias("tn"),
    )


def quality_columns(beta: float = 2.0) -> list[Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return [
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        f_beta(tp, fp, fn, 1.0).alias("f1"),
        f_beta(tp, fp, fn, beta).alias("f2"),
    ]


def binary_metrics(df: DataFrame, group_cols: Sequence[str], label: str, score: str,
                   cut: float = DEFAULT_CUT, beta: float = 2.0) -> DataFrame:
    """Positive-class counts and quality at the default class (score > cut).

    NULL and NaN scores are left out of the counts and reported as ``unscored``.
    """
    s = F.col(score)
    ok = valid_score(s)
    y = F.col(label) == 1
    pred = s > F.lit(cut)
    counts = df.groupBy(*group_cols).agg(
        F.count_if(ok & y & pred).alias("tp"),
        F.count_if(ok & ~y & pred).alias("fp"),
        F.count_if(ok & y & ~pred).alias("fn"),
        F.count_if(ok & ~y & ~pred).alias("tn"),
        F.count_if(~ok).alias("unscored"),
    )
    return counts.select(*group_cols, "tp", "fp", "fn", "tn", *quality_columns(beta), "unscored")


def classification_report(df: DataFrame, group_cols: Sequence[str], label: str, score: str,
                          positive_name: Column, cut: float = DEFAULT_CUT,
                          negative_name: str = "Normal") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and weighted means.

    ``positive_name`` is a Column naming the positive class of each group.
    """
    s = F.col(score)
    scored = df.filter(valid_score(s))
    c = confusion(scored, group_cols, label, s > F.lit(cut)).withColumn("_pos_name", positive_name)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    total = tp + fp + fn + tn
    p1, r1, f1_1 = ratio(tp, tp + fp), ratio(tp, tp + fn), f_beta(tp, fp, fn, 1.0)
    p0, r0, f1_0 = ratio(tn, tn + fn), ratio(tn, tn + fp), f_beta(tn, fn, fp, 1.0)
    s0, s1 = tn + fp, tp + fn

    def row(name: Column, p: Column | None, r: Column | None, f: Column, sup: Column) -> Column:
        return F.struct(
            name.alias("row_label"),
            (p if p is not None else F.lit(None)).cast("double").alias("precision"),
            (r if r is not None else F.lit(None)).cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            sup.cast("bigint").alias("support"),
        )

    def weighted(a: Column, b: Column) -> Column:
        return ratio(a * s0 + b * s1, total)

    rows = F.array(
        row(F.lit(negative_name), p0, r0, f1_0, s0),
        row(F.col("_pos_name"), p1, r1, f1_1, s1),
        row(F.lit("accuracy"), None, None, ratio(tp + tn, total), total),
        row(F.lit("macro avg"), (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row(F.lit("weighted avg"), weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    )
    return c.select(*group_cols, F.inline(rows))


def score_counts(df: DataFrame, group_cols: Sequence[str], label: str, score: str,
                 materialize: bool = True) -> DataFrame:
    """Positives and negatives per (group, distinct valid score), in one pass over ``df``.

    The result is much smaller than the scored rows and feeds every curve, sweep and cut,
    so it is checkpointed once instead of being recomputed from the rows by each of them.
    """
    y = F.col(label) == 1
    counts = (df.filter(valid_score(F.col(score)))
              .groupBy(*group_cols, score)
              .agg(F.count_if(y).alias("pos"), F.count_if(~y).alias("neg")))
    if materialize:
        checkpoint_dir(df.sparkSession)
        counts = counts.checkpoint(eager=True)
    return counts


def _curve_points(df: DataFrame, group_cols: Sequence[str], label: str, score: str) -> DataFrame:
    return curve_points(score_counts(df, group_cols, label, score), group_cols, score)


def curve_points(counts: DataFrame, group_cols: Sequence[str], score: str) -> DataFrame:
    """Running positives and negatives at or above each distinct score, with group totals."""
    cum = descending_running_totals(counts, group_cols, score, ["pos", "neg"], ranges_for(counts.count()))
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    return cum.join(totals, list(group_cols), "inner")


def pr_curve(df: DataFrame, group_cols: Sequence[str], label: str, score: str) -> DataFrame:
    """Precision and recall when flagging every row scored at or above each distinct score."""
    pts = _curve_points(df, group_cols, label, score)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return pts.select(
        *group_cols, score, tp.alias("tp"), fp.alias("fp"),
        ratio(tp, tp + fp).alias("precision"), ratio(tp, F.col("_P")).alias("recall"))


def pr_auc(df: DataFrame, group_cols: Sequence[str], label: str, score: str) -> DataFrame:
    """Trapezoid area under the PR curve from (recall 0, precision 1); NULL without positives.

    A point's predecessor is the next higher score, whose counts are this point's running
    counts minus its own, so no ordered pass over the group is needed.
    """
    pts = _curve_points(df, group_cols, label, score)
    tp, fp, P = F.col("cum_pos"), F.col("cum_neg"), F.col("_P")
    ptp, pfp = tp - F.col("pos"), fp - F.col("neg")
    prec = ratio(tp, tp + fp)
    prev_prec = F.when(ptp + pfp == 0, F.lit(1.0)).otherwise(ratio(ptp, ptp + pfp))
    area = (ratio(tp, P) - ratio(ptp, P)) * (prec + prev_prec) / 2
    return pts.groupBy(*group_cols).agg(
        F.when(F.first("_P") > 0, F.sum(area)).alias("pr_auc"),
        F.first("_P").cast("bigint").alias("positives"),
        (F.first("_P") + F.first("_N")).cast("bigint").alias("rows"),
    )


def roc_auc(df: DataFrame, group_cols: Sequence[str], label: str, score: str) -> DataFrame:
    """Exact ROC area: the chance a positive outscores a negative, ties counted one half."""
    pts = _curve_points(df, group_cols, label, score)
    above = F.col("cum_pos") - F.col("pos")
    wins = F.col("neg") * (above + F.col("pos") / 2.0)
    return pts.groupBy(*group_cols).agg(
        null_ratio(F.sum(wins), F.first("_P").cast("double") * F.first("_N")).alias("roc_auc"),
        F.first("_P").cast("bigint").alias("positives"),
        F.first("_N").cast("bigint").alias("negatives"),
    )


def approx_roc_auc(df: DataFrame, group_cols: Sequence[str], label: str, score: str,
                   bins: int = 1 << 16) -> DataFrame:
    """ROC area from one pass of score histograms over [0, 1].

    Scores are counted per (group, bin) in one aggregation; pairs in the same bin count one
    half, so the error is bounded by the share of positive-negative pairs sharing a bin.
    """
    s = F.col(score)
    y = F.col(label) == 1
    b = F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins - 1))
    hist = (df.filter(valid_score(s)).withColumn("_bin", b)
            .groupBy(*group_cols, "_bin").agg(F.count_if(y).alias("pos"), F.count_if(~y).alias("neg")))
    above_w = Window.partitionBy(*group_cols).orderBy(F.col("_bin").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    with_above = hist.withColumn("_above", F.coalesce(F.sum("pos").over(above_w), F.lit(0)))
    wins = F.col("neg") * (F.col("_above") + F.col("pos") / 2.0)
    return with_above.groupBy(*group_cols).agg(
        null_ratio(F.sum(wins), F.sum("pos").cast("double") * F.sum("neg")).alias("roc_auc_approx"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
    )


def grid_index(score: Column) -> Column:
    """Largest grid index i with i/100 <= score, comparing with the double i/100.

    ``floor(score * 100)`` alone is off by one for values such as 0.29, so the estimate is
    corrected against the grid value itself.
    """
    est = F.floor(score * GRID_SCALE)
    up = F.when((est + 1) / GRID_SCALE <= score, est + 1).otherwise(est)
    fixed = F.when(up / GRID_SCALE > score, up - 1).otherwise(up)
    return F.least(F.greatest(fixed, F.lit(GRID_FIRST - 1)), F.lit(GRID_LAST)).cast("int")


def threshold_sweep(df: DataFrame, group_cols: Sequence[str], label: str, score: str,
                    beta: float = 2.0) -> DataFrame:
    """tp, fp, fn and F-beta at every grid threshold (score >= t), every group, zeros included."""
    return sweep_from_counts(score_counts(df, group_cols, label, score), group_cols, score, beta)


def sweep_from_counts(counts: DataFrame, group_cols: Sequence[str], score: str, beta: float = 2.0) -> DataFrame:
    """The grid sweep from per-score counts.

    Distinct scores are histogrammed into the 90 grid cells; cumulative sums over the
    cells of each group give the counts at every threshold.
    """
    hist = (counts.withColumn("_i", grid_index(F.col(score)))
            .groupBy(*group_cols, "_i").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    totals = hist.groupBy(*group_cols).agg(F.sum("pos").alias("_P"))
    grid = totals.select(*group_cols, "_P",
                         F.explode(F.sequence(F.lit(GRID_FIRST), F.lit(GRID_LAST))).alias("_i"))
    cells = grid.join(hist, [*group_cols, "_i"], "left").fillna(0, ["pos", "neg"])
    down = Window.partitionBy(*group_cols).orderBy(F.col("_i").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tp = F.sum("pos").over(down)
    fp = F.sum("neg").over(down)
    swept = cells.select(*group_cols, (F.col("_i") / GRID_SCALE).alias("threshold"),
                         tp.alias("tp"), fp.alias("fp"), "_P")
    swept = swept.withColumn("fn", F.col("_P") - F.col("tp"))
    return swept.select(*group_cols, "threshold", "tp", "fp", "fn",
                        f_beta(F.col("tp"), F.col("fp"), F.col("fn"), beta).alias("f2"))


def confusion_from_counts(counts: DataFrame, group_cols: Sequence[str], score: str,
                          cut: float = DEFAULT_CUT) -> DataFrame:
    """tp, fp, fn, tn at the default class (score > cut) from per-score counts."""
    above = F.col(score) > F.lit(cut)
    return counts.groupBy(*group_cols).agg(
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~above, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~above, F.col("neg")).otherwise(0)).alias("tn"))


def best_threshold(df: DataFrame, group_cols: Sequence[str], label: str, score: str,
                   beta: float = 2.0) -> DataFrame:
    """The grid threshold with the best F-beta, the lowest on ties; 0.5 if F-beta is 0 throughout."""
    counts = score_counts(df, group_cols, label, score)
    return pick_best_threshold(sweep_from_counts(counts, group_cols, score, beta), group_cols)


def pick_best_threshold(sweep: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    t, f2 = F.col("threshold"), F.col("f2")
    fallback = F.when(f2 == 0, F.abs(t - F.lit(DEFAULT_CUT))).otherwise(F.lit(0.0))
    w = Window.partitionBy(*group_cols).orderBy(f2.desc(), fallback.asc(), t.asc())
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (sweep.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select(*group_cols, "threshold", "f2", ratio(tp, tp + fn).alias("recall"),
                    ratio(tp, tp + fp).alias("precision")))


def threshold_comparison(df: DataFrame, group_cols: Sequence[str], label: str, score: str,
                         beta: float = 2.0) -> DataFrame:
    """F2, recall and precision at the default class (score > 0.5) and at the tuned threshold."""
    counts = score_counts(df, group_cols, label, score)
    old = confusion_from_counts(counts, group_cols, score, DEFAULT_CUT).select(
        *group_cols, *[c.alias(f"o_{n}") for c, n in zip(quality_columns(beta), ("precision", "recall", "f1", "f2"))])
    best = pick_best_threshold(sweep_from_counts(counts, group_cols, score, beta), group_cols)
    new = best.select(
        *group_cols, F.col("threshold").alias("new_threshold"), F.col("f2").alias("n_f2"),
        F.col("recall").alias("n_recall"), F.col("precision").alias("n_precision"))
    both = old.join(new, list(group_cols), "inner")
    metrics = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"o_{m}").alias("old_value"),
                 F.col(f"n_{m}").alias("new_value"))
        for m in ("f2", "recall", "precision")])
    return both.select(*group_cols, F.lit(DEFAULT_CUT).alias("old_threshold"), "new_threshold",
                       F.inline(metrics)).select(
        *group_cols, "metric", "old_threshold", "new_threshold", "old_value", "new_value",
        (F.col("new_value") - F.col("old_value")).alias("change"))
