"""Running totals and exact selection without funnelling a group through one task.

A group (say, one model version) may hold a third of all rows, so a window partitioned
only by the group would put all of it in one task. Instead each group is cut into ranges
of its ordering value, each range is handled by its own task, and the small table of
range totals supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Rows that one task orders by itself, and the most ranges whose bounds every row is compared with.
ROWS_PER_RANGE, MOST_RANGES = 500_000, 4096


def ranges_for(rows: int) -> int:
    """Number of ranges that keeps a group's share of ``rows`` small enough for one task each."""
    return min(max(1, -(-rows // ROWS_PER_RANGE)), MOST_RANGES)


def _range_bounds(df: DataFrame, group_cols: Sequence[str], order_col: str, ranges: int) -> DataFrame:
    probs = [k / ranges for k in range(1, ranges)]
    return df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(order_col), probs, 10 * ranges).alias("_bounds"))


def with_value_range(df: DataFrame, group_cols: Sequence[str], order_col: str,
                     ranges: int = 64) -> DataFrame:
    """Adds ``_range``: the index of the approximate-quantile range holding ``order_col``.

    Equal values always share a range and the index never decreases with the value.
    """
    bounds = _range_bounds(df, group_cols, order_col, ranges)
    v = F.col(order_col)
    return df.join(bounds, list(group_cols), "left").withColumn(
        "_range", F.coalesce(F.size(F.filter("_bounds", lambda b: b < v)), F.lit(0))
    ).drop("_bounds")


def descending_running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                              value_cols: Sequence[str], ranges: int = 64,
                              prefix: str = "cum_") -> DataFrame:
    """For one row per (group, value), adds ``prefix + c``: the sum of ``c`` over the
    group's rows whose ``order_col`` is greater than or equal to this row's."""
    ranged = with_value_range(df, group_cols, order_col, ranges)
    inner = (Window.partitionBy(*group_cols, "_range").orderBy(F.col(order_col).desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = ranged.groupBy(*group_cols, "_range").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    above = (Window.partitionBy(*group_cols).orderBy(F.col("_range").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *group_cols, "_range",
        *[F.coalesce(F.sum(f"_tot_{c}").over(above), F.lit(0)).alias(f"_off_{c}") for c in value_cols])
    within = ranged.select(
        "*", *[F.sum(c).over(inner).alias(f"_in_{c}") for c in value_cols])
    out = within.join(offsets, [*group_cols, "_range"], "inner")
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_off_{c}") + F.col(f"_in_{c}"))
    return out.drop("_range", *[f"_off_{c}" for c in value_cols], *[f"_in_{c}" for c in value_cols])


def flag_smallest(df: DataFrame, group_cols: Sequence[str], draw_col: str, tie_cols: Sequence[str],
                  quotas: DataFrame, quota_col: str = "quota", bins: int = 4096,
                  flag: str = "selected", only: bool = False) -> DataFrame:
    """Flags, in each group, exactly ``quota`` rows with the smallest (draw, ties).

    ``draw_col`` is a uniform value in [0, 1). Rows are counted per (group, bin of the
    draw) in one aggregation; the running counts over that small table give each group's
    cut-off bin, and the rank inside that bin decides about its rows.
    Which rows are chosen depends on the data only, never on the partitioning. With ``only``,
    the other rows are left out, most of them before any ranking.
    """
    g = list(group_cols)
    binned = df.withColumn("_bin", F.least(F.floor(F.col(draw_col) * bins), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy(*g, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_n").over(upto)).join(quotas.select(*g, quota_col), g, "left")
    cut = cum.withColumn("_q", F.coalesce(F.col(quota_col), F.lit(0))).select(
        *g, "_bin",
        F.when(F.col("_cum") <= F.col("_q"), F.lit("in"))
        .when(F.col("_cum") - F.col("_n") >= F.col("_q"), F.lit("out"))
        .otherwise(F.lit("cut")).alias("_side"),
        (F.col("_q") - (F.col("_cum") - F.col("_n"))).alias("_need"))
    joined = binned.join(cut, [*g, "_bin"], "left")
    if only:
        joined = joined.where("_side != 'out'")
    within = Window.partitionBy(*g, "_bin").orderBy(F.col(draw_col), *[F.col(t) for t in tie_cols])
    ranked = joined.withColumn(
        "_rank", F.when(F.col("_side") == "cut", F.row_number().over(within)))
    flagged = ranked.withColumn(
        flag, (F.col("_side") == "in") | ((F.col("_side") == "cut") & (F.col("_rank") <= F.col("_need")))
    ).drop("_bin", "_side", "_need", "_rank")
    return flagged.where(F.col(flag)) if only else flagged


def global_row_number(df: DataFrame, order_col: str, out: str = "row_index", ranges: int = 64) -> DataFrame:
    """Adds ``out``: the 0-based rank of ``order_col`` (unique values) over the whole frame.

    The frame is cut into approximate-quantile ranges of the ordering value; each range is
    numbered by its own task and offset by the counts of the ranges below it. The result is
    exact and independent of partitioning.
    """
    keyed = df.withColumn("_all", F.lit(0))
    ranged = with_value_range(keyed, ["_all"], order_col, ranges)
    counts = ranged.groupBy("_all", "_range").agg(F.count(F.lit(1)).alias("_n"))
    below = Window.partitionBy("_all").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_all", "_range", F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_all", "_range").orderBy(order_col)
    return (ranged.join(offsets, ["_all", "_range"], "inner")
            .withColumn(out, (F.col("_off") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_all", "_range", "_off"))
