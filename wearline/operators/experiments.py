"""Choosing among logged imbalance-strategy experiment runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ("experiment", "target")


def best_runs(runs: DataFrame, group_cols: Sequence[str] = GROUP, metric: str = "f2") -> DataFrame:
    """Marks every run whose metric equals its group's best non-NULL value.

    The per-group maximum is a small aggregate joined back, so a group holding many runs
    is never ranked inside one task.
    """
    g = list(group_cols)
    best = runs.groupBy(*g).agg(F.max(metric).alias("_best"))
    return runs.join(best, g, "left").withColumn(
        "is_best", F.coalesce(F.col(metric) == F.col("_best"), F.lit(False))).drop("_best")


def champions(runs: DataFrame, group_cols: Sequence[str] = GROUP, metric: str = "f2") -> DataFrame:
    """One run per group: the best metric; ties to the smaller strategy name, then the
    smaller ratio (NULL first), then the smaller run id. Groups without a scored run drop out."""
    g = list(group_cols)
    scored = runs.filter(F.col(metric).isNotNull())
    order = F.struct(
        (-F.col(metric)).alias("m"), F.col("strategy").alias("s"),
        F.col("ratio").isNotNull().alias("has_ratio"), F.coalesce(F.col("ratio"), F.lit(0)).alias("r"),
        F.col("run_id").alias("id"))
    cols = [c for c in runs.columns if c not in g]
    won = scored.groupBy(*g).agg(F.min_by(F.struct(*cols), order).alias("_w"))
    return won.select(*g, *[F.col(f"_w.{c}").alias(c) for c in cols])
