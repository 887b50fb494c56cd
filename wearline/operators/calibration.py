"""Scores turned into probabilities by isotonic regression, with no group in one task.

Neighbouring scores whose positive share falls are pooled until the shares rise. Pools of a
part of the scores stay together in the whole solution, so every range of scores is pooled by
its own task first, and only the pools of the ranges are pooled once more. Those are few:
n records with 0/1 labels form about n^(2/3) pools of rising shares at the very most.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import null_ratio
from wearline.operators.ranking import ranges_for, with_value_range
from wearline.session import checkpoint_dir


def pool_starts(positives: Sequence[int], rows: Sequence[int]) -> list[int]:
    """For each item of a rising order, the index at which its pool starts.

    Shares are compared as whole numbers, so no rounding decides about a pool.
    """
    pools: list[tuple[int, int, int]] = []
    for start, (p, n) in enumerate(zip(map(int, positives), map(int, rows))):
        while pools and pools[-1][1] * n >= p * pools[-1][2]:
            start, before_p, before_n = pools.pop()
            p, n = p + before_p, n + before_n
        pools.append((start, p, n))
    ends = [start for start, _, _ in pools[1:]] + [len(rows)]
    return [start for (start, _, _), end in zip(pools, ends) for _ in range(end - start)]


def _pooled(df: DataFrame, part: Sequence[str], order: str, out: str) -> DataFrame:
    """Adds ``out``: the lowest ``order`` of the pool that a row belongs to within its part."""
    def pool(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, ignore_index=True)
        starts = pool_starts(rows["pos"].tolist(), (rows["pos"] + rows["neg"]).tolist())
        return rows.assign(**{out: rows[order].to_numpy()[starts]})

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.groupBy(*part).applyInPandas(pool, f"{types}, `{out}` double")


def calibrated(counts: DataFrame, group_cols: Sequence[str], score: str, ranges: int | None = None) -> DataFrame:
    """Adds ``probability`` to one row per (group, distinct score) with its ``pos`` and ``neg`` records.

    Probabilities never fall as the score rises and have the least squared distance to the labels.
    """
    groups = list(group_cols)
    checkpoint_dir(counts.sparkSession)
    ranged = with_value_range(counts, groups, score, ranges or ranges_for(counts.count()))
    local = _pooled(ranged, [*groups, "_range"], score, "_low").checkpoint()
    pools = local.groupBy(*groups, "_low").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    whole = _pooled(pools, groups, "_low", "_pool")
    shares = whole.groupBy(*groups, "_pool").agg(
        null_ratio(F.sum("pos"), F.sum("pos") + F.sum("neg")).alias("probability"))
    lookup = whole.join(shares, [*groups, "_pool"]).select(*groups, "_low", "probability")
    return local.join(lookup, [*groups, "_low"]).drop("_low", "_range")
