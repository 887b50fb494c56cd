"""Rolling features of every reading as they were known when it arrived.

Readings that arrived later are passed over, and earlier ones take their place, however far
back they lie. Like the feature table, readings are dealt to tasks by engine and range of
cycles. A range gets from earlier ones of its engine only the readings that its frames can hold.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import capped
from wearline.operators.engine_ranges import dealt_readings, engine_ranges
from wearline.spec import DEFAULT_SPEC, TelemetrySpec


def known_frames(arrivals: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
    """For ordered readings, the positions of each one's frame (-1: none), itself first, and
    whether one of the ``before`` readings right before it arrived later."""
    n = len(arrivals)
    frames = np.full((n, before + 1), -1)
    frames[:, 0] = np.arange(n)
    found, late = np.ones(n, dtype=int), np.zeros(n, dtype=bool)
    open_rows, back = np.arange(n), 1
    while len(open_rows := open_rows[open_rows >= back]):
        known = arrivals[open_rows - back] <= arrivals[open_rows]
        if back <= before:
            late[open_rows[~known]] = True
        hits = open_rows[known]
        frames[hits, found[hits]] = hits - back
        found[hits] += 1
        open_rows, back = open_rows[found[open_rows] <= before], back + 1
    return frames, late


def needed_later(arrivals: np.ndarray, earliest: int, before: int) -> np.ndarray:
    """Which of a range's ordered readings a later range may need, whose readings arrive from ``earliest`` on.

    The last few count for telling whether a frame was revised. Any other is needed only if,
    by the time it is known, fewer than ``before`` readings after it are.
    """
    after: list[int] = []
    needed = np.zeros(len(arrivals), dtype=bool)
    for k in range(len(arrivals) - 1, -1, -1):
        needed[k] = len(after) < before or bisect_right(after, max(arrivals[k], earliest)) < before
        insort(after, arrivals[k])
    return needed


def _carried(rows: DataFrame, ranges: DataFrame, spec: TelemetrySpec, arrival: str) -> DataFrame:
    """Copies of readings for the later ranges of their engine. Most engines have one range and no copies."""
    keys, order, before = list(spec.keys), list(spec.order), spec.frame_rows - 1
    several = ranges.where("_ranges > 1").select(*keys, "_range", "max_cycle")
    following = Window.partitionBy(*keys).orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    ranged = rows.join(several.drop("max_cycle"), [*keys, "_range"])
    earliest = (ranged.groupBy(*keys, "_range").agg(F.min(arrival).alias("_min"))
                .withColumn("_earliest", F.min("_min").over(following)).where("_earliest is not null").drop("_min"))

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(order, ignore_index=True)
        return part[needed_later(part[arrival].to_numpy(), part["_earliest"].iloc[0], before)]

    last = ranged.join(earliest, [*keys, "_range"])
    chosen = last.groupBy(*keys, "_range").applyInPandas(choose, last.schema).drop("_earliest")
    later = several.withColumnRenamed("_range", "_later")
    return chosen.join(later, keys).where("_later > _range").drop("_range").withColumnRenamed("_later", "_range")


def known_features(feed: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, arrived: str = "ingested_at") -> DataFrame:
    """The feature table's columns over frames of readings that had arrived, and ``revised``: whether
    the feature table, which knows all readings, builds the frame from others."""
    keys, order, before = list(spec.keys), list(spec.order), spec.frame_rows - 1
    raw = [name for name in spec.features if name not in {n for n, _, _ in spec.rolling}]
    sources = list(dict.fromkeys([*raw, *(source for _, source, _ in spec.rolling)]))
    needed = list(dict.fromkeys([spec.reading_id, *keys, *order, spec.cycle, *sources]))
    rows = dealt_readings(feed.select(*needed, F.unix_micros(arrived).alias("_arrival")), spec)
    ranges = engine_ranges(feed, spec)
    own = rows.join(ranges.select(*keys, "_range", "max_cycle"), [*keys, "_range"]).withColumn("_own", F.lit(True))
    every = own.unionByName(_carried(rows, ranges, spec, "_arrival").withColumn("_own", F.lit(False)))

    def features(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(order, ignore_index=True)
        frames, late = known_frames(part["_arrival"].to_numpy(), before)
        out = {}
        for name, source, stat in spec.rolling:
            values = np.where(frames >= 0, part[source].to_numpy(dtype=float)[frames], np.nan)
            held = pd.DataFrame(values)
            out[name] = held.mean(axis=1) if stat == "mean" else held.std(axis=1, ddof=1)
        return part.assign(**out, revised=late)[part["_own"]][columns]

    columns = [*dict.fromkeys([spec.reading_id, *keys, spec.cycle]), "max_cycle", *raw,
               *(name for name, _, _ in spec.rolling), "revised"]
    kinds = {f.name: f.dataType.simpleString() for f in every.schema} | {"revised": "boolean"}
    built = every.groupBy(*keys, "_range").applyInPandas(
        features, ", ".join(f"`{c}` {kinds.get(c, 'double')}" for c in columns))
    target = capped(F.col("max_cycle") - F.col(spec.cycle), spec.rul_cap).alias("target_rul")
    return built.select(*[target if c == "max_cycle" else c for c in columns])
