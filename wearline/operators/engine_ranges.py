"""Remaining life and rolling features by range of cycles, however long an engine has run.

Readings are dealt to tasks by engine and range of cycles, so the hottest engine costs no
task more than any other. Two small tables make the ranges one engine again: one row per
range with the engine's last cycle, and the readings at the edges of ranges, from which the
first few frames of a later range are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import capped
from wearline.spec import DEFAULT_SPEC, TelemetrySpec

#: Range of readings without a cycle, which come first in their engine's order.
NO_CYCLE = -(1 << 62)


def _ranged(feed: DataFrame, spec: TelemetrySpec) -> DataFrame:
    return feed.withColumn("_range", F.coalesce(F.floor(F.col(spec.cycle) / spec.range_cycles), F.lit(NO_CYCLE)))


def dealt_readings(feed: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per reading id, dealt by engine and ``_range``; copies of a reading share both."""
    place = [*spec.keys, "_range"]
    return _ranged(feed, spec).repartition(*place).dropDuplicates([*place, spec.reading_id])


def engine_ranges(feed: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, engines: DataFrame | None = None) -> DataFrame:
    """One row per engine and range: the engine's ``max_cycle``, its ``_first`` range and how many it has.

    Tasks combine their readings before anything is exchanged. Columns of ``engines``, a table
    with one row per engine, follow; engines that it lacks are left out.
    """
    each = _ranged(feed, spec).groupBy(*spec.keys, "_range").agg(F.max(spec.cycle).alias("_last"))
    engine = Window.partitionBy(*spec.keys)
    whole = each.select(*spec.keys, "_range", F.max("_last").over(engine).alias("max_cycle"),
                        F.min("_range").over(engine).alias("_first"), F.count(F.lit(1)).over(engine).alias("_ranges"))
    return whole if engines is None else whole.join(engines, list(spec.keys))


def lifespan_mart(feed: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Failure cycle, linear and capped remaining life of every reading, with ten degradation sensors.

    An engine fails at its last delivered cycle, where the remaining life is 0.
    """
    id_cols = [spec.reading_id] if spec.reading_id not in spec.keys else []
    linear = F.col("max_cycle") - F.col(spec.cycle)
    rows = dealt_readings(feed, spec).join(engine_ranges(feed, spec), [*spec.keys, "_range"])
    return rows.select(*id_cols, *spec.keys, spec.cycle, "max_cycle", linear.alias("linear_rul"),
                       capped(linear, spec.rul_cap).alias("piecewise_rul"), *spec.mart_sensors)


def feature_table(feed: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, engines: DataFrame | None = None) -> DataFrame:
    """Capped remaining life, raw sensors and rolling features of every reading, one row per reading id.

    Frames hold this reading and up to n - 1 earlier ones, counted in rows, not cycles. NULL
    readings are skipped; a mean of no values is NULL and a deviation of fewer than two values
    is NULL. Columns of ``engines`` (one row per engine) follow.
    """
    keys, before = list(spec.keys), spec.frame_rows - 1
    id_cols = [spec.reading_id] if spec.reading_id not in spec.keys else []
    raw = [name for name in spec.features if name not in {n for n, _, _ in spec.rolling}]
    sources = list(dict.fromkeys([*raw, *(source for _, source, _ in spec.rolling)]))
    needed = list(dict.fromkeys([*id_cols, *keys, *spec.order, spec.cycle, *sources]))
    rows, ranges = dealt_readings(feed.select(*needed), spec), engine_ranges(feed, spec, engines)
    stats = {"mean": F.avg, "stddev": F.stddev_samp}

    def rolling(part: list[str]) -> dict:
        frame = Window.partitionBy(*part).orderBy(*spec.order).rowsBetween(-before, Window.currentRow)
        return {name: stats[stat](F.col(source)).over(frame) for name, source, stat in spec.rolling}

    range_rows = Window.partitionBy(*keys, "_range")
    nth = F.row_number().over(range_rows.orderBy(*spec.order))
    opens = (F.col("_range") != F.col("_first")) & (F.col("_nth") <= before)
    within = rows.withColumns({"_nth": nth, **rolling([*keys, "_range"])}).join(ranges, [*keys, "_range"]).where(~opens)
    # Only engines with several ranges get here; usually there are none, and the branch is dropped at run time.
    split = rows.join(ranges.where("_ranges > 1"), [*keys, "_range"]).withColumns(
        {"_nth": nth, "_size": F.count(F.lit(1)).over(range_rows)})
    edges = split.where((F.col("_nth") <= before) | (F.col("_nth") > F.col("_size") - before))
    across = edges.withColumns(rolling(keys)).where(opens)

    target = capped(F.col("max_cycle") - F.col(spec.cycle), spec.rul_cap).alias("target_rul")
    more = [] if engines is None else [c for c in engines.columns if c not in keys]
    columns = [*id_cols, *keys, spec.cycle, target, *raw, *(name for name, _, _ in spec.rolling), *more]
    return within.select(*columns).unionByName(across.select(*columns))
