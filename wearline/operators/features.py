"""Rolling trend and volatility features, and the tandem targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.operators.life import engine_window
from wearline.spec import DEFAULT_SPEC, TelemetrySpec


def rolling_columns(spec: TelemetrySpec = DEFAULT_SPEC) -> list[Column]:
    """Trailing means and sample deviations over this row and up to n-1 earlier rows.

    Frames count rows, not cycles, so gaps in cycles do not shrink them. NULL readings are
    skipped; a mean of no values is NULL and a deviation of fewer than two values is NULL.
    """
    frame = engine_window(spec).rowsBetween(1 - spec.frame_rows, Window.currentRow)
    stats = {"mean": F.avg, "stddev": F.stddev_samp}
    return [stats[stat](F.col(src)).over(frame).alias(name) for name, src, stat in spec.rolling]


def rolling_features(readings: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, *more: Column) -> DataFrame:
    """Keys, cycle, the raw feature sensors and the rolling features; no life column.

    It needs no failure, so it serves engines still in service. Columns in ``more`` follow.
    """
    id_cols = [spec.reading_id] if spec.reading_id not in spec.keys else []
    raw = [name for name in spec.features if name not in {n for n, _, _ in spec.rolling}]
    return readings.select(*id_cols, *spec.keys, spec.cycle, *raw, *rolling_columns(spec), *more)


def with_targets(features: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC,
                 rul: str = "target_rul") -> DataFrame:
    """Adds one 0/1 integer label per horizon: failure within that many cycles."""
    out = features
    for label, horizon in spec.targets:
        out = out.withColumn(label, (F.col(rul) <= F.lit(horizon)).cast("int"))
    return out
