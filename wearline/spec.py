"""Names and constants of the run-to-failure telemetry model.

Every operator takes its column names and constants from a ``TelemetrySpec`` so that
a fleet with other horizons, caps or bucket edges needs no code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Positional fields of a raw log line: engine id, cycle, 3 settings, 21 sensors.
RAW_FIELDS: tuple[str, ...] = (
    "id", "cycle", "op_setting_1", "op_setting_2", "op_setting_3",
    *(f"sensor_{i}" for i in range(1, 22)),
)

# Physical names of the 26 raw fields, in raw order (staging and fact columns).
PHYSICAL_FIELDS: tuple[str, ...] = (
    "engine_id", "cycle",
    "altitude_setting", "mach_number_setting", "throttle_resolver_angle",
    "fan_inlet_temp", "lpc_outlet_temp", "hpc_outlet_temp", "lpt_outlet_temp",
    "fan_inlet_pressure", "bypass_duct_pressure", "hpc_outlet_pressure",
    "physical_fan_speed", "physical_core_speed", "engine_pressure_ratio",
    "static_pressure_hpc_outlet", "ratio_fuel_flow_ps30", "corrected_fan_speed",
    "corrected_core_speed", "bypass_ratio", "burner_fuel_air_ratio", "bleed_enthalpy",
    "demanded_fan_speed", "demanded_corrected_fan_speed", "hpt_coolant_bleed",
    "lpt_coolant_bleed",
)

SETTINGS: tuple[str, ...] = PHYSICAL_FIELDS[2:5]
SENSORS: tuple[str, ...] = PHYSICAL_FIELDS[5:]
MEASURES: tuple[str, ...] = SETTINGS + SENSORS

# The ten degradation sensors carried into the lifespan mart.
MART_SENSORS: tuple[str, ...] = (
    "hpc_outlet_temp", "lpt_outlet_temp", "bypass_duct_pressure", "physical_core_speed",
    "static_pressure_hpc_outlet", "ratio_fuel_flow_ps30", "bypass_ratio", "bleed_enthalpy",
    "hpt_coolant_bleed", "lpt_coolant_bleed",
)

# Rolling features: (output name, input sensor, statistic).
ROLLING_FEATURES: tuple[tuple[str, str, str], ...] = (
    ("hpc_temp_ma_5", "hpc_outlet_temp", "mean"),
    ("core_speed_ma_5", "physical_core_speed", "mean"),
    ("bypass_ratio_ma_5", "bypass_ratio", "mean"),
    ("hpc_temp_std_5", "hpc_outlet_temp", "stddev"),
    ("core_speed_std_5", "physical_core_speed", "stddev"),
)

RAW_FEATURE_SENSORS: tuple[str, ...] = ("hpc_outlet_temp", "physical_core_speed", "bypass_ratio")

# The eight model features, in model order.
MODEL_FEATURES: tuple[str, ...] = RAW_FEATURE_SENSORS + tuple(n for n, _, _ in ROLLING_FEATURES)

# Features filled with 0.0 when missing (deviations); the others take the training mean.
ZERO_FILLED_FEATURES: tuple[str, ...] = ("hpc_temp_std_5", "core_speed_std_5")

# Load pattern for staged train logs; the whole path must match, case-sensitively.
TRAIN_FILE_PATTERN = r".*train_FD.*\.txt\.gz"
TEST_FILE_PATTERN = r".*test_FD.*\.txt\.gz"

# Tandem targets: label name -> horizon in cycles.
TARGETS: tuple[tuple[str, int], ...] = (("early_warning", 50), ("critical_action", 15))

# Registered model name of each tandem target.
MODEL_NAMES: dict[str, str] = {
    "early_warning": "TURBOFAN_EARLY_WARNING",
    "critical_action": "TURBOFAN_CRITICAL_ACTION",
}

REMAINING_LIFE_MODEL = "TURBOFAN_REMAINING_LIFE"

# Maintenance decision of each (early_warning, critical_action) pair.
DECISIONS: tuple[tuple[int, int, str], ...] = (
    (0, 0, "normal"),
    (1, 0, "schedule_maintenance"),
    (1, 1, "immediate_action"),
    (0, 1, "anomaly"),
)

# Lifespan buckets: right-closed intervals (lower, upper] with their names.
LIFESPAN_BUCKETS: tuple[tuple[int, int, str], ...] = (
    (0, 200, "short"),
    (200, 300, "medium"),
    (300, 400, "long"),
    (400, 600, "very_long"),
)


@dataclass(frozen=True)
class TelemetrySpec:
    """What the telemetry jobs hard-code, as parameters with the usual values."""

    keys: tuple[str, ...] = ("source", "engine_id")
    order: tuple[str, ...] = ("cycle", "reading_id")
    cycle: str = "cycle"
    reading_id: str = "reading_id"
    rul_cap: int = 130
    frame_rows: int = 5
    range_cycles: int = 1000
    targets: tuple[tuple[str, int], ...] = TARGETS
    buckets: tuple[tuple[int, int, str], ...] = LIFESPAN_BUCKETS
    test_share: float = 0.2
    seed: int = 42
    features: tuple[str, ...] = MODEL_FEATURES
    zero_filled: tuple[str, ...] = ZERO_FILLED_FEATURES
    mart_sensors: tuple[str, ...] = MART_SENSORS
    rolling: tuple[tuple[str, str, str], ...] = field(default=ROLLING_FEATURES)

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.targets)

    def horizon(self, label: str) -> int:
        return dict(self.targets)[label]


DEFAULT_SPEC = TelemetrySpec()

# Staged logs have no reading id: a line is identified by its file and line number.
STAGED_SPEC = TelemetrySpec(order=("cycle", "line_no"), reading_id="line_no")
