"""Names, categories and limits shared by every operator."""

from __future__ import annotations

# Sensor columns of the telemetry table, in feature order.
SENSORS = ("volt", "rotate", "pressure", "vibration")

# Inclusive physical guard range of each sensor: (low, high).
GUARD_RANGES = {
    "volt": (90.0, 270.0),
    "rotate": (100.0, 800.0),
    "pressure": (40.0, 200.0),
    "vibration": (0.0, 100.0),
}

# Known event labels after trimming and lower-casing.
ERROR_TYPES = ("error1", "error2", "error3", "error4", "error5")
COMPONENTS = ("comp1", "comp2", "comp3", "comp4")

# Rolling statistics per sensor, in feature order.
SENSOR_STATS = ("min", "max", "mean", "std", "range", "rstd")

KEY = ("machineID", "datetime")

# Default feature window and label horizon, in rows (14 days of hourly readings).
DEFAULT_WINDOW = 336

# Decision threshold used when a request gives none.
DEFAULT_THRESHOLD = 0.393

# Messages returned with a failure call.
MESSAGE_FAIL = "It will probably fail in the next 14 days."
MESSAGE_OK = "It is unlikely to fail in the next 14 days."

ERROR_COLUMNS = tuple(f"error_{e}" for e in ERROR_TYPES)
MAINT_COLUMNS = tuple(f"maint_{c}" for c in COMPONENTS)

TIMELINE_COLUMNS = (
    "machineID", "datetime", *SENSORS, "failure_event", "failure",
    *ERROR_COLUMNS, "error_count", *MAINT_COLUMNS, "maint_count", "model", "age",
)


def window_suffix(window: int) -> str:
    """Suffix of rolling feature names: days when the window divides by 24, else hours."""
    return f"{window // 24}d" if window % 24 == 0 else f"{window}h"


def sensor_feature_names(window: int = DEFAULT_WINDOW, sensors=SENSORS) -> list[str]:
    sfx = window_suffix(window)
    return [f"{s}_{stat}_{sfx}" for s in sensors for stat in SENSOR_STATS]


def feature_names(window: int = DEFAULT_WINDOW, sensors=SENSORS) -> list[str]:
    """The 29 model features in their fixed order (the order decides VIF ties)."""
    sfx = window_suffix(window)
    return sensor_feature_names(window, sensors) + [
        f"error_count_{sfx}", f"maint_count_{sfx}", "age_days", "past_failures",
        f"error_per_maint_{sfx}",
    ]


def label_name(window: int = DEFAULT_WINDOW) -> str:
    return f"fail_next_{window_suffix(window)}"
