"""Column expressions used inside the operators; all run JVM-side."""

from wearcast.functions.columns import (
    epoch_micros,
    finite_or_null,
    in_guard,
    normalize_label,
    ratio_or_zero,
    sigmoid,
)

__all__ = [
    "epoch_micros",
    "finite_or_null",
    "in_guard",
    "normalize_label",
    "ratio_or_zero",
    "sigmoid",
]
