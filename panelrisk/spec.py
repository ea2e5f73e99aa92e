"""Names and constants that describe the window data model.

A *window* is one row per (athlete, anchor day) holding the seven days
before the anchor, day ``anchor - 7 + k`` in columns ``<metric>_k``.
A *daily panel* is one row per (athlete, day) with the ten metrics and a
label.  Every operator in the package is written against these names.
"""

from __future__ import annotations

from dataclasses import dataclass

# The ten daily training metrics, in table column order.
METRICS: tuple[str, ...] = (
    "sessions",
    "total_km",
    "km_z3_z4",
    "km_z5_t1_t2",
    "km_sprinting",
    "strength_training",
    "hours_alternative",
    "exertion",
    "training_success",
    "recovery",
)

WINDOW_DAYS = 7

# Day number d is this UTC instant plus d days.
DAY_ZERO = "2019-01-01"
DAY_ZERO_MICROS = 1_546_300_800 * 1_000_000
MICROS_PER_DAY = 86_400 * 1_000_000


@dataclass(frozen=True)
class PanelSpec:
    """Column naming of a window table and its daily panel."""

    entity: str = "athlete_id"
    anchor: str = "anchor"
    time: str = "t"
    label: str = "injury"
    metrics: tuple[str, ...] = METRICS
    window: int = WINDOW_DAYS

    def wide_columns(self) -> list[str]:
        """Metric cells of a wide window, day-major: ``<metric>_<k>``."""
        return [f"{m}_{k}" for k in range(self.window) for m in self.metrics]

    @property
    def n_features(self) -> int:
        return self.window * len(self.metrics)


DEFAULT_SPEC = PanelSpec()
