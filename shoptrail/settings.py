"""Load job settings, and defaults shared with the reports."""

from dataclasses import dataclass
from datetime import timedelta

SESSION_GAP = timedelta(minutes=30)
LOOKBACK_DAYS = 7
COMPRESSION = "snappy"

LAYERS = ("bronze", "silver", "gold")
MICROS_PER_UNIT = {"microseconds": 1, "milliseconds": 1_000, "seconds": 1_000_000}


@dataclass(frozen=True)
class Settings:
    """Configuration for loading messages through the bronze, silver and gold layers.

    Attributes:
        target_layer: The last layer to write.
        session_gap: The maximum inactivity gap within a session. ``None`` uses the store's gap, or else 30 minutes.
        epoch_unit: The unit in which clients send ``event_timestamp``. It is never inferred from the value.
        export: Whether to refresh the exports of the written layers at the end of a batch run.
        compression: The Parquet compression codec for exports.
    """

    target_layer: str = "gold"
    session_gap: timedelta | None = None
    epoch_unit: str = "microseconds"
    export: bool = True
    compression: str = COMPRESSION

    def __post_init__(self) -> None:
        if self.target_layer not in LAYERS:
            raise ValueError(
                f"target_layer must be one of {LAYERS}, not {self.target_layer!r}"
            )
        if self.epoch_unit not in MICROS_PER_UNIT:
            raise ValueError(
                f"epoch_unit must be one of {tuple(MICROS_PER_UNIT)}, not {self.epoch_unit!r}"
            )
        if self.session_gap is not None and self.session_gap <= timedelta(0):
            raise ValueError(f"session_gap must be positive, not {self.session_gap}")

    def reaches(self, layer: str) -> bool:
        """Return whether a run with these settings writes ``layer``."""
        return LAYERS.index(layer) <= LAYERS.index(self.target_layer)


DEFAULT_SETTINGS = Settings()
