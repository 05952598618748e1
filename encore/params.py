"""Default parameters of the analyses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisParams:
    """Thresholds and windows shared by the batch and streaming jobs.

    The night window is a range of wall-clock hours, both ends inclusive:
    the defaults cover 00:00:00 to 04:59:59.
    """

    night_start: int = 0
    night_end: int = 4
    night_count_min: int = 10
    night_share_min: float = 0.20
    loyalty_min: float = 0.8
    top_night_owls: int = 20
    preview_rows: int = 10

    def __post_init__(self) -> None:
        check_night_window(self.night_start, self.night_end)


def check_night_window(start: int, end: int) -> None:
    """Reject a night window that is empty or outside the 24 hours of a day."""
    if not (0 <= start <= 23 and 0 <= end <= 23):
        raise ValueError(f"night hours must lie in 0..23, got {start}..{end}")
    if start > end:
        raise ValueError(
            f"night window start {start} is after its end {end}; "
            "windows that wrap past midnight are not supported"
        )


DEFAULTS = AnalysisParams()
