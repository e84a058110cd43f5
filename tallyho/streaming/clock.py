"""The event-time clock of a stream: the latest event time of earlier micro-batches.

Spark drops rows at or before its watermark, while a windowed job must count a row until
the clock has reached the end of its window plus the allowed lateness. So these jobs delay
the watermark by a horizon (window size plus lateness), which drops only rows that
are too late in any case, and add the horizon again to read the clock.
"""

from __future__ import annotations

from pyspark.sql.streaming.state import GroupState


def has_reached(state: GroupState, horizon_ms: int, time_ms: int) -> bool:
    """Whether the clock stands at ``time_ms`` or later; it has no time before the second batch."""
    watermark = state.getCurrentWatermarkMs()
    return watermark > 0 and watermark + horizon_ms >= time_ms


def wake_after(state: GroupState, horizon_ms: int, time_ms: int) -> None:
    """Call the state function again once the clock has passed ``time_ms``."""
    state.setTimeoutTimestamp(max(int(time_ms) - horizon_ms, state.getCurrentWatermarkMs(), 1))
