"""Helpers for the 15-second ticks at which monitoring time series are evaluated."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.times import ceil_time, shift_time

TICK = timedelta(seconds=15)


def ceil_to_tick(timestamp_col: str) -> Column:
    """Round an event's timestamp up to the first tick at which the event is visible."""
    return ceil_time(timestamp_col, TICK).alias("tick")


def explode_window_ticks(duration: timedelta) -> Column:
    """Explode into every tick whose trailing window of ``duration`` contains the row's ``tick``."""
    if duration < TICK or duration % TICK:
        raise ValueError(f"a trailing window must be a multiple of {TICK}")
    ticks = [shift_time("tick", step * TICK) for step in range(duration // TICK)]
    return F.explode(F.array(*ticks))
