"""Compare UTC arithmetic and ISO 8601 serialization with Python across the full date range."""

from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import times
from tallyhouse.functions.ticks import TICK
from tests.support import make_dataframe, to_sorted_rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ANY_INSTANT = st.datetimes(
    datetime(1, 1, 2), datetime(9999, 12, 30), timezones=st.just(UTC)
)
NEAR_TICK_BOUNDARY = st.builds(
    lambda ticks, micros: EPOCH + ticks * TICK + micros * datetime.resolution,
    st.integers(-(10**9), 10**9),
    st.integers(-1, 1),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(instants=st.lists(ANY_INSTANT | NEAR_TICK_BOUNDARY, min_size=50, max_size=100))
def test_iso_format_dates_and_tick_rounding_use_utc(spark, instants):
    iso_col = times.format_iso_time("time")
    actual_df = make_dataframe(
        spark, "time timestamp", [(instant,) for instant in instants]
    ).select(
        iso_col.alias("text"),
        (times.parse_iso_time(iso_col) == F.col("time")).alias("reads_back"),
        times.utc_date("time").alias("date"),
        times.floor_time("time", TICK).alias("floor"),
        times.ceil_time("time", TICK).alias("ceiling"),
    )
    assert to_sorted_rows(actual_df) == sorted(
        (
            instant.isoformat().replace("+00:00", "Z"),
            True,
            instant.date(),
            instant - (instant - EPOCH) % TICK,
            instant + (EPOCH - instant) % TICK,
        )
        for instant in instants
    )
