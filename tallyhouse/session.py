"""SparkSession creation and temporary configuration overrides.

The library's results do not depend on session settings such as time zone or ANSI mode; the
defaults here only improve performance and make displayed timestamps easier to read.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# Unlike the default INT96 encoding, TIMESTAMP_MICROS has statistics, so filters skip row groups.
PARQUET_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **PARQUET_MICROS_CONF,
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A few flows exceed the default of 100 entries, forcing recompilation in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_conf_lock = RLock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def scoped_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit."""
    with _conf_lock:
        previous_conf = {key: spark.conf.get(key, None) for key in conf}
        try:
            for key, value in conf.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
