"""Alerts on sustained threshold breaches. A missing or null sample resets the pending period."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.ticks import TICK
from tallyhouse.functions.times import MINUTE, shift_time
from tallyhouse.operators.requests import SLOW_SECONDS
from tallyhouse.operators.sequences import find_runs, with_preceding_sums


@dataclass(frozen=True)
class Alert:
    """Fires once ``metric``, sampled every ``step``, has been above ``threshold`` for ``hold``."""

    metric: str
    threshold: float
    hold: timedelta = 5 * MINUTE
    step: timedelta = TICK
    severity: str = "warning"

    @property
    def is_breached(self) -> Column:
        return F.col(self.metric) > self.threshold


# Built-in alert rules: consumer lag above 10,000 messages, and high query service latency.
LAG_ALERT = Alert("total_lag", 10_000)
LATENCY_ALERT = Alert("p95_seconds", SLOW_SECONDS)


def find_firing_periods(
    series: DataFrame, alert: Alert, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per breach that lasted long enough to fire, whether resolved or ongoing."""
    breach = F.when(alert.is_breached, True)
    runs = find_runs(
        series, keys, "tick", breach, {"peak": F.col(alert.metric)}, alert.step
    )
    return runs.select(
        *keys,
        F.col("first_at").alias("pending_at"),
        shift_time("first_at", alert.hold).alias("fired_at"),
        F.col("last_at").alias("last_tick"),
        "peak",
        F.lit(alert.severity).alias("severity"),
    ).filter(F.col("fired_at") <= F.col("last_tick"))


def with_alert_states(series: DataFrame, alerts: Mapping[str, Alert]) -> DataFrame:
    """Add a column per alert with its state at each tick: inactive, pending or firing."""
    for name, alert in alerts.items():
        breaches = {name: alert.is_breached.cast("int")}
        is_sustained = F.col(name) == alert.hold // alert.step
        state = F.when(alert.is_breached & is_sustained, "firing").when(
            alert.is_breached, "pending"
        )
        series = with_preceding_sums(
            series, [], "tick", alert.hold, **breaches
        ).withColumn(name, state.otherwise("inactive"))
    return series


def build_dashboard(rate: DataFrame, latency: DataFrame, lag: DataFrame) -> DataFrame:
    """Combine request rate, p95 latency, consumer lag and both alert states on one timeline."""
    metric_columns = ("requests_per_second", "p95_seconds", "total_lag")
    combined = rate.unionByName(latency, allowMissingColumns=True).unionByName(
        lag, allowMissingColumns=True
    )
    timeline = combined.groupBy("tick").agg(
        *[F.max(name).alias(name) for name in metric_columns]
    )
    return with_alert_states(
        timeline, {"latency_state": LATENCY_ALERT, "lag_state": LAG_ALERT}
    )


def find_payment_outages(
    minute_metrics: DataFrame,
    min_success_rate: float = 10.0,
    hold: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Find periods with payment success below ``min_success_rate`` percent for at least ``hold``."""
    rates = minute_metrics.filter(F.col("metric_name") == "payment_success_rate")
    breach = F.when(F.col("metric_value") < min_success_rate, True)
    peaks = {"peak_failure_rate": 100 - F.col("metric_value")}
    return (
        find_runs(rates, [], "window_start", breach, peaks, step=MINUTE)
        .select(
            F.col("first_at").alias("pending_at"),
            shift_time("first_at", hold).alias("fired_at"),
            F.col("last_at").alias("last_minute"),
            "peak_failure_rate",
        )
        .filter(F.col("fired_at") <= F.col("last_minute"))
    )
