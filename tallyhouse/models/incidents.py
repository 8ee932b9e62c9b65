"""Anomaly detection and source attribution for request rate, latency and consumer lag.

Each signal's baseline and standard deviation are estimated from quantiles of its per-minute values
on a log scale, so incidents do not bias them. An incident is a run of minutes far from the
baseline. It is attributed to every instance or partition that deviated from its own baseline.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.histograms import LATENCY_BOUNDS, histogram_quantile
from tallyhouse.functions.times import (
    MINUTE,
    floor_time,
    to_micros,
    seconds_between,
    shift_time,
)
from tallyhouse.operators.offsets import LAG_SERIES_KEY, compute_lag_readings
from tallyhouse.operators.requests import COUNTER_SERIES_KEY, SLOW_SECONDS
from tallyhouse.operators.scrapes import (
    counter_increases,
    histogram_increases,
    sum_buckets,
)
from tallyhouse.operators.sequences import find_runs
from tallyhouse.workspace import materialize


@dataclass(frozen=True)
class Signal:
    """A monitored metric. ``calm`` holds the low, central and high quantiles of its baseline.

    Changes smaller than ``min_change``, in the signal's unit, are never reported.
    """

    name: str
    calm: tuple[float, float, float]
    min_change: float
    may_drop: bool = False


# Incidents only increase latency and lag, so their baselines use lower quantiles.
SIGNALS = (
    Signal("request_rate", (0.25, 0.5, 0.75), min_change=1.0, may_drop=True),
    Signal("latency_p95", (0.1, 0.25, 0.4), min_change=0.1),
    Signal("consumer_lag", (0.1, 0.25, 0.4), min_change=1000.0),
)

_MIN_LOG_SPREAD = 0.1
_MINUTE_KEY = ["signal", "minute"]


def _aggregate_source_minutes(
    counters: DataFrame, latencies: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Compute each source's per-minute contribution: requests per second, slow requests or lag."""
    minute = floor_time("scraped_at", MINUTE).alias("minute")
    instance = F.col("api_instance").alias("source")
    elapsed = F.sum(seconds_between("previous.scraped_at", "scraped_at"))
    rates = (
        counter_increases(counters)
        .groupBy(minute, *COUNTER_SERIES_KEY)
        .agg((F.sum("increase") / elapsed).alias("part"))
        .groupBy(F.lit("request_rate").alias("signal"), "minute", instance)
        .agg(F.sum("part").alias("part"))
    )
    slow_count = F.element_at("increase", -1) - F.get(
        "increase", LATENCY_BOUNDS.index(SLOW_SECONDS)
    )
    histograms = (
        histogram_increases(latencies)
        .groupBy(F.lit("latency_p95").alias("signal"), minute, instance)
        .agg(sum_buckets().alias("increase"))
        .withColumn("part", slow_count)
    )
    partition = F.concat_ws("/", *LAG_SERIES_KEY).alias("source")
    lags = (
        compute_lag_readings(offsets)
        .groupBy(F.lit("consumer_lag").alias("signal"), minute, partition)
        .agg(F.avg("lag").alias("part"))
    )
    return rates.unionByName(lags).unionByName(histograms, allowMissingColumns=True)


def _select_by_signal(values: Sequence[Column]) -> Column:
    return F.coalesce(
        *[F.when(F.col("signal") == s.name, v) for s, v in zip(SIGNALS, values)]
    )


def _estimate_log_stddev(values: Sequence[float], quantiles: Sequence[float]) -> float:
    """Estimate log-scale stddev from the closest two quantiles; incidents may bias the third."""
    points = [
        (NormalDist().inv_cdf(q), math.log(value))
        for q, value in zip(quantiles, values)
    ]
    slopes = [(y1 - y0) / (x1 - x0) for (x0, y0), (x1, y1) in pairwise(points)]
    return max(min(slopes), _MIN_LOG_SPREAD)


def _with_z_scores(minute_metrics: DataFrame) -> DataFrame:
    """Add the baseline (``normal``) and the signed z-score relative to it (``score``)."""
    signal_quantiles = minute_metrics.agg(
        *[
            F.percentile_approx(
                F.when(F.col("signal") == s.name, F.col("value")), list(s.calm)
            )
            for s in SIGNALS
        ]
    ).first()
    baselines, scores = [], []
    for signal, quantiles in zip(SIGNALS, signal_quantiles):
        low, baseline, high = quantiles or (0.0, 0.0, 0.0)
        epsilon = signal.min_change / 100
        log_ratio = F.log(
            (F.greatest("value", F.lit(0.0)) + epsilon) / (max(baseline, 0) + epsilon)
        )
        log_stddev = _estimate_log_stddev(
            [max(value, 0) + epsilon for value in (low, baseline, high)], signal.calm
        )
        change = F.col("value") - baseline
        is_significant = (
            F.abs(change) if signal.may_drop else change
        ) >= signal.min_change
        baselines.append(F.lit(baseline))
        scores.append(F.when(is_significant, log_ratio / log_stddev))
    return minute_metrics.withColumns(
        {"normal": _select_by_signal(baselines), "score": _select_by_signal(scores)}
    )


def _attribute_to_sources(
    incidents: DataFrame, contributions: DataFrame, min_score: float
) -> DataFrame:
    """Rank sources by mean change. Include the prior minute to catch any that stopped reporting."""

    def estimate_source_stddev(signal: Signal) -> Column:
        z_low, _, z_high = map(NormalDist().inv_cdf, signal.calm)
        return (F.col("band")[2] - F.col("band")[0]) / (z_high - z_low)

    quantiles = _select_by_signal(
        [F.percentile_approx("part", list(s.calm)) for s in SIGNALS]
    )
    baseline = F.col("band")[1]
    stddev = F.greatest(
        _select_by_signal(list(map(estimate_source_stddev, SIGNALS))),
        _MIN_LOG_SPREAD * baseline,
    )
    source_baselines = (
        contributions.groupBy("signal", "source")
        .agg(quantiles.alias("band"))
        .select("signal", "source", baseline.alias("usual"), stddev.alias("spread"))
    )
    step = F.lit(to_micros(MINUTE))
    minute_starts = F.sequence(
        F.unix_micros("started_at") - step, F.unix_micros("ended_at") - 1, step
    )
    incident_total = F.sum(
        F.when(F.col("minute") >= F.col("started_at"), F.col("part")).otherwise(0.0)
    )
    duration_minutes = (
        seconds_between("started_at", "ended_at") / MINUTE.total_seconds()
    )
    changes = (
        incidents.withColumn(
            "minute", F.explode(F.transform(minute_starts, F.timestamp_micros))
        )
        .join(contributions, _MINUTE_KEY)
        .groupBy(*incidents.columns, "source")
        .agg((incident_total / duration_minutes).alias("mean_part"))
        .join(source_baselines, ["signal", "source"])
        .withColumn("source_change", F.col("mean_part") - F.col("usual"))
    )
    impact = F.col("source_change") * F.signum("peak_score")
    incident_window = Window.partitionBy("signal", "started_at")
    rank = F.row_number().over(incident_window.orderBy(impact.desc(), "source"))
    share = F.try_divide(
        impact, F.sum(F.greatest(impact, F.lit(0))).over(incident_window)
    )
    return (
        changes.withColumns({"source_share": share, "leads": rank == 1})
        .filter(F.col("leads") | (impact > min_score * F.col("spread")))
        .withColumn("source_rank", rank)
        .select(
            *incidents.columns, "source_rank", "source", "source_change", "source_share"
        )
    )


def detect_incidents(
    counters: DataFrame,
    latencies: DataFrame,
    offsets: DataFrame,
    min_score: float = 4.0,
    min_duration: timedelta = 2 * MINUTE,
    min_source_score: float = 2.0,
) -> DataFrame:
    """Return one row per incident and contributing source, with the source's share of the change.

    The top-ranked source is always included. Others are included if they moved in the incident's
    direction by more than ``min_source_score`` of their own standard deviations.
    """
    contributions = materialize(
        _aggregate_source_minutes(counters, latencies, offsets), "source-minutes"
    )
    p95 = histogram_quantile(F.col("increase"), 0.95, LATENCY_BOUNDS)
    value = F.when(F.col("signal") == "latency_p95", p95).otherwise(F.col("total"))
    minute_metrics = (
        contributions.groupBy(_MINUTE_KEY)
        .agg(F.sum("part").alias("total"), sum_buckets().alias("increase"))
        .withColumn("value", value)
    )
    score = F.col("score")
    direction = F.when(score >= min_score, "high").when(score <= -min_score, "low")
    peak = {"peak": F.struct(F.abs(score).alias("size"), "score", "value", "normal")}
    incidents = (
        find_runs(
            _with_z_scores(minute_metrics),
            ["signal"],
            "minute",
            direction,
            peak,
            step=MINUTE,
        )
        .select(
            "signal",
            F.col("first_at").alias("started_at"),
            shift_time("last_at", MINUTE).alias("ended_at"),
            F.col("state").alias("direction"),
            F.col("peak.normal").alias("normal_value"),
            F.col("peak.value").alias("peak_value"),
            F.col("peak.score").alias("peak_score"),
        )
        .filter(
            seconds_between("started_at", "ended_at") >= min_duration.total_seconds()
        )
    )
    return _attribute_to_sources(incidents, contributions, min_source_score)
