"""Day-ahead forecast of hourly order volume per region.

Daily seasonality is estimated across all regions and allocated by each region's share of orders, so
small regions benefit from the data of large ones. The full history is used, with weights that decay
exponentially with age.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.predicates import has_text
from tallyhouse.functions.times import HOUR, seconds_between, shift_time
from tallyhouse.workspace import materialize

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7


def _compute_hourly_medians(history: DataFrame) -> DataFrame:
    """Compute weighted median ``orders`` per hour, for all days and the same weekday (``alike``).

    The median is robust to flash sales. A day's weight decays with age and grows with its active
    hours, so a day with only a few late events has little influence. ``evidence`` is the total
    weight of the orders across those days.
    """
    orders_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "orders")))
    hour_weight = F.log1p("orders") * F.col("weight") / F.col("orders")
    weekday_flags = F.when(
        F.col("day") % _DAYS_PER_WEEK == 0, F.lit([False, True])
    ).otherwise(F.lit([False]))
    grid = (
        history.groupBy("day", "hour")
        .agg(F.sum("orders").alias("orders"), F.sum("weight").alias("weight"))
        .groupBy("day")
        .agg(
            orders_by_hour.alias("by_hour"),
            F.sum("weight").alias("weight"),
            F.sum(hour_weight).alias("say"),
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1))))
        .withColumn("orders", F.coalesce(F.try_element_at("by_hour", "hour"), F.lit(0)))
        .withColumn("alike", F.explode(weekday_flags))
    )
    window = Window.partitionBy("alike", "hour")
    is_upper_half = 2 * F.sum("say").over(window.orderBy("orders")) >= F.sum(
        "say"
    ).over(window)
    return (
        grid.withColumns(
            {"evidence": F.sum("weight").over(window), "upper": is_upper_half}
        )
        .filter("upper")
        .groupBy("alike", "hour")
        .agg(F.min("orders").alias("orders"), F.max("evidence").alias("evidence"))
    )


def _estimate_daily_seasonality(history: DataFrame) -> list[float]:
    """Estimate the expected orders per hour, smoothed over adjacent hours.

    One full day of same-weekday history gets about the same weight as the all-days profile.
    """
    medians = {False: [0] * _HOURS_PER_DAY, True: [0] * _HOURS_PER_DAY}
    total_weights = {False: 0.0, True: 0.0}
    for is_same_weekday, hour, orders, weight in _compute_hourly_medians(
        history
    ).collect():
        medians[is_same_weekday][hour], total_weights[is_same_weekday] = orders, weight
    weekday_weight = total_weights[True] and total_weights[True] / (
        total_weights[True] + sum(medians[False])
    )
    profile = [
        (1 - weekday_weight) * overall + weekday_weight * weekday
        for overall, weekday in zip(*medians.values())
    ]
    return [
        (profile[i - 1] + 2 * profile[i] + profile[(i + 1) % _HOURS_PER_DAY]) / 4
        for i in range(_HOURS_PER_DAY)
    ]


def forecast_orders(
    orders: DataFrame,
    cutoff: datetime,
    active_days: int = 3,
    half_life_days: float = 28,
) -> DataFrame:
    """Return predicted and actual orders per recently active region for 24 hours from ``cutoff``."""
    hour_offset = F.floor(
        seconds_between(F.lit(cutoff), "event_time") / HOUR.total_seconds()
    )
    day = F.floor(hour_offset / _HOURS_PER_DAY)
    hour = F.pmod(hour_offset, F.lit(_HOURS_PER_DAY)).cast("int")
    hourly = materialize(
        orders.filter(has_text("region") & (day <= 0))
        .groupBy("region", day.alias("day"), hour.alias("hour"))
        .agg(F.count("*").alias("orders")),
        "hourly-orders",
    )
    weight = F.col("orders") * F.pow(F.lit(2.0), F.col("day") / half_life_days)
    history = hourly.filter(F.col("day") < 0).withColumn("weight", weight)
    share = F.col("weight") / history.agg(F.sum("weight")).scalar()
    seasonality = F.posexplode(F.lit(_estimate_daily_seasonality(history))).alias(
        "hour", "expected"
    )
    predictions = (
        history.groupBy("region")
        .agg(F.sum("weight").alias("weight"), F.max("day").alias("last_day"))
        .filter(F.col("last_day") >= -active_days)
        .select("region", share.alias("share"), seasonality)
    )
    return predictions.join(
        hourly.filter(F.col("day") == 0), ["region", "hour"], "left"
    ).select(
        "region",
        shift_time(F.lit(cutoff), HOUR, F.col("hour")).alias("hour_start"),
        F.coalesce("orders", F.lit(0)).alias("actual_orders"),
        (F.col("share") * F.col("expected")).alias("predicted_orders"),
    )
