"""Emit notifications when a consumer group's lag alert fires or resolves.

Late snapshots are never dropped, so readings are stored in tables rather than in expiring streaming
state. A micro-batch recomputes only the affected ticks and looks back only as far as the oldest
open alert. Every write is an upsert, so batch replays are idempotent and active alerts survive a
restart.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    MINUTE,
    to_micros,
    collect_epoch_micros,
    shift_time,
)
from tallyhouse.operators.alerts import LAG_ALERT, Alert, find_firing_periods
from tallyhouse.operators.offsets import (
    LAG_SERIES_KEY,
    compute_lag_readings,
    get_latest_readings,
)
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import TableSpec
from tallyhouse.streaming.flows import Flow, foreach_batch_writer
from tallyhouse.workspace import cached

LAG_READINGS = TableSpec(
    "lag_readings",
    {
        "tick": "timestamp",
        "consumer_group": "string",
        "topic": "string",
        "partition_id": "bigint",
        "scraped_at": "timestamp",
        "lag": "bigint",
    },
    key=("tick", *LAG_SERIES_KEY),
    dated_by="tick",
)
GROUP_LAG = TableSpec(
    "group_lag",
    {"tick": "timestamp", "consumer_group": "string", "total_lag": "bigint"},
    key=("tick", "consumer_group"),
    dated_by="tick",
)
LAG_CURSORS = TableSpec(
    "lag_cursors",
    {"consumer_group": "string", "open_from": "timestamp"},
    key=("consumer_group",),
)
LAG_NOTIFICATIONS = TableSpec(
    "lag_notices",
    {
        "consumer_group": "string",
        "pending_at": "timestamp",
        "notice": "string",
        "notified_at": "timestamp",
        "withdrawn": "boolean",
    },
    key=("consumer_group", "pending_at", "notice"),
    dated_by="pending_at",
)


class LagMonitor:
    """Writes each lag notification once its group's latest tick is more than ``settle`` past it.

    A snapshot that arrives after this grace period corrects the affected notifications by updating
    their timestamps or marking them as withdrawn. A group's cursor is the earliest start of a
    breach that may still need a notification.
    """

    def __init__(
        self,
        open_table: Callable[[TableSpec], KeyedTable],
        alert: Alert = LAG_ALERT,
        settle: timedelta = MINUTE,
    ) -> None:
        self._notices = open_table(LAG_NOTIFICATIONS)
        self._readings = open_table(LAG_READINGS)
        self._group_lag = open_table(GROUP_LAG)
        self._cursors = open_table(LAG_CURSORS)
        self._alert = alert
        self._settle = settle

    def notices(self) -> DataFrame:
        """Return the notifications that have not been withdrawn."""
        return self._notices.read().filter(~F.col("withdrawn")).drop("withdrawn")

    def flow(self, snapshots: DataFrame) -> Flow:
        return Flow("lag_notices", foreach_batch_writer(snapshots, self._absorb))

    def finish(self) -> None:
        """Flush notifications still within the grace period. Call after the input has ended."""
        cursors = self._cursors.read()
        if (
            since_micros := collect_epoch_micros(cursors, F.min("open_from"))
        ) is not None:
            with cached(self._periods(cursors, since_micros)) as periods:
                self._notify(
                    periods, since_micros, F.col("notified_at") <= F.col("newest")
                )

    def _absorb(self, snapshots: DataFrame) -> None:
        with cached(compute_lag_readings(snapshots)) as new_readings:
            if (
                min_tick_micros := collect_epoch_micros(new_readings, F.min("tick"))
            ) is not None:
                self._store(new_readings, min_tick_micros)
                with cached(self._rewound(new_readings)) as cursors:
                    self._advance(cursors)

    def _store(self, new_readings: DataFrame, min_tick_micros: int) -> None:
        group_keys = list(GROUP_LAG.key)
        existing = self._readings.read_since(min_tick_micros).join(
            new_readings, group_keys, "left_semi"
        )
        merged = get_latest_readings(new_readings.unionByName(existing))
        self._readings.upsert(merged)
        self._group_lag.upsert(
            merged.groupBy(group_keys).agg(F.sum("lag").alias("total_lag"))
        )

    def _rewound(self, new_readings: DataFrame) -> DataFrame:
        """Return the groups' cursors, rewound to the start of any breach new readings may affect.

        Past notifications are read only when late readings affect an already finalized range.
        """
        affected_groups = (
            new_readings.groupBy("consumer_group")
            .agg(shift_time(F.min("tick"), -self._alert.hold).alias("changed_from"))
            .join(self._cursors.read(), "consumer_group", "left")
        )
        starts = affected_groups.select(
            "consumer_group", F.least("open_from", "changed_from").alias("start")
        )
        late_groups = affected_groups.filter(F.col("changed_from") < F.col("open_from"))
        if not late_groups.isEmpty():
            past_notifications = self._notices.read().join(
                late_groups, "consumer_group"
            )
            reopened = past_notifications.filter(
                F.col("notified_at") >= F.col("changed_from")
            )
            starts = starts.union(reopened.select("consumer_group", "pending_at"))
        return starts.groupBy("consumer_group").agg(F.min("start").alias("open_from"))

    def _advance(self, cursors: DataFrame) -> None:
        """Write the notifications that are due, and only then advance the cursors."""
        hold, step = self._alert.hold, self._alert.step
        since_micros = collect_epoch_micros(cursors, F.min("open_from"))
        cutoff = shift_time("newest", -self._settle)
        with cached(self._periods(cursors, since_micros)) as periods:
            self._notify(periods, since_micros, F.col("notified_at") < cutoff)
            unresolved_start = F.when(
                shift_time("last_tick", step) >= cutoff, F.col("pending_at")
            )
            open_from = F.min(
                F.least(unresolved_start, shift_time(cutoff, -hold))
            ).alias("open_from")
            self._cursors.upsert(periods.groupBy("consumer_group").agg(open_from))

    def _periods(self, cursors: DataFrame, since_micros: int) -> DataFrame:
        """Return each group's ``newest`` tick and any firing periods from its cursor onward.

        The tick before the cursor is included to check whether a breach starts at the cursor or
        was already in progress.
        """
        step = self._alert.step
        group_keys = ["consumer_group", "open_from"]
        lag = (
            self._group_lag.read_since(since_micros - to_micros(step))
            .join(cursors, "consumer_group")
            .filter(F.col("tick") >= shift_time("open_from", -step))
        )
        periods = find_firing_periods(lag, self._alert, group_keys)
        periods_in_range = periods.filter(F.col("pending_at") >= F.col("open_from"))
        return (
            lag.groupBy(group_keys)
            .agg(F.max("tick").alias("newest"))
            .join(periods_in_range, group_keys, "left")
        )

    def _notify(self, periods: DataFrame, since_micros: int, is_due: Column) -> None:
        """Reconcile stored notifications with those due, by key, from each cursor onward."""
        notification_times = {
            "firing": F.col("fired_at"),
            "resolved": shift_time("last_tick", self._alert.step),
        }
        join_keys = list(LAG_NOTIFICATIONS.key)
        breach_columns = ["consumer_group", "pending_at", "newest"]
        due = (
            periods.withColumns(notification_times)
            .unpivot(breach_columns, list(notification_times), "notice", "notified_at")
            .filter(is_due)
            .select(*join_keys, F.col("notified_at").alias("due_at"))
        )
        existing = (
            self._notices.read_since(since_micros)
            .join(
                periods.select("consumer_group", "open_from").distinct(),
                "consumer_group",
            )
            .filter(~F.col("withdrawn") & (F.col("pending_at") >= F.col("open_from")))
        )
        changed = due.join(existing, join_keys, "full").filter(
            ~F.equal_null("due_at", "notified_at")
        )
        corrected = changed.withColumn(
            "notified_at", F.coalesce("due_at", "notified_at")
        )
        self._notices.upsert(corrected.withColumn("withdrawn", F.isnull("due_at")))
