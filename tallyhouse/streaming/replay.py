"""Replay recorded traffic through running flows to test restarts, late data and load."""

import time
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.topics import FolderTopic
from tallyhouse.streaming.flows import Flow, StreamSettings, start_flows


class Replay:
    """Recorded messages, partitioned by delivery ID and published to ``topic`` on demand."""

    def __init__(
        self, messages_df: DataFrame, delivery_col: Column, name: str, base_dir: str
    ) -> None:
        self.topic = FolderTopic(name, f"{base_dir}/{name}/delivered")
        self._spark = messages_df.sparkSession
        self._waiting = f"{base_dir}/{name}/waiting"
        self._arrivals: list[tuple[datetime, int]] = []
        deliveries_df = messages_df.withColumn("delivery", delivery_col.cast("bigint"))
        deliveries_df.write.partitionBy("delivery").parquet(self._waiting)
        SharedPath(self._spark, self.topic.path).make_folder()
        self.deliveries: dict[int, int] = dict(
            deliveries_df.groupBy("delivery").count().collect()
        )

    def deliver(self, delivery_id: int) -> None:
        """Publish a delivery to the topic with one directory rename, so its files appear together."""
        if delivery_id in self.deliveries:
            staging_path = SharedPath(
                self._spark, f"{self._waiting}/delivery={delivery_id}"
            )
            staging_path.move_to(f"{self.topic.path}/{delivery_id}")
            self._arrivals.append((datetime.now(UTC), self.deliveries[delivery_id]))

    def delivered_by(self, as_of: datetime) -> int:
        """Return the number of messages published to the topic at or before ``as_of``."""
        return sum(count for arrived_at, count in self._arrivals if arrived_at <= as_of)


def run_replays(
    spark: SparkSession,
    replays: Sequence[Replay],
    flows: Sequence[Flow],
    settings: StreamSettings,
    every: timedelta | None = None,
) -> None:
    """Run flows that consume the replay topics, publishing the deliveries in order.

    If ``every`` is set, deliveries are published at that interval regardless of consumer lag.
    Otherwise, each delivery waits until all flows have processed the previous one.
    """
    # A no-data micro-batch would advance the late-event watermark between deliveries.
    replay_settings = replace(
        settings, trigger_every=timedelta(0), idle_batches=False, count_state_rows=True
    )
    delivery_ids = sorted(set().union(*(replay.deliveries for replay in replays)))
    with start_flows(spark, flows, replay_settings) as running_flows:
        for delivery_id in delivery_ids:
            for replay in replays:
                replay.deliver(delivery_id)
            if every is None:
                running_flows.catch_up()
            else:
                time.sleep(every.total_seconds())
        running_flows.catch_up()
