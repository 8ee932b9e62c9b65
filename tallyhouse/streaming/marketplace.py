"""The main streaming application: reads two topics, writes two serving tables and dead letters.

Each output has its own flow, checkpoint and watermark, so it can be restarted or replayed
independently. The flows consume the accepted and rejected rows from ``parsing.validate_events``.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.events import ARRIVAL_ORDER, ORDER, PAYMENT, SCHEMA_VERSION, EventKind
from tallyhouse.operators import metrics
from tallyhouse.operators.dead_letters import dead_letters
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.parsing import ValidationResult, validate_events
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.topics import Topic
from tallyhouse.streaming.arrivals import (
    SORTED_BATCHES_CONF,
    ArrivalPolicy,
    undo_clock_shift,
)
from tallyhouse.streaming.flows import (
    Flow,
    RunningFlows,
    StreamSettings,
    append_writer,
    start_stages,
    upsert_writer,
)
from tallyhouse.workspace import materialize


def _minute_flow(name: str, minute_totals: DataFrame, table: KeyedTable) -> Flow:
    rows = metrics.unpivot_metrics(undo_clock_shift(minute_totals, "window_start"))
    return Flow(name, upsert_writer(rows, table), SORTED_BATCHES_CONF)


def order_minute_flow(
    orders: DataFrame, table: KeyedTable, policy: ArrivalPolicy = ArrivalPolicy()
) -> Flow:
    """Upsert ``orders`` and ``revenue`` into the per-minute metrics table."""
    minute_totals = metrics.order_minutes(policy.admit(orders, ARRIVAL_ORDER))
    return _minute_flow("order_minutes", minute_totals, table)


def payment_minute_flow(
    payments: DataFrame, table: KeyedTable, policy: ArrivalPolicy = ArrivalPolicy()
) -> Flow:
    """Upsert ``payments`` and ``payment_success_rate`` into the per-minute metrics table."""
    minute_totals = metrics.payment_minutes(policy.admit(payments, ARRIVAL_ORDER))
    return _minute_flow("payment_minutes", minute_totals, table)


def product_window_flow(
    orders: DataFrame, table: KeyedTable, policy: ArrivalPolicy = ArrivalPolicy()
) -> Flow:
    """Upsert each product's five-minute totals into the product metrics table."""
    windows = metrics.product_windows(policy.admit(orders, ARRIVAL_ORDER))
    rows = undo_clock_shift(windows, "window_start", "window_end")
    return Flow("product_windows", upsert_writer(rows, table), SORTED_BATCHES_CONF)


def dead_letter_flow(rejects: Sequence[DataFrame], output_topic: Topic) -> Flow:
    """Write all rejected messages to the dead-letter topic, including late ones and duplicates."""
    messages = dead_letters(rejects)
    return Flow(
        "dead_letters",
        lambda checkpoint: output_topic.stream_writer(messages, checkpoint.identity),
    )


def _validate_time_range(since: datetime, until: datetime) -> None:
    for bound in (since, until):
        if bound.tzinfo is None:
            raise ValueError(f"{bound} has no time zone")
        if bound.timestamp() % metrics.PRODUCT_WINDOW.total_seconds():
            raise ValueError(f"{bound} is not a multiple of five minutes")
    if since >= until:
        raise ValueError(f"the span from {since} until {until} is empty")


@dataclass(frozen=True)
class Marketplace:
    """The application's sources, sinks and rules for accepting messages.

    With ``parse_once``, two extra flows write each topic's validated messages to a landing
    directory next to the checkpoints, and the four output flows read the columns they need from
    there. Otherwise each flow reads and parses its own topics, which needs no extra storage and
    saves one micro-batch of latency.
    """

    orders: Topic
    payments: Topic
    dead_letters: Topic
    minute_metrics: KeyedTable
    product_metrics: KeyedTable
    policy: ArrivalPolicy = ArrivalPolicy()
    schema_versions: Sequence[int] = (SCHEMA_VERSION,)
    parse_once: bool = True

    def flows(self, spark: SparkSession) -> list[Flow]:
        """Return the four output flows, each reading its topics from the earliest offset."""
        return self._flows(self._validated(spark))

    def start(self, spark: SparkSession, settings: StreamSettings) -> RunningFlows:
        """Start all flows, or resume them from their checkpoints."""
        landing_dir = f"{settings.progress_dir}/landed"
        stages = (
            self._by_landing(spark, landing_dir)
            if self.parse_once
            else [self.flows(spark)]
        )
        return start_stages(spark, stages, settings)

    def _validated(self, spark: SparkSession) -> dict[EventKind, ValidationResult]:
        return {
            kind: validate_events(topic.stream(spark), kind, self.schema_versions)
            for kind, topic in ((ORDER, self.orders), (PAYMENT, self.payments))
        }

    def _by_landing(
        self, spark: SparkSession, landing_dir: str
    ) -> Iterator[list[Flow]]:
        """Yield the landing stage, then the output stage.

        The second stage is built lazily because its input exists only once the first has started.
        """
        validated = self._validated(spark)
        yield [
            Flow(
                f"landed_{kind.name}s",
                append_writer(result.compact, f"{landing_dir}/{kind.name}s"),
            )
            for kind, result in validated.items()
        ]
        for kind, result in validated.items():
            reader = spark.readStream.schema(result.compact.schema).option(
                "maxFileAge", "36500d"
            )
            validated[kind] = replace(
                result, rows=reader.parquet(f"{landing_dir}/{kind.name}s")
            )
        yield self._flows(validated, source="landed")

    def _flows(
        self, validated: Mapping[EventKind, ValidationResult], source: str = "topics"
    ) -> list[Flow]:
        orders = validated[ORDER]
        payments = validated[PAYMENT]
        policy = self.policy
        flows = [
            order_minute_flow(orders.accepted, self.minute_metrics, policy),
            payment_minute_flow(payments.accepted, self.minute_metrics, policy),
            product_window_flow(orders.accepted, self.product_metrics, policy),
            dead_letter_flow([orders.rejects, payments.rejects], self.dead_letters),
        ]
        layout = f"source={source}, forget_ids={policy.forget_ids}, split_ids={policy.split_ids}"
        return [replace(flow, state_layout=layout) for flow in flows]

    def backfill(self, spark: SparkSession, since: datetime, until: datetime) -> None:
        """Recompute an event-time range in both serving tables, including late events.

        The topics must still retain every event in the range. The bounds must align with product
        window boundaries, or a partial total would overwrite a complete one.
        """
        _validate_time_range(since, until)
        in_range = (F.col("event_time") >= F.lit(since)) & (
            F.col("event_time") < F.lit(until)
        )

        def read_deduplicated(topic: Topic, kind: EventKind) -> DataFrame:
            valid_events = validate_events(
                topic.read(spark), kind, self.schema_versions
            ).accepted
            return deduplicate(valid_events, ["event_id"], ARRIVAL_ORDER).filter(
                in_range
            )

        order_amounts = read_deduplicated(self.orders, ORDER).select(
            "event_time", "product_id", "amount"
        )
        orders = materialize(order_amounts, "backfill")
        self.minute_metrics.upsert(
            metrics.build_minute_metric_rows(
                orders, read_deduplicated(self.payments, PAYMENT)
            )
        )
        self.product_metrics.upsert(metrics.product_windows(orders))
