"""Output locations and streaming run settings for jobs."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.events import DEAD_LETTER_TOPIC, EVENT_KINDS, ORDER, PAYMENT, EventKind
from tallyhouse.sources import tables
from tallyhouse.sources.files import read_folder
from tallyhouse.sources.keyed import ParquetTable
from tallyhouse.sources.tables import TableSpec
from tallyhouse.sources.topics import FolderTopic, Topic
from tallyhouse.streaming.arrivals import ArrivalPolicy, EndOfInputSignal
from tallyhouse.streaming.flows import Flow, FlowCheckpoint, StreamSettings, run_flows
from tallyhouse.streaming.marketplace import Marketplace
from tallyhouse.workspace import new_shared_path

# Session config. Set to "false" to skip a shuffle when no hot event ID can skew a micro-batch.
SPLIT_IDS_CONF = "spark.tallyhouse.splitIds"

_log = logging.getLogger(__name__)


class JobOutputs:
    """Manage a job's output tables, topics and checkpoints.

    By default, outputs go to a new shared directory for a single pass over complete input. If
    ``work_dir`` is set, they go there instead, and each run resumes from the last checkpoint to
    process newly added input files.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job_name: str,
        work_dir: str | None = None,
    ) -> None:
        self.folder = (
            f"{work_dir}/{job_name}"
            if work_dir
            else new_shared_path(spark, job_name).path
        )
        self.is_single_pass = not work_dir
        self._spark = spark
        self._data_dir = data_dir
        self._lasting = StreamSettings(f"{self.folder}/progress")
        _log.info("writing to %s", self.folder)

    def keyed_table(self, spec: TableSpec) -> ParquetTable:
        """Return the job's keyed table for ``spec``, which is empty before the first run."""
        return ParquetTable(self._spark, f"{self.folder}/{spec.name}", spec)

    def copied_table(self, spec: TableSpec) -> ParquetTable:
        """Return a keyed table seeded from an input table, without modifying the input."""
        table = self.keyed_table(spec)
        table.start_from(spec.path(self._data_dir))
        return table

    def path(self, spec: TableSpec) -> str:
        """Return the output path of an append-only table."""
        return spec.path(self.folder)

    def appended(self, spec: TableSpec) -> DataFrame:
        """Read an append-only output table."""
        return read_folder(self._spark, self.path(spec), spec.ddl)

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(name, f"{self.folder}/topics/{name}")

    def event_topics(self) -> dict[EventKind, FolderTopic]:
        return {kind: self.topic(kind.topic) for kind in EVENT_KINDS}

    def dead_letters(self) -> FolderTopic:
        return self.topic(DEAD_LETTER_TOPIC)

    def marketplace(self, topics: Mapping[EventKind, Topic]) -> Marketplace:
        """Build the streaming application that reads ``topics`` and writes to the job's outputs."""
        return Marketplace(
            orders=topics[ORDER],
            payments=topics[PAYMENT],
            dead_letters=self.dead_letters(),
            minute_metrics=self.keyed_table(tables.MINUTE_METRICS),
            product_metrics=self.keyed_table(tables.PRODUCT_WINDOW_METRICS),
            policy=self.policy(),
        )

    def policy(self) -> ArrivalPolicy:
        """Return the default policy, which handles hot IDs unless disabled by session config."""
        return ArrivalPolicy(
            split_ids=self._spark.conf.get(SPLIT_IDS_CONF, "true").lower() != "false"
        )

    def closing_policy(self) -> ArrivalPolicy:
        """Like :meth:`policy`, but single-pass runs also flush pending state at end of input."""
        if not self.is_single_pass:
            return self.policy()
        end_of_input = EndOfInputSignal(f"{self.folder}/end_of_input")
        end_of_input.signal(self._spark)
        return replace(self.policy(), end=end_of_input)

    def progress(self, flow_name: str) -> FlowCheckpoint:
        return self._lasting.progress_of(self._spark, flow_name)

    def settings(self, *input_specs: TableSpec) -> StreamSettings:
        """Return the stream settings for this run.

        Only single-pass runs are sized to the input tables, as persistent state needs room to grow.
        """
        if not self.is_single_pass:
            return self._lasting
        paths = [spec.path(self._data_dir) for spec in input_specs]
        return StreamSettings.for_backlog(
            self._spark, self._lasting.progress_dir, paths
        )

    def drain(self, flows: list[Flow], *input_specs: TableSpec) -> None:
        """Run the flows until all available data in the input tables has been processed."""
        run_flows(self._spark, flows, self.settings(*input_specs))
