"""Deployment configuration for topics, serving tables and checkpoints, loaded from a TOML file.

The README lists every setting. Unknown keys raise an error, so a typo cannot silently fall back to
a default.
"""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Self

from pyspark.sql import SparkSession

from tallyhouse.events import (
    ALLOWED_LATENESS,
    DEAD_LETTER_TOPIC,
    ORDER,
    PAYMENT,
    QUARANTINE_TOPIC,
    SCHEMA_VERSION,
    EventKind,
)
from tallyhouse.functions.times import MINUTE
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.jdbc import POSTGRES_CLASS, POSTGRES_TYPES, Database, JdbcTable
from tallyhouse.sources.keyed import KeyedTable, ParquetTable
from tallyhouse.sources.tables import MINUTE_METRICS, PRODUCT_WINDOW_METRICS, TableSpec
from tallyhouse.sources.topics import PARTITIONS, FolderTopic, KafkaTopic, Topic
from tallyhouse.streaming.arrivals import ArrivalPolicy
from tallyhouse.streaming.flows import StreamSettings
from tallyhouse.streaming.marketplace import Marketplace


@dataclass(frozen=True)
class TopicsConfig:
    """Settings for topics backed by either ``kafka_servers`` or subdirectories of ``folder``."""

    kafka_servers: str | None = None
    folder: str | None = None
    folder_partitions: int = PARTITIONS
    orders: str = ORDER.topic
    payments: str = PAYMENT.topic
    dead_letters: str = DEAD_LETTER_TOPIC
    quarantine: str = QUARANTINE_TOPIC
    schema_versions: Sequence[int] = field(default_factory=lambda: [SCHEMA_VERSION])
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if (self.kafka_servers is None) == (self.folder is None):
            raise ValueError("[topics] needs either kafka_servers or folder")

    def open(self, spark: SparkSession, name: str) -> Topic:
        if self.kafka_servers:
            return KafkaTopic(name, self.kafka_servers, self.kafka_options)
        topic = FolderTopic(
            name, f"{self.folder}/{name}", partitions=self.folder_partitions
        )
        SharedPath(spark, topic.path).make_folder()
        return topic


@dataclass(frozen=True)
class ServingConfig:
    """Settings for serving tables stored either at ``jdbc_url`` or in subdirectories of ``folder``.

    The database password is read from the environment variable named by ``password_from``.
    """

    jdbc_url: str | None = field(default=None, repr=False)
    folder: str | None = None
    user: str | None = None
    password_from: str | None = None
    jdbc_class: str = POSTGRES_CLASS
    column_types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.jdbc_url is None) == (self.folder is None):
            raise ValueError("[serving] needs either jdbc_url or folder")

    def open(self, spark: SparkSession, spec: TableSpec) -> KeyedTable:
        if self.folder:
            return ParquetTable(spark, f"{self.folder}/{spec.name}", spec)
        credentials = {"user": self.user} if self.user else {}
        if self.password_from:
            credentials["password"] = os.environ[self.password_from]
        types = {**POSTGRES_TYPES, **self.column_types}
        table = JdbcTable(
            spark, Database(self.jdbc_url, credentials, types, self.jdbc_class), spec
        )
        table.create()
        return table


@dataclass(frozen=True)
class StreamConfig:
    """Streaming query settings; see ``StreamSettings``, ``ArrivalPolicy`` and ``Marketplace``."""

    progress_dir: str
    trigger_seconds: float = 10
    state_partitions: int | None = None
    lateness_minutes: float = ALLOWED_LATENESS / MINUTE
    forget_ids: bool = False
    split_ids: bool = True
    parse_once: bool = True

    def settings(self, until_caught_up: bool = False) -> StreamSettings:
        trigger_interval = (
            None if until_caught_up else timedelta(seconds=self.trigger_seconds)
        )
        return StreamSettings(
            self.progress_dir, trigger_interval, self.state_partitions
        )

    @property
    def policy(self) -> ArrivalPolicy:
        return ArrivalPolicy(
            self.lateness_minutes * MINUTE, self.forget_ids, self.split_ids
        )


@dataclass(frozen=True)
class DeploymentConfig:
    """The ``topics``, ``serving`` and ``stream`` sections of a config file."""

    topics: TopicsConfig
    serving: ServingConfig
    stream: StreamConfig

    @classmethod
    def load(cls, path: str) -> Self:
        with open(path, "rb") as file:
            sections = tomllib.load(file)
        try:
            topics = TopicsConfig(**sections.pop("topics", {}))
            serving = ServingConfig(**sections.pop("serving", {}))
            return cls(
                topics, serving, StreamConfig(**sections.pop("stream", {})), **sections
            )
        except (TypeError, ValueError) as error:
            raise ValueError(f"{path}: {error}") from error

    def event_topics(self, spark: SparkSession) -> dict[EventKind, Topic]:
        return {
            ORDER: self.topics.open(spark, self.topics.orders),
            PAYMENT: self.topics.open(spark, self.topics.payments),
        }

    def marketplace(self, spark: SparkSession) -> Marketplace:
        """Build the streaming application for this deployment."""
        topics = self.event_topics(spark)
        return Marketplace(
            orders=topics[ORDER],
            payments=topics[PAYMENT],
            dead_letters=self.topics.open(spark, self.topics.dead_letters),
            minute_metrics=self.serving.open(spark, MINUTE_METRICS),
            product_metrics=self.serving.open(spark, PRODUCT_WINDOW_METRICS),
            policy=self.stream.policy,
            schema_versions=self.topics.schema_versions,
            parse_once=self.stream.parse_once,
        )
