"""Salted joins for data with skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle, which is not the case when one side is an aggregate. These helpers salt only the hot keys.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.workspace import materialize

SALT_COLUMN = "_lane"

# Session config keys and their defaults: the maximum rows per key before it is salted, and the
# maximum size of a summary to broadcast, measured as JSON text.
HOT_KEY_ROWS_CONF = "spark.tallyhouse.hotKeyRows"
BROADCAST_BYTES_CONF = "spark.tallyhouse.broadcastBytes"
_DEFAULTS = {HOT_KEY_ROWS_CONF: 10_000, BROADCAST_BYTES_CONF: 32 * 1024**2}

_MIN_ROWS_PER_TASK = 50_000


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


@dataclass(frozen=True)
class SkewProfile:
    """The number of salt values (``lanes``) for each skewed hash bucket. Other buckets have one.

    A profile depends only on key values, so it can be reused for any table with similar keys.
    """

    rows: int = 0
    buckets: int = 1
    lanes: Mapping[int, int] = field(default_factory=dict)

    def to_text(self) -> str:
        """Serialize the fields that determine a row's salt as a single line of JSON."""
        return json.dumps([self.buckets, sorted(self.lanes.items())])

    @classmethod
    def from_text(cls, text: str) -> Self:
        num_buckets, salt_counts = json.loads(text)
        return cls(buckets=num_buckets, lanes=dict(salt_counts))

    def lane_count(self, keys: Sequence[str]) -> Column:
        if not self.lanes:
            return F.lit(1)
        entries_json = json.dumps(
            [{"bucket": b, "lanes": n} for b, n in sorted(self.lanes.items())]
        )
        entries = F.from_json(
            F.lit(entries_json), "array<struct<bucket bigint, lanes int>>"
        )
        salt_count = F.try_element_at(
            F.map_from_entries(entries), _hash_bucket(keys, self.buckets)
        )
        return F.coalesce(salt_count, F.lit(1))

    def scatter(
        self, df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Assign each row one of its key's salt values, deterministically across task retries."""
        salt = F.pmod(F.xxhash64(*spread_by), self.lane_count(keys))
        return df.withColumn(SALT_COLUMN, salt.cast("int"))

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once for every salt value of its key."""
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.lane_count(keys) - 1))
        )


def measure_skew(
    df: DataFrame,
    keys: Sequence[str],
    partition_by: Column | None = None,
    hot_key_rows: float = math.inf,
) -> SkewProfile:
    """Build a skew profile by counting rows in a fixed number of hash buckets of ``keys``.

    If the work is already split by ``partition_by``, a bucket's salt count depends only on its
    largest partition. ``hot_key_rows`` lowers the session's hot-key threshold, for operations whose
    cost is superlinear in the rows per key.
    """
    num_tasks = max(1024, get_shuffle_partitions(df))
    num_buckets = 4 * num_tasks
    threshold = min(hot_key_rows, _get_int_conf(df, HOT_KEY_ROWS_CONF))
    counts = df.groupBy(
        _hash_bucket(keys, num_buckets).alias("bucket"), F.lit(partition_by)
    ).count()
    candidate_bucket = F.when(F.col("count") > threshold, F.col("bucket"))
    stats = (
        counts.groupBy(candidate_bucket).agg(F.sum("count"), F.max("count")).collect()
    )
    total_rows = sum(count for _, count, _ in stats)
    rows_per_salt = max(total_rows / num_tasks, threshold)
    salt_counts = {
        bucket: math.ceil(peak / rows_per_salt)
        for bucket, _, peak in stats
        if peak > rows_per_salt
    }
    return SkewProfile(total_rows, num_buckets, salt_counts)


def repartition_for_workload(
    df: DataFrame, columns: Sequence[str], work: float = math.inf
) -> DataFrame:
    """Repartition by ``columns`` for a workload of ``work`` rows, regardless of the input size.

    AQE sizes a stage by its input, which yields too few tasks when the rows are about to be
    exploded or processed many times.
    """
    num_partitions = min(get_shuffle_partitions(df), max(2, work / _MIN_ROWS_PER_TASK))
    return df.repartition(math.ceil(num_partitions), *columns)


def with_shuffle_join_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark estimates a table's size from its compressed data. Narrow rows can take tens of times more
    memory once they are collected and hashed for a broadcast.
    """
    return df.hint("merge")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, salting any hot keys in ``df``.

    ``spread_by`` names the columns hashed into the salt, which should vary within a key. If
    ``skew`` is omitted, it is measured on ``df``, which evaluates ``df`` an extra time.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched rows of the table")
    skew = skew or measure_skew(df, on)
    if not skew.lanes:
        return df.join(lookup_df, list(on), how)
    salted_df = skew.scatter(df, on, spread_by)
    return salted_df.join(skew.replicate(lookup_df, on), [*on, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df`` as JSON is within the session's broadcast threshold."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return size_bytes <= _get_int_conf(df, BROADCAST_BYTES_CONF)


def broadcast_or_skew_join(
    df: DataFrame,
    summary_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a typically small table, falling back to :func:`skew_join` if it is large."""
    materialized_df = materialize(summary_df, "summary")
    if fits_broadcast(materialized_df):
        return df.join(F.broadcast(materialized_df), list(on), how)
    return skew_join(df, with_shuffle_join_hint(materialized_df), on, spread_by, how)
