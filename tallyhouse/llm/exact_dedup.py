"""Exact deduplication using Grace hash partitioning.

Records are partitioned by content hash. Buckets that fit in memory are deduplicated in an
open-addressing hash table with byte-for-byte comparison. Oversized buckets spill to shared storage
and are recursively repartitioned with a different hash until every partition fits.

Hashing cannot split copies of the same text across buckets. Oversized buckets are therefore salted
and partially deduplicated before spilling, leaving one record per distinct text in each sub-bucket.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.rows import text_or_empty
from tallyhouse.llm.words import chunks
from tallyhouse.operators.skew import broadcast_or_skew_join, get_shuffle_partitions
from tallyhouse.workspace import ScratchSpace, materialize

_RECORD_OVERHEAD_BYTES = 128
_MIN_RECORD_CAPACITY = 8
_BUCKETS_PER_TASK = 8

_RECORD_COLUMNS = ("id", "digest", "copies", "content")
_DEDUP_SCHEMA = "id bigint, digest binary, leader bigint, copies bigint, content binary, bytes bigint"


def collapse_white_space(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces are skipped for speed."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = collapse_white_space,
    bucket_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and SHA-256 ``digest`` for each row.

    Rows with identical normalised text form a duplicate group, and the smallest ID is kept.
    ``bucket_bytes`` limits the content per hash table, but up to eight records are always allowed.

    Null text is treated as empty. Repeated rows count towards the group size and get identical
    results. Rows with a null ID cannot be referenced and are dropped. Empty input gives empty output.
    """
    records = (
        docs.filter(F.isnotnull("doc_id"))
        .select(
            F.col("doc_id").cast("bigint").alias("id"),
            F.lit(1).cast("bigint").alias("copies"),
            normalise(text_or_empty()).cast("binary").alias("content"),
        )
        .withColumns({"digest": F.unhex(F.sha2("content", 256)), "spill": F.lit(True)})
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max(bucket_bytes // 4, 1), "content"):
            yield from _fold(pa.table(chunk)).to_batches()

    with ScratchSpace() as scratch:
        groups = _settle(
            records.mapInArrow(deduplicate_batches, _DEDUP_SCHEMA),
            bucket_bytes,
            scratch,
            depth=0,
        )
        result = groups.select(
            F.col("id").alias("doc_id"),
            F.col("leader").alias("keep_id"),
            F.col("copies").alias("group_size"),
            (F.col("id") == F.col("leader")).alias("kept"),
            "digest",
        )
        return materialize(result, "exact-duplicates")


def _settle(
    partial_groups: DataFrame, bucket_bytes: int, scratch: ScratchSpace, depth: int
) -> DataFrame:
    """Recursively merge partial groups to get each record's global ``leader`` and ``copies``."""
    partial_groups = scratch.store(partial_groups, f"spill-{depth}")
    assignments = partial_groups.select("id", "digest", "leader", "copies")
    max_record_bytes = F.lit(max(bucket_bytes // _MIN_RECORD_CAPACITY, 1))
    spilled = partial_groups.filter(F.isnotnull("bytes")).withColumn(
        "load", F.least(F.col("bytes") + _RECORD_OVERHEAD_BYTES, max_record_bytes)
    )
    estimated_bytes = spilled.agg(F.sum("load")).first()[0]
    if not estimated_bytes:
        return assignments

    bucket_capacity = max(bucket_bytes, _MIN_RECORD_CAPACITY)
    sub_buckets = _partition(spilled, estimated_bytes, bucket_capacity, depth).groupBy(
        "bucket", "piece"
    )
    merged_groups = _settle(
        sub_buckets.applyInArrow(_fold, _DEDUP_SCHEMA), bucket_bytes, scratch, depth + 1
    )
    leader_lookup = merged_groups.distinct().toDF(
        "leader", "digest", "last_leader", "all_copies"
    )
    return assignments.join(leader_lookup, ["leader", "digest"], "left").select(
        "id",
        "digest",
        F.coalesce("last_leader", "leader").alias("leader"),
        F.coalesce("all_copies", "copies").alias("copies"),
    )


def _partition(records: DataFrame, load: int, room: int, depth: int) -> DataFrame:
    """Hash-partition records into buckets that are half full on average, salting oversized ones."""
    n_buckets = max(
        2 * load // room + 1, _BUCKETS_PER_TASK * get_shuffle_partitions(records)
    )
    bucketed = records.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(depth), "digest"), F.lit(n_buckets))
    )
    oversized_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.sum("load").alias("load"))
        .filter(F.col("load") > room)
        .select("bucket", F.ceil(2 * F.col("load") / room).alias("pieces"))
    )
    salt = F.pmod(
        F.xxhash64(F.lit(depth), "id", "digest"), F.coalesce("pieces", F.lit(1))
    )
    return broadcast_or_skew_join(
        bucketed, oversized_buckets, ["bucket"], ["id"], "left"
    ).select(
        "bucket",
        salt.alias("piece"),
        F.isnotnull("pieces").alias("spill"),
        *_RECORD_COLUMNS,
    )


def _fold(records: pa.Table) -> pa.Table:
    """Group a table by content, giving each record its group's minimum ID and total ``copies``.

    The minimum ID is stored in ``leader``. Only leaders flagged to ``spill`` retain their content.
    """
    order = pc.sort_indices(records["id"]).to_numpy()
    hashes = [int.from_bytes(digest[:8]) for digest in records["digest"].to_numpy()]
    first_indices = find_first_occurrences(
        records["content"].to_numpy(), hashes, order.tolist()
    )
    group_sizes = np.zeros(len(first_indices), np.int64)
    np.add.at(group_sizes, first_indices, records["copies"].to_numpy())
    should_spill = (first_indices == np.arange(len(first_indices))) & records[
        "spill"
    ].to_numpy()
    content = records["content"].take(pa.array(first_indices, mask=~should_spill))
    return pa.table(
        {
            "id": records["id"],
            "digest": records["digest"],
            "leader": records["id"].take(first_indices),
            "copies": group_sizes[first_indices],
            "content": content,
            "bytes": pc.binary_length(content).cast(pa.int64()),
        }
    )


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int], order: Sequence[int]
) -> np.ndarray:
    """Return the index of each value's first occurrence when ``contents`` is read in ``order``.

    Uses linear probing with a load factor of at most 0.5. Hash matches are verified byte for byte.
    """
    slots: list[int | None] = [None] * (2 * len(order) + 1)
    first_indices = np.arange(len(order))
    for index in order:
        slot = hashes[index] % len(slots)
        while (candidate := slots[slot]) is not None:
            if (
                hashes[candidate] == hashes[index]
                and contents[candidate] == contents[index]
            ):
                first_indices[index] = candidate
                break
            slot = (slot + 1) % len(slots)
        else:
            slots[slot] = index
    return first_indices
