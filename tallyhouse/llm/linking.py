"""Link similar members within groups of any size without materializing all pairs.

Members are compared on executors in tiles of bounded size, and each tile emits at most one link per
member. A group that fits in one block is a single tile. An oversized group is split into blocks
with the same few pivots replicated to each, so a large cluster of near-duplicates merges into one
core component in linear time. Core members need no further comparison with each other. Members
outside the core are then compared with every member, block by block, so no link is missed. That
pass costs O(non-core members * all members).
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.minhash import Matcher
from tallyhouse.operators.skew import broadcast_or_skew_join, repartition_for_workload
from tallyhouse.workspace import ScratchSpace, materialize

_NUM_PIVOTS = 16
_LINKS_PER_BATCH = 10_000
_TILE_KEY = ("group", "low_block", "high_block")

MatcherFactory = Callable[[Sequence[bytes]], Matcher]


def link_within_groups(
    members: DataFrame, make_matcher: MatcherFactory, block_rows: int, block_bytes: int
) -> DataFrame:
    """Return (``id``, ``other``) links that connect the matching members of each ``group``.

    ``members`` must also have a binary ``payload`` column. Each block is limited to roughly
    ``block_rows`` rows and ``block_bytes`` of payload, unless a single payload is larger.
    """
    block_fraction = F.greatest(
        F.length("payload") / block_bytes, F.lit(1 / block_rows)
    )
    # Quantize to fixed point so sums are order-independent and reruns produce the same blocks.
    load = F.floor(F.least(block_fraction, F.lit(1.0)) * 2**20) / 2**20
    with ScratchSpace() as scratch:
        members = scratch.store(members.withColumn("load", load), "members")
        group_sizes = members.groupBy("group").agg(
            F.count("*").alias("size"), F.ceil(F.sum("load")).alias("blocks")
        )
        oversized_groups = scratch.store(
            group_sizes.filter(F.col("blocks") > 1), "crowded"
        )
        links = _link_tiles(_build_pivot_tiles(members, oversized_groups), make_matcher)
        if not oversized_groups.isEmpty():
            links = scratch.store(links, "links")
            flagged = scratch.store(
                _flag_unlinked_members(members, links, oversized_groups), "strays"
            )
            links = links.union(
                _link_tiles(_build_unlinked_tiles(flagged), make_matcher)
            )
        return materialize(links.select("id", "other").distinct(), "links")


def _hash_bucket(num_buckets: Column, salt: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "id"), num_buckets)


def _build_pivot_tiles(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    """Build one tile per block. Pivots are replicated and sort first, so links share targets."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_pivot = (
        _hash_bucket(
            F.greatest(F.ceil(F.col("size") / _NUM_PIVOTS), 2 * num_blocks), "pivot"
        )
        == 0
    )
    assigned_blocks = F.when(is_pivot, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_hash_bucket(num_blocks, "block"))
    )
    return (
        broadcast_or_skew_join(members, oversized_groups, ["group"], ["id"], "left")
        .withColumn("block", F.explode(assigned_blocks))
        .withColumns(
            {
                "low_block": F.col("block"),
                "high_block": F.col("block"),
                "lead": is_pivot,
            }
        )
    )


def _flag_unlinked_members(
    members: DataFrame, links: DataFrame, oversized_groups: DataFrame
) -> DataFrame:
    """Return the members of oversized groups with a ``stray`` flag for those outside the core.

    The core is the group's most-linked member and all members that link to it.
    """
    group_keys = oversized_groups.select("group")
    links = broadcast_or_skew_join(links, group_keys, ["group"], ["id"], "left_semi")
    hubs = (
        links.groupBy("group", "other")
        .count()
        .groupBy("group")
        .agg(F.max(F.struct("count", "other"))["other"].alias("other"))
    )
    core_members = (
        broadcast_or_skew_join(links, hubs, ["group", "other"], ["id"], "left_semi")
        .select(
            "group",
            F.explode(F.array("id", "other")).alias("id"),
            F.lit(False).alias("stray"),
        )
        .distinct()
    )
    members = broadcast_or_skew_join(
        members, group_keys, ["group"], ["id"], "left_semi"
    )
    return members.join(core_members, ["group", "id"], "left").fillna({"stray": True})


def _build_unlinked_tiles(flagged: DataFrame) -> DataFrame:
    """Pair each block of unlinked members with itself and all later blocks. Core blocks go last."""
    is_unlinked = F.col("stray")
    num_unlinked_blocks = F.col("of_strays")
    num_core_blocks = F.col("of_core")
    block_counts = flagged.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_unlinked, F.col("load")).otherwise(0))).alias(
            "of_strays"
        ),
        F.ceil(F.sum(F.when(is_unlinked, 0).otherwise(F.col("load")))).alias("of_core"),
    )
    block = F.when(is_unlinked, _hash_bucket(num_unlinked_blocks, "tile")).otherwise(
        num_unlinked_blocks + _hash_bucket(num_core_blocks, "tile")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        num_unlinked_blocks + F.when(is_unlinked, num_core_blocks).otherwise(0) - 1,
    )
    tile_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return (
        broadcast_or_skew_join(
            flagged, block_counts.filter(num_unlinked_blocks > 0), ["group"], ["id"]
        )
        .withColumns({"block": block, "lead": is_unlinked})
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(tile_cols)
    )


def _link_tiles(tiles: DataFrame, make_matcher: MatcherFactory) -> DataFrame:
    """Link each member to the first member of its connected component within the tile."""

    def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(False).tolist() for column in batch.columns)
            )
        )
        for (group, low_block, high_block), tile in groupby(rows, itemgetter(0, 1, 2)):
            *_, blocks, ids, payloads = zip(*tile)
            split_index = blocks.count(low_block) if low_block < high_block else 0
            for row, root in enumerate(
                _find_component_roots(len(ids), split_index, make_matcher(payloads))
            ):
                if root != row:
                    yield group, ids[row], ids[root]

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = iter_links(batches)
        while chunk := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(np.array(chunk).T), ["group", "id", "other"])

    return (
        repartition_for_workload(
            tiles.select(*_TILE_KEY, "block", "lead", "id", "payload"), _TILE_KEY
        )
        .sortWithinPartitions(*_TILE_KEY, "block", F.desc("lead"), "id")
        .drop("lead")
        .mapInArrow(link_batches, "group bigint, id bigint, other bigint")
    )


def _find_component_roots(num_rows: int, split_index: int, match: Matcher) -> list[int]:
    """Return the lowest row index in each row's connected component.

    Rows that are already connected are not compared. If ``split_index`` is nonzero, rows before it
    are compared only with rows at or after it.
    """
    roots = np.arange(num_rows)
    for row in range(split_index or num_rows - 1):
        start = max(row + 1, split_index)
        candidates = start + np.flatnonzero(roots[start:] != roots[row])
        if len(candidates) and len(matches := match(row, candidates)):
            merge_mask = np.zeros(num_rows, bool)
            merge_mask[roots[matches]] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots.tolist()
