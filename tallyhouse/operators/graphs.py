"""Iterative graph algorithms. Each pass is materialized, so executor loss costs only one pass."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    SALT_COLUMN,
    SkewProfile,
    measure_skew,
    skew_join,
    repartition_for_workload,
)
from tallyhouse.workspace import ScratchSpace, cached, materialize

_STEPS_PER_PASS = 6


def connected_components(
    input_edges: DataFrame, left_col: str, right_col: str, edges_per_task: int = 250_000
) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, a member's ID.

    In each pass, every task merges its own edges into local components. Components that share a
    node are connected in the next pass. Even if no task sees two adjacent edges, a chain shrinks by
    a third per pass. A node is shuffled only once per local component, regardless of its degree.
    """
    endpoints = input_edges.select(
        F.col(left_col).alias("node"), F.col(right_col).alias("other")
    )
    edges = materialize(endpoints.filter(F.col("node") != F.col("other")), "links")
    labels_by_pass = []
    while edge_count := edges.count():
        coalesced = edges.coalesce(math.ceil(edge_count / edges_per_task))
        local_components = _find_local_components(
            coalesced, seed=len(labels_by_pass), chunk_size=2 * edges_per_task
        )
        node_window = Window.partitionBy("node").orderBy("hash", "group")
        ranked = local_components.select(
            "node",
            "group",
            F.first("group").over(node_window).alias("label"),
            F.row_number().over(node_window).alias("rank"),
        )
        memberships = materialize(ranked, "groups")
        labels_by_pass.append(
            memberships.filter(F.col("rank") == 1).select("node", "label")
        )
        overlaps = memberships.filter(F.col("group") != F.col("label"))
        edges = overlaps.select(
            F.col("group").alias("node"), F.col("label").alias("other")
        )

    components = (labels_by_pass.pop() if labels_by_pass else edges).toDF(
        "node", "component"
    )
    for labels in reversed(labels_by_pass):
        component_lookup = components.toDF("label", "component")
        components = skew_join(
            labels, component_lookup, ["label"], ["node"], "left"
        ).select("node", F.coalesce("component", "label").alias("component"))
    return components


def _find_local_components(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Run union-find on each chunk of edges.

    Returns each ``node`` with its component's minimum ``hash`` and that hash's node as ``group``.
    Edges must be read directly from files so that a retried task produces the same chunks.
    """

    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        encoded = pa.concat_arrays(
            chunk["node"].chunks + chunk["other"].chunks
        ).dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        hashes = np.zeros(len(encoded.dictionary), np.int64)
        hashes[endpoints] = np.concatenate([chunk["node_hash"], chunk["other_hash"]])
        # Renumber nodes in hash order. Parent pointers only ever move to lower indices.
        hash_order = np.argsort(hashes, kind="stable")
        src, dst = np.argsort(hash_order)[endpoints].reshape(2, -1)
        root = np.arange(len(hashes))
        while (root[src] != root[dst]).any():
            lower, higher = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, higher, lower)
            while (root != root[root]).any():
                root = root[root]
        nodes = encoded.dictionary.take(hash_order)
        min_hashes = hashes[hash_order][root]
        return pa.record_batch(
            {"node": nodes, "group": nodes.take(root), "hash": min_hashes}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield label_chunk(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield label_chunk(pa.Table.from_batches(chunk))

    hashes = {
        f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "other")
    }
    node_type = edges.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, group {node_type}, hash bigint"
    return edges.withColumns(hashes).mapInArrow(label_partition, schema)


def page_rank(
    input_edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, normalized to sum to 1.

    Edges have ``source``, ``target`` and ``weight`` columns and may contain duplicates. Every node
    must appear as a target; a null source declares a node without adding an edge. The random walk
    teleports to any node with probability ``1 - damping``, and always from a dangling node. The L1
    error of the scores is at most ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must be between 0 and 1")
    weights = materialize(
        input_edges.groupBy("source", "target").agg(F.sum("weight").alias("weight")),
        "links",
    )
    out_edges = weights.filter(F.isnotnull("source"))
    skew = measure_skew(out_edges, ["source"])
    out_weights = out_edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = skew_join(
        out_edges, out_weights, ["source"], ["target"], skew=skew
    ).select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    # Zero-weight self-loops keep every node in each iteration's result without a second join.
    self_loops = weights.select(
        F.col("target").alias("source"), "target", F.lit(0.0).alias("share")
    )
    edges = materialize(transitions.unionByName(self_loops.distinct()), "shares")
    salted = skew.scatter(edges, ["source"], ["target"])
    with cached(
        repartition_for_workload(salted, _get_partition_keys(skew), work=edges.count())
    ) as partitioned:
        return _run_power_iteration(partitioned, skew, damping, tolerance)


def _get_partition_keys(skew: SkewProfile) -> list[str]:
    """Return the edge partition keys. Without hot nodes, scores and edges are co-partitioned."""
    return ["source", SALT_COLUMN] if skew.lanes else ["source"]


def _run_power_iteration(
    edges: DataFrame, skew: SkewProfile, damping: float, tolerance: float
) -> DataFrame:
    """Iterate until the scores converge. Only scores are shuffled, never edges."""
    inflow = F.sum(F.col("score") * F.col("share"))
    previous = F.max(F.when(F.col("share") == 0, F.col("score"))).alias("previous")
    delta = F.col("score") - F.col("previous")
    convergence_stats = [F.sum("score"), F.avg(delta), F.sum(F.abs(delta))]

    def update_scores(scores: DataFrame, teleport: float) -> DataFrame:
        sources = skew.replicate(scores, ["source"]) if skew.lanes else scores
        contributions = edges.join(
            sources.hint("shuffle_hash"), _get_partition_keys(skew)
        )
        totals = contributions.groupBy("target").agg(
            (inflow + teleport).alias("score"), previous
        )
        return totals.withColumnRenamed("target", "source")

    # Any constant teleport term gives the same scores up to a scale factor. Adjusting it after each
    # pass to keep the total score stable removes the slowest-converging component.
    scores = edges.filter(F.col("share") == 0).select(
        "source", F.lit(1.0).alias("score")
    )
    teleport, scratch = 1 - damping, ScratchSpace()
    worst_case_steps = math.log(tolerance * (1 - damping) / 4, damping)
    for _ in range(2 * math.ceil(worst_case_steps / _STEPS_PER_PASS)):
        for _ in range(_STEPS_PER_PASS):
            scores = update_scores(scores, teleport)
        scores = scratch.replace(scores, "scores")
        total, mean_delta, l1_delta = scores.agg(*convergence_stats).first()
        if total is None or 2 * l1_delta <= tolerance * (1 - damping) * total:
            normalized_score = F.col("score") / (total or 1.0)
            return scores.select(
                F.col("source").alias("node"), normalized_score.alias("score")
            )
        teleport -= mean_delta
    raise ArithmeticError(f"scores did not settle to within {tolerance}")
