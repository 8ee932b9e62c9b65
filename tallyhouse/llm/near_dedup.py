"""Near-duplicate clustering with b-bit MinHash.

1. Sketch every text without a shuffle, and keep one representative per distinct shingle set.
2. Treat representatives that share an LSH band key as candidates. Bit counts over their packed
   signatures filter out most of them, and the rest form clusters of likely near-duplicates.
3. Reread only the texts in those clusters to verify the edges against full shingle sets.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.linking import link_within_groups
from tallyhouse.llm.minhash import BitMinHash, MinHashMatcherFactory
from tallyhouse.llm.rows import join_by_id
from tallyhouse.llm.words import chunks
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.skew import skew_join
from tallyhouse.workspace import ScratchSpace, materialize


def near_duplicates(
    docs: DataFrame,
    minhash: BitMinHash = BitMinHash(),
    block_rows: int = 1024,
    block_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each connected component of near-duplicates is identified by its smallest id, which is the
    document kept. Words are split on ASCII whitespace, with A to Z lowercased. The block sizes
    limit how much data a task holds in memory and do not affect the result.

    A text shorter than one shingle gets a single shingle of all its words. A null or blank text has
    no shingles and matches nothing. Duplicate rows each get an identical result. Rows with a null
    id cannot be referenced and are dropped. Empty input gives empty output.
    """
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("doc_id", "text").alias("carrier"),
        "text",
    )
    matchers = MinHashMatcherFactory(minhash)
    block_limits = (block_rows, block_bytes)
    with ScratchSpace() as scratch:
        sketches = scratch.store(_compute_sketches(texts, minhash), "sketches")
        representatives = scratch.store(_select_representatives(sketches), "sets")

        candidate_edges = link_within_groups(
            _find_candidate_buckets(representatives, scratch),
            matchers.plausible,
            *block_limits
        )
        candidate_clusters = connected_components(candidate_edges, "id", "other").toDF(
            "id", "group"
        )
        candidates = representatives.join(candidate_clusters, "id").select(
            "carrier", "group", "id", "signature"
        )
        candidates = scratch.store(candidates, "suspects")

        candidate_texts = join_by_id(
            texts.drop("doc_id"), candidates, "inner", on="carrier"
        )
        verified_edges = link_within_groups(
            _with_shingle_sets(candidate_texts, minhash),
            matchers.confirmed,
            *block_limits
        )
        digest_components = representatives.join(
            _find_component_min_ids(verified_edges), "id", "left"
        ).select("digest", F.coalesce("smallest", "id").alias("component_id"))
        doc_components = skew_join(
            sketches.select("doc_id", "n_shingles", "digest"),
            scratch.store(digest_components, "classes"),
            ["digest"],
            ["doc_id"],
            "left",
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
        is_kept = F.col("doc_id") == F.col("component_id")
        return materialize(
            doc_components.withColumn("kept", is_kept), "near-duplicates"
        )


def _compute_sketches(texts: DataFrame, minhash: BitMinHash) -> DataFrame:
    """Compute each shingle set's size, ``digest`` (null if empty), ``bands`` and ``signature``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, 2**19):
            shingle_sets = minhash.shingle_sets(chunk["text"])
            band_keys, signatures = minhash.sketch(shingle_sets)
            digests = [
                hashlib.sha256(shingles).digest()[:16] if len(shingles) else None
                for shingles in shingle_sets
            ]
            offsets = np.arange(
                0, band_keys.size + 1, band_keys.shape[1], dtype=np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "carrier": chunk["carrier"],
                    "n_shingles": signatures[:, 0].astype(np.int64),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": pa.ListArray.from_arrays(
                        offsets, band_keys.ravel().view(np.int64)
                    ),
                    "signature": [signature.tobytes() for signature in signatures],
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, carrier bigint, n_shingles bigint, "
        "digest binary, bands array<bigint>, signature binary",
    )


def _select_representatives(sketches: DataFrame) -> DataFrame:
    min_id_sketch = F.min(
        F.struct(F.col("doc_id").alias("id"), "carrier", "bands", "signature")
    )
    representatives = (
        sketches.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(min_id_sketch.alias("first"))
    )
    return representatives.select("digest", "first.*")


def _find_candidate_buckets(
    representatives: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of LSH buckets with multiple entries, joining signatures only to those."""
    entries = representatives.select("id", F.explode("bands").alias("group"))
    shared_keys = (
        entries.groupBy("group").count().filter(F.col("count") > 1).select("group")
    )
    members = skew_join(
        entries, scratch.store(shared_keys, "buckets"), ["group"], ["id"], "left_semi"
    )
    return members.join(
        representatives.select("id", F.col("signature").alias("payload")), "id"
    )


def _with_shingle_sets(candidates: DataFrame, minhash: BitMinHash) -> DataFrame:
    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            parts = zip(
                chunk["signature"].to_pylist(), minhash.shingle_sets(chunk["text"])
            )
            payloads = [signature + shingles.tobytes() for signature, shingles in parts]
            yield pa.record_batch(
                {"group": chunk["group"], "id": chunk["id"], "payload": payloads}
            )

    return candidates.mapInArrow(
        build_payloads, "group bigint, id bigint, payload binary"
    )


def _find_component_min_ids(edges: DataFrame) -> DataFrame:
    components = connected_components(edges, "id", "other").toDF("id", "component")
    min_ids = components.groupBy("component").agg(F.min("id").alias("smallest"))
    return skew_join(components, min_ids, ["component"], ["id"]).drop("component")
