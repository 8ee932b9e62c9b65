"""Helpers to join, filter and sample a corpus while shuffling its text at most once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import fits_broadcast
from tallyhouse.workspace import materialize


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(column_name, F.lit("")).alias(column_name)


def join_by_id(
    docs: DataFrame, lookup: DataFrame, how: str, on: str = "doc_id"
) -> DataFrame:
    """Join documents to a narrow, materialized lookup table. The join key must not be skewed.

    A lookup table that is small enough is broadcast to avoid shuffling the text. Otherwise a
    shuffle hash join builds on the lookup side, so the text is never sorted.
    """
    return docs.join(
        lookup.hint("broadcast" if fits_broadcast(lookup) else "shuffle_hash"), on, how
    )


def exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``rejected``, preserving all columns."""
    rejected_ids = materialize(rejected.select("doc_id"), "rejected")
    return join_by_id(docs.filter(F.isnotnull("doc_id")), rejected_ids, "left_anti")


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row, with all columns, per ``doc_id`` that any decision marks as ``kept``."""
    flags_by_id = decisions.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), (F.count("*") > 1).alias("repeated")
    )
    rejected_or_duplicate = materialize(
        flags_by_id.filter(~F.col("kept") | F.col("repeated")), "unusual"
    )
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    unique_docs = join_by_id(
        docs_with_id, rejected_or_duplicate.select("doc_id"), "left_anti"
    )
    duplicate_ids = rejected_or_duplicate.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_by_id(docs_with_id, duplicate_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def bounded_sample(
    df: DataFrame, max_rows: int, key: Column, total_rows: int
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of ``total_rows`` rows by hashing ``key``."""
    key_hash = F.xxhash64(key)
    candidates = df.filter(F.pmod(key_hash, F.lit(max(total_rows, 1))) < 2 * max_rows)
    return candidates.orderBy(key_hash).limit(max_rows)
