"""Tests for exact deduplication against SQL and pure-Python reference implementations."""

import re
from collections import defaultdict

import duckdb

from tallyhouse.llm import exact_dedup, jobs
from tallyhouse.llm.jobs_sql import EXACT_DUPLICATE_GROUPS_SQL
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    make_documents,
    write_sample_with_texts,
)
from tests.support import assert_same_rows, to_sorted_rows


def test_report_matches_reference_sql(spark, tmp_path):
    variants = ["a b", "a  b", "a\t\r\nb", "a\x0bb", " a b", "a b ", "A b", "a b", "\n"]
    data_dir, _ = write_sample_with_texts(tmp_path, *variants, *EDGE_CASE_TEXTS)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{DOCUMENTS.path(data_dir)}/*.parquet").create_view(
            "documents"
        )
        expected = conn.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(jobs.exact_duplicate_report(spark, data_dir), expected)


def test_oversized_buckets_are_spilled_and_repartitioned_until_they_fit(
    at_scale, monkeypatch
):
    texts = [
        *random_words(1, 300),
        *random_words(1, 100),
        *["one text, many copies"] * 200,
        *["z" * 9000] * 2,
    ]
    max_unspilled_sizes = []
    original_partition = exact_dedup._partition

    def partition_spy(*args):
        partitioned_df = original_partition(*args)
        bucket_sizes_df = partitioned_df.filter("NOT spill").groupBy("bucket").count()
        max_unspilled_sizes.append(bucket_sizes_df.groupBy().max("count").first()[0])
        return partitioned_df

    monkeypatch.setattr(exact_dedup, "_partition", partition_spy)
    at_scale.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    actual_df = exact_dedup.exact_duplicates(
        make_documents(at_scale, texts), bucket_bytes=1024
    )

    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"\s+", " ", text)].append(doc_id)
    expected = [
        (n, ids[0], len(ids), n == ids[0]) for ids in groups.values() for n in ids
    ]
    assert to_sorted_rows(actual_df.drop("digest")) == sorted(expected)
    assert len(max_unspilled_sizes) > 1 and max(max_unspilled_sizes) <= 8


def test_find_first_occurrences_handles_hash_collisions():
    contents = [b"a", b"b", b"a", b"", b"b", b"ab"]
    first_indices = exact_dedup.find_first_occurrences(
        contents, [12] * 6, order=[5, 4, 3, 2, 1, 0]
    )
    assert first_indices.tolist() == [2, 4, 2, 3, 4, 5]
