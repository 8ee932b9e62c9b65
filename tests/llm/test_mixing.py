"""Tests for source mixing: hand-computed targets and statistical properties of the sample."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.mixing import mix_sources
from tests.llm.corpus import collect_by_id, write_corpus
from tests.support import make_dataframe, to_sorted_rows


def test_mix_approximates_capped_and_redistributed_targets(spark, at_scale, tmp_path):
    # In code point order, the weights are B 1, a 2, b 3, c 1, é 2 and null 3. Of 12,000 words, the
    # empty source c is capped at 0 and b at 300. Source a reaches its cap of 2,400 only after their
    # excess is redistributed. That leaves 9,300 words for a remaining weight of 6.
    sizes = {"B": 6000, "a": 800, "b": 100, "c": 0, "é": 3100, None: 2000}
    targets = {"B": 1550, "a": 2400, "b": 300, "c": 0, "é": 3100, None: 4650}
    rng = random.Random(1)
    rows = [(-1, None, None, "c")]
    for source_name, remaining in sizes.items():
        while remaining:
            size = min(remaining, rng.randint(1, 60))
            rows.append((len(rows), "\tword " * size, None, source_name))
            remaining -= size
    data_dir = write_corpus(tmp_path, documents=rows)
    report = collect_by_id(jobs.source_mix_report(spark, data_dir))

    sampled_sizes = defaultdict(int)
    for doc_id, text, _, source_name in rows:
        row = report[doc_id]
        assert (row["size"], row["source_size"]) == (
            len((text or "").split()),
            sizes[source_name],
        )
        assert row["target"] == pytest.approx(targets[source_name])
        assert (
            abs(row["copies"] - targets[source_name] / max(sizes[source_name], 1)) < 1
        )
        assert row["taken"] == row["copies"] * row["size"]
        sampled_sizes[source_name] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, abs=30)
    assert collect_by_id(jobs.source_mix_report(at_scale, data_dir)) == report


def test_sample_size_is_fixed_and_inclusion_is_proportional_to_importance(spark):
    # Sample 4 of 10 documents from each of 2,000 sources. The last has inclusion probability 1.
    importance = [1, 1, 2, 2, 3, 3, 4, 4, 4, 8]
    columns = "id AS doc_id", "string(id DIV 10) AS source", "1 AS size"
    doc_sizes_df = spark.range(20_000).selectExpr(*columns)
    weights_df = doc_sizes_df.select("source", F.lit(1).alias("weight")).distinct()
    doc_index = (F.col("doc_id") % 10).cast("int")
    mix_df = mix_sources(
        doc_sizes_df, weights_df, share=0.4, importance=F.lit(importance)[doc_index]
    )

    assert to_sorted_rows(
        mix_df.groupBy("source").sum("copies").drop("source").distinct()
    ) == [(4,)]
    inclusion_rates = [
        rate for _, rate in to_sorted_rows(mix_df.groupBy(doc_index).avg("copies"))
    ]
    assert inclusion_rates == pytest.approx(
        [weight / 8 for weight in importance], abs=0.035
    )
    assert inclusion_rates[-1] == 1


def test_source_without_weight_is_excluded_and_seed_changes_sample(spark):
    rows = [(n, "ab"[n % 2], 1) for n in range(200)]
    doc_sizes_df = make_dataframe(
        spark, "doc_id bigint, source string, size bigint", rows
    )
    weights_df = make_dataframe(
        spark, "source string, weight double", [("a", 5.0), ("absent", 1.0)]
    )
    samples = [
        to_sorted_rows(
            mix_sources(doc_sizes_df, weights_df, share=0.25, seed=seed).filter(
                "copies > 0"
            )
        )
        for seed in (1, 2)
    ]
    assert samples[0] != samples[1]
    assert all([row[1] for row in sample] == ["a"] * 50 for sample in samples)
