"""Tests for query plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from tallyhouse.plans import commerce, ingest, monitoring, quality
from tallyhouse.sources.files import SharedPath
from tallyhouse.workspace import ScratchSpace, materialize, get_shared_root

# HotSpot does not JIT-compile methods above this bytecode size, however often they run.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(at_scale, data_dirs, capsys):
    at_scale.conf.set("spark.sql.adaptive.enabled", "false")
    at_scale.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain(job, mode="simple"):
        job(at_scale, data_dirs["awkward"]).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "topics"),
    [
        (ingest.product_metrics, 1),
        (ingest.rejected_events, 2),
        (quality.payload_schema_profile, 2),
    ],
)
def test_payload_is_parsed_once_without_python_udfs(plan_of, job, topics):
    plan = plan_of(job)
    assert plan.count("from_json(") <= topics and "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        ingest.order_metrics,
        quality.error_rate,
        quality.rule_violations,
        monitoring.latency_p95,
    ],
)
def test_generated_methods_stay_within_jit_size_limit(plan_of, job):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(job, "codegen"))
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


def test_partial_deduplication_precedes_shuffle_and_columns_are_pruned(plan_of):
    plan = plan_of(commerce.buyer_retention)
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "GreaterThan(amount,0.0)" in plan and "product_id" not in plan


@pytest.mark.parametrize(
    "job",
    [
        monitoring.request_rate,
        monitoring.latency_alert,
        monitoring.consumer_stall_recovery,
    ],
)
def test_reused_time_series_is_scanned_once(plan_of, job):
    assert plan_of(job).count("FileScan") == 1


@pytest.mark.parametrize(
    "job",
    [
        monitoring.operations_dashboard,
        monitoring.consumer_stall_recovery,
        monitoring.counter_samples,
        commerce.product_rank_movers,
        commerce.product_demand_spikes,
        commerce.paid_revenue_by_product,
        quality.watermark_sizing,
    ],
)
def test_plan_has_no_cartesian_product_broadcast_or_single_partition(plan_of, job):
    assert not re.search("Cartesian|Broadcast|SinglePartition", plan_of(job))


def test_intermediate_results_are_materialized_to_shared_storage(spark):
    assert get_shared_root(spark) == spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(get_shared_root(spark) in file for file in files)


def test_rollup_expands_only_preaggregated_rows(plan_of):
    downstream, _, upstream = plan_of(commerce.regional_revenue_rollup).partition(
        "Expand"
    )
    assert "Expand" not in upstream and "event_id" not in downstream
    assert re.match(
        r".*\n.*HashAggregate\(keys=\[kind#\d+, event_date#\d+, region#\d+\]", upstream
    )


def test_watermark_sizing_does_not_materialize_journals(spark, data_dirs):
    files = quality.watermark_sizing(spark, data_dirs["large"]).inputFiles()
    assert not any(get_shared_root(spark) in file for file in files)


def test_scratch_results_are_deleted_on_replace_or_context_exit(spark):
    def exists(df):
        return SharedPath(spark, df.inputFiles()[0]).exists()

    with ScratchSpace() as scratch:
        original_df = scratch.store(spark.range(3), "numbers")
        replacement_df = scratch.replace(
            original_df.selectExpr("id + 1 AS id"), "numbers"
        )
        assert not exists(original_df) and replacement_df.count() == 3
    assert not exists(replacement_df)
