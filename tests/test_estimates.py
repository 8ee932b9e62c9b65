"""Validate sketches against exact results and evaluate models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models.forecast import forecast_orders
from tallyhouse.models.incidents import detect_incidents
from tallyhouse.models.payment_risk import score_payments
from tallyhouse.operators import sketches
from tallyhouse.plans import estimates, monitoring_sql
from tallyhouse.plans.estimates import DEFAULT_CUTOFF as CUTOFF
from tallyhouse.sources import tables as specs
from tests.support import (
    NOON,
    time_at,
    read_deduplicated_events,
    make_dataframe,
    order,
    payment,
    read_rows,
    to_records,
    to_sorted_rows,
    run_sql,
    parametrize_jobs,
)

SAMPLE_DATASETS = ("small", "large")
ALL_DATASETS = (*SAMPLE_DATASETS, "awkward", "empty")


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def read_orders_with_values(data_dir, *columns):
    return [
        row
        for row in read_deduplicated_events(specs.ORDER_EVENTS, data_dir)
        if all(map(row.get, columns))
    ]


@parametrize_jobs([estimates.approx_distinct_buyers], *ALL_DATASETS)
def test_distinct_buyer_estimates_are_within_five_percent(data_dir, result):
    orders = read_orders_with_values(data_dir, "user_id")
    buyers = defaultdict(list)
    first_hour = truncate_to_hour(
        min((row["event_time"] for row in orders), default=NOON)
    )
    for row in orders:
        hour = truncate_to_hour(row["event_time"])
        period_starts = {
            "hour": hour,
            "day": hour.replace(hour=0),
            "total": first_hour.replace(hour=0),
        }
        for period in period_starts.items():
            buyers[period].append(row["user_id"])
    assert [row[:3] for row in to_sorted_rows(result)] == sorted(
        (*p, len(b)) for p, b in buyers.items()
    )
    for grain, start, _, estimate in to_sorted_rows(result):
        assert estimate == pytest.approx(
            len(set(buyers[grain, start])), rel=0.05, abs=2
        )


def test_buyer_sketch_has_bounded_size_and_ignores_duplicates(spark):
    def estimate_buyers(num_orders):
        user_id = (F.col("id") % 200_000).cast("string").alias("user_id")
        sketches_df = sketches.hourly_buyer_sketches(
            spark.range(num_orders).select(user_id, F.lit(NOON).alias("event_time"))
        )
        assert len(sketches_df.first()["buyers"]) < 140_000
        return sketches.estimate_distinct_buyers(sketches_df).first()["buyers"]

    assert (
        estimate_buyers(200_000)
        == estimate_buyers(500_000)
        == pytest.approx(200_000, rel=0.05)
    )


@parametrize_jobs([estimates.approx_latency_percentiles], *ALL_DATASETS)
def test_latency_percentiles_have_bounded_rank_error(data_dir, result):
    durations = defaultdict(list)
    for row in read_rows(specs.API_REQUESTS, data_dir):
        if row["duration_s"] is not None and math.isfinite(row["duration_s"]):
            durations[truncate_to_hour(row["finished_at"]), row["path"]].append(
                row["duration_s"]
            )
    expected_counts = sorted((*key, len(values)) for key, values in durations.items())
    assert [row[:3] for row in to_sorted_rows(result)] == expected_counts
    for hour, path, n, *percentiles in to_sorted_rows(result):
        sorted_durations = sorted(durations[hour, path])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            low = math.floor((quantile - 0.002) * n)
            high = math.ceil((quantile + 0.002) * n)
            assert (
                sorted_durations[max(low, 1) - 1]
                <= estimate
                <= sorted_durations[min(high, n) - 1]
            )


@parametrize_jobs([estimates.approx_heavy_products], *ALL_DATASETS)
def test_heavy_hitters_include_frequent_products_and_exclude_rare_ones(
    data_dir, result
):
    rows = read_rows(specs.ORDER_EVENTS, data_dir)
    events = [row for row in rows if row["event_time"] and row["product_id"]]
    exact_counts = Counter(
        (row["event_time"].date(), row["product_id"]) for row in events
    )
    daily_totals = Counter(day for day, _ in exact_counts.elements())
    actual = to_sorted_rows(result)
    assert {row[:2] for row in actual} >= {
        k for k, n in exact_counts.items() if n >= daily_totals[k[0]] / 100
    }
    for day, product, estimate, total in actual:
        assert (
            total == daily_totals[day] and exact_counts[day, product] >= 0.005 * total
        )
        assert abs(estimate - exact_counts[day, product]) <= 0.0025 * total


@parametrize_jobs([estimates.payment_failure_model], *ALL_DATASETS)
def test_holdout_payment_scores_meet_auc_and_calibration_thresholds(
    tables, data_dir, result
):
    holdout = [
        row
        for row in read_deduplicated_events(specs.PAYMENT_EVENTS, data_dir)
        if row["event_time"] >= CUTOFF
    ]
    labels = sorted((row["event_id"], row["status"] == "failed") for row in holdout)
    assert [row[:2] for row in to_sorted_rows(result)] == labels
    failed, probability = (
        result[name].to_numpy() for name in ("failed", "failure_probability")
    )
    assert ((probability >= 0) & (probability <= 1)).all()
    if tables in SAMPLE_DATASETS:
        concordant_counts = np.searchsorted(
            np.sort(probability[~failed]), probability[failed]
        )
        assert concordant_counts.mean() / (~failed).sum() >= 0.7
        assert probability.mean() == pytest.approx(failed.mean(), abs=0.1)


def test_failure_probabilities_do_not_leak_post_cutoff_data(spark):
    rng = random.Random(6)
    orders = [order(f"e{n}", order_id=f"o{n}", user_id=f"u{n % 9}") for n in range(100)]
    payments = [
        payment(
            f"e{n}", time_at(n - 200), order_id=f"o{n % 100}", amount=rng.uniform(1, 99)
        )
        | {"status": rng.choice(["succeeded", "failed"])}
        for n in range(300)
    ]
    modified_payments = [
        p if p["event_time"] < NOON else p | {"status": "failed"} for p in payments
    ]
    modified_payments.append(payment("afterwards", time_at(999), order_id="o1"))

    def compute_scores(attempts):
        orders_df = make_dataframe(spark, specs.ORDER_EVENTS, orders)
        payments_df = make_dataframe(spark, specs.PAYMENT_EVENTS, attempts)
        return dict(
            to_sorted_rows(score_payments(orders_df, payments_df, NOON).drop("failed"))
        )

    modified_scores = compute_scores(modified_payments)
    del modified_scores["afterwards"]
    assert modified_scores == pytest.approx(compute_scores(payments), abs=1e-9)


@parametrize_jobs([estimates.order_volume_forecast], *ALL_DATASETS)
def test_forecast_beats_regional_mean_baseline(tables, data_dir, result):
    orders = read_orders_with_values(data_dir, "region")
    hourly_counts = Counter(
        (row["region"], truncate_to_hour(row["event_time"])) for row in orders
    )
    since = CUTOFF - timedelta(hours=72)
    recent_counts = Counter(
        region for region, hour in hourly_counts.elements() if since <= hour < CUTOFF
    )
    expected_keys = [
        (region, CUTOFF + timedelta(hours=n))
        for region in recent_counts
        for n in range(24)
    ]
    forecast = to_sorted_rows(result)
    assert [row[:3] for row in forecast] == sorted(
        (*key, hourly_counts[key]) for key in expected_keys
    )
    assert all(0 <= predicted < math.inf for *_, predicted in forecast)
    if tables in SAMPLE_DATASETS:
        error = sum(abs(actual - predicted) for *_, actual, predicted in forecast)
        assert error <= 0.9 * sum(
            abs(hourly_counts[key] - recent_counts[key[0]] / 72)
            for key in expected_keys
        )


def test_forecast_captures_daily_seasonality_and_ignores_one_off_spike(spark):
    seasonal_orders = [
        order(event_time=time_at(60 * h))
        for h in range(-72, 0)
        for _ in range(1 + (h % 24 > 11))
    ]
    spike_orders = [order(event_time=time_at(-60 * 20))] * 500
    future_orders = [order(event_time=time_at(5))] * 9
    orders_df = make_dataframe(
        spark, specs.ORDER_EVENTS, seasonal_orders + spike_orders + future_orders
    )
    forecast = to_sorted_rows(forecast_orders(orders_df, NOON))
    assert forecast[0][2] == 9
    assert [forecast[hour][3] for hour in (4, 18)] == pytest.approx([1, 2])


def test_forecast_learns_weekly_seasonality_from_history_older_than_three_days(spark):
    baseline = [order(event_time=time_at(60 * hour)) for hour in range(-24 * 21, 0)]
    peak_times = [
        time_at(60 * (hour - 168 * week)) for week in (1, 2, 3) for hour in (5, 6, 7)
    ]
    peaks = [order(event_time=time) for time in peak_times] * 10
    forecast = to_sorted_rows(
        forecast_orders(
            make_dataframe(spark, specs.ORDER_EVENTS, baseline + peaks), NOON
        )
    )
    assert forecast[6][3] > 8 and forecast[18][3] == pytest.approx(1)


@parametrize_jobs([estimates.buyer_segments], *ALL_DATASETS)
def test_buyer_segments_have_low_within_cluster_variance(tables, data_dir, result):
    amounts = defaultdict(list)
    for row in read_orders_with_values(data_dir, "user_id"):
        amounts[row["user_id"]].append(row["amount"])
    assert [row[:3] for row in to_sorted_rows(result)] == [
        (buyer, len(amounts[buyer]), pytest.approx(sum(amounts[buyer])))
        for buyer in sorted(amounts)
    ]
    labels = result["segment"].to_numpy()
    assert set(labels) <= set(range(5))
    if tables in SAMPLE_DATASETS:
        features = np.log(
            [result[name].to_numpy() for name in ("order_count", "revenue")]
        ).T
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array([features[labels == n].mean(axis=0) for n in range(5)])
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert (
            distances[range(len(features)), labels].sum() <= 0.22 * (features**2).sum()
        )


@parametrize_jobs([estimates.product_recommendations], *ALL_DATASETS)
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    tables, data_dir, result
):
    purchases, holdout = defaultdict(set), set()
    for row in read_orders_with_values(data_dir, "user_id", "product_id"):
        if row["event_time"] < CUTOFF:
            purchases[row["user_id"]].add(row["product_id"])
        else:
            holdout.add((row["user_id"], row["product_id"]))
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )

    recommended = defaultdict(list)
    for buyer, rank, product in to_sorted_rows(result):
        recommended[buyer].append(product)
        assert (
            rank == len(recommended[buyer])
            and product in buyer_counts
            and product not in purchases[buyer]
        )
    for buyer, products in purchases.items():
        assert len(set(recommended[buyer])) == min(
            10, len(buyer_counts) - len(products)
        )

    if tables in SAMPLE_DATASETS:
        popular = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            b: list(islice((p for p in popular if p not in purchases[b]), 10))
            for b in purchases
        }
        hits = sum((b, p) in holdout for b in purchases for p in recommended[b])
        assert hits > sum((b, p) in holdout for b in purchases for p in baseline[b])


def test_injected_incidents_are_detected_and_attributed_to_their_source(spark):
    rng = random.Random(7)
    counters, latencies, offsets = [], [], []
    for source in range(3):
        total, buckets = 0, [0] * 15
        for n in range(4 * 120):
            time, minute = time_at(seconds=15 * n), n // 4
            requests = rng.randrange(90, 110) * (
                9 if source == 1 and 20 <= minute < 30 else 1
            )
            total += requests
            buckets[11 if source == 2 and 50 <= minute < 60 else 3] += requests
            lag = 50_000 if source == 0 and 80 <= minute < 90 else rng.randrange(20)
            counters.append((time, f"api{source}", "/", 200, total))
            latencies.append(
                (time, f"api{source}", "/", list(accumulate(buckets)), 0.0)
            )
            offsets.append((time, "g", "t", source, 10**6, 10**6 - lag))

    incidents_df = detect_incidents(
        make_dataframe(spark, specs.COUNTER_SCRAPES, counters),
        make_dataframe(spark, specs.LATENCY_SCRAPES, latencies),
        make_dataframe(spark, specs.OFFSET_SNAPSHOTS, offsets),
    )
    top_sources_df = incidents_df.filter("source_rank = 1").select(
        "signal", "started_at", "ended_at", "source"
    )
    assert to_sorted_rows(top_sources_df) == [
        ("consumer_lag", time_at(80), time_at(90), "g/t/0"),
        ("latency_p95", time_at(50), time_at(60), "api2"),
        ("request_rate", time_at(20), time_at(30), "api1"),
    ]


def test_incident_reports_every_contributing_source_with_its_share(spark):
    def lag_at(partition, step):
        return (
            5000 * (partition + 1)
            if partition < 8 and 80 <= step < 100
            else 100 + step % 7
        )

    offsets = [
        (
            time_at(seconds=15 * step),
            "g",
            "t",
            partition,
            10**6,
            10**6 - lag_at(partition, step),
        )
        for partition in range(12)
        for step in range(240)
    ]
    empty_dfs = (
        make_dataframe(spark, spec, [])
        for spec in (specs.COUNTER_SCRAPES, specs.LATENCY_SCRAPES)
    )
    incidents_df = detect_incidents(
        *empty_dfs, make_dataframe(spark, specs.OFFSET_SNAPSHOTS, offsets)
    )
    shares = dict(to_sorted_rows(incidents_df.select("source", "source_share")))
    assert shares == pytest.approx(
        {f"g/t/{n}": (n + 1) / 36 for n in range(8)}, abs=0.002
    )


@parametrize_jobs([estimates.incident_detection], *ALL_DATASETS)
def test_incidents_have_valid_intervals_and_ranked_sources(tables, result):
    ranks_by_incident = defaultdict(list)
    for row in to_records(result):
        assert row["started_at"] < row["ended_at"] and abs(row["peak_score"]) >= 4
        ranks_by_incident[row["signal"], row["started_at"]].append(row["source_rank"])
    assert all(
        sorted(ranks) == list(range(1, len(ranks) + 1))
        for ranks in ranks_by_incident.values()
    )
    if tables in SAMPLE_DATASETS:
        assert {signal for signal, _ in ranks_by_incident} >= {
            "latency_p95",
            "consumer_lag",
        }


@parametrize_jobs([estimates.incident_detection], *SAMPLE_DATASETS)
def test_every_lag_alert_fires_during_an_incident(data_dir, result):
    incidents = [row for row in to_records(result) if row["signal"] == "consumer_lag"]
    alerts = to_records(run_sql(monitoring_sql.LAG_ALERT_PERIODS, data_dir))
    assert alerts
    for alert in alerts:
        assert any(
            row["started_at"] <= alert["fired_at"] <= row["ended_at"]
            for row in incidents
        )
