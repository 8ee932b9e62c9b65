"""End-to-end CLI tests, from the settings file to query results."""

import json
import math
from uuid import uuid4

import pytest

from tallyhouse import cli
from tallyhouse.deployment import DeploymentConfig
from tallyhouse.sources.tables import MESSAGES
from tallyhouse.sources.topics import KafkaTopic
from tallyhouse.streaming.progress import FLOW_PROGRESS
from tests.support import (
    time_at,
    make_dataframe,
    message,
    order,
    make_payload,
    payment,
    to_sorted_rows,
    write_tables,
)

FOLDER_SERVING_CONFIG = 'folder = "{root}/serving"'
DERBY_SERVING_CONFIG = """
jdbc_url = "jdbc:derby:memory:{name};create=true"
jdbc_class = "org.apache.derby.jdbc.EmbeddedDriver"
column_types = {{ string = "VARCHAR(200)", timestamp = "TIMESTAMP" }}
"""


@pytest.fixture
def tallyhouse(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test SparkSession and returns captured stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run(*argv):
        cli.main([str(arg) for arg in argv])
        return capsys.readouterr().out

    return run


def write_settings_file(root, topics, serving, stream=""):
    text = f'[topics]\n{topics}\n[serving]\n{serving}\n[stream]\nprogress_dir = "{{root}}/progress"'
    path = root / "settings.toml"
    path.write_text(
        f"{text}\nstate_partitions = 2\n{stream}".format(root=root, name=uuid4().hex)
    )
    return path


@pytest.mark.parametrize(
    ("serving", "stream", "further_reads"),
    [
        # The dead-letter flow skips landed files that contain no rejected records.
        (
            FOLDER_SERVING_CONFIG,
            "",
            {"landed_orders": 3, "landed_payments": 2, "dead_letters": 0},
        ),
        (DERBY_SERVING_CONFIG, "parse_once = false", {"dead_letters": 5}),
    ],
    ids=["folders", "database"],
)
def test_publish_stream_and_query(
    spark, tallyhouse, tmp_path, serving, stream, further_reads
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    settings_path = write_settings_file(
        tmp_path, 'folder = "{root}/topics"', serving, stream
    )
    config_args = "--config", settings_path
    data_dir = write_tables(
        tmp_path / "data",
        order_events=[
            order("a"),
            order("a"),
            order("b", time_at(1), product_id="p2", amount=25.0),
        ],
        payment_events=[
            payment("a"),
            payment("b", status="failed"),
            payment("c", status=""),
        ],
    )
    assert set(json.loads(tallyhouse("summary", *config_args)).values()) == {0.0}
    published = json.loads(tallyhouse("publish", *config_args, "--data", data_dir))
    assert published == {"orders": 3, "payments": 2}
    tallyhouse("stream", *config_args, "--until-caught-up")

    expected_summary = {"orders": 1.0, "revenue": 25.0, "payment_success_rate": 50.0}
    assert json.loads(tallyhouse("summary", *config_args)) == expected_summary
    assert json.loads(tallyhouse("top-products", *config_args)) == [
        {"product_id": "p2", "order_count": 1, "revenue": 25.0},
        {"product_id": "p1", "order_count": 1, "revenue": 10.0},
    ]
    progress = (
        DeploymentConfig.load(settings_path).serving.open(spark, FLOW_PROGRESS).read()
    )
    assert dict(to_sorted_rows(progress.groupBy("flow").sum("input_rows"))) == {
        "order_minutes": 3,
        "product_windows": 3,
        "payment_minutes": 2,
        **further_reads,
    }


def test_redrives_and_backfills_dead_letters_with_new_schema_version(
    spark, tallyhouse, tmp_path
):
    topics_config = 'folder = "{root}/topics"'
    settings_path = write_settings_file(tmp_path, topics_config, FOLDER_SERVING_CONFIG)
    config_args = ("--config", settings_path)
    application = DeploymentConfig.load(settings_path).marketplace(spark)
    v2_payloads = [
        make_payload(order(event_id, time_at(n)), schema_version=2)
        for event_id, n in (("b", 0), ("c", 5))
    ]
    payloads = [order("a"), *v2_payloads, *v2_payloads, None, order("d", time_at(60))]
    application.orders.append(make_dataframe(spark, MESSAGES, map(message, payloads)))
    tallyhouse("stream", *config_args, "--until-caught-up")

    write_settings_file(
        tmp_path, f"{topics_config}\nschema_versions = [1, 2]", FOLDER_SERVING_CONFIG
    )
    assert json.loads(tallyhouse("redrive", *config_args)) == {"recovered": 2}
    tallyhouse(
        "backfill",
        *config_args,
        "--since",
        "2026-10-01T12:00",
        "--until",
        "2026-10-01T12:05",
    )

    counts = application.minute_metrics.read().filter("metric_name = 'orders'")
    assert to_sorted_rows(counts.select("window_start", "metric_value")) == [
        (time_at(0), 2),
        (time_at(60), 1),
    ]
    products = application.product_metrics.read().select("window_start", "order_count")
    assert to_sorted_rows(products) == [(time_at(0), 2), (time_at(60), 1)]


@pytest.mark.parametrize(
    ("until", "complaint"),
    [
        ("2026-10-01T00:07", "not a multiple of five minutes"),
        ("2026-09-30", "is empty"),
    ],
)
def test_backfill_rejects_unaligned_or_empty_time_range(
    tallyhouse, tmp_path, until, complaint
):
    settings_path = write_settings_file(
        tmp_path, 'folder = "{root}/topics"', FOLDER_SERVING_CONFIG
    )
    with pytest.raises(SystemExit, match=complaint):
        tallyhouse(
            "backfill",
            "--config",
            settings_path,
            "--since",
            "2026-10-01",
            "--until",
            until,
        )


def test_exports_events_as_json_lines(tallyhouse, tmp_path):
    orders = [
        order("a"),
        order("refused", amount=0.0),
        order("not JSON", amount=math.nan),
    ]
    data_dir = write_tables(
        tmp_path / "data", order_events=orders, payment_events=[payment("b")]
    )
    tallyhouse("export", "--data", data_dir, "--output", tmp_path / "lines")
    text = "".join(file.read_text() for file in (tmp_path / "lines").glob("part-*"))
    assert sorted(json.loads(line)["event_id"] for line in text.splitlines()) == [
        "a",
        "b",
    ]


def test_kafka_settings_are_applied_to_topics(spark, tmp_path):
    topics_config = 'kafka_servers = "k:9092"\norders = "shop.orders"\nkafka_options.minPartitions = "9"'
    application = DeploymentConfig.load(
        write_settings_file(tmp_path, topics_config, FOLDER_SERVING_CONFIG)
    ).marketplace(spark)
    assert application.orders == KafkaTopic(
        "shop.orders", "k:9092", {"minPartitions": "9"}
    )


@pytest.mark.parametrize(
    ("topics", "limit", "complaint"),
    [
        ('folder = "t"', 0, "from 1 to 100"),
        ('folder = "t"\nkafka_servers = "k"', 1, "either kafka_servers or folder"),
        ('foldr = "t"', 1, "foldr"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    tallyhouse, capsys, tmp_path, topics, limit, complaint
):
    settings_path = write_settings_file(tmp_path, topics, FOLDER_SERVING_CONFIG)
    with pytest.raises(SystemExit):
        tallyhouse("top-products", "--config", settings_path, "--limit", limit)
    assert complaint in capsys.readouterr().err
