import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.operators.skew import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from tallyhouse.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables

# Force small inputs through the large-scale code paths: salted keys and no broadcast joins.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_CONF: "5",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _session_with_conf(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a fractional-hour UTC offset to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark):
    """Return a session that uses the large-scale code paths on small inputs."""
    return _session_with_conf(spark, LARGE_SCALE_CONF)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    return {
        "small": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "large": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def data_dir(data_dirs, tables):
    return data_dirs[tables]


@pytest.fixture(scope="session")
def job_runs(request, spark, data_dirs):
    """Submit all selected jobs to a thread pool up front and yield their futures.

    Small jobs spend most of their time in single-threaded query planning, so a few run at once.
    """

    def run_job(job, tables):
        session = _session_with_conf(
            spark, LARGE_SCALE_CONF if tables == "awkward" else {}
        )
        return job(session, data_dirs[tables]).toArrow()

    selected_runs = dict.fromkeys(
        (test.callspec.params["job"], test.callspec.params["tables"])
        for test in request.session.items
        if "result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=min(5, os.cpu_count()))
    yield {key: pool.submit(run_job, *key) for key in selected_runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, job, tables):
    """Return the output of ``job`` on ``tables``, for tests using ``support.parametrize_jobs``."""
    return job_runs[job, tables].result()
