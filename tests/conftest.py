import os
from pathlib import Path

import pytest

from tests import made_up
from tillroll.session import build_session
from tillroll.sources import scratch


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        # Queries on small tables are too short to benefit from the optimising JIT or large pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose any step that shifts local timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name):
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(root) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small synthetic tables of edge-case rows and return their directory."""
    output_dir = tmp_path_factory.mktemp("odd")
    history = made_up.make_edge_case_history()
    return made_up.write_tables(
        output_dir,
        history,
        made_up.make_edge_case_feed(history),
        made_up.EDGE_CASE_RECORDS,
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def too_large_to_broadcast(monkeypatch, many_partitions):
    """Lower the broadcast and partition size thresholds to force the large-table code path."""
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(scratch, "PARTITION_BYTES", 500)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("too_large_to_broadcast")
