import pytest

from sitewarden.operators import frames, salting
from sitewarden.session import start_session
from sitewarden.sources import filesystem, versioned
from tests.awkward_data import write_edge_case_tables
from tests.support import sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "sitewarden tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Toronto",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows as a new dataset and returns its directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure, monkeypatch):
    """Simulate large data by disabling partition coalescing and salting every repeated key."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(salting, "_PROBED_SHARE", 1.0)
    monkeypatch.setattr(salting, "_FEWEST_SIGHTINGS", 2)


@pytest.fixture
def small_tasks(monkeypatch):
    """Return a function that overrides the number of rows per task."""
    return lambda num_rows: monkeypatch.setattr(frames, "_ROWS_PER_TASK", num_rows)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate a crash by failing a table's next commit after its files are written."""

    def inject_failure(table):
        def fail_once(spark, path):
            if f"/{table}/" not in path:
                return filesystem.create_marker(spark, path)
            monkeypatch.setattr(versioned, "create_marker", filesystem.create_marker)
            raise RuntimeError("stopped")

        monkeypatch.setattr(versioned, "create_marker", fail_once)

    return inject_failure
