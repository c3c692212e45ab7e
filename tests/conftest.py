import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from graftline.operators.frames import create_local_dataframe
from graftline.session import get_session
from tests import odd_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/Toronto",
        # The tests run thousands of tiny jobs, where the optimizing JIT compiler and large buffers only add overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn600m"
        ),
        "spark.buffer.pageSize": "4m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    # Retry failed tasks, as a cluster would.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Write a copy of the smallest sample dataset with edge-case rows added and return its path."""
    dataset_dir = tmp_path_factory.mktemp("dataset")
    odd_rows.write_dataset(data_root / "sf0.001", dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def raw(data_dir) -> dict[str, list[dict]]:
    """Load each table in ``data_dir`` as a list of dictionaries."""
    return {
        path.stem: pq.read_table(path).to_pylist()
        for path in Path(data_dir).glob("*.parquet")
    }


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and row tuples."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def many_partitions(configured):
    """Disable AQE partition coalescing so that even small inputs span multiple shuffle partitions."""
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
