import os
from pathlib import Path

import pytest

from gapcast.session import build_session
from gapcast.sources.files import Location
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("gapcast tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the tables as sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of tables at the smallest scale factor, with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Return a path that does not exist yet and contains characters that need URI escaping."""
    return Location(spark, tmp_path / "sjø 1")


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark SQL options for the duration of one test."""
    original_conf = {}

    def set_options(options: dict[str, object]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_options
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
