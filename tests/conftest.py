import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import generate_messy_tables, write_inputs
from viewtally.session import build_session
from viewtally.sources.filesystem import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
        # DST transitions within the data's date range expose any use of the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables) -> str:
    return str(tables / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(tables) -> str:
    return str(tables / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def stop_at(monkeypatch) -> Callable:
    """Return a function that injects one write failure on table ``name`` after ``skip`` writes.

    The job fails once the data files are fully written: before they are committed to the table,
    or immediately after the commit if ``published`` is true.
    """
    original_publish = Location.publish_text

    def inject_failure(name: str, skip: int = 0, published: bool = False) -> None:
        write_counter = itertools.count()

        def failing_publish(location: Location, *args: str) -> None:
            should_fail = (
                location.path.endswith(f"{name}/versions")
                and next(write_counter) == skip
            )
            if published or not should_fail:
                original_publish(location, *args)
            if should_fail:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Location, "publish_text", failing_publish)

    return inject_failure


@pytest.fixture
def set_conf(spark) -> Iterator:
    """Yield a function that overrides Spark session options for the duration of one test."""
    original_conf = {}

    def set_option(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        spark.conf.set(name, value)
