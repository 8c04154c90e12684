"""Shared fixtures. Set the TEST_DATA_DIR environment variable to the directory containing the sample tables."""

import itertools
import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from candlemill.session import build_session
from candlemill.storage import files
from candlemill.storage.warehouse import Warehouse
from tests.odd_market import odd_market, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone that differs from both UTC and the exchange's by a fractional number of hours.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Thousands of tiny jobs run faster without checksum files and with only the C1 JIT compiler.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def interpreted(spark) -> Iterator[None]:
    """Disable codegen and plan strings for job step tests, where they dominate the runtime on tiny inputs."""
    settings = {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.sql.maxPlanStringLength": "0",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables' folder {scale}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_market())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in odd_market()}
    )


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that injects and expects a job failure just before the given commit (zero-based)."""

    @contextmanager
    def inject_failure(commit_index: int) -> Iterator[None]:
        original_create_text = files.create_text
        call_counter = itertools.count()

        def create_text_or_fail(*args) -> None:
            if next(call_counter) == commit_index:
                raise RuntimeError("stopped by the test")
            original_create_text(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "create_text", create_text_or_fail)
            yield

    return inject_failure
