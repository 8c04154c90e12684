"""Corpus test fixtures. Set the TOKENIZER_DIR environment variable to the directory containing the tokenizer files."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def _override_conf(spark, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module", autouse=True)
def few_small_tasks(spark) -> Iterator[None]:
    """Reduce shuffle partitions and disable codegen, since compilation would dominate the runtime on tiny inputs."""
    settings = {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }
    with _override_conf(spark, settings | {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def as_at_scale(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with _override_conf(spark, settings):
        yield
