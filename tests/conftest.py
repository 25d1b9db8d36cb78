from __future__ import annotations

import os
from pathlib import Path

import pytest

from lendlake import build_session
from lendlake.sources import files
from tests.messy import generate_messy_database
from tests.support import configured, write_database


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny stages, for which full JIT compilation costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time so every test checks that results are time zone independent.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample databases sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_database(
        tmp_path_factory.mktemp("messy"), generate_messy_database(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_database(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins so that small inputs exercise shuffle joins."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def stop_at(monkeypatch):
    """Fail a job once, just before it writes the first progress marker containing ``marker`` (after, if ``published``)."""

    def inject_failure(marker: str, published: bool = False) -> None:
        original_create_text = files.create_text

        def failing_create_text(spark, path, text):
            if marker not in text:
                return original_create_text(spark, path, text)
            monkeypatch.setattr(files, "create_text", original_create_text)
            if published:
                original_create_text(spark, path, text)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(files, "create_text", failing_create_text)

    return inject_failure
