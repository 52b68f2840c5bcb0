"""Shared fixtures: one local Spark session for the whole run and the folder
of stored test tables, taken from TEST_DATA_DIR (it holds sf0.001, sf0.01,
sf0.1 and odd)."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from issuelens.session import build_session


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        app_name="issuelens-tests",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> Path:
    return data_dir()
