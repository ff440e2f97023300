"""Shared Spark session and warehouse fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from motorbook.session import build_session
from tests.warehouses import write_edge_case_warehouse, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.driver.memory": "4g",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return data_dir


@pytest.fixture(scope="session")
def warehouses(
    tmp_path_factory: pytest.TempPathFactory, samples: str
) -> dict[str, str]:
    """Return warehouse paths by name: two sample datasets, an edge-case dataset and an empty one."""
    return {
        "small": f"{samples}/sf0.001",
        "medium": f"{samples}/sf0.01",
        "awkward": write_edge_case_warehouse(tmp_path_factory.mktemp("awkward")),
        "empty": write_warehouse(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a session config value for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
