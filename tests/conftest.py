"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast import Dimensions, Tables
from shelfcast.session import build_session
from shelfcast.sources import tables
from shelfcast.sources.workspace import create_summary_table
from tests import made_up

# On tables this small, the JVM's optimizing compiler costs more than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "shelfcast-tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest generated dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge cases and invalid data, and return their directory."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty version of every table and return their directory."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, awkward_dir: str) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_summary_table(spark, rows, schema)


@pytest.fixture(scope="session")
def raw_sales(table: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a factory for raw sales (date, block, shop, item, price, count), numbered from 1."""
    return lambda *rows: table(
        tables.SALES.schema, *((n, *row) for n, row in enumerate(rows, 1))
    )


@pytest.fixture(scope="session")
def dimensions(table: Callable[..., DataFrame]) -> Dimensions:
    return Dimensions(
        table(tables.ITEMS.schema, (1, " Чайник XL\t", 3), (2, "Mug", 3)),
        table(tables.CATEGORIES.schema, (3, "Kitchen ")),
        table(tables.SHOPS.schema, (5, "Online"), (57, "Омск ТЦ Север")),
    )


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
