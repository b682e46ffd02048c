"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from hailwind.operators.slices import SLICE_ROWS_SETTING
from hailwind.session import SHARED_FOLDER_SETTING, build_session
from hailwind.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        # The inputs are too small for the JVM's optimizing compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset with daylight saving time exposes time-zone-dependent behavior.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("hailwind-tests", "local[*]", spark_conf)
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request: pytest.FixtureRequest, data_root: Path) -> str:
    """Return the path to the sample data or its optional copy with extra nulls and duplicates."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip("the sample data has no odd copy")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables with the sample schemas and return their directory."""
    output_dir = tmp_path_factory.mktemp("empty")
    for path in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(params=[1, 7])
def tiny_slices(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Limit slices to a few rows so that small inputs cross many slice boundaries."""
    spark.conf.set(SLICE_ROWS_SETTING, str(request.param))
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)
