from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from ringworthy.runtime import session
from ringworthy.sources.warehouse import Warehouse
from tests.awkward_bank import generate_edge_case_tables
from tests.helpers import get_executed_plan, write_bank_extracts


def _get_test_data_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Avoid coalescing small shuffles into one task, so tests exercise multiple partitions.
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    spark_session = session.start(local_cores=min(8, os.cpu_count()), options=options)
    spark_session.sparkContext.setLogLevel("ERROR")
    yield spark_session
    spark_session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of extracts for 1,000 customers."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of extracts for 10,000 customers, enough for model evaluation."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
