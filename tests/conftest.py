"""Shared fixtures for the Spark session and the test datasets."""

import os
from functools import cache
from pathlib import Path

import pandas as pd
import pytest

from tests import datasets
from touchline.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(small, tmp_path_factory) -> str:
    """The small dataset with nulls, edge-case values, duplicate rows and a skewed ``player_id``."""
    return datasets.write_transformed_tables(
        small, tmp_path_factory.mktemp("messy"), datasets.make_messy
    )


@pytest.fixture(scope="session")
def reordered(small, tmp_path_factory) -> str:
    """The small dataset with each table's rows shuffled and split across multiple files."""
    return datasets.write_transformed_tables(
        small, tmp_path_factory.mktemp("reordered"), datasets.shuffle, parts=5
    )


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    return datasets.write_transformed_tables(
        tiny, tmp_path_factory.mktemp("empty"), lambda _, table: table[:0]
    )


@pytest.fixture(scope="session")
def result(spark):
    """A function that runs a job on a dataset and returns its output, cached for the session."""

    @cache
    def run_job(job, sf_dir: str) -> pd.DataFrame:
        return job(spark, sf_dir).toArrow().to_pandas()

    return lambda job, sf_dir: run_job(job, sf_dir).copy()
