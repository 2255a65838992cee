import os
from pathlib import Path

import pytest

from sectorflow.session import start_session
from tests.compare import settings


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to nine months of synthetic market data with about 200 stocks and eight workbooks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def few_rows(spark):
    """Tune Spark for tests that run many small queries, where codegen and query planning would dominate the runtime."""
    overrides = {
        "codegen.wholeStage": False,
        "codegen.factoryMode": "NO_CODEGEN",
        "adaptive.enabled": False,
    }
    overrides |= {"constraintPropagation.enabled": False, "shuffle.partitions": 1}
    with settings(
        spark, {f"spark.sql.{name}": value for name, value in overrides.items()}
    ):
        yield


@pytest.fixture
def data_dir(tmp_path) -> Path:
    return tmp_path / "data"


@pytest.fixture
def out_dir(tmp_path) -> Path:
    return tmp_path / "out"
