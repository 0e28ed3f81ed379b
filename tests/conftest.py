import os
import tempfile
from pathlib import Path

import pytest

from salesmart.session import build_session


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and the odd tables (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


# Python workers started by Spark import the package from the repository root.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (str(Path(__file__).resolve().parents[1]), os.environ.get("PYTHONPATH")) if p
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salesmart-tests-")
    session = build_session(
        "local[*]",
        "salesmart-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="salesmart-out-")
