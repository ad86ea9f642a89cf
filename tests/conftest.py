import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


def data_dir(name: str) -> str:
    """A folder of stored tables below the test-data root named by ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from salescope.session import build_session

    work = tempfile.mkdtemp(prefix="salescope-tests-")
    session = build_session(
        "salescope-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g", "spark.checkpoint.dir": work},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
