import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carbonlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="carbonlens-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carbonlens-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="carbonlens-test-")


def write_parquet(path: str, rows: list[dict], schema: pa.Schema) -> str:
    """Write rows (in this order) as a single Parquet file."""
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, path)
    return path
