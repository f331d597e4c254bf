import os
import uuid

import pytest

from tideline.session import build_session
from tideline.sources.tables import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def tables(spark, tmp_path):
    """Write small tables (name -> list of tuples in the declared column order) into a fresh folder."""

    def write(data: dict) -> str:
        folder = str(tmp_path / f"tables-{uuid.uuid4().hex[:8]}")
        for name, rows in data.items():
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def rows_of(df, order=None):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        rows.sort(key=lambda r: tuple((r[k] is None, r[k]) for k in order))
    return rows
