import math
import os
import tempfile

import duckdb
import pytest

from wanping.catalog import TABLES
from wanping.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[*]", partitions=8, app="wanping-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wanping-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return sf("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sf("sf0.01")


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df_rows):
    return sorted((tuple(norm(x) for x in r) for r in df_rows), key=repr)


def assert_same(spark_df, con, sql):
    a = rows_of(spark_df.collect())
    b = rows_of(con.execute(sql).fetchall())
    assert len(a) == len(b)
    assert a == b
