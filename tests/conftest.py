import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("listens", "listens_test", "tracks", "user_factors", "item_factors")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("feedrank-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedrank-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalize(value, places: int = 7):
    if isinstance(value, float):
        return round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    return value


def rows_of(rows, places: int = 7):
    return sorted(tuple(normalize(v, places) for v in r) for r in rows)
