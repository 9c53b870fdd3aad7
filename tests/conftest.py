import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = ["purchase_rows", "stored_purchases", "review_rows", "review_logs"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="kinora-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("kinora-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def tables(data_dir, scale):
    return os.path.join(data_dir, scale)


def duck_connection(folder):
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def assert_rows_match(actual, expected, key, float_columns=(), rel=1e-9, abs_tol=1e-6):
    """Compare two lists of dicts as bags keyed by ``key`` columns."""
    assert len(actual) == len(expected), (len(actual), len(expected))

    def sort_key(row):
        return tuple((row[k] is None, str(row[k])) for k in key)

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for a, e in zip(actual, expected):
        assert set(a) == set(e), (sorted(a), sorted(e))
        for col in a:
            av, ev = _norm(a[col]), _norm(e[col])
            if col in float_columns and av is not None and ev is not None:
                assert math.isclose(av, ev, rel_tol=rel, abs_tol=abs_tol), (col, a, e)
            else:
                assert av == ev, (col, a, e)
