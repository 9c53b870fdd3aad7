"""Session-level helpers: shared checkpoint folder, scratch folders, formats."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's Avro data source; the full class name works whether or not the
# short name "avro" is registered in the deployment.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without one gets a private temporary folder; on a cluster a
    machine-local folder would be lost with its executor, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares"
            )
        configured = tempfile.mkdtemp(prefix="kinora-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


_settings_lock = threading.Lock()
_settings: dict[tuple[int, str], list] = {}


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Within this scope, a session setting that writers can't take as an option has ``value``.

    It holds while at least one scope is open, from any thread, and the previous
    value is restored when the last one closes.
    """
    with _settings_lock:
        users = _settings.setdefault((id(spark), key), [0, None])
        if users[0] == 0:
            users[1] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        users[0] += 1
    try:
        yield
    finally:
        with _settings_lock:
            users[0] -= 1
            if users[0] == 0:
                if users[1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, users[1])
                del _settings[id(spark), key]


def unsorted_folders(spark: SparkSession):
    """Within this scope, a task that writes to several folders keeps their files open, instead of sorting all its rows."""
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "32")


def write_folders(df: DataFrame, path: str, column: str) -> None:
    """Writes ``df`` with a folder for each value of ``column``."""
    with unsorted_folders(df.sparkSession):
        df.write.partitionBy(column).parquet(path)


def stored(df: DataFrame, label: str, folders: str | None = None, deal: bool = True) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    This ends its lineage, so a lost executor costs no more than its own
    tasks, and gives later joins a table of known size.  ``folders`` is the
    last column, if readers will ask for one of its values at a time.  Rows are
    then dealt out by it first, so that each folder has few files.  Without
    ``deal`` each task writes its own rows to all folders instead, which is for
    large tables and few folders.
    """
    path = new_run_dir(df.sparkSession, label)
    if folders:
        write_folders(df.hint("rebalance", folders) if deal else df, path, folders)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for per-run databases and views."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
