"""Session-level locations the jobs need: reliable checkpoints and the warehouse.

Jobs read these from the session and only fall back to a folder under the
session's SQL warehouse directory when the cluster names none.  Both are shared
storage on a cluster, never a machine-local temporary folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.starmart.warehouse.dir"
# Spark setting for how many bytes of files a scan task takes at most.
SCAN_TASK_CONF = "spark.sql.files.maxPartitionBytes"
# Spark setting for how many bytes of rows go to a Python worker at once.
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Texts in a batch are held several times over, in the executor and its Python worker.
ARROW_BATCH_BYTES = 1 << 20


def _warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's reliable checkpoint folder (spark.checkpoint.dir).

    When the session names none, a folder under the SQL warehouse directory is
    used (and registered as the checkpoint directory where the session has a
    SparkContext).
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # sessions without a SparkContext, such as Spark Connect
    current = (sc.getCheckpointDir() if sc else None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not current:
        current = f"{_warehouse_root(spark)}/_checkpoints"
    if sc and not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def warehouse_dir(spark: SparkSession) -> str:
    """Folder holding the star-schema tables, one Parquet folder per table."""
    return spark.conf.get(WAREHOUSE_CONF, None) or f"{_warehouse_root(spark)}/starmart"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Jobs that run inside have `value` for a Spark SQL setting."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_scan_tasks(spark: SparkSession, most: int) -> Iterator[None]:
    """Tables read by jobs that run inside get scan tasks of at most `most` bytes."""
    allowed = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    with session_setting(spark, SCAN_TASK_CONF, str(min(most, allowed))):
        yield


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Python workers of jobs that run inside get rows in batches of a few MB."""
    with session_setting(spark, ARROW_BATCH_CONF, str(ARROW_BATCH_BYTES)):
        yield
