"""Join helpers: stored intermediate tables, size-checked broadcasts and key-set filters.

A broadcast is only ever requested for a side whose rows and bytes have been
measured (or that is bounded by the fixed code list).  Beyond the bounds the plain
join is returned and Spark shuffles both sides, with adaptive execution
splitting skewed partitions.
"""

from __future__ import annotations

import atexit
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir, session_setting, small_arrow_batches

# What a broadcast side may hold: rows, and bytes as stored (compressed).  Spark's driver
# holds it several times over.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 16 << 20
# Spark setting that drops a query's shuffle files when the query ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# File system and location of each stored table, while its frame is in use.
_stored: WeakKeyDictionary = WeakKeyDictionary()


def broadcast_if(df: DataFrame, bounded: bool) -> DataFrame:
    """Broadcast `df` when the caller has proven its size bound."""
    return F.broadcast(df) if bounded else df


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once as a Parquet table in the reliable checkpoint folder.

    The returned frame reads that table: its lineage is cut, it is computed
    exactly once however often it is used, and it survives executor loss.  The
    shuffle files behind it go once it is written.  The table itself goes with
    `release`, or else when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    with session_setting(spark, SHUFFLE_CLEANUP_CONF, "true"), small_arrow_batches(spark):
        df.write.parquet(path)
    context = spark.sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(context._jsc.hadoopConfiguration())
    atexit.register(_delete_table, files, location)
    table = spark.read.parquet(path)
    _stored[table] = files, location
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables made by `materialize` that no later step reads."""
    for table in tables:
        _delete_table(*_stored.pop(table))


def _delete_table(files, location) -> None:
    """Delete a table of this application; without a JVM the cluster's clean-up has to."""
    try:
        files.delete(location, True)
    except Exception as error:
        print(f"left behind {location}: {error}")


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize a small side once, measure it, and broadcast it only if small.

    The count comes from the written files' footers.  Beyond either bound the
    plain frame is returned and the join shuffles both sides.
    """
    table = materialize(df)
    files, location = _stored[table]
    small = (files.getContentSummary(location).getLength() <= max_bytes
             and table.count() <= max_rows)
    if not small:
        return table
    hinted = F.broadcast(table)
    _stored[hinted] = _stored[table]
    return hinted


def semi_filter(df: DataFrame, key: str | Column, keys: DataFrame,
                keys_col: str) -> DataFrame:
    """Rows of `df` whose key is non-NULL and occurs in `keys[keys_col]`.

    NULL keys never match, and repeated parent keys never repeat a row.
    """
    k = F.col(key) if isinstance(key, str) else key
    parent = keys.select(F.col(keys_col).alias("_semi_key")).where(
        F.col("_semi_key").isNotNull())
    return df.join(parent, k == F.col("_semi_key"), "left_semi")


def flag_membership(df: DataFrame, key: str | Column, keys: DataFrame,
                    keys_col: str, flag: str) -> DataFrame:
    """Add boolean `flag`: the key is non-NULL and occurs in `keys[keys_col]`.

    `keys` must hold distinct values so the left join never repeats a row.
    """
    k = F.col(key) if isinstance(key, str) else key
    marker = f"_{flag}_key"
    parent = keys.select(F.col(keys_col).alias(marker)).where(F.col(marker).isNotNull())
    return (df.join(parent, k == F.col(marker), "left")
            .withColumn(flag, F.col(marker).isNotNull())
            .drop(marker))
