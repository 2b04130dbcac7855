"""Append warehouse tables to a relational database over JDBC.

Credentials come from the caller and are passed straight to the JDBC writer;
nothing is stored.  Spark's JDBC writer names the target columns in its
INSERT statements, so rows are matched by column name, never by position.
Tables are appended in load order (dimensions before the fact); a rejected
table stops the export, so later tables are not appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_built", T.LongType()),
    T.StructField("rows_read_back", T.LongType()),
])


def count_rows(spark: SparkSession, url: str, table: str, properties: dict) -> int:
    """Rows of a database table, counted by the database."""
    query = f"(SELECT COUNT(*) AS n FROM {table}) counted"
    return int(spark.read.jdbc(url, query, properties=properties).first()[0])


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict,
              num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Append `df` to an existing table, with at most `num_partitions` connections."""
    (df.write.option("numPartitions", num_partitions).option("batchsize", batch_size)
     .jdbc(url, table, mode="append", properties=properties))


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                  properties: dict, num_partitions: int = 8) -> DataFrame:
    """Append each table in order and report rows built versus rows the target gained."""
    report = []
    for name, df in tables.items():
        before = count_rows(spark, url, name, properties)
        built = df.count()
        sink_jdbc(df, url, name, properties, num_partitions)
        after = count_rows(spark, url, name, properties)
        report.append((name, built, after - before))
    return spark.createDataFrame(report, EXPORT_SCHEMA)
