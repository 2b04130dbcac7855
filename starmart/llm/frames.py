"""Small helpers shared by the text-preparation operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of a folder that holds one Parquet file or folder per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def put_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """`df` with `columns` at its end; input columns of those names are dropped.

    Names are compared the way the session resolves them, ignoring case.
    """
    taken = {c.lower() for c in columns}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in columns.items()])


def per_partition_count(rows: int, rows_each: int) -> int:
    """How many buckets hold `rows` with about `rows_each` in each; one at least."""
    return max(1, -(-rows // rows_each))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """`df` if it reads a stored table row by row, or else a stored copy of it."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return materialize(df)
    return df


def row_place() -> Column:
    """Where a row of a stored table lies; tells rows apart in every scan, however Spark splits files."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
