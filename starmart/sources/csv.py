"""Read delimited text deliveries, recovering column names and number types.

The demographics file arrives as `;`-separated text with a header whose names
may carry spaces and hyphens ("Median Age", "Foreign-born").  Columns are read
as text, matched to the declared columns by name with spaces, hyphens and case
ignored, and then converted to the declared types; empty fields are NULL and a
value that is not a number gives NULL rather than failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import DEMOGRAPHICS_SCHEMA


def _canonical(name: str) -> str:
    return re.sub(r"[^0-9a-z]", "", name.lower())


def scan_csv(spark: SparkSession, path: str, sep: str = ";",
             schema: T.StructType | None = None) -> DataFrame:
    """Delimited text with a header line.

    With `schema`, header names are matched to its fields and values are
    converted to its types; without, Spark infers the types from the values.
    """
    if schema is None:
        return spark.read.csv(path, sep=sep, header=True, inferSchema=True)
    raw = spark.read.csv(path, sep=sep, header=True, inferSchema=False)
    by_name = {_canonical(c): c for c in raw.columns}
    missing = [f.name for f in schema.fields if _canonical(f.name) not in by_name]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    return raw.select(*[
        F.col(f"`{by_name[_canonical(f.name)]}`").try_cast(f.dataType).alias(f.name)
        for f in schema.fields])


def scan_demographics_csv(spark: SparkSession, path: str) -> DataFrame:
    """City demographics from `;`-separated text, in the declared schema."""
    return scan_csv(spark, path, sep=";", schema=DEMOGRAPHICS_SCHEMA)
