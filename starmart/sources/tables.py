"""Readers for the raw Parquet deliveries.

Each reader checks the schema of every delivered file against the declared one
before any row is read, then scans with the declared schema so column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.schemas import (
    ADMISSIONS_SCHEMA,
    DEMOGRAPHICS_SCHEMA,
    LABEL_LINES_SCHEMA,
    PAST_STAYS_SCHEMA,
    TEMPERATURE_SCHEMA,
)


# Footers that are read at the same time.
FOOTERS_AT_ONCE = 64


class SchemaMismatch(ValueError):
    """The delivered files do not carry the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` inside a delivery folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet file or a folder of files with the schema they carry."""
    return spark.read.parquet(path)


def check_schema(actual: T.StructType, expected: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every expected column exists with its type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def file_layouts(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """Each distinct Parquet layout among `files`, with one file that has it.

    Only footers are read, many at once, from any store that Spark can read.
    """
    hadoop, parquet = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jvm.org.apache.parquet
    as_path, conf = hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    as_input, readers = parquet.hadoop.util.HadoopInputFile, parquet.hadoop.ParquetFileReader

    def layout(file: str) -> str:
        reader = readers.open(as_input.fromPath(as_path(file), conf))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPool(FOOTERS_AT_ONCE) as pool:
        return dict(zip(pool.imap(layout, files), files))


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  what: str) -> DataFrame:
    """Check the schema of every file at `path`, then scan with the declared schema.

    One bad file anywhere in a folder stops the read before any row is read.  Files
    of equal layout are checked once.
    """
    declared = spark.read.schema(schema).parquet(path)
    files = [unquote(f) for f in declared.inputFiles()]
    if not files:
        raise SchemaMismatch(f"{what}: no files in {path}")
    for file in file_layouts(spark, files).values() if len(files) > 1 else files:
        check_schema(spark.read.parquet(file).schema, schema, f"{what}, {file}")
    return declared


def scan_admissions(spark: SparkSession, path: str) -> DataFrame:
    """Admission records, all 28 declared columns, every row unchanged."""
    return read_declared(spark, path, ADMISSIONS_SCHEMA, "admissions")


def scan_past_stays(spark: SparkSession, path: str) -> DataFrame:
    """Admissions of an earlier year, whose departures are mostly known."""
    return read_declared(spark, path, PAST_STAYS_SCHEMA, "past_stays")


def scan_temperatures(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, TEMPERATURE_SCHEMA, "city_temperatures")


def scan_demographics(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, DEMOGRAPHICS_SCHEMA, "city_demographics")


def scan_label_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, LABEL_LINES_SCHEMA, "label_lines")
