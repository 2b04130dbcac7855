"""Load the star schema: full refresh, rerun after a stop, and monthly update.

Tables are Parquet folders `<target>/<table>`; the fact is partitioned by
delivery year and month so a monthly update rewrites one partition and readers
prune the rest.

Full refresh: the nine tables are built, then written in load order
(dimensions before the fact).  Before each write the table's primary key is
checked.  The table gets one row per key; rows that repeat a key or have none
are set aside in `<target>/set_aside/<table>`, so no built row is lost.  Every
write replaces the folder's earlier contents, and Spark's output committer only
publishes a table's files when its whole write job succeeds, so a stopped run
never leaves rows of this run in a table it did not finish, and a rerun rewrites
each table whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.scalar import whole
from starmart.operators import dimensions as dims
from starmart.operators.cleaning import split_by_key, split_small_by_key
from starmart.operators.joins import materialize
from starmart.operators.staging import clean_immigration
from starmart.plans.inputs import Inputs
from starmart.plans.warehouse_tables import warehouse_tables
from starmart.schemas import FACT_IMMIGRATION, SPECS_BY_NAME, WAREHOUSE_TABLES, TableSpec
from starmart.session import warehouse_dir

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("load_order", T.IntegerType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_keys", T.LongType()),
    T.StructField("repeated_keys", T.LongType()),
    T.StructField("written", T.BooleanType()),
])


def table_location(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def set_aside_dir(target: str) -> str:
    """Folder of the built rows that break their table's primary key, one table each."""
    return f"{target.rstrip('/')}/set_aside"


def write_table(df: DataFrame, spec: TableSpec, target: str) -> None:
    """Replace the table's folder with `df` (partitioned as the spec says)."""
    writer = (df.select(*spec.column_names).write.mode("overwrite")
              .option("partitionOverwriteMode", "static"))
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(table_location(target, spec.name))


def read_table(spark: SparkSession, spec: TableSpec, target: str) -> DataFrame:
    """A written table with its declared columns, order and types (an empty
    table, which may hold no data files, reads as empty)."""
    df = spark.read.schema(spec.schema).parquet(table_location(target, spec.name))
    return df.select(*spec.column_names)


def read_stored_table(spark: SparkSession, spec: TableSpec, target: str) -> DataFrame:
    """As `read_table`, with whatever storage still gives: a missing table is empty and
    unreadable files are left out."""
    location = table_location(target, spec.name)
    if not path_exists(spark, location):
        return spark.createDataFrame([], spec.schema)
    return (spark.read.schema(spec.schema).option("ignoreCorruptFiles", "true")
            .parquet(location).select(*spec.column_names))


def reset_tables(spark: SparkSession, target: str,
                 specs: list[TableSpec] | None = None) -> None:
    """Replace each table with an empty one of its declared schema.

    Tables are emptied fact first and recreated dimensions first, so a reader
    never sees fact rows without their dimensions.
    """
    specs = WAREHOUSE_TABLES if specs is None else specs
    for spec in sorted(specs, key=lambda s: s.name != FACT_IMMIGRATION.name):
        write_table(spark.createDataFrame([], spec.schema), spec, target)


def key_report(spark: SparkSession, spec: TableSpec, target: str) -> tuple[int, int, int]:
    """(rows built, those with a NULL key, those whose key repeats) of a stored table.

    Rows set aside with a key repeat one that is stored, so counting them and their
    distinct keys gives all rows of repeated keys; the stored rows only need a count.
    """
    key = F.col(spec.key)
    aside = read_table(spark, spec, set_aside_dir(target)).agg(
        F.count(F.lit(1)).alias("rows"), F.count(key).alias("surplus"),
        F.count_distinct(key).alias("keys")).first()
    stored = read_table(spark, spec, target).count()
    return stored + aside.rows, aside.rows - aside.surplus, aside.surplus + aside["keys"]


def load_warehouse(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Check keys and write `tables` in load order; one report row per table."""
    report = []
    for order, (name, df) in enumerate(tables.items(), start=1):
        spec = SPECS_BY_NAME[name]
        split = split_by_key if spec is FACT_IMMIGRATION else split_small_by_key
        kept, aside = split(df.select(*spec.column_names), spec.key)
        write_table(aside, spec, set_aside_dir(target))
        write_table(kept, spec, target)
        report.append((name, order, *key_report(spark, spec, target), True))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def build_warehouse(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Full refresh of the nine tables from the delivery in `base_dir`; returns the report."""
    target = target or warehouse_dir(spark)
    return load_warehouse(spark, warehouse_tables(Inputs(spark, base_dir)), target)


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def partial_tables(spark: SparkSession, target: str) -> list[TableSpec]:
    """Tables whose folder exists but whose last write never committed.

    Spark's output committer writes the `_SUCCESS` marker only when a write
    job completes, so a folder without it holds a stopped run's leftovers.  A
    monthly load commits inside the month's partition, which counts as well.
    """
    out = []
    for spec in WAREHOUSE_TABLES:
        location = table_location(target, spec.name)
        months = "/".join(f"{column}=*" for column in spec.partition_by or [])
        markers = [f"{location}/_SUCCESS"] + [f"{location}/{months}/_SUCCESS"] * bool(months)
        if path_exists(spark, location) and not any(path_exists(spark, m) for m in markers):
            out.append(spec)
    return out


def rebuild_after_stop(spark: SparkSession, base_dir: str,
                       target: str | None = None) -> DataFrame:
    """Rerun the full refresh over whatever a stopped run left in `target`.

    Tables a stopped run left uncommitted are first replaced by empty tables,
    so no reader meets partial rows while this run is under way.  Then every
    table is rewritten whole, with its set-aside rows, and the report equals that
    of an uninterrupted run.
    """
    target = target or warehouse_dir(spark)
    for place in (target, set_aside_dir(target)):
        reset_tables(spark, place, partial_tables(spark, place))
    return build_warehouse(spark, base_dir, target)


def latest_batch(admissions: DataFrame) -> tuple[int, int]:
    """(year, month) of the latest delivery batch in the admissions."""
    row = admissions.agg(F.max(whole("i94yr", "int") * 100 + whole("i94mon", "int"))).first()
    return divmod(int(row[0]), 100)


def batch_rows(admissions: DataFrame, year: int, month: int) -> DataFrame:
    """Admissions of delivery batch (year, month); range predicates reach the scan."""
    return admissions.where((F.col("i94yr") >= year) & (F.col("i94yr") < year + 1)
                            & (F.col("i94mon") >= month) & (F.col("i94mon") < month + 1))


def load_month_incremental(spark: SparkSession, base_dir: str, year: int | None = None,
                           month: int | None = None, target: str | None = None) -> DataFrame:
    """Replace one delivery month in the fact and add newly seen dimension rows.

    The month's fact rows are built with the country and state codes of the
    whole temperature and demographics tables and overwrite exactly that
    month's partition.  The transportation, visa and date dimensions gain only
    rows they do not hold yet.  Loading the same month twice changes nothing.
    Returns the fact rows of that month after the load.
    """
    target = target or f"{warehouse_dir(spark)}_monthly"
    src = Inputs(spark, base_dir)
    if year is None or month is None:
        year, month = latest_batch(src.admissions)
    batch = clean_immigration(batch_rows(src.admissions, year, month), src.labels,
                              src.labels_bounded)

    fact = dims.fact_immigration(batch, src.country_codes, src.state_codes)
    partition = (f"{table_location(target, FACT_IMMIGRATION.name)}"
                 f"/num_year={year}/num_month={month}")
    (fact.drop(*FACT_IMMIGRATION.partition_by)
     .write.mode("overwrite").parquet(partition))

    values = materialize(dims.observed_values(batch))
    for name, built in dims.admission_dimensions(values).items():
        spec = SPECS_BY_NAME[name]
        location = table_location(target, name)
        if path_exists(spark, location):
            new_rows = materialize(built.subtract(read_table(spark, spec, target)))
            new_rows.write.mode("append").parquet(location)
        else:
            built.distinct().write.mode("overwrite").parquet(location)

    loaded = read_table(spark, FACT_IMMIGRATION, target)
    return loaded.where((F.col("num_year") == year) & (F.col("num_month") == month))


def export_warehouse_jdbc(spark: SparkSession, base_dir: str, url: str, user: str,
                          password: str, driver: str | None = None) -> DataFrame:
    """Append the nine built tables to a database in load order; report read-back counts."""
    from starmart.sources.jdbc import export_tables

    properties = {"user": user, "password": password}
    if driver:
        properties["driver"] = driver
    return export_tables(spark, warehouse_tables(Inputs(spark, base_dir)), url, properties)
