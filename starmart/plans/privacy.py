"""Visitors' privacy: counts that single nobody out, and erasure on request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.scalar import is_valid_number, normalize_code, whole
from starmart.operators.joins import checked_broadcast, flag_membership, materialize
from starmart.plans.inputs import Inputs
from starmart.plans.quality import shared_admission_numbers
from starmart.plans.warehouse import build_warehouse, path_exists, read_table, set_aside_dir, table_location
from starmart.schemas import FACT_IMMIGRATION
from starmart.session import warehouse_dir

# Finest grouping first; each level drops the last field of the one before.
GROUP_FIELDS = ["birth_country_code", "gender", "age_band", "i94addr"]
MONTH = FACT_IMMIGRATION.partition_by
MONTHS_SCHEMA = "place string, num_year int, num_month int"


def publishable_groups(rows: DataFrame, fields: list[str], record: str, k: int) -> DataFrame:
    """Groups of at least `k` different records, from `fields` down to none.

    Rows of smaller groups go on to the next level, which drops the last field; the last
    level is one group of any size.  NULL is a value.  Groups that are large enough are
    few, so the rows are not shuffled to leave them out.
    """
    left = materialize(rows.groupBy(*fields, record).agg(F.count(F.lit(1)).alias("admissions")))
    levels = []
    for level in range(1, len(fields) + 2):
        kept = fields[:len(fields) + 1 - level]
        people = left.groupBy(*kept, record).agg(F.sum("admissions").alias("admissions"))
        groups = people.groupBy(*kept).agg(
            F.sum("admissions").alias("admissions"), F.count(F.lit(1)).alias("records"))
        large = checked_broadcast(groups.where(F.col("records") >= (k if kept else 1)))
        dropped = [F.lit(None).cast(rows.schema[f].dataType).alias(f) for f in fields[len(kept):]]
        levels.append(large.select(F.lit(level).alias("level"), *kept, *dropped, "admissions", "records"))
        if kept:
            same = reduce(lambda a, b: a & b, [F.col(f"l.{f}").eqNullSafe(F.col(f"g.{f}")) for f in kept])
            left = materialize(people.alias("l").join(large.alias("g"), same, "left_anti"))
    return reduce(DataFrame.union, levels)


def publish_anonymous_counts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Visitors per birth country, gender, age band and state in groups of `k` or more.

    Smaller groups are merged by leaving out the state, then the age band, the gender and
    the country; what is still too small then is one group.
    """
    age = F.col("i94bir")
    band = F.when(is_valid_number(age) & (age >= 0), (F.floor(age / 10) * 10).try_cast("int"))
    rows = Inputs(spark, base_dir).admissions.select(
        normalize_code("i94cit").alias("birth_country_code"), "gender", band.alias("age_band"), "i94addr", "cicid")
    return publishable_groups(rows, GROUP_FIELDS, "cicid", k)


def _fact_places(target: str) -> dict[str, str]:
    """Where fact rows are stored: the written table and the rows set aside."""
    return {"written": target, "set_aside": set_aside_dir(target)}


def _replace_months(spark: SparkSession, target: str, pending: str) -> None:
    """Replace the months that `pending` lists by the rows it holds for them."""
    for place, year, month in spark.read.schema(MONTHS_SCHEMA).parquet(f"{pending}/months").collect():
        rows = read_table(spark, FACT_IMMIGRATION, f"{pending}/{place}")
        location = table_location(_fact_places(target)[place], FACT_IMMIGRATION.name)
        (rows.where((F.col("num_year") == year) & (F.col("num_month") == month)).drop(*MONTH)
         .write.mode("overwrite").parquet(f"{location}/num_year={year}/num_month={month}"))


def erase_travellers(spark: SparkSession, base_dir: str, numbers: DataFrame | None = None,
                     target: str | None = None) -> DataFrame:
    """Erase all fact rows of some admission numbers from the stored warehouse.

    `numbers` has the column admission_number; by default these are the numbers that
    several records share.  Without `target` the default warehouse is refreshed first.
    Returns, per delivery month, the rows before, erased, and found in storage afterwards.

    Only months with rows to erase are rewritten.  Their other rows are first stored beside
    the warehouse (`<target>_erasure`), then a list of the months, and then each month is
    replaced from there.  A run that finds such a list finishes it first, so a rerun after
    a stop loses no row; do that rerun before loading anything else.
    """
    if target is None:
        target = warehouse_dir(spark)
        build_warehouse(spark, base_dir, target)
    pending = f"{target.rstrip('/')}_erasure"
    if path_exists(spark, f"{pending}/months/_SUCCESS"):
        _replace_months(spark, target, pending)
    if numbers is None:
        numbers = shared_admission_numbers(spark, base_dir).select(whole("admnum").alias("admission_number"))
    listed = checked_broadcast(numbers.select("admission_number").distinct())

    def flagged(place: str) -> DataFrame:
        stored = read_table(spark, FACT_IMMIGRATION, _fact_places(target)[place])
        return flag_membership(stored, "admission_number", listed, "admission_number", "erased")

    counts = materialize(reduce(DataFrame.union, [
        flagged(place).groupBy(F.lit(place).alias("place"), *MONTH)
        .agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("erased").alias("rows_erased"))
        for place in _fact_places(target)]))
    months = counts.where("rows_erased > 0").select("place", *MONTH)
    for place in _fact_places(target):
        affected = F.broadcast(months.where(F.col("place") == place).drop("place"))
        (flagged(place).where("NOT erased").join(affected, MONTH, "left_semi").select(*FACT_IMMIGRATION.column_names)
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*MONTH)
         .parquet(table_location(f"{pending}/{place}", FACT_IMMIGRATION.name)))
    months.coalesce(1).write.mode("overwrite").parquet(f"{pending}/months")
    _replace_months(spark, target, pending)
    # An empty list says that nothing is pending.
    spark.createDataFrame([], MONTHS_SCHEMA).write.mode("overwrite").parquet(f"{pending}/months")

    left = reduce(DataFrame.union, [read_table(spark, FACT_IMMIGRATION, root).select(*MONTH)
                                    for root in _fact_places(target).values()])
    found = left.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("rows_left"))
    return (counts.groupBy(*MONTH).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_erased").alias("rows_erased"))
            .join(found, MONTH, "left")
            .select(*MONTH, "rows_before", "rows_erased", F.coalesce("rows_left", F.lit(0)).alias("rows_left")))


# DuckDB statement of the published counts with groups of ten, over a view of the admissions.
PUBLISH_ANONYMOUS_COUNTS_SQL = r"""
WITH l1 AS (
  SELECT CAST(CASE WHEN NOT isnan(i94cit) THEN trunc(i94cit)::BIGINT END AS VARCHAR) AS c, gender AS g,
         CASE WHEN NOT isnan(i94bir) AND i94bir >= 0 THEN (floor(i94bir / 10) * 10)::INTEGER END AS b,
         i94addr AS a, cicid FROM admissions),
n1 AS (SELECT *, count(DISTINCT cicid) OVER (PARTITION BY c, g, b, a) AS n FROM l1),
n2 AS (SELECT c, g, b, cicid, count(DISTINCT cicid) OVER (PARTITION BY c, g, b) AS n FROM n1 WHERE n < 10),
n3 AS (SELECT c, g, cicid, count(DISTINCT cicid) OVER (PARTITION BY c, g) AS n FROM n2 WHERE n < 10),
n4 AS (SELECT c, cicid, count(DISTINCT cicid) OVER (PARTITION BY c) AS n FROM n3 WHERE n < 10),
published AS (
  SELECT 1 AS level, c, g, b, a, cicid FROM n1 WHERE n >= 10
  UNION ALL SELECT 2, c, g, b, NULL, cicid FROM n2 WHERE n >= 10
  UNION ALL SELECT 3, c, g, NULL, NULL, cicid FROM n3 WHERE n >= 10
  UNION ALL SELECT 4, c, NULL, NULL, NULL, cicid FROM n4 WHERE n >= 10
  UNION ALL SELECT 5, NULL, NULL, NULL, NULL, cicid FROM n4 WHERE n < 10)
SELECT level, c AS birth_country_code, g AS gender, b AS age_band, a AS i94addr,
       count(*) AS admissions, count(DISTINCT cicid) AS records
FROM published GROUP BY ALL
"""
