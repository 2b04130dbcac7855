"""Daily updates of stored tables, one filing day at a time.

Both jobs give the same result in whatever order filing days are applied and however
often one is repeated.  Without filing days they start over from all admissions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.scalar import sas_date
from starmart.operators.dimensions import record_date
from starmart.plans.inputs import Inputs
from starmart.plans.warehouse import path_exists
from starmart.schemas import ADMISSIONS_SCHEMA
from starmart.session import small_scan_tasks, warehouse_dir

CURRENT_SCHEMA = T.StructType([*ADMISSIONS_SCHEMA.fields, T.StructField("record_date", T.DateType())])
FIGURES_SCHEMA = "i94addr string, day date, arrivals long, departures long"
SLOTS = ("a", "b")
# Each scan task sorts its rows by record in memory, where they take over ten times their stored size.
REFRESH_TASK_BYTES = 16 << 20


def filed_on(days: Iterable[dt.date | None]) -> Column:
    """Whether an admission was filed on one of `days`; None stands for no valid date.

    Dates compare as their text, so the filter reaches the scan.
    """
    days = list(days)
    filed = F.col("dtadfile").isin([f"{d:%Y%m%d}" for d in days if d is not None])
    return filed | record_date().isNull() if None in days else filed


def current_slot(spark: SparkSession, store: str) -> tuple[int, str]:
    """(number of the last finished refresh, its slot); 0 and the last slot before any."""
    if not path_exists(spark, f"{store}/journal"):
        return 0, SLOTS[-1]
    last = (spark.read.schema("refresh long, slot string").parquet(f"{store}/journal")
            .agg(F.max(F.struct("refresh", "slot"))).first()[0])
    return tuple(last) if last else (0, SLOTS[-1])


def current_admissions(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: the latest filed version of every admission record."""
    refresh, slot = current_slot(spark, store)
    if not refresh:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return spark.read.schema(CURRENT_SCHEMA).parquet(f"{store}/{slot}")


def refresh_current_admissions(spark: SparkSession, base_dir: str,
                               filing_days: Iterable[dt.date | None] | None = None,
                               store: str | None = None) -> DataFrame:
    """Apply the admissions filed on `filing_days` to the stored table and return it.

    A record's version with the latest filing day stays; rows without a valid filing
    date (None) are older than any.  Of several versions filed on a day the greatest
    by its columns stays, so the order of refreshes doesn't matter.

    The table lies in one of two folders.  A refresh writes the other one and then
    names it in a journal, so a run stopped at any moment leaves the earlier table
    whole.  Each refresh rewrites the table: apply several days at once where possible.
    """
    store = store or f"{warehouse_dir(spark)}_current_admissions"
    refresh, slot = current_slot(spark, store)
    versions = Inputs(spark, base_dir).admissions
    if filing_days is not None:
        versions = versions.where(filed_on(filing_days))
    versions = versions.withColumn("record_date", record_date())
    if filing_days is not None:
        versions = versions.union(current_admissions(spark, store))
    others = [c for c in ADMISSIONS_SCHEMA.names if c != "cicid"]
    latest = versions.groupBy("cicid").agg(F.max(F.struct("record_date", *others)).alias("row"))
    following = SLOTS[1 - SLOTS.index(slot)]
    with small_scan_tasks(spark, REFRESH_TASK_BYTES):
        (latest.select("cicid", *[F.col(f"row.{c}").alias(c) for c in others], "row.record_date")
         .write.mode("overwrite").parquet(f"{store}/{following}"))
    (spark.createDataFrame([(refresh + 1, following)], "refresh long, slot string")
     .coalesce(1).write.mode("append").parquet(f"{store}/journal"))
    return current_admissions(spark, store)


def daily_figures(admissions: DataFrame) -> DataFrame:
    """(filing_day, i94addr, day, arrivals, departures): what each filing day brings."""
    events = F.array(*[F.struct(sas_date(c).alias("day"), F.lit(a).alias("arrivals"), F.lit(1 - a).alias("departures"))
                       for c, a in (("arrdate", 1), ("depdate", 0))])
    return (admissions.select(record_date().alias("filing_day"), "i94addr", F.inline(events))
            .where(F.col("day").isNotNull()).groupBy("filing_day", "i94addr", "day")
            .agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")))


def refresh_daily_dashboard(spark: SparkSession, base_dir: str,
                            filing_days: Iterable[dt.date | None] | None = None,
                            store: str | None = None) -> DataFrame:
    """Arrivals and departures per state and day, after counting in `filing_days`.

    What each filing day brought is stored in a folder of its own.  Applying a day
    replaces that folder and leaves the others, so late records correct earlier days
    and a repeated or stopped run counts nothing twice.  The figures are sums over
    the folders; admissions of other filing days are not read again.
    """
    store = store or f"{warehouse_dir(spark)}_dashboard"
    admissions = Inputs(spark, base_dir).admissions
    if filing_days is None:
        (daily_figures(admissions).repartition("filing_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("filing_day").parquet(store))
    for day in filing_days or ():
        (daily_figures(admissions.where(filed_on([day]))).drop("filing_day").coalesce(1)
         .write.mode("overwrite").parquet(f"{store}/filing_day={day or '__HIVE_DEFAULT_PARTITION__'}"))
    figures = (spark.read.schema(FIGURES_SCHEMA).parquet(store).groupBy("i94addr", "day")
               .agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")))
    # A state has one row per day here.
    week = Window.partitionBy("i94addr").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    year = (Window.partitionBy("i94addr", F.year("day")).orderBy("day")
            .rowsBetween(Window.unboundedPreceding, 0))
    return figures.select("i94addr", "day", "arrivals", "departures",
                          F.sum("arrivals").over(week).alias("arrivals_7_days"),
                          F.sum("arrivals").over(year).alias("arrivals_this_year"))


# DuckDB statements of both results after all filing days, over a view of the admissions.
CURRENT_RECORD_DATES_SQL = r"""
SELECT cicid, max(CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}')
                  THEN try_strptime(dtadfile, '%Y%m%d')::DATE END) AS record_date
FROM admissions GROUP BY cicid
"""

DAILY_DASHBOARD_SQL = r"""
WITH events AS (
  SELECT i94addr, DATE '1960-01-01' + trunc(arrdate)::INTEGER AS day, 1 AS a, 0 AS d
  FROM admissions WHERE arrdate IS NOT NULL AND NOT isnan(arrdate)
  UNION ALL
  SELECT i94addr, DATE '1960-01-01' + trunc(depdate)::INTEGER, 0, 1
  FROM admissions WHERE depdate IS NOT NULL AND NOT isnan(depdate)),
figures AS (SELECT i94addr, day, sum(a)::BIGINT AS arrivals, sum(d)::BIGINT AS departures
            FROM events GROUP BY ALL)
SELECT f.*,
  (SELECT sum(arrivals) FROM figures o WHERE o.i94addr IS NOT DISTINCT FROM f.i94addr
     AND o.day BETWEEN f.day - 6 AND f.day)::BIGINT AS arrivals_7_days,
  (SELECT sum(arrivals) FROM figures o WHERE o.i94addr IS NOT DISTINCT FROM f.i94addr
     AND o.day BETWEEN date_trunc('year', f.day) AND f.day)::BIGINT AS arrivals_this_year
FROM figures f
"""
