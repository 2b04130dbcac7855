"""How long visitors stay, and how many will arrive: figures for staffing and planning.

Admissions are reduced to counts per day or length of stay before any window or join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import sas_date
from starmart.operators.joins import materialize
from starmart.operators.lookups import decode_visa_purpose
from starmart.operators.staging import STAGING_SQL_PREFIX
from starmart.plans.inputs import Inputs

FORECAST_DAYS = 28
# Days before the forecast that give a port's share of all arrivals, and the level and
# weekday pattern of all arrivals together.
SHARE_DAYS = 56
LEVEL_DAYS = 28


def stay_survival_by_purpose(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Share of visitors still in the country after each number of days, by purpose.

    The product-limit estimate: who has not left by `as_of` (by default the latest arrival
    date) counts as present for as long as observed, and leaves the figures after that.
    """
    src = Inputs(spark, base_dir)
    arrival, departure = sas_date("arrdate"), sas_date("depdate")
    if as_of is None:
        as_of = src.admissions.agg(F.max(arrival)).first()[0]
    left = F.coalesce(departure <= F.lit(as_of), F.lit(False))
    stays = (decode_visa_purpose(src.admissions, src.labels, src.labels_bounded)
             .where((arrival <= F.lit(as_of)) & F.coalesce(departure >= arrival, F.lit(True)))
             .select("visa_category", left.alias("left"),
                     F.date_diff(F.when(left, departure).otherwise(F.lit(as_of)), arrival).alias("days")))
    # One row per purpose and length of stay reaches the windows.
    counts = stays.groupBy("visa_category", "days").agg(
        F.count(F.lit(1)).alias("observed"), F.count_if("left").alias("departed"))
    by_days = Window.partitionBy("visa_category").orderBy("days")
    at_risk = F.sum("observed").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    so_far = by_days.rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("at_risk", at_risk).where("departed > 0")
            .select("visa_category", "days", "at_risk", "departed",
                    F.product(1 - F.col("departed") / F.col("at_risk")).over(so_far).alias("still_here")))


def forecast_arrivals(counts: DataFrame, start: dt.date) -> DataFrame:
    """(i94port, day, forecast) for FORECAST_DAYS from `start`, from (i94port, day, arrivals).

    A port is expected to keep its share of all arrivals.  All arrivals together are
    expected to keep their recent level and weekday pattern, which single ports are too
    small to show.  Days from `start` on are not looked at.
    """
    before = F.date_diff(F.lit(start), "day")
    past = counts.where(before > 0)

    def arrivals_within(days: int):
        return F.coalesce(F.sum(F.when(before <= days, F.col("arrivals"))), F.lit(0))

    ports = past.groupBy("i94port").agg(arrivals_within(SHARE_DAYS).alias("recent"))
    totals = past.agg(arrivals_within(SHARE_DAYS).alias("all_recent"))
    weekdays = past.groupBy(F.weekday("day").alias("weekday")).agg(
        (arrivals_within(LEVEL_DAYS) / (LEVEL_DAYS // 7)).alias("expected"))
    days = (counts.sparkSession.range(FORECAST_DAYS)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
            .withColumn("weekday", F.weekday("day"))
            .join(weekdays, "weekday", "left").crossJoin(totals)
            .select(F.struct("day", F.coalesce(F.try_divide("expected", "all_recent"), F.lit(0.0)).alias("rate"))
                    .alias("ahead"))
            .agg(F.collect_list("ahead").alias("days")))
    # `days` is one row with an entry per forecast day.
    return (ports.crossJoin(F.broadcast(days)).select("i94port", "recent", F.inline("days"))
            .select("i94port", "day", (F.col("recent") * F.col("rate")).alias("forecast")))


def forecast_port_arrivals(spark: SparkSession, base_dir: str, start: dt.date | None = None) -> DataFrame:
    """Expected arrivals of each port on each of four weeks' days, beside what then arrived.

    By default the last four weeks of the table are forecast.  `actual` is NULL for days
    after the latest arrival.
    """
    day = sas_date("arrdate")
    counts = materialize(Inputs(spark, base_dir).admissions
                         .where(day.isNotNull() & F.col("i94port").isNotNull())
                         .groupBy("i94port", day.alias("day")).agg(F.count(F.lit(1)).alias("arrivals")))
    latest = counts.agg(F.max("day")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "i94port string, day date, forecast double, actual long")
    start = start or latest - dt.timedelta(days=FORECAST_DAYS - 1)
    arrived = F.when(F.col("day") <= F.lit(latest), F.coalesce("arrivals", F.lit(0)))
    return (forecast_arrivals(counts, start).join(counts, ["i94port", "day"], "left")
            .select("i94port", "day", "forecast", arrived.alias("actual")))


# DuckDB statement of the survival table, over views of the raw tables.
STAY_SURVIVAL_BY_PURPOSE_SQL = STAGING_SQL_PREFIX + r""",
dated AS (
  SELECT visa_category, CASE WHEN NOT isnan(arrdate) THEN trunc(arrdate)::INTEGER END AS a,
         CASE WHEN NOT isnan(depdate) THEN trunc(depdate)::INTEGER END AS d
  FROM clean_immigration),
stays AS (
  SELECT visa_category, coalesce(d <= last, false) AS gone, CASE WHEN d <= last THEN d ELSE last END - a AS days
  FROM dated, (SELECT max(a) AS last FROM dated) WHERE a IS NOT NULL AND (d IS NULL OR d >= a)),
steps AS (
  SELECT e.visa_category, e.days, e.departed,
    (SELECT count(*) FROM stays s WHERE s.visa_category IS NOT DISTINCT FROM e.visa_category
       AND s.days >= e.days) AS at_risk
  FROM (SELECT visa_category, days, count(*) AS departed FROM stays WHERE gone GROUP BY ALL) e)
SELECT visa_category, days, at_risk, departed,
  (SELECT product(1 - o.departed / o.at_risk) FROM steps o
   WHERE o.visa_category IS NOT DISTINCT FROM s.visa_category AND o.days <= s.days) AS still_here
FROM steps s
"""
