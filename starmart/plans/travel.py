"""When visitors come, how many are in the country, and how arrivals move over the months.

Every job reduces the admissions to counts per day, month or code first; windows and
joins only see those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import sas_date, whole
from starmart.operators.joins import materialize
from starmart.operators.staging import STAGING_SQL_PREFIX
from starmart.plans.climate import coded_readings
from starmart.plans.inputs import Inputs
from starmart.plans.quality import months_late


def presence_changes(admissions: DataFrame) -> DataFrame:
    """(i94addr, day, arrivals, present, no_departure): how the counts change on a day.

    A visitor adds one to `present` on arrival and takes it away on the day after the
    departure, or adds one to `no_departure` for good.  Who left before arriving
    changes neither, but still counts in `arrivals`.
    """
    arrival, departure = sas_date("arrdate"), sas_date("depdate")

    def change(day, arrivals: int, present, no_departure):
        return F.struct(day.alias("day"), F.lit(arrivals).alias("arrivals"),
                        present.alias("present"), no_departure.alias("no_departure"))

    stays = F.coalesce(departure >= arrival, F.lit(False)).cast("int")
    changes = F.array(change(arrival, 1, stays, departure.isNull().cast("int")),
                      change(F.date_add(departure, 1), 0, -stays, F.lit(0)))
    return (admissions.where(arrival.isNotNull())
            .select("i94addr", F.inline(changes)).where(F.col("day").isNotNull())
            .groupBy("i94addr", "day")
            .agg(*[F.sum(c).alias(c) for c in ("arrivals", "present", "no_departure")]))


def visitors_present_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors in each state on every day between the first and the last arrival.

    An interval sweep: running sums over the days on which a state's counts change,
    then one row for each day until the next change.  Work grows with admissions and
    with days, never with the days that each visitor stays.
    """
    changes = materialize(presence_changes(Inputs(spark, base_dir).admissions))
    last_arrival = changes.where("arrivals > 0").agg(F.max("day")).first()[0]
    by_day = Window.partitionBy("i94addr").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_arrival))
    counts = changes.where(F.col("day") <= F.lit(last_arrival)).select(
        "i94addr", F.col("day").alias("since"), until.alias("until"),
        *[F.sum(c).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
          for c in ("present", "no_departure")])
    return (counts.where("present > 0 OR no_departure > 0")
            .select("i94addr", F.explode(F.sequence("since", "until")).alias("day"),
                    "present", "no_departure"))


def monthly_arrival_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions per delivery month, their change and the share of late-reported ones.

    `change` compares with exactly the calendar month before and is NULL after a gap.
    """
    year, month = whole("i94yr", "int"), whole("i94mon", "int")
    counts = (Inputs(spark, base_dir).admissions
              .groupBy(year.alias("delivery_year"), month.alias("delivery_month"))
              .agg(F.count(F.lit(1)).alias("admissions"), F.count_if(months_late() > 0).alias("late")))
    # One row per delivery month reaches this window.
    month_before = (Window.orderBy(F.col("delivery_year") * 12 + F.col("delivery_month"))
                    .rangeBetween(-1, -1))
    return counts.select(
        "delivery_year", "delivery_month", "admissions",
        (F.col("admissions") - F.sum("admissions").over(month_before)).alias("change"),
        (F.col("late") / F.col("admissions")).alias("late_share"))


def arrivals_by_home_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals per country of birth and calendar month, with temperatures at home.

    One pass over the readings gives sums and counts per country and month; yearly
    means are the sums of those.
    """
    src = Inputs(spark, base_dir)
    arrivals = (src.fact_immigration.where(F.col("arrival_date").isNotNull())
                .groupBy("birth_country_code", F.month("arrival_date").alias("arrival_month"))
                .agg(F.count(F.lit(1)).alias("arrivals")))
    months = (coded_readings(src)
              .groupBy(F.col("country_code").alias("birth_country_code"),
                       F.month("dt").alias("arrival_month"))
              .agg(F.sum("AverageTemperature").alias("degrees"), F.count(F.lit(1)).alias("readings")))
    # Also a month without readings needs the year's mean, so that is kept per country.
    climate = months.groupBy("birth_country_code").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "arrival_month", F.col("degrees") / F.col("readings")))).alias("by_month"),
        (F.sum("degrees") / F.sum("readings")).alias("home_year_temperature"))
    return (arrivals.join(climate, "birth_country_code", "left")
            .select("birth_country_code", "arrival_month", "arrivals",
                    F.col("by_month")[F.col("arrival_month")].alias("home_month_temperature"),
                    "home_year_temperature"))


# DuckDB statements of the reports, over views of the raw tables; the tests run them
# against the Spark jobs.  The first joins every state's visitors with all days.
VISITORS_PRESENT_BY_DAY_SQL = r"""
WITH stays AS (
  SELECT i94addr, DATE '1960-01-01' + trunc(arrdate)::INTEGER AS arrived,
         CASE WHEN NOT isnan(depdate) THEN DATE '1960-01-01' + trunc(depdate)::INTEGER END AS departed
  FROM admissions WHERE arrdate IS NOT NULL AND NOT isnan(arrdate)),
days AS (SELECT unnest(generate_series(min(arrived), max(arrived), INTERVAL 1 DAY))::DATE AS day FROM stays)
SELECT i94addr, day, count(*) FILTER (departed >= day) AS present,
       count(*) FILTER (departed IS NULL) AS no_departure
FROM days JOIN stays ON arrived <= day AND (departed >= day OR departed IS NULL)
GROUP BY i94addr, day
"""

MONTHLY_ARRIVAL_TREND_SQL = r"""
WITH counts AS (
  SELECT trunc(i94yr)::INTEGER AS delivery_year, trunc(i94mon)::INTEGER AS delivery_month,
         count(*) AS admissions,
         count(*) FILTER (date_trunc('month', CASE WHEN NOT isnan(arrdate) THEN DATE '1960-01-01'
                            + trunc(arrdate)::INTEGER END)
                          < make_date(trunc(i94yr)::INTEGER, trunc(i94mon)::INTEGER, 1)) AS late
  FROM admissions GROUP BY ALL)
SELECT c.delivery_year, c.delivery_month, c.admissions, c.admissions - p.admissions AS change,
       c.late / c.admissions AS late_share
FROM counts c LEFT JOIN counts p
  ON make_date(p.delivery_year, p.delivery_month, 1) + INTERVAL 1 MONTH
     = make_date(c.delivery_year, c.delivery_month, 1)
"""

ARRIVALS_BY_HOME_CLIMATE_SQL = STAGING_SQL_PREFIX + r""",
readings AS (
  SELECT l.country_code, month(v.dt) AS m, v.AverageTemperature AS t
  FROM valid_readings v JOIN country_lookup l ON l.Country = v.Country WHERE l.country_code IS NOT NULL),
arrivals AS (
  SELECT birth_country_code, month(arrival_date)::INTEGER AS arrival_month, count(*) AS arrivals
  FROM fact_immigration WHERE arrival_date IS NOT NULL GROUP BY ALL)
SELECT a.*,
  (SELECT avg(t) FROM readings r WHERE r.country_code = a.birth_country_code AND r.m = a.arrival_month)
    AS home_month_temperature,
  (SELECT avg(t) FROM readings r WHERE r.country_code = a.birth_country_code) AS home_year_temperature
FROM arrivals a
"""
