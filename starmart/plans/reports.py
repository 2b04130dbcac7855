"""Analytic reports over admissions and the warehouse tables.

Each job takes the session and the delivery folder and returns a DataFrame.
Aggregations run before any join, so joins only ever see aggregated rows, and
Spark combines counts map-side so skewed ports, states or carriers never land
whole on one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import code_text, is_valid_number, parse_date, sas_date, whole
from starmart.operators.joins import broadcast_if
from starmart.operators.lookups import code_list
from starmart.operators.staging import STAGING_SQL_PREFIX
from starmart.plans.inputs import Inputs


def state_admission_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions per 100,000 residents of the state of stay, by purpose of travel.

    Counts fact admissions per (state, purpose), purpose being the decoded
    purpose of the same cleaned record, then divides by the state's total
    population from the state dimension.
    """
    src = Inputs(spark, base_dir)
    counts = (src.known_admissions
              .groupBy(F.col("i94addr").alias("state_code"),
                       F.col("visa_category").alias("purpose"))
              .agg(F.count(F.lit(1)).alias("admissions")))
    residents = src.dim_state.select("state_code",
                                     F.col("total_population").alias("residents"))
    rate = F.when(F.col("residents") != 0,
                  F.col("admissions") * F.lit(100000.0) / F.col("residents"))
    return (counts.join(residents, "state_code", "left")
            .select("state_code", "purpose", "admissions", "residents",
                    rate.alias("per_100k")))


def arrivals_by_port_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival counts per port and calendar month of the arrival date."""
    src = Inputs(spark, base_dir)
    d = sas_date("arrdate")
    return (src.admissions.where(F.col("arrdate").isNotNull() & d.isNotNull())
            .groupBy("i94port", F.year(d).alias("arrival_year"),
                     F.month(d).alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("arrivals")))


def arrivals_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of fact admissions arriving on each day of the week (Sunday = 1)."""
    src = Inputs(spark, base_dir)
    fact = src.fact_immigration.where(F.col("arrival_date").isNotNull())
    per_day = (fact.groupBy(F.dayofweek("arrival_date").alias("weekday"))
               .agg(F.count(F.lit(1)).alias("arrivals")))
    # At most seven aggregated rows share the denominator.
    total = F.sum("arrivals").over(Window.partitionBy(F.lit(1)))
    return per_day.select("weekday", "arrivals",
                          F.try_divide(F.col("arrivals"), total).alias("share"))


def stay_days(df: DataFrame) -> DataFrame:
    """Rows with both day counts, with stay = departure day minus arrival day."""
    arr, dep = whole("arrdate", "int"), whole("depdate", "int")
    return (df.where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()
                     & arr.isNotNull() & dep.isNotNull())
            .withColumn("stay", dep - arr))


def stay_length_by_purpose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of stay in days per purpose of travel: count, mean, min and max."""
    src = Inputs(spark, base_dir)
    return (stay_days(src.clean_immigration)
            .groupBy("visa_category")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.avg("stay").alias("mean_days"),
                 F.min("stay").alias("min_days"),
                 F.max("stay").alias("max_days")))


# Default cut-off for admissions that have not left: the day after the
# delivery year of the records ends.
DEFAULT_AS_OF = _dt.date(2017, 1, 1)


def overstay_candidates(spark: SparkSession, base_dir: str,
                        as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Admissions that left after their admitted-until date, or had not left by `as_of`."""
    src = Inputs(spark, base_dir)
    allowed = parse_date("dtaddto", "MMddyyyy")
    dep = sas_date("depdate")
    df = src.admissions.where(F.col("dtaddto").isNotNull()).select(
        "cicid", "visatype", "depdate", sas_date("arrdate").alias("arrival_date"),
        allowed.alias("allowed_stay"), dep.alias("departure_date"))
    late_leave = F.col("departure_date") > F.col("allowed_stay")
    not_left = F.col("depdate").isNull() & (F.col("allowed_stay") < F.lit(as_of))
    over = F.datediff(F.coalesce(F.col("departure_date"), F.lit(as_of)),
                      F.col("allowed_stay"))
    return (df.where(F.col("allowed_stay").isNotNull() & (late_leave | not_left))
            .select("cicid", "visatype", "arrival_date", "allowed_stay",
                    "departure_date", over.alias("days_over")))


def top_ports(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The `n` ports with the most admission records, ties by port text."""
    src = Inputs(spark, base_dir)
    counts = (src.admissions.where(F.col("i94port").isNotNull())
              .groupBy("i94port").agg(F.count(F.lit(1)).alias("arrivals")))
    # Ordered limit: each partition keeps its own top n before one merge.
    top = counts.orderBy(F.desc("arrivals"), F.asc("i94port")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("arrivals"), F.asc("i94port")))
    return top.select(rank.alias("rank"), "i94port", "arrivals")


def top_airlines_per_month(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The `n` busiest carriers in each delivery month, ties by carrier text."""
    src = Inputs(spark, base_dir)
    counts = (src.admissions.where(F.col("airline").isNotNull())
              .groupBy(whole("i94yr", "int").alias("year"),
                       whole("i94mon", "int").alias("month"), "airline")
              .agg(F.count(F.lit(1)).alias("arrivals")))
    rank = F.row_number().over(Window.partitionBy("year", "month")
                               .orderBy(F.desc("arrivals"), F.asc("airline")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("year", "month", "rank", "airline", "arrivals"))


def arrivals_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts for every subset of (mode, purpose, gender); level marks rolled-up columns."""
    src = Inputs(spark, base_dir)
    return (src.clean_immigration
            .cube("transportation_method", "visa_category", "gender")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.count(F.lit(1)).alias("arrivals")))


def state_month_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact admissions per state with one column per calendar month of arrival."""
    src = Inputs(spark, base_dir)
    m = F.month("arrival_date")
    months = [F.count_if(m == k).alias(f"m{k:02d}") for k in range(1, 13)]
    return (src.fact_immigration
            .groupBy(F.col("arrival_state_code").alias("state_code"))
            .agg(*months, F.count(F.lit(1)).alias("total")))


def arrivals_by_birth_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact admissions per birth country with its listed name, female count and mean age."""
    src = Inputs(spark, base_dir)
    per_country = (src.fact_immigration.groupBy("birth_country_code")
                   .agg(F.count(F.lit(1)).alias("admissions"),
                        F.count_if(F.col("immigrant_gender") == "F").alias("female"),
                        F.avg("immigrant_age").alias("mean_age")))
    names = code_list(src.labels, "i94cntyl").select(
        F.col("code").alias("birth_country_code"), F.col("label").alias("country_label"))
    return (per_country.join(broadcast_if(names, src.labels_bounded),
                             "birth_country_code", "left")
            .select("birth_country_code", "country_label", "admissions", "female",
                    "mean_age"))


def age_band_by_purpose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions per ten-year age band and purpose of travel; a missing, NaN
    or negative age has no band."""
    src = Inputs(spark, base_dir)
    age = F.col("i94bir")
    band = F.when(is_valid_number(age) & (age >= 0), (F.floor(age / 10) * 10).try_cast("int"))
    return (src.clean_immigration
            .groupBy(band.alias("band"), "visa_category")
            .agg(F.count(F.lit(1)).alias("arrivals")))


def state_race_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    """People per race group in each state code and each group's share of the state."""
    src = Inputs(spark, base_dir)
    people = (src.demographics.distinct()
              .where(F.col("StateCode").isNotNull())
              .groupBy(F.col("StateCode").alias("state_code"), F.col("Race").alias("race"))
              .agg(F.sum(F.col("Count").cast("long")).alias("people")))
    # Per state, the window sees one aggregated row per race group.
    state_total = F.sum("people").over(Window.partitionBy("state_code"))
    return people.select("state_code", "race", "people",
                         F.try_divide(F.col("people"), state_total).alias("share"))


def dim_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrier dimension: each non-NULL carrier code with its admissions and the
    first and last delivery month it appears in (first day of that month)."""
    src = Inputs(spark, base_dir)
    month = whole("i94yr", "int") * 12 + whole("i94mon", "int") - 1
    per_carrier = (src.admissions.where(F.col("airline").isNotNull())
                   .groupBy("airline")
                   .agg(F.count(F.lit(1)).alias("admissions"),
                        F.min(month).alias("_first"), F.max(month).alias("_last")))

    def month_start(c: str):
        year = F.floor(F.col(c) / 12).cast("int")
        return F.when(year.between(1, 9999),
                      F.make_date(year, (F.col(c) % 12 + 1).cast("int"), F.lit(1)))

    return per_carrier.select("airline", "admissions", month_start("_first").alias("first_seen"),
                              month_start("_last").alias("last_seen"))


def admissions_by_listed_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions per state of the state code list; codes the list lacks are
    counted together under 'other' (NULL codes are not counted)."""
    src = Inputs(spark, base_dir)
    per_code = (src.admissions.where(F.col("i94addr").isNotNull())
                .groupBy(code_text("i94addr").alias("code"))
                .agg(F.count(F.lit(1)).alias("admissions")))
    states = code_list(src.labels, "i94addrl").select(
        "code", F.col("label").alias("state_name"))
    joined = per_code.join(broadcast_if(states, src.labels_bounded), "code", "left")
    listed = F.col("state_name").isNotNull()
    return (joined.groupBy(F.when(listed, F.col("code")).otherwise(F.lit("other"))
                           .alias("state_code"),
                           F.coalesce(F.col("state_name"), F.lit("other")).alias("state_name"))
            .agg(F.sum("admissions").cast("long").alias("admissions")))


# DuckDB statements of the reports whose result is fully fixed, over views of
# the raw tables; the tests run them against the Spark jobs.
ARRIVALS_BY_PORT_MONTH_SQL = r"""
SELECT i94port, year(d)::INTEGER AS arrival_year, month(d)::INTEGER AS arrival_month,
       count(*) AS arrivals
FROM (SELECT i94port, DATE '1960-01-01' + trunc(arrdate)::INTEGER AS d
      FROM admissions WHERE arrdate IS NOT NULL AND NOT isnan(arrdate))
GROUP BY ALL
"""

STAY_LENGTH_BY_PURPOSE_SQL = STAGING_SQL_PREFIX + r"""
SELECT visa_category, count(*) AS stays, avg(stay) AS mean_days,
       min(stay)::INTEGER AS min_days, max(stay)::INTEGER AS max_days
FROM (SELECT visa_category, trunc(depdate)::INTEGER - trunc(arrdate)::INTEGER AS stay
      FROM clean_immigration
      WHERE arrdate IS NOT NULL AND depdate IS NOT NULL
        AND NOT isnan(arrdate) AND NOT isnan(depdate))
GROUP BY visa_category
"""

OVERSTAY_CANDIDATES_SQL = r"""
SELECT cicid, visatype, arrival_date, allowed_stay, departure_date,
       (coalesce(departure_date, DATE '2017-01-01') - allowed_stay)::INTEGER AS days_over
FROM (SELECT cicid, visatype, depdate,
        CASE WHEN NOT isnan(arrdate) THEN DATE '1960-01-01' + trunc(arrdate)::INTEGER END
          AS arrival_date,
        CASE WHEN NOT isnan(depdate) THEN DATE '1960-01-01' + trunc(depdate)::INTEGER END
          AS departure_date,
        CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}')
             THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS allowed_stay
      FROM admissions)
WHERE allowed_stay IS NOT NULL
  AND (departure_date > allowed_stay
       OR (depdate IS NULL AND allowed_stay < DATE '2017-01-01'))
"""

TOP_PORTS_SQL = r"""
SELECT (row_number() OVER (ORDER BY arrivals DESC, i94port))::INTEGER AS rank, i94port, arrivals
FROM (SELECT i94port, count(*) AS arrivals FROM admissions
      WHERE i94port IS NOT NULL GROUP BY i94port)
QUALIFY rank <= 10
"""

TOP_AIRLINES_PER_MONTH_SQL = r"""
SELECT year, month, rank, airline, arrivals FROM (
  SELECT year, month, airline, arrivals,
    (row_number() OVER (PARTITION BY year, month ORDER BY arrivals DESC, airline))::INTEGER
      AS rank
  FROM (SELECT trunc(i94yr)::INTEGER AS year, trunc(i94mon)::INTEGER AS month, airline,
               count(*) AS arrivals
        FROM admissions WHERE airline IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

ARRIVALS_CUBE_SQL = STAGING_SQL_PREFIX + r"""
SELECT transportation_method, visa_category, gender,
       grouping(transportation_method, visa_category, gender)::INTEGER AS level,
       count(*) AS arrivals
FROM clean_immigration
GROUP BY CUBE (transportation_method, visa_category, gender)
"""

AGE_BAND_BY_PURPOSE_SQL = STAGING_SQL_PREFIX + r"""
SELECT CASE WHEN NOT isnan(i94bir) AND i94bir >= 0 THEN (floor(i94bir / 10) * 10)::INTEGER END
         AS band,
       visa_category, count(*) AS arrivals
FROM clean_immigration GROUP BY ALL
"""

STATE_RACE_COMPOSITION_SQL = r"""
SELECT state_code, race, people, people / sum(people) OVER (PARTITION BY state_code) AS share
FROM (SELECT StateCode AS state_code, Race AS race, sum("Count")::BIGINT AS people
      FROM (SELECT DISTINCT * FROM city_demographics) WHERE StateCode IS NOT NULL
      GROUP BY ALL)
"""

ARRIVALS_BY_WEEKDAY_SQL = STAGING_SQL_PREFIX + r"""
SELECT weekday, arrivals, arrivals / sum(arrivals) OVER () AS share
FROM (SELECT (dayofweek(arrival_date) + 1)::INTEGER AS weekday, count(*) AS arrivals
      FROM fact_immigration WHERE arrival_date IS NOT NULL GROUP BY ALL)
"""

STATE_MONTH_PIVOT_SQL = STAGING_SQL_PREFIX + r"""
SELECT arrival_state_code AS state_code,
""" + ",\n".join(f"  count(*) FILTER (WHERE month(arrival_date) = {m}) AS m{m:02d}"
                 for m in range(1, 13)) + r""",
  count(*) AS total
FROM fact_immigration GROUP BY arrival_state_code
"""

ARRIVALS_BY_BIRTH_COUNTRY_SQL = STAGING_SQL_PREFIX + r"""
SELECT f.birth_country_code, c.label AS country_label, f.admissions, f.female, f.mean_age
FROM (SELECT birth_country_code, count(*) AS admissions,
             count(*) FILTER (WHERE immigrant_gender = 'F') AS female,
             avg(immigrant_age) AS mean_age
      FROM fact_immigration GROUP BY birth_country_code) f
LEFT JOIN (SELECT code, label FROM code_list WHERE domain = 'i94cntyl') c
  ON c.code = f.birth_country_code
"""

STATE_ADMISSION_RATE_SQL = STAGING_SQL_PREFIX + r""",
states AS (SELECT StateCode AS state_code, sum(TotalPopulation)::BIGINT AS residents
           FROM clean_demographics WHERE StateCode IS NOT NULL GROUP BY StateCode)
SELECT f.state_code, f.purpose, f.admissions, s.residents,
       CASE WHEN s.residents <> 0 THEN f.admissions * 100000.0 / s.residents END AS per_100k
FROM (SELECT arrival_state_code AS state_code, purpose, count(*) AS admissions
      FROM fact_with_purpose GROUP BY ALL) f
LEFT JOIN states s ON s.state_code = f.state_code
"""

DIM_AIRLINE_SQL = r"""
SELECT airline, count(*) AS admissions,
       make_date(min(m) // 12, min(m) % 12 + 1, 1) AS first_seen,
       make_date(max(m) // 12, max(m) % 12 + 1, 1) AS last_seen
FROM (SELECT airline, trunc(i94yr)::INTEGER * 12 + trunc(i94mon)::INTEGER - 1 AS m
      FROM admissions WHERE airline IS NOT NULL)
GROUP BY airline
"""

ADMISSIONS_BY_LISTED_STATE_SQL = STAGING_SQL_PREFIX + r"""
SELECT coalesce(CASE WHEN s.label IS NOT NULL THEN a.code END, 'other') AS state_code,
       coalesce(s.label, 'other') AS state_name, sum(a.n)::BIGINT AS admissions
FROM (SELECT regexp_replace(lower(i94addr), '^\s+|\s+$', '', 'g') AS code, count(*) AS n
      FROM admissions WHERE i94addr IS NOT NULL GROUP BY 1) a
LEFT JOIN (SELECT code, label FROM code_list WHERE domain = 'i94addrl') s ON s.code = a.code
GROUP BY 1, 2
"""
