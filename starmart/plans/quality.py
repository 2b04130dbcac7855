"""Quality checks on the built warehouse and data-anomaly reports on the raw inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.scalar import sas_date, whole
from starmart.operators import quality as q
from starmart.operators.joins import broadcast_if, checked_broadcast
from starmart.operators.lookups import field_code_text, lookup_country_code
from starmart.operators.staging import STAGING_SQL_PREFIX
from starmart.plans.inputs import Inputs
from starmart.sources.labels import CODE_LABELS_SQL
from starmart.plans.warehouse_tables import warehouse_tables
from starmart.schemas import (
    ADMISSIONS_SCHEMA,
    DEMOGRAPHICS_SCHEMA,
    FACT_IMMIGRATION,
    SPECS_BY_NAME,
    TEMPERATURE_SCHEMA,
)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL profile of every column of the three raw data tables."""
    src = Inputs(spark, base_dir)
    parts = [q.null_profile(src.admissions, "admissions"),
             q.null_profile(src.temperatures, "city_temperatures"),
             q.null_profile(src.demographics, "city_demographics")]
    return reduce(DataFrame.unionByName, parts)


def check_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_row_counts(warehouse_tables(Inputs(spark, base_dir)))


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.check_primary_keys(warehouse_tables(Inputs(spark, base_dir)), SPECS_BY_NAME)


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = warehouse_tables(Inputs(spark, base_dir))
    return q.check_foreign_keys(tables["fact_immigration"], tables,
                                FACT_IMMIGRATION.foreign_keys)


def fact_orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact rows behind each non-zero orphan count, with the keys that failed."""
    tables = warehouse_tables(Inputs(spark, base_dir))
    return q.orphan_rows(tables["fact_immigration"], tables, FACT_IMMIGRATION.foreign_keys)


def duplicate_admissions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record ids delivered more than once: exact repeats versus conflicting versions.

    Only ids seen more than once are grouped by full row content; the id counts
    that find them are combined map-side, and the id set is broadcast only
    after its size is checked.
    """
    adm = Inputs(spark, base_dir).admissions
    repeated_ids = (adm.groupBy("cicid").agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > 1).select("cicid"))
    dup_rows = adm.join(checked_broadcast(repeated_ids), "cicid", "left_semi")
    # Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    versions = dup_rows.groupBy(*adm.columns).agg(F.count(F.lit(1)).alias("_rows"))
    return (versions.groupBy("cicid")
            .agg(F.sum("_rows").cast("long").alias("row_count"),
                 F.count(F.lit(1)).alias("version_count"))
            .withColumn("exact", F.col("version_count") == 1))


# Coded admission fields and the list each must belong to.
CODED_FIELDS = [
    ("i94cit", "i94cntyl", True),
    ("i94res", "i94cntyl", True),
    ("i94port", "i94prtl", False),
    ("i94addr", "i94addrl", False),
    ("i94mode", "i94model", True),
    ("i94visa", "i94visa", True),
]


def unknown_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission codes missing from their code lists, counted per field and code.

    Each field is counted per distinct value first; only those aggregated rows
    are matched against the (broadcast) code lists.
    """
    src = Inputs(spark, base_dir)
    fields = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.lit(domain).alias("domain"),
                 (whole(name, "long").cast("string") if numeric else F.col(name))
                 .alias("code"),
                 field_code_text(F.col(name), numeric).alias("match"))
        for name, domain, numeric in CODED_FIELDS]))
    counts = (src.admissions.select(fields.alias("f")).select("f.*")
              .where(F.col("code").isNotNull())
              .groupBy("field", "domain", "code", "match")
              .agg(F.count(F.lit(1)).alias("rows")))
    listed = src.labels.select("domain", F.col("code").alias("match")).distinct()
    return (counts.join(broadcast_if(listed, src.labels_bounded), ["domain", "match"],
                        "left_anti")
            .groupBy("field", "code").agg(F.sum("rows").cast("long").alias("rows")))


def unmatched_temperature_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature country names no country-list entry matches, with their size."""
    src = Inputs(spark, base_dir)
    per_name = (src.temperatures.groupBy("Country")
                .agg(F.count(F.lit(1)).alias("readings"),
                     F.count_distinct("City").alias("cities")))
    coded = lookup_country_code(per_name, "Country", src.labels, src.labels_bounded)
    return (coded.where(F.col("country_code").isNull())
            .select("Country", "readings", "cities"))


def visa_purpose_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visa classes seen with more than one purpose of travel (NULL a purpose)."""
    ci = Inputs(spark, base_dir).clean_immigration
    pairs = (ci.groupBy("visatype", "visa_category")
             .agg(F.count(F.lit(1)).alias("_rows")))
    return (pairs.groupBy("visatype")
            .agg(F.count(F.lit(1)).alias("purpose_count"),
                 F.sum("_rows").cast("long").alias("row_count"))
            .where(F.col("purpose_count") > 1))


def country_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country codes that the country dimension gives to several name spellings."""
    dim = Inputs(spark, base_dir).dim_country
    shared = (dim.groupBy("country_code").agg(F.count(F.lit(1)).alias("name_count"))
              .where(F.col("name_count") > 1))
    return dim.join(shared, "country_code", "inner").select(
        "country_code", "country_name", "name_count")


def age_birth_year_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions whose age does not fit record year minus birth year (or is negative)."""
    adm = Inputs(spark, base_dir).admissions
    age, born, yr = whole("i94bir", "int"), whole("biryear", "int"), whole("i94yr", "int")
    gap = yr - born - age
    return (adm.where(F.col("i94bir").isNotNull() & F.col("biryear").isNotNull()
                      & F.col("i94yr").isNotNull())
            .select("cicid", age.alias("i94bir"), born.alias("biryear"), gap.alias("gap"))
            .where(~F.col("gap").isin(0, 1) | (F.col("i94bir") < 0)))


def departure_before_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    adm = Inputs(spark, base_dir).admissions
    arr, dep = whole("arrdate", "int"), whole("depdate", "int")
    return (adm.where(F.col("depdate") < F.col("arrdate"))
            .select("cicid", sas_date("arrdate").alias("arrival_date"),
                    sas_date("depdate").alias("departure_date"),
                    (arr - dep).alias("days_before"))
            .where(F.col("days_before") > 0))


def shared_admission_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission numbers carried by two or more distinct record ids."""
    adm = Inputs(spark, base_dir).admissions
    per_pair = (adm.where(F.col("admnum").isNotNull() & F.col("cicid").isNotNull())
                .groupBy("admnum", "cicid").agg(F.count(F.lit(1)).alias("_rows")))
    return (per_pair.groupBy("admnum")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("_rows").cast("long").alias("rows"))
            .where(F.col("records") > 1))


def months_late() -> Column:
    """Calendar months from an admission's arrival to the batch it was delivered in."""
    arrival = sas_date("arrdate")
    return ((whole("i94yr", "int") * 12 + whole("i94mon", "int"))
            - (F.year(arrival) * 12 + F.month(arrival)))


def late_reported_admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records delivered in a batch month later than their arrival month."""
    adm = Inputs(spark, base_dir).admissions
    return (adm.select("cicid", sas_date("arrdate").alias("arrival_date"),
                       whole("i94yr", "int").alias("batch_year"),
                       whole("i94mon", "int").alias("batch_month"), months_late().alias("months_late"))
            .where(F.col("months_late") > 0))


# DuckDB statements of the checks and reports, over views of the raw tables;
# the tests run them against the Spark jobs.
def _profile_sql(table: str, fields) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
        f"'{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
        f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count, "
        f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE \"{f.name}\" IS NULL)"
        f" / count(*) END AS null_pct FROM {table}"
        for f in fields]
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("admissions", ADMISSIONS_SCHEMA.fields),
    _profile_sql("city_temperatures", TEMPERATURE_SCHEMA.fields),
    _profile_sql("city_demographics", DEMOGRAPHICS_SCHEMA.fields),
])

_WAREHOUSE_KEYS_SQL = STAGING_SQL_PREFIX + r""",
dim_country AS (
  SELECT max(l.country_code) AS country_code, v.Country AS country_name
  FROM (SELECT DISTINCT Country FROM valid_readings) v
  JOIN country_lookup l ON l.Country = v.Country
  WHERE l.country_code IS NOT NULL GROUP BY v.Country),
dim_state AS (SELECT DISTINCT StateCode AS state_code FROM clean_demographics
              WHERE StateCode IS NOT NULL),
dim_transportation AS (
  SELECT DISTINCT coalesce(CASE WHEN NOT isnan(i94mode) THEN trunc(i94mode)::INTEGER END, 9)
    AS transportation_method_id, transportation_method FROM clean_immigration),
dim_visa_category AS (SELECT DISTINCT visatype, visa_category FROM clean_immigration),
dim_arrival_date AS (SELECT DISTINCT arrival_date FROM conformed
                     WHERE arrival_date IS NOT NULL),
dim_departure_date AS (SELECT DISTINCT departure_date FROM conformed
                       WHERE departure_date IS NOT NULL),
dim_record_date AS (SELECT DISTINCT record_date FROM conformed WHERE record_date IS NOT NULL),
dim_allowed_stay AS (SELECT DISTINCT allowed_stay FROM conformed
                     WHERE allowed_stay IS NOT NULL),
table_keys AS (
  SELECT 'dim_country' AS table_name, 'country_code' AS key_column,
         country_code::VARCHAR AS k FROM dim_country
  UNION ALL SELECT 'dim_state', 'state_code', state_code FROM dim_state
  UNION ALL SELECT 'dim_transportation', 'transportation_method_id',
                   transportation_method_id::VARCHAR FROM dim_transportation
  UNION ALL SELECT 'dim_visa_category', 'visatype', visatype FROM dim_visa_category
  UNION ALL SELECT 'dim_arrival_date', 'arrival_date', arrival_date::VARCHAR FROM dim_arrival_date
  UNION ALL SELECT 'dim_departure_date', 'departure_date', departure_date::VARCHAR
            FROM dim_departure_date
  UNION ALL SELECT 'dim_record_date', 'record_date', record_date::VARCHAR FROM dim_record_date
  UNION ALL SELECT 'dim_allowed_stay', 'allowed_stay', allowed_stay::VARCHAR
            FROM dim_allowed_stay
  UNION ALL SELECT 'fact_immigration', 'immigrant_id', immigrant_id::VARCHAR
            FROM fact_immigration)
"""

CHECK_ROW_COUNTS_SQL = _WAREHOUSE_KEYS_SQL + r"""
SELECT table_name, count(*) AS row_count, count(*) > 0 AS passed
FROM table_keys GROUP BY table_name
"""

CHECK_PRIMARY_KEYS_SQL = _WAREHOUSE_KEYS_SQL + r"""
SELECT table_name, key_column,
  coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
  coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0)::BIGINT AS repeated_keys,
  coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0
    AND coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) = 0 AS passed
FROM (SELECT table_name, key_column, k, count(*) AS n FROM table_keys GROUP BY ALL)
GROUP BY table_name, key_column
"""

CHECK_FOREIGN_KEYS_SQL = _WAREHOUSE_KEYS_SQL + r""",
orphans AS (
  SELECT 'visa_category' AS column_name, 'dim_visa_category' AS parent_table,
         'visatype' AS parent_column,
         count(*) FILTER (WHERE visa_category IS NOT NULL AND visa_category NOT IN
                          (SELECT visatype FROM dim_visa_category
                           WHERE visatype IS NOT NULL)) AS orphan_count
  FROM fact_immigration
  UNION ALL SELECT 'birth_country_code', 'dim_country', 'country_code',
    count(*) FILTER (WHERE birth_country_code IS NOT NULL AND birth_country_code NOT IN
                     (SELECT country_code FROM dim_country)) FROM fact_immigration
  UNION ALL SELECT 'residential_country_code', 'dim_country', 'country_code',
    count(*) FILTER (WHERE residential_country_code IS NOT NULL AND residential_country_code
                     NOT IN (SELECT country_code FROM dim_country)) FROM fact_immigration
  UNION ALL SELECT 'arrival_state_code', 'dim_state', 'state_code',
    count(*) FILTER (WHERE arrival_state_code IS NOT NULL AND arrival_state_code NOT IN
                     (SELECT state_code FROM dim_state)) FROM fact_immigration
  UNION ALL SELECT 'transportation_method_id', 'dim_transportation', 'transportation_method_id',
    count(*) FILTER (WHERE transportation_method_id IS NOT NULL AND transportation_method_id
                     NOT IN (SELECT transportation_method_id FROM dim_transportation))
    FROM fact_immigration
  UNION ALL SELECT 'arrival_date', 'dim_arrival_date', 'arrival_date',
    count(*) FILTER (WHERE arrival_date IS NOT NULL AND arrival_date NOT IN
                     (SELECT arrival_date FROM dim_arrival_date)) FROM fact_immigration
  UNION ALL SELECT 'departure_date', 'dim_departure_date', 'departure_date',
    count(*) FILTER (WHERE departure_date IS NOT NULL AND departure_date NOT IN
                     (SELECT departure_date FROM dim_departure_date)) FROM fact_immigration
  UNION ALL SELECT 'record_date', 'dim_record_date', 'record_date',
    count(*) FILTER (WHERE record_date IS NOT NULL AND record_date NOT IN
                     (SELECT record_date FROM dim_record_date)) FROM fact_immigration
  UNION ALL SELECT 'allowed_stay', 'dim_allowed_stay', 'allowed_stay',
    count(*) FILTER (WHERE allowed_stay IS NOT NULL AND allowed_stay NOT IN
                     (SELECT allowed_stay FROM dim_allowed_stay)) FROM fact_immigration)
SELECT column_name, parent_table, parent_column, orphan_count, orphan_count = 0 AS passed
FROM orphans
"""

DUPLICATE_ADMISSIONS_REPORT_SQL = r"""
SELECT cicid, sum(n)::BIGINT AS row_count, count(*) AS version_count, count(*) = 1 AS exact
FROM (SELECT *, count(*) AS n FROM admissions GROUP BY ALL)
GROUP BY cicid HAVING sum(n) > 1
"""

UNKNOWN_CODE_REPORT_SQL = "WITH " + CODE_LABELS_SQL + r""",
fields AS (
  SELECT 'i94cit' AS field, 'i94cntyl' AS domain,
         CAST(CASE WHEN NOT isnan(i94cit) THEN trunc(i94cit)::BIGINT END AS VARCHAR) AS code,
         CAST(CASE WHEN NOT isnan(i94cit) THEN trunc(i94cit)::BIGINT END AS VARCHAR) AS m
  FROM admissions
  UNION ALL SELECT 'i94res', 'i94cntyl',
    CAST(CASE WHEN NOT isnan(i94res) THEN trunc(i94res)::BIGINT END AS VARCHAR),
    CAST(CASE WHEN NOT isnan(i94res) THEN trunc(i94res)::BIGINT END AS VARCHAR) FROM admissions
  UNION ALL SELECT 'i94port', 'i94prtl', i94port,
    regexp_replace(lower(i94port), '^\s+|\s+$', '', 'g') FROM admissions
  UNION ALL SELECT 'i94addr', 'i94addrl', i94addr,
    regexp_replace(lower(i94addr), '^\s+|\s+$', '', 'g') FROM admissions
  UNION ALL SELECT 'i94mode', 'i94model',
    CAST(CASE WHEN NOT isnan(i94mode) THEN trunc(i94mode)::BIGINT END AS VARCHAR),
    CAST(CASE WHEN NOT isnan(i94mode) THEN trunc(i94mode)::BIGINT END AS VARCHAR)
    FROM admissions
  UNION ALL SELECT 'i94visa', 'i94visa',
    CAST(CASE WHEN NOT isnan(i94visa) THEN trunc(i94visa)::BIGINT END AS VARCHAR),
    CAST(CASE WHEN NOT isnan(i94visa) THEN trunc(i94visa)::BIGINT END AS VARCHAR)
    FROM admissions)
SELECT field, code, count(*) AS rows
FROM fields f
WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_labels c WHERE c.domain = f.domain AND c.code = f.m)
GROUP BY field, code
"""

UNMATCHED_TEMPERATURE_COUNTRIES_SQL = STAGING_SQL_PREFIX + r"""
SELECT t.Country, count(*) AS readings, count(DISTINCT t.City) AS cities
FROM city_temperatures t JOIN country_lookup l ON l.Country = t.Country
WHERE l.country_code IS NULL GROUP BY t.Country
"""

VISA_PURPOSE_CONFLICTS_SQL = STAGING_SQL_PREFIX + r"""
SELECT visatype, count(*) AS purpose_count, sum(n)::BIGINT AS row_count
FROM (SELECT visatype, visa_category, count(*) AS n FROM clean_immigration GROUP BY ALL)
GROUP BY visatype HAVING count(*) > 1
"""

AGE_BIRTH_YEAR_MISMATCH_SQL = r"""
SELECT cicid, age AS i94bir, born AS biryear, yr - born - age AS gap
FROM (SELECT cicid, CASE WHEN NOT isnan(i94bir) THEN trunc(i94bir)::INTEGER END AS age,
             CASE WHEN NOT isnan(biryear) THEN trunc(biryear)::INTEGER END AS born,
             CASE WHEN NOT isnan(i94yr) THEN trunc(i94yr)::INTEGER END AS yr
      FROM admissions
      WHERE i94bir IS NOT NULL AND biryear IS NOT NULL AND i94yr IS NOT NULL)
WHERE yr - born - age NOT IN (0, 1) OR age < 0
"""

DEPARTURE_BEFORE_ARRIVAL_SQL = r"""
SELECT cicid, DATE '1960-01-01' + trunc(arrdate)::INTEGER AS arrival_date,
       DATE '1960-01-01' + trunc(depdate)::INTEGER AS departure_date,
       trunc(arrdate)::INTEGER - trunc(depdate)::INTEGER AS days_before
FROM admissions
WHERE depdate < arrdate AND NOT isnan(arrdate) AND NOT isnan(depdate)
  AND trunc(arrdate)::INTEGER - trunc(depdate)::INTEGER > 0
"""

SHARED_ADMISSION_NUMBERS_SQL = r"""
SELECT admnum, count(DISTINCT cicid) AS records, count(*) AS rows
FROM admissions WHERE admnum IS NOT NULL AND cicid IS NOT NULL
GROUP BY admnum HAVING count(DISTINCT cicid) > 1
"""

LATE_REPORTED_ADMISSIONS_SQL = r"""
SELECT cicid, d AS arrival_date, y AS batch_year, m AS batch_month,
       (y * 12 + m) - (year(d) * 12 + month(d))::INTEGER AS months_late
FROM (SELECT cicid, DATE '1960-01-01' + trunc(arrdate)::INTEGER AS d,
             trunc(i94yr)::INTEGER AS y, trunc(i94mon)::INTEGER AS m
      FROM admissions WHERE arrdate IS NOT NULL AND NOT isnan(arrdate))
WHERE (y * 12 + m) - (year(d) * 12 + month(d)) > 0
"""
