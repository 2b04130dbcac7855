"""Jobs exposing each cleaning, decoding and conversion step on the raw tables.

These let a data team inspect any single step of the warehouse build on the
full delivery: the same operators the build uses, applied to whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.scalar import (
    code_text,
    date_parts as _date_parts,
    default_code,
    normalize_code,
    parse_date,
    sas_date,
    whole,
)
from starmart.operators.cleaning import dedup_by_key as _dedup_by_key
from starmart.operators.cleaning import drop_columns, impute_mean as _impute_mean
from starmart.operators.dimensions import conform_fact_schema as _conform_fact_schema
from starmart.operators.joins import broadcast_if
from starmart.operators.lookups import (
    code_list,
    decode_transport_mode as _decode_transport_mode,
    decode_visa_purpose as _decode_visa_purpose,
    lookup_country_code as _lookup_country_code,
)
from starmart.operators.staging import (
    IMPUTED_DEMOGRAPHIC_COLUMNS,
    TEMPERATURE_KEY,
    drop_missing_readings as _drop_missing_readings,
)
from starmart.operators.ordering import preview, sort_rows
from starmart.operators.staging import STAGING_SQL_PREFIX
from starmart.plans.inputs import Inputs
from starmart.sources.labels import PARSE_CODE_LABELS_SQL
from starmart.schemas import SPARSE_ADMISSION_COLUMNS


def scan_admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw admission records with the declared schema, validated before reading."""
    return Inputs(spark, base_dir).admissions


def parse_code_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code lists as (domain, code, label, ordinal) rows."""
    return Inputs(spark, base_dir).labels


def clean_immigration(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).clean_immigration


def clean_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).clean_temperature


def clean_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).clean_demographics


def drop_sparse_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission records without the occupation, update-flag and service-number columns."""
    return drop_columns(Inputs(spark, base_dir).admissions, SPARSE_ADMISSION_COLUMNS)


def drop_missing_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature readings that have a value (NaN counts as missing)."""
    return _drop_missing_readings(Inputs(spark, base_dir).temperatures)


def dedup_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """One raw temperature row per (dt, City, Country)."""
    return _dedup_by_key(Inputs(spark, base_dir).temperatures, TEMPERATURE_KEY)


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demographic rows with missing counts filled by column means; no row removed."""
    return _impute_mean(Inputs(spark, base_dir).demographics, IMPUTED_DEMOGRAPHIC_COLUMNS)


def conform_fact_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned admission in the fact table's schema, without filtering."""
    return _conform_fact_schema(Inputs(spark, base_dir).clean_immigration)


def semi_filter_known_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned admissions whose countries have readings and whose state has demographics."""
    return Inputs(spark, base_dir).known_admissions.select("cicid", "i94cit", "i94res",
                                                           "i94addr")


def sort_readings_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """All temperature readings, newest month first (a range-partitioned sort)."""
    return sort_rows(Inputs(spark, base_dir).temperatures, F.desc("dt"))


def decode_transport_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    df = src.admissions.select("cicid", "i94mode")
    return _decode_transport_mode(df, src.labels, src.labels_bounded).select(
        "cicid", whole("i94mode", "int").alias("i94mode"), "transportation_method")


def decode_visa_purpose(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    df = src.admissions.select("cicid", "visatype", "i94visa")
    return _decode_visa_purpose(df, src.labels, src.labels_bounded).select(
        "cicid", "visatype", "visa_category")


def lookup_country_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct temperature country name with its code from the country list."""
    src = Inputs(spark, base_dir)
    names = src.temperatures.select("Country").distinct()
    return _lookup_country_code(names, "Country", src.labels, src.labels_bounded)


def _decode_codes(src: Inputs, field: str, domain: str) -> DataFrame:
    """Distinct non-NULL values of `field` with their row counts and the label
    of the matching entry of list `domain` (matched lower-cased and trimmed)."""
    per_value = (src.admissions.where(F.col(field).isNotNull())
                 .groupBy(field).agg(F.count(F.lit(1)).alias("admissions")))
    labels = code_list(src.labels, domain).select(F.col("code").alias("_code"), "label")
    return per_value.join(broadcast_if(labels, src.labels_bounded),
                          code_text(F.col(field)) == F.col("_code"), "left")


def decode_admission_port(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct port code seen in admissions with its label from the port list."""
    out = _decode_codes(Inputs(spark, base_dir), "i94port", "i94prtl")
    return out.select("i94port", F.col("label").alias("port_label"), "admissions")


def decode_state_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct state code seen in admissions with its name; unlisted codes are 'other'."""
    out = _decode_codes(Inputs(spark, base_dir), "i94addr", "i94addrl")
    return out.select("i94addr", F.coalesce(F.col("label"), F.lit("other")).alias("state_name"),
                      F.col("label").isNotNull().alias("listed"), "admissions")


def normalize_country_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).admissions.select(
        "cicid", normalize_code("i94cit").alias("birth_country_code"),
        normalize_code("i94res").alias("residential_country_code"))


def sas_day_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).admissions.select(
        "cicid", sas_date("arrdate").alias("arrival_date"),
        sas_date("depdate").alias("departure_date"))


def parse_text_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).admissions.select(
        "cicid", parse_date("dtadfile", "yyyyMMdd").alias("record_date"),
        parse_date("dtaddto", "MMddyyyy").alias("allowed_stay"))


def date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct arrival date with year, month, day, ISO week and weekday."""
    dates = (Inputs(spark, base_dir).admissions
             .select(sas_date("arrdate").alias("date"))
             .where(F.col("date").isNotNull()).distinct())
    parts = _date_parts("date", "date")
    return dates.select("date", *[p.alias(n) for p, n in
                                  zip(parts, ["year", "month", "day", "week", "weekday"])])


def default_transport_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).admissions.select(
        "cicid", default_code("i94mode", 9).alias("transportation_method_id"))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """A handful of admission records for a quick look; no order is promised."""
    return preview(Inputs(spark, base_dir).admissions, n)


# DuckDB statements of these steps over views of the raw tables; the tests run
# them against the Spark jobs.
_ADMISSION_COLUMNS = ("cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, "
                      "i94addr, depdate, i94bir, i94visa, \"count\", dtadfile, visapost, occup, "
                      "entdepa, entdepd, entdepu, matflag, biryear, dtaddto, gender, insnum, "
                      "airline, admnum, fltno, visatype")

SCAN_ADMISSIONS_SQL = f"SELECT {_ADMISSION_COLUMNS} FROM admissions"

CLEAN_IMMIGRATION_SQL = STAGING_SQL_PREFIX + " SELECT * FROM clean_immigration"

DROP_SPARSE_COLUMNS_SQL = "SELECT * EXCLUDE (occup, entdepu, insnum) FROM admissions"

DROP_MISSING_READINGS_SQL = (
    "SELECT * FROM city_temperatures "
    "WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)")

IMPUTE_MEAN_SQL = STAGING_SQL_PREFIX + " SELECT * FROM imputed_demographics"

CONFORM_FACT_SCHEMA_SQL = STAGING_SQL_PREFIX + (
    " SELECT * EXCLUDE (cicid, i94visa, purpose) FROM conformed")

SEMI_FILTER_KNOWN_KEYS_SQL = STAGING_SQL_PREFIX + (
    " SELECT cicid, i94cit, i94res, i94addr FROM known_admissions")

DECODE_TRANSPORT_MODE_SQL = STAGING_SQL_PREFIX + r"""
SELECT cicid, CASE WHEN NOT isnan(i94mode) THEN trunc(i94mode)::INTEGER END AS i94mode,
       transportation_method
FROM clean_immigration
"""

DECODE_VISA_PURPOSE_SQL = STAGING_SQL_PREFIX + (
    " SELECT cicid, visatype, visa_category FROM clean_immigration")

LOOKUP_COUNTRY_CODE_SQL = STAGING_SQL_PREFIX + " SELECT Country, country_code FROM country_lookup"

NORMALIZE_COUNTRY_CODE_SQL = STAGING_SQL_PREFIX + r"""
SELECT cicid, i94cit AS birth_country_code, i94res AS residential_country_code
FROM clean_immigration
"""

SAS_DAY_TO_DATE_SQL = r"""
SELECT cicid,
  CASE WHEN NOT isnan(arrdate) THEN DATE '1960-01-01' + trunc(arrdate)::INTEGER END
    AS arrival_date,
  CASE WHEN NOT isnan(depdate) THEN DATE '1960-01-01' + trunc(depdate)::INTEGER END
    AS departure_date
FROM admissions
"""

PARSE_TEXT_DATE_SQL = r"""
SELECT cicid,
  CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}')
       THEN try_strptime(dtadfile, '%Y%m%d')::DATE END AS record_date,
  CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}')
       THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS allowed_stay
FROM admissions
"""

DATE_PARTS_SQL = r"""
SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       day(date)::INTEGER AS day, weekofyear(date)::INTEGER AS week,
       (dayofweek(date) + 1)::INTEGER AS weekday
FROM (SELECT DISTINCT DATE '1960-01-01' + trunc(arrdate)::INTEGER AS date
      FROM admissions WHERE arrdate IS NOT NULL AND NOT isnan(arrdate))
"""

DEFAULT_TRANSPORT_MODE_SQL = r"""
SELECT cicid,
  coalesce(CASE WHEN NOT isnan(i94mode) THEN trunc(i94mode)::INTEGER END, 9)
    AS transportation_method_id
FROM admissions
"""

DECODE_ADMISSION_PORT_SQL = STAGING_SQL_PREFIX + r"""
SELECT a.i94port, p.label AS port_label, a.admissions
FROM (SELECT i94port, count(*) AS admissions FROM admissions
      WHERE i94port IS NOT NULL GROUP BY i94port) a
LEFT JOIN (SELECT code, label FROM code_list WHERE domain = 'i94prtl') p
  ON p.code = regexp_replace(lower(a.i94port), '^\s+|\s+$', '', 'g')
"""

DECODE_STATE_NAME_SQL = STAGING_SQL_PREFIX + r"""
SELECT a.i94addr, coalesce(s.label, 'other') AS state_name, s.label IS NOT NULL AS listed,
       a.admissions
FROM (SELECT i94addr, count(*) AS admissions FROM admissions
      WHERE i94addr IS NOT NULL GROUP BY i94addr) a
LEFT JOIN (SELECT code, label FROM code_list WHERE domain = 'i94addrl') s
  ON s.code = regexp_replace(lower(a.i94addr), '^\s+|\s+$', '', 'g')
"""
