"""Cleaning of the three raw inputs into staging DataFrames.

* admissions: drop three sparse columns, decode mode and purpose labels, turn
  both country codes into text codes; every row is kept.
* temperatures: drop missing readings, keep one reading per (dt, City,
  Country), attach the country code by name.
* demographics: fill missing counts with column means over all rows, then keep
  one row per (City, State).

The order of the steps matters and follows the definitions above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import normalize_code
from starmart.operators.cleaning import dedup_by_key, drop_columns, drop_missing, impute_mean
from starmart.operators.lookups import (
    decode_transport_mode,
    decode_visa_purpose,
    lookup_country_code,
)
from starmart.schemas import SPARSE_ADMISSION_COLUMNS
from starmart.sources.labels import CODE_LABELS_SQL

IMPUTED_DEMOGRAPHIC_COLUMNS = [
    "MalePopulation", "FemalePopulation", "NumberOfVeterans", "ForeignBorn",
    "AverageHouseholdSize",
]
# Readings are sorted by these columns in turn before they are shuffled.  With the date last,
# neighbours share the texts of their city, which then compress well.
TEMPERATURE_KEY = ["City", "Country", "dt"]
DEMOGRAPHICS_KEY = ["City", "State"]


def normalize_country_codes(df: DataFrame) -> DataFrame:
    """i94cit and i94res as plain text codes ('582.0' -> '582'), in place."""
    return (df.withColumn("i94cit", normalize_code("i94cit"))
            .withColumn("i94res", normalize_code("i94res")))


def clean_immigration(admissions: DataFrame, labels: DataFrame,
                      bounded: bool = True) -> DataFrame:
    """Cleaned admission records; one output row per input row."""
    return decode_codes(drop_columns(admissions, SPARSE_ADMISSION_COLUMNS), labels, bounded)


def decode_codes(admissions: DataFrame, labels: DataFrame, bounded: bool = True) -> DataFrame:
    """Mode and purpose labels added, country codes as text."""
    df = decode_transport_mode(admissions, labels, bounded)
    df = decode_visa_purpose(df, labels, bounded)
    return normalize_country_codes(df)


def drop_missing_readings(temperatures: DataFrame) -> DataFrame:
    """Readings with a value; NaN counts as missing."""
    return drop_missing(temperatures, ["AverageTemperature"], nan=True)


def clean_temperature(temperatures: DataFrame, labels: DataFrame,
                      bounded: bool = True) -> DataFrame:
    """Valid readings, one per (dt, City, Country), with the country code."""
    valid = drop_missing_readings(temperatures)
    deduped = dedup_by_key(valid, TEMPERATURE_KEY)
    return lookup_country_code(deduped, "Country", labels, bounded)


def clean_demographics(demographics: DataFrame) -> DataFrame:
    """Imputed, then one row per (City, State)."""
    imputed = impute_mean(demographics, IMPUTED_DEMOGRAPHIC_COLUMNS)
    return dedup_by_key(imputed, DEMOGRAPHICS_KEY)


def known_country_codes(temperatures: DataFrame, labels: DataFrame,
                        bounded: bool = True) -> DataFrame:
    """Distinct codes of countries having at least one valid reading.

    Equal to the non-NULL codes of `clean_temperature`, since deduplication
    keeps every (dt, City, Country) that has a valid reading; computing it from
    distinct country names avoids deduplicating the readings.
    """
    names = drop_missing_readings(temperatures).select("Country").distinct()
    coded = lookup_country_code(names, "Country", labels, bounded)
    return (coded.where(F.col("country_code").isNotNull())
            .select("country_code").distinct())


def known_state_codes(clean_demo: DataFrame) -> DataFrame:
    """Distinct non-NULL state codes of the cleaned demographics."""
    return (clean_demo.where(F.col("StateCode").isNotNull())
            .select(F.col("StateCode").alias("state_code")).distinct())


# DuckDB SQL (common table expressions over the raw table views, after the
# code-list expressions) stating the staging steps: clean_immigration,
# valid_readings, known_countries, imputed_demographics, clean_demographics
# (city-level columns), known_states, known_admissions and fact_immigration.
# Used to test the Spark jobs against an independent engine.
STAGING_SQL = r"""
clean_immigration AS (
  SELECT a.cicid, a.i94yr, a.i94mon,
    CAST(CASE WHEN NOT isnan(a.i94cit) THEN trunc(a.i94cit)::BIGINT END AS VARCHAR) AS i94cit,
    CAST(CASE WHEN NOT isnan(a.i94res) THEN trunc(a.i94res)::BIGINT END AS VARCHAR) AS i94res,
    a.i94port, a.arrdate, a.i94mode, a.i94addr, a.depdate, a.i94bir, a.i94visa, a."count",
    a.dtadfile, a.visapost, a.entdepa, a.entdepd, a.matflag, a.biryear, a.dtaddto, a.gender,
    a.airline, a.admnum, a.fltno, a.visatype,
    coalesce(m.label, 'not reported') AS transportation_method,
    v.label AS visa_category
  FROM admissions a
  LEFT JOIN (SELECT code, label FROM code_list WHERE domain = 'i94model') m
    ON m.code = CAST(CASE WHEN a.i94mode = trunc(a.i94mode) THEN a.i94mode::BIGINT END AS VARCHAR)
  LEFT JOIN (SELECT code, label FROM code_list WHERE domain = 'i94visa') v
    ON v.code = CAST(CASE WHEN a.i94visa = trunc(a.i94visa) THEN a.i94visa::BIGINT END AS VARCHAR)),
valid_readings AS (
  SELECT * FROM city_temperatures
  WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)),
country_lookup AS (
  SELECT t.Country, ca.country_code
  FROM (SELECT DISTINCT Country FROM city_temperatures) t
  LEFT JOIN country_aliases ca
    ON ca.alias = regexp_replace(lower(t.Country), '^\s+|\s+$', '', 'g')),
known_countries AS (
  SELECT DISTINCT l.country_code FROM country_lookup l
  WHERE l.country_code IS NOT NULL AND l.Country IN (SELECT Country FROM valid_readings)),
demo_means AS (
  SELECT avg(MalePopulation) AS m, avg(FemalePopulation) AS f, avg(NumberOfVeterans) AS v,
         avg(ForeignBorn) AS fb, avg(AverageHouseholdSize) AS h
  FROM city_demographics),
imputed_demographics AS (
  SELECT City, State, MedianAge,
    coalesce(MalePopulation, trunc(m)::INTEGER) AS MalePopulation,
    coalesce(FemalePopulation, trunc(f)::INTEGER) AS FemalePopulation,
    TotalPopulation,
    coalesce(NumberOfVeterans, trunc(v)::INTEGER) AS NumberOfVeterans,
    coalesce(ForeignBorn, trunc(fb)::INTEGER) AS ForeignBorn,
    coalesce(AverageHouseholdSize, h) AS AverageHouseholdSize,
    StateCode, Race, "Count"
  FROM city_demographics, demo_means),
clean_demographics AS (
  SELECT City, State, any_value(MedianAge) AS MedianAge,
    any_value(MalePopulation) AS MalePopulation, any_value(FemalePopulation) AS FemalePopulation,
    any_value(TotalPopulation) AS TotalPopulation,
    any_value(NumberOfVeterans) AS NumberOfVeterans, any_value(ForeignBorn) AS ForeignBorn,
    any_value(AverageHouseholdSize) AS AverageHouseholdSize, any_value(StateCode) AS StateCode
  FROM imputed_demographics GROUP BY City, State),
known_states AS (
  SELECT DISTINCT StateCode AS state_code FROM clean_demographics WHERE StateCode IS NOT NULL),
known_admissions AS (
  SELECT * FROM clean_immigration
  WHERE i94cit IN (SELECT country_code FROM known_countries)
    AND i94res IN (SELECT country_code FROM known_countries)
    AND i94addr IN (SELECT state_code FROM known_states)),
conformed AS (
  SELECT
    CASE WHEN NOT isnan(cicid) THEN trunc(cicid)::BIGINT END AS immigrant_id,
    visatype AS visa_category, i94cit AS birth_country_code,
    CASE WHEN NOT isnan(biryear) THEN trunc(biryear)::INTEGER END AS birth_year,
    CASE WHEN NOT isnan(i94bir) THEN trunc(i94bir)::INTEGER END AS immigrant_age,
    gender AS immigrant_gender, i94res AS residential_country_code,
    i94port AS admission_port, i94addr AS arrival_state_code,
    CASE WHEN NOT isnan(i94mode) THEN trunc(i94mode)::INTEGER END AS transportation_method_id,
    CASE WHEN NOT isnan(arrdate) THEN DATE '1960-01-01' + trunc(arrdate)::INTEGER END
      AS arrival_date,
    CASE WHEN NOT isnan(depdate) THEN DATE '1960-01-01' + trunc(depdate)::INTEGER END
      AS departure_date,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}')
         THEN try_strptime(dtadfile, '%Y%m%d')::DATE END AS record_date,
    entdepa AS arrival_status, entdepd AS departure_status,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}')
         THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS allowed_stay,
    fltno AS flight_number, airline,
    CASE WHEN NOT isnan(admnum) THEN trunc(admnum)::BIGINT END AS admission_number,
    CASE WHEN NOT isnan(i94yr) THEN trunc(i94yr)::INTEGER END AS num_year,
    CASE WHEN NOT isnan(i94mon) THEN trunc(i94mon)::INTEGER END AS num_month,
    cicid, i94visa, visa_category AS purpose
  FROM clean_immigration),
fact_immigration AS (
  SELECT * EXCLUDE (cicid, i94visa, purpose) FROM conformed
  WHERE birth_country_code IN (SELECT country_code FROM known_countries)
    AND residential_country_code IN (SELECT country_code FROM known_countries)
    AND arrival_state_code IN (SELECT state_code FROM known_states)),
fact_with_purpose AS (
  SELECT * FROM conformed
  WHERE birth_country_code IN (SELECT country_code FROM known_countries)
    AND residential_country_code IN (SELECT country_code FROM known_countries)
    AND arrival_state_code IN (SELECT state_code FROM known_states))
"""

# Prefix for DuckDB statements that use the code lists and the staging steps.
STAGING_SQL_PREFIX = "WITH " + CODE_LABELS_SQL + ", " + STAGING_SQL
