"""Jobs building each warehouse table, and the list of admissions the fact drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.scalar import whole
from starmart.operators import dimensions as dims
from starmart.operators.joins import flag_membership
from starmart.operators.staging import STAGING_SQL_PREFIX
from starmart.plans.inputs import Inputs


def dim_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).dim_country


def dim_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).dim_state


def dim_transportation(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_transportation(Inputs(spark, base_dir).clean_immigration)


def dim_visa_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_visa_category(Inputs(spark, base_dir).clean_immigration)


def dim_arrival_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_arrival_date(Inputs(spark, base_dir).clean_immigration)


def dim_departure_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_departure_date(Inputs(spark, base_dir).clean_immigration)


def dim_record_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_record_date(Inputs(spark, base_dir).clean_immigration)


def dim_allowed_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_allowed_stay(Inputs(spark, base_dir).clean_immigration)


def fact_immigration(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).fact_immigration


def fact_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned admission the fact leaves out, with the tests it failed.

    Together with the fact it accounts for every cleaned row.  The known-key
    sets are distinct, so flagging by left join never repeats a row.
    """
    src = Inputs(spark, base_dir)
    df = src.clean_immigration.select("cicid", "i94cit", "i94res", "i94addr")
    df = flag_membership(df, "i94cit", src.country_codes, "country_code",
                         "birth_country_known")
    df = flag_membership(df, "i94res", src.country_codes, "country_code",
                         "residence_country_known")
    df = flag_membership(df, "i94addr", src.state_codes, "state_code", "state_known")
    failed = ~(F.col("birth_country_known") & F.col("residence_country_known")
               & F.col("state_known"))
    return df.where(failed).select(
        whole("cicid", "long").alias("immigrant_id"),
        F.col("i94cit").alias("birth_country_code"),
        F.col("i94res").alias("residential_country_code"),
        F.col("i94addr").alias("arrival_state_code"),
        "birth_country_known", "residence_country_known", "state_known")


def warehouse_tables(src: Inputs) -> dict[str, DataFrame]:
    """The nine warehouse tables of one delivery, in load order."""
    return {
        "dim_country": src.dim_country,
        "dim_state": src.dim_state,
        **src.admission_dimensions,
        "fact_immigration": src.fact_immigration,
    }


# DuckDB statements of the tables whose content is fully fixed, over views of
# the raw tables; the tests run them against the Spark jobs.
def _date_dimension_sql(name: str, expr: str, source: str = "clean_immigration") -> str:
    return STAGING_SQL_PREFIX + f"""
SELECT {name}, year({name})::INTEGER AS {name}_year, month({name})::INTEGER AS {name}_month,
       day({name})::INTEGER AS {name}_day, weekofyear({name})::INTEGER AS {name}_week,
       (dayofweek({name}) + 1)::INTEGER AS {name}_weekday
FROM (SELECT DISTINCT {expr} AS {name} FROM {source}) WHERE {name} IS NOT NULL
"""


DIM_ARRIVAL_DATE_SQL = _date_dimension_sql(
    "arrival_date", "CASE WHEN NOT isnan(arrdate) THEN DATE '1960-01-01' + trunc(arrdate)::INTEGER END")
DIM_DEPARTURE_DATE_SQL = _date_dimension_sql(
    "departure_date", "CASE WHEN NOT isnan(depdate) THEN DATE '1960-01-01' + trunc(depdate)::INTEGER END")
DIM_RECORD_DATE_SQL = _date_dimension_sql(
    "record_date", "CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') "
                   "THEN try_strptime(dtadfile, '%Y%m%d')::DATE END")
DIM_ALLOWED_STAY_SQL = _date_dimension_sql(
    "allowed_stay", "CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') "
                    "THEN try_strptime(dtaddto, '%m%d%Y')::DATE END")

DIM_TRANSPORTATION_SQL = STAGING_SQL_PREFIX + r"""
SELECT DISTINCT
  coalesce(CASE WHEN NOT isnan(i94mode) THEN trunc(i94mode)::INTEGER END, 9)
    AS transportation_method_id,
  transportation_method
FROM clean_immigration
"""

DIM_VISA_CATEGORY_SQL = STAGING_SQL_PREFIX + (
    " SELECT DISTINCT visatype, visa_category AS purpose_of_travel FROM clean_immigration")

DIM_STATE_SQL = STAGING_SQL_PREFIX + r"""
SELECT StateCode AS state_code, max(State) AS state_name,
  round((sum(MedianAge::VARCHAR::DECIMAL(38, 18)) / count(MedianAge))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS median_age,
  sum(MalePopulation)::BIGINT AS male_population,
  sum(FemalePopulation)::BIGINT AS female_population,
  sum(TotalPopulation)::BIGINT AS total_population,
  sum(NumberOfVeterans)::BIGINT AS veteran_population,
  sum(ForeignBorn)::BIGINT AS foreign_born_population,
  round((sum(AverageHouseholdSize::VARCHAR::DECIMAL(38, 18)) / count(AverageHouseholdSize))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS average_household_size
FROM clean_demographics WHERE StateCode IS NOT NULL GROUP BY StateCode
"""

FACT_IMMIGRATION_SQL = STAGING_SQL_PREFIX + " SELECT * FROM fact_immigration"

FACT_REJECTS_SQL = STAGING_SQL_PREFIX + r"""
SELECT immigrant_id, birth_country_code, residential_country_code, arrival_state_code,
       birth_country_known, residence_country_known, state_known
FROM (SELECT CASE WHEN NOT isnan(cicid) THEN trunc(cicid)::BIGINT END AS immigrant_id,
        i94cit AS birth_country_code, i94res AS residential_country_code,
        i94addr AS arrival_state_code,
        coalesce(i94cit IN (SELECT country_code FROM known_countries), false)
          AS birth_country_known,
        coalesce(i94res IN (SELECT country_code FROM known_countries), false)
          AS residence_country_known,
        coalesce(i94addr IN (SELECT state_code FROM known_states), false) AS state_known
      FROM clean_immigration)
WHERE NOT (birth_country_known AND residence_country_known AND state_known)
"""
