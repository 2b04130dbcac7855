"""Tables for analysts: the cleaned inputs as SQL views, and the fact with readable fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.cleaning import dedup_by_key
from starmart.operators.joins import checked_broadcast
from starmart.operators.staging import STAGING_SQL_PREFIX
from starmart.plans.inputs import Inputs

# Where travellers stay, and how many of them come from countries with temperature
# data.  Each table is counted or made distinct before it meets another.
STAYS_BY_STATE_QUERY = """
WITH stays AS (
  SELECT i94addr, i94cit, count(*) AS admissions FROM immigration GROUP BY i94addr, i94cit),
measured AS (
  SELECT DISTINCT country_code FROM temperature),
states AS (
  SELECT StateCode, count(*) AS cities FROM demographics GROUP BY StateCode)
SELECT i94addr, sum(admissions) AS admissions,
       coalesce(sum(admissions) FILTER (WHERE country_code IS NOT NULL), 0) AS from_measured_countries,
       first(cities) AS cities
FROM stays JOIN states ON i94addr = StateCode LEFT JOIN measured ON i94cit = country_code
GROUP BY i94addr
"""


def publish_clean_views(spark: SparkSession, base_dir: str,
                        query: str = STAYS_BY_STATE_QUERY) -> DataFrame:
    """Open the cleaned tables to SQL and return the result of `query` over them.

    The session views immigration, demographics and temperature stay open for
    further queries.  Spark prunes each query to the columns it names.
    """
    src = Inputs(spark, base_dir)
    src.clean_immigration.createOrReplaceTempView("immigration")
    src.clean_demographics.createOrReplaceTempView("demographics")
    src.clean_temperature.createOrReplaceTempView("temperature")
    return spark.sql(query)


def flat_admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact row with the readable fields of its dimensions.

    Each dimension is first reduced to one row per key, always the same one, so no
    fact row is repeated.  These sides are stored, measured and broadcast, so the
    fact isn't shuffled.
    """
    src = Inputs(spark, base_dir)
    fact = src.fact_immigration

    def side(dimension: DataFrame, key: str) -> DataFrame:
        return checked_broadcast(dedup_by_key(dimension, [key]))

    def attach(rows: DataFrame, dimension: DataFrame, key, fields: dict[str, str]) -> DataFrame:
        parent, *values = dimension.columns[0], *fields
        renamed = dimension.select(F.col(parent).alias("_parent"), *[F.col(v).alias(fields[v]) for v in values])
        return rows.join(renamed, key == F.col("_parent"), "left").drop("_parent")

    countries = side(src.dim_country, "country_code")
    flat = attach(fact, countries, fact.birth_country_code, {
        "country_name": "birth_country", "average_temperature": "birth_country_temperature"})
    flat = attach(flat, countries, fact.residential_country_code, {"country_name": "residence_country"})
    flat = attach(flat, side(src.dim_state, "state_code"), fact.arrival_state_code,
                  {"state_name": "state_name"})
    flat = attach(flat, side(src.admission_dimensions["dim_visa_category"], "visatype"),
                  fact.visa_category, {"purpose_of_travel": "purpose_of_travel"})
    flat = attach(flat, side(src.admission_dimensions["dim_transportation"], "transportation_method_id"),
                  F.coalesce(fact.transportation_method_id, F.lit(9)),
                  {"transportation_method": "transportation_method"})
    # The date dimension holds every arrival date, and the weekday follows from the date.
    return flat.withColumn("arrival_date_weekday", F.dayofweek("arrival_date"))


# DuckDB statement of the default question, over views of the raw tables.  A city's state
# code may be given differently by its repeated rows, so cities are counted by Spark alone.
STAYS_BY_STATE_SQL = STAGING_SQL_PREFIX + r"""
SELECT i94addr, count(*) AS admissions,
  count(*) FILTER (i94cit IN (SELECT country_code FROM known_countries)) AS from_measured_countries
FROM clean_immigration WHERE i94addr IN (SELECT state_code FROM known_states)
GROUP BY i94addr
"""
