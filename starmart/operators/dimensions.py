"""Dimension builders and the admissions fact.

Every builder takes cleaned DataFrames and returns the declared schema of its
warehouse table.  Date, mode and visa dimensions hold only values observed in
the cleaned admissions (including rows the fact drops), never a calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import (
    date_parts,
    default_code,
    parse_date,
    rounded_mean,
    sas_date,
)
from starmart.operators.cleaning import conform_schema
from starmart.operators.joins import semi_filter
from starmart.schemas import (
    DIM_ALLOWED_STAY,
    DIM_ARRIVAL_DATE,
    DIM_COUNTRY,
    DIM_DEPARTURE_DATE,
    DIM_RECORD_DATE,
    DIM_STATE,
    DIM_TRANSPORTATION,
    DIM_VISA_CATEGORY,
    FACT_IMMIGRATION,
    TableSpec,
)


def dim_country(clean_temperature: DataFrame) -> DataFrame:
    """One row per raw Country text with a code: greatest code, mean reading to 2 places.

    Two spellings of one country give two rows sharing a code; the primary-key
    check reports that.  The mean covers every city and month of the country.
    """
    return (clean_temperature.where(F.col("country_code").isNotNull())
            .groupBy(F.col("Country").alias("country_name"))
            .agg(F.max("country_code").alias("country_code"),
                 rounded_mean("AverageTemperature").alias("average_temperature"))
            .select(*DIM_COUNTRY.column_names))


def dim_state(clean_demographics: DataFrame) -> DataFrame:
    """Cities rolled up per state code: population sums and unweighted means."""
    return (clean_demographics.where(F.col("StateCode").isNotNull())
            .groupBy(F.col("StateCode").alias("state_code"))
            .agg(F.max("State").alias("state_name"),
                 rounded_mean("MedianAge").alias("median_age"),
                 F.sum(F.col("MalePopulation").cast("long")).alias("male_population"),
                 F.sum(F.col("FemalePopulation").cast("long")).alias("female_population"),
                 F.sum(F.col("TotalPopulation").cast("long")).alias("total_population"),
                 F.sum(F.col("NumberOfVeterans").cast("long")).alias("veteran_population"),
                 F.sum(F.col("ForeignBorn").cast("long")).alias("foreign_born_population"),
                 rounded_mean("AverageHouseholdSize").alias("average_household_size"))
            .select(*DIM_STATE.column_names))


def dim_transportation(clean_immigration: DataFrame) -> DataFrame:
    """Observed (mode id, label) pairs; a missing mode counts as 9."""
    return (clean_immigration
            .select(default_code("i94mode", 9).alias("transportation_method_id"),
                    "transportation_method")
            .distinct()
            .select(*DIM_TRANSPORTATION.column_names))


def dim_visa_category(clean_immigration: DataFrame) -> DataFrame:
    """Observed (visa class, purpose) pairs, NULL a value on either side."""
    return (clean_immigration
            .select("visatype", F.col("visa_category").alias("purpose_of_travel"))
            .distinct()
            .select(*DIM_VISA_CATEGORY.column_names))


def date_dimension(dates: Column, spec: TableSpec, source: DataFrame) -> DataFrame:
    """Distinct non-NULL dates of `source` with their calendar parts."""
    name = spec.key
    distinct = (source.select(dates.alias(name))
                .where(F.col(name).isNotNull())
                .distinct())
    return distinct.select(F.col(name), *date_parts(name, name))


def arrival_date(c: str = "arrdate") -> Column:
    return sas_date(c)


def departure_date(c: str = "depdate") -> Column:
    return sas_date(c)


def record_date(c: str = "dtadfile") -> Column:
    return parse_date(c, "yyyyMMdd")


def allowed_stay(c: str = "dtaddto") -> Column:
    return parse_date(c, "MMddyyyy")


# Date dimensions and the admission dates they hold.
OBSERVED_DATES = [
    (DIM_ARRIVAL_DATE, arrival_date),
    (DIM_DEPARTURE_DATE, departure_date),
    (DIM_RECORD_DATE, record_date),
    (DIM_ALLOWED_STAY, allowed_stay),
]


def dim_arrival_date(clean_immigration: DataFrame) -> DataFrame:
    return date_dimension(arrival_date(), DIM_ARRIVAL_DATE, clean_immigration)


def dim_departure_date(clean_immigration: DataFrame) -> DataFrame:
    return date_dimension(departure_date(), DIM_DEPARTURE_DATE, clean_immigration)


def dim_record_date(clean_immigration: DataFrame) -> DataFrame:
    return date_dimension(record_date(), DIM_RECORD_DATE, clean_immigration)


def dim_allowed_stay(clean_immigration: DataFrame) -> DataFrame:
    return date_dimension(allowed_stay(), DIM_ALLOWED_STAY, clean_immigration)


def observed_values(clean_immigration: DataFrame) -> DataFrame:
    """Distinct values of all six admission dimensions, from one pass over the admissions.

    Columns: dimension, and what it holds of day, code, name and label.  Each
    admission gives one value per dimension; they are combined map-side, so only
    distinct values are shuffled.
    """
    def value(dimension: str, day=None, code=None, name=None, label=None) -> Column:
        fields = {"day": (day, "date"), "code": (code, "int"), "name": (name, "string"),
                  "label": (label, "string")}
        return F.struct(F.lit(dimension).alias("dimension"), *[
            (F.lit(None).cast(t) if c is None else c).alias(f) for f, (c, t) in fields.items()])

    values = F.array(
        value("dim_transportation", code=default_code("i94mode", 9),
              label=F.col("transportation_method")),
        value("dim_visa_category", name=F.col("visatype"), label=F.col("visa_category")),
        *[value(spec.name, day=day()) for spec, day in OBSERVED_DATES])
    return clean_immigration.select(F.explode(values).alias("v")).select("v.*").distinct()


def admission_dimensions(values: DataFrame) -> dict[str, DataFrame]:
    """The six admission dimensions by table name, from their `observed_values`."""
    def of(spec: TableSpec) -> DataFrame:
        return values.where(F.col("dimension") == spec.name)

    return {
        "dim_transportation": of(DIM_TRANSPORTATION).select(
            F.col("code").alias("transportation_method_id"),
            F.col("label").alias("transportation_method")),
        "dim_visa_category": of(DIM_VISA_CATEGORY).select(
            F.col("name").alias("visatype"), F.col("label").alias("purpose_of_travel")),
        **{spec.name: date_dimension(F.col("day"), spec, of(spec)) for spec, _ in OBSERVED_DATES},
    }


def fact_mapping() -> dict[str, object]:
    """Source column (or expression) of each fact column in the cleaned admissions."""
    return {
        "immigrant_id": "cicid",
        "visa_category": "visatype",
        "birth_country_code": "i94cit",
        "birth_year": "biryear",
        "immigrant_age": "i94bir",
        "immigrant_gender": "gender",
        "residential_country_code": "i94res",
        "admission_port": "i94port",
        "arrival_state_code": "i94addr",
        "transportation_method_id": "i94mode",
        "arrival_date": sas_date("arrdate"),
        "departure_date": sas_date("depdate"),
        "record_date": parse_date("dtadfile", "yyyyMMdd"),
        "arrival_status": "entdepa",
        "departure_status": "entdepd",
        "allowed_stay": parse_date("dtaddto", "MMddyyyy"),
        "flight_number": "fltno",
        "airline": "airline",
        "admission_number": "admnum",
        "num_year": "i94yr",
        "num_month": "i94mon",
    }


def conform_fact_schema(clean_immigration: DataFrame) -> DataFrame:
    """Cleaned admissions renamed and converted to the fact schema, no filtering."""
    return conform_schema(clean_immigration, FACT_IMMIGRATION.columns, fact_mapping())


def known_key_filter(clean_immigration: DataFrame, country_codes: DataFrame,
                     state_codes: DataFrame) -> DataFrame:
    """Admissions whose two countries have temperature data and whose state has demographics.

    `country_codes` (column country_code) and `state_codes` (column state_code)
    hold the distinct known keys; they are small and, where their size is
    proven, broadcast so the admissions are never shuffled.
    """
    out = semi_filter(clean_immigration, "i94cit", country_codes, "country_code")
    out = semi_filter(out, "i94res", country_codes, "country_code")
    return semi_filter(out, "i94addr", state_codes, "state_code")


def fact_immigration(clean_immigration: DataFrame, country_codes: DataFrame,
                     state_codes: DataFrame) -> DataFrame:
    """The admissions fact: known-key admissions in the fact schema, repeats kept."""
    return conform_fact_schema(known_key_filter(clean_immigration, country_codes,
                                                state_codes))
