"""Hand-worked star-schema results on a few literal rows, plus negative cases."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

import helpers
from starmart.operators import dimensions as dims
from starmart.operators import quality as q
from starmart.operators.cleaning import dedup_by_key, impute_mean
from starmart.operators.staging import (
    clean_demographics,
    clean_immigration,
    clean_temperature,
    known_country_codes,
    known_state_codes,
)
from starmart.schemas import FACT_IMMIGRATION, SPECS_BY_NAME
from starmart.sources.labels import parse_code_labels

D = dt.date
NAN = float("nan")

# The rows below are made up for the tests; each one exercises a rule.
TEMPERATURE_ROWS = [
    (D(2000, 1, 1), "a", "Alba", 10.0),
    (D(2000, 1, 1), "a", "Alba", 30.0),
    (D(2000, 2, 1), "a", "Alba", None),
    (D(2000, 2, 1), "a", "Alba", 11.25),
    (D(2000, 1, 1), "b", "Bora", NAN),
    (D(2000, 1, 1), "c", "North Cedar", -4.0),
    (D(2000, 1, 1), "d", "Delta", 20.0),
    (D(2000, 1, 1), "e", "Atlantis", 5.0),
]

DEMOGRAPHIC_ROWS = [
    ("x", "State 0", 30.0, 10, 12, 22, 1, 2, 2.0, "S0", "A", 5),
    ("x", "State 0", 30.0, 10, 12, 22, 1, 2, 2.0, "S0", "B", 6),
    ("y", "State 0", 41.0, None, None, 50, None, None, None, "S0", "A", 7),
    ("x", "State 1", 35.0, 21, 20, 41, 3, 7, 3.0, "S1", "A", 8),
]

ADMISSION_ROWS = [
    dict(cicid=1, i94cit=101, i94res=583, i94addr="S0", i94mode=1, i94visa=2, visatype="B2",
         arrdate=20545, depdate=20547, dtadfile="20160401", dtaddto="09302016"),
    dict(cicid=2, i94cit=103, i94res=101, i94addr="S1", i94mode=None, i94visa=3, visatype="F1",
         arrdate=20454, dtaddto="D/S"),
    dict(cicid=3, i94cit=407, i94res=101, i94addr="S0", i94mode=2, i94visa=1, visatype="B1",
         arrdate=20546, dtadfile="20160230", dtaddto="02302016"),
    dict(cicid=4, i94cit=101, i94res=102, i94addr="S0", i94mode=0, i94visa=7, visatype="ZZ",
         arrdate=20545),
    dict(cicid=5, i94cit=101, i94res=101, i94addr=None, i94mode=9, i94visa=2, visatype="B2",
         arrdate=20545),
    dict(cicid=6, i94cit=101, i94res=101, i94addr="XX", i94mode=3, i94visa=2, visatype="B2"),
]


def build(spark, admission_rows=ADMISSION_ROWS, temperature_rows=TEMPERATURE_ROWS,
          demographic_rows=DEMOGRAPHIC_ROWS):
    labels = parse_code_labels(helpers.label_lines(spark))
    temps = helpers.temperatures(spark, temperature_rows)
    ci = clean_immigration(helpers.admissions(spark, admission_rows), labels)
    ct = clean_temperature(temps, labels)
    cd = clean_demographics(helpers.demographics(spark, demographic_rows))
    countries = known_country_codes(temps, labels)
    states = known_state_codes(cd)
    tables = {
        "dim_country": dims.dim_country(ct),
        "dim_state": dims.dim_state(cd),
        "dim_transportation": dims.dim_transportation(ci),
        "dim_visa_category": dims.dim_visa_category(ci),
        "dim_arrival_date": dims.dim_arrival_date(ci),
        "dim_departure_date": dims.dim_departure_date(ci),
        "dim_record_date": dims.dim_record_date(ci),
        "dim_allowed_stay": dims.dim_allowed_stay(ci),
        "fact_immigration": dims.fact_immigration(ci, countries, states),
    }
    return tables


def _plain(v):
    return "NaN" if isinstance(v, float) and v != v else v


def rows(df):
    """Sorted row tuples; NaN becomes a marker so equal rows compare equal."""
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()),
                  key=lambda t: tuple(map(str, t)))


def test_dimensions_and_fact(spark):
    t = build(spark)
    assert rows(t["dim_country"]) == [("101", "Alba", 10.63), ("103", "North Cedar", -4.0),
                                      ("583", "Delta", 20.0)]
    assert rows(t["dim_state"]) == [("S0", "State 0", 35.5, 23, 26, 72, 2, 5, 2.17),
                                    ("S1", "State 1", 35.0, 21, 20, 41, 3, 7, 3.0)]
    assert rows(t["dim_transportation"]) == [(0, "not reported"), (1, "air"), (2, "sea"),
                                             (3, "land"), (9, "not reported")]
    assert rows(t["dim_visa_category"]) == [("B1", "business"), ("B2", "pleasure"),
                                            ("F1", "student"), ("ZZ", None)]
    assert rows(t["dim_arrival_date"]) == [(D(2016, 1, 1), 2016, 1, 1, 53, 6),
                                           (D(2016, 4, 1), 2016, 4, 1, 13, 6),
                                           (D(2016, 4, 2), 2016, 4, 2, 13, 7)]
    assert rows(t["dim_departure_date"]) == [(D(2016, 4, 3), 2016, 4, 3, 13, 1)]
    assert rows(t["dim_record_date"]) == [(D(2016, 4, 1), 2016, 4, 1, 13, 6)]
    assert rows(t["dim_allowed_stay"]) == [(D(2016, 9, 30), 2016, 9, 30, 39, 6)]
    fact = {r.immigrant_id: r for r in t["fact_immigration"].collect()}
    assert sorted(fact) == [1, 2]
    assert t["fact_immigration"].columns == FACT_IMMIGRATION.column_names
    two = fact[2]
    assert (two.transportation_method_id, two.departure_date, two.record_date,
            two.allowed_stay) == (None, None, None, None)
    assert fact[1].visa_category == "B2" and fact[1].arrival_date == D(2016, 4, 1)


def test_imputation_uses_all_rows_and_truncates(spark):
    df = impute_mean(helpers.demographics(spark, DEMOGRAPHIC_ROWS),
                     ["MalePopulation", "FemalePopulation", "NumberOfVeterans",
                      "ForeignBorn", "AverageHouseholdSize"])
    y = df.where(F.col("City") == "y").first()
    assert (y.MalePopulation, y.FemalePopulation, y.NumberOfVeterans, y.ForeignBorn) == (
        13, 14, 1, 3)
    assert y.AverageHouseholdSize == pytest.approx(7.0 / 3)
    assert df.count() == 4


def test_all_null_column_stays_null(spark):
    rows_ = [r[:3] + (None,) + r[4:] for r in DEMOGRAPHIC_ROWS]
    df = impute_mean(helpers.demographics(spark, rows_), ["MalePopulation"])
    assert df.where(F.col("MalePopulation").isNotNull()).count() == 0


def test_dedup_is_idempotent_and_takes_whole_rows(spark):
    temps = helpers.temperatures(spark, TEMPERATURE_ROWS + TEMPERATURE_ROWS)
    once = dedup_by_key(temps, ["dt", "City", "Country"])
    twice = dedup_by_key(once, ["dt", "City", "Country"])
    assert rows(once) == rows(twice)
    assert once.count() == temps.select("dt", "City", "Country").distinct().count()
    alba = once.where((F.col("City") == "a") & (F.col("dt") == D(2000, 1, 1))).collect()
    assert len(alba) == 1 and alba[0].AverageTemperature in (10.0, 30.0)


def test_readings_are_shuffled_in_the_order_of_their_cities(spark):
    """Neighbours in the shuffle share their city's texts; NULL keys and repeats count as before."""
    more = [(D(2000, 1, 1), None, "Alba", 4.0), (D(2000, 1, 1), None, "Alba", 3.0),
            (None, "a", "Alba", 5.0), (None, "a", None, 6.0), (None, "a", None, 6.0)]
    temps = helpers.temperatures(spark, TEMPERATURE_ROWS + more)
    cleaned = clean_temperature(temps, parse_code_labels(helpers.label_lines(spark)))
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    least = {}
    for day, city, country, t in TEMPERATURE_ROWS + more:
        if t is not None and t == t:
            least[day, city, country] = min(t, least.get((day, city, country), t))
    kept = cleaned.collect()
    assert len(kept) == len(least)
    assert {(r.dt, r.City, r.Country): r.AverageTemperature for r in kept} == least
    order = r"Sort \[City#\d+ ASC NULLS FIRST, Country#\d+ ASC NULLS FIRST, dt#\d+ ASC NULLS FIRST\]"
    assert len(re.findall(order, plan)) == 2


def test_foreign_key_check_reports_each_orphan(spark):
    t = build(spark)
    # A fact row made up for the test, orphaned on every foreign key.
    bad = spark.createDataFrame([(
        777001, "Q7", "881", 1980, 36, "X", "882", "P99", "Z9", 8,
        D(2031, 3, 4), D(2031, 3, 9), D(2031, 3, 5), None, None, D(2031, 9, 1), None, "55501",
        1, 2031, 3)], FACT_IMMIGRATION.schema)
    fact = t["fact_immigration"].unionByName(bad)
    report = {r.column_name: r for r in
              q.check_foreign_keys(fact, t, FACT_IMMIGRATION.foreign_keys).collect()}
    assert len(report) == 9
    assert all(r.orphan_count == 1 and not r.passed for r in report.values())
    clean = q.check_foreign_keys(t["fact_immigration"], t, FACT_IMMIGRATION.foreign_keys)
    assert all(r.passed for r in clean.collect())
    rows_ = q.orphan_rows(fact, t, FACT_IMMIGRATION.foreign_keys).collect()
    assert [r.immigrant_id for r in rows_] == [777001]
    assert sorted(rows_[0].orphan_columns) == sorted(fk.column for fk in
                                                     FACT_IMMIGRATION.foreign_keys)
    assert q.orphan_rows(t["fact_immigration"], t, FACT_IMMIGRATION.foreign_keys).count() == 0


def test_two_spellings_share_a_code_and_fail_the_key_check(spark):
    t = build(spark, temperature_rows=TEMPERATURE_ROWS + [(D(2000, 1, 1), "c2", "Cedar", 1.0)])
    report = {r.table_name: r for r in
              q.check_primary_keys({"dim_country": t["dim_country"]}, SPECS_BY_NAME).collect()}
    assert report["dim_country"].repeated_keys == 2 and not report["dim_country"].passed


def test_visa_class_with_two_purposes_fails_the_key_check(spark):
    extra = dict(cicid=7, i94cit=101, i94res=101, i94addr="S0", i94visa=1, visatype="B2")
    t = build(spark, admission_rows=ADMISSION_ROWS + [extra])
    report = q.check_primary_keys({"dim_visa_category": t["dim_visa_category"]},
                                  SPECS_BY_NAME).first()
    assert report.repeated_keys == 2 and not report.passed


def test_unknown_states_empty_the_fact_and_fail_the_row_count(spark):
    rows_ = [dict(r, i94addr="XX") for r in ADMISSION_ROWS]
    t = build(spark, admission_rows=rows_)
    report = q.check_row_counts({"fact_immigration": t["fact_immigration"]}).first()
    assert report.row_count == 0 and not report.passed


def test_null_country_gives_null_code(spark):
    rows_ = [dict(r, i94cit=None) for r in ADMISSION_ROWS]
    temps = TEMPERATURE_ROWS + [(D(2000, 1, 1), "z", None, 1.0)]
    t = build(spark, admission_rows=rows_, temperature_rows=temps)
    assert t["fact_immigration"].count() == 0
    assert rows(t["dim_country"])[0][0] == "101"


def test_profile_of_empty_table(spark):
    empty = helpers.admissions(spark, [])
    prof = q.null_profile(empty, "admissions").collect()
    assert len(prof) == 28
    assert all(r.row_count == 0 and r.null_count == 0 and r.null_pct is None for r in prof)


def test_profile_counts_null_not_nan(spark):
    df = helpers.admissions(spark, [dict(cicid=1, i94cit=NAN, gender=""),
                                    dict(cicid=2, i94cit=None, gender=None)])
    prof = {r.column_name: r for r in q.null_profile(df, "admissions").collect()}
    assert prof["i94cit"].null_count == 1 and prof["i94cit"].null_pct == 50.0
    assert prof["gender"].null_count == 1
    assert prof["cicid"].data_type == "double" and prof["gender"].data_type == "string"


def test_age_band_of_odd_ages_is_null(spark, scratch):
    from starmart.plans.reports import age_band_by_purpose
    from starmart.schemas import DEMOGRAPHICS_SCHEMA, TEMPERATURE_SCHEMA

    base = os.path.join(scratch, "odd_ages")
    ages = [39.0, 0.0, -1.0, NAN, None]
    helpers.admissions(spark, [dict(cicid=i, i94bir=a, i94visa=2) for i, a in enumerate(ages)]) \
        .write.parquet(os.path.join(base, "admissions.parquet"))
    helpers.label_lines(spark).write.parquet(os.path.join(base, "label_lines.parquet"))
    for name, schema in [("city_temperatures", TEMPERATURE_SCHEMA),
                         ("city_demographics", DEMOGRAPHICS_SCHEMA)]:
        spark.createDataFrame([], schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    got = {r.band: r.arrivals for r in age_band_by_purpose(spark, base).collect()}
    assert got == {30: 1, 0: 1, None: 3}
