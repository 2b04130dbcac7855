"""Approximate summaries against exact answers, sampling bounds, the stay model on
held-out rows, the CSV reader round trip and the shape of key physical plans."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from starmart.plans import climate, learning, reports, staging, warehouse_tables
from starmart.plans.inputs import Inputs
from starmart.sources.csv import scan_demographics_csv


def _held_out_rmse(known, seed=11):
    train, test = known.randomSplit([0.8, 0.2], seed=seed)
    model = learning.stay_model(train)
    mean = train.agg(F.avg("stay")).first()[0]
    scored = model.transform(test)
    model_rmse = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("stay")) ** 2))).first()[0]
    mean_rmse = test.agg(F.sqrt(F.avg((F.lit(mean) - F.col("stay")) ** 2))).first()[0]
    return model_rmse, mean_rmse


def test_stay_model_learns_a_dependence_on_held_out_rows(spark):
    # Made-up admissions whose stay depends on the visa class and on age.
    rows = []
    for i in range(3000):
        visatype = ["B1", "B2", "F1"][i % 3]
        age = 20 + i % 50
        stay = {"B1": 5, "B2": 20, "F1": 120}[visatype] + age // 10 + (i * 7919) % 5
        rows.append((float(i), visatype, "pleasure", "101", "102", "air", "P01", float(age),
                     float(stay), 20000, False))
    known = spark.createDataFrame(rows, "cicid double, visatype string, visa_category string, "
                                  "i94cit string, i94res string, transportation_method string, "
                                  "i94port string, age double, stay double, _arr int, "
                                  "_open boolean")
    model_rmse, mean_rmse = _held_out_rmse(known)
    assert model_rmse < 0.2 * mean_rmse


def test_stay_model_beats_the_mean_on_held_out_past_stays(spark, sf001):
    src = Inputs(spark, sf001)
    model_rmse, mean_rmse = _held_out_rmse(learning.past_stay_features(src))
    assert model_rmse < 0.75 * mean_rmse
    out = learning.predict_stay_length(spark, sf001)
    pending = src.admissions.where("depdate IS NULL AND arrdate IS NOT NULL").count()
    assert out.count() == pending
    assert out.where(F.col("predicted_stay_days") < 0).count() == 0


def test_climate_clusters_cover_every_place(spark, sf001):
    out = climate.climate_clusters(spark, sf001, k=4)
    places = Inputs(spark, sf001).temperatures.where(
        F.col("AverageTemperature").isNotNull() & ~F.isnan("AverageTemperature")).select(
        *climate.PLACE).distinct().count()
    assert out.count() == places
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= set(range(4))


def test_demographics_csv_round_trip(spark, sf001, scratch):
    table = Inputs(spark, sf001).demographics
    path = os.path.join(scratch, "demographics_csv")
    headers = ["City", "State", "Median Age", "Male Population", "Female Population",
               "Total Population", "Number of Veterans", "Foreign-born",
               "Average Household Size", "State Code", "Race", "Count"]
    (table.toDF(*headers).write.option("sep", ";").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    back = scan_demographics_csv(spark, path)
    assert back.schema == table.schema
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _ancestors(plan: str, marker: str) -> list[str]:
    """Plan lines above the line holding `marker`, nearest first."""
    lines = plan.splitlines()
    depth = lambda s: len(s) - len(s.lstrip(" :+-"))
    idx = next(i for i, line in enumerate(lines) if marker in line)
    out, level = [], depth(lines[idx])
    for line in reversed(lines[:idx]):
        if depth(line) < level:
            out.append(line)
            level = depth(line)
    return out


def test_plans_stay_in_the_jvm_and_do_not_shuffle_the_fact(spark, sf001):
    fact = warehouse_tables.fact_immigration(spark, sf001)
    plan = _plan(fact)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    # Admissions reach the fact through broadcast joins only: no shuffle above the scan.
    above = _ancestors(plan, "admissions.parquet")
    assert not [line for line in above if "Exchange" in line], above


def test_dimension_mean_has_no_global_sort(spark, sf001):
    plan = _plan(warehouse_tables.dim_country(spark, sf001))
    assert "rangepartitioning" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = staging.sas_day_to_date(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<cicid:double,arrdate:double,depdate:double>" in plan
    pushed = _plan(reports.arrivals_by_port_month(spark, sf001))
    assert "PushedFilters: [IsNotNull(arrdate)" in pushed
