"""Storage audit, daily updates, analyst tables and hand-worked travel reports.

All rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import helpers
from starmart.plans import analysts, daily, travel
from starmart.plans.inputs import Inputs
from starmart.schemas import FACT_IMMIGRATION
from starmart.sources.tables import SchemaMismatch, scan_admissions

DAY = 20454  # 2016-01-01, counted from 1960-01-01


@pytest.fixture(scope="module")
def delivery(spark, scratch):
    """A small delivery: two countries with readings and two states."""
    def build(name: str, admissions: list[dict]) -> str:
        base = os.path.join(scratch, name)
        months = [dt.date(2000, 1, 1), dt.date(2000, 2, 1), dt.date(2001, 1, 1)]
        tables = {
            "admissions": helpers.admissions(spark, admissions),
            "label_lines": helpers.label_lines(spark),
            "city_temperatures": helpers.temperatures(
                spark, [(m, "A", "Alba", 2.0 * i) for i, m in enumerate(months)]
                + [(months[0], "A", "ALBA", 9.0), (months[0], "B", "Bora", 1.0)]),
            "city_demographics": helpers.demographics(
                spark, [("C", "State 0", 30.0, 1, 1, 2, 0, 0, 2.0, "S0", "r", 1),
                        ("D", "State 1", 30.0, 1, 1, 2, 0, 0, 2.0, "S1", "r", 1)])}
        for table, df in tables.items():
            df.write.parquet(f"{base}/{table}.parquet")
        return base

    return build


def _admission(cicid: int, **fields) -> dict:
    return {"cicid": cicid, "i94yr": 2016, "i94mon": 1, "count": 1, "i94cit": 101, "i94res": 102,
            "i94addr": "S0", "i94mode": 1, "i94visa": 2, "visatype": "B2", "arrdate": DAY,
            "dtadfile": "20160101"} | fields


def test_six_dimensions_come_from_one_scan_of_the_admissions(spark, sf0001):
    from starmart.operators.dimensions import observed_values

    src = Inputs(spark, sf0001)
    plan = observed_values(src.clean_immigration)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cicid") == 1 or plan.count("Relation") == 1 + 2  # two code lists
    for df in src.admission_dimensions.values():
        assert not any("admissions" in f for f in df.inputFiles())


def test_current_admissions_do_not_depend_on_the_order_of_filing_days(spark, delivery, scratch):
    rows = [_admission(1, gender="F"), _admission(1, dtadfile="20160103", gender="M"),
            _admission(1, dtadfile="D/S", gender="X"), _admission(2, dtadfile=None),
            _admission(3, dtadfile="20160102"), _admission(3, dtadfile="20160102")]
    base = delivery("filed", rows)
    first, second, third = (dt.date(2016, 1, n) for n in (1, 2, 3))
    expected = [(1, third, "M"), (2, None, None), (3, second, None)]
    orders = [[[first], [second], [third], [None]], [[third], [None], [first], [third], [second]], [None]]
    for number, order in enumerate(orders):
        store = os.path.join(scratch, f"current_{number}")
        for days in order:
            table = daily.refresh_current_admissions(spark, base, days, store)
        assert [(r.cicid, r.record_date, r.gender) for r in table.orderBy("cicid").collect()] == expected
    # A run stopped while writing leaves the table as it was.
    _, slot = daily.current_slot(spark, store)
    other = daily.SLOTS[1 - daily.SLOTS.index(slot)]
    table.limit(1).write.mode("overwrite").parquet(f"{store}/{other}")
    assert daily.current_admissions(spark, store).count() == 3


def test_refresh_reads_many_files_in_small_tasks(spark, delivery, scratch):
    base = delivery("many_files", [_admission(1)])
    (helpers.admissions(spark, [_admission(n) for n in range(16)]).write.mode("overwrite")
     .option("maxRecordsPerFile", 1).parquet(f"{base}/admissions.parquet"))
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # As on a cluster with far more data than cores, only the size of a task parts the scan.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    context.setJobGroup("refresh", "refresh of many files")
    try:
        table = daily.refresh_current_admissions(spark, base, None, os.path.join(scratch, "many_files_store"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("refresh")
              for s in tracker.getJobInfo(job).stageIds]
    # Opening a file counts as 4 MB, so a task takes four of the 16 files at most.
    assert max(s.numTasks for s in stages if s) >= 4
    assert table.count() == 16
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_dashboard_counts_each_filing_day_once(spark, delivery, scratch):
    rows = [_admission(1), _admission(2, dtadfile="20160109", arrdate=DAY + 2, depdate=DAY + 7),
            _admission(3, dtadfile="oops", arrdate=DAY + 7), _admission(4, arrdate=DAY - 1)]
    base = delivery("dashboard", rows)
    store = os.path.join(scratch, "dashboard_store")
    for days in ([dt.date(2016, 1, 9)], [None], [dt.date(2016, 1, 1)], [dt.date(2016, 1, 9)]):
        figures = daily.refresh_daily_dashboard(spark, base, days, store)
    found = [tuple(r)[1:] for r in figures.orderBy("day").collect()]
    assert found == [(dt.date(2015, 12, 31), 1, 0, 1, 1), (dt.date(2016, 1, 1), 1, 0, 2, 1),
                     (dt.date(2016, 1, 3), 1, 0, 3, 2), (dt.date(2016, 1, 8), 1, 1, 2, 3)]


def test_visitors_present_by_day_by_hand(spark, delivery):
    base = delivery("present", [
        _admission(1, depdate=DAY + 2), _admission(2, arrdate=DAY + 2, depdate=DAY + 2),
        _admission(3, arrdate=DAY + 4), _admission(4, arrdate=DAY + 5, depdate=DAY + 1),
        _admission(5, arrdate=None, depdate=DAY), _admission(6, i94addr=None, arrdate=DAY + 5, depdate=DAY + 90)])
    found = sorted(((r.i94addr or "", (r.day - dt.date(2016, 1, 1)).days, r.present, r.no_departure)
                    for r in travel.visitors_present_by_day(spark, base).collect()))
    assert found == [("", 5, 1, 0), ("S0", 0, 1, 0), ("S0", 1, 1, 0), ("S0", 2, 2, 0),
                     ("S0", 4, 0, 1), ("S0", 5, 0, 1)]


def test_trend_and_home_climate_by_hand(spark, delivery):
    base = delivery("trend", [
        _admission(1, i94yr=2015, i94mon=12, arrdate=DAY - 1), _admission(2), _admission(3, arrdate=DAY - 1),
        _admission(4, i94mon=3, arrdate=None), _admission(5, arrdate=DAY + 90)])
    trend = travel.monthly_arrival_trend(spark, base).orderBy("delivery_year", "delivery_month")
    assert [tuple(r) for r in trend.collect()] == [
        (2015, 12, 1, None, 0.0), (2016, 1, 3, 2, 1 / 3), (2016, 3, 1, None, 0.0)]
    climate = travel.arrivals_by_home_climate(spark, base).orderBy("arrival_month")
    # Alba, by both spellings: 0, 4 and 9 degrees in January, 2 in February, none in March.
    assert [tuple(r) for r in climate.collect()] == [
        ("101", 1, 1, 13 / 3, 3.75), ("101", 3, 1, None, 3.75), ("101", 12, 2, None, 3.75)]


def test_flat_admissions_keep_every_fact_row_once(spark, sf0001):
    flat = analysts.flat_admissions(spark, sf0001)
    fact = Inputs(spark, sf0001).fact_immigration
    assert flat.select(*fact.columns).exceptAll(fact).isEmpty() and flat.count() == fact.count()
    per_key = flat.groupBy("birth_country_code").agg(F.count_distinct("birth_country").alias("n"))
    assert per_key.where("n != 1").isEmpty()
    assert "Exchange hashpartitioning" not in flat._jdf.queryExecution().executedPlan().toString()
    assert flat.where("transportation_method_id IS NULL AND transportation_method IS NULL").isEmpty()


def test_clean_views_answer_a_callers_query(spark, delivery):
    base = delivery("views", [_admission(1), _admission(2, i94cit=999), _admission(3, i94addr="??")])
    default = analysts.publish_clean_views(spark, base).collect()
    assert [tuple(r) for r in default] == [("S0", 2, 1, 1)]
    joined = analysts.publish_clean_views(spark, base, """
        SELECT DISTINCT i.cicid, d.City, t.Country FROM immigration i
        JOIN demographics d ON d.StateCode = i.i94addr JOIN temperature t ON t.country_code = i.i94res""")
    assert [tuple(r) for r in joined.orderBy("cicid").collect()] == [(1, "C", "Bora"), (2, "C", "Bora")]


@pytest.mark.parametrize("fault", ["missing", "type"])
def test_one_bad_file_anywhere_stops_the_read(spark, sf0001, scratch, fault):
    rows = spark.read.parquet(f"{sf0001}/admissions.parquet")
    folder = os.path.join(scratch, f"one bad file {fault}")
    rows.repartition(5).write.parquet(folder)
    assert scan_admissions(spark, folder).count() == rows.count()
    few = rows.limit(3).coalesce(1)
    bad = few.drop("visatype") if fault == "missing" else few.withColumn("i94yr", F.col("i94yr").cast("int"))
    bad.write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="visatype" if fault == "missing" else "i94yr"):
        scan_admissions(spark, folder)
