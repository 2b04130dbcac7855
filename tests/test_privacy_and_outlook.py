"""Erasure, anonymous counts, delivery drift, survival and forecasts on hand-worked rows.

All rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import helpers
from starmart.plans import drift, outlook, privacy, warehouse
from starmart.schemas import FACT_IMMIGRATION

DAY = 20454  # 2016-01-01, counted from 1960-01-01


@pytest.fixture
def delivered(spark, scratch, request):
    """Write admissions and code lists as a delivery and return its folder."""
    def write(rows: list[dict]) -> str:
        base = os.path.join(scratch, request.node.name)
        helpers.admissions(spark, rows).write.parquet(f"{base}/admissions.parquet")
        helpers.label_lines(spark).write.parquet(f"{base}/label_lines.parquet")
        return base

    return write


@pytest.fixture
def stored_fact(spark, scratch, request):
    """A stored warehouse with the fact rows (immigrant_id, admission_number, month); the
    last of them set aside."""
    target = os.path.join(scratch, request.node.name)

    def write(rows: list[tuple], place: str) -> None:
        df = spark.createDataFrame(rows, "immigrant_id long, admission_number long, num_month int")
        missing = [F.lit(None).cast(t).alias(c) for c, t in FACT_IMMIGRATION.columns
                   if c not in (*df.columns, "num_year")]
        warehouse.write_table(df.select("*", F.lit(2016).alias("num_year"), *missing), FACT_IMMIGRATION, place)

    rows = [(1, 10, 1), (2, 11, 1), (3, None, 1), (4, 10, 2), (5, 12, 3), (6, 12, 3), (6, 10, 3)]
    write(rows[:-1], target)
    write(rows[-1:], warehouse.set_aside_dir(target))
    return target


def _stored(spark, target) -> list[tuple]:
    return sorted((r.immigrant_id, r.num_month) for place in (target, warehouse.set_aside_dir(target))
                  for r in warehouse.read_table(spark, FACT_IMMIGRATION, place).collect())


def _erase(spark, target, *numbers) -> list[tuple]:
    listed = spark.createDataFrame([(n,) for n in numbers], "admission_number long")
    return sorted(map(tuple, privacy.erase_travellers(spark, "", listed, target).collect()))


def test_erasure_leaves_all_other_rows_and_repeats_without_effect(spark, stored_fact):
    assert _erase(spark, stored_fact, 10, 99, None) == [(2016, 1, 3, 1, 2), (2016, 2, 1, 1, 0), (2016, 3, 3, 1, 2)]
    left = [(2, 1), (3, 1), (5, 3), (6, 3)]
    assert _stored(spark, stored_fact) == left
    assert _erase(spark, stored_fact, 10) == [(2016, 1, 2, 0, 2), (2016, 3, 2, 0, 2)]
    assert _stored(spark, stored_fact) == left
    # No data file holds an erased row, those beside the warehouse included.
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*.parquet")
    for root in (f"{stored_fact}/fact_immigration", f"{stored_fact}/set_aside", f"{stored_fact}_erasure/written"):
        assert files.schema("admission_number long").parquet(root).where("admission_number = 10").count() == 0


def test_stopped_erasure_is_finished_by_a_rerun(spark, stored_fact, monkeypatch):
    replace = privacy._replace_months

    def stop_half_way(spark, target, pending):
        # The first month is already emptied when the run stops.
        place = f"{target}/fact_immigration/num_year=2016/num_month=1"
        spark.read.parquet(place).limit(0).write.mode("overwrite").parquet(place)
        raise KeyboardInterrupt

    monkeypatch.setattr(privacy, "_replace_months", stop_half_way)
    with pytest.raises(KeyboardInterrupt):
        _erase(spark, stored_fact, 10)
    monkeypatch.setattr(privacy, "_replace_months", replace)
    _erase(spark, stored_fact, 10)
    assert _stored(spark, stored_fact) == [(2, 1), (3, 1), (5, 3), (6, 3)]


def test_small_groups_are_merged_until_large_enough(spark, delivered):
    people = [(101, "F", 31, "S0"), (101, "F", 35, "S0"), (101, "F", 32, "S1"), (101, "F", 33, None),
              (101, "M", 33, "S0"), (102, None, 50, "S0"), (103, None, None, "S0")]
    rows = [{"cicid": i, "i94cit": c, "gender": g, "i94bir": a, "i94addr": s} for i, (c, g, a, s) in enumerate(people)]
    base = delivered([*rows, rows[2]])
    got = sorted(map(tuple, privacy.publish_anonymous_counts(spark, base, k=2).collect()))
    assert got == [(1, "101", "F", 30, "S0", 2, 2), (2, "101", "F", 30, None, 3, 2), (5, None, None, None, None, 3, 3)]


def test_drift_compares_with_exactly_the_month_before(spark, delivered):
    months = [(2015, 12, "F"), (2015, 12, "M"), (2016, 1, "F"), (2016, 1, None), (2016, 3, "M"), (2016, 3, "X")]
    base = delivered([{"cicid": i, "i94yr": y, "i94mon": m, "gender": g} for i, (y, m, g) in enumerate(months)])
    got = drift.check_delivery_drift(spark, base).where("field = 'gender'").drop("field").collect()
    assert sorted(map(tuple, got)) == [(2015, 12, 0.0, None, 2), (2016, 1, 0.5, 0.5, 0), (2016, 3, 0.0, None, 1)]


def test_survival_counts_open_stays_for_as_long_as_observed(spark, delivered):
    stays = [(0, 1), (0, 2), (0, None), (2, None), (1, 0), (3, 9), (None, 2)]
    base = delivered([{"cicid": i, "i94visa": 2, "arrdate": a if a is None else DAY + a,
                       "depdate": d if d is None else DAY + d} for i, (a, d) in enumerate(stays)])
    got = [tuple(r) for r in outlook.stay_survival_by_purpose(spark, base).orderBy("days").collect()]
    # Observed for 1, 2, 3 (open), 1 (open) and 0 (leaves later) days.
    assert got == [("pleasure", 1, 4, 1, 0.75), ("pleasure", 2, 2, 1, 0.375)]


def test_forecast_beats_repeating_the_last_week_and_ignores_later_rows(spark, sf001):
    rows = outlook.forecast_port_arrivals(spark, sf001)
    start = rows.agg(F.min("day")).first()[0]
    arrivals = spark.read.parquet(f"{sf001}/admissions.parquet").where("arrdate IS NOT NULL AND i94port IS NOT NULL")
    day = F.date_add(F.lit(dt.date(1960, 1, 1)), F.col("arrdate").cast("int"))
    counts = arrivals.groupBy("i94port", day.alias("day")).agg(F.count(F.lit(1)).alias("arrivals"))
    past = {(r.i94port, r.day): r.arrivals for r in counts.collect() if r.day < start}
    got = rows.collect()
    assert len(got) == 28 * len({port for port, _ in past})

    def week_before(r) -> int:
        return past.get((r.i94port, start - dt.timedelta(days=7 - (r.day - start).days % 7)), 0)

    assert (sum((r.forecast - r.actual) ** 2 for r in got)
            <= 0.8 * sum((week_before(r) - r.actual) ** 2 for r in got))
    earlier = outlook.forecast_arrivals(counts.where(F.col("day") < F.lit(start)), start)
    again = {(r.i94port, r.day): r.forecast for r in earlier.collect()}
    assert all(r.forecast >= 0 and r.forecast == pytest.approx(again[r.i94port, r.day]) for r in got)
