"""Warehouse loads (full refresh, rerun after a stop, monthly update) and streaming jobs.

Streams are fed from a folder of admission files written by the test from the
sf0.001 table: later arrivals first, so older days arrive late, and the run is
split in two with a restart from the checkpoint in between.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from starmart.functions.scalar import sas_date
from starmart.operators.cleaning import split_by_key, split_small_by_key
from starmart.operators.quality import null_profile, orphan_values
from starmart.plans import warehouse
from starmart.plans.inputs import Inputs
from starmart.plans.warehouse_tables import warehouse_tables
from starmart.schemas import SPECS_BY_NAME, WAREHOUSE_TABLES
from starmart.streaming import admissions as streams


def _multiset(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
                   for r in df.collect()), key=str)


def _tables(spark, target):
    return {s.name: _multiset(warehouse.read_table(spark, s, target)) for s in WAREHOUSE_TABLES
            if os.path.exists(warehouse.table_location(target, s.name))}


def test_full_refresh_stores_every_built_row_once(spark, sf0001, scratch):
    target = os.path.join(scratch, "wh_full")
    first = {r.table_name: r for r in warehouse.build_warehouse(spark, sf0001, target).collect()}
    assert [first[s.name].load_order for s in WAREHOUSE_TABLES] == list(range(1, 10))
    assert all(r.written for r in first.values())
    built = warehouse_tables(Inputs(spark, sf0001))
    for s in WAREHOUSE_TABLES:
        stored = warehouse.read_table(spark, s, target)
        aside = warehouse.read_table(spark, s, warehouse.set_aside_dir(target))
        assert _multiset(stored.union(aside)) == _multiset(built[s.name].select(*s.column_names))
        keys = [r[0] for r in stored.select(s.key).collect()]
        assert None not in keys and len(set(keys)) == len(keys)
        counts = Counter(r[0] for r in built[s.name].select(s.key).collect())
        assert set(keys) == set(counts) - {None}
        r = first[s.name]
        assert (r.row_count, r.null_keys) == (counts.total(), counts.pop(None, 0))
        assert r.repeated_keys == sum(n for n in counts.values() if n > 1)
    assert first["fact_immigration"].repeated_keys > 0
    stored = {s.name: warehouse.read_table(spark, s, target) for s in WAREHOUSE_TABLES}
    assert orphan_values(stored["fact_immigration"], stored,
                         SPECS_BY_NAME["fact_immigration"].foreign_keys).count() == 0
    before = _tables(spark, target)
    again = warehouse.build_warehouse(spark, sf0001, target).collect()
    assert {r.table_name: r for r in again} == first
    assert _tables(spark, target) == before


@pytest.mark.parametrize("split", [split_by_key, split_small_by_key])
def test_rows_are_split_by_key(spark, split):
    df = spark.createDataFrame(
        [(1, "a"), (1, None), (1, "a"), (2, None), (None, "x"), (None, "x"), (3, "c"), (3, "b")],
        "k int, v string")
    kept, aside = split(df, "k")
    assert _multiset(kept.where("k != 2")) == [(1, "a"), (3, "b")] and kept.count() == 3
    assert sorted(map(str, aside.collect())) == sorted(map(str, df.exceptAll(kept).collect()))
    assert [part.count() for part in split(df.limit(0), "k")] == [0, 0]


def test_reset_tables_leaves_empty_declared_tables(spark, scratch):
    target = os.path.join(scratch, "wh_reset")
    warehouse.reset_tables(spark, target)
    for s in WAREHOUSE_TABLES:
        df = warehouse.read_table(spark, s, target)
        assert df.count() == 0 and df.schema == s.schema


def test_rebuild_after_stop_matches_uninterrupted_run(spark, sf0001, scratch):
    clean_target = os.path.join(scratch, "wh_clean")
    stopped_target = os.path.join(scratch, "wh_stopped")
    expected = warehouse.build_warehouse(spark, sf0001, clean_target).collect()
    # Leftovers of a run stopped part-way: stray rows in every table folder,
    # and in the last three no commit marker (their write never finished).
    src = Inputs(spark, sf0001)
    for i, (name, df) in enumerate(warehouse_tables(src).items()):
        writer = df.limit(2).write.mode("overwrite")
        if i >= 6:
            writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.parquet(warehouse.table_location(stopped_target, name))
    assert [s.name for s in warehouse.partial_tables(spark, stopped_target)] == [
        "dim_record_date", "dim_allowed_stay", "fact_immigration"]
    for _ in range(2):
        assert warehouse.rebuild_after_stop(spark, sf0001, stopped_target).collect() == expected
        assert warehouse.partial_tables(spark, stopped_target) == []
        for place in ("", "/set_aside"):
            assert _tables(spark, stopped_target + place) == _tables(spark, clean_target + place)


def test_monthly_load_replaces_one_month_and_is_repeatable(spark, sf0001, scratch):
    target = os.path.join(scratch, "wh_monthly")
    src = Inputs(spark, sf0001)
    fact_all = src.fact_immigration
    # Earlier state: the whole fact, plus a stale row in month 3.
    stale = fact_all.where((F.col("num_month") == 3)).limit(1).withColumn(
        "immigrant_id", F.lit(-1).cast("long"))
    fact_all.unionByName(stale).write.partitionBy("num_year", "num_month").parquet(
        warehouse.table_location(target, "fact_immigration"))
    out = warehouse.load_month_incremental(spark, sf0001, 2016, 3, target)
    expected_month = fact_all.where((F.col("num_year") == 2016) & (F.col("num_month") == 3))
    assert _multiset(out) == _multiset(expected_month)
    spec = SPECS_BY_NAME["fact_immigration"]
    after_once = _multiset(warehouse.read_table(spark, spec, target))
    assert after_once == _multiset(fact_all)
    dims_once = _tables(spark, target)
    warehouse.load_month_incremental(spark, sf0001, 2016, 3, target)
    assert _tables(spark, target) == dims_once
    # Dimensions hold each observed row once.
    for name in ["dim_arrival_date", "dim_transportation"]:
        df = warehouse.read_table(spark, SPECS_BY_NAME[name], target)
        assert df.count() == df.distinct().count()


def _stream_source(spark, sf0001, scratch, name):
    """Two folders of admission files: later arrivals in the first delivery."""
    adm = Inputs(spark, sf0001).admissions
    folder = os.path.join(scratch, f"src_{name}")
    late_first = adm.where(F.col("arrdate") >= 20600)
    rest = adm.where(~(F.col("arrdate") >= 20600) | F.col("arrdate").isNull())
    late_first.repartition(3).write.parquet(os.path.join(folder, "part1"))
    return folder, rest


def test_streams_survive_restart_and_late_rows(spark, sf0001, scratch):
    adm = Inputs(spark, sf0001).admissions
    folder, rest = _stream_source(spark, sf0001, scratch, "all")
    kw = lambda job: dict(source=f"{folder}/part*", checkpoint=os.path.join(scratch, f"cp_{job}"),
                          sink=os.path.join(scratch, f"sink_{job}"))
    streams.stream_arrivals_per_day_port(spark, sf0001, **kw("days"))
    streams.stream_dedup_admissions(spark, sf0001, **kw("dedup"))
    streams.stream_null_profile(spark, sf0001, **kw("profile"))
    streams.stream_fact_immigration(spark, sf0001, **kw("fact"))
    # The rest arrives after a restart, in two more files.
    rest.repartition(2).write.parquet(os.path.join(folder, "part2"))
    days = streams.stream_arrivals_per_day_port(spark, sf0001, **kw("days"))
    dedup = streams.stream_dedup_admissions(spark, sf0001, **kw("dedup"))
    profile = streams.stream_null_profile(spark, sf0001, **kw("profile"))
    fact = streams.stream_fact_immigration(spark, sf0001, **kw("fact"))
    # A third run with nothing new changes nothing.
    again = streams.stream_dedup_admissions(spark, sf0001, **kw("dedup"))

    expected_days = (adm.where(F.col("arrdate").isNotNull())
                     .groupBy(sas_date("arrdate").alias("arrival_date"), "i94port")
                     .agg(F.count(F.lit(1)).alias("arrivals")))
    assert _multiset(days.select("arrival_date", "i94port", "arrivals")) == _multiset(
        expected_days)

    assert dedup.count() == adm.select("cicid").distinct().count()
    assert dedup.select("cicid").distinct().count() == dedup.count()
    assert again.count() == dedup.count()
    assert _multiset(dedup.join(adm.select("cicid").distinct(), "cicid", "left_anti")) == []

    batch_profile = null_profile(adm, "admissions").drop("table_name")
    assert _multiset(profile.select(*batch_profile.columns)) == _multiset(batch_profile)

    assert _multiset(fact) == _multiset(Inputs(spark, sf0001).fact_immigration)


def test_dedup_stream_rows_come_whole_from_one_input_row(spark, sf0001, scratch):
    adm = Inputs(spark, sf0001).admissions
    folder = os.path.join(scratch, "src_whole")
    adm.repartition(4).write.parquet(folder)
    out = streams.stream_dedup_admissions(
        spark, sf0001, source=folder, checkpoint=os.path.join(scratch, "cp_whole"),
        sink=os.path.join(scratch, "sink_whole"))
    # Every emitted row equals some input row (NULL-safe on all 28 columns).
    cond = None
    for c in adm.columns:
        e = out[c].eqNullSafe(adm[c])
        cond = e if cond is None else cond & e
    matched = out.join(adm, cond, "left_semi").count()
    assert matched == out.count()


def test_fact_stream_counts_match_sql(spark, sf0001, scratch):
    from starmart.plans.warehouse_tables import FACT_IMMIGRATION_SQL

    folder = os.path.join(scratch, "src_fact_sql")
    Inputs(spark, sf0001).admissions.repartition(3).write.parquet(folder)
    out = streams.stream_fact_immigration(
        spark, sf0001, source=folder, checkpoint=os.path.join(scratch, "cp_fact_sql"),
        sink=os.path.join(scratch, "sink_fact_sql"))
    _, expected = duckdb_rows(sf0001, FACT_IMMIGRATION_SQL)
    assert out.count() == len(expected)
    assert out.agg(F.sum("immigrant_id")).first()[0] == sum(r[0] for r in expected)


def test_monthly_load_of_an_empty_batch_clears_the_month(spark, sf0001, scratch):
    target = os.path.join(scratch, "wh_empty_month")
    fact = Inputs(spark, sf0001).fact_immigration
    # Stale rows filed under a month the delivery does not contain.
    stale = fact.limit(3).withColumn("num_month", F.lit(13))
    fact.unionByName(stale).write.partitionBy("num_year", "num_month").parquet(
        warehouse.table_location(target, "fact_immigration"))
    stale_year = stale.select("num_year").first()[0]
    out = warehouse.load_month_incremental(spark, sf0001, stale_year, 13, target)
    assert out.count() == 0
    after = warehouse.read_table(spark, SPECS_BY_NAME["fact_immigration"], target)
    assert after.where(F.col("num_month") == 13).count() == 0
    assert _multiset(after) == _multiset(fact)
