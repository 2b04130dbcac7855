"""Folder deliveries, restarts, repeated loads and repeatable samples."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import helpers
from starmart.operators.lookups import decode_transport_mode, decode_visa_purpose
from starmart.operators.ordering import preview, sort_rows
from starmart.plans import warehouse
from starmart.plans.inputs import Inputs
from starmart.schemas import FACT_IMMIGRATION
from starmart.sources.labels import parse_code_labels
from starmart.streaming import admissions as streams


def _folder_delivery(spark, source, target):
    """The delivery with its admissions as a folder of several part files."""
    for name in ("city_temperatures", "city_demographics", "label_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").coalesce(1).write.parquet(f"{target}/{name}.parquet")
    spark.read.parquet(f"{source}/admissions.parquet").repartition(3).write.parquet(
        f"{target}/admissions.parquet")


def test_streams_read_a_folder_of_part_files_and_go_on_after_a_restart(spark, sf0001, scratch):
    folder = os.path.join(scratch, "folder_delivery")
    _folder_delivery(spark, sf0001, folder)
    ids = {r[0] for r in spark.read.parquet(f"{folder}/admissions.parquet")
           .where("cicid IS NOT NULL").select(F.col("cicid").cast("long")).collect()}
    first = streams.stream_dedup_admissions(spark, folder)
    assert first.count() == len(ids)
    # Default locations: a later application has another checkpoint folder of its own.
    spark.sparkContext.setCheckpointDir(os.path.join(scratch, "other_application"))
    more = spark.read.parquet(f"{folder}/admissions.parquet").limit(5).withColumn(
        "cicid", F.col("cicid") + 9e9)
    more.coalesce(1).write.mode("append").parquet(f"{folder}/admissions.parquet")
    again = streams.stream_dedup_admissions(spark, folder)
    assert again.count() == len(ids) + more.select("cicid").where("cicid IS NOT NULL").distinct().count()


def test_a_monthly_load_is_no_partial_table(spark, sf0001, scratch):
    target = os.path.join(scratch, "months_then_rebuild")
    loaded = warehouse.load_month_incremental(spark, sf0001, target=target).count()
    assert loaded and FACT_IMMIGRATION not in warehouse.partial_tables(spark, target)


def test_full_writes_replace_all_months_under_dynamic_overwrite(spark, sf0001, scratch):
    target = os.path.join(scratch, "dynamic_overwrite")
    fact = warehouse.warehouse_tables(Inputs(spark, sf0001))[FACT_IMMIGRATION.name]
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        warehouse.write_table(fact, FACT_IMMIGRATION, target)
        warehouse.write_table(fact.limit(3), FACT_IMMIGRATION, target)
        assert warehouse.read_table(spark, FACT_IMMIGRATION, target).count() == 3
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_only_whole_numbers_are_codes(spark):
    labels = parse_code_labels(helpers.label_lines(spark))
    rows = helpers.admissions(spark, [{"cicid": 1, "i94mode": 1.5, "i94visa": 1.5},
                                      {"cicid": 2, "i94mode": 1, "i94visa": 1}])
    decoded = decode_visa_purpose(decode_transport_mode(rows, labels), labels).orderBy("cicid").collect()
    assert [(r.transportation_method, r.visa_category) for r in decoded] == [
        ("not reported", None), ("air", "business")]


def test_sort_and_preview(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "n int")
    assert [r.n for r in sort_rows(df, "n").collect()] == [1, 2, 3]
    assert preview(df, 2).count() == 2
