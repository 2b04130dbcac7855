"""Raw readers check the declared schema before reading rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.sources.tables import SchemaMismatch, scan_admissions, table_path


def test_admissions_read_unchanged(spark, sf0001):
    df = scan_admissions(spark, table_path(sf0001, "admissions"))
    raw = spark.read.parquet(table_path(sf0001, "admissions"))
    assert df.count() == raw.count()
    assert df.exceptAll(raw.select(*df.columns)).count() == 0


def test_wrong_type_or_missing_column_fails(spark, sf0001, scratch):
    raw = spark.read.parquet(table_path(sf0001, "admissions"))
    wrong = os.path.join(scratch, "admissions_wrong_type")
    raw.withColumn("i94yr", F.col("i94yr").cast("int")).write.parquet(wrong)
    with pytest.raises(SchemaMismatch, match="i94yr"):
        scan_admissions(spark, wrong)
    missing = os.path.join(scratch, "admissions_missing")
    raw.drop("visatype").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="visatype"):
        scan_admissions(spark, missing)
