"""Code-list parsing, lookups and scalar conversions on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import helpers
from starmart.functions.scalar import date_parts, normalize_code, parse_date, sas_date
from starmart.operators.lookups import (
    country_aliases,
    decode_transport_mode,
    decode_visa_purpose,
    lookup_country_code,
)
from starmart.sources.labels import parse_code_labels


def _labels(spark):
    return parse_code_labels(helpers.label_lines(spark))


def test_every_entry_lands_in_its_own_list(spark):
    rows = {(r.domain, r.code): (r.label, r.ordinal) for r in _labels(spark).collect()}
    assert rows[("i94cntyl", "101")] == ("alba", 6)
    assert rows[("i94cntyl", "102")] == ("bora", 7)
    assert rows[("i94cntyl", "103")][0] == "cedar, north cedar"
    assert rows[("i94prtl", "p01")][0] == "port one, s0"
    assert rows[("i94prtl", "0oa")][0] == "ohare, s1"  # the doubled quote vanishes
    assert rows[("i94prtl", "pad")][0] == "padded, s0"  # padded code trimmed
    assert rows[("i94model", "9")][0] == "not reported"
    assert rows[("i94addrl", "99")][0] == "other"
    assert {c for d, c in rows if d == "i94visa"} == {"1", "2", "3"}
    assert rows[("i94visa", "2")][0] == "pleasure"
    # Lists without a closing ';' end at the next list start or comment end.
    domains = {d for d, _ in rows}
    assert domains == {"i94cntyl", "i94prtl", "i94model", "i94addrl", "i94visa"}
    assert len(rows) == 5 + 3 + 4 + 3 + 3


def test_country_lookup_by_alias_and_first_listing(spark):
    labels = _labels(spark)
    aliases = {r.alias: r.country_code for r in country_aliases(labels).collect()}
    assert aliases["delta"] == "583"  # first listing wins over the later 407
    assert aliases["north cedar"] == "103" and aliases["cedar"] == "103"
    assert "cedar, north cedar" not in aliases
    names = spark.createDataFrame(
        [("Alba",), ("  ALBA\t",), ("North Cedar",), ("NorthCedar",), ("Atlantis",), ("",),
         (None,)], "Country string")
    got = {r.Country: r.country_code
           for r in lookup_country_code(names, "Country", labels).collect()}
    assert got == {"Alba": "101", "  ALBA\t": "101", "North Cedar": "103",
                   "NorthCedar": None, "Atlantis": None, "": None, None: None}


def test_decoders_keep_every_row(spark):
    labels = _labels(spark)
    df = helpers.admissions(spark, [
        {"cicid": 1, "i94mode": 1, "i94visa": 2},
        {"cicid": 2, "i94mode": None, "i94visa": None},
        {"cicid": 3, "i94mode": 4, "i94visa": 7},
        {"cicid": 4, "i94mode": 9, "i94visa": 3},
        {"cicid": 4, "i94mode": 0, "i94visa": 1},
    ])
    out = decode_visa_purpose(decode_transport_mode(df, labels), labels)
    got = sorted((r.cicid, r.transportation_method, r.visa_category) for r in out.collect())
    assert got == [(1.0, "air", "pleasure"), (2.0, "not reported", None),
                   (3.0, "not reported", None), (4.0, "not reported", "business"),
                   (4.0, "not reported", "student")]


def test_scalar_conversions(spark):
    df = spark.createDataFrame(
        [(582.0, 20545.0, "20160401", "09302016"),
         (1.0e7, 40000.0, "20160230", "D/S"),
         (float("nan"), None, " 2016040", "0930201"),
         (None, -1.0, "", None),
         (-3.7, 20454.0, "2016-04-01", "12312016")],
        "code double, days double, ymd string, mdy string")
    out = df.select(normalize_code("code").alias("c"), sas_date("days").alias("d"),
                    parse_date("ymd", "yyyyMMdd").alias("r"),
                    parse_date("mdy", "MMddyyyy").alias("a")).collect()
    assert [r.c for r in out] == ["582", "10000000", None, None, "-3"]
    assert [r.d for r in out] == [dt.date(2016, 4, 1), dt.date(2069, 7, 7), None,
                                  dt.date(1959, 12, 31), dt.date(2016, 1, 1)]
    assert [r.r for r in out] == [dt.date(2016, 4, 1), None, None, None, None]
    assert [r.a for r in out] == [dt.date(2016, 9, 30), None, None, None,
                                  dt.date(2016, 12, 31)]


def test_date_parts_use_iso_week_and_sunday_first(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2016, 4, 3),)], "d date")
    out = df.select(*date_parts(F.col("d"), "d")).collect()
    assert tuple(out[0]) == (2016, 1, 1, 53, 6)
    assert tuple(out[1]) == (2016, 4, 3, 13, 1)
