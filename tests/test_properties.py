"""Property tests: operators against plain-Python versions of the same rules.

Each generated example is evaluated in one Spark job over a batch of values.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import helpers
from starmart.functions.scalar import normalize_code, parse_date, sas_date
from starmart.operators.cleaning import dedup_by_key
from starmart.operators.lookups import decode_transport_mode
from starmart.sources.labels import parse_code_labels

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _expected_code(x):
    if x is None or math.isnan(x) or abs(x) >= 2 ** 63:
        return None
    return str(int(x))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(allow_infinity=False, width=64),
                          st.integers(-10 ** 12, 10 ** 12).map(float)), min_size=1, max_size=40))
def test_normalize_code_is_the_integer_part(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(normalize_code("x")).collect()]
    assert got == [_expected_code(v) for v in values]


def _expected_date(text, fmt):
    if text is None or len(text) != 8 or not text.isdigit():
        return None
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


digits8 = st.text(alphabet="0123456789", min_size=8, max_size=8)
near_dates = st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31))


@SETTINGS
@given(st.lists(st.one_of(st.none(), digits8, st.text(max_size=10),
                          near_dates.map(lambda d: d.strftime("%Y%m%d")),
                          near_dates.map(lambda d: d.strftime("%m%d%Y"))),
                min_size=1, max_size=40))
def test_date_text_parses_only_real_eight_digit_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_date("t", "yyyyMMdd").alias("a"),
                    parse_date("t", "MMddyyyy").alias("b")).collect()
    for text, row in zip(texts, got):
        want_a = _expected_date(text, "%Y%m%d")
        want_b = _expected_date(text, "%m%d%Y")
        # Years below 1000 are outside what either side treats as four-digit years.
        if want_a is None or want_a.year >= 1000:
            assert row.a == want_a, text
        if want_b is None or want_b.year >= 1000:
            assert row.b == want_b, text


@SETTINGS
@given(st.lists(st.integers(-100000, 100000), min_size=1, max_size=40))
def test_day_counts_add_to_the_epoch(spark, days):
    df = spark.createDataFrame([(float(d),) for d in days], "d double")
    got = [r[0] for r in df.select(sas_date("d")).collect()]
    assert got == [dt.date(1960, 1, 1) + dt.timedelta(days=d) for d in days]


rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3),
                          st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)),
                          st.one_of(st.none(), st.sampled_from(["x", "y", ""]))),
                min_size=1, max_size=30)


def _plain(r):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)


@SETTINGS
@given(rows, st.integers(1, 5))
def test_dedup_keeps_one_whole_row_per_key(spark, data, parts):
    df = spark.createDataFrame(data + data[:3], "k string, j int, v double, w string")
    out = dedup_by_key(df, ["k", "j"])
    got = [_plain(r) for r in out.collect()]
    inputs = {_plain(r) for r in data}
    assert len(got) == len({(r[0], r[1]) for r in data})
    assert all(r in inputs for r in got)
    again = sorted(map(_plain, dedup_by_key(out, ["k", "j"]).collect()), key=str)
    assert again == sorted(got, key=str)
    shuffled = dedup_by_key(df.repartition(parts), ["k", "j"])
    assert sorted(map(_plain, shuffled.collect()), key=str) == sorted(got, key=str)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0, 3.0, 4.0, 9.0, 1.5])),
                min_size=1, max_size=30))
def test_mode_lookup_keeps_every_row(spark, modes):
    labels = parse_code_labels(helpers.label_lines(spark))
    df = helpers.admissions(spark, [{"cicid": i, "i94mode": m} for i, m in enumerate(modes)])
    out = decode_transport_mode(df, labels).orderBy("cicid").collect()
    names = {1: "air", 2: "sea", 3: "land", 9: "not reported"}
    assert len(out) == len(modes)
    for m, r in zip(modes, out):
        want = names.get(m, "not reported")
        assert r.transportation_method == want
        assert r.i94mode == m or (m is None and r.i94mode is None)
    assert len(out) == df.count()
