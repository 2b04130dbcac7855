"""Builders for small hand-made inputs used by the unit tests."""

from __future__ import annotations

from starmart.schemas import (
    ADMISSIONS_SCHEMA,
    DEMOGRAPHICS_SCHEMA,
    LABEL_LINES_SCHEMA,
    TEMPERATURE_SCHEMA,
)

# A small code-list script in the delivered format, made up for the tests: tabs,
# padding, a doubled quote, a padded code, a code with a leading zero, a list
# with no closing ';', a later duplicate name with another code, a label with
# commas and the purpose list inside a comment.
LABEL_TEXT = [
    "/* Code lists made up for the tests */",
    "proc format;",
    "",
    "/* Countries */",
    "value i94cntyl",
    "   101 =  'ALBA'",
    "   102 =  'BORA '",
    "   103 =  'CEDAR, NORTH CEDAR'",
    "   583 =  'DELTA'",
    "   407 =  'DELTA'",
    "",
    "value $i94prtl",
    "\t'P01'\t=\t'PORT ONE, S0   '",
    "\t'0OA'\t=\t'O''HARE, S1'",
    "\t'PAD '\t=\t'PADDED, S0'",
    ";",
    "",
    "/* Mode */",
    "value i94model",
    "\t1 = 'Air'",
    "\t2 = 'Sea'",
    "\t3 = 'Land'",
    "\t9 = 'Not reported'",
    "",
    "/* States; codes not listed count as other */",
    "value i94addrl",
    "\t'S0'='STATE 0'",
    "\t'S1'='STATE 1'",
    "\t'99'='OTHER'",
    "",
    "/* I94VISA - purpose, three groups:",
    "   1 = Business",
    "   2 = Pleasure",
    "   3 = Student",
    "*/",
    "",
    "/* Trailing notes = not a list */",
]


def label_lines(spark, lines=LABEL_TEXT):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], LABEL_LINES_SCHEMA)


def admissions(spark, rows: list[dict]):
    """Admission rows; unlisted columns are NULL."""
    names = [f.name for f in ADMISSIONS_SCHEMA.fields]
    data = []
    for r in rows:
        row = []
        for f in ADMISSIONS_SCHEMA.fields:
            v = r.get(f.name)
            if v is not None and f.dataType.simpleString() == "double":
                v = float(v)
            row.append(v)
        data.append(tuple(row))
    assert all(set(r) <= set(names) for r in rows)
    return spark.createDataFrame(data, ADMISSIONS_SCHEMA)


def temperatures(spark, rows: list[tuple]):
    """(dt, City, Country, AverageTemperature) rows."""
    data = [(dt, t, None, city, country, "1.00N", "1.00E") for dt, city, country, t in rows]
    return spark.createDataFrame(data, TEMPERATURE_SCHEMA)


def demographics(spark, rows: list[tuple]):
    """Rows in demographics column order."""
    return spark.createDataFrame(rows, DEMOGRAPHICS_SCHEMA)
