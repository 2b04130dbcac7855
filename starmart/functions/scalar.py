"""Column -> Column helpers for the coded fields of admission records.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and is safe under ANSI mode: bad input gives NULL, never an
exception.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day counts are measured from this date.
SAS_EPOCH = _dt.date(1960, 1, 1)
# Day counts outside the representable calendar (years 0001-9999) give NULL.
_MIN_DAYS = (_dt.date(1, 1, 1) - SAS_EPOCH).days
_MAX_DAYS = (_dt.date(9999, 12, 31) - SAS_EPOCH).days


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_number(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def whole(c: str | Column, type_: str = "long") -> Column:
    """Integer part of a double as `type_`; NULL for NULL, NaN or overflow."""
    c = _col(c)
    return F.when(~F.isnan(c), c.try_cast(type_))


def normalize_code(c: str | Column) -> Column:
    """582.0 -> '582': the integer part in plain decimal digits, NULL stays NULL."""
    return whole(c, "long").cast("string")


def code_text(c: str | Column) -> Column:
    """A code as comparable text: numbers as digits, text lower-cased and trimmed."""
    c = _col(c)
    return strip(F.lower(c))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing whitespace, tabs included (Spark's trim keeps tabs)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def sas_date(c: str | Column) -> Column:
    """Days since 1960-01-01 (a double) -> date; 20545 is 2016-04-01."""
    days = whole(c, "int")
    return F.when(days.between(_MIN_DAYS, _MAX_DAYS),
                  F.date_add(F.lit(SAS_EPOCH), days))


def parse_date(c: str | Column, fmt: str) -> Column:
    """Eight-digit date text in `fmt` (yyyyMMdd or MMddyyyy) -> date.

    Anything that is not exactly eight digits forming a real calendar date,
    such as 'D/S', '20160230' or padded text, gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, fmt))


def date_parts(c: str | Column, prefix: str) -> list[Column]:
    """Calendar year, month, day, ISO week and weekday (Sunday = 1) of a date."""
    c = _col(c)
    return [
        F.year(c).alias(f"{prefix}_year"),
        F.month(c).alias(f"{prefix}_month"),
        F.dayofmonth(c).alias(f"{prefix}_day"),
        F.weekofyear(c).alias(f"{prefix}_week"),
        F.dayofweek(c).alias(f"{prefix}_weekday"),
    ]


def default_code(c: str | Column, default: int) -> Column:
    """Integer part of a code, `default` when it is missing."""
    return F.coalesce(whole(c, "int"), F.lit(default))


def rounded_mean(c: str | Column, places: int = 2) -> Column:
    """Mean rounded half away from zero, taken in decimal arithmetic.

    Readings carry a few decimals; summing them as decimals makes the mean
    exact, so a mean that is exactly halfway rounds up rather than falling
    either side of the tie with the order of a floating-point sum.
    """
    exact = F.avg(_col(c).try_cast("decimal(38,18)"))
    return F.round(exact, places).cast("double")


def month_index(c: str | Column) -> Column:
    """Months since year 0 of a date, for month-step arithmetic and range windows."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c) - 1


__all__ = [
    "SAS_EPOCH", "is_valid_number", "whole", "normalize_code", "code_text", "strip",
    "sas_date", "parse_date", "date_parts", "default_code", "month_index", "rounded_mean",
]
