"""Forward (code -> label) and reverse (name -> code) lookups on the code lists.

The lookup tables come from `parse_code_labels` and are bounded by the fixed
code list, so they are broadcast and the large side is never shuffled.  When a
code appears twice in one list, the first listing (smallest ordinal) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import code_text, normalize_code, strip, whole
from starmart.operators.joins import broadcast_if


def code_list(labels: DataFrame, domain: str) -> DataFrame:
    """(code, label) of one list, first listing per code."""
    return (labels.where(F.col("domain") == domain)
            .groupBy("code")
            .agg(F.min_by("label", "ordinal").alias("label")))


def decode(df: DataFrame, key: Column, labels: DataFrame, domain: str, out: str,
           default: str | None = None, bounded: bool = True) -> DataFrame:
    """Add column `out`: the label of `key` in list `domain`, else `default`."""
    lookup = code_list(labels, domain).select(
        F.col("code").alias(f"_{out}_code"), F.col("label").alias(f"_{out}_label"))
    joined = df.join(broadcast_if(lookup, bounded), key == F.col(f"_{out}_code"), "left")
    value = F.col(f"_{out}_label")
    if default is not None:
        value = F.coalesce(value, F.lit(default))
    return joined.withColumn(out, value).drop(f"_{out}_code", f"_{out}_label")


def number_code(c: str | Column) -> Column:
    """A whole-number code as list text; other numbers are no code and give NULL."""
    number = F.col(c) if isinstance(c, str) else c
    return F.when(number == F.floor(number), normalize_code(number))


def decode_transport_mode(df: DataFrame, labels: DataFrame, bounded: bool = True,
                          out: str = "transportation_method") -> DataFrame:
    """Label of i94mode in the mode list; unknown or missing codes are 'not reported'."""
    return decode(df, number_code("i94mode"), labels, "i94model", out,
                  default="not reported", bounded=bounded)


def decode_visa_purpose(df: DataFrame, labels: DataFrame, bounded: bool = True,
                        out: str = "visa_category") -> DataFrame:
    """Label of i94visa in the purpose list; unknown or missing codes stay NULL."""
    return decode(df, number_code("i94visa"), labels, "i94visa", out, bounded=bounded)


def country_aliases(labels: DataFrame) -> DataFrame:
    """(alias, country_code): every comma-separated part of a country label.

    A label holding commas is matched only by its parts.  When an alias occurs
    in several entries, the entry listed first wins, whatever its code.
    """
    parts = labels.where(F.col("domain") == "i94cntyl").select(
        "code", "ordinal", F.explode(F.split("label", ",")).alias("part"))
    return (parts.select("code", "ordinal", strip("part").alias("alias"))
            .where(F.col("alias") != "")
            .groupBy("alias")
            .agg(F.min_by("code", "ordinal").alias("country_code")))


def lookup_country_code(df: DataFrame, name_col: str, labels: DataFrame,
                        bounded: bool = True, out: str = "country_code") -> DataFrame:
    """Add `out`: the code whose alias equals the name, ignoring case and outer spaces."""
    aliases = country_aliases(labels).select(
        F.col("alias").alias("_alias"), F.col("country_code").alias(f"_{out}"))
    joined = df.join(broadcast_if(aliases, bounded),
                     code_text(F.col(name_col)) == F.col("_alias"), "left")
    return joined.withColumn(out, F.col(f"_{out}")).drop("_alias", f"_{out}")


def field_code_text(c: Column, numeric: bool) -> Column:
    """Field value as comparable code text: numbers as digits, text lower/trimmed."""
    return whole(c, "long").cast("string") if numeric else code_text(c)
