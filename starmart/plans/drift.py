"""Compare each monthly delivery with the one before, to stop a broken one from being loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import whole
from starmart.operators.joins import materialize
from starmart.plans.inputs import Inputs

CODED_FIELDS = ["i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "gender", "airline", "visatype"]


def value_shares(admissions: DataFrame, fields: list[str]) -> DataFrame:
    """(month, field, value, share, new): the part of a delivery month's rows with each value.

    `month` counts months since year 0.  `new` marks a value that no earlier month has.
    The admissions are scanned once and counted before they are shuffled.
    """
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    month = whole("i94yr", "int") * 12 + whole("i94mon", "int") - 1
    counts = (admissions.select(month.alias("month"), F.inline(values))
              .groupBy("month", "field", "value").agg(F.count(F.lit(1)).alias("rows")))
    rows = F.sum("rows").over(Window.partitionBy("month", "field"))
    first = F.min("month").over(Window.partitionBy("field", "value"))
    return counts.select("month", "field", "value", (F.col("rows") / rows).alias("share"),
                         (F.col("month") == first).alias("new"))


def check_delivery_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each coded field's mix of values moved since the calendar month before.

    `distance` is the total variation distance: 0 for the same mix, 1 for no value in
    common, NULL after a month without a delivery.  `new_values` never occurred before.
    """
    shares = materialize(value_shares(Inputs(spark, base_dir).admissions, CODED_FIELDS))
    # Each share stands in its own month and, as the share before, in the next.
    sides = F.array(
        F.struct("month", F.col("share").alias("now"), F.lit(0.0).alias("before"), "new"),
        F.struct((F.col("month") + 1).alias("month"), F.lit(0.0).alias("now"), F.col("share").alias("before"),
                 F.lit(False).alias("new")))
    values = (shares.select("field", "value", F.inline(sides)).groupBy("month", "field", "value")
              .agg(F.sum("now").alias("now"), F.sum("before").alias("before"), F.bool_or("new").alias("new")))
    null_share = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("now"))), F.lit(0.0))
    moved = F.sum(F.abs(F.col("now") - F.col("before"))) / 2
    return (values.groupBy("month", "field")
            .agg(F.sum("now").alias("now"), null_share.alias("null_share"),
                 F.when(F.sum("before") > 0, moved).alias("distance"),
                 F.count_if(F.col("new") & F.col("value").isNotNull()).alias("new_values"))
            .where("now > 0")
            .select(F.floor(F.col("month") / 12).cast("int").alias("delivery_year"),
                    (F.col("month") % 12 + 1).alias("delivery_month"),
                    "field", "null_share", "distance", "new_values"))


# DuckDB statement of the drift report, over a view of the admissions.
CHECK_DELIVERY_DRIFT_SQL = r"""
WITH cells AS (
  UNPIVOT (SELECT make_date(i94yr::INTEGER, i94mon::INTEGER, 1) AS m,
                  """ + ",\n                  ".join(
    f"coalesce({f}::VARCHAR, '<none>') AS {f}" for f in CODED_FIELDS) + r"""
           FROM admissions)
  ON COLUMNS(* EXCLUDE m) INTO NAME field VALUE v),
shares AS (
  SELECT m, field, v, count(*) / sum(count(*)) OVER (PARTITION BY m, field) AS share
  FROM cells GROUP BY m, field, v),
months AS (SELECT DISTINCT m, field FROM shares)
SELECT year(m)::INTEGER AS delivery_year, month(m)::INTEGER AS delivery_month, field,
  coalesce((SELECT share FROM shares s WHERE s.m = t.m AND s.field = t.field AND v = '<none>'), 0) AS null_share,
  CASE WHEN (m - INTERVAL 1 MONTH) IN (SELECT m FROM months) THEN
    (SELECT sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2
     FROM (SELECT * FROM shares s WHERE s.m = t.m AND s.field = t.field) a
     FULL JOIN (SELECT * FROM shares s WHERE s.m = t.m - INTERVAL 1 MONTH AND s.field = t.field) b ON a.v = b.v)
  END AS distance,
  (SELECT count(*) FROM shares s WHERE s.m = t.m AND s.field = t.field AND v != '<none>'
     AND NOT EXISTS (FROM shares o WHERE o.field = s.field AND o.v = s.v AND o.m < s.m)) AS new_values
FROM months t
"""
