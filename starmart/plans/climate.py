"""Temperature analytics per place (City, Country, Latitude, Longitude) and country.

Readings are first reduced to one row per place and month (sum and count,
combined map-side), so windows and joins work on per-month aggregates whose
size per place is bounded by the calendar, not by how many readings a hot
place delivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import month_index
from starmart.operators.joins import checked_broadcast
from starmart.operators.lookups import lookup_country_code
from starmart.operators.staging import drop_missing_readings
from starmart.operators.staging import STAGING_SQL_PREFIX
from starmart.plans.inputs import Inputs

PLACE = ["City", "Country", "Latitude", "Longitude"]


def valid_readings(src: Inputs) -> DataFrame:
    return drop_missing_readings(src.temperatures)


def coded_readings(src: Inputs) -> DataFrame:
    """Valid readings with the country code of their country name (code non-NULL)."""
    df = lookup_country_code(valid_readings(src), "Country", src.labels, src.labels_bounded)
    return df.where(F.col("country_code").isNotNull())


def country_yearly_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mean, min and max reading per country code over all its cities."""
    src = Inputs(spark, base_dir)
    return (coded_readings(src)
            .groupBy("country_code", F.year("dt").alias("year"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("AverageTemperature").alias("mean_temperature"),
                 F.min("AverageTemperature").alias("min_temperature"),
                 F.max("AverageTemperature").alias("max_temperature")))


def place_months(valid: DataFrame) -> DataFrame:
    """(place, dt) -> sum and count of valid readings."""
    return (valid.groupBy(*PLACE, "dt")
            .agg(F.sum("AverageTemperature").alias("_sum"),
                 F.count(F.lit(1)).alias("_n")))


def city_temperature_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid reading minus its place's mean for the same calendar month.

    The baselines (twelve per place) are aggregated map-side and joined back;
    the baseline side is broadcast only after its size is checked, else both
    sides are shuffled on the place key with skewed partitions split by
    adaptive execution.
    """
    src = Inputs(spark, base_dir)
    valid = valid_readings(src).withColumn("_m", F.month("dt"))
    baseline = (valid.groupBy(*PLACE, "_m")
                .agg(F.avg("AverageTemperature").alias("baseline")))
    joined = valid.join(checked_broadcast(baseline), PLACE + ["_m"], "inner")
    return joined.select("dt", *PLACE, "AverageTemperature", "baseline",
                         (F.col("AverageTemperature") - F.col("baseline")).alias("anomaly"))


def city_rolling_year_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing twelve-month mean per place and month (missing months just absent)."""
    src = Inputs(spark, base_dir)
    per_month = place_months(valid_readings(src)).withColumn("_mi", month_index("dt"))
    trailing = Window.partitionBy(*PLACE).orderBy("_mi").rangeBetween(-11, 0)
    n = F.sum("_n").over(trailing)
    return per_month.select(*PLACE, "dt", n.alias("window_readings"),
                            (F.sum("_sum").over(trailing) / n).alias("rolling_mean"))


def warmest_places_per_country(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The `n` places with the highest mean reading in each country code."""
    src = Inputs(spark, base_dir)
    per_place = (coded_readings(src).groupBy("country_code", *PLACE)
                 .agg(F.avg("AverageTemperature").alias("mean_temperature")))
    rank = F.row_number().over(
        Window.partitionBy("country_code")
        .orderBy(F.desc("mean_temperature"), *[F.asc(c) for c in PLACE]))
    return (per_place.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("country_code", "rank", *PLACE, "mean_temperature"))


def interpolate_temperature_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month of each place between its first and last valid month.

    Valid months keep their (mean) reading; a gap of g months between valid
    months a and b is filled with a + (b - a) * k / g for its k-th month.  The
    window only pairs each valid month with the next one, then each gap is
    expanded independently.
    """
    src = Inputs(spark, base_dir)
    months = (place_months(valid_readings(src))
              .select(*PLACE, "dt", (F.col("_sum") / F.col("_n")).alias("temperature"),
                      month_index("dt").alias("_mi")))
    nxt = Window.partitionBy(*PLACE).orderBy("_mi")
    paired = months.select(*PLACE, "dt", "temperature", "_mi",
                           F.lead("_mi").over(nxt).alias("_next_mi"),
                           F.lead("temperature").over(nxt).alias("_next_t"))
    kept = paired.select(*PLACE, "dt", "temperature", F.lit(False).alias("filled"))
    gap = F.col("_next_mi") - F.col("_mi")
    gaps = paired.where(gap > 1).select(
        *PLACE, "dt", "temperature", "_next_t", gap.alias("_g"),
        F.explode(F.sequence(F.lit(1), gap - 1)).alias("_k"))
    filled = gaps.select(
        *PLACE,
        F.add_months("dt", F.col("_k").cast("int")).alias("dt"),
        (F.col("temperature") + (F.col("_next_t") - F.col("temperature"))
         * F.col("_k") / F.col("_g")).alias("temperature"),
        F.lit(True).alias("filled"))
    return kept.unionByName(filled)


def warming_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fast each country has warmed, in degrees per century.

    Each place's readings of one calendar month are a series, taken as deviations from its
    own mean year and mean temperature; one slope is fitted to all series of a country.
    So warm or cold places that join or leave the record do not count as a trend.
    """
    year, rows = F.year("dt").cast("double"), F.count(F.lit(1))
    series = coded_readings(Inputs(spark, base_dir)).groupBy("country_code", *PLACE, F.month("dt")).agg(
        (F.covar_pop(year, "AverageTemperature") * rows).alias("xy"), (F.var_pop(year) * rows).alias("xx"),
        rows.alias("readings"), F.min(F.year("dt")).alias("first_year"), F.max(F.year("dt")).alias("last_year"))
    sums = [F.sum(c).alias(c) for c in ("xy", "xx", "readings")]
    span = [F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")]
    places = series.groupBy("country_code", *PLACE).agg(*sums, *span)
    return (places.groupBy("country_code").agg(*sums, *span, F.count(F.lit(1)).alias("places"))
            .select("country_code", F.when(F.col("xx") > 0, 100 * F.col("xy") / F.col("xx")).alias("degrees_per_century"),
                    "places", "readings", "first_year", "last_year"))


def monthly_climate(src: Inputs) -> DataFrame:
    """Per place, the mean valid reading of each calendar month (12 columns)."""
    valid = valid_readings(src)
    means = [F.avg(F.when(F.month("dt") == m, F.col("AverageTemperature"))).alias(f"m{m:02d}")
             for m in range(1, 13)]
    return valid.groupBy(*PLACE).agg(*means)


def climate_clusters(spark: SparkSession, base_dir: str, k: int = 6,
                     seed: int = 7) -> DataFrame:
    """Places grouped into `k` climate types by their twelve calendar-month means.

    Places missing a calendar month take their own annual mean for it.  The
    clustering is Spark ML k-means (k-means|| initialisation), distributed
    over places.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    src = Inputs(spark, base_dir)
    monthly = monthly_climate(src)
    cols = [f"m{m:02d}" for m in range(1, 13)]
    annual = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in cols) / sum(
        F.col(c).isNotNull().cast("int") for c in cols)
    filled = monthly.select(*PLACE, *[F.coalesce(F.col(c), annual).alias(c) for c in cols])
    features = VectorAssembler(inputCols=cols, outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(features)
    out = model.transform(features)
    return out.select(*PLACE, F.col("cluster").cast("int").alias("cluster"), *cols)



# DuckDB statements of these analytics over views of the raw tables; the tests
# run them against the Spark jobs.
COUNTRY_YEARLY_TEMPERATURE_SQL = STAGING_SQL_PREFIX + r"""
SELECT l.country_code, year(v.dt)::INTEGER AS year, count(*) AS readings,
       avg(v.AverageTemperature) AS mean_temperature,
       min(v.AverageTemperature) AS min_temperature,
       max(v.AverageTemperature) AS max_temperature
FROM valid_readings v JOIN country_lookup l ON l.Country = v.Country
WHERE l.country_code IS NOT NULL GROUP BY ALL
"""

CITY_TEMPERATURE_ANOMALY_SQL = STAGING_SQL_PREFIX + r"""
SELECT dt, City, Country, Latitude, Longitude, AverageTemperature, baseline,
       AverageTemperature - baseline AS anomaly
FROM (SELECT *, avg(AverageTemperature) OVER (
        PARTITION BY City, Country, Latitude, Longitude, month(dt)) AS baseline
      FROM valid_readings)
"""

CITY_ROLLING_YEAR_MEAN_SQL = STAGING_SQL_PREFIX + r"""
SELECT City, Country, Latitude, Longitude, dt,
  sum(n) OVER w AS window_readings, sum(s) OVER w / sum(n) OVER w AS rolling_mean
FROM (SELECT City, Country, Latitude, Longitude, dt, year(dt) * 12 + month(dt) - 1 AS mi,
             sum(AverageTemperature) AS s, count(*) AS n
      FROM valid_readings GROUP BY ALL)
WINDOW w AS (PARTITION BY City, Country, Latitude, Longitude ORDER BY mi
             RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

WARMEST_PLACES_PER_COUNTRY_SQL = STAGING_SQL_PREFIX + r"""
SELECT country_code, rank, City, Country, Latitude, Longitude, mean_temperature FROM (
  SELECT *, (row_number() OVER (PARTITION BY country_code ORDER BY mean_temperature DESC,
             City, Country, Latitude, Longitude))::INTEGER AS rank
  FROM (SELECT l.country_code, v.City, v.Country, v.Latitude, v.Longitude,
               avg(v.AverageTemperature) AS mean_temperature
        FROM valid_readings v JOIN country_lookup l ON l.Country = v.Country
        WHERE l.country_code IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

INTERPOLATE_TEMPERATURE_GAPS_SQL = STAGING_SQL_PREFIX + r""",
months AS (
  SELECT City, Country, Latitude, Longitude, year(dt) * 12 + month(dt) - 1 AS mi,
         avg(AverageTemperature) AS t
  FROM valid_readings GROUP BY ALL),
spans AS (
  SELECT City, Country, Latitude, Longitude, min(mi) AS lo, max(mi) AS hi
  FROM months GROUP BY ALL),
grid AS (
  SELECT s.City, s.Country, s.Latitude, s.Longitude, g.mi
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi)) AS mi) g),
gap_marks AS (
  SELECT g.City, g.Country, g.Latitude, g.Longitude, g.mi, m.t,
    last_value(CASE WHEN m.t IS NOT NULL THEN g.mi END IGNORE NULLS) OVER before AS pmi,
    last_value(m.t IGNORE NULLS) OVER before AS pt,
    first_value(CASE WHEN m.t IS NOT NULL THEN g.mi END IGNORE NULLS) OVER after AS nmi,
    first_value(m.t IGNORE NULLS) OVER after AS nt
  FROM grid g LEFT JOIN months m USING (City, Country, Latitude, Longitude, mi)
  WINDOW before AS (PARTITION BY g.City, g.Country, g.Latitude, g.Longitude ORDER BY g.mi
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY g.City, g.Country, g.Latitude, g.Longitude ORDER BY g.mi
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT City, Country, Latitude, Longitude, make_date(mi // 12, mi % 12 + 1, 1) AS dt,
       coalesce(t, pt + (nt - pt) * (mi - pmi) / (nmi - pmi)) AS temperature,
       t IS NULL AS filled
FROM gap_marks
"""

WARMING_BY_COUNTRY_SQL = STAGING_SQL_PREFIX + r""",
readings AS (
  SELECT l.country_code, v.City, v.Country, v.Latitude, v.Longitude, year(v.dt) AS y,
         year(v.dt) - avg(year(v.dt)) OVER series AS x, v.AverageTemperature - avg(v.AverageTemperature) OVER series AS t
  FROM valid_readings v JOIN country_lookup l ON l.Country = v.Country WHERE l.country_code IS NOT NULL
  WINDOW series AS (PARTITION BY v.City, v.Country, v.Latitude, v.Longitude, month(v.dt)))
SELECT country_code, CASE WHEN sum(x * x) > 0 THEN 100 * sum(x * t) / sum(x * x) END AS degrees_per_century,
       count(DISTINCT (City, Country, Latitude, Longitude)) AS places, count(*) AS readings,
       min(y)::INTEGER AS first_year, max(y)::INTEGER AS last_year
FROM readings GROUP BY country_code
"""
