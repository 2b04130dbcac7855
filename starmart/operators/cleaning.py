"""Generic cleaning operators: drop, filter missing, deduplicate, split by key, impute, conform.

Deduplication keeps, per key, the row whose remaining columns are smallest in
schema order (NULLs last).  It is an aggregation (`min` of a struct), so it is repeatable
across runs and retries, and Spark combines rows map-side before the shuffle,
which keeps a hot key from landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.scalar import is_valid_number, whole
from starmart.operators.joins import checked_broadcast, materialize


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove a fixed list of columns, keeping the others in order."""
    return df.drop(*cols)


def drop_missing(df: DataFrame, cols: Iterable[str], nan: bool = True) -> DataFrame:
    """Keep rows where every column in `cols` is non-NULL (and not NaN if `nan`)."""
    cond = F.lit(True)
    for c in cols:
        numeric = isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
        cond = cond & (is_valid_number(c) if (nan and numeric) else F.col(c).isNotNull())
    return df.where(cond)


def populated_first(columns: Iterable[str]) -> list[Column]:
    """Struct fields that order rows by `columns`, ascending with NULLs last."""
    fields = []
    for i, c in enumerate(columns):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c)]
    return fields


def dedup_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Exactly one row per distinct key, every column taken from one input row.

    Among a key's rows, the one kept is the smallest by the other columns in
    schema order, ascending with NULLs last, so populated values win ties.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(keys)
    picked = df.groupBy(*keys).agg(F.min(F.struct(*populated_first(others))).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c)
                           for c in df.columns])


def split_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(one row per distinct non-NULL key, all other rows); together they are `df`.

    The key check counts rows per key and so shuffles keys only.  Rows of unique
    keys pass through unshuffled.  Only those of repeated and NULL keys are
    stored; the row kept for a repeated key is chosen as in `dedup_by_key`, exact
    repeats by their place in that store.  `df` must give the same rows each time.
    """
    valid = F.col(key).isNotNull()
    repeated = checked_broadcast(
        df.where(valid).groupBy(F.col(key).alias("_repeated"))
        .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_repeated"))
    matches = F.col(key) == F.col("_repeated")
    contested = materialize(df.join(repeated, matches, "left")
                            .where(~valid | F.col("_repeated").isNotNull()).drop("_repeated"))
    placed = contested.withColumn(
        "_place", F.struct("_metadata.file_name", "_metadata.row_index"))
    others = [c for c in df.columns if c != key]
    kept = materialize(
        placed.where(valid).groupBy(key)
        .agg(F.min(F.struct(*populated_first(others), "_place")).alias("_row"))
        .select(F.col("_row._place").alias("_kept")))
    is_kept = F.col("_place") == F.col("_kept")
    unique = df.where(valid).join(repeated, matches, "left_anti")
    return (unique.unionByName(placed.join(kept, is_kept, "left_semi").drop("_place")),
            placed.join(kept, is_kept, "left_anti").drop("_place"))


def split_small_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """As `split_by_key`, for tables of few rows per key: these are ranked by a window.

    `df` is computed and stored once.
    """
    others = [c for c in df.columns if c != key]
    within = Window.partitionBy(key).orderBy(*populated_first(others))
    ranked = materialize(df.withColumn("_rank", F.row_number().over(within)))
    first = F.col(key).isNotNull() & (F.col("_rank") == 1)
    return ranked.where(first).drop("_rank"), ranked.where(~first).drop("_rank")


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Means of the non-NULL values of `cols`, in one aggregation (one small row)."""
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULLs with the column's mean over all rows.

    Integer columns get the mean truncated toward zero; fractional columns the
    unrounded mean.  A column with no non-NULL value stays NULL.
    """
    means = column_means(df, cols)
    out = []
    for c in df.columns:
        if c in cols and means[c] is not None:
            t = df.schema[c].dataType
            fill = F.lit(means[c])
            if isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
                fill = whole(fill, t.simpleString())
            else:
                fill = fill.cast(t)
            out.append(F.coalesce(F.col(c), fill).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def conform_schema(df: DataFrame, columns: list[tuple[str, T.DataType]],
                   mapping: dict[str, object]) -> DataFrame:
    """Select, rename and convert to a declared schema, in declared order.

    `mapping` gives, per output column, the source column name or a Column.
    Fractional numbers going to integer columns keep their integer part.
    """
    out = []
    for name, t in columns:
        src = mapping.get(name, name)
        c = F.col(src) if isinstance(src, str) else src
        if isinstance(t, (T.IntegerType, T.LongType)):
            src_type = df.select(c).schema.fields[0].dataType
            if isinstance(src_type, (T.DoubleType, T.FloatType)):
                c = whole(c, t.simpleString())
            else:
                c = c.try_cast(t)
        else:
            c = c.cast(t)
        out.append(c.alias(name))
    return df.select(*out)
