"""Profiling and validation reports; each returns a DataFrame and never raises.

* `null_profile`: NULL count and percentage of every column, one aggregation.
* `check_row_counts`: a table passes when it holds rows.
* `check_primary_keys`: the first column is never NULL and never repeated.
* `check_foreign_keys`: every non-NULL fact key has a parent row; all nine keys
  are checked in a single pass over the fact, whose distinct key values are
  then matched against the parent key sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import checked_broadcast
from starmart.schemas import ForeignKey, TableSpec


def null_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """(table_name, column_name, data_type, row_count, null_count, null_pct).

    NaN and empty text are values, not NULL.  The percentage is NULL for an
    empty table.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}")
             for i, f in enumerate(df.schema.fields)]
    counts = df.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("null_count"),
                 F.lit(i).alias("position"))
        for i, f in enumerate(df.schema.fields)]))
    out = counts.select(F.col("_rows").alias("row_count"), entries.alias("e"))
    return out.select(
        F.lit(table_name).cast("string").alias("table_name"),
        "e.column_name", "e.data_type", "row_count", "e.null_count",
        F.try_divide(F.col("e.null_count") * F.lit(100.0), F.col("row_count"))
        .alias("null_pct"),
    )


def check_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, passed): passed when the table holds rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return (reduce(DataFrame.unionByName, parts)
            .withColumn("passed", F.col("row_count") > 0))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """(null_keys, repeated_keys) of one table's key column, as one row.

    Rows sharing a non-NULL key all count as repeated (two rows count 2).
    """
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & (F.col("_n") > 1), F.col("_n"))),
                   F.lit(0)).cast("long").alias("repeated_keys"),
    )


def check_primary_keys(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """(table_name, key_column, null_keys, repeated_keys, passed) per table."""
    parts = [key_counts(df, specs[name].key)
             .select(F.lit(name).alias("table_name"),
                     F.lit(specs[name].key).alias("key_column"),
                     "null_keys", "repeated_keys")
             for name, df in tables.items()]
    return (reduce(DataFrame.unionByName, parts)
            .withColumn("passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)))


def orphan_values(fact: DataFrame, parents: dict[str, DataFrame],
                  keys: list[ForeignKey]) -> DataFrame:
    """(column_name, value, rows): non-NULL fact key values with no parent row.

    One scan of the fact counts each key value per column, combined map-side;
    only those distinct values meet the parent key sets.
    """
    values = F.explode(F.array(*[
        F.struct(F.lit(fk.column).alias("column_name"),
                 F.col(fk.column).cast("string").alias("value"))
        for fk in keys]))
    fact_values = (fact.select(values.alias("v")).select("v.*")
                   .where(F.col("value").isNotNull())
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    parent_values = reduce(DataFrame.unionByName, [
        parents[fk.parent_table].select(F.lit(fk.column).alias("column_name"),
                                        F.col(fk.parent_column).cast("string").alias("value"))
        for fk in keys]).where(F.col("value").isNotNull()).distinct()
    return fact_values.join(parent_values, ["column_name", "value"], "left_anti")


def orphan_rows(fact: DataFrame, parents: dict[str, DataFrame],
                keys: list[ForeignKey]) -> DataFrame:
    """Fact rows with at least one orphaned key, plus `orphan_columns` naming them.

    The orphan values are written once and broadcast after a size check, so the
    fact is scanned once more without being shuffled.
    """
    orphans = checked_broadcast(orphan_values(fact, parents, keys).select("column_name", "value"))
    flagged = fact
    for i, fk in enumerate(keys):
        side = orphans.where(F.col("column_name") == fk.column).select(
            F.col("value").alias(f"_o{i}"))
        flagged = flagged.join(side, F.col(fk.column).cast("string") == F.col(f"_o{i}"), "left")
    names = F.array_compact(F.array(*[
        F.when(F.col(f"_o{i}").isNotNull(), F.lit(fk.column)) for i, fk in enumerate(keys)]))
    return (flagged.withColumn("orphan_columns", names)
            .where(F.size("orphan_columns") > 0)
            .select(*fact.columns, "orphan_columns"))


def check_foreign_keys(fact: DataFrame, parents: dict[str, DataFrame],
                       keys: list[ForeignKey]) -> DataFrame:
    """(column_name, parent_table, parent_column, orphan_count, passed) per foreign key.

    One scan of the fact counts each non-NULL key value per column, combined
    map-side, so only distinct values are shuffled.  Those counts are matched
    against the distinct parent keys (both sides are small aggregates, so the
    join needs no size proof), and unmatched counts are summed.  NULL never
    counts.
    """
    orphans = (orphan_values(fact, parents, keys)
               .groupBy("column_name").agg(F.sum("rows").alias("orphan_count")))
    spark = fact.sparkSession
    spec = spark.createDataFrame(
        [(fk.column, fk.parent_table, fk.parent_column, i) for i, fk in enumerate(keys)],
        "column_name string, parent_table string, parent_column string, _pos int")
    return (spec.join(orphans, "column_name", "left")
            .select("column_name", "parent_table", "parent_column",
                    F.coalesce(F.col("orphan_count"), F.lit(0)).cast("long").alias("orphan_count"),
                    "_pos")
            .withColumn("passed", F.col("orphan_count") == 0)
            .orderBy("_pos").drop("_pos"))
