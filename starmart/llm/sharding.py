"""Reproducible shuffle into shards by a keyed permutation of global row numbers.

Every row gets a global row number, and a Feistel network permutes the numbers
0..n-1.  The permuted position says where the row goes: shard = position mod
shards, slot = position div shards.  Shard and slot can be computed for any row
number without looking at another row, and shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.llm.frames import per_partition_count, put_columns, read_table, text_or_empty
from starmart.operators.joins import materialize

ROUNDS = 6
# Rows that one numbering bucket holds on average.
BUCKET_ROWS = 100_000
# Copies of one row that one task writes out at a time.
COPIES_AT_ONCE = 10_000


def permutation_grid(n: int) -> tuple[int, int]:
    """Sides (a, b) of a grid with a * b >= n that leaves few cells over.

    The network permutes the cells of the grid.  Sides stay within a factor of
    about four of each other, so both halves keep mixing.
    """
    root = math.isqrt(max(n - 1, 0)) + 1
    lowest = max(1, root // 2)
    candidates = range(root, max(lowest, root - 200_000) - 1, -1)
    a = min(candidates, key=lambda side: (-(-n // side) * side - n, root - side))
    return a, -(-n // a)


def permuted_position(row: Column, n: int, seed: int) -> Column:
    """Position of row number `row` (0..n-1) in a permutation of 0..n-1 fixed by `seed`.

    Cells of the grid beyond n are walked through: the network is applied again
    until the position is below n.  A walk visits each spare cell once at most, so
    as many steps as there are spare cells always suffice.
    """
    if n < 2:
        return F.lit(0).cast("long")
    a, b = permutation_grid(n)

    def network(cell: Column) -> Column:
        start = F.struct(F.floor(cell / b).cast("long").alias("left"),
                         F.pmod(cell, F.lit(b)).cast("long").alias("right"))

        def mix(state: Column, number: Column) -> Column:
            left, right = state["left"], state["right"]
            even = F.pmod(number, F.lit(2)) == 0
            moved = F.when(even, right).otherwise(left)
            noise = F.xxhash64(moved, number, F.lit(seed))
            return F.struct(
                F.when(even, F.pmod(left + F.pmod(noise, F.lit(a)), F.lit(a)))
                .otherwise(left).cast("long").alias("left"),
                F.when(even, right)
                .otherwise(F.pmod(right + F.pmod(noise, F.lit(b)), F.lit(b)))
                .cast("long").alias("right"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mix,
                           lambda s: s["left"] * b + s["right"])

    spare = a * b - n
    position = network(row)
    if spare:
        position = F.aggregate(
            F.sequence(F.lit(1), F.lit(spare)), position,
            lambda at, _: F.when(at < n, at).otherwise(network(at)))
    return position


def number_rows(df: DataFrame, name: str = "row_number") -> tuple[DataFrame, int]:
    """`df` with a global row number (long, from 0), and the count of rows.

    The number depends on the rows' values alone, not on files or partitions.
    Equal rows are counted before the shuffle and written out again afterwards in
    bounded runs, so that one row repeated any number of times stays spread.
    Columns must be comparable (no maps).
    """
    value = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]) if df.columns else F.lit(0)
    columns = [F.col(f"`{c}`") for c in df.columns]
    distinct = materialize(
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
        .withColumn("__hash", value))
    kinds, rows = distinct.agg(F.count(F.lit(1)), F.coalesce(F.sum("__copies"), F.lit(0))).first()
    buckets = per_partition_count(kinds, BUCKET_ROWS)
    bucketed = distinct.withColumn("__bucket", F.pmod("__hash", F.lit(buckets)))
    # One row per bucket: this window sees counts, not rows.
    starts = (bucketed.groupBy("__bucket").agg(F.sum("__copies").alias("__n"))
              .select("__bucket", (F.sum("__n").over(Window.orderBy("__bucket")) - F.col("__n"))
                      .alias("__start")))
    within = Window.partitionBy("__bucket").orderBy("__hash", *columns)
    first = (F.sum("__copies").over(within) - F.col("__copies")).alias("__first")
    placed = (bucketed.select("*", first).join(starts, "__bucket")
              .withColumn("__first", F.col("__first") + F.col("__start")))
    runs = placed.withColumn("__run", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("__copies") - 1) / COPIES_AT_ONCE).cast("long"))))
    done = F.col("__run") * COPIES_AT_ONCE
    copy = F.explode(F.sequence(
        done, F.least(done + COPIES_AT_ONCE, F.col("__copies")) - 1)).alias("__copy")
    numbered = runs.select("*", copy)
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() != name.lower()]
    return numbered.select(*kept, (F.col("__first") + F.col("__copy")).alias(name)), rows


def shuffle_to_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Rows of `df` with `shard` (0..shards-1) and `slot` (gapless from 0 in each shard).

    Pass the columns that identify and measure a row; texts follow by a join when
    shards are written.  The same rows, shard count and seed give the same result
    however the input is split.  NULLs are values like others, equal rows get slots
    of their own, and an empty input gives no rows.  Input columns named `shard` or
    `slot` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in ("shard", "slot")])
    numbered, rows = number_rows(df, "__row")
    placed = numbered.withColumn("__position", permuted_position(F.col("__row"), rows, seed))
    return put_columns(placed, {
        "shard": F.pmod("__position", F.lit(shards)).cast("int"),
        "slot": F.floor(F.col("__position") / shards).cast("long"),
    }).drop("__row", "__position")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 40 training shards of equal row counts.

    `size` is what a shard stores for the document: its UTF-8 bytes and a 16-byte
    header.
    """
    text = text_or_empty().cast("binary")
    manifest = read_table(spark, folder, "documents").select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shuffle_to_shards(manifest, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
