"""Ordering and quick-look operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sort_rows(df: DataFrame, *order: str | Column) -> DataFrame:
    """Rows in the given order; Spark range-partitions them, so no single task
    holds the whole table."""
    return df.orderBy(*order)


def preview(df: DataFrame, n: int = 5, order_by: list[str | Column] | None = None) -> DataFrame:
    """At most `n` rows for a quick look; with `order_by`, the first `n` in that
    order (each partition keeps its own top `n` before one merge)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
