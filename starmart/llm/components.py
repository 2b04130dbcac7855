"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import checked_broadcast, materialize, release


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of `links` (a, b); a component's id is its smallest node.

    Every node takes the smallest label among its neighbours and then the label of
    its label, which shortens long chains quickly.  Labels stay distributed tables.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checked_broadcast(both.groupBy(F.col("a").alias("node"))
                               .agg(F.least(F.min("b"), F.col("a")).alias("component"), F.lit(True).alias("moved")))
    while True:
        of = {name: labels.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
              for name in ("b", "a", "via")}
        near = both.join(of["b"], "b").groupBy("a").agg(F.min("of_b").alias("near"))
        lower = near.join(of["a"], "a").select("a", "of_a", F.least("of_a", "near").alias("via"))
        component = F.least("via", "of_via")
        moved = checked_broadcast(lower.join(of["via"], "via").select(
            F.col("a").alias("node"), component.alias("component"), (component != F.col("of_a")).alias("moved")))
        release(labels)
        labels = moved
        if labels.where("moved").isEmpty():
            release(both)
            return labels.drop("moved")
