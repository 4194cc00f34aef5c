"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.joins import skew_aware_join
from panelsmith.runtime import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the edge list (``a``, ``b``) to its ``root``, the smallest node in its component.

    Each iteration reconnects every edge to the smallest neighbour of either endpoint, roughly halving path lengths,
    until every component is a star graph. Rows are never grouped by component.
    """
    edges_df = materialize(
        pairs_df.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    while True:
        endpoints_df = edges_df.select(
            F.explode(F.array("high", "low")).alias("node"), "low"
        )
        roots_df = materialize(
            endpoints_df.groupBy("node").agg(
                F.min("low").alias("root"), F.count("*").alias("degree")
            )
        )
        # In a star graph only the smallest node has degree > 1, so the convergence check needs no join.
        if roots_df.where("root < node AND degree > 1").isEmpty():
            return roots_df.drop("degree")
        for endpoint in ("high", "low"):
            edges_df = skew_aware_join(
                edges_df,
                roots_df.toDF(endpoint, f"{endpoint}_root", "degree"),
                [endpoint],
                "degree",
            ).drop("degree")
        edges_df = edges_df.withColumn("root", F.least("high_root", "low_root"))
        # The lower endpoint needs a new edge only if its existing edges do not already lead to that root.
        nodes_to_relink = F.when(
            F.col("root") < F.col("low_root"), F.array("high", "low")
        ).otherwise(F.array("high"))
        edges_df = materialize(
            edges_df.select(
                F.explode(nodes_to_relink).alias("high"), F.col("root").alias("low")
            ).distinct()
        )
