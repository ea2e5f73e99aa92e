"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.tables import BROADCAST_ROWS
from panelrisk.session import shared_path


def renamed(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by their component, where (node, component) has one."""
    named = rows.join(components.toDF(column, "component_"), column, "left")
    return named.withColumn(column, F.coalesce("component_", column)).drop("component_")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (a, b); a component is named by one of its nodes.

    Each pass lets every node follow the first one among itself and its neighbours, two steps far, and keeps
    the edges that still join different nodes.  The first pass orders nodes by value, which settles stars around
    their smallest node at once; later ones order them by a new hash each, so that the expected number of
    passes grows with the logarithm of the nodes.  Edges never leave the executors, and a hub's
    neighbours are combined before they are shuffled.  Self links and repeated edges are allowed; a
    node that only links to itself is left out.
    """
    spark, passes = edges.sparkSession, []
    folder = shared_path(spark, f"components-{uuid.uuid4().hex}")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        # A checkpoint would keep what the optimiser inferred about its rows, which multiplies with every pass.
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    while True:
        edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"edges-{len(passes)}")
        left = edges.count()
        if not left:
            break
        order = (lambda node: F.xxhash64(node, F.lit(len(passes)))) if passes else F.col
        ends = edges.select(F.inline(F.array(*(F.struct(F.col(x).alias("node"), F.col(y).alias("next")) for x, y in ("ab", "ba")))))
        first = ends.groupBy("node").agg(F.min_by("next", order("next")).alias("next"))
        nearer = F.when(order("next") < order("node"), F.col("next")).otherwise(F.col("node"))
        first = stored(first.select("node", nearer.alias("component")), f"first-{len(passes)}")
        small = F.broadcast if 2 * left <= BROADCAST_ROWS else lambda rows: rows
        passes.append(small(renamed(first, "component", small(first)).select("node", "component")))
        edges = renamed(renamed(edges, "a", passes[-1]), "b", passes[-1])
    if not passes:
        return edges.toDF("node", "component")
    nodes = passes[0]
    for later in passes[1:]:
        nodes = renamed(nodes, "component", later)
    return stored(nodes.select("node", "component"), "nodes")
