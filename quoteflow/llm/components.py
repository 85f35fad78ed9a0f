"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.tables import save


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _with_least(edges: DataFrame) -> DataFrame:
    """Add the least ``b`` of every ``a``. It is aggregated and joined, so the edges of one node can be spread over tasks."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def _contract(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its least neighbour, then its smaller ones."""
    both = edges.select(F.inline(F.expr("array(struct(a, b), struct(b as a, a as b))")))
    large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    # the row of the least neighbour links the node itself, each other row its neighbour
    return _with_least(large).select(F.expr("if(b = low, a, b)").alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; the root is the component's least node.

    Contracts the graph until nothing changes, and saves it after every second
    time. Contraction keeps the components and the number of edges, and how often
    it is needed grows with the logarithm of a component's size.
    """
    edges = save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    now, seen = _fingerprint(edges), None
    while now != seen:
        edges = save(_contract(_contract(edges)), "edges")
        now, seen = _fingerprint(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
