"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.tables import staged


def components(edges: DataFrame) -> DataFrame:
    """The smallest node each node is connected to, as (node, component), for edges (a, b).

    Every step links a node's neighbours to the smallest of them, first the
    larger neighbours, then the smaller ones, until all edges lead to the
    component's smallest node.  A node's neighbours are only ever aggregated
    or joined, never gathered, and each step is written to the shared folder.
    Self-links and repeated edges do no harm; edges with a null end are left out.
    """
    links = staged(_directed(edges.select("a", "b").where("a <> b")), "components")
    seen = None
    while (now := _fingerprint(links)) != seen:
        seen = now
        links = staged(_to_smaller(_to_smallest(links)), "components")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component"))).distinct()


def _directed(edges: DataFrame) -> DataFrame:
    """Edges from the smaller to the larger end, each once."""
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among its neighbours and itself."""
    least = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least"))
    return _directed(links.join(least, links["a"] == least["node"], "left").select(F.coalesce("least", "a").alias("a"), "b"))


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least"))
    joined = links.join(least, links["b"] == least["node"])
    return _directed(joined.select(F.col("least").alias("a"), F.col("a").alias("b")).unionByName(joined.select(F.col("least").alias("a"), "b")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
