"""Distributed connected components over a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, greatest, least

from clipmood.llm.rows import salted_join_totals
from clipmood.sources.workspace import Workspace


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node, root`` for each node of a two-column edge list.

    The root is the component's minimum node. In each iteration, every node points to its minimum
    neighbour and edges are rewired to the nodes their endpoints point to. This halves long chains
    and converges when every component is a star. Self-loops are ignored.
    """
    edges = workspace.store(_canonicalize_edges(edge_list.toDF("a", "b")))
    while True:
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        is_high = col("node") != col("low")
        nodes = workspace.store(
            endpoints.groupBy("node").agg(
                F.min("low").alias("root"),
                count("*").alias("n_rows"),
                count_if(is_high).alias("n_lower"),
            )
        )
        is_unconverged = (col("n_lower") > 0) & (col("n_rows") > 1)
        n_endpoints, n_unconverged = nodes.agg(
            F.sum("n_rows"), count_if(is_unconverged)
        ).first()
        if not n_unconverged:
            workspace.release(edges)
            return nodes.select("node", "root")

        joined = edges
        for endpoint in ("high", "low"):
            roots = nodes.select("node", "root", "n_rows").toDF(
                endpoint, f"{endpoint}_root", "n_rows"
            )
            joined = salted_join_totals(joined, roots, endpoint, n_endpoints).drop(
                "n_rows"
            )
        src = explode(array("high", greatest("high_root", "low_root")))
        dst = least("high_root", "low_root")
        prev_edges = edges
        edges = workspace.store(
            _canonicalize_edges(joined.select(src, dst).toDF("a", "b"))
        )
        workspace.release(prev_edges, nodes)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    return edges.filter("a != b").select(*endpoints).distinct()
