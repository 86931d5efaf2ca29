"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import Lookup
from newsloom.session import materialise, materialise_with_metrics

# Estimated size of a hash table entry holding a node, its minimum neighbour and its degree.
_NODE_BYTES = 96


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node, given an edge list of two numeric columns.

    The root is a component's smallest node. Iterations are roughly logarithmic in the longest path,
    and the edge count never grows. Adjacency lists are never collected, so the cost of a
    high-degree node is linear in its edges.
    """
    edges = _orient_edges(edges)
    while True:
        edges = materialise(edges)
        min_neighbours, converged = _min_neighbours(edges)
        if converged:
            return edges
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        joined = min_neighbours.join(edges.toDF("child", "node"), "left")
        edges = materialise(
            _orient_edges(joined.select("child", F.coalesce("lowest", "node")))
        )
        min_neighbours, converged = _min_neighbours(edges)
        if converged:
            return edges
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = _orient_edges(min_neighbours.join(edges).select(source, "lowest"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger `node` to smaller `root`, dropping self-loops and duplicates."""
    non_loops = edges.toDF("a", "b").filter("a != b")
    return non_loops.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> tuple[Lookup, bool]:
    """Return a lookup of each node's minimum smaller neighbour (`lowest`) and a convergence flag.

    The graph has converged to stars once every node in the lookup has degree 1.
    """
    ends = edges.union(edges.select("root", F.lit(None)))
    nodes = ends.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("degree")
    )
    non_roots = nodes.filter(F.isnotnull("lowest"))
    df, n_nodes, max_degree = materialise_with_metrics(
        non_roots, F.count("*"), F.max("degree")
    )
    return (
        Lookup(df, "node", n_nodes * _NODE_BYTES, uses="degree"),
        not n_nodes or max_degree == 1,
    )
