"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, partially aggregated before the shuffle, followed by a join. Adjacency lists are
never collected, so components can be of any size. The iteration count is logarithmic in the longest path length.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, least

from carbonpanel.llm.staging import StagedTable, join_lookup, stage

_EDGE_BYTES = 64


def connected_components(edges_df: DataFrame) -> StagedTable:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component."""
    src_col, dst_col = edges_df.columns
    oriented_df = edges_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = stage(oriented_df.where("node > root"), "component_edges")
    steps = cycle([_small_star, _large_star])
    n_stable_steps = 0
    # Converged when neither step changes an edge: every node then points directly to its root.
    while edges.rows and n_stable_steps < 2:
        next_edges = stage(
            next(steps)(edges), "component_edges", n_moved=count_if("moved")
        )
        edges.discard()
        edges = next_edges
        n_stable_steps = 0 if next_edges.metrics["n_moved"] else n_stable_steps + 1
    return stage(edges.table.select("node", "root").distinct(), "components")


def _with_min_neighbour(edges: StagedTable, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum of the given endpoint's smaller neighbours, or null if it has none."""
    min_neighbour_df = (
        edges.table.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "lowest")
    )
    return join_lookup(
        edges.table, min_neighbour_df, [endpoint_col], _EDGE_BYTES * edges.rows, "left"
    )


def _small_star(edges: StagedTable) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node_expr = "IF(root = lowest, node, root)"
    return (
        _with_min_neighbour(edges, "node")
        .selectExpr(node_expr, "lowest", "root != lowest")
        .toDF("node", "root", "moved")
    )


def _large_star(edges: StagedTable) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    rewired_df = _with_min_neighbour(edges, "root").selectExpr(
        "node", "coalesce(lowest, root)", "lowest IS NOT NULL"
    )
    return rewired_df.toDF("node", "root", "moved")
