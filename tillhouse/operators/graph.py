"""Connected components and PageRank on edge tables with the columns ``src`` and ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from tillhouse.operators.frames import explode_rows, literal_frame, union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize, make_iteration_materializer

# PageRank iterations per Spark query. Within one query they share a single shuffle of the edges.
ITERATIONS_PER_QUERY = 5


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("src").alias(node_col)).agg(F.min("dst").alias("lowest"))


def _contract(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from higher to lower ids."""
    large_star = lookup_join(edges, _min_neighbours(edges, "dst"), "dst").select(
        "src", coalesce("lowest", "dst").alias("dst")
    )
    new_src = when(col("dst") == col("lowest"), col("src")).otherwise(col("dst"))
    return (
        lookup_join(large_star, _min_neighbours(large_star, "src"), "src", "inner")
        .select(new_src.alias("src"), col("lowest").alias("dst"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf whose only edge points to a root."""
    endpoints = edges.select(
        explode_rows(
            {"node": col("src"), "points": True}, {"node": col("dst"), "points": False}
        )
    )
    roles = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("mixed")
    )
    return roles.filter("mixed").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest id in its connected component.

    The node with that smallest id is omitted from the result.

    Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The iteration count is logarithmic in path length, and a high-degree node
    costs only a partial aggregation and a skew join.
    """
    materialize_iteration = make_iteration_materializer()
    edges = materialize_iteration(
        edges.filter(col("src") != col("dst"))
        .select(greatest("src", "dst").alias("src"), least("src", "dst").alias("dst"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_iteration(_contract(edges))
    return edges.toDF("node", "component")


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the sparse PageRank transition matrix over the nodes and a virtual pool node.

    The pool holds the score distributed uniformly to each node in the next iteration. Dangling
    nodes contribute their whole score to it, and other nodes their teleport share. Including the
    pool in the matrix avoids a global aggregation per iteration.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    edge_shares = lookup_join(edges, out_weights, "src", "inner").select(
        "src", "dst", (damping * col("weight") / col("outflow")).alias("share")
    )
    pool_shares = nodes.select(col("node").alias("dst"), lit(1.0).alias("share"))
    transitions = lookup_join(
        union_by_name([edge_shares, pool_shares]),
        out_weights.toDF("dst", "outflow"),
        "dst",
    )
    share = col("share")
    pool_id = lit(0).cast("bigint")
    pool_fraction = when(isnull("outflow"), 1.0).otherwise(1 - damping) / num_nodes
    return (
        transitions.select(
            coalesce("src", pool_id).alias("node"),
            isnull("src").alias("is_pool"),
            explode_rows(
                {"to_node": col("dst"), "to_pool": False, "part": share},
                {"to_node": pool_id, "to_pool": True, "part": share * pool_fraction},
            ),
        )
        .groupBy("node", "is_pool", "to_node", "to_pool")
        .agg(F.sum("part").alias("share"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each integer ``node`` from uniform initial scores.

    ``edges`` must have a ``weight`` column and reference only the given nodes. Dangling nodes
    distribute their score uniformly, so the scores sum to 1. Both inputs are read several times.
    """
    num_nodes = max(nodes.count(), 1)
    num_non_dangling = edges.select("src").distinct().count()
    transitions = materialize(
        _build_transition_matrix(nodes, edges, num_nodes, damping)
    )
    pool_rows = [(0, True, (1 - damping * num_non_dangling / num_nodes) / num_nodes)]
    scores = union_by_name(
        [
            nodes.withColumns({"is_pool": lit(False), "score": lit(1 / num_nodes)}),
            literal_frame(
                nodes.sparkSession,
                pool_rows,
                "node bigint, is_pool boolean, score double",
            ),
        ]
    )
    materialize_iteration = make_iteration_materializer()
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_QUERY == 0:
            scores = materialize_iteration(scores)
        scores = (
            lookup_join(transitions, scores, ["node", "is_pool"], "inner")
            .groupBy(col("to_node").alias("node"), col("to_pool").alias("is_pool"))
            .agg(F.sum(col("share") * col("score")).alias("score"))
        )
    return scores.filter(~col("is_pool")).select("node", "score")
