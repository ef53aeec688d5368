"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in component size, regardless of graph diameter, and the edge count never increases.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import salted_join
from quotemill.operators.sizes import rows_per_task
from quotemill.storage import IterationCheckpoint

Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` must have two columns, the endpoints of each edge.
    """
    src, dst = edge_list.columns
    checkpoint = IterationCheckpoint()
    edges = checkpoint.store(
        edge_list.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        )
        .filter("node <> root")
        .distinct()
    )
    while True:
        edge_count, converged = _check_convergence(edges)
        if converged:
            return edges
        join = (
            salted_join
            if edge_count > rows_per_task(edge_list.sparkSession)
            else DataFrame.join
        )
        edges = checkpoint.store(_small_star(_large_star(edges, join), join))


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = join(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join(edges, min_neighbours, "node", "inner")
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every edge connects a leaf node directly to a root."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.count_if(F.col("end") == 0).alias("downward")
    )
    edge_count, unconverged_count = degrees.agg(
        F.sum("downward"), F.count_if((F.col("downward") > 0) & (F.col("degree") > 1))
    ).first()
    return edge_count or 0, unconverged_count == 0
