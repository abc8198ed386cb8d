"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a node's neighbours are only aggregated to their minimum, so high-degree nodes cost
no more per row than other nodes. Once most edges are stable, leaf edges are pruned so that a few
long chains do not force further iterations over the whole graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.operators.joins import join_summary
from guildhall.storage.scratch import Materializer, intermediates, materialize

# Pruning threshold: with fewer stable edges than this, reprocessing is cheaper than pruning.
EDGES_WORTH_SETTING_ASIDE = 250_000


def connected_components(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Return each ``node`` with its ``component``, the minimum node ID connected to it.

    The minimum node of each component is omitted. ``pairs`` is scanned twice, so materialize it
    first if it is expensive to compute.
    """
    edges = pairs.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("high"), F.least(first, second).alias("low")
    )
    with intermediates(pairs.sparkSession) as checkpoint:
        stars = _converge_to_stars(edges.distinct(), checkpoint)
        return materialize(
            stars.selectExpr("high AS node", "low AS component"), "components"
        )


def _converge_to_stars(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Iterate until every edge connects a node to the minimum node of its component."""
    while True:
        edges = checkpoint(_small_star(_large_star(edges)))
        changed_count, stable_count = edges.selectExpr(
            "count_if(moved)", "count_if(NOT moved)"
        ).first()
        if changed_count == 0:
            return edges
        if stable_count > max(changed_count, EDGES_WORTH_SETTING_ASIDE):
            # A leaf inherits its neighbour's component, so it can skip the remaining iterations.
            leaf_edges, core_edges = _split_leaf_edges(edges, checkpoint)
            return _large_star(
                leaf_edges.unionByName(
                    checkpoint(_converge_to_stars(core_edges, checkpoint))
                )
            )


def _split_leaf_edges(
    edges: DataFrame, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split edges into leaf edges, whose higher node has degree 1, and all remaining edges."""
    degrees = (
        edges.select(F.explode(F.array("high", "low")).alias("high"))
        .groupBy("high")
        .count()
    )
    with_degrees = checkpoint(join_summary(edges, degrees.where("count > 1"), ["high"]))
    is_leaf = F.isnull("count")
    return with_degrees.where(is_leaf).drop("count"), with_degrees.where(~is_leaf).drop(
        "count"
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_summary(edges, min_neighbours, ["low"]).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_rerouted = F.col("low") != F.col("lowest")
    return (
        join_summary(edges, _get_min_neighbours(edges), ["high"])
        .select(
            F.when(is_rerouted, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | is_rerouted).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
