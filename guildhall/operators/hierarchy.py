"""Operators for hierarchies stored as an adjacency list: one row per ``node`` with its ``parent``.

A node with a null or unknown parent is a root. Cycles and chains of any length are supported.
Each iteration at least doubles the distance covered (pointer jumping), so the number of iterations
is logarithmic in the depth, and each one rewrites only the unresolved nodes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.codes import is_true
from guildhall.operators.frames import union_all
from guildhall.operators.joins import join_summary
from guildhall.storage.scratch import materialize

# Joins between materializations in find_roots; they all reuse one shuffle of the pointers.
HOPS_PER_PASS = 3


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + column for column in df.columns))


def _nullify_unknown_parents(nodes: DataFrame) -> DataFrame:
    node_ids = nodes.select(F.col("node").alias("_known"))
    return (
        nodes.join(node_ids, F.col("parent") == F.col("_known"), "left")
        .drop("parent")
        .withColumnRenamed("_known", "parent")
    )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``; both are null in or below a cycle."""
    initial = _nullify_unknown_parents(nodes).select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        F.col("parent").isNotNull().cast("int").alias("depth"),
        F.col("parent").isNull().alias("settled"),
    )
    initial = materialize(initial, "roots")
    pending = initial.where(~F.col("settled"))
    resolved_dfs = []
    while True:
        pointers = _prefix_columns(union_all([pending, *resolved_dfs]), "up_")
        for _ in range(HOPS_PER_PASS):
            pending = _advance_pointers(pending, pointers)
        advanced = materialize(pending, "roots")
        pending = advanced.where(~F.col("settled"))
        newly_resolved = advanced.where("settled")
        # Depths are contiguous, so if an iteration resolves no nodes, no later one will.
        if newly_resolved.isEmpty():
            break
        resolved_dfs.append(newly_resolved)
    return union_all(
        [initial.where("settled"), *resolved_dfs, pending.select("node")]
    ).drop("settled")


def _advance_pointers(df: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each pointer with its target's pointer. A target without a pointer is a root."""
    return df.join(pointers, F.col("root") == F.col("up_node"), "left").select(
        "node",
        F.coalesce("up_root", "root").alias("root"),
        (F.col("depth") + F.coalesce("up_depth", F.lit(0))).alias("depth"),
        F.coalesce("up_settled", F.lit(True)).alias("settled"),
    )


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return all (``node``, ``ancestor``, ``distance``, ``is_root``) rows, including self-pairs."""
    nodes = materialize(_nullify_unknown_parents(nodes), "ancestors")
    self_paths = nodes.select(
        "node",
        F.col("node").alias("ancestor"),
        F.lit(0).alias("distance"),
        F.col("parent").isNull().alias("is_root"),
    )
    edges = nodes.select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")
    )
    path_dfs, max_distance = [], 1
    new_paths = materialize(_extend_paths(edges, self_paths), "ancestors")
    while not (
        frontier := new_paths.where(F.col("distance") == max_distance)
    ).isEmpty():
        path_dfs.append(new_paths)
        visited = union_all(path_dfs)
        # Drop paths that revisit a known ancestor, as they have traversed a cycle.
        extended = _extend_paths(frontier, visited).join(
            visited, ["node", "ancestor"], "left_anti"
        )
        new_paths = materialize(extended, "ancestors")
        max_distance = 2 * max_distance
    return union_all([self_paths, *path_dfs, new_paths])


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Append every extension that starts at a path's end, unless it returns to the path's start."""
    return (
        paths.join(
            _prefix_columns(extensions, "up_"), F.col("ancestor") == F.col("up_node")
        )
        .where(F.col("node") != F.col("up_ancestor"))
        .select(
            "node",
            F.col("up_ancestor").alias("ancestor"),
            (F.col("distance") + F.col("up_distance")).alias("distance"),
            F.col("up_is_root").alias("is_root"),
        )
    )


def roll_up(
    nodes: DataFrame, sums: Sequence[str], maxima: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``sums`` (never null) and ``maxima`` over each ``node`` and its descendants.

    Node-ancestor pairs are never enumerated. In iteration k, a node holds the total of the nodes
    fewer than 2**k edges below it and sends it to the ancestor exactly 2**k edges above. Eventually
    only nodes in a cycle still receive values; each gets the total of all nodes that lead into it.
    """
    agg_exprs = [
        *(F.sum(c).alias(c) for c in sums),
        *(F.max(c).alias(c) for c in maxima),
    ]
    node_values = materialize(_nullify_unknown_parents(nodes), "roll-up")
    active = node_values.withColumn("lowest", F.col("node"))
    finished_dfs, prev_receiver_count = [], None
    while True:
        state = materialize(
            _propagate_totals(active, agg_exprs, sums, maxima), "roll-up"
        )
        is_active = F.col("parent").isNotNull() | F.col("received")
        finished_dfs.append(state.where(~is_active))
        active = state.where(is_active)
        sender_count, receiver_count, relabeled_count = state.agg(
            F.count("parent"), F.count_if("received"), F.count_if("lowered")
        ).first()
        if sender_count == 0:
            return union_all([*finished_dfs, active]).select("node", *sums, *maxima)
        if receiver_count == prev_receiver_count and relabeled_count == 0:
            break
        prev_receiver_count = receiver_count
    below_cycles = active.where(~F.col("received"))
    cycle_totals = _compute_cycle_totals(active, node_values, agg_exprs)
    return union_all([*finished_dfs, below_cycles, cycle_totals]).select(
        "node", *sums, *maxima
    )


def _propagate_totals(
    active: DataFrame,
    agg_exprs: Sequence[Column],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Run one roll-up iteration. ``lowest``, the minimum node visited, converges to a cycle ID."""
    ancestors = _prefix_columns(active.select("node", "parent", "lowest"), "up_")
    incoming_totals = _prefix_columns(active.groupBy("parent").agg(*agg_exprs), "in_")
    has_incoming = F.col("in_parent").isNotNull()
    return (
        active.join(ancestors, F.col("parent") == F.col("up_node"), "left")
        .join(incoming_totals, F.col("node") == F.col("in_parent"), "left")
        .select(
            "node",
            F.col("up_parent").alias("parent"),
            F.least("lowest", "up_lowest").alias("lowest"),
            has_incoming.alias("received"),
            (has_incoming & is_true(F.col("up_lowest") < F.col("lowest"))).alias(
                "lowered"
            ),
            *((F.col(c) + F.coalesce(f"in_{c}", F.lit(0))).alias(c) for c in sums),
            *(F.greatest(c, f"in_{c}").alias(c) for c in maxima),
        )
    )


def _compute_cycle_totals(
    active: DataFrame, node_values: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Compute totals for nodes in cycles. Every active node must already point to one of them."""
    cycle_nodes = active.where("received").select("node", F.col("lowest").alias("loop"))
    totals_by_cycle = (
        active.select("node", "parent")
        .join(cycle_nodes.withColumnRenamed("node", "parent"), "parent")
        .join(node_values.drop("parent"), "node")
        .groupBy("loop")
        .agg(*agg_exprs)
    )
    return join_summary(cycle_nodes, totals_by_cycle, ["loop"])
