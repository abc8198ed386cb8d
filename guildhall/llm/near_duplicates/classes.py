"""Cluster documents by MinHash signature without enumerating all pairs in an LSH bucket.

Identical texts collapse into one node. Nodes whose signatures match on a full band share a bucket,
and two nodes in a bucket have an edge if their exact similarity meets the threshold. Clusters are
the connected components of this graph, computed in two steps:

1. Compare each node with the pivot of each of its buckets: the member with the most collisions
   across all its buckets. Among near duplicates this is the text closest to the original, so a
   group of any size is connected with about one comparison per member.
2. Search for remaining edges in buckets whose non-pivot members still span multiple clusters. A
   node qualifies only if enough of its shingles occur in other clusters, which excludes texts that
   merely share a passage. Qualifying nodes are checked against the bucket's nodes from other
   clusters in a tiled join using compact bitmaps. Only pairs that pass this filter are emitted and
   compared exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildhall.llm.hashing import hash_rows
from guildhall.llm.near_duplicates.darts import compute_minhash
from guildhall.llm.near_duplicates.shingles import (
    parity_bitmap,
    shingle,
    weighted_jaccard,
)
from guildhall.llm.text import text_digest, encode_utf8
from guildhall.llm.workers import map_rows
from guildhall.operators.components import connected_components
from guildhall.operators.frames import make_unique_column_name
from guildhall.operators.joins import join_summary, bloom_prefilter
from guildhall.operators.ranking import get_first_per_key
from guildhall.storage.scratch import (
    Materializer,
    intermediates,
    materialize,
    shuffles_freed_early,
)

# Bitmap size per node in 64-bit words, and the number of bucket members processed per task.
BITMAP_WORDS = 32
TILE_MEMBERS = 4_096


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate detection settings, based on weighted Jaccard similarity of word shingles.

    A pair of similarity ``s`` shares no bucket with probability ``(1 - s**band_length) ** bands``.
    With the defaults, that is 2 in 100,000 at the threshold and 4 in 100 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_length: int = 6


def near_duplicate_classes(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (lowest ID in cluster), ``class_size`` and ``kept`` per row.

    Words are compared exactly. Null text is treated as empty, and all texts without words form one
    cluster. ``kept`` is true for every row whose ID equals ``class_id``, including duplicate rows.
    Null IDs sort last. Other columns are ignored, and empty input produces empty output.
    """
    rows, clusters = _cluster_documents(documents, similarity)
    is_kept = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return join_summary(rows, clusters, ["root"]).select(
        "doc_id", "class_id", "class_size", is_kept.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``near_duplicate_classes`` cluster."""
    _, clusters = _cluster_documents(documents, similarity)
    node_col = make_unique_column_name("node", documents)
    order_by = [F.asc_nulls_last("doc_id"), F.xxhash64(F.struct("*").cast("string"))]
    deduplicated = get_first_per_key(
        documents.withColumn(node_col, text_digest("text")), [node_col], order_by
    )
    representatives = clusters.select(F.col("kept_node").alias(node_col))
    return deduplicated.join(representatives, node_col, "left_semi").drop(node_col)


def _cluster_documents(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node`` and cluster ``root``, along with a summary of each cluster."""
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long"),
        text_digest("text").alias("node"),
        encode_utf8("text").alias("content"),
    )
    with shuffles_freed_early(spark), intermediates(spark) as persist:
        schema = "doc_id long, node binary, size long, buckets array<long>"
        signatures = persist(
            map_rows(texts, partial(_compute_signatures, similarity), schema)
        )
        members = persist(_find_shared_bucket_members(signatures, persist))
        contents = bloom_prefilter(
            texts.drop("doc_id"), members, "node"
        ).dropDuplicates(["node"])
        contents = persist(contents.join(members, "node", "left_semi"))

        non_pivots = _pair_with_pivots(members)
        pivot_pairs = non_pivots.selectExpr(
            "node", "pivot.node AS other", "pivot.meetings"
        )
        edges = persist(_verify_pairs(pivot_pairs.distinct(), contents, similarity))
        trees = _build_pivot_trees(edges, persist)

        unresolved = persist(
            _filter_multi_cluster_buckets(
                _with_roots(non_pivots.select("bucket", "node", "size"), trees)
            )
        )
        candidates = _filter_candidate_members(
            unresolved, contents, similarity, persist
        )
        candidate_pairs = _find_cross_cluster_pairs(candidates, similarity.threshold)
        edges = edges.drop("meetings").unionByName(
            _verify_pairs(candidate_pairs, contents, similarity)
        )

        rows = _merge_trees(
            _with_roots(signatures.select("doc_id", "node"), trees),
            edges,
            trees,
            persist,
        )
        rows = materialize(rows, "classes")
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "node"))
    clusters = rows.groupBy("root").agg(
        representative["doc_id"].alias("class_id"),
        representative["node"].alias("kept_node"),
        F.count("*").alias("class_size"),
    )
    return rows, clusters


def _compute_signatures(
    similarity: Similarity, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, node, content in rows:
        shingles = shingle(content, similarity.shingle_words)
        signature = compute_minhash(shingles, similarity.bands * similarity.band_length)
        buckets = hash_rows(signature.reshape(similarity.bands, -1)).view(np.int64)
        yield doc_id, node, int(shingles.weights.sum()), buckets


def _find_shared_bucket_members(
    signatures: DataFrame, persist: Materializer
) -> DataFrame:
    """Return members of the few multi-node buckets, with their total collisions as ``meetings``."""
    nodes = signatures.drop("doc_id").distinct()
    all_members = nodes.select(F.explode("buckets").alias("bucket"), "node", "size")
    shared_buckets = persist(all_members.groupBy("bucket").count().where("count > 1"))
    members = bloom_prefilter(all_members, shared_buckets, "bucket").join(
        shared_buckets, "bucket"
    )
    collision_count = F.sum("count").over(Window.partitionBy("node"))
    return members.select(*all_members.columns, collision_count.alias("meetings"))


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each non-pivot member with its bucket's ``pivot``."""
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("meetings", "node")).alias("pivot")
    )
    return join_summary(members, pivots, ["bucket"], "inner").where(
        "node != pivot.node"
    )


def _verify_pairs(
    pairs: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the (``node``, ``other``) pairs whose exact similarity meets the threshold."""

    def verify(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_shingles = lru_cache(2)(partial(shingle, width=similarity.shingle_words))
        for *pair, content, other_content in rows:
            if (
                weighted_jaccard(get_shingles(content), get_shingles(other_content))
                >= similarity.threshold
            ):
                yield tuple(pair)

    other_contents = contents.selectExpr("node AS other", "content AS other_content")
    joined = pairs.join(contents, "node").join(other_contents, "other")
    joined = joined.select(*pairs.columns, "content", "other_content")
    return map_rows(joined, verify, pairs.schema.toDDL())


def _build_pivot_trees(edges: DataFrame, persist: Materializer) -> DataFrame:
    """Attach each linked ``node`` to its top-ranked pivot and find its ``root`` by pointer jumping.

    A pivot always ranks higher than its children, so there are no cycles.
    """
    parent = F.max(F.struct("meetings", "other"))["other"]
    trees = edges.groupBy("node").agg(parent.alias("root"))
    while True:
        ancestors = persist(
            join_summary(
                trees, trees.selectExpr("node AS root", "root AS above"), ["root"]
            )
        )
        trees = ancestors.selectExpr("node", "coalesce(above, root) AS root")
        if ancestors.where(F.isnotnull("above")).isEmpty():
            return trees


def _with_roots(rows: DataFrame, trees: DataFrame) -> DataFrame:
    return rows.join(trees, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _merge_trees(
    rows: DataFrame, edges: DataFrame, trees: DataFrame, persist: Materializer
) -> DataFrame:
    """Assign the same ``root`` to all rows whose trees are connected by edges."""
    root_edges = _with_roots(edges, trees).selectExpr(
        "root AS first_root", "other AS node"
    )
    cross_tree_edges = persist(
        _with_roots(root_edges, trees).where("root != first_root")
    )
    if cross_tree_edges.isEmpty():
        return rows
    components = connected_components(
        cross_tree_edges, "first_root", "root"
    ).withColumnRenamed("node", "root")
    rows = rows.join(components, "root", "left")
    return rows.withColumn("root", F.coalesce("component", "root")).drop("component")


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span more than one cluster."""
    cluster_counts = (
        members.select("bucket", "root").distinct().groupBy("bucket").count()
    )
    return join_summary(
        members, cluster_counts.where("count > 1"), ["bucket"], "left_semi"
    )


def _filter_candidate_members(
    members: DataFrame,
    contents: DataFrame,
    similarity: Similarity,
    persist: Materializer,
) -> DataFrame:
    """Keep members that could match another cluster, adding the size bound ``longest_partner``.

    A similarity of t requires an overlap of t / (1 + t) of the combined size. A text's overlap with
    another cluster is at most the weight of its shingles that occur outside its own cluster.
    """

    def extract_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, root, content in rows:
            shingle_set = shingle(content, similarity.shingle_words)
            bitmap = parity_bitmap(shingle_set, BITMAP_WORDS)
            yield node, root, shingle_set.elements.view(
                np.int64
            ), shingle_set.weights, bitmap

    nodes = members.select("node", "root").distinct().join(contents, "node")
    schema = "node binary, root binary, shingle array<long>, weight array<long>, bits array<long>"
    with intermediates(members.sparkSession) as persist_temp:
        shingled_nodes = persist_temp(map_rows(nodes, extract_shingles, schema))
        shingles = shingled_nodes.select(
            "node", "root", F.inline(F.arrays_zip("shingle", "weight"))
        )
        root_hash = F.xxhash64("root")
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min(root_hash) < F.max(root_hash)).alias("are_several")
        )
        shared_shingles = join_summary(
            shingles, shingle_flags.where("are_several"), ["shingle"], "left_semi"
        )
        overlaps = shared_shingles.groupBy("node").agg(F.sum("weight").alias("overlap"))
        overlaps = overlaps.join(shingled_nodes.select("node", "bits"), "node")
        # Round up so that floating-point error cannot exclude a pair exactly at the threshold.
        max_match_size = F.ceil(
            F.col("overlap") * (1 + 1 / similarity.threshold)
        ) - F.col("size")
        bounded = members.join(overlaps, "node").withColumn(
            "longest_partner", max_match_size
        )
        can_match = F.col("longest_partner") >= F.floor(
            F.col("size") * similarity.threshold
        )
        return persist(bounded.where(can_match).drop("overlap"))


def _find_cross_cluster_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the cross-cluster pairs in each bucket that pass the size and bitmap filters.

    A bucket's largest cluster is never joined with itself.
    """
    bucket_stats = (
        members.groupBy("bucket", "root")
        .agg(F.count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.min("size").alias("shortest"),
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.ceil(F.sum("count") / TILE_MEMBERS).alias("tiles"),
        )
    )
    members = join_summary(members, bucket_stats, ["bucket"], "inner").where(
        "longest_partner >= shortest"
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    replicated = members.where("root != largest").select(
        "bucket", all_tiles, F.struct("*").alias("other")
    )
    hamming_sql = " + ".join(
        f"bit_count(bits[{i}] ^ other.bits[{i}])" for i in range(BITMAP_WORDS)
    )
    max_distance = F.ceil(
        F.expr("size + other.size") * ((1 - threshold) / (1 + threshold))
    )
    return (
        members.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
        .join(replicated, ["bucket", "tile"])
        .where("root = largest OR root < other.root")
        .where("size <= other.longest_partner AND other.size <= longest_partner")
        .where(F.expr(hamming_sql) <= max_distance)
        .selectExpr("node", "other.node AS other")
        .distinct()
    )
