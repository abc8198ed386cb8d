"""Build sharded indexes and search every shard with blocks of queries.

Vectors and queries are both hash-partitioned by id into partitions of bounded size, so duplicate
vectors do not cause skew and neither side is broadcast or collected.
"""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.llm.search.impact_index import ImpactIndex
from guildhall.llm.workers import arrow_schema, rows_to_batches, ship_library
from guildhall.storage.scratch import materialize

_INDEX_SCHEMA = (
    "shard long, ids array<long>, vectors array<long>, terms array<int>, impacts array<double>, "
    "ends array<int>, postings array<int>"
)
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize components to ``floor(scale * x)``; return null if any is null, infinite or NaN."""
    is_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(vectors: DataFrame, shard_size: int = 4_096) -> DataFrame:
    """Eagerly index rows of ``vec_id`` and an integer ``vector``, returning one row per shard.

    Rows with a null id, vector or component are dropped. For duplicate ids, the lexicographically
    smallest vector is kept. Shorter vectors are zero-padded. Other columns are ignored.
    """
    ship_library()
    sharded_df, _ = _partition_vectors(vectors, "shard", shard_size)
    schema = arrow_schema(_INDEX_SCHEMA)

    def index_shard(table: pa.Table) -> pa.Table:
        fields = asdict(ImpactIndex.of(*_to_matrix(table)))
        columns = [pa.array([field.ravel()]) for field in fields.values()]
        return pa.table([table["shard"][:1], *columns], names=schema.names).cast(schema)

    return materialize(
        sharded_df.groupBy("shard").applyInArrow(index_shard, _INDEX_SCHEMA), "index"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    block_size: int = 8_192,
) -> DataFrame:
    """Return each query's exact top ``k`` vectors by inner product, or all if there are fewer.

    Queries follow the same schema and rules as the input to ``build_index``. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the lower ``vec_id``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library()
    query_blocks, block_count = _partition_vectors(queries, "block", block_size)
    shard_count = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    shard_groups = index.withColumn("block", _explode_range(block_count)).groupBy(
        "shard", "block"
    )
    query_groups = query_blocks.withColumn(
        "shard", _explode_range(shard_count)
    ).groupBy("shard", "block")
    schema = arrow_schema(_HIT_SCHEMA)
    hits = shard_groups.cogroup(query_groups).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, exclude_own_id, schema),
        _HIT_SCHEMA,
    )
    # Spark also pushes the rank limit below the shuffle, so each task emits k rows per query.
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _partition_vectors(
    vectors: DataFrame, partition_col: str, partition_size: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a hash partition id column, and the partition count."""
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    partition_count = max(-(-valid_df.count() // partition_size), 1)
    return (
        valid_df.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(partition_count))
        ),
        partition_count,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix with one vector per id."""
    ids = table["vec_id"].to_numpy()
    list_array = table["vector"].combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(ids), lengths.max()), np.int64)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    order = np.lexsort((*vectors.T[::-1], ids))
    distinct_ids, first_indices = np.unique(ids[order], return_index=True)
    return distinct_ids, vectors[order[first_indices]]


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, exclude_own_id: bool, schema: pa.Schema
) -> pa.Table:
    if not len(shard) or not len(block):
        return schema.empty_table()
    index_table = shard.drop_columns(["shard", "block"])
    fields = {
        name: index_table[name][0].values.to_numpy()
        for name in index_table.column_names
    }
    vector_count = len(fields["ids"])
    fields["vectors"] = fields["vectors"].reshape(
        vector_count, len(fields["vectors"]) // vector_count
    )
    query_ids, queries = _to_matrix(block)
    top_results = ImpactIndex(**fields).top_k(
        queries, k, query_ids if exclude_own_id else None
    )
    hits = (
        (query_ids[query_idx], vec_id, score)
        for query_idx, vec_id, score in top_results
    )
    return pa.Table.from_batches(rows_to_batches(hits, schema), schema)
