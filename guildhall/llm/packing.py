"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length. Chunks are placed longest first,
each into the open sequence with the tightest fit, regardless of its capacity. If none has room, a
new sequence is opened with the lowest cost per token among the capacities that fit the chunk.
Finally, each sequence shrinks to the cheapest capacity that fits its contents.

Chunks are hash-partitioned into shards of bounded size, which are packed independently. All shards
have the same length distribution, so the overhead is about one partly filled sequence per shard.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.llm.workers import arrow_schema, ship_library
from guildhall.operators.joins import join_null_safe
from guildhall.storage.scratch import materialize

_PIECE_COLUMNS = ["doc_id", "copy", "start", "length"]
_PACKED_SCHEMA = "doc_id long, copy long, start long, length long, sequence_id long, offset long, capacity long"
# A sequence ID is the shard ID shifted left by this many bits, plus the index within the shard.
_SHARD_BITS = 32


def compute_training_costs(
    capacities: Iterable[int], overhead: float = 128, attention_span: float = 32_768
) -> dict[int, float]:
    """Return each capacity's cost in tokens: fixed ``overhead`` plus linear and attention costs.

    The attention cost is quadratic in length and equals the linear cost at ``attention_span``.
    """
    return {size: overhead + size + size * size / attention_span for size in capacities}


DEFAULT_COSTS = compute_training_costs([512, 1_024, 2_048, 4_096, 8_192])


def pack_sequences(
    documents: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_size: int = 20_000,
) -> DataFrame:
    """Pack all ``n_tokens`` of each ``doc_id``; ``costs`` maps each allowed capacity to its cost.

    Returns one row per chunk: document tokens ``start`` to ``start + length`` go at ``offset`` in
    sequence ``sequence_id`` of size ``capacity``. Documents with null or no tokens are skipped.
    Duplicate rows are all packed and numbered by ``copy`` from 0, and IDs may be null. Length ties
    are broken by ID, so results are deterministic. Other columns are ignored, and empty input
    produces empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError("permit at least one capacity, and only positive ones")
    ship_library()
    max_capacity = max(costs)
    n_tokens = F.col("n_tokens")
    lengths = documents.select(F.col("doc_id").cast("long"), n_tokens.cast("long"))
    doc_counts = materialize(lengths.groupBy("doc_id", "n_tokens").count(), "lengths")
    chunks = (
        doc_counts.where(n_tokens > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), n_tokens - 1, F.lit(max_capacity)))
        )
        .withColumn("length", F.least(n_tokens - F.col("start"), F.lit(max_capacity)))
        .select(_PIECE_COLUMNS)
    )
    num_shards = max(-(-chunks.count() // shard_size), 1)
    sharded = chunks.withColumn(
        "shard", F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(num_shards))
    )
    costs, schema = dict(costs), arrow_schema(_PACKED_SCHEMA)
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs, schema), _PACKED_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, tokenized: DataFrame, pad_id: int
) -> DataFrame:
    """Fill packed chunks with ``tokens`` from ``tokenized``, which needs one row per ``doc_id``.

    Returns one row per ``sequence_id`` with its ``tokens``, padded to capacity, and the start
    ``offsets`` of its chunks, which mark attention boundaries.
    """
    chunk_tokens = F.slice(
        "tokens", F.col("start").cast("int") + 1, F.col("length").cast("int")
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", chunk_tokens.alias("tokens")))
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.sum("length")).cast("int")
    )
    return (
        join_null_safe(chunks, tokenized.select("doc_id", "tokens"), ["doc_id"])
        .groupBy("sequence_id", "capacity")
        .agg(
            F.concat(F.flatten(sorted_chunks["tokens"]), padding).alias("tokens"),
            sorted_chunks["offset"].alias("offsets"),
        )
        .drop("capacity")
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items in input order. Return each item's bin and offset, and each bin's capacity."""
    by_unit_cost = sorted(costs, key=lambda size: (costs[size] / size, -size))
    by_cost = sorted(costs, key=lambda size: (costs[size], size))
    bins, offsets, loads = [], [], []
    # Track the distinct free-space values in ascending order, and index bins by free space.
    free_spaces, bins_by_space = [], defaultdict(list)
    for length in lengths:
        best_fit_idx = bisect_left(free_spaces, length)
        if best_fit_idx < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                del free_spaces[best_fit_idx]
        else:
            free_space = next(size for size in by_unit_cost if size >= length)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        if remaining := free_space - length:
            if not bins_by_space[remaining]:
                insort(free_spaces, remaining)
            bins_by_space[remaining].append(bin_id)
    return (
        bins,
        offsets,
        [next(size for size in by_cost if size >= load) for load in loads],
    )


def _pack_shard(
    shard: pa.Table, costs: Mapping[int, float], schema: pa.Schema
) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "copy", "start")]
    chunks = shard.sort_by([("length", "descending"), *tie_breakers])
    bins, offsets, capacities = map(
        np.array, pack_best_fit(chunks["length"].to_pylist(), costs)
    )
    sequence_ids = (shard["shard"][0].as_py() << _SHARD_BITS) + bins
    columns = [
        *chunks.select(_PIECE_COLUMNS).columns,
        sequence_ids,
        offsets,
        capacities[bins],
    ]
    return pa.table(columns, schema=schema)
