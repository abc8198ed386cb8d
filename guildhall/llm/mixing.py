"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source's documents are concatenated in hash order, repeated until the source's target is met,
and split into fixed-size blocks. The mix is a sequence of slots holding one block each. Slot ``i``
maps to the point ``i`` times the golden ratio, modulo 1, and is assigned to the source whose
cumulative weight interval contains that point. The points are distributed evenly enough that any
contiguous range of slots matches the target proportions to within a few blocks. Each source's slots
are ranked and joined to its shuffled blocks on rank.

Planning uses only document sizes, not texts. The sources table is never collected or broadcast.
Regardless of its size, a source is numbered in buckets of about the square root of the total row
count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.operators.frames import make_unique_column_name
from guildhall.operators.joins import join_null_safe
from guildhall.operators.sequences import OrderedGroups, row_number, running_total
from guildhall.storage.scratch import materialize, shuffles_freed_early

_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
# Bin size used to turn the range join between points and source intervals into an equi-join.
_POINTS_PER_CELL = 256
_GLOBAL_KEY = "everything"


@dataclass(frozen=True)
class Mix:
    """A planned mix.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the
    source's ``target``, and ``taken`` (the document's scheduled token count, including repeats).

    ``schedule`` defines the mix in ``slot`` and ``offset`` order. Each row places tokens ``start``
    to ``start + length`` of ``doc_id`` at that position, for the given ``epoch`` of its ``source``.
    """

    documents: DataFrame
    schedule: DataFrame
    seed: int


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = materialize(
        documents.select("source", F.lit(0).alias(_GLOBAL_KEY)).distinct(), "sources"
    )
    ordered = OrderedGroups.of(sources, [_GLOBAL_KEY], [F.isnull("source"), "source"])
    cycle_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in cycle]), cycle_index)
    return (
        ordered.calculate(number=row_number())
        .rows()
        .select("source", weight.alias("weight"))
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = 3,
    block_size: int = 1_024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of rows with ``doc_id``, ``source`` and ``size``, by each source's ``weight``.

    The token budget, ``fraction`` of the total size, is split across sources by weight. Each target
    is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    A source contributes exactly its rounded target, so its last block may be partial. No document
    repeats until all others in its source have been used. The plan is deterministic per ``seed``.

    Null is treated as a regular source. Sources without a positive weight and documents with a null
    or negative size contribute nothing. IDs may be null, and duplicate rows count as separate
    documents. Other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    with shuffles_freed_early(spark):
        sizes = materialize(
            documents.select("doc_id", "source", size.alias("size")), "sizes"
        )
        sources = _compute_quotas(
            _compute_targets(sizes, weights, fraction, max_epochs),
            max_epochs,
            block_size,
        )
        positions = materialize(_assign_token_positions(sizes, sources, seed), "placed")
        slots = _assign_slots(sources, block_size, seed)
        schedule = materialize(
            _split_into_segments(positions, block_size).join(slots, ["key", "block"]),
            "mix",
        )
    token_counts = schedule.groupBy("key", "position", "size").agg(
        F.sum("length").alias("taken")
    )
    planned = positions.join(token_counts, ["key", "position", "size"], "left").fillna(
        {"taken": 0}
    )
    return Mix(
        planned.select("doc_id", "source", "size", "source_size", "target", "taken"),
        schedule.select(
            "slot", "offset", "source", "epoch", "doc_id", "start", "length"
        ),
        seed,
    )


def resample_documents(documents: DataFrame, size: Column, mix: Mix) -> DataFrame:
    """Repeat each row, with all its columns, by the rounded number of times the mix uses it.

    ``size`` must be the expression used to plan the mix. At most one document per source is
    partially used, so each source stays within half a document of its target.

    In a source's shuffled order, documents up to a cutoff get one more copy than the rest. The
    texts are therefore joined to just one row per source, which Spark broadcasts if small enough.
    """
    cutoff_col, copy_col, size_col = (
        make_unique_column_name(name, documents) for name in ("step", "copy", "size")
    )
    cutoffs = (
        mix.documents.where("size > 0")
        .groupBy("source", _shuffle_key(mix.seed, F.col("size")).alias("last_draw"))
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies"))
        .groupBy("source")
        .agg(F.max(F.struct("copies", "last_draw", "source")).alias(cutoff_col))
    )
    is_same_source = F.col("source").eqNullSafe(F.col(cutoff_col)["source"])
    joined = documents.join(
        materialize(cutoffs.select(cutoff_col), "steps"), is_same_source
    )
    is_after_cutoff = (
        _shuffle_key(mix.seed, F.col(size_col)) > F.col(cutoff_col)["last_draw"]
    )
    copies = F.when(
        F.col(size_col) > 0, F.col(cutoff_col)["copies"] - is_after_cutoff.cast("int")
    )
    return (
        joined.withColumn(size_col, size)
        .withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), copies)))
        .drop(cutoff_col, copy_col, size_col)
    )


def golden_stride(num_slots: int) -> int:
    """Return a golden-ratio stride that visits each of ``num_slots`` points exactly once.

    Candidates are near the golden section and coprime with ``num_slots``. The one whose ratio has
    the smallest sum of continued fraction terms is chosen, as it distributes points most evenly.
    """

    def discrepancy_score(stride: int) -> float:
        dividend, term_sum = num_slots, 0
        while stride:
            term_sum, dividend, stride = (
                term_sum + dividend // stride,
                stride,
                dividend % stride,
            )
        return term_sum if dividend == 1 else math.inf

    ideal = round(num_slots * _GOLDEN_FRACTION)
    candidates = range(max(ideal - 64, 1), ideal + 65)
    return min(
        candidates, key=lambda stride: (discrepancy_score(stride), abs(stride - ideal))
    )


def _shuffle_key(seed: int, size: Column) -> Column:
    """Return the seeded hash used to order documents within a source."""
    return F.xxhash64(F.lit(seed), "doc_id", size.cast("long"))


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target as ``min(cap, weight * level)`` by water-filling.

    Sources saturate in order of cap / weight. Each yields a candidate level by assuming that only
    the preceding sources are capped. No candidate exceeds the true level and one equals it, so the
    maximum is used.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    weighted = join_null_safe(totals, source_weights, ["source"], "left")
    weighted = weighted.withColumns(
        {"weight": F.greatest(weight, F.lit(0.0)), _GLOBAL_KEY: F.lit(0)}
    )
    weighted = materialize(weighted, "sources")
    total_size, total_weight = (
        weighted.agg(F.sum("source_size"), F.sum(weight)).fillna(0).first()
    )

    ordered = OrderedGroups.of(
        weighted.where(weight > 0), [_GLOBAL_KEY], [cap / weight, "source"]
    )
    cumulative = ordered.calculate(
        caps=running_total(cap), weights=running_total(weight)
    ).rows()
    remaining_budget = fraction * total_size - (F.col("caps") - cap)
    remaining_weight = F.greatest(total_weight - (F.col("weights") - weight), weight)
    level = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    return weighted.withColumn("target", F.least(cap, weight * level))


def _compute_quotas(
    targets: DataFrame, max_epochs: float, block_size: int
) -> DataFrame:
    """Add each source's token ``quota``, count of ``blocks`` and point range end (``ends``)."""
    quota = F.least(
        F.round("target").cast("long"), F.floor(F.col("source_size") * max_epochs)
    )
    quotas = targets.withColumn("quota", quota).withColumn(
        "blocks", _integer_divide(F.col("quota") + block_size - 1, block_size)
    )
    ordered = OrderedGroups.of(quotas, [_GLOBAL_KEY], ["source"])
    numbered = ordered.calculate(key=row_number(), ends=running_total(F.col("blocks")))
    return materialize(numbered.rows().drop(_GLOBAL_KEY), "quotas")


def _assign_token_positions(
    sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add source statistics and each document's starting token ``position`` within its source."""
    sort_key = _shuffle_key(seed, F.col("size"))
    bucket = F.shiftright(sort_key, 63 - sizes.count().bit_length() // 2)
    joined = join_null_safe(sizes, sources.drop("weight", "blocks", "ends"), ["source"])
    return _with_prefix_sum(
        joined, bucket, [sort_key, "doc_id", "size"], F.col("size"), "position"
    )


def _assign_slots(sources: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Assign a source ``key`` and one ``block`` of that source to each ``slot``."""
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    num_buckets = math.isqrt(num_slots) + 1
    slot = F.col("slot")
    point = F.col("point")
    range_start = F.col("ends") - F.col("blocks")
    permuted_slot = (
        slot.cast("decimal(19)") * golden_stride(max(num_slots, 1)) % max(num_slots, 1)
    )
    points = (
        sources.sparkSession.range(num_slots)
        .toDF("slot")
        .withColumn("point", permuted_slot.cast("long"))
    )
    cells = F.sequence(
        _integer_divide(range_start, _POINTS_PER_CELL),
        _integer_divide(F.col("ends") - 1, _POINTS_PER_CELL),
    )
    ranges = sources.where("blocks > 0").withColumn("cell", F.explode(cells))
    join_conditions = [
        _integer_divide(point, _POINTS_PER_CELL) == F.col("cell"),
        range_start <= point,
        point < F.col("ends"),
    ]
    # A source has one point per block, so its points also enumerate its blocks.
    assigned = points.join(ranges, join_conditions).select(
        "key", "slot", (point - range_start).alias("block"), "source_size"
    )
    assigned = materialize(assigned, "slots")

    slots = _with_prefix_sum(
        assigned.select("key", "slot"),
        _integer_divide(slot, num_buckets),
        [slot],
        F.lit(1),
        "rank",
    )
    sort_key = F.xxhash64(F.lit(seed), "key", "block")
    epoch = _integer_divide(F.col("block") * block_size, F.col("source_size"))
    bucket = epoch * num_buckets + F.pmod(sort_key, F.lit(num_buckets))
    blocks = _with_prefix_sum(
        assigned.drop("slot"), bucket, [sort_key, "block"], F.lit(1), "rank"
    )
    return slots.join(blocks, ["key", "rank"]).select("key", "block", "slot")


def _split_into_segments(positions: DataFrame, block_size: int) -> DataFrame:
    """Split documents at block boundaries, returning one row per document, epoch and block."""
    doc_start = F.col("first")
    doc_end = F.col("end")
    block = F.col("block")
    epoch_positions = F.sequence("position", F.col("quota") - 1, "source_size")
    blocks = F.sequence(
        _integer_divide(doc_start, block_size), _integer_divide(doc_end - 1, block_size)
    )
    segment_start = F.greatest(doc_start, block * block_size)
    return (
        positions.where("size > 0 AND position < quota")
        .select("*", F.posexplode(epoch_positions).alias("epoch", "first"))
        .withColumn("end", F.least(doc_start + F.col("size"), "quota"))
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "offset": segment_start - block * block_size,
                "start": segment_start - doc_start,
                "length": F.least(doc_end, (block + 1) * block_size) - segment_start,
            }
        )
    )


def _with_prefix_sum(
    df: DataFrame,
    bucket: Column,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per ``key``, by ``bucket`` and then ``order_by``.

    Each window partition holds at most one bucket's rows, or one row per bucket of a source.
    """

    def exclusive_sum(column: Column, window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(column).over(frame) - column

    df = df.withColumn("piece", bucket)
    totals = df.groupBy("key", "piece").agg(F.sum(value).alias(output_col))
    totals = totals.withColumn(
        output_col,
        exclusive_sum(F.col(output_col), Window.partitionBy("key").orderBy("piece")),
    )
    local_sum = exclusive_sum(
        value, Window.partitionBy("key", "piece").orderBy(*order_by)
    )
    return (
        df.join(totals, ["key", "piece"])
        .withColumn(output_col, F.col(output_col) + local_sum)
        .drop("piece")
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
