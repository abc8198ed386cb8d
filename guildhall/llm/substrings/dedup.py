"""Find and remove duplicate substrings using a distributed sample sort of the corpus's suffixes.

1. Split texts into chunks: runs of suffixes with the same signature (see ``pieces``).
2. Skip chunks whose signature occurs nowhere else, since they cannot have an equal neighbour in
   the suffix array. Deduplicate identical chunks, so a text with a million copies causes no skew.
   Both steps run on narrow rows, before any text is shuffled.
3. Sample the suffixes to choose splitters that range-partition them into similarly sized buckets.
4. Sort each bucket with multikey quicksort to find the duplicates within it.
5. Compare the first and last suffixes of the buckets to find duplicates across boundaries.
6. Join the repeated ranges back to every copy of their chunk, and merge them into spans.

Passages shared between texts are found the same way, using words instead of bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.llm.substrings import buckets, pieces
from guildhall.llm.substrings.matching import MatchConfig, shared_words_config
from guildhall.llm.text import encode_utf8
from guildhall.llm.workers import Batches, arrow_schema, map_batches, map_rows, portions
from guildhall.operators.joins import join_null_safe, join_summary
from guildhall.storage.scratch import (
    Materializer,
    intermediates,
    materialize,
    shuffles_freed_early,
)

# The text hash distinguishes documents that share an id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_DISTINCT_CHUNK_SCHEMA = (
    "signature long, digest binary, is_copied boolean, origin long, content binary"
)
_SPANS_TYPE = "array<struct<start:long,end:long>>"
_RESULT_SCHEMA = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"


@dataclass(frozen=True)
class SortSettings:
    """Partitioning settings for the distributed sort. They do not affect the results.

    The splitters are broadcast: fewer than ``most_buckets``, at ``length`` + 24 bytes each. If the
    bucket limit makes buckets too large, each is subpartitioned by signature. A word is encoded in
    eight bytes, so a word-level suffix counts as eight suffixes.
    """

    suffixes_per_bucket: int = 250_000
    most_buckets: int = 65_536
    samples_per_bucket: int = 16


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    settings: SortSettings = SortSettings(),
    passage_words: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those in the same text. A match
    never spans two texts. Each output row has ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` as UTF-8 byte offsets (end exclusive) and the ``kept`` bytes, which may begin or end
    mid-character.

    A copied passage is retained if it is too short or its whitespace differs. Set
    ``passage_words`` to detect those too. This adds a ``passages`` column with the maximal word
    ranges (zero-based, end exclusive) covered by n-grams of that many words that also occur in
    another document. Words are compared by their 64-bit hashes. This requires a second sort and
    does not affect what is removed.

    Null text is treated as empty. Ids may be null or non-unique: each row is a separate document,
    so all text in a duplicate row counts as repeated. Other columns are ignored, and empty input
    produces empty output.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    if passage_words is not None and passage_words < 2:
        raise ValueError("a passage must have at least 2 words")
    text = encode_utf8("text")
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("content"),
    )
    repeats = _find_document_repeats(texts, MatchConfig(length), settings, "covers")
    schema = _RESULT_SCHEMA
    if passage_words is not None:
        passages = _find_document_repeats(
            texts, shared_words_config(passage_words), settings, "passages"
        )
        texts = join_null_safe(texts, passages, _DOCUMENT_KEY, "left")
        schema += f", passages {_SPANS_TYPE}"
    texts_with_repeats = join_null_safe(texts, repeats, _DOCUMENT_KEY, "left").drop(
        "text_hash"
    )
    return map_rows(texts_with_repeats, _remove_spans, schema)


def _find_document_repeats(
    texts: DataFrame, config: MatchConfig, settings: SortSettings, output_col: str
) -> DataFrame:
    """Return the documents that contain repeats, with sorted symbol ranges in ``output_col``."""
    spark = texts.sparkSession
    with shuffles_freed_early(spark), intermediates(spark) as materialize_temp:
        candidates = _find_candidate_chunks(texts, config, materialize_temp)
        repeated_ranges = _find_repeated_ranges(
            candidates, texts, config, settings, materialize_temp
        )
        document_ranges = (
            join_summary(candidates, repeated_ranges, ["digest"], "inner")
            .selectExpr(
                *_DOCUMENT_KEY,
                "struct(start + first AS start, start + end AS end) AS cover",
            )
            .groupBy(_DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_set("cover")).alias(output_col))
        )
        return materialize(document_ranges, output_col)


def _find_candidate_chunks(
    texts: DataFrame, config: MatchConfig, materialize_temp: Materializer
) -> DataFrame:
    schema_ddl = f"doc_id long, text_hash long, row_id long, {pieces.CHUNK_SCHEMA}"
    schema = arrow_schema(schema_ddl)
    chunk_list_type = pa.list_(pa.struct(arrow_schema(pieces.CHUNK_SCHEMA)))

    def chunk_texts(batches: Batches) -> Batches:
        for batch in chain.from_iterable(map(portions, batches)):
            encoded = map(config.encode, batch["content"].to_pylist())
            chunk_lists = (
                list(pieces.split_into_chunks(text, config.length, config.width))
                for text in encoded
            )
            chunk_array = pa.array(chunk_lists, chunk_list_type)
            parent_rows = batch.drop_columns("content").take(
                chunk_array.value_parent_indices()
            )
            yield pa.record_batch(
                [*parent_rows.columns, *chunk_array.values.flatten()], schema=schema
            )

    with intermediates(texts.sparkSession) as materialize_scoped:
        texts_with_ids = texts.withColumn("row_id", F.monotonically_increasing_id())
        all_chunks = materialize_scoped(
            map_batches(texts_with_ids, chunk_texts, schema_ddl)
        )
        is_shared = (F.count("*") > 1) | F.bool_or("may_repeat_itself")
        signatures = all_chunks.groupBy("signature").agg(is_shared.alias("is_shared"))
        shared_signatures = materialize_scoped(
            signatures.where("is_shared").select("signature")
        )
        return materialize_temp(
            all_chunks.drop("may_repeat_itself").join(
                shared_signatures, "signature", "left_semi"
            )
        )


def _deduplicate_chunks(
    candidates: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per distinct chunk, with its bytes taken from one text that contains it."""

    def extract_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for content, chunks in rows:
            encoded = config.encode(content)
            for chunk in chunks:
                chunk_bytes = config.part(encoded, chunk["start"], chunk["suffixes"])
                yield chunk["signature"], chunk["digest"], chunk["is_copied"], chunk[
                    "origin"
                ], chunk_bytes

    if config.within_texts:
        is_copied = F.count("*") > 1
        origin = F.lit(None).cast("long")
    else:
        is_copied = F.min("row_id") < F.max("row_id")
        # A chunk shared by several texts gets its own origin, so it can match any of those texts.
        origin = F.expr("if(is_copied, xxhash64(digest), place.text_hash)")
    chunk_struct = F.struct(
        "signature",
        "digest",
        "is_copied",
        origin.alias("origin"),
        "place.start",
        "suffixes",
    )
    chunks_by_document = (
        candidates.groupBy("digest", "signature", "suffixes")
        .agg(
            F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("place"),
            is_copied.alias("is_copied"),
        )
        .groupBy(*(F.col("place")[name].alias(name) for name in _DOCUMENT_KEY))
        .agg(F.collect_list(chunk_struct).alias("wanted"))
    )
    source_texts = join_null_safe(texts, chunks_by_document, _DOCUMENT_KEY).select(
        "content", "wanted"
    )
    return map_rows(source_texts, extract_chunks, _DISTINCT_CHUNK_SCHEMA)


def _find_repeated_ranges(
    candidates: DataFrame,
    texts: DataFrame,
    config: MatchConfig,
    settings: SortSettings,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return each chunk's repeated symbol ranges as ``digest``, ``first`` and ``end``."""
    spark = candidates.sparkSession
    with intermediates(spark) as materialize_scoped:
        suffix_count = (
            (F.length("content") / config.width).cast("int") - config.length + 1
        )
        distinct_chunks = materialize_scoped(
            _deduplicate_chunks(candidates, texts, config).withColumn(
                "suffixes", suffix_count
            )
        )
        total_suffixes = distinct_chunks.agg(F.sum("suffixes")).first()[0] or 1
        required_buckets = -(
            -total_suffixes * config.width // settings.suffixes_per_bucket
        )
        num_buckets = min(required_buckets, settings.most_buckets)
        splitters = spark.sparkContext.broadcast(
            _sample_splitters(
                distinct_chunks, config, total_suffixes, num_buckets, settings
            )
        )
        routed = map_rows(
            distinct_chunks.drop("suffixes"),
            lambda rows: buckets.route_to_buckets(rows, splitters.value, config),
            buckets.ROUTED_SCHEMA,
        )
        subpartitioned = routed.withColumn(
            "part", F.pmod("signature", F.lit(-(-required_buckets // num_buckets)))
        )
        schema = arrow_schema(buckets.MATCH_SCHEMA)
        matches = materialize_temp(
            subpartitioned.groupBy("bucket", "part").applyInArrow(
                lambda rows: buckets.find_repeats_in_bucket(rows, config, schema),
                buckets.MATCH_SCHEMA,
            )
        )
    ranges = matches.where(F.isnull("edge")).unionByName(
        _find_boundary_matches(matches)
    )
    # Merge ranges across buckets: those starting less than the minimum length apart always overlap.
    grouped_ranges = ranges.groupBy(
        "digest", F.floor(F.col("first") / config.length).alias("stretch")
    )
    return grouped_ranges.agg(
        F.min("first").alias("first"), F.max("end").alias("end")
    ).drop("stretch")


def _sample_splitters(
    distinct_chunks: DataFrame,
    config: MatchConfig,
    total_suffixes: int,
    num_buckets: int,
    settings: SortSettings,
) -> list[buckets.Splitter]:
    """Return at most ``num_buckets`` - 1 evenly spaced keys from a sorted sample of suffixes."""
    stride = max(total_suffixes // (num_buckets * settings.samples_per_bucket), 1)
    offset = F.pmod(F.xxhash64("digest"), F.lit(stride))
    sort_key = ["signature", "content", "digest"]
    sample = (
        distinct_chunks.where(offset < F.col("suffixes"))
        .withColumn(
            "start", F.explode(F.sequence(offset, F.col("suffixes") - 1, F.lit(stride)))
        )
        .withColumn("content", _bytes_at(F.col("start") * config.width, config.size))
        .select(sort_key)
    )
    ranked = sample.withColumn("number", F.row_number().over(Window.orderBy(*sort_key)))
    splitters = ranked.where(F.col("number") % settings.samples_per_bucket == 0)
    splitters = splitters.where(
        F.col("number") < num_buckets * settings.samples_per_bucket
    )
    return sorted(
        buckets.Splitter(*row) for row in splitters.select(sort_key).collect()
    )


def _bytes_at(start: Column, length: int) -> Column:
    return F.substring("content", start.cast("int") + 1, length)


def _find_boundary_matches(matches: DataFrame) -> DataFrame:
    """Return the bucket boundary suffixes (first and last) that equal one from another origin.

    The bucket is used as the origin for suffixes that have none.
    """
    edge_window = Window.partitionBy("edge")
    origin = F.coalesce("origin", "bucket")
    has_multiple_origins = F.min(origin).over(edge_window) < F.max(origin).over(
        edge_window
    )
    boundaries = matches.where(F.isnotnull("edge")).withColumn(
        "is_divided", has_multiple_origins
    )
    return boundaries.where("is_divided").drop("is_divided")


def _merge_spans(covers: list[dict] | None) -> list[dict]:
    merged = []
    for span in covers or ():
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, content, *passages, repeated_ranges in rows:
        spans = _merge_spans(repeated_ranges)
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(content)]
        kept_bytes = b"".join(
            content[start:end] for start, end in zip(starts, ends, strict=True)
        )
        yield doc_id, len(content), spans, kept_bytes, *map(_merge_spans, passages)
