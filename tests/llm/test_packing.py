"""Packing preserves all tokens, respects sequence capacity, and matches brute-force best fit."""

import random
from collections import Counter, defaultdict
from pathlib import Path

from hypothesis import given
from hypothesis import strategies as st

from guildhall.llm import queries, tokens
from guildhall.llm.packing import (
    DEFAULT_COSTS,
    assemble_sequences,
    pack_best_fit,
    pack_sequences,
)
from guildhall.operators.frames import create_literal_df
from tests.llm.support import (
    create_corpus_database,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support.results import assert_rows_equal, collect_by_key

COSTS = {8: 10, 16: 17, 32: 40}
LENGTH_COLUMNS = "doc_id long, n_tokens long"


def brute_force_bin_packing(lengths):
    free_space, bins = [], []
    for length in lengths:
        candidates = [space for space in free_space if space >= length]
        if not candidates:
            free_space.append(
                min((s for s in COSTS if s >= length), key=lambda s: COSTS[s] / s)
            )
        bins.append(
            free_space.index(min(candidates)) if candidates else len(free_space) - 1
        )
        free_space[bins[-1]] -= length
    return bins


def assert_valid_packing(chunks, lengths, costs):
    """Assert that the packing is valid and return its capacity utilization."""
    sequences = defaultdict(list)
    documents = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id, chunk.capacity].append(
            (chunk.offset, chunk.length)
        )
        documents[chunk.doc_id, chunk["copy"]].append((chunk.start, chunk.length))

    def get_contiguous_length(spans):
        total = 0
        for start, length in sorted(spans):
            assert start == total
            total += length
        return total

    for (_, capacity), spans in sequences.items():
        assert capacity == min(
            size for size in costs if size >= get_contiguous_length(spans)
        )
    assert all(
        len(s) == -(-get_contiguous_length(s) // max(costs)) for s in documents.values()
    )
    packed = Counter(
        (doc_id, get_contiguous_length(spans))
        for (doc_id, _), spans in documents.items()
    )
    assert packed == Counter(row for row in lengths if (row[1] or 0) > 0)
    return sum(chunk.length for chunk in chunks) / sum(
        capacity for _, capacity in sequences
    )


def test_best_fit_opens_bin_with_lowest_cost_per_token_then_downsizes():
    assert pack_best_fit([20, 14, 12, 3, 2], COSTS) == (
        [0, 1, 0, 2, 1],
        [0, 0, 20, 0, 14],
        [32, 16, 8],
    )


@given(st.lists(st.integers(1, 32), min_size=1))
def test_bin_count_matches_brute_force(lengths):
    assert max(pack_best_fit(lengths, COSTS)[0]) == max(
        brute_force_bin_packing(lengths)
    )


def test_packs_edge_case_rows_across_shards(spark):
    rng = random.Random(1)
    lengths = [(i, rng.randint(1, 40)) for i in range(400)] + [(500, 7)] * 200
    lengths += [(None, 5), (501, None), (502, 0), (503, -1), (504, 32), (505, 5_000)]
    df = with_conflicting_columns(
        create_literal_df(spark, lengths, LENGTH_COLUMNS), "length", "shard", "count"
    )
    chunks = pack_sequences(df, COSTS, shard_size=300).collect()
    assert assert_valid_packing(chunks, lengths, COSTS) > 0.93
    assert_rows_equal(pack_sequences(df.repartition(5), COSTS, shard_size=300), chunks)
    assert pack_sequences(df.limit(0)).count() == 0


def test_token_counts_for_edge_case_texts(spark):
    texts = [None, "", "Hello world", "<|endoftext|>", "a" * 40_000]
    counts = (
        create_texts_df(spark, enumerate(texts))
        .select(tokens.token_count("text"))
        .collect()
    )
    assert [row[0] for row in counts] == [0, 0, 2, 7, 10_000]


def test_sequences_contain_chunks_followed_by_padding(spark):
    texts_df = create_texts_df(
        spark, [(1, "Hello world" + " a" * 8), (None, "Hello"), (3, None)]
    )
    tokenized_df = texts_df.select("doc_id", tokens.token_ids("text").alias("tokens"))
    chunks_df = pack_sequences(
        tokenized_df.selectExpr("doc_id", "size(tokens) AS n_tokens"), {4: 5, 8: 9}
    )
    hello, world, a = 15_496, 995, 257
    assert collect_by_key(
        assemble_sequences(chunks_df, tokenized_df, -1),
        "sequence_id",
        "tokens",
        "offsets",
    ) == {
        0: ([hello, world, a, a, a, a, a, a], [0]),
        1: ([a, a, hello, -1], [0, 2]),
    }


def test_query_packs_all_tokens_with_low_padding_overhead(spark, sample_dir):
    encode = tokens.encoder(Path(tokens.get_default_vocabulary_path()).read_bytes())
    rows = (
        create_corpus_database(sample_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    lengths = [(doc_id, len(encode(text))) for doc_id, text in rows]
    chunks = queries.pack_corpus(spark, sample_dir).collect()
    assert assert_valid_packing(chunks, lengths, DEFAULT_COSTS) > 0.99
