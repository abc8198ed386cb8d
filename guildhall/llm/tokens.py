"""Tokenize text with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import Column, SparkSession

from guildhall.llm.text import null_to_empty
from guildhall.llm.workers import map_values

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_default_vocabulary_path() -> str:
    """Return the path of the default rank file in the ``TOKENIZER_DIR`` directory."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY))


def token_ids(text: Column | str, vocabulary: str | None = None) -> Column:
    """Encode the full text as token ids, treating special tokens as ordinary text.

    Null produces an empty array. ``vocabulary`` is the path of a ``.tiktoken`` rank file. It is
    read on the driver and broadcast, so executors do not need a local copy.
    """
    encode = _broadcast_encoder(vocabulary)
    return map_values(
        null_to_empty(text),
        lambda value: np.array(encode(value), np.int32),
        "array<int>",
    )


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Count the tokens that ``token_ids`` would return, without sending them back to Spark."""
    encode = _broadcast_encoder(vocabulary)
    return map_values(null_to_empty(text), lambda value: len(encode(value)), "long")


def _broadcast_encoder(vocabulary: str | None) -> Callable[[str], list[int]]:
    rank_file = Path(vocabulary or get_default_vocabulary_path()).read_bytes()
    broadcast_ranks = SparkSession.active().sparkContext.broadcast(rank_file)
    return lambda text: encoder(broadcast_ranks.value)(text)


@lru_cache(1)
def encoder(rank_file: bytes) -> Callable[[str], list[int]]:
    """Build a function that encodes text as token ids, given the contents of a rank file."""
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
