"""Substring deduplication: remove all long repeated substrings using a distributed suffix sort."""

from guildhall.llm.substrings.dedup import SortSettings, remove_repeats

__all__ = ["SortSettings", "remove_repeats"]
