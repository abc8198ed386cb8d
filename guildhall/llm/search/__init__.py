"""Exact top-k inner product search using score-at-a-time traversal of impact-ordered indexes."""

from guildhall.llm.search.top_k import build_index, quantize, search

__all__ = ["build_index", "quantize", "search"]
