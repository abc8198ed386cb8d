"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures."""

from guildhall.llm.near_duplicates.classes import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_classes"]
