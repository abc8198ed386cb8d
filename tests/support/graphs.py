"""Pure Python reference implementation of connected components using union-find."""

from collections.abc import Iterable
from typing import Any


def reference_connected_components(edges: Iterable[tuple[Any, Any]]) -> dict[Any, Any]:
    """Map each node to the smallest node in its connected component."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
