"""A prefix tree over ordered sets, to find the linked groups among them.

The elements of all sets get one order, the most frequent first, so similar
sets share a long path from the root. A search walks the tree once per set and
counts the overlap along shared edges; it leaves a subtree as soon as even a
full match of what remains there could not reach the required similarity, or
when everything below is already linked with the searched set.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class _Node:
    edge: np.ndarray
    depth: int
    first: int
    end: int
    shortest: int
    longest: int
    children: list[_Node] = field(default_factory=list)


def _ordered(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Every set as sorted ranks in the common order, and the number of ranks."""
    values, places, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    ranks = np.empty(len(values), dtype=np.uint32)
    ranks[np.lexsort((values, -counts))] = np.arange(len(values), dtype=np.uint32)
    cuts = np.cumsum([len(s) for s in sets])[:-1]
    return [np.sort(part) for part in np.split(ranks[places], cuts)], len(values)


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _tree(paths: list[np.ndarray]) -> _Node:
    """The compressed tree of lexicographically sorted paths."""
    sizes = np.array([len(p) for p in paths])
    common = np.array([0] + [_shared(a, b) for a, b in zip(paths, paths[1:], strict=False)])
    root = _Node(paths[0][:0], 0, 0, len(paths), int(sizes.min()), int(sizes.max()))
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        inner = common[node.first + 1 : node.end]
        cuts = np.flatnonzero(inner == node.depth) + node.first + 1
        for first, end in zip([node.first, *cuts], [*cuts, node.end], strict=True):
            single = end - first == 1
            depth = int(sizes[first]) if single else int(common[first + 1 : end].min())
            child = _Node(
                paths[first][node.depth : depth],
                depth,
                int(first),
                int(end),
                int(sizes[first:end].min()),
                int(sizes[first:end].max()),
            )
            node.children.append(child)
            if not single:
                open_nodes.append(child)
    return root


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number per set: sets are in one group when a chain of links joins them.

    Two sets link when 100 * intersection size >= percent * union size. The
    sets must be non-empty and pairwise different; elements are unique in a set.
    """
    if len(sets) == 1:
        return np.zeros(1, dtype=np.int64)
    ranked, width = _ordered(sets)
    order = sorted(range(len(sets)), key=lambda i: ranked[i].astype(">u4").tobytes())
    paths = [ranked[i] for i in order]
    root = _tree(paths)
    group = np.arange(len(paths))
    held = np.zeros(width, dtype=bool)
    for i, path in enumerate(paths):
        held[path] = True
        size = len(path)
        ahead = [(node, 0) for node in root.children]
        while ahead:
            node, overlap = ahead.pop()
            if node.end <= i + 1 or (group[max(node.first, i + 1) : node.end] == group[i]).all():
                continue
            if len(node.edge):
                overlap += int(np.count_nonzero(held[node.edge]))
                left = size - int(np.searchsorted(path, node.edge[-1], side="right"))
            else:
                left = size
            # The partner length that a subtree would need for the best ratio.
            other = min(max(node.depth + left, node.shortest), node.longest)
            most = overlap + min(left, other - node.depth)
            if 100 * most < percent * (size + other - most):
                continue
            if node.children:
                ahead.extend((child, overlap) for child in node.children)
            else:
                group[group == group[node.first]] = group[i]
        held[path] = False
    out = np.empty(len(sets), dtype=np.int64)
    out[order] = group
    return out
