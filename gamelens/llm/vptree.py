"""Vantage-point trees over 64-bit fingerprints in Hamming distance.

A branch keeps the fingerprints within `cut` bits of its vantage point on the inner side and the
others on the outer side. By the triangle inequality, two linked fingerprints on different sides
are both within `reach` bits of the boundary; the outer one is therefore copied to the inner
side as well. Every linked pair so meets in at least one leaf, and nothing else is compared.
"""

from __future__ import annotations

import numpy as np

# A leaf of this many fingerprints is compared directly.
LEAF = 512
# A branch must take at least this share of the fingerprints away from its larger side.
_PROGRESS = 0.1


def distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def branch(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """The vantage point and cut that leave the smallest larger side; None if none helps."""
    best = None
    for vantage in points[np.linspace(0, len(points) - 1, 6).astype(int)]:
        counts = np.bincount(distance(points, vantage), minlength=65 + reach).cumsum()
        inner, outer = counts[reach:65 + reach], len(points) - counts[:65]
        larger = np.maximum(inner, outer)
        # Of like cuts, the one with the fewest copies.
        cut = int(np.lexsort((inner + outer, larger))[0])
        if best is None or larger[cut] < best[0]:
            best = int(larger[cut]), vantage, cut
    return None if best[0] > (1 - _PROGRESS) * len(points) else best[1:]


def build(sample: np.ndarray, reach: int, leaf: int) -> list[tuple[int, int, int, int]]:
    """A tree over a sample: (vantage, cut, inner, outer) by node; children below 0 are leaves."""
    nodes: list = []
    leaves = 0
    todo = [(sample, None, 0)]
    while todo:
        points, parent, side = todo.pop()
        split = branch(points, reach) if len(points) > leaf else None
        if split is None:
            leaves += 1
            here = -leaves
        else:
            here = len(nodes)
            nodes.append([int(split[0]), split[1], 0, 0])
            away = distance(points, split[0])
            todo.append((points[away <= split[1] + reach], here, 2))
            todo.append((points[away > split[1]], here, 3))
        if parent is not None:
            nodes[parent][side] = here
    return [tuple(n) for n in nodes]


def shards(points: np.ndarray, nodes: list[tuple[int, int, int, int]],
           reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Index and leaf of every fingerprint, once for each leaf it belongs to."""
    if not nodes:
        return np.arange(len(points)), np.full(len(points), -1)
    index, leaf = [], []
    todo = [(0, np.arange(len(points)))]
    while todo:
        node, own = todo.pop()
        if node < 0:
            index.append(own)
            leaf.append(np.full(len(own), node))
        elif len(own):
            vantage, cut, inner, outer = nodes[node]
            away = distance(points[own], np.uint64(vantage))
            todo.append((inner, own[away <= cut + reach]))
            todo.append((outer, own[away > cut]))
    return np.concatenate(index), np.concatenate(leaf)


def _grow(points: np.ndarray, reach: int) -> list[tuple[np.ndarray, np.uint64]]:
    """Groups of linked fingerprints in a leaf: each takes what it reaches out of the rest."""
    found = []
    while len(points) > 1:
        root, points = points[0], points[1:]
        front = [root]
        while front and len(points):
            near = distance(points, front.pop()) <= reach
            if near.any():
                found.append((points[near], root))
                front.extend(points[near])
                points = points[~near]
    return found


def links(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly the fingerprints joined by pairs at `reach` bits or fewer.

    There are fewer of them than fingerprints in the leaves, however dense a group is.
    """
    found, todo = [], [points]
    while todo:
        own = todo.pop()
        split = branch(own, reach) if len(own) > LEAF else None
        if split is None:
            found += _grow(own, reach)
        else:
            away = distance(own, split[0])
            todo += [own[away <= split[1] + reach], own[away > split[1]]]
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return (np.concatenate([near for near, _ in found]),
            np.repeat(np.array([root for _, root in found], np.uint64),
                      [len(near) for near, _ in found]))
