"""Frequency ranks of hashed keys, and counts of pairs of ranks by tiles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 512
# Tiles counted by direct address lie within the first _SIDE tiles of both ranks and hold at
# least so many pairs.
_SIDE = 16
_DENSE = TILE * TILE // 8


# Keys are looked up by their first bits, which so many bits tell apart.
_HEAD = 20


class Ranks(NamedTuple):
    """Frequency ranks of hashed keys, in order of key; `whole` if no key was left out.

    `counts` are in order of rank. `heads` has the place of the first key from each value of the
    keys' first _HEAD bits on, or the last place.
    """

    keys: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    whole: bool
    heads: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = self.heads[keys >> np.uint64(64 - _HEAD)]
        # Hashes are spread evenly, so the few keys with the same first bits are passed one by one.
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            behind = behind[at[behind] < len(self.keys) - 1]
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key; others get -1, or numbers after the ranks if some are left out."""
        numbers = self.find(keys)
        if not self.whole:
            found = numbers >= 0
            own = pa.array(keys[~found]).dictionary_encode().indices
            numbers[~found] = len(self.keys) + own.to_numpy()
        return numbers


def rank_by_frequency(counted: DataFrame, most: int) -> Ranks:
    """Ranks of (key, f), by f descending; whole steps of frequency, up to `most` keys."""
    step = F.floor(F.log2("f") * 8)
    sizes = counted.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    held = np.cumsum([row["count"] for row in sizes])
    fit = int((held <= most).sum())
    if not fit:
        return Ranks(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 2, not sizes,
                     np.empty(0, np.int32))
    rows = counted.where(step >= sizes[fit - 1]["step"]).select("key", "f").toArrow()
    keys = rows["key"].to_numpy().astype(np.int64).view(np.uint64)
    ranks = np.empty(len(keys), np.int64)
    by_rank = np.lexsort((keys, -rows["f"].to_numpy()))
    ranks[by_rank] = np.arange(len(keys))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.searchsorted(keys, np.arange(1 << _HEAD, dtype=np.uint64) << np.uint64(64 - _HEAD))
    return Ranks(keys, ranks[order], rows["f"].to_numpy()[by_rank], fit == len(sizes),
                 np.minimum(starts, len(keys) - 1).astype(np.int32))


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct pair of numbers, and how often the pair occurs."""
    near = (left < _SIDE * TILE) & (right < _SIDE * TILE)
    tile = np.where(near, left // TILE * _SIDE + right // TILE, _SIDE * _SIDE).astype(np.uint16)
    order = np.argsort(tile, kind="stable")
    ends = np.cumsum(np.bincount(tile, minlength=_SIDE * _SIDE + 1))
    places, counts, sparse = [], [], [order[ends[-2]:]]
    for i, (start, end) in enumerate(zip(np.append(0, ends), ends[:-1])):
        own = order[start:end]
        if len(own) < _DENSE:
            sparse.append(own)
            continue
        cells = left[own] % TILE * TILE + right[own] % TILE
        count = np.bincount(cells, minlength=TILE * TILE)
        place = np.empty(TILE * TILE, np.int64)
        place[cells] = own
        used = np.flatnonzero(count)
        places.append(place[used])
        counts.append(count[used])
    rest = np.concatenate(sparse)
    if len(rest):
        codes = left[rest] * (int(right.max()) + 1) + right[rest]
        _, first, count = np.unique(codes, return_index=True, return_counts=True)
        places.append(rest[first])
        counts.append(count)
    return np.concatenate(places or [rest]), np.concatenate(counts or [rest])
