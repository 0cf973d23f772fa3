"""Byte-pair encoding by a segment tree over the ranks of adjacent pairs, and decoding.

Each word keeps a segment tree whose leaves hold the merge rank of each adjacent pair. The root
is the lowest rank, leftmost first; merging that pair changes three leaves, which are updated
along their paths to the root, until no pair can merge. Many words are merged side by side: one
step takes the root of every unfinished word, so the work is a few array operations a step. The
last few words, such as a very long one, are finished one by one with plain numbers.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gamelens.llm.words import encode_texts

_NONE = np.iinfo(np.int64).max
# So few unfinished words are faster to merge one by one than side by side.
_FEW = 16


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """The vocabulary and merges of a tokenizer file whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        tokens = [None] * self.size
        for token, i in [*vocab.items(), *self.special.items()]:
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.string())
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in model["merges"]], np.int64)
        merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int64)
        self.merged = merged
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]
        self.rank_of = dict(zip(self.pairs.tolist(), self.rank.tolist()))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and ids of the tokens of each word."""
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        counts, found = np.zeros(len(data), np.int64), []
        # Words of like length share one array; a leaf more than symbols is left as padding.
        widths = 1 << np.ceil(np.log2(sizes + 1)).astype(np.int64)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            step = max(1, (1 << 19) // width)
            for at in range(0, len(rows), step):
                own = rows[at:at + step]
                counts[own], ids = self._merge(b"".join(data[i] for i in own), sizes[own], width)
                found.append((own, ids))
        offsets = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(offsets[-1], np.int64)
        for own, ids in found:
            n = counts[own]
            at = np.repeat(offsets[own] - (np.cumsum(n) - n), n) + np.arange(len(ids))
            out[at] = ids
        return offsets, out

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaf values: rank first, then place; _NONE where the pair does not merge."""
        pair = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        i = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[i] == pair, self.rank[i] * width + at, _NONE)

    def _merge(self, data: bytes, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        n, place = len(sizes), np.arange(width)
        alive = place < sizes[:, None]
        codes = np.frombuffer(data, np.uint8)
        symbols = np.full((n, width), -1, np.int64)
        symbols[alive] = self.inner[codes]
        ends = np.cumsum(sizes) - 1
        symbols[np.arange(n), sizes - 1] = self.last[codes[ends]]
        # The last slot is always padding: it stands before the first and after the last symbol.
        after = np.tile(np.minimum(place + 1, width - 1), (n, 1))
        before = np.tile(np.where(place > 0, place - 1, width - 1), (n, 1))
        tree = np.full((n, 2 * width), _NONE, np.int64)
        tree[:, width:-1] = self._keys(symbols[:, :-1], symbols[:, 1:], place[:-1], width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = tree[:, level:2 * level].reshape(n, -1, 2).min(axis=2)
            level //= 2
        live = np.flatnonzero(tree[:, 1] != _NONE)
        while len(live) > _FEW:
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            right, left = after[live, gone], before[live, at]
            symbols[live, at] = self.merged[rank]
            alive[live, gone] = False
            after[live, at] = right
            before[live, right] = at
            tree[live, width + gone] = _NONE
            tree[live, width + at] = self._keys(symbols[live, at], symbols[live, right], at, width)
            tree[live, width + left] = self._keys(symbols[live, left], symbols[live, at],
                                                  left, width)
            tree[live, 2 * width - 1] = _NONE
            for leaf in (gone, at, left):
                node = (leaf + width) >> 1
                while node[0]:
                    tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
                    node = node >> 1
            live = live[tree[live, 1] != _NONE]
        for i in live:
            symbols[i], alive[i] = self._merge_one(
                *(a[i].tolist() for a in (symbols, alive, after, before, tree)))
        return alive.sum(axis=1), symbols[alive]

    def _merge_one(self, symbols: list[int], alive: list[bool], after: list[int],
                   before: list[int], tree: list[int]) -> tuple[list[int], list[bool]]:
        """Finish one word; a path to the root ends where nothing changes any more."""
        width = len(symbols)
        padding = width - 1

        def key(left: int, right: int) -> int:
            if left == padding or right == padding:
                return _NONE
            rank = self.rank_of.get(symbols[left] * self.size + symbols[right])
            return _NONE if rank is None else rank * width + left

        while tree[1] != _NONE:
            rank, at = divmod(tree[1], width)
            gone, left = after[at], before[at]
            right = after[gone]
            symbols[at] = int(self.merged[rank])
            alive[gone] = False
            after[at] = right
            before[right] = at
            for leaf, value in ((gone, _NONE), (at, key(at, right)), (left, key(left, at))):
                node = leaf + width
                while node and tree[node] != value:
                    tree[node] = value
                    value = min(value, tree[node ^ 1])
                    node >>= 1
        return symbols, alive

    def decode(self, ids: pa.Array) -> pa.Array:
        """Join the tokens of each list with one space; ids outside the vocabulary are skipped."""
        flat = ids.flatten()
        inside = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, self.size))
        tokens = self.tokens.take(pc.if_else(inside, flat, None))
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        if tokens.null_count:
            keep = tokens.is_valid().to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[offsets]
            tokens = tokens.drop_null()
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), tokens)
        return pc.binary_join(lists, " ")


@functools.lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The tokenizer file at `path`, parsed once in each Python process."""
    return WordBpe(path)


def encode(text: Column, path: str) -> Column:
    """Token ids (array of int) of each whole text by the tokenizer file at `path`.

    A null or empty text has no tokens. The special strings of the file are matched in the raw
    text; none are added. Equal texts get equal ids.
    """
    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        bpe = load(path)
        return encode_texts(texts, bpe.special, bpe.encode_words)

    return bpe_encode(text)


def decode(ids: Column, path: str) -> Column:
    """The text of each list of token ids, special tokens included: tokens joined by a space.

    Null or empty lists give an empty text; ids that the file does not define are skipped.
    """
    @F.arrow_udf("string")
    def bpe_decode(lists: pa.Array) -> pa.Array:
        return load(path).decode(lists)

    return bpe_decode(ids)
