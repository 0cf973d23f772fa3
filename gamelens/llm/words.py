"""Split texts into the words of a byte-level BPE vocabulary and encode each distinct word once.

White space never joins two tokens, so a batch of texts is split at white space in Arrow, only
the distinct pieces are split further, and only the distinct words among those are encoded.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The vocabulary's own split pattern: contractions, letters, single digits, other symbols.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

# Texts are worked on in slices of about so many bytes, whatever the size of an Arrow batch.
SLICE_BYTES = 16 << 20


def normalise(piece: str) -> str:
    """NFC, then the lower case of each character by itself (so no final sigma)."""
    if piece.isascii():
        return piece.lower()
    piece = unicodedata.normalize("NFC", piece)
    return "".join(map(str.lower, piece)) if "Σ" in piece else piece.lower()


def gather(offsets: np.ndarray, values: np.ndarray,
           codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists `codes` of a list column; return the offsets and values."""
    lengths = np.diff(offsets)[codes]
    out = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    # A slice of texts has far fewer values than 32 bits can count.
    index = np.repeat((offsets[:-1][codes] - out[:-1]).astype(np.int32), lengths)
    index += np.arange(out[-1], dtype=np.int32)
    return out, values[index]


def slices(texts: pa.Array) -> list[pa.Array]:
    """Cut a batch of texts into runs of about SLICE_BYTES; a longer text is a run by itself."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]


def encode_texts(texts: pa.Array, special: dict[str, int],
                 encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """Token ids of each text (null: none) as a list column.

    `special` maps the vocabulary's special strings to their ids; they are matched in the raw
    text. `encode_words` returns offsets and ids for a list of distinct normalised words.
    """
    parts = [_encode_slice(part, special, encode_words) for part in slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _encode_slice(texts, special, encode_words):
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    first = split.offsets.to_numpy().astype(np.int64)
    pieces = split.flatten().dictionary_encode()
    del split
    marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
    words: dict[str, int] = {}
    of_piece, ends = [], [0]
    for piece in pieces.dictionary.to_pylist():
        if marks and "<" in piece and marks.search(piece):
            for part in marks.split(piece):
                if part in special:
                    of_piece.append(-1 - special[part])
                else:
                    of_piece += [words.setdefault(w, len(words))
                                 for w in WORD_PATTERN.findall(normalise(part))]
        else:
            of_piece += [words.setdefault(w, len(words))
                         for w in WORD_PATTERN.findall(normalise(piece))]
        ends.append(len(of_piece))
    offsets, ids = encode_words(list(words))
    ids = ids.astype(np.int32)
    # Special strings become extra one-token words after the ordinary ones.
    of_piece = np.array(of_piece, np.int64)
    marked = of_piece < 0
    ids = np.concatenate([ids, (-1 - of_piece[marked]).astype(np.int32)])
    offsets = np.concatenate([offsets, offsets[-1] + 1 + np.arange(marked.sum())])
    of_piece[marked] = len(words) + np.arange(marked.sum())
    word_ends, piece_ids = gather(offsets, ids, of_piece)
    piece_offsets = word_ends[np.array(ends, np.int64)]
    codes = pieces.indices.to_numpy(zero_copy_only=False)
    ends, flat = gather(piece_offsets, piece_ids, codes)
    return pa.ListArray.from_arrays(pa.array(ends[first - first[0]].astype(np.int32)),
                                    pa.array(flat))
