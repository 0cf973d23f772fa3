"""The words of many texts as numpy arrays, for counting them by the slice instead of one by one."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = b"\t\n\x0b\x0c\r "
# Texts are worked on in slices of about so many bytes; a longer text is a slice by itself.
SLICE_BYTES = 2 << 20


class WordRuns(NamedTuple):
    """`distinct[codes]` are the words of all texts in reading order.

    `ends` has one entry more than there are texts: the words of text i are those from ends[i]
    to ends[i + 1]. Words next to each other stand in one run if their `run` is equal.
    """

    distinct: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    run: np.ndarray

    def text(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends))


def split_words(texts: pa.Array, breaks: bytes = b"") -> WordRuns:
    """Words with A-Z in lower case. White space parts words; each of `breaks` ends a run as well.

    A null text has no words.
    """
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))
    bounds = np.frombuffer(texts.buffers()[1] or bytes(4), np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds -= bounds[0]
    kinds = np.zeros(256, np.uint8)
    kinds[list(SPACE)] = 1
    kinds[list(breaks)] = 2
    kind = kinds[data]
    word = np.append(kind == 0, False)
    fresh = np.zeros(len(data) + 1, bool)
    fresh[bounds] = True
    before = np.append(False, word[:-1])
    starts = np.flatnonzero(word & (fresh | ~before))
    stops = np.flatnonzero(before & (fresh | ~word))
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(stops - starts, out=offsets[1:])
    found = pa.Array.from_buffers(pa.string(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[word[:-1]])]).dictionary_encode()
    run = np.cumsum((kind == 2) | fresh[:-1], dtype=np.int32)[starts]
    return WordRuns(found.dictionary, found.indices.to_numpy().astype(np.int64),
                    np.searchsorted(starts, bounds), run)


def slices(batch: pa.RecordBatch, column: str = "text") -> list[pa.RecordBatch]:
    """Cut a batch into runs of rows with about SLICE_BYTES of text each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
