"""Token files: concatenated token ids with compressed document boundaries.

A token file set is a folder of Parquet files whose rows are blocks. A block holds the ids of
whole documents one after the other, as little-endian unsigned 32-bit integers, and the
boundaries between them as an Elias-Fano sequence: about two bits a document more than the
logarithm of the mean length, where a table of offsets takes 64. Blocks are in ascending order
of document id by part and block number. Spark's committer publishes only whole tasks, so a
lost executor leaves no partial block.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamelens.llm.words import encode_texts

# A block is closed at about this many ids (4 MB).
BLOCK_IDS = 1 << 20
_SPAN = 32
# Place of the n-th one in each byte, counted from the highest bit.
_BIT = np.array([[([i for i in range(8) if b >> (7 - i) & 1] + [8] * 8)[n] for n in range(8)]
                 for b in range(256)], np.int64)


class EliasFano:
    """A non-decreasing sequence of integers from 0, readable at any place by select."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        self._bytes = np.frombuffer(high + bytes(-len(high) % _SPAN), np.uint8).reshape(-1, _SPAN)
        self._ones = np.bitwise_count(self._bytes).astype(np.int64)
        self._before = np.concatenate([[0], np.cumsum(self._ones.sum(axis=1))])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.int64)
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        shifts = np.arange(low_bits)[::-1]
        low = np.packbits((values[:, None] >> shifts & 1).astype(np.uint8))
        high = np.zeros((int(values[-1]) >> low_bits) + len(values), np.uint8)
        high[(values >> low_bits) + np.arange(len(values))] = 1
        return cls(len(values), low_bits, low.tobytes(), np.packbits(high).tobytes())

    def select(self, places: np.ndarray) -> np.ndarray:
        """The values at the given places: the n-th one of the high bits, then the low bits."""
        span = np.searchsorted(self._before, places, side="right") - 1
        left = places - self._before[span]
        ones = np.cumsum(self._ones[span], axis=1)
        byte = (ones <= left[:, None]).sum(axis=1)
        left = left - np.where(byte > 0, ones[np.arange(len(places)), byte - 1], 0)
        at = (span * _SPAN + byte) * 8 + _BIT[self._bytes[span, byte], left]
        low = np.zeros(len(places), np.int64)
        if self.low_bits:
            bits = np.unpackbits(np.frombuffer(self.low, np.uint8))
            for i in range(self.low_bits):
                low = low << 1 | bits[places * self.low_bits + i]
        return (at - places) << self.low_bits | low


class LibraryWords:
    """Encodes distinct words with the tokenizers library."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: i
                        for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(1 + max(vocab.values()), bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.int32) for e in found]

    def encode_words(self, words: list[str], together: int = 200,
                     lines: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and ids of each word; words go to the library in lines, to save calls.

        The library's results take far more memory than the ids, so few lines are held at once.
        """
        runs = [words[at:at + together] for at in range(0, len(words), together)]
        offsets, ids = [np.zeros(1, np.int64)], [np.empty(0, np.int32)]
        total = 0
        for at in range(0, len(runs), lines):
            some = runs[at:at + lines]
            for run, found in zip(some, self._encode([" ".join(run) for run in some])):
                ends = np.flatnonzero(self.ends_word[found]) + 1
                if len(ends) != len(run):
                    # A word that the library splits differently beside others is encoded alone.
                    parts = self._encode(run)
                    found, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
                offsets.append(ends + total)
                ids.append(found)
                total += len(found)
        return np.concatenate(offsets), np.concatenate(ids)


@functools.lru_cache(maxsize=2)
def _library(path: str) -> LibraryWords:
    return LibraryWords(path)


_BLOCK = ("part int, block int, first long, n_ids long, doc_ids array<long>, ids binary, "
          "n_bounds int, low_bits int, low binary, high binary")


def _block(part: int, block: int, first: int, docs: list, lengths: list, ids: list):
    bounds = EliasFano.encode(np.concatenate([[0], np.cumsum(np.concatenate(lengths))]))
    values = np.concatenate(ids)
    row = {"part": part, "block": block, "first": first, "n_ids": len(values),
           "doc_ids": pa.concat_arrays(docs).to_pylist(),
           "ids": values.astype("<u4").tobytes(), "n_bounds": bounds.count,
           "low_bits": bounds.low_bits, "low": bounds.low, "high": bounds.high}
    types = {"part": pa.int32(), "block": pa.int32(), "first": pa.int64(), "n_ids": pa.int64(),
             "doc_ids": pa.list_(pa.int64()), "ids": pa.binary(), "n_bounds": pa.int32(),
             "low_bits": pa.int32(), "low": pa.binary(), "high": pa.binary()}
    return pa.record_batch({k: pa.array([v], types[k]) for k, v in row.items()})


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode (doc_id, text) and write the ids to a new folder, each document ended by `end_id`.

    Documents are range-partitioned and sorted by id, null first, rows of one id by a hash of
    their text. Each row is written, a null or empty text as the end id alone.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(tokenizer_path)
        part = TaskContext.get().partitionId()
        block = first = held = 0
        docs, lengths, ids = [], [], []
        for batch in batches:
            lists = encode_texts(batch["text"], library.special, library.encode_words)
            bounds = lists.offsets.to_numpy().astype(np.int64)
            flat = np.append(lists.values.to_numpy(), end_id)
            at = 0
            while at < len(lists):
                # Whole documents up to the block's size, one at least.
                room = bounds[at] + max(BLOCK_IDS - held, 1)
                to = max(at + 1, int(np.searchsorted(bounds, room, side="right")) - 1)
                own = np.insert(flat[bounds[at]:bounds[to]], bounds[at + 1:to + 1] - bounds[at],
                                end_id)
                docs.append(batch["doc_id"].slice(at, to - at))
                lengths.append(np.diff(bounds[at:to + 1]) + 1)
                ids.append(own)
                held += len(own)
                at = to
                if held >= BLOCK_IDS:
                    yield _block(part, block, first, docs, lengths, ids)
                    block, first, held, docs, lengths, ids = block + 1, first + held, 0, [], [], []
        if docs:
            yield _block(part, block, first, docs, lengths, ids)

    order = [F.col("doc_id"), F.xxhash64("text")]
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(pack, _BLOCK).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file set: doc_id, start (ids before it in the set) and ids (bytes)."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One row a part, and a part is a task's output: few and short rows however many documents,
    # so they are sent to the blocks and the ids stay where they are read.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(starts), "part").withColumn("first", F.col("first") + F.col("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                bounds = EliasFano(row["n_bounds"].as_py(), row["low_bits"].as_py(),
                                   row["low"].as_py(), row["high"].as_py())
                starts = bounds.select(np.arange(bounds.count))
                offsets = pa.array((starts * 4).astype(np.int32)).buffers()[1]
                ids = pa.Array.from_buffers(pa.binary(), bounds.count - 1,
                                            [None, offsets, row["ids"].as_buffer()])
                yield pa.record_batch({"doc_id": row["doc_ids"].values,
                                       "start": pa.array(starts[:-1] + row["first"].as_py()),
                                       "ids": ids})

    columns = ["first", "doc_ids", "ids", "n_bounds", "low_bits", "low", "high"]
    return placed.select(columns).mapInArrow(unpack, "doc_id long, start long, ids binary")
