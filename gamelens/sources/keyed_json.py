"""Reader for catalogue files: each file is one JSON object mapping an entry key to a record.

Schema inference would turn every key into a column, and a file can be larger than a task's
memory. So a file is read in blocks, as the pieces between closing braces, and many tasks cut it
into its entries at once:

1. Each task reports how its blocks change the depth of braces, and whether a JSON string is open
   at their ends, both for a start inside and outside of a string.
2. Running sums over the blocks of a file, a row each, tell the state in which each one starts.
3. Each task cuts the entries of its blocks, holding one entry at a time. Only the parts of
   entries that reach over the edge of a block are put together by one task a file.

The pieces are checkpointed first, so that both passes see the same blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens import schemas
from gamelens.session import checkpoint_root
from gamelens.sinks import fs

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
# Entries are handed on when this many, or so many bytes, have been put together.
_ENTRIES, _BYTES = 1000, 8 << 20


def _parts(piece: bytes) -> list[bytes]:
    """What quotes cut a piece into: parts outside and inside of JSON strings, in turn."""
    return _ESCAPE.sub(b"", piece).split(b'"')


def _depth(parts: list[bytes]) -> int:
    return sum(part.count(b"{") - part.count(b"}") for part in parts)


def _fail(name: str) -> None:
    raise ValueError(f"catalogue file is not a JSON object: {name}")


def _wrap(body: bytes, opening: bytes, name: str) -> bytes:
    """Entries as an object of their own; what stands before them must be `opening`."""
    if body[:1] != opening:
        _fail(name)
    return b"{" + body[1:] + b"}"


class EntrySplitter:
    """Puts the pieces of a keyed JSON file together into objects of one or few entries.

    `read` bytes of the file's `size` come before the pieces, and leave `depth` braces open, and
    a string if `in_text`. If that is inside an entry, its end goes to `head`, not to the entries.
    """

    def __init__(self, name: str, size: int, read: int = 0, depth: int = 0, in_text: bool = False):
        self.name, self.size = name, size
        self.read, self.depth, self.in_text = read, depth, in_text
        self.started = read > 0
        self.inside = in_text or depth > 1
        self.head = b""
        self.held: list[bytes] = []

    def add(self, piece: bytes) -> bytes | None:
        """Take what stands before the next closing brace; return the entries that it completes."""
        self.read += len(piece) + 1
        if self.read <= self.size:
            piece += b"}"
        if self.started and not self.depth:
            return _fail(self.name) if piece.strip() else None
        self.held.append(piece)
        parts = _parts(piece)
        self.depth += _depth(parts[self.in_text::2])
        self.in_text ^= len(parts) % 2 == 0
        if self.in_text or self.depth > 1:
            return None
        if self.inside:
            self.head, self.held, self.inside = b"".join(self.held), [], False
            return None
        return self._entries()

    def _entries(self) -> bytes | None:
        body = b"".join(self.held).strip()
        self.held = []
        if self.depth == 0:
            if not body.endswith(b"}"):
                _fail(self.name)
            body = body[:-1].rstrip()
        if self.started and not body:
            return None
        entries = _wrap(body, b"," if self.started else b"{", self.name)
        self.started = True
        return entries

    def end(self) -> bytes:
        """What is left of an unfinished entry; fails if the file stops before its object does."""
        if self.read >= self.size and (self.depth or not self.started):
            _fail(self.name)
        left = b"".join(self.held)
        if left and not self.started:
            # The first entry of a file goes on like all others.
            left = b"," + _wrap(left.lstrip(), b"{", self.name)[1:-1]
        return left


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[bytes]]]:
    """Pieces that follow each other in one block, with the other columns of their rows."""
    for batch in batches:
        paths = batch["path"].dictionary_encode().indices.to_numpy()
        blocks = batch["block"].to_numpy()
        edge = np.flatnonzero((np.diff(paths) != 0) | (np.diff(blocks) != 0)) + 1
        for start, end in zip([0, *edge], [*edge, batch.num_rows]):
            if end > start:
                yield (batch.slice(start, 1).drop_columns("piece").to_pylist()[0],
                       batch["piece"].slice(start, end - start).to_pylist())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each block changes the state of the scan, for a start outside and inside of a string."""
    found: dict[tuple, list] = {}
    for row, pieces in _runs(batches):
        block = found.setdefault((row["path"], row["block"]), [0, 0, 0, 0])
        for piece in pieces:
            parts = _parts(piece + b"}")
            block[0] += len(piece) + 1
            block[2 + block[1]] += _depth(parts[::2])
            block[3 - block[1]] += _depth(parts[1::2])
            block[1] ^= len(parts) % 2 == 0
    rows = [(*key, *block) for key, block in found.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(_MEASURED.names, row)) for row in rows], _MEASURED)


_MEASURED = pa.schema([("path", pa.string()), ("block", pa.int64()), ("bytes", pa.int64()),
                       ("quotes", pa.int64()), ("outside", pa.int64()), ("inside", pa.int64())])


def _block_starts(pieces: DataFrame) -> DataFrame:
    """Bytes read, open braces and whether a string is open at the start of each block."""
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def running(column):
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    measured = pieces.select("path", "block", "piece").mapInArrow(
        _measure, "path string, block long, bytes long, quotes long, outside long, inside long")
    return (measured.withColumn("in_text", running("quotes") % 2 == 1)
            .withColumn("read", running("bytes"))
            .withColumn("depth", running(F.when(F.col("in_text"), F.col("inside"))
                                         .otherwise(F.col("outside"))))
            .select("path", "block", "read", "depth", "in_text"))


_CUT = pa.schema([("path", pa.string()), ("name", pa.string()), ("block", pa.int64()),
                  ("is_tail", pa.bool_()), ("text", pa.binary())])


def _cut(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _CUT.types)], schema=_CUT)


def _split_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries, and with a block number the parts of those that reach over a block's edge."""
    current, splitter = (None, None), None
    rows, held = [], 0

    def edges() -> list[tuple]:
        # Without an end of an entry in it, a block goes on with the entry of the one before.
        parts = (False, splitter.head), (not splitter.inside, splitter.end())
        return [(current[0], splitter.name, current[1], is_tail, text)
                for is_tail, text in parts if text]

    for row, pieces in _runs(batches):
        if current != (row["path"], row["block"]):
            if splitter:
                rows += edges()
            current = row["path"], row["block"]
            splitter = EntrySplitter(*(row[c] for c in ("name", "size", "read", "depth", "in_text")))
        for piece in pieces:
            found = splitter.add(piece)
            if found:
                rows.append((current[0], splitter.name, None, None, found))
                held += len(found)
            if len(rows) >= _ENTRIES or held >= _BYTES:
                yield _cut(rows)
                rows, held = [], 0
    if splitter:
        rows += edges()
    if rows:
        yield _cut(rows)


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole entries as they are, and those whose parts come in the order of their file."""
    name, held = None, []

    def entry() -> pa.RecordBatch:
        text = _wrap(b"".join(held).strip(), b",", name)
        return pa.record_batch([pa.array([name]), pa.array([text])], ["name", "text"])

    for batch in batches:
        whole = batch["block"].is_null()
        yield batch.filter(whole).select(["name", "text"])
        for row in batch.filter(pc.invert(whole)).to_pylist():
            if row["is_tail"] and held:
                yield entry()
                held = []
            name = row["name"]
            held.append(row["text"])
    if held:
        yield entry()


def read_keyed_json(spark: SparkSession, paths: str | list[str],
                    record: T.StructType = schemas.GAME_RECORD) -> DataFrame:
    """One row per top-level key of every file: catalog_file, entry_key, then the record.

    Fields missing from a record are NULL. An empty, truncated or malformed file fails the job.
    """
    # Spark skips files without content, so they are found by their length.
    for path in [paths] if isinstance(paths, str) else paths:
        if empty := fs.empty_files(spark, path):
            raise ValueError(f"catalogue file is not a JSON object: {empty[0]}")
    meta = "_metadata"
    pieces = (spark.read.option("lineSep", "}").text(paths)
              .select(F.col(f"{meta}.file_path").alias("path"),
                      F.col(f"{meta}.file_name").alias("name"),
                      F.col(f"{meta}.file_size").alias("size"),
                      F.col(f"{meta}.file_block_start").alias("block"),
                      F.col("value").cast("binary").alias("piece")))
    checkpoint_root(spark)
    pieces = pieces.checkpoint()
    # The driver plans the blocks of the files anyway; their states are as few.
    cut = (pieces.join(F.broadcast(_block_starts(pieces)), ["path", "block"])
           .select("path", "block", "name", "size", "read", "depth", "in_text", "piece")
           .mapInArrow(_split_entries, "path string, name string, block long, is_tail boolean, "
                                       "text binary"))
    # Whole entries spread over all tasks; the parts at the edges of a file's blocks meet in one.
    spread = F.when(F.col("block").isNull(), F.xxhash64("text")).otherwise(0)
    texts = (cut.repartition("path", spread).sortWithinPartitions("path", "block", "is_tail")
             .mapInArrow(_join_edges, "name string, text binary")
             .select("name", F.decode("text", "utf-8").alias("entries")))
    parsed = F.from_json("entries", T.MapType(T.StringType(), record), {"mode": "FAILFAST"})
    checked = F.coalesce(parsed, F.raise_error(F.concat(
        F.lit("catalogue file is not a JSON object: "), F.col("name"))))
    rows = texts.select(F.col("name").alias("catalog_file"),
                        F.explode(checked).alias("entry_key", "_r"))
    return rows.select("catalog_file", "entry_key",
                       *[F.col(f"_r.{f.name}").alias(f.name) for f in record.fields])
