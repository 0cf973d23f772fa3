"""Near-duplicate texts by SimHash fingerprints, searched with vantage-point trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm import vptree
from gamelens.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Fingerprints that place the vantage points; every fingerprint is then searched.
SAMPLE = 1 << 16
# A shard should not hold many more fingerprints than this (32 MB), as one task searches it.
SHARD = 1 << 22
# Shingles of a long text are hashed in runs of this many, to bound memory.
_RUN = 1 << 17


def fingerprint_of(text: str | None, width: int) -> int:
    """64 bits; a bit is 1 if it is 1 in over half the hashes of the text's shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(width, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _RUN):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + _RUN].tolist(), ends[at:at + _RUN].tolist())],
                          dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a signed 64-bit integer.

    A-Z are lower-cased; words are runs without ASCII white space; shingles are `width` words,
    repeats included. A shorter text is one shingle; a text without words (or null) gives 0.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(t.as_py(), width) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return simhash(text)


def shard_sample(ranks: np.ndarray, size: int = SAMPLE) -> int:
    """How many fingerprints of the sample a shard may have, so that SHARD of all fit in it.

    `ranks` are the sample's hashes, the lowest of all in signed 64-bit integers: the range they
    fill tells how many there are. Small tables are cut into about 64 shards for parallel work.
    """
    every = len(ranks)
    if every >= size:
        every = int(every * 2.0 ** 64 / (float(ranks.max()) + 2.0 ** 63 + 1))
    return max(16, min(size // 64, size * SHARD // max(every, 1)))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, root) for the distinct values of column `fingerprint` that have a near one.

    Two fingerprints link at `max_bits` or fewer differing bits; root names the group. A tree
    over a bounded sample cuts the space into shards with overlapping borders, more of them for
    more fingerprints; each shard is searched exactly by a tree of its own. Only distinct
    fingerprints are searched, so copies cost nothing, and a shard returns fewer links than it
    has members.
    """
    spark = fingerprints.sparkSession
    every = fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
    sample = (every.select("fingerprint", F.xxhash64("fingerprint").alias("rank"))
              .orderBy("rank").limit(SAMPLE).toArrow())
    points = sample["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
    nodes = vptree.build(points, max_bits, shard_sample(sample["rank"].to_numpy()))

    def place(batches):
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            index, leaf = vptree.shards(points.view(np.uint64), nodes, max_bits)
            yield pa.record_batch({"shard": pa.array(leaf.astype(np.int32)),
                                   "fingerprint": pa.array(points[index])})

    def search(table):
        near, root = vptree.links(table["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": near.view(np.int64), "b": root.view(np.int64)})

    links = (every.mapInArrow(place, "shard int, fingerprint long")
             .groupBy("shard").applyInArrow(search, "a long, b long"))
    return components(links)


def near_duplicates(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add `component_id`, the least doc_id reachable over linked fingerprints, to each row.

    `fingerprints` has doc_id and fingerprint; both are read more than once, so pass a saved
    table. Rows without words share fingerprint 0 and link like any others. Null ids count as
    members but never name a component that has another id.
    """
    groups = linked_fingerprints(fingerprints, max_bits)
    least = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    placed = (least.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = placed.join(named, "root").select("fingerprint", "component_id")
    return fingerprints.join(by_print, "fingerprint")


def keep_first(rows: DataFrame, row: str, max_bits: int = MAX_BITS) -> DataFrame:
    """The document of the least doc_id in each group of near-duplicates (null ids last).

    `rows` has doc_id, fingerprint and a unique column named by `row`, which settles ties. It is
    read more than once, so pass a saved table; other columns stay.
    """
    groups = linked_fingerprints(rows, max_bits).withColumnRenamed("node", "fingerprint")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = (rows.groupBy("fingerprint").agg(F.min(rank).alias("first"))
             .join(groups, "fingerprint", "left")
             .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first")[row].alias(row)))
    return rows.join(first.select(row), row, "left_semi")
