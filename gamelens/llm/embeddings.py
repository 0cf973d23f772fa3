"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length 1, so a cosine is a distance. A table hashes a vector to the cell
it falls in when a few random projections are cut into steps; near vectors share a cell in at
least one of several tables with a known probability. Vectors of a cell are then compared
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.components import components
from gamelens.session import scratch_path

MIN_COSINE = 0.93
# Projections of a table for labels of up to _FEW vectors; each doubling adds one, so that cells
# don't fill up.
PROJECTIONS = 6
_FEW = 10_000
STEP = 2.0
# Chance that a pair at just MIN_COSINE shares a cell in some table; nearer pairs do better.
RECALL = 0.999
# Vectors of one cell that are compared in one go; a fuller cell is split into pairs of blocks.
BLOCK = 4096
_ROWS = 256


def tables_needed(min_cosine: float, projections: int, step: float, recall: float) -> int:
    """How many tables give a pair at `min_cosine` the chance `recall` of sharing a cell."""
    ratio = step / math.sqrt(2 - 2 * min_cosine)
    beyond = math.erfc(ratio / math.sqrt(2))
    same = 1 - beyond - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio ** 2 / 2))
    return math.ceil(math.log(1 - recall) / math.log(1 - same ** projections))


def projections_for(vectors: int) -> int:
    """How many projections a table needs for so many vectors of one label."""
    return PROJECTIONS + max(0, math.ceil(math.log2(max(vectors, 1) / _FEW)))


def unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def cells(values: np.ndarray, tables: int, projections: int, step: float) -> np.ndarray:
    """The cell of each vector in each table, as a 32-bit hash of its steps."""
    random = np.random.default_rng(11)
    axes = random.standard_normal((values.shape[1], tables * projections))
    shift = random.uniform(0, step, tables * projections)
    steps = np.floor((values @ axes + shift) / step).astype(np.int64)
    mixed = np.zeros((len(values), tables), np.uint64)
    for part in np.moveaxis(steps.reshape(len(values), tables, projections), 2, 0):
        mixed = (mixed ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed.astype(np.uint32).view(np.int32)


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked places; a root is the least place of its group."""
    while (roots[a] != roots[b]).any():
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def compare(values: np.ndarray, hashes: np.ndarray, table: int, blocks: np.ndarray,
            copies: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many copies each vector of a cell links to, and the root of its group.

    A pair that already shares a cell in an earlier table is left to that one, so each pair
    counts once. If the vectors are of two blocks, only pairs between them count.
    """
    between = blocks.min() != blocks.max()
    found, roots = np.zeros(len(values), np.int64), np.arange(len(values))
    for at in range(0, len(values), _ROWS):
        a, b = np.nonzero(values[at:at + _ROWS] @ values.T >= min_cosine)
        a += at
        fresh = (a < b) & ~(hashes[a, :table] == hashes[b, :table]).any(axis=1)
        if between:
            fresh &= blocks[a] != blocks[b]
        a, b = a[fresh], b[fresh]
        np.add.at(found, a, copies[b])
        np.add.at(found, b, copies[a])
        roots = _join(roots, a, b)
    return found, roots


def comparable(embedding: Column, label: Column) -> Column:
    """Whether a vector can link: it has a label and finite numbers that are not all 0."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(label.isNotNull() & ~bad & F.exists(embedding, lambda x: x != 0),
                      F.lit(False))


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys out of sorted batches; only the open run is held."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch[k].to_numpy() for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), len(key)]
        for a, b in zip(cuts, cuts[1:]):
            if held and tuple(key[a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(key[a])
    if held:
        yield pa.Table.from_batches(held)


def link_near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE,
                      projections: int | None = None, step: float = STEP,
                      recall: float = RECALL) -> DataFrame:
    """Links among vectors (vec_id, embedding, label) of equal label: one row for each vector.

    n_links counts the other vectors at `min_cosine` or more, component_id is the least vec_id
    that links reach, itself included, kept whether that is the vector's own. Vectors that are
    null, all 0, or hold nulls or non-finite numbers, and those without a label, link to none.
    Rows with one vec_id are vectors of their own. Equal vectors are compared once and counted
    as often as they occur. `vectors` is read more than once. The number of `projections` follows
    the size of the largest label, and that of tables follows from it and `recall`.
    """
    spark = vectors.sparkSession
    label, vector = F.col("label"), F.col("embedding")
    usable = comparable(vector, label)
    same = [F.when(usable, F.xxhash64(label, vector)).alias("__v1"),
            F.when(usable, F.xxhash64(F.lit(1), label, vector)).alias("__v2")]
    path = scratch_path(spark, "vectors")
    (vectors.where(usable).select("vec_id", label.cast("string").alias("label"), vector, *same)
     .groupBy("__v1", "__v2")
     .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"),
          F.first("label").alias("label"), F.first("embedding").alias("embedding"))
     .withColumn("id", F.monotonically_increasing_id()).write.parquet(path))
    distinct = spark.read.parquet(path)
    if projections is None:
        most = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
        projections = projections_for(most or 0)
    tables = tables_needed(min_cosine, projections, step, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                hashes = cells(unit(own["embedding"]), tables, projections, step)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(hashes) + 1, dtype=np.int32) * tables),
                    pa.array(hashes.ravel()))
                yield pa.record_batch({"id": own["id"], "label": own["label"],
                                       "size": own["size"], "cells": lists})

    hashed_path = scratch_path(spark, "cells")
    (distinct.select("id", "label", F.size("embedding").alias("size"), "embedding")
     .mapInArrow(place, "id long, label string, size int, cells array<int>")
     .write.parquet(hashed_path))
    hashed = spark.read.parquet(hashed_path)
    cell = F.xxhash64("label", "size", "table", "cell")
    placed = hashed.select("id", "label", "size", "cells",
                           F.posexplode("cells").alias("table", "cell")).select(
        "id", "cells", "table", cell.alias("cell"))
    # A cell with many vectors is cut into blocks, and each pair of blocks is a unit of work; a
    # vector alone in its cell has nothing to meet there.
    shared = (placed.groupBy("table", "cell").agg(F.count("*").alias("n")).where(F.col("n") > 1)
              .select("table", "cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    units = (placed.join(shared, ["table", "cell"]).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other"))
             .withColumn("high", F.greatest("block", "other"))
             .join(distinct.select("id", "copies", "embedding"), "id"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit_rows in _runs(batches, ["table", "cell", "low", "high"]):
            if unit_rows.num_rows < 2:
                continue
            rows = unit_rows.combine_chunks().to_batches()[0]
            ids = rows["id"].to_numpy()
            hashes = rows["cells"].flatten().to_numpy().reshape(len(ids), -1)
            found, roots = compare(unit(rows["embedding"]), hashes, rows["table"][0].as_py(),
                                   rows["block"].to_numpy(), rows["copies"].to_numpy(),
                                   min_cosine)
            linked = found > 0
            if linked.any():
                yield pa.record_batch({"a": pa.array(ids[linked]),
                                       "b": pa.array(ids[roots[linked]]),
                                       "n": pa.array(found[linked])})

    keys = ["table", "cell", "low", "high"]
    links_path = scratch_path(spark, "vector-links")
    (units.select(*keys, "block", "id", "copies", "cells", "embedding")
     .repartition(*keys).sortWithinPartitions(*keys)
     .mapInArrow(search, "a long, b long, n long").write.parquet(links_path))
    links = spark.read.schema("a long, b long, n long").parquet(links_path)

    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    roots = components(links).withColumnRenamed("node", "id")
    grouped = (distinct.select("id", "__v1", "__v2", "copies", "least")
               .join(counts, "id", "left").join(roots, "id", "left")
               .withColumn("root", F.coalesce("root", "id")))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    result = grouped.join(least, "root").select(
        "__v1", "__v2", "component_id",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select("vec_id", *same).join(result, ["__v1", "__v2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))
