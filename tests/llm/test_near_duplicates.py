"""SimHash groups, vector links and connected components against brute force."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from gamelens.llm import embeddings, simhash, vptree
from gamelens.llm.components import components


def _groups(count, pairs):
    """The least member of each member's group."""
    root = list(range(count))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(count)]


def _near_prints(count, seed):
    """Random fingerprints, with chains and dense clusters of near ones."""
    random = np.random.default_rng(seed)
    points = random.integers(0, 2 ** 64, count, np.uint64)
    for i in range(count // 2, count):
        points[i] = points[random.integers(0, i) if i % 3 else 0]
        for bit in random.integers(0, 64, random.integers(0, 4)):
            points[i] ^= np.uint64(1) << np.uint64(bit)
    return np.unique(points)


def test_fingerprint_follows_its_definition():
    for text in ("A b\tC d  e", "one", "a b a b a b a b", "É É x"):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        width = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + width]), 42)
                  for i in range(len(words) - width + 1)]
        expected = sum(1 << b for b in range(64)
                       if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint_of(text, 3) == expected
    assert simhash.fingerprint_of(None, 3) == simhash.fingerprint_of(" \n", 3) == 0


def test_tree_finds_every_group():
    points = _near_prints(4000, 1)
    near = [(i, i + 1 + j) for i in range(len(points))
            for j in np.flatnonzero(np.bitwise_count(points[i + 1:] ^ points[i]) <= 2)]
    place = {p: i for i, p in enumerate(points.tolist())}
    nodes = vptree.build(points, 2, 300)
    index, leaf = vptree.shards(points, nodes, 2)
    found = []
    for one in np.unique(leaf):
        a, b = vptree.links(points[index[leaf == one]], 2)
        found += [(place[x], place[y]) for x, y in zip(a.tolist(), b.tolist())]
    assert len(nodes) > 3
    assert _groups(len(points), found) == _groups(len(points), near)


def test_shards_shrink_as_fingerprints_grow():
    every = 2.0 ** 64
    for count, expected in ((10 ** 5, 1024), (10 ** 9, 274), (10 ** 12, 16)):
        ranks = -2.0 ** 63 + every / count * np.arange(simhash.SAMPLE)
        assert abs(simhash.shard_sample(ranks) - expected) <= 1
    assert simhash.shard_sample(np.empty(0)) == 1024


def test_near_duplicates_names_the_least_id(spark, odd, empty):
    prints = odd.select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint"))
    rows = simhash.near_duplicates(prints).collect()
    found = {(r.doc_id, r.component_id) for r in rows}
    assert len(rows) == odd.count()
    # Documents 1 and -7 have the same words; texts without words share fingerprint 0.
    assert {(1, -7), (-7, -7), (2, 2), (3, 2), (4, 2)} <= found
    none = empty.select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint"))
    assert simhash.near_duplicates(none).count() == 0


def test_keep_first_leaves_one_row_of_each_group(odd):
    rows = odd.select("*", simhash.fingerprint(F.col("text")).alias("fingerprint")).withColumn(
        "row", F.monotonically_increasing_id())
    kept = [r.doc_id for r in simhash.keep_first(rows, "row").collect()]
    assert sorted(kept, key=str) == [-7, 2, 5, 6, 6, None]


def test_components_of_chains_stars_and_repeated_links(spark):
    random = np.random.default_rng(5)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(100, 160)]
    pairs += [(int(a), int(b)) for a, b in random.integers(200, 400, (120, 2))] * 2
    links = spark.createDataFrame([*pairs, (None, 3)], "a long, b long")
    expected = _groups(400, pairs)
    linked = {i for a, b in pairs if a != b for i in (a, b)}
    found = components(links).collect()
    assert {r.node: r.root for r in found} == {i: expected[i] for i in linked}
    assert len(found) == len(linked)


def _vectors(count):
    random = np.random.default_rng(9)
    values = random.standard_normal((count, 16))
    for i in range(count // 3, count):
        base = values[random.integers(0, i)]
        values[i] = base * random.uniform(0.5, 2) + random.normal(0, 0.06 * (i % 4), 16)
    return values.astype(np.float32)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    # Small blocks make cells that are split.
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    values = _vectors(300)
    labels = [i % 2 for i in range(300)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1),
           (1003, values[0].tolist(), None), (1004, [None] * 16, 0), (1005, [1.0, 2.0], 0)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(values, labels))]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    scaled = values.astype(float) / np.linalg.norm(values.astype(float), axis=1)[:, None]
    near = np.argwhere(np.triu(scaled @ scaled.T >= embeddings.MIN_COSINE, 1))
    pairs = [(a, b) for a, b in near.tolist() if labels[a] == labels[b]]
    count = np.bincount(np.array(pairs).ravel(), minlength=300)
    group = _groups(300, pairs)
    found = {r.vec_id: r for r in embeddings.link_near_vectors(frame).collect()}
    assert len(found) == len(rows) + len(odd)
    assert [found[i].n_links for i in range(300)] == count.tolist()
    assert [found[i].component_id for i in range(300)] == group
    assert all(found[i].kept == (group[i] == i) for i in range(300))
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept
               for i, _, _ in odd)
    assert embeddings.link_near_vectors(frame.limit(0)).count() == 0


def test_share_of_compared_pairs_falls_as_vectors_grow():
    random = np.random.default_rng(9)
    values = random.standard_normal((3000, 64))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    near = values + random.standard_normal(values.shape) * 0.38 / 8
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    near_enough = (values * near).sum(axis=1) >= embeddings.MIN_COSINE
    assert near_enough.sum() > 500
    shares = []
    for vectors in (10_000, 160_000, 2_560_000):
        projections = embeddings.projections_for(vectors)
        tables = embeddings.tables_needed(embeddings.MIN_COSINE, projections, embeddings.STEP,
                                          embeddings.RECALL)
        own = embeddings.cells(values, tables, projections, embeddings.STEP)
        other = embeddings.cells(near, tables, projections, embeddings.STEP)
        assert (own == other).any(axis=1)[near_enough].mean() >= 0.99
        shares.append((own[:1500] == own[1500:]).any(axis=1).mean())
    assert shares[0] > 1.5 * shares[1] > 2.25 * shares[2]
