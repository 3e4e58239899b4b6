"""Near duplicates, mixing and neighbours against brute force on made-up rows."""

import collections
import random
import tracemalloc

import numpy as np
import pytest

from spokeshare.llm import minhash, mixing, near_vectors, neighbours, vectors
from spokeshare.llm.components import components
from tests.llm.conftest import prose


def least_reached(nodes, links):
    """Component of each node by repeated relabelling."""
    own = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(own[a], own[b])
            if own[a] != low or own[b] != low:
                own[a] = own[b] = low
                changed = True
    return own


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(100, 130)] + [(5, 5)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == least_reached(linked, [x for x in links if x[0] != x[1]])
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicate_documents(spark, odd_documents, odd_rows, no_documents, percent):
    rng = random.Random(percent)
    texts = [r[1] for r in odd_rows] + ["One two three", "one TWO three", "one two"]
    for _ in range(8):  # groups of copies, each further from the first
        words = prose(rng, 150).split()
        for _ in range(40):
            texts.append(" ".join(words))
            if rng.random() < 0.6:
                words[rng.randrange(len(words))] = prose(rng, 1)
    documents = spark.createDataFrame([(i, t, *[None] * 8) for i, t in enumerate(texts)], odd_documents.schema)
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    wanted = least_reached(range(len(texts)), links)
    for r in minhash.near_duplicates(documents, percent).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), wanted[r.doc_id], wanted[r.doc_id] == r.doc_id)
    assert minhash.near_duplicates(no_documents, percent).count() == 0


def test_blocks_span_their_components():
    import pandas as pd

    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 60, 300).astype(np.uint64)
    sets = [np.unique(np.where(rng.random(300) < 0.035, rng.integers(0, 1 << 60, 300).astype(np.uint64), base)) for _ in range(60)]
    found = minhash.forest(pd.DataFrame({"id": range(60), "shingles": [s.tobytes() for s in sets]}), 85)
    links = [(i, j) for i in range(60) for j in range(i) if minhash.linked(sets[i].tobytes(), sets[j].tobytes(), 85)]
    assert links and least_reached(range(60), found.itertuples(index=False)) == least_reached(range(60), links)
    assert len(found) < 60


def test_apportionment_gives_the_highest_quotients():
    rng = np.random.default_rng(0)
    for _ in range(200):
        weights = rng.random(rng.integers(1, 9)) * rng.choice([1, 1000]) * (rng.random() > 0.1)
        seats = int(rng.integers(0, 60)) * bool(weights.any())
        given = [0] * len(weights)
        for _ in range(seats):
            given[max(range(len(weights)), key=lambda i: (weights[i] / (2 * given[i] + 1), -i))] += 1
        assert mixing.apportion(weights, seats).tolist() == given


def test_mix_meets_its_targets(spark, odd_documents, odd_rows, no_documents):
    rng = random.Random(2)
    rows = odd_rows + [(1000 + i, prose(rng, rng.randint(1, 400)), None, rng.choice(["a", "b", "c", "d", None]), *[None] * 6) for i in range(300)]
    documents = spark.createDataFrame(rows, odd_documents.schema)
    mixed = mixing.mix(documents).collect()
    sizes = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    assert {r.doc_id: r.size for r in mixed} == sizes and all(0 <= r.taken <= 2 * r.size for r in mixed)
    by_source, taken, targets = (collections.Counter() for _ in range(3))
    for r in mixed:
        by_source[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.source_size == sum(sizes[x[0]] for x in rows if x[3] == r.source)
    # The targets by resharing, round after round, what sources at their limit leave.
    names = sorted((s for s in by_source if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, wanted = set(), 1.5 * sum(by_source.values())
    while True:
        left = wanted - sum(2 * by_source[s] for s in full)
        level = {s: left * weights[s] / sum(weights[x] for x in names if x not in full) for s in names if s not in full}
        over = {s for s, t in level.items() if t > 2 * by_source[s]}
        if not over:
            break
        full |= over
    for s in names:
        assert targets[s] == pytest.approx(level.get(s, 2 * by_source[s]))
        assert abs(taken[s] - targets[s]) <= 2 * mixing.BLOCK_WORDS
    assert sorted(mixed) == sorted(mixing.mix(documents).collect())
    copies = mixing.mixed_documents(documents)
    assert copies.columns == documents.columns
    words = collections.Counter()
    for r in copies.collect():
        words[r.doc_id] += len(r.text.encode().split())
    assert words == collections.Counter({r.doc_id: r.taken for r in mixed if r.taken})
    assert mixing.mix(no_documents).count() == 0 and mixing.mixed_documents(no_documents).count() == 0


ODD_VECTORS = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0] * 5]


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(9)
    plain = rng.normal(size=(900, 8)).round(3)
    centre = rng.normal(size=8)
    near = (centre + rng.normal(scale=0.1, size=(250, 8))).round(3)
    rows = [*plain.tolist(), *near.tolist(), *[plain[3].tolist()] * 60, (plain[5] * 4).tolist()]
    rows = [(i, v, i % 3 if i % 50 else None, 1.0, 2) for i, v in enumerate(rows)]
    rows += [(5000 + i, v, 1, 1.0, 2) for i, v in enumerate(ODD_VECTORS)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score double, rank int")


def usable(embeddings):
    return [r for r in embeddings.collect() if r.vec_id < 5000]


def test_nearest_vectors(spark, embeddings):
    rows = usable(embeddings)
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    got = collections.defaultdict(list)
    for r in neighbours.nearest(embeddings, embeddings.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(got) == {i for i in ids if i % 20 == 0}
    same = 0
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort([ids, -scores]) if ids[i] != query][:20]
        assert [f[0] for f in found] == list(range(1, 21)) and all(f[2] == pytest.approx(scores[f[1]], rel=1e-12) for f in found)
        assert sorted(found, key=lambda f: (-f[2], f[1])) == found
        same += len({f[1] for f in found} & {int(ids[i]) for i in order})
    assert same / (20 * len(got)) >= 0.95
    few = embeddings.where("vec_id < 4")
    assert neighbours.nearest(few, few, k=20).count() == 12
    assert neighbours.nearest(embeddings.limit(0), embeddings.limit(0)).count() == 0


def test_near_duplicate_vectors(embeddings):
    rows = usable(embeddings)
    vectors = near_vectors.unit(np.array([r.embedding for r in rows]))
    links = collections.defaultdict(set)
    for i, r in enumerate(rows):
        if r.label is not None:
            for j in np.flatnonzero(vectors @ vectors[i] >= 0.98):
                if j != i and rows[j].label == r.label:
                    links[i].add(int(j))
    wanted = least_reached(range(len(rows)), [(i, j) for i, own in links.items() for j in own])
    got = {r.vec_id: r for r in near_vectors.near_duplicates(embeddings).collect()}
    assert len(got) == len(rows) + len(ODD_VECTORS)
    for i in range(len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(links[i]), wanted[i], wanted[i] == i)
    assert all((got[5000 + i].n_links, got[5000 + i].kept) == (0, True) for i in range(len(ODD_VECTORS)))
    assert near_vectors.near_duplicates(embeddings.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_rare_links_between_blocks_are_all_found(seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 32))
    rows, queries = (centres[rng.integers(0, 40, n)] + rng.normal(scale=0.8, size=(n, 32)) for n in (4096, 2048))
    queries[rng.choice(2048, 40, replace=False)] = rows[:40] + rng.normal(scale=0.05, size=(40, 32))
    ids, query_ids = np.arange(4096), 10_000 + np.arange(2048)
    q, row = np.nonzero(near_vectors.unit(queries) @ near_vectors.unit(rows).T >= 0.98)
    there = near_vectors.linked_nodes(query_ids, queries, ids, rows, np.ones(4096, np.int64), 0.98)
    back = near_vectors.linked_nodes(ids, rows, query_ids, queries, np.ones(2048, np.int64), 0.98)
    assert len(q) >= 40
    assert dict(there[there["n"] > 0][["id", "n"]].to_numpy().tolist()) == collections.Counter(query_ids[q].tolist())
    assert dict(back[back["n"] > 0][["id", "n"]].to_numpy().tolist()) == collections.Counter(ids[row].tolist())


def test_blocks_visit_every_shard_and_shards_come_first(spark):
    shards = spark.createDataFrame([("x", 2, 130, s, b"i", b"v", b"w") for s in (0, 1)], "label string, shards int, blocks int, shard int, ids binary, vectors binary, weights binary")
    blocks = spark.createDataFrame([("x", 2, 130, b, b"q", b"v") for b in range(130)], "label string, shards int, blocks int, block int, ids binary, vectors binary")
    parts = vectors.visited(shards, blocks, "label", tasks=5).rdd.glom().collect()
    seen = collections.Counter()
    for rows in parts:
        held = None
        for r in rows:
            held = r.shard if r.block < 0 else held
            assert held == r.shard
            seen[r.shard, r.block] += 1
    assert seen == {(s, b): 3 if b < 0 else 1 for s in (0, 1) for b in range(-1, 130)}


def test_dense_blocks_need_little_memory():
    rng = np.random.default_rng(5)
    alike = 1 + rng.normal(scale=0.001, size=(8192, 16))
    tracemalloc.start()
    found = near_vectors.linked_nodes(np.arange(2048), alike[:2048], np.arange(8192), alike, np.ones(8192, np.int64), 0.98)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found["least"]) == {0}
    assert found.groupby("id")["n"].sum()[:2048].eq(8191).all() and peak < 500e6
