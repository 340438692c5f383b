"""Near-duplicate search against brute force, with groups larger than a block."""

import random
from itertools import combinations

import numpy as np

from tradelens.llm import ngram_join, vectors
from tradelens.llm.links import components


def classes_of(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=20)
    rows = [(i, (centre + rng.normal(scale=0.1, size=20)).tolist(), 1) for i in range(400)]
    rows += [(1000 + i, rng.normal(size=20).tolist(), i % 3) for i in range(200)]
    rows += [(2000 + i, rows[i][1], 2) for i in range(5)] + [(2100 + i, rows[0][1], 1) for i in range(3)]
    odd = [(3000, None, 1), (3001, [0.0] * 20, 1), (3002, [float("nan")] * 20, 1), (3003, [None] * 20, 1), (3004, rows[0][1], None), (3005, [float("inf")] * 20, 1), (3006, [], 1)]
    got = {r.vec_id: r for r in vectors.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    links = [(a, b) for a, b in combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= vectors.THRESHOLD]
    want = classes_of(got, links)
    assert len(links) > 10_000
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.kept == (want[i] == i) for i, r in got.items())
    found, true = sum(r.n_links for r in got.values()), 2 * len(links)
    assert 0.98 * true <= found <= true
    assert all(got[i].n_links == 0 for i, _, _ in odd)


def changed(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_documents_match_brute_force(spark):
    rng = random.Random(2)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    base, passage = text(300), text(60)
    texts = [changed(rng, base, rng.randrange(4)) for _ in range(330)]  # more than a block
    texts += [" ".join(text(200) + passage) for _ in range(150)]  # share a passage only
    pair = text(120)
    texts += [" ".join(pair), changed(rng, pair, 1), "short text", "short text", "Short  TEXT", "", None, " \n", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_join.near_duplicate_classes(docs).collect()}
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    want = classes_of(got, links)
    assert {i: r.class_id for i, r in got.items()} == want
    found, true = sum(r.n_links for r in got.values()), 2 * len(links)
    assert 0.97 * true <= found <= true
    kept = ngram_join.without_near_duplicates(docs.selectExpr("*", "1 as links", "2 as root", "3 as id"))
    assert kept.columns == ["doc_id", "text", "links", "root", "id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicate_classes(empty).count() == 0
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(149, 200), (7, 7)]
    got = {r.id: r.root for r in components(spark.createDataFrame(edges, "id long, root long")).collect()}
    want = classes_of({x for e in edges for x in e}, edges)
    assert got == {i: r for i, r in want.items() if i != r}
