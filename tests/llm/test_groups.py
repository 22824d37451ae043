"""Near copies of texts and vectors against comparisons of all pairs."""

import random
import re

import numpy as np
import pytest

from waitlens.llm import shingle_groups, vector_links
from waitlens.llm.components import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def reached(nodes, links):
    """The smallest node that each reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def shingles(text, n):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = [f"x{rng.randrange(400)}"] if rng.random() < 0.8 else []
    return " ".join(words)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, n, percent):
    """Texts made up for the test: copies with few and many edits, around lengths where parts are few."""
    rng, texts = random.Random(n), [None, "", " \n", "One", "one", "one two", "ONE  two", "word " * 2_000, "word " * 3_000]
    for size in (9, 10, 12, 19, 25, 40, 90):
        for family in range(4):
            base = [f"w{rng.randrange(3_000)}" for _ in range(size)]
            texts += [edited(rng, base, rng.randrange(1 + size // 8)) for _ in range(12)]
    common = " ".join(f"c{i}" for i in range(30))
    texts += [f"{common} {rng.random()} {rng.random()}" for _ in range(30)]
    docs = spark.createDataFrame([(i * 7 % 1_009, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string").repartition(5)
    ids = [i * 7 % 1_009 for i in range(len(texts))]
    sets = {i: shingles(t, n) for i, t in zip(ids, texts)}
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert links
    want = {i: (len(sets[i]), c) for i, c in reached(ids, links).items()}
    got = shingle_groups.group_documents(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_groups_of_parts_that_many_sets_share(spark, monkeypatch):
    monkeypatch.setattr(shingle_groups, "FEW_SETS", 3)
    test_groups_equal_all_pairs(spark, 5, 80)


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (2, "A b c  d"), (9, "other words")], "doc_id long, text string")
    rows = sorted((r.doc_id or -1, r.component_id) for r in shingle_groups.group_documents(docs, 3, 90).collect())
    assert rows == [(-1, None), (2, 2), (3, 2), (3, 2), (9, 9)]
    assert shingle_groups.group_documents(docs.limit(0)).count() == 0


def test_texts_of_wanted_sets_are_hashed_once(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "other words"), (None, "no id")], "doc_id long, text string")
    tokens = next(shingle_groups.shingle_sets(["a b c d"], 3))
    wanted = spark.createDataFrame([(1, shingle_groups.digest(tokens))], "doc_id long, digest long")
    found = shingle_groups._tokens_of(docs, wanted, 3)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.tokens for r in found.collect()] == [tokens.view(np.int64).tolist()]


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(0)
    for percent in (80, 90):
        for size in (5, 10, 11, 19, 20, 37, 100):
            for _ in range(60):
                a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
                b = a.copy()
                b[rng.permutation(len(a))[: int(len(a) * (100 - percent) / (100 + percent))]] += np.uint64(1)
                if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                    assert len(np.intersect1d(shingle_groups.part_signatures(a, percent), shingle_groups.part_signatures(np.sort(b), percent)))


def test_outlines_differ_in_no_more_than_sets():
    rng = np.random.default_rng(2)
    for size in (1, 60, 64, 65, 500, 3_000):
        a, b = (np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64)) for _ in range(2))
        b = np.union1d(a[size // 5 :], b[: size // 5])
        apart = np.bitwise_count(shingle_groups.outline(a) ^ shingle_groups.outline(b)).sum()
        assert apart <= len(np.setxor1d(a, b)) and (size < 60 or apart > size // 5)


def test_pairs_with_outlines_too_far_apart_go(spark):
    """Sizes are on both sides of 512, from where on outlines are twice as long."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 560, dtype=np.uint64)
    sets = [base, base[:460], base[:440], np.concatenate([base[:280], rng.integers(0, 1 << 63, 230, dtype=np.uint64)])]
    rows = [(i, len(t), shingle_groups.outline(t).view(np.int64).tolist()) for i, t in enumerate(sets)]
    described = spark.createDataFrame(rows, "digest long, n_shingles long, outline array<long>")
    pairs = spark.createDataFrame([(a, b) for a in range(4) for b in range(a + 1, 4)], "a long, b long")
    assert {tuple(r) for r in shingle_groups._may_link(pairs, described, 80).collect()} == {(0, 1), (1, 2)}


def test_tokens_are_stored_only_of_sets_that_may_link(spark, monkeypatch):
    """Texts made up for the test: all share a passage, which is half of each, and only two are near copies."""
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [f"{passage} " + " ".join(f"t{n}x{i}" for i in range(30)) for n in range(10)]
    docs = spark.createDataFrame(list(enumerate([*texts, f"{texts[4]} more"])), "doc_id long, text string")
    stored, link_sets = [], shingle_groups.link_sets
    monkeypatch.setattr(shingle_groups, "link_sets", lambda sets, *rest: stored.append(sets.count()) or link_sets(sets, *rest))
    groups = {r.doc_id: r.component_id for r in shingle_groups.group_documents(docs, 5, 80).collect()}
    assert stored == [2]
    assert groups == {**{i: i for i in range(10)}, 10: 4}


def test_keys_of_repeated_parts(spark):
    """Of parts packed by several tasks, those that two sets have are found."""
    rng = np.random.default_rng(1)
    own, shared = rng.integers(-(1 << 63), 1 << 63, (40, 50)), rng.integers(-(1 << 63), 1 << 63, 20)
    described = spark.createDataFrame([(i, [*map(int, own[i]), int(shared[i // 2])]) for i in range(40)], "digest long, parts array<long>")
    keys = {r.key for r in shingle_groups._repeated_keys(described.repartition(3), 4).collect()}
    assert keys == set(shingle_groups.part_keys(shared.view(np.uint64), 4).view(np.int64).tolist())


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (199, 200), (None, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges for n in e if None not in e and e[0] != e[1]}
    assert got == reached(nodes, [e for e in edges if None not in e])


@pytest.mark.parametrize("tile", [16_384, 16])
def test_vector_links_equal_all_pairs(spark, tile, monkeypatch):
    """Random vectors with near copies, a repeated vector and unusable ones."""
    monkeypatch.setattr(vector_links, "TILE", tile)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 40))
    near = base[:20].repeat(4, 0) + rng.normal(size=(80, 40)) * rng.uniform(0.1, 0.6, (80, 1))
    good = np.concatenate([base, near, base[:1].repeat(15, 0), 3 * base[1:2]]).astype(np.float32)
    bad = [None, [], [0.0] * 40, [float("nan")] * 40, [float("inf"), *[1.0] * 39], [None, *[1.0] * 39], [1.0, 2.0]]
    ids = rng.permutation(1_000)[: len(good) + len(bad)].tolist()
    rows = list(zip(ids, [*good.tolist(), *bad]))
    unit = good.astype(np.float64) / np.linalg.norm(good.astype(np.float64), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(close)) if a < b]
    roots = reached(ids, links)
    counts = dict(zip(ids, [*(close.sum(1) - 1).tolist(), *[0] * len(bad)]))
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (counts[i], roots[i], roots[i] == i) for i in ids}


def test_no_vectors(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
