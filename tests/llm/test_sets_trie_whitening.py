"""MinHash groups, the conversation trie and whitening against plain versions on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest

from fraudlens.llm import conversation_trie, odd_sketch, whitening

WORDS = [f"w{i}" for i in range(500)]


def groups_of(texts: dict[int, str | None], shingle: int) -> dict[int, int]:
    """The smallest id that links lead to, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + shingle]) for j in range(max(1, len(words) - shingle + 1))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.fixture(scope="module")
def copied_texts() -> dict[int, str | None]:
    """Made-up texts with chains of small edits, so that the ends of a chain are no longer alike."""
    draw = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: " \t\n", 2: "one two", 3: "ONE  two", 4: "one two three"}
    for _ in range(6):
        words = draw.choices(WORDS, k=draw.randint(30, 200))
        for _ in range(8):
            texts[len(texts)] = " ".join(words)
            words = list(words)
            words[draw.randrange(len(words))] = draw.choice(WORDS)
    texts[len(texts)] = " ".join(draw.choices(WORDS, k=20_000))
    texts[len(texts)] = texts[len(texts) - 1] + " more"
    return texts


@pytest.mark.parametrize("texts, limits", [(100, {}), (24, {"members": 3, "shingles": 300})])
def test_minhash_groups_equal_all_pairs(spark, copied_texts, texts, limits):
    some = dict(list(copied_texts.items())[:texts])
    rows = [(i, t, "x") for i, t in some.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.id` string")
    found = odd_sketch.minhash_duplicates(docs, shingle=4, **limits).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_of(some, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def test_minhash_keeps_repeated_rows_and_takes_an_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d e f")] * 3 + [(None, "a b c d e f")], "doc_id long, text string")
    found = odd_sketch.minhash_duplicates(docs).collect()
    assert len(found) == 4 and {r.component_id for r in found} == {7}
    assert odd_sketch.minhash_duplicates(docs.limit(0)).collect() == []


def test_odd_sketch_tells_high_similarities():
    draw = np.random.default_rng(2)
    for similarity in (0.75, 0.85, 0.95):
        same = int(4000 * similarity)
        ids = draw.integers(0, 1 << 63, 8000 - same, dtype=np.uint64)
        sides = ids[:4000], np.concatenate([ids[:same], ids[4000:]])
        a, b = (odd_sketch.odd_sketch(odd_sketch.samples(s)) for s in sides)
        true = same / (8000 - same)
        assert abs(odd_sketch.estimate(np.bitwise_count(a ^ b).sum(dtype=np.int64)) - true) < 0.1


def plain_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    rows = []
    for key, inside in members.items():
        below = [k for k in members if k[: len(key)] == key]
        leaves = [k for k in below if not any(len(x) == len(k) + 1 and x[:-1] == k for x in members)]
        rows.append((
            inside[0], len(key), members[key[:-1]][0] if key else None, len(inside),
            sum(len(k) == len(key) + 1 for k in below), len(leaves), sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k),
            hashlib.sha256(",".join(map(str, ends[key])).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [1, 3, 8])
def test_trie_equals_all_prefixes(spark, block):
    draw = random.Random(block)
    conversations = {0: []}
    for c in range(1, 60):  # made-up turns from a tiny choice, so that many beginnings agree
        base = conversations[draw.randrange(c)]
        conversations[c] = base[: draw.randint(0, len(base))] + [(draw.choice("ua"), "é" * draw.randint(0, 2)) for _ in range(draw.randint(0, 5))]
    rows = [(c, t, role or None, text or None, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.node_table(conversation_trie.prefix_trie(turns, ids, block))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r) for r in found.select(columns).collect()), key=str) == plain_trie(conversations)


def test_trie_of_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_trie.node_table(conversation_trie.prefix_trie(spark.createDataFrame([], schema))).collect() == []
    rows = [(1, 5, "u", "b"), (1, None, None, "a"), (1, 5, "u", "b"), (2, 1, "", "a"), (None, 1, "u", "x"), (2, 2, "u", "y" * 1_000_000)]
    trie = conversation_trie.prefix_trie(spark.createDataFrame(rows, schema))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in trie.nodes.collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 3, 1), (2, 2, 1)]


def test_whitening_equals_a_full_decomposition(spark):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(300, 12)) @ np.diag(np.linspace(3, 0.1, 12))
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 1), (903, [], 1)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x long"), components=5).collect()
    x = np.floor(64 * points).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    white = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([r.whitened for r in sorted(found, key=lambda r: (r.vec_id, r.component))]).reshape(300, 5)
    assert np.allclose(np.abs((got * white).mean(0)), 1, atol=1e-9)
    assert {r.vec_id: int(r.deviation) for r in found} == {i: int(d) for i, d in enumerate(((300 * x - x.sum(0)) ** 2).sum(1))}
    assert max(r.identity_error for r in found) < 1e-9


def test_whitening_without_variation(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 3.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in line) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]


def test_spectrum_slicing_numbers_equal_and_close_eigenvalues():
    draw = np.random.default_rng(4)
    for values in ([5, 5, 5, 2, 2, 1], [3, 3 - 1e-9, 3 - 2e-9, 1, 0, 0], [1e6, 1, 1e-3, 1e-3, 0, 0]):
        basis, _ = np.linalg.qr(draw.normal(size=(6, 6)))
        found, vectors = whitening.leading_eigenvectors(basis @ np.diag(values) @ basis.T, 6)
        assert np.allclose(found, [v for v in values if v], rtol=1e-9, atol=1e-9 * values[0])
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-9)
