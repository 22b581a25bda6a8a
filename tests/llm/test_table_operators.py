"""Near duplicates, mixing, searches, URL filtering and the pipeline, against brute force.

All rows are made up for the tests, apart from the given small tables.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fraudlens.llm import mix, neighbours, simhash, topk, urls
from fraudlens.llm.common import read
from fraudlens.operators.components import connected_components
from tests.conftest import sf_dir


def union_find(nodes, links):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (201, 202), (202, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = union_find(found, [link for link in links if link[0] != 200])
    assert Counter(Counter(found.values()).values()) == Counter(Counter(want.values()).values())
    assert len({(found[n], want[n]) for n in found}) == len(set(want.values()))


def test_size_estimates_do_not_grow_with_the_rounds_of_a_search(spark):
    found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long"))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 64


def slow_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "One", "one", "a b c d e", "A\tb c  d E\x1c", "é É"]
    for _ in range(20):
        words = [draw.choice("abcdefghij") * draw.randrange(1, 5) for _ in range(400)]
        texts += [" ".join(words), " ".join([*words[:-1], "new"]), " ".join([*words[:200], "mid", *words[200:]])]
    docs = spark.createDataFrame([(i * 7 % 101, t) for i, t in enumerate(texts)] + [(0, None), (None, "one")], "doc_id long, text string")
    prints = {(r.doc_id, slow_fingerprint(r.text)) for r in docs.collect()}
    distinct = {p for _, p in prints}
    group = union_find(distinct, [(a, b) for a in distinct for b in distinct if a < b and (a ^ b).bit_count() <= 4])
    first = {}
    for doc_id, p in prints:
        if doc_id is not None:
            first[group[p]] = min(doc_id, first.get(group[p], doc_id))
    found = simhash.near_duplicates(docs)
    assert found.count() == docs.count()
    assert {tuple(r) for r in found.collect()} == {(d, f"{p:016x}", first[group[p]]) for d, p in prints}
    kept = simhash.drop_near_duplicates(docs.withColumn("row_hash", F.lit(1)).withColumn("nth", F.lit(2)))
    assert kept.columns == ["doc_id", "text", "row_hash", "nth"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first.values()))


@pytest.mark.parametrize("distance, bucket", [(4, 8192), (4, 2), (3, 2)])
def test_links_connect_what_is_close(spark, distance, bucket):
    draw = random.Random(distance)
    centres = [draw.getrandbits(63) for _ in range(6)]
    values = sorted({c ^ sum(1 << b for b in draw.sample(range(63), draw.randrange(6))) for c in centres for _ in range(25)})
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance, bucket)
    found = union_find(values, [(r.a, r.b) for r in links.collect()])
    assert found == union_find(values, [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= distance])


@pytest.mark.parametrize("sf", ["0.01", None])
def test_mix_meets_its_targets(spark, sf):
    root = sf_dir(sf) if sf else sf_dir("0.01").replace("sf0.01", "odd")
    docs = read(spark, root, "documents")
    rows = mix.Mix(docs).word_counts().toPandas()
    assert len(rows) == docs.count() and (rows["taken"] <= 2 * rows["size"]).all()
    by = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by["taken"] / by["target"] - 1) < 0.02).all() and abs(by["target"].sum() / by["size"].sum() - 1.5) < 1e-9
    # Shares follow the weights where a source's limit doesn't hold them.
    weight = np.array([5.0, 2, 1] * 7)[: len(by)]
    free = by["target"].to_numpy() < 1.999 * by["size"].to_numpy()
    level = by["target"].to_numpy()[free] / weight[free]
    assert np.allclose(level, level[0]) and (by["target"].to_numpy()[~free] <= level[0] * weight[~free] * 1.001).all()
    again = mix.Mix(docs.repartition(5)).word_counts().toPandas()
    assert Counter(map(tuple, rows.fillna("").to_numpy())) == Counter(map(tuple, again.fillna("").to_numpy()))


def test_mixed_documents_hold_the_counted_words(spark):
    docs = spark.createDataFrame(
        [(i, f" w{i}\n" + " ".join(f"w{i}.{j}" for j in range(i)), "ab"[i % 2], i) for i in range(40)] + [(39, " w39\n" + "w39.0 " * 20, "b", 1)] * 3 + [(50, None, None, 1), (51, "", "a", 1), (51, "", "a", 1)],
        "doc_id long, text string, source string, block int",
    )
    rules = mix.MixRules(block_words=7)
    counts = Counter()
    for r in mix.Mix(docs, rules).word_counts().collect():
        counts[r.doc_id] += r.taken
    mixed = mix.Mix(docs, rules).documents()
    assert mixed.columns == docs.columns
    words = Counter(w for r in mixed.collect() for w in r.text.split())
    taken = Counter()
    for w, n in words.items():
        taken[int(w[1:].split(".")[0])] += n
    assert {d: n for d, n in counts.items() if n} == dict(taken)
    assert mix.Mix(docs, rules).documents(shard="part of").columns == [*docs.columns, "part of"]
    assert mix.Mix(docs.limit(0)).word_counts().count() == 0 and mix.Mix(docs.limit(0)).documents().count() == 0


def test_a_row_with_half_of_all_copies_is_spread(spark):
    docs = spark.range(6000).selectExpr("if(id < 3000, -1, id) doc_id", "if(id < 3000, 'same old text', concat('w', id, ' of ', id)) text", "'a' source")
    planned = mix.Mix(docs, mix.MixRules(block_words=10))
    tasks = planned.rows.where("doc_id = -1").groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 3000 and planned.rows.groupBy("key", "batch").count().agg(F.max("count")).first()[0] == 1000
    assert planned.rows.select("start").distinct().count() == 6000 and planned.rows.agg(F.max("start")).first()[0] == 3 * 5999
    counts = planned.word_counts().groupBy((F.col("doc_id") < 0).alias("same")).agg(F.sum("taken").alias("n")).collect()
    mixed = planned.documents().groupBy((F.col("doc_id") < 0).alias("same")).agg(F.sum(mix.word_count(F.col("text"))).alias("n")).collect()
    assert set(map(tuple, counts)) == set(map(tuple, mixed)) and len(counts) == 2


def test_mixed_documents_are_written_in_their_shards(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"w{i} " * 30, "ab"[i % 2]) for i in range(200)], "doc_id long, text string, source string")
    mixed = mix.Mix(docs, mix.MixRules(block_words=30, shard_blocks=50))
    want = Counter((r.part, r.doc_id, r.text) for r in mixed.documents(shard="part").collect())
    mixed.documents().write.parquet(str(tmp_path / "mix"))
    files = {}
    for r in spark.read.parquet(str(tmp_path / "mix")).withColumn("file", F.input_file_name()).collect():
        files.setdefault(r.file, Counter())[r.doc_id, r.text] += 1
    shards = {}
    for (part, *row), n in want.items():
        shards.setdefault(part, Counter())[tuple(row)] = n
    assert len(shards) == 6 and [files[f] for f in sorted(files)] == [shards[s] for s in sorted(shards)]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutations(spark, size):
    moved = spark.range(size).select("id", mix.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(9)).alias("to")).toPandas()
    assert sorted(moved["to"]) == list(range(size))
    assert size < 97 or (moved["to"] == moved["id"]).mean() < 0.1


def vectors(spark, n=600, seed=0):
    draw = np.random.default_rng(seed)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(n, 12)))]
    rows += [(n + i, rows[20][1]) for i in range(30)]  # copies tie
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0]), (905, []), (None, rows[0][1])]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def brute(rows, every, k, weights):
    found = {}
    for q, v in rows:
        if q % every == 0:
            scored = [(float(np.dot(weights(v), weights(w))), i) for i, w in rows if i != q]
            found[q] = [i for _, i in sorted(scored, key=lambda x: (-round(x[0], 9), x[1]))[:k]]
    return found


def ranked(found):
    rows = found.orderBy("query_id", "rank").collect()
    assert all(r.rank >= 1 for r in rows)
    out = {}
    for r in rows:
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_top_inner_products_are_exact(spark):
    rows, table = vectors(spark)
    found = topk.top_inner_products(table, table.where("vec_id % 20 = 0"), k=10, part=200, block=16)
    assert ranked(found) == brute(rows, 20, 10, lambda v: np.floor(np.array(v) * 1024))


def test_blocks_are_pruned():
    rows = np.repeat(np.eye(8) * 100, 32, axis=0)
    scores, work = topk.search_blocks(rows[:1], np.array([-1]), rows, np.arange(len(rows)), 5, 32)
    assert work == 1 and (scores > -np.inf).sum() == 32


def test_neighbours_found(spark):
    rows, table = vectors(spark)
    want = brute(rows, 20, 20, np.array)
    every = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), recall=1.0, part=100)
    assert np.mean([len(set(ranked(every)[q]) & set(w)) / 20 for q, w in want.items()]) > 0.98
    most = ranked(neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")))
    assert np.mean([len(set(most[q]) & set(w)) / 20 for q, w in want.items()]) > 0.9
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_only_visited_cells_are_scored():
    draw = np.random.default_rng(4)
    shares = []
    for size in (1_000, 16_000):
        points = np.repeat(draw.normal(size=(size // 50, 8)) * 3, 50, axis=0) + draw.normal(size=(size, 8)) * 0.1
        index = neighbours.fit(points, round(2 * size**0.25), 20, 0.97)
        cells = index.cells(points)
        index.rows = np.bincount(cells, minlength=len(index.first) * len(index.second))
        scored = 0
        for query in points[::200]:
            seen = index.visited(query)
            for i in np.flatnonzero(seen):
                near = cells // len(index.second) == i
                scores = neighbours.visited_scores(query[None], seen[i : i + 1], points[near], cells[near] % len(index.second))
                scored += np.isfinite(scores).sum()
        shares.append(scored / len(points[::200]) / size)
        assert shares[-1] < index.share + 0.1
    assert shares[0] < 0.2 and shares[1] < 0.7 * shares[0]


def test_the_walk_is_in_order():
    draw = np.random.default_rng(1)
    index = neighbours.MultiIndex(draw.normal(size=(5, 3)), draw.normal(size=(7, 4)))
    query = draw.normal(size=7)
    sums = [index.first[i] @ query[:3] + index.second[j] @ query[3:] for i, j in index.walk(query)]
    assert len(sums) == 35 and (np.diff(sums) <= 1e-12).all()


def test_url_rules_and_templates(spark):
    rules = [urls.UrlRule("com/", "allow"), urls.UrlRule("a.com/en/", "block"), urls.UrlRule("net/es/", "block")]
    given = {
        "http://A.com/en/1?x": ("a.com", "/en/1", "a.com/en/", "block"),
        "http://b.a.com/en/": ("b.a.com", "/en/", "a.com/en/", "block"),
        "http://ba.com/en/1": ("ba.com", "/en/1", "com/", "allow"),
        "x://com": ("com", "", None, "allow"),
        "http://com#/en": ("com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
    }
    pages = [(i, u) for i, u in enumerate(given)]
    # On this host pages 0-99 of a section are blocked through one spelling of it, and the rest look the same.
    pages += [(100 + i, f"http://h.net/es/{i}") for i in range(50)] + [(200 + i, f"http://h.net/de/{i}") for i in range(50)]
    found = {r.page_id: r for r in urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    for i, want in enumerate(given.values()):
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == want
    assert {found[i].template for i in range(200, 250)} == {"/de/*"} and found[200].verdict == "allow"
    assert found[100].verdict == "block" and len(found) == len(pages)


def test_rejected_templates_block_unlabelled_pages(spark):
    rules = [urls.UrlRule("net/shop/a", "block")]
    pages = [(i, f"http://h.net/shop/{'a' if i < 45 else 'b'}{i}") for i in range(50)]
    found = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()
    assert {r.verdict for r in found} == {"block"} and sum(r.rule is None for r in found) == 5


@pytest.mark.parametrize("sections, blocked, pages", [(30, 2, 100), (30, 16, 10), (300, 2, 4)])
def test_blocked_sections_leave_the_others_allowed(spark, sections, blocked, pages):
    rules = [urls.UrlRule(f"net/s{s}/", "block") for s in range(blocked)]
    rows = [(s, f"http://h.net/s{s}/{i}") for s in range(sections) for i in range(pages)]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert len(found) == len(rows) and all(r.verdict == ("block" if r.page_id < blocked else "allow") for r in found)


def test_few_blocked_pages_leave_their_section_allowed(spark):
    rules = [urls.UrlRule("net/shop/a", "block")]
    rows = [(i, f"http://h.net/shop/{'a' if i < 10 else 'b'}{i}") for i in range(100)]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(10))


def test_pipeline_keeps_clean_documents(spark):
    root = sf_dir()
    docs, kept = read(spark, root, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns
        kept[name] = out.count()
    assert kept["language ID"] == docs.count() and 700 < kept["quality classifier"] < 900 < kept["SimHash near-dedup"]
    tokens = corpus_pipeline.run(spark, root)
    assert tokens.count() > 500 and tokens.where("not decodes_back").count() == 0
