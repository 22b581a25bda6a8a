"""Near-duplicate texts by MinHash, with odd sketches to check candidates before their texts are compared.

A text is the set of its word shingles. Its MinHash samples are used twice. In bands, they bring together
the sets that are likely similar. Folded into an odd sketch, where every sample flips one bit, they
tell how similar two sets are: samples that agree cancel out in the XOR of the sketches, so the
bits left count the differences, and the fewer these are, the more exactly. Only sets that pass this are
compared in full, shingle by shingle.

No step lists all pairs of a group. Groups are searched outward from one member at a time, each
comparison against all members that nothing has reached yet, which gives the links that hold the group together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import text_runs
from fraudlens.operators.components import connected_components
from fraudlens.warehouse import scratch_path, shared_dir

#: Two sets of similarity 0.8 share all 5 samples of one of 48 bands but for a chance of 5 in a billion.
BAND_ROWS, BANDS = 5, 48
SAMPLES = BAND_ROWS * BANDS
SKETCH_BITS = 2048
DRAW = np.random.default_rng(0)
FACTORS, SALTS = DRAW.integers(0, 1 << 63, size=(2, SAMPLES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

PRINT = "id long, n_shingles long, bands array<long>, sketch binary"
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Hashes of a lower-cased text's distinct shingles, in order; one for fewer words, none without words."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, size = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    first, last = ends - size, ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last)))


def set_id(hashes: np.ndarray) -> int:
    """A 64-bit hash of a whole set; equal sets are one from here on."""
    return xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63)


def samples(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 2048):
        least = np.minimum(least, (hashes[at : at + 2048, None] * FACTORS + SALTS).min(0))
    return least


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """A bit for each position that an odd number of samples fall on."""
    place = ((least ^ SALTS) * FACTORS) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    return np.packbits(np.bincount(place.astype(np.int64), minlength=SKETCH_BITS) & 1)


def estimate(differing: np.ndarray) -> np.ndarray:
    """The similarity of two sets whose sketches differ in so many bits."""
    share = np.minimum(2 * differing / SKETCH_BITS, 1 - 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log1p(-share)


def outward(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of `count` items that connect all that `near` does; it tells which of some items are near one.

    Each item is paired with the one from which its group was first reached, which makes groups of items short to follow.
    """
    left, pairs = np.arange(count), []
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            one = reached.pop()
            close = near(one, left)
            pairs += [(start, x) for x in left[close]]
            reached += left[close].tolist()
            left = left[~close]
    return pairs


def _as_links(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.Table:
    at = np.array(links, np.int64).reshape(-1, 2)
    return pa.table([ids[at[:, 0]], ids[at[:, 1]]], schema=LINKS)


def sketch_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between sets whose sketches allow a similarity of `percent`, six standard errors given."""
    s = percent / 100
    least = s - 6 * (s * (1 - s) / SAMPLES) ** 0.5

    def search(group: pa.Table) -> pa.Table:
        ids, at = np.unique(group.column("id").to_numpy(), return_index=True)
        sketches = np.frombuffer(b"".join(group.column("data").take(at).to_pylist()), np.uint64).reshape(len(ids), -1)

        def near(one: int, left: np.ndarray) -> np.ndarray:
            return estimate(np.bitwise_count(sketches[left] ^ sketches[one]).sum(1, dtype=np.int64)) >= least

        return _as_links(ids, outward(len(ids), near))

    return search


def text_links(percent: int, shingle: int) -> Callable[[pa.Table], pa.Table]:
    """Links between texts whose full sets have `percent` of their shingles in common."""

    def search(group: pa.Table) -> pa.Table:
        sets = {}
        for text in group.column("data"):
            hashes = shingle_set((text.as_py() or "").encode().translate(LOWER.tobytes()), shingle)
            sets[set_id(hashes)] = hashes
        ids, size = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()])
        kinds, element = np.unique(np.concatenate(list(sets.values())), return_inverse=True)
        owner, start = np.repeat(np.arange(len(ids)), size), np.cumsum(size) - size

        def near(one: int, left: np.ndarray) -> np.ndarray:
            mine = np.zeros(len(kinds), bool)
            mine[element[start[one] : start[one] + size[one]]] = True
            common = np.bincount(owner[mine[element]], minlength=len(ids))[left]
            return 100 * common >= percent * (size[left] + size[one] - common)

        return _as_links(ids, outward(len(ids), near))

    return search


def group_links(members: DataFrame, search: Callable[[pa.Table], pa.Table], limit: int, hubs: int = 16) -> tuple[DataFrame, DataFrame | None]:
    """Links (a, b) that connect, inside each `group`, all that `search` would link.

    The first table has the links of groups searched whole, where every member is linked straight to the `a` of its
    component; the second those of larger groups, if there are any.

    `members` has group, id, weight and data; `search` gets rows of one group. A group heavier than `limit` is
    dealt into parts, which share a few members, the hubs, so that what is alike mostly ends up connected. What
    is then left outside the group's largest component is searched once more, against every part.
    """
    shares = F.least(F.ceil(F.sum("weight") / limit), F.count("*")).cast("int")
    members = members.join(members.groupBy("group").agg(shares.alias("parts")), "group").checkpoint()
    run = lambda rows, by: rows.groupBy(*by).applyInArrow(search, "a long, b long")
    links = run(members.where("parts = 1").select("group", "id", "data"), ["group"])
    large = members.where("parts > 1")
    if large.isEmpty():
        return links, None

    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    columns = ["group", "part", "id", "data"]
    dealt = large.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    first = Window.partitionBy("group").orderBy(F.xxhash64("id", F.lit(1)))
    shared = large.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= hubs).withColumn("part", every)
    inside = run(dealt.select(columns).union(shared.select(columns)), ["group", "part"]).checkpoint()

    found = large.select("group", "id").join(connected_components(inside), F.col("id") == F.col("node"), "left")
    found = found.select("group", "id", F.coalesce("component", "id").alias("component")).checkpoint()
    largest = found.groupBy("group", "component").count().groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("component"))
    outside = found.join(largest, ["group", "component"], "left_anti").select("group", "id")
    rest = large.join(outside, ["group", "id"]).checkpoint()
    blocks = rest.groupBy("group").agg(shares.alias("blocks")).checkpoint()
    asked = rest.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), "blocks").cast("int")).withColumn("part", every)
    against = dealt.join(blocks, "group").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    across = run(asked.select("block", *columns).union(against.select("block", *columns)), ["group", "part", "block"])
    return links, inside.union(across)


def _prints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, a hash of the text, and what is known of its set; without words, `id` is NULL."""

    @F.arrow_udf(PRINT)
    def fingerprint(texts: pa.Array) -> pa.Array:
        rows = []
        for _, data, offsets in text_runs(texts):
            raw = LOWER[data].tobytes()
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                hashes = shingle_set(raw[a:b], shingle)
                if not len(hashes):
                    rows.append({"id": None, "n_shingles": 0, "bands": [], "sketch": b""})
                    continue
                least = samples(hashes)
                bands = [xxhash.xxh64_intdigest(band.tobytes()) - (1 << 63) for band in least.reshape(BANDS, BAND_ROWS)]
                rows.append({"id": set_id(hashes), "n_shingles": len(hashes), "bands": bands, "sketch": odd_sketch(least).tobytes()})
        kind = pa.struct([("id", pa.int64()), ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])
        return pa.array(rows, kind)

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text").alias("found")).select("doc_id", "text_hash", "found.*")


def minhash_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, members: int = 8192, shingles: int = 2_000_000) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs` (doc_id, text).

    Texts are linked when the sets of their shingles of `shingle` words, A-Z in lower case, have at least `percent` per cent of
    their union in common. Words end at spaces and at the controls from tab to carriage return; fewer
    words than a shingle are one. `component_id` is the smallest doc_id that links lead to, the row's own included, and `kept` marks
    the row that has it. Texts that are NULL or without words are linked with nothing. Every row comes back once, repeated ones
    too; an empty table gives none. Other columns may have any name.

    Groups of candidates with over `members` members, or over `shingles` shingles in all, are spread over tasks.
    """
    shared_dir(docs.sparkSession)
    path = scratch_path(docs.sparkSession, "prints")
    _prints(docs, shingle).write.parquet(path)  # a checkpoint would hash every text twice
    prints = docs.sparkSession.read.parquet(path)
    sets = prints.where("id is not null").dropDuplicates(["id"]).checkpoint()

    # Joins with a row for each set are merged: as broadcasts, their many small tables would crowd the Spark driver's memory.
    # Of buckets with the same members, one is enough.
    placed = sets.select("id", F.posexplode("bands").alias("band", "key"))
    buckets = placed.groupBy("band", "key").agg(
        F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"), F.bit_xor("id").alias("all")
    ).where("n > 1")
    chosen = buckets.groupBy("n", "low", "high", "all").agg(F.min(F.struct("band", "key")).alias("group"))
    crowded = placed.join(chosen.select("group", "group.band", "group.key").hint("merge"), ["band", "key"]).select("group", "id")
    candidates, more = group_links(
        crowded.join(sets.select("id", F.col("sketch").alias("data")).hint("merge"), "id").select("group", "id", F.lit(1).alias("weight"), "data"),
        sketch_links(percent), members,
    )

    alike = connected_components(candidates if more is None else candidates.union(more)).select(F.col("node").alias("id"), F.col("component").alias("group"))
    wanted = sets.join(alike, "id").select("group", "id", "n_shingles", F.col("doc_id").alias("from"), "text_hash")
    texts = docs.select("doc_id", F.col("text").alias("data"), F.xxhash64("text").alias("text_hash"))
    compared = wanted.hint("merge").join(texts, (texts["text_hash"] == wanted["text_hash"]) & texts["doc_id"].eqNullSafe(wanted["from"]))
    whole, split = group_links(compared.select("group", "id", F.col("n_shingles").alias("weight"), "data"), text_links(percent, shingle), shingles)

    # Groups don't overlap here, so those searched whole are settled.
    components = whole.select(F.col("b").alias("node"), F.col("a").alias("component"))
    if split is not None:
        components = components.union(connected_components(split))
    smallest = prints.where("id is not null").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
    grouped = smallest.join(components, F.col("id") == F.col("node"), "left").select(
        "id", "doc_id", F.coalesce("component", "id").alias("component")
    ).checkpoint()
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(first, "component").select("id", "component_id")
    component = F.when(F.col("id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return prints.join(found.hint("merge"), "id", "left").select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
