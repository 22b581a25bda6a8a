"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; texts are linked when theirs differ in at most `distance` bits. To
find those pairs without comparing all, each bit position gets a random vector of distance + 1
bits. Every non-zero vector v makes a table that keeps the positions whose vector has an odd overlap with v.
For any `distance` positions some v has an even overlap with all their vectors, so of the
2^(distance + 1) - 1 tables, at least one keeps none of the bits in which a close pair
differs, and the pair meets there for certain.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fraudlens.llm.common import free_name, row_hash, text_runs
from fraudlens.operators.components import connected_components
from fraudlens.warehouse import shared_dir

BITS = 64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def fingerprint(words: list[bytes], shingle: int) -> int:
    """The bits set in over half of the shingles' hashes; 0 for no words."""
    if not words:
        return 0
    joined, size = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    first, last = (ends - size), ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 100_000):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """The 64-bit fingerprint of a whole text's shingles of `shingle` words, as a signed long.

    A-Z count as a-z; words end at spaces and at the controls from tab to carriage return; repeated
    shingles count each time. A text with fewer words is one shingle; without words, or NULL, it is 0.
    """

    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, offsets in text_runs(texts):
            raw = LOWER[data].tobytes()
            found += [fingerprint(raw[a:b].split(), shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return pa.array(np.array(found, np.uint64).astype(np.int64))

    return fingerprints(text)


def covering_masks(distance: int) -> list[int]:
    """The masks of the tables, as signed 64-bit numbers."""
    draw = random.Random(0)
    vectors = [draw.randrange(1, 1 << (distance + 1)) for _ in range(BITS)]
    masks = (sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() & 1) for v in range(1, 1 << (distance + 1)))
    return [m - (1 << BITS if m >> (BITS - 1) else 0) for m in masks]


def spanning_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within `distance` connect, one fewer than each group has members."""
    left, links = members.view(np.uint64), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                links += [(int(one.view(np.int64)), int(x)) for x in left[near].view(np.int64)]
                reached += list(left[near])
                left = left[~near]
    return links


def close_links(prints: DataFrame, distance: int, bucket: int = 8192) -> DataFrame:
    """Links (a, b) that connect all distinct values of `prints.fingerprint` within `distance` bits.

    Tables' buckets are first only counted, with their smallest and largest member, which settles
    those of two. Larger ones, up to `bucket` members, are searched each in one task. The
    members of still larger ones are linked by way of points halfway instead: two fingerprints
    within distance d have a point at most d/2 bits, rounded up, from one and d/2 from the
    other, so all who reach a point are linked to its smallest reacher within d/2 after an exact check.
    """
    tables = F.explode(F.array(*(F.struct(F.lit(i).alias("t"), F.lit(m).alias("m")) for i, m in enumerate(covering_masks(distance)))))
    placed = (
        prints.select("fingerprint", tables.alias("x"))
        .select("fingerprint", F.col("x.t").alias("t"), F.col("fingerprint").bitwiseAND(F.col("x.m")).alias("key"))
    )
    buckets = (
        placed.groupBy("t", "key")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .where("n > 1").checkpoint()
    )
    pairs = buckets.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")
    crowded = placed.join(buckets.where("n > 2").select("t", "key", "n"), ["t", "key"])

    def search(group: pa.Table) -> pa.Table:
        members = group.column("fingerprint").to_numpy()
        return pa.Table.from_pylist(
            [{"a": a, "b": b} for a, b in spanning_links(members, distance)], schema=pa.schema([("a", pa.int64()), ("b", pa.int64())])
        )

    searched = crowded.where(F.col("n") <= bucket).groupBy("t", "key").applyInArrow(search, "a long, b long")
    huge = crowded.where(F.col("n") > bucket).select("fingerprint").distinct()
    return pairs.union(searched).union(halfway_links(huge, distance)).distinct()


def halfway_links(prints: DataFrame, distance: int) -> DataFrame:
    """The same links by equality alone, at a cost in proportion to the rows however close they lie.

    Every fingerprint reaches all points up to distance // 2 bits away. For an even distance, two
    that reach the same point are within it, and two within it reach a common point. An odd one
    adds a bit of reach on one side: `near` reaches less far than `far`.
    """
    def reach(bits: int) -> Column:
        flips = F.array(F.lit(0).cast("long"))
        one = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
        for _ in range(bits):
            flips = F.array_distinct(F.flatten(F.transform(flips, lambda f: F.concat(F.array(f), F.transform(one, lambda o: f.bitwiseXOR(o))))))
        return flips

    def points(bits: int) -> DataFrame:
        return prints.select("fingerprint", F.explode(reach(bits)).alias("flip")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
        )

    near = points(distance // 2)
    hub = near.groupBy("point").agg(F.min("fingerprint").alias("hub"))
    far = near if distance % 2 == 0 else points(distance // 2 + 1)
    return far.join(hub, "point").where("fingerprint != hub").select(F.col("hub").alias("a"), F.col("fingerprint").alias("b")).distinct()


def group_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """For each distinct `fingerprint` of `prints`: its `component`, one of the fingerprints that links lead to."""
    distinct = prints.select("fingerprint").distinct().checkpoint()
    linked = connected_components(close_links(distinct, distance))
    return distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of `docs`.

    `component_id` is the smallest doc_id that links lead to, the row's own included; only if all
    are NULL is it NULL. Equal texts share a fingerprint and so a component, as do all texts without words.
    Only distinct fingerprints are searched, so copies cost nothing; every row comes back once.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = smallest.join(group_fingerprints(prints, distance), "fingerprint").checkpoint()
    first = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = groups.join(first, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """`docs` with one row of each group of near duplicates, and all its columns.

    The row with the group's smallest doc_id stays (a NULL comes last); rows that share it are
    told apart by a hash of all columns, and of wholly equal rows one stays.
    """
    shared_dir(docs.sparkSession)
    row = free_name(docs, "row_hash")
    marked = docs.withColumn(row, row_hash(docs))
    prints = marked.select("doc_id", F.col(row).alias("row"), simhash(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    best = lambda: F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    kept = (
        prints.groupBy("fingerprint").agg(best().alias("best")).select("fingerprint", "best.doc_id", "best.row")
        .join(group_fingerprints(prints, distance), "fingerprint")
        .groupBy("component").agg(best().alias("best")).select(F.col("best.row").alias(row))
    )
    nth = free_name(marked, "nth")
    return (
        marked.join(kept, row, "left_semi")
        .withColumn(nth, F.row_number().over(Window.partitionBy(row).orderBy(row)))
        .where(F.col(nth) == 1).drop(row, nth)
    )
