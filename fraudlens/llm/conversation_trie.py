"""The prefix trie of conversations: which share their first turns, and what storing those once saves.

Conversations are cut into blocks of a fixed number of turns, and each block gets a digest of all
turns up to its end. Grouping by these digests settles most of the trie: where all conversations
that reach a block also agree on it, its turns are one chain of nodes with the same members.
Only blocks in which siblings diverge are refined turn by turn.

A node is known by its smallest member and its depth. That also makes sums over subtrees a matter of
grouping: every node is charged to its smallest member, and a node's subtree holds what its members are
charged with at its depth or below. No step goes through the trie level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.warehouse import shared_dir

#: A cell is a chain of nodes with the same members: its first and last depth and the digest of its last prefix.
CELL = ["first", "last", "h", "g"]


@dataclass
class Trie:
    """`nodes` has a row for each node, `ends` one for each conversation with the node it ends at.

    nodes: conv_id (smallest member), depth, parent_conv_id (NULL for the root), n_convs, n_children,
    n_leaves, saved_tokens. ends: conv_id, node_conv_id, depth.
    """

    nodes: DataFrame
    ends: DataFrame


def _digest(*parts: Column) -> list[Column]:
    """Two 64-bit hashes, together 128 bits."""
    return [F.xxhash64(*parts).alias("h"), F.xxhash64(F.lit("second"), *parts).alias("g")]


def _numbered(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), digest and length of every turn; text goes no further than this."""
    text, role = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col("role"), F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), F.length(text).alias("size"), *_digest(role, text))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "h", "g")
    return rows.withColumn("depth", F.row_number().over(order)).select("conv_id", "depth", "size", *_digest(F.col("depth"), F.col("h"), F.col("g")))


def _members(turns: DataFrame, block: int) -> DataFrame:
    """conv_id and cell of every conversation below the root, by blocks first and by turns where blocks diverge."""
    upto = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    # Turns are hashed together with their depth, so the XOR of their hashes stands for the sequence.
    blocks = (
        turns.groupBy("conv_id", "block").agg(F.max("depth").alias("last"), F.bit_xor("h").alias("dh"), F.bit_xor("g").alias("dg"))
        .withColumns({"h": F.bit_xor("dh").over(upto), "g": F.bit_xor("dg").over(upto)})
        .withColumns({"h0": F.col("h").bitwiseXOR(F.col("dh")), "g0": F.col("g").bitwiseXOR(F.col("dg"))}).drop("dh", "dg")
        .checkpoint()
    )
    one = lambda c: F.min(c) == F.max(c)
    siblings = blocks.groupBy("block", "h0", "g0").agg((one("h") & one("g") & one("last")).alias("agree"))
    judged = blocks.join(siblings, ["block", "h0", "g0"])
    whole = judged.where("agree").select("conv_id", (F.col("block") * block + 1).cast("int").alias("first"), "last", "h", "g")
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    split = (
        turns.join(judged.where("not agree").select("conv_id", "block", "h0", "g0"), ["conv_id", "block"])
        .select(
            "conv_id", F.col("depth").alias("first"), F.col("depth").alias("last"),
            F.bit_xor("h").over(inside).bitwiseXOR(F.col("h0")).alias("h"), F.bit_xor("g").over(inside).bitwiseXOR(F.col("g0")).alias("g"),
        )
    )
    return whole.union(split)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> Trie:
    """The trie of `turns` (conv_id, turn, role, text) by their sequences of (role, text).

    Turns are taken by `turn`, NULL first; of equal ones by role and then by a hash of the text. A NULL role or text counts as
    empty, repeated rows are turns each, and rows without a conv_id take no part. `conversations` (conv_id) may
    name further conversations without any turn, which end at the root. Without conversations there are no nodes.
    `saved_tokens` sums up, over the subtree, the length of each node's last text, in characters, times
    its members but one. Other columns may have any name.
    """
    shared_dir(turns.sparkSession)
    turns = _numbered(turns).withColumn("block", F.floor((F.col("depth") - 1) / block)).checkpoint()
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    lengths = ids.distinct().join(turns.groupBy("conv_id").agg(F.max("depth").alias("turns")), "conv_id", "left").fillna(0, ["turns"]).checkpoint()
    zero = F.lit(0)
    root = lengths.select("conv_id", zero.alias("first"), zero.alias("last"), zero.cast("long").alias("h"), zero.cast("long").alias("g"))
    members = root.union(_members(turns, block)).checkpoint()
    cells = members.groupBy(*CELL).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"))
    placed = members.join(cells, CELL).checkpoint()

    # Each cell's nodes, with the lengths of their last texts from the smallest member's turns.
    own = placed.where("conv_id = node").drop("node")
    texts = turns.select("conv_id", "depth", "size").union(lengths.select("conv_id", zero, zero))
    spread = own.withColumn("depth", F.explode(F.sequence("first", "last"))).join(texts, ["conv_id", "depth"])
    spread = spread.withColumn("saved", (F.col("n_convs") - 1) * F.col("size")).drop("size").checkpoint()

    # A conversation's first node of its own hangs below a node of another one.
    first = spread.groupBy("conv_id").agg(F.min("depth").alias("depth"))
    above = placed.select("conv_id", F.col("node").alias("parent"), (F.col("last") + 1).alias("depth"))
    parents = first.join(above, ["conv_id", "depth"])
    nodes = spread.join(parents, ["conv_id", "depth"], "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id"))
    ).drop("parent")
    children = (
        nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
        .agg(F.count("*").alias("n_children"))
    )
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).checkpoint()

    charged = nodes.groupBy("conv_id").agg(F.sum("saved").alias("total"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = members.join(charged, "conv_id").groupBy(*CELL).agg(F.sum("total").alias("total"), F.sum("leaves").alias("n_leaves"))
    higher = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    result = (
        nodes.withColumn("higher", F.coalesce(F.sum("saved").over(higher), zero)).join(below, CELL, "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
            F.coalesce("n_leaves", zero).alias("n_leaves"), (F.coalesce("total", zero) - F.col("higher")).alias("saved_tokens"),
        )
    )
    ends = placed.join(lengths.select("conv_id", F.col("turns").alias("last")), ["conv_id", "last"]).select(
        "conv_id", F.col("node").alias("node_conv_id"), F.col("last").cast("long").alias("depth")
    )
    return Trie(result, ends)


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each run of rows with one node, fed as the rows come, so that no list of ids is held."""
    node, digest = None, None

    def finished(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"conv_id": n[0], "depth": n[1], "ends_sha256": d.hexdigest()} for n, d in done],
            schema=pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]),
        )

    for batch in batches:
        done = []
        for key in zip(*(batch.column(c).to_pylist() for c in ("node_conv_id", "depth", "conv_id"))):
            if key[:2] == node:
                digest.update(b",%d" % key[2])
                continue
            if node is not None:
                done.append((node, digest))
            node, digest = key[:2], hashlib.sha256(b"%d" % key[2])
        yield finished(done)
    if node is not None:
        yield finished([(node, digest)])


def node_table(trie: Trie) -> DataFrame:
    """The nodes with `ends_sha256`, the SHA-256 of the ascending, comma-joined ids of the conversations that end there."""
    ends = trie.ends.select("node_conv_id", "depth", "conv_id").repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "conv_id")
    digests = ends.mapInArrow(_hash_runs, "conv_id long, depth long, ends_sha256 string")
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest()))
    )
