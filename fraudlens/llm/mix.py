"""Mixing a corpus's sources to target weights.

Each source's words form one stream, packed into blocks of a fixed number of words. A source's
share of the mix is a number of slots; every slot draws its output shard at random, so the
sources' counts in each shard are multinomial while their totals are the targets. A slot's
index goes through a pseudorandom permutation of its source's blocks, once around before
any block is taken again, and the block with the resulting index is joined to it.

Only built-in DataFrame functions are used. Streams are numbered in two steps, over hashed
parts of a source and within each, so a source with most of the rows is never in one task. Equal
rows are numbered as one run of words and then dealt out again, so neither is a row with most of the copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import WORD, broadcast_if_small, free_name, row_hash
from fraudlens.warehouse import shared_dir

SPACED_WORD = r"[\x20\x09-\x0D]*" + WORD

#: Copies of a row that one task handles together.
COPIES = 1000


@dataclass(frozen=True)
class MixRules:
    """`weights` repeat over the sources in code point order, NULL last; the mix has `share` times
    all words, and takes no source more than `passes` times. `block_words` is the blocks' length;
    unset, it is such that an average source has 1,000 blocks, and 2,048 at most."""

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    passes: int = 2
    block_words: int | None = None
    shard_blocks: int = 4096
    seed: int = 0


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, rules: MixRules) -> DataFrame:
    """`sizes` (source, source_size) with each source's number, weight and target in words.

    Shares in proportion to the weights are filled up like vessels under one water level: sources
    that would go beyond their limit stop there, and the level rises for the others.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    full_first = Window.orderBy("full_at", "number")
    return (
        sizes.withColumn("number", F.row_number().over(named) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, rules.weights)), F.col("number") % len(rules.weights) + 1))
        .withColumn("limit", F.col("source_size") * float(rules.passes))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(Window.partitionBy()) * rules.share)
        .withColumn("filled", F.sum("limit").over(full_first) - F.col("limit"))
        .withColumn("level", (F.col("wanted") - F.col("filled")) / F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "number", "level"))).over(Window.partitionBy())["level"])
        .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit"))
        .select("source", "source_size", "number", "weight", "target")
    )


def permuted(index: Column, size: Column, key: Column, rounds: int = 24) -> Column:
    """`index` moved by a pseudorandom permutation of 0 to `size` - 1 that `key` chooses.

    Swap-or-not: in each round every index has a partner, and a hash of the larger of the two
    decides for both whether they change places. That is a permutation for any size.
    """
    def step(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - at, size)
        return F.when(F.pmod(F.xxhash64(key, turn, F.greatest(at, partner)), F.lit(2)) == 1, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), index, step)


def draw_slots(targets: DataFrame, block_words: int, rules: MixRules) -> DataFrame:
    """The mix's slots: `number` of the source, `block` taken, and the output `shard`.

    A source has as many slots as its target has blocks of its average length.
    """
    step = 100_000
    slots = F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    sized = targets.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words)).withColumn("slots", slots).where("slots > 0")
    shards = F.greatest(F.lit(1), F.ceil(F.col("wanted") / rules.shard_blocks))
    return (
        sized.withColumn("wanted", F.sum("slots").over(Window.partitionBy()))
        .select("number", "blocks", "slots", shards.alias("shards"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(step).cast("long"))).alias("first"))
        .repartition("number", "first")
        .select("number", "blocks", "shards", F.explode(F.sequence("first", F.least(F.col("first") + step, "slots") - 1)).alias("slot"))
        .select(
            "number",
            permuted(F.pmod("slot", "blocks"), F.col("blocks"), F.xxhash64(F.lit(rules.seed), "number", F.floor(F.col("slot") / F.col("blocks")))).alias("block"),
            F.pmod(F.xxhash64(F.lit(rules.seed), F.lit("shard"), "number", "slot"), "shards").alias("shard"),
        )
    )


class Mix:
    """A planned mix of `docs`, which need `doc_id`, `text` and `source`.

    Every input row counts, repeated ones too; a NULL text has no words. An empty table gives an
    empty mix. Other columns may have any name.

    The plan is made on sizes alone. A row goes by two hashes of all its columns, 128 bits, so that
    its text moves once, to meet the words that the mix takes of it.
    """

    def __init__(self, docs: DataFrame, rules: MixRules = MixRules()):
        shared_dir(docs.sparkSession)
        self.docs, self.rules = docs, rules
        rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *self._keys()).checkpoint()
        sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
        self.targets = source_targets(sizes.select("source", "source_size"), rules).checkpoint()
        total = sizes.agg(F.sum("source_size").alias("words"), F.count("*").alias("sources"), F.sum("n").alias("rows")).first()
        self.block_words = rules.block_words or max(1, min(2048, (total.words or 0) // (1000 * max(total.sources, 1))))
        self.slots = draw_slots(self.targets, self.block_words, rules)
        self.rows = self._stream(rows, parts=1 + (total.rows or 0) // 2000)

    def _keys(self) -> list[Column]:
        return [row_hash(self.docs).alias("key"), row_hash(self.docs, F.lit(1)).alias("key2")]

    def _stream(self, rows: DataFrame, parts: int) -> DataFrame:
        """`rows` with their source's columns and `start`, the number of words before them in its stream.

        `batch` tells apart the copies of a row that has more than a task should handle.
        """
        rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
        key = lambda c: F.struct(c.isNull(), F.coalesce(c, F.lit("")))
        targets = broadcast_if_small(self.targets.withColumnRenamed("source", "named"), 100_000)
        rows = rows.join(targets, key(F.col("source")) == key(F.col("named"))).drop("named").withColumn("part", F.pmod("key", F.lit(parts)))
        before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        lengths = (
            rows.groupBy("number", "part").agg(F.sum(F.col("size") * F.col("copies")).alias("part_size"))
            .select("number", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start")).checkpoint()
        )
        inside = Window.partitionBy("number", "part").orderBy("key", "key2").rowsBetween(Window.unboundedPreceding, 0)
        run = F.col("size") * F.col("copies")
        batches = F.sequence(F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / COPIES))
        copies = F.sequence(F.col("batch") * COPIES, F.least((F.col("batch") + 1) * COPIES, "copies") - 1)
        return (
            rows.withColumn("upto", F.sum(run).over(inside))
            .join(broadcast_if_small(lengths, 200_000), ["number", "part"])
            .withColumn("run_start", F.col("part_start") + F.col("upto") - run)
            .withColumn("batch", F.explode(batches)).repartition("key", "batch").withColumn("copy", F.explode(copies))
            .withColumn("start", F.col("run_start") + F.col("copy") * F.col("size"))
            .drop("part", "part_start", "upto", "run_start", "copy")
        )

    def _parts(self) -> DataFrame:
        """A row for each block that a row with words reaches into, with its words from `first` up to `end`."""
        at = lambda word: F.floor(word / self.block_words)
        edge = F.col("block") * self.block_words - F.col("start")
        return (
            self.rows.where("size > 0")
            .withColumn("block", F.explode(F.sequence(at(F.col("start")), at(F.col("start") + F.col("size") - 1))))
            .withColumn("first", F.greatest(edge, F.lit(0)).cast("int")).withColumn("end", F.least(edge + self.block_words, "size").cast("int"))
        )

    def word_counts(self) -> DataFrame:
        """Per input row: doc_id, source, size, source_size, target, and `taken`, the words the mix takes of it."""
        shown = ("doc_id", "source", "size", "source_size", "target")
        times = self.slots.groupBy("number", "block").agg(F.count("*").alias("times"))
        taken = (
            self._parts().join(broadcast_if_small(times.checkpoint(), 200_000), ["number", "block"], "left")
            .groupBy(*shown, "number", "start")
            .agg(F.sum((F.col("end") - F.col("first")) * F.coalesce("times", F.lit(0))).alias("taken"))
        )
        empty = self.rows.where("size = 0").select(*shown, F.lit(0).cast("long").alias("taken"))
        return taken.select(*shown, "taken").union(empty)

    def _with_texts(self, taken: DataFrame) -> DataFrame:
        """`taken` with the input row that each entry is of, as `row`.

        Equal rows have an entry each in `taken`, so just one of them brings the text: one for all, or one for each batch
        of a row with many copies.
        """
        texts = self.docs.select(F.struct(*(F.col(f"`{c}`") for c in self.docs.columns)).alias("row"), *self._keys())
        once = lambda rows: rows.dropDuplicates(["key", "key2"])
        many = self.rows.where(F.col("copies") > COPIES).groupBy("key", "key2").agg(F.max("batch").alias("last")).checkpoint()
        if many.isEmpty():
            return once(texts).join(taken, ["key", "key2"])
        many = broadcast_if_small(many, 200_000)
        few = once(texts.join(many, ["key", "key2"], "left_anti")).join(taken.where(F.col("copies") <= COPIES), ["key", "key2"])
        batches = once(texts.join(many, ["key", "key2"])).withColumn("batch", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
        return few.unionByName(batches.drop("last").join(taken.where(F.col("copies") > COPIES), ["key", "key2", "batch"]))

    def documents(self, shard: str | None = None) -> DataFrame:
        """The mix itself, with the columns of the input: a row for each taken block's part of a document.

        A document inside one block stays whole; others are cut between words, with the white space
        before a word. `n_chars`, if there is one, is the new text's length. Each partition is an output
        shard, with the parts that were drawn for it, and is written as such; `shard` names a further
        column for the shard's number.
        """
        slots = self.slots.checkpoint()
        shards = 1 + (slots.agg(F.max("shard")).first()[0] or 0)
        taken = (
            self._parts().join(broadcast_if_small(slots, 200_000), ["number", "block"])
            .groupBy("key", "key2", "batch", "copies", "start", "size")
            .agg(F.collect_list(F.struct("first", "end", "shard")).alias("parts"))
        )
        text = F.col("row.text")

        def pieces(cut) -> Column:
            return F.transform("parts", lambda p: F.struct(cut(p["first"], p["end"]).alias("text"), p["shard"].alias("shard")))

        whole = pieces(lambda first, end: text)
        # The one-element array gives the words a name, so that they are found once for all parts.
        split = F.array(F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0)))
        cut = F.transform(split, lambda words: pieces(lambda first, end: F.array_join(F.slice(words, first + 1, end - first), "")))
        is_whole = F.col("parts")[0]["end"] - F.col("parts")[0]["first"] == F.col("size")
        new = {"text": F.col("piece.text"), "n_chars": F.length("piece.text").cast("long")}
        drawn = shard or free_name(self.docs, "shard")
        mixed = (
            self._with_texts(taken)
            .select("row", F.explode(F.when(is_whole, whole).otherwise(F.element_at(cut, 1))).alias("piece"))
            .select(
                *(new.get(c, F.col("row").getField(c)).alias(c) for c in self.docs.columns),
                F.col("piece.shard").alias(drawn),
            )
            .repartitionById(shards, F.col(f"`{drawn}`").cast("int"))
        )
        return mixed if shard else mixed.drop(drawn)
