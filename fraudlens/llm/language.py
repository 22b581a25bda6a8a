"""Language identification by prediction by partial matching over bytes.

Each language gets a tree of byte contexts of up to three bytes. A symbol seen after a
context has the probability of its count there; for any other symbol the context pays its
escape probability and the next shorter context decides among the symbols not yet excluded.
The counts are frozen after training, so the code length of every (context, symbol) pair is
worked out once, and a text's exact code length under a language is a sum of table entries.
The language with the shortest code wins.

Training reads a bounded sample of labelled texts; scoring reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import broadcast_if_small, free_name, text_runs

ORDER = 3
UNKNOWN = "und"
RESULT = "lang_pred string, score double"


@dataclass
class ByteContextModel:
    """Frozen code lengths.

    `symbols` maps a byte to its column, `state` maps the last three symbols to the deepest
    known context, and `bits[context * width + symbol]` has the code length per language.
    """

    languages: list[str]
    symbols: np.ndarray
    state: np.ndarray
    bits: np.ndarray
    width: int

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray, block: int = 1 << 18) -> np.ndarray:
        """Bits of each text under each language; a text starts as if after line breaks.

        Works on `block` bytes at a time, as a byte takes some fifty times its size here.
        """
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        start, filled = self.symbols[10], np.flatnonzero(np.diff(offsets))
        begin = offsets[filled]
        for at in range(0, len(data), block):
            low = max(at - ORDER, 0)  # the first byte's context lies before the block
            now = self.symbols[data[low : at + block]]
            begun = begin[slice(*np.searchsorted(begin, [low, at + block]))] - low
            context = np.zeros(len(now), np.int32)
            for back in range(ORDER, 0, -1):
                before = np.concatenate([np.full(back, start, np.int32), now])[: len(now)]
                for i in range(back):
                    before[begun[begun + i < len(now)] + i] = start
                context = context * self.width + before
            cost = self.bits[self.state[context] * self.width + now][at - low :]
            parts = np.union1d(begun[begun >= at - low] + low, at)
            texts = filled[np.searchsorted(begin, parts, side="right") - 1]
            total[texts] += np.add.reduceat(cost, parts - at, axis=0, dtype=np.float64)
        return total


def _gram_counts(batches):
    """Counts of every byte with the three before it, by language, in each Arrow batch."""
    for batch in batches:
        names = batch.column("lang").to_pylist()
        for language in sorted(set(names)):
            rows = pa.array([i for i, n in enumerate(names) if n == language])
            for _, data, offsets in text_runs(batch.column("text").take(rows)):
                # Three line breaks before each text stand for the missing context.
                padded = np.insert(data, np.repeat(offsets[:-1], ORDER), 10).astype(np.uint32)
                if len(padded) <= ORDER:
                    continue
                grams = np.zeros(len(padded) - ORDER, np.uint32)
                for i in range(ORDER + 1):
                    grams = (grams << 8) | padded[i : len(padded) - ORDER + i]
                inside = np.ones(len(grams), bool)  # leaves out the line breaks put in
                begin = offsets[1:-1] + ORDER * np.arange(1, len(offsets) - 1)
                for i in range(ORDER):
                    inside[begin + i - ORDER] = False
                found, n = np.unique(grams[inside], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found)), pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))],
                    names=["lang", "gram", "n"],
                )


def train(labelled: DataFrame, texts_per_language: int = 1000, max_contexts: int = 20_000) -> ByteContextModel | None:
    """Fit the trees on about `texts_per_language` whole texts of each `lang` in `labelled`.

    Rows with a NULL text or language are left out. Each language's sample is chosen by a
    hash, so a rerun fits the same model. Contexts beyond the `max_contexts` most frequent
    fall back to shorter ones. Returns None when no labelled text is left.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null and text != ''")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("of"))
    picked = (
        rows.join(broadcast_if_small(sizes, 10_000), "lang")
        .where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.lit(texts_per_language) / F.col("of") * (1 << 30))
        .select("lang", "text")
    )
    counts = (
        picked.mapInArrow(_gram_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    if not len(counts):
        return None
    return fit(counts["lang"].to_numpy(str), counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64), max_contexts)


def fit(languages: np.ndarray, grams: np.ndarray, n: np.ndarray, max_contexts: int) -> ByteContextModel:
    """Freeze the trees: code lengths of every known context and symbol, for every language."""
    names = sorted({str(name) for name in languages})
    used = np.unique(np.concatenate([(grams >> (8 * i)) & 255 for i in range(ORDER + 1)] + [[10]]))
    symbols = np.full(256, len(used), np.int32)  # the last column stands for each unseen byte
    symbols[used] = np.arange(len(used))
    width = len(used) + 1
    parts = [symbols[(grams >> (8 * i)) & 255].astype(np.int64) for i in range(ORDER + 1)]  # symbol, then those before it

    # Known contexts, shortest first; a context's parent leaves out its oldest byte.
    keys, parents, lookup = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], np.zeros(1, np.int64)
    first = 1
    for order in range(1, ORDER + 1):
        key = sum(parts[i] * width ** (i - 1) for i in range(1, order + 1))
        known, inverse = np.unique(key, return_inverse=True)
        weight = np.bincount(inverse, n)
        room = len(known) if order == 1 else max_contexts // ORDER
        known = np.sort(known[np.argsort(-weight, kind="stable")[:room]])
        deeper = np.tile(lookup, width)  # the oldest byte is the most significant digit
        parents.append(lookup[known % width ** (order - 1)])
        deeper[known] = first + np.arange(len(known))
        keys.append(known)
        lookup, first = deeper, first + len(known)

    bits = np.zeros((first, width, len(names)), np.float32)
    for j, language in enumerate(names):
        own = languages == language
        chance = np.full((1, width), 1 / 256)
        chance[0, -1] = 1 / 256
        table = np.zeros((first, width))
        at = 0
        for order in range(ORDER + 1):
            known = keys[order]
            key = sum((parts[i][own] * width ** (i - 1) for i in range(1, order + 1)), np.zeros(own.sum(), np.int64))
            row = np.minimum(np.searchsorted(known, key), len(known) - 1)
            hit = known[row] == key
            seen = np.zeros((len(known), width))
            np.add.at(seen, (row[hit], parts[0][own][hit]), n[own][hit])
            shorter = np.repeat(chance, len(known), 0) if order == 0 else table[parents[order]]
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            escape = np.where(total > 0, kinds / np.maximum(2 * total, 1), 1.0)
            left = np.where(seen > 0, 0, shorter)
            direct = np.where(seen > 0, (2 * seen - 1) / np.maximum(2 * total, 1), 0)
            table[at : at + len(known)] = direct + escape * left / np.maximum(left.sum(1, keepdims=True), 1e-12)
            at += len(known)
        bits[:, :, j] = -np.log2(np.maximum(table, 1e-12))
    return ByteContextModel(names, symbols, lookup.astype(np.int32), bits.reshape(-1, len(names)), width)


def predict(spark, text: Column, model: ByteContextModel | None) -> Column:
    """A struct of `lang_pred` and `score` for a text column.

    `score` is the posterior of the predicted language when all are equally likely before.
    A text that is NULL or has no letter gets `und` and 0, as every text does without a model.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        frozen = shared.value
        names, scores = [], []
        for _, data, offsets in text_runs(texts):
            length = frozen.code_lengths(data, offsets)
            best = length.argmin(1)
            odds = np.exp2(np.minimum(0, length.min(1, keepdims=True) - length))
            names += [frozen.languages[i] for i in best]
            scores.append(1 / odds.sum(1))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
            names=["lang_pred", "score"],
        )

    return F.when(text.rlike(r"\p{L}"), identify(text)).otherwise(unknown)


def identify_languages(docs: DataFrame, model: ByteContextModel | None) -> DataFrame:
    """`docs` with a column `language`: a struct of `lang_pred` and `score`, for every row.

    Repeated rows get equal results, an empty table gives an empty table, and other columns
    pass unread; if `language` is taken, underscores are added to the new column's name.
    """
    return docs.withColumn(free_name(docs, "language"), predict(docs.sparkSession, F.col("text"), model))
