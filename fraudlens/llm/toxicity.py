"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only documents have labels. A document is taken to be toxic if any of its sentences is: with
sentence probabilities p, its own is 1 - (1 - leak) * product(1 - p), the noisy-or. Fitting
that to the documents' labels puts the weight on the words that explain them, and the fitted
sentence scores then say where in a document the trouble is.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import bounded, broadcast_if_small, free_name, text_runs

#: Lengths in bytes of the word beginnings that count as features beside whole words.
ROOTS = (4, 5, 6)
RESULT = "score double, sentences array<string>"

#: Lower-cases A-Z, ends sentences at . ! ? and line breaks, and turns other marks to spaces.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32
PLAIN[[ord(c) for c in ".!?\n"]] = 10


def features(text: bytes) -> set[bytes]:
    """The distinct words of a text in plain bytes, and their beginnings.

    Languages that inflect spread one insult over many forms; its beginning gathers them.
    """
    words = set(text.split())
    return words.union(*({w[:k] for w in words} for k in ROOTS))


@dataclass
class SentenceModel:
    """Feature weights, the sentence intercept, and the chance of a toxic text without such words."""

    weights: dict[bytes, float]
    intercept: float
    leak: float

    def score(self, plain: bytes) -> tuple[float, list[tuple[int, int]]]:
        """A text's probability, and the start and end of each sentence more likely toxic than not."""
        telling = self.weights.keys() & features(plain)
        clean, found, at = 1 - self.leak, [], 0
        if telling:
            for sentence in plain.split(b"\n"):
                if words := telling & features(sentence):
                    p = 1 / (1 + np.exp(-self.intercept - sum(self.weights[w] for w in words)))
                    clean *= 1 - p
                    if p >= 0.5:
                        found.append((at, at + len(sentence)))
                at += len(sentence) + 1
        return 1 - clean, found


def _word_counts(batches):
    """How many toxic and other texts of each batch have each feature."""
    for batch in batches:
        seen = {0: Counter(), 1: Counter()}
        toxic = batch.column("toxic").to_pylist()
        for first, data, offsets in text_runs(batch.column("text")):
            raw = PLAIN[data].tobytes()
            for i in range(len(offsets) - 1):
                seen[toxic[first + i]].update(features(raw[offsets[i] : offsets[i + 1]]))
        for label, words in seen.items():
            n = pa.array(list(words.values()), pa.int64())
            none = pa.array([0] * len(words), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.binary()), n if label else none, none if label else n],
                names=["word", "toxic", "other"],
            )


def train(docs: DataFrame, labels: DataFrame, rows: int = 10_000, words: int = 2000, leak: float = 0.01) -> SentenceModel:
    """Fit on about `rows` labelled documents, looking at the `words` features most tied to toxic ones.

    `labels` has doc_id and toxic (0 or 1); NULLs are left out. Without a toxic and another
    document the model knows no word and gives every text the leak probability.
    """
    sample = bounded(
        labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")),
        rows, "doc_id",
    )
    texts = (
        docs.select("doc_id", "text").join(broadcast_if_small(sample, 2 * rows), "doc_id")
        .where("text is not null").select("text", "toxic").checkpoint()
    )
    size = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return SentenceModel({}, 0.0, leak)
    share = lambda label: (F.col(label) + 0.5) / (size[label == "toxic"] + 1)
    found = (
        texts.mapInArrow(_word_counts, "word binary, toxic long, other long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= 3) & (share("toxic") > 3 * share("other")))
        .orderBy(F.desc(F.col("toxic") * F.log(share("toxic") / share("other"))), "word")
        .limit(words).toPandas()
    )
    # Of a word and its beginnings that are in the same texts, only the longest is kept.
    found["word"], found["size"] = found["word"].map(bytes), found["word"].map(len)
    found["root"] = found["word"].str[: ROOTS[0]]
    found = found.sort_values(["size", "word"]).drop_duplicates(["root", "toxic", "other"], keep="last")
    lexicon, with_it, without = found["word"].tolist(), found["toxic"].to_numpy() + 0.5, found["other"].to_numpy() + 0.5
    # Each starts at its own log-odds less one standard error, so that rare words must prove themselves.
    start = np.log(with_it / (size[1] + 1) / without * (size[0] + 1)) - np.sqrt(1 / with_it + 1 / without)
    number = {w: i for i, w in enumerate(lexicon)}

    def bags(batches):
        """Per text its label and the known words of each sentence that has any."""
        for batch in batches:
            found = []
            for _, data, offsets in text_runs(batch.column("text")):
                raw = PLAIN[data].tobytes()
                for i in range(len(offsets) - 1):
                    sentences = raw[offsets[i] : offsets[i + 1]].split(b"\n")
                    known = ([number[w] for w in number.keys() & features(s)] for s in sentences)
                    found.append([k for k in known if k])
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(found, pa.list_(pa.list_(pa.int32())))], names=["toxic", "bag"]
            )

    seen = texts.mapInArrow(bags, "toxic int, bag array<array<int>>").toPandas()
    weights, intercept = fit_noisy_or(seen["bag"].tolist(), seen["toxic"].to_numpy(float), np.maximum(start, 0), leak)
    return SentenceModel({w: float(v) for w, v in zip(lexicon, weights) if v > 0.05}, intercept, leak)


def fit_noisy_or(bags: list, toxic: np.ndarray, start: np.ndarray, leak: float, steps: int = 300):
    """Word weights of zero or more and the sentence intercept that best explain the labels.

    Gradient ascent (Adam) from `start` on the noisy-or likelihood: words that also occur in
    clean texts lose their weight.
    """
    doc, sentence, word, n, words = [], [], [], 0, len(start)
    for i, bag in enumerate(bags):
        for known in bag:
            doc.append(i)
            sentence += [n] * len(known)
            word += list(known)
            n += 1
    doc, sentence, word = (np.array(x, np.int64) for x in (doc, sentence, word))
    theta = np.append(start, -4.0)
    mean, square = np.zeros(words + 1), np.zeros(words + 1)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[word], minlength=n)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = (1 - leak) * np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(bags)))
        pull = np.where(toxic > 0, clean / np.maximum(1 - clean, 1e-9), -1.0)
        slope = pull[doc] * p / len(bags)
        gradient = np.append(np.bincount(word, slope[sentence], minlength=words), slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)
        theta[-1] = min(theta[-1], -1.0)
    return theta[:-1], float(theta[-1])


def toxicity(spark, text: Column, model: SentenceModel) -> Column:
    """A struct of `score` (0 to 1) and the offending `sentences`; NULL counts as an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        scores, places = [], []
        for _, data, offsets in text_runs(texts):
            raw, plain = data.tobytes(), PLAIN[data].tobytes()
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                score, found = shared.value.score(plain[a:b])
                scores.append(score)
                places.append([raw[a + i : a + j].decode().strip() for i, j in found])
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(places, pa.list_(pa.string()))], names=["score", "sentences"]
        )

    return judge(text)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """`docs` with a column `toxicity` (score, sentences), for every row and whole text.

    Other columns pass unread; if `toxicity` is taken, underscores are added to the new name.
    """
    return docs.withColumn(free_name(docs, "toxicity"), toxicity(docs.sparkSession, F.col("text"), model))
