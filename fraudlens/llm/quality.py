"""Document quality by hierarchical empirical Bayes.

A text classifier gives each document log-odds of being good. The site it comes from (a
host, and a path on that host) adds what is known about its neighbours: the share of good
labelled documents per host is shrunk towards the overall share, and the share per path
towards its host's. How strongly is estimated from how much sites differ, so a site with few
labels says little and one with many speaks for itself.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fraudlens.llm.common import bounded, broadcast_if_small, free_name, text_runs

#: Classes of bytes whose shares describe a text; bytes from 128 up are parts of letters.
LETTER, DIGIT, SPACE, PROSE_MARK, SYMBOL = range(5)
CLASS = np.full(256, SYMBOL, np.int64)
CLASS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = LETTER
CLASS[48:58] = DIGIT
CLASS[[32, 9, 10, 11, 12, 13]] = SPACE
CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = PROSE_MARK


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text: byte class shares, word length, variety and repetition."""
    rows = np.zeros((len(offsets) - 1, 9))
    counts = np.zeros((len(offsets) - 1, 5))
    owner = np.repeat(np.arange(len(offsets) - 1) * 5, np.diff(offsets))
    if len(data):
        counts += np.bincount(owner + CLASS[data], minlength=counts.size).reshape(counts.shape)
    rows[:, :5] = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    raw = data.tobytes()
    for i in range(len(rows)):
        words = raw[offsets[i] : offsets[i + 1]].split()
        n = max(len(words), 1)
        distinct = len(set(words))
        rows[i, 5:] = (
            np.log1p(len(words)),
            np.log1p(distinct) - np.log1p(len(words)),
            sum(map(eq, words, words[1:])) / n,
            min((offsets[i + 1] - offsets[i]) / n, 50) / 10,
        )
    return rows


@F.arrow_udf(ArrayType(DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    found = [describe(data, offsets) for _, data, offsets in text_runs(texts)]
    flat = np.concatenate(found) if found else np.zeros((0, 9))
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * 9, flat.ravel())


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression on `x` as given, the intercept last."""
    mean, scale = x.mean(0), np.maximum(x.std(0), 1e-6)
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w, penalty = np.zeros(z.shape[1]), np.diag([ridge] * x.shape[1] + [1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
    inner = w[:-1] / scale
    return np.append(inner, w[-1] - inner @ mean)


def train_classifier(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> np.ndarray | None:
    """Classifier weights from about `rows` labelled documents; None without both labels.

    `labels` has doc_id and good (0 or 1); NULLs are left out.
    """
    sample = bounded(labels.where("doc_id is not null and good is not null"), rows, "doc_id")
    found = (
        docs.select("doc_id", "text").join(broadcast_if_small(sample, 2 * rows), "doc_id")
        .select(text_features("text").alias("x"), "good").toPandas()
    )
    if found["good"].nunique() < 2:
        return None
    return fit_logistic(np.stack(found["x"]), found["good"].to_numpy(float))


def _strength(groups: DataFrame, least: float) -> float:
    """How many labels the prior is worth, from the spread of `good / n` between groups of one parent.

    `groups` has n and good, and the same of each group's parent as all_n and all_good. One pass gives the sums of an
    analysis of variance within the parents, so differences between parents don't count; its intraclass correlation r gives
    (1 - r) / r. Groups that differ no more than by chance give a very strong prior. A few labels can't
    show that groups differ, so the prior is never worth fewer than `least` labels.
    """
    share = F.col("n") / F.col("all_n")
    s = groups.agg(
        F.count("*").alias("k"), F.sum(share).alias("parents"), F.sum("n").alias("n"), F.sum("good").alias("good"),
        F.sum(F.col("n") * share).alias("nn"), F.sum(F.col("good") * F.col("good") / F.col("n")).alias("gg"),
        F.sum(share * F.col("all_good") * F.col("all_good") / F.col("all_n")).alias("parent_gg"),
    ).first()
    free = round((s.k or 0) - (s.parents or 0))
    if free < 1 or s.n <= s.k:
        return 1e4
    between = max(s.gg - s.parent_gg, 0) / free
    within = max(s.good - s.gg, 1e-9) / (s.n - s.k)
    size = (s.n - s.nn) / free
    r = min(max((between - within) / (between + (size - 1) * within), 1e-4), 0.99)
    return max((1 - r) / r, least)


def site_odds(docs: DataFrame, labels: DataFrame, host: str, path: str, least: float = 10.0) -> DataFrame:
    """Per host and path with labels: the log-odds its shrunk share of good documents adds.

    A path's share leans on its host's, and that on the share of all, each as on `least` labels or more.
    Only counts per group are shuffled, so a site with most of the rows costs no more.
    Columns: host, path (NULL as ''), site_odds.
    """
    key = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    paths = (
        docs.select("doc_id", key(host).alias("host"), key(path).alias("path"))
        .join(labels.where("good is not null"), "doc_id")
        .groupBy("host", "path").agg(F.count("*").cast("double").alias("n"), F.sum("good").cast("double").alias("good"))
        .checkpoint()
    )
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = paths.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = ((total.good or 0) + 1) / ((total.n or 0) + 2)
    everything = {"all_n": F.lit(total.n), "all_good": F.lit(total.good)}
    m_host = _strength(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good")).withColumns(everything), least)
    m_path = _strength(paths.join(hosts, "host").withColumnsRenamed({"host_n": "all_n", "host_good": "all_good"}), least)
    host_share = (F.col("host_good") + m_host * overall) / (F.col("host_n") + m_host)
    share = (F.col("good") + m_path * host_share) / (F.col("n") + m_path)
    return paths.join(hosts, "host").select(
        "host", "path", (F.log(share / (1 - share)) - float(np.log(overall / (1 - overall)))).alias("site_odds")
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", rows: int = 20_000
) -> DataFrame:
    """`docs` with a column `quality`: the probability, 0 to 1, that the document is good.

    `labels` has doc_id and good. `host` and `path` name the columns of `docs` that say where
    a document comes from; a site without labels adds nothing. Every row of `docs` comes back
    once with its other columns; NULL and empty texts are scored like any other by their
    (zero) features. Without good and bad labels every score is 0.5. If `quality` is taken,
    underscores are added to the new column's name.
    """
    labels = labels.groupBy("doc_id").agg(F.max("good").alias("good"))
    weights = train_classifier(docs, labels, rows)
    name = free_name(docs, "quality")
    if weights is None:
        return docs.withColumn(name, F.lit(0.5))
    site = free_name(docs, "site")
    sites = site_odds(docs, labels, host, path).select(F.struct("host", "path", "site_odds").alias(site))
    key = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    here = (key(host) == F.col(site)["host"]) & (key(path) == F.col(site)["path"])
    odds = F.coalesce(F.col(site)["site_odds"], F.lit(0.0)) + evidence(text_features("text"), weights)
    return docs.join(broadcast_if_small(sites, 100_000), here, "left").select(
        *(F.col(f"`{c}`") for c in docs.columns), (1 / (1 + F.exp(-odds))).alias(name)
    )


def evidence(features: Column, weights: np.ndarray) -> Column:
    """The classifier's log-odds."""
    products = F.zip_with(features, F.array(*map(F.lit, weights[:-1].tolist())), lambda a, b: a * b)
    return F.aggregate(products, F.lit(float(weights[-1])), lambda total, x: total + x)
