"""The corpus operators applied to whole tables: one function of (spark, root) for each.

`root` is a folder of Parquet tables; vocabularies come from the folder TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import bpe, language, mix, neighbours, odd_sketch, quality, simhash, token_counts, topk, toxicity, urls, whitening
from fraudlens.llm.common import fold_of, read

BPE_FILE, RANK_FILE = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"

#: Which sites may be crawled; the longest rule that fits a page decides.
URL_RULES = [
    urls.UrlRule("com/", "allow"),
    urls.UrlRule("example.com/en/", "block"),
    urls.UrlRule("www.example.com/en/", "allow"),
    urls.UrlRule("net/es/", "block"),
    urls.UrlRule("net/fr/", "block"),
]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours by inner product of every twentieth embedding."""
    rows = read(spark, root, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=20)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document; four-word shingles, at most four differing bits."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=4, distance=4)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from the two thirds of documents that are not held out."""
    docs = read(spark, root, "documents")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.predict(spark, F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def top_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The exact 10 highest integer inner products of every hundredth embedding."""
    rows = read(spark, root, "embeddings")
    return topk.top_inner_products(rows, rows.where("vec_id % 100 = 0"), k=10)


def mixed_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with one and a half times all words takes."""
    return mix.Mix(read(spark, root, "documents")).word_counts().drop("source")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    docs = read(spark, root, "documents")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select("doc_id", bpe.encode_and_decode(spark, F.col("text"), vocabulary(BPE_FILE)).alias("found")).select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
        digest(F.concat_ws(",", F.col("found.ids").cast("array<string>"))).alias("ids_sha256"),
        digest(F.col("found.decoded")).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be crawled."""
    return urls.filter_urls(read(spark, root, "pages"), URL_RULES)


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.count_line_tokens(read(spark, root, "documents"), vocabulary(RANK_FILE))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of the four fifths that are not held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, read(spark, root, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being good, from its text and from where it comes from."""
    good = read(spark, root, "labels").select("doc_id", F.col("quality").alias("good"))
    docs = read(spark, root, "documents").select("doc_id", "text", "source", "lang")
    return quality.score_quality(docs, good).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("keep"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's 32 leading principal components, scaled to unit variance."""
    return whitening.whiten(read(spark, root, "embeddings"), components=32).withColumn("deviation", F.col("deviation").cast("long"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document by its distinct four-word shingles, at least 80 per cent of them in common."""
    return odd_sketch.minhash_duplicates(read(spark, root, "documents"), shingle=4, percent=80)
