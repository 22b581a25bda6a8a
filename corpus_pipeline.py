"""From raw documents to a mixed, tokenized training corpus.

Each stage takes (spark, docs, root), where `root` is the folder of the tables that it learns
from, and its result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import bpe, language, mix, quality, simhash
from fraudlens.llm.common import free_name, read
from fraudlens.llm.queries import BPE_FILE, vocabulary
from fraudlens.warehouse import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told: they have letters, and one language is likelier than all others."""
    found = free_name(docs, "language")
    model = language.train(docs)
    return language.identify_languages(docs, model).where((F.col(found)["lang_pred"] != language.UNKNOWN) & (F.col(found)["score"] >= 0.5)).drop(found)


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely good than not, by their text and their source."""
    good = read(spark, root, "labels").select("doc_id", F.col("quality").alias("good"))
    name = free_name(docs, "quality")
    return quality.score_quality(docs, good).where(F.col(name) >= 0.5).drop(name)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources at their target weights, in blocks of 512 words."""
    return mix.Mix(docs, mix.MixRules(block_words=512)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    found = bpe.encode_and_decode(spark, F.col("text"), vocabulary(BPE_FILE)).alias("found")
    return docs.select("doc_id", "source", "lang", "text", found).select(
        "doc_id", "source", "lang", "found.ids", F.size("found.ids").alias("n_tokens"),
        (F.col("found.decoded") == F.coalesce("text", F.lit(""))).alias("decodes_back"),
    )


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over `documents`; the tables between them are in the session's shared folder."""
    docs = read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
