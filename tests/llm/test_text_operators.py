"""Language, quality, toxicity, tokens and token counts, against brute force, round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudlens.llm import bpe, language, quality, queries, token_counts, toxicity
from fraudlens.llm.common import read
from tests.conftest import sf_dir

ODD = [None, "", " ", "\n\n", "7", "é", "a" * 70_000, "word " * 20_000, "x\x00y", "😀 中文\r\n"]


def odd_docs(spark, *more):
    """Rows with NULLs, repeated rows, and extra columns named like what the operators add."""
    rows = [(i, t, "s", 1, 2.0) for i, t in enumerate([*ODD, *more])] + [(0, None, "s", 1, 2.0), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, quality int, language double")


def bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.BPE_FILE)


def test_held_out_languages(spark):
    found = queries.document_languages(spark, sf_dir()).join(read(spark, sf_dir(), "documents"), "doc_id").where("held_out")
    right, n = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 250 and right > 0.97


def test_code_lengths_sum_over_context_probabilities():
    grams = np.array([0x0A0A0A61, 0x0A0A6162, 0x0A616261, 0x61626162])
    model = language.fit(np.array(["x"] * 4), grams, np.array([3.0, 3, 2, 2]), 100)
    chance = np.exp2(-model.bits.reshape(-1, model.width).astype(float))
    assert np.allclose(chance[1:].sum(1), 1, atol=1e-5)
    text = np.frombuffer(b"ababab", np.uint8)
    both = model.code_lengths(np.concatenate([text, text]), np.array([0, 6, 6, 12]))
    assert both[0] == both[2] and both[1] == 0


def test_code_lengths_of_large_texts_take_little_memory():
    grams = np.array([0x0A0A0A61, 0x0A0A6162, 0x0A616261, 0x61626162, 0x62616261])
    model = language.fit(np.array(["x", "y"] * 5), np.repeat(grams, 2), np.arange(1.0, 11), 100)
    data = np.frombuffer(b"ab" * 1_500_000 + b"b" + b"aab" * 5, np.uint8)
    offsets = np.array([0, 0, 3_000_000, 3_000_001, 3_000_001, len(data)])
    tracemalloc.start()
    found = model.code_lengths(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
    short = np.array([0, 0, 10, 11, 11, 26])
    for block in (1, 2, 3, 4, 7, 100):
        assert np.allclose(model.code_lengths(data[-26:], short, block), model.code_lengths(data[-26:], short))
    assert np.allclose(found[2:], model.code_lengths(data[-16:], np.array([0, 1, 1, 16]))) and not found[0].any()


def test_languages_of_odd_rows(spark):
    docs = odd_docs(spark)
    model = language.train(docs.withColumn("lang", F.lit("xx")))
    found = language.identify_languages(docs, model)
    assert found.columns == [*docs.columns, "language_"]
    got = {(r.doc_id, r.language_.lang_pred) for r in found.collect()}
    assert got == {(0, "und"), (1, "und"), (2, "und"), (3, "und"), (4, "und"), *((i, "xx") for i in range(5, 10)), (None, "xx")}
    assert language.train(docs.limit(0).withColumn("lang", F.lit("xx"))) is None
    assert language.identify_languages(docs, None).where("language_.lang_pred = 'und' and language_.score = 0").count() == docs.count()


@pytest.fixture(scope="module")
def encoder():
    with open(bpe_file(), "rb") as file:
        return bpe.BytePairEncoder(file.read(), remember=500)


def test_ids_equal_the_library_s(encoder):
    library, draw = Tokenizer.from_file(bpe_file()), random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "é", "中", "😀", "'s", "'t", "1", "²", "<|endoftext|>", "\x1c", "\x85", "the", "ing", "...", "\u200b", "aaaa", "\x00"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(3000)] + [t for t in ODD if t]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == want
        assert encoder.decode(np.array(want, np.int32)) == library.decode(want, skip_special_tokens=False)


def test_tokens_round_trip(spark):
    docs = odd_docs(spark)
    ids = docs.select("text", bpe.encode(spark, F.col("text"), bpe_file()).alias("ids"))
    back = ids.select(F.coalesce("text", F.lit("")).alias("text"), bpe.decode(spark, F.col("ids"), bpe_file()).alias("back"))
    assert back.where("text != back").count() == 0 and back.count() == docs.count()


def test_many_texts_at_once_equal_the_library_s(encoder):
    library, draw = Tokenizer.from_file(bpe_file()), random.Random(6)
    parts = ["a", " ", "  ", "\n", "\t", "!", "'s", "é", "ж", "中", "\xa0", "\u3000", "7", "<|endof", "text|>", "<|endoftext|>", "ing", " the", "x" * 70]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)]
    raw = [t.encode() for t in texts]
    ids, at = encoder.encode_texts(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_encoding_runs_once_where_the_text_is_decoded_too(spark, capsys):
    docs = odd_docs(spark)
    path = bpe_file()
    found = docs.select("text", bpe.encode_and_decode(spark, F.col("text"), path).alias("found"), bpe.encode(spark, F.col("text"), path).alias("ids"))
    assert found.where("found.decoded != coalesce(text, '') or found.ids != ids").count() == 0
    queries.document_tokens(spark, sf_dir()).explain()
    evaluated = next(line for line in capsys.readouterr().out.splitlines() if "ArrowEvalPython" in line)
    assert evaluated.count("(text#") == 1


def test_line_tokens_add_up(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    docs = odd_docs(spark, "a\n\n\nb c\nlast")
    lines = token_counts.count_line_tokens(docs.where("doc_id > 0"), path)
    total = {r.doc_id: r.n for r in lines.groupBy("doc_id").agg(F.sum("tokens").alias("n")).collect()}
    whole = docs.where("doc_id > 0").select("doc_id", F.size(bpe.encode(spark, F.col("text"), bpe_file())).alias("n"))
    assert total == {r.doc_id: r.n for r in whole.collect()}
    # "\n\n" is one token over two lines: as much lies in each, so it counts for the first.
    assert [r.tokens for r in lines.where("doc_id = 10").orderBy("line").collect()] == [2, 0, 1, 3, 1]


def test_tokens_that_cross_sections():
    counts = token_counts.tokens_per_section(np.array([0, 2, 9]), np.array([2, 9, 10]), np.array([0, 3, 4, 10]))
    assert counts.tolist() == [1, 0, 2]


def test_field_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    rows = spark.createDataFrame([("one two", None, "three", 0)], "a string, b string, c string, field_tokens int")
    assert token_counts.count_field_tokens(rows, ["a", "b", "c"], path).first()["field_tokens_"] == {"a": 3, "b": 1, "c": 1}


def test_toxic_sentences_are_learned_from_documents(spark):
    draw, calm = random.Random(1), [f"{a}{b}" for a in "bcdfgklm" for b in ("ale", "ono", "iri", "utu", "epe")]
    def text(toxic):
        sentences = [" ".join(draw.choices(calm, k=6)) for _ in range(8)]
        if toxic:
            sentences[3] += " you Grobnik"
        return ". ".join(sentences)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 200").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs, model).where("doc_id >= 200")
    assert found.where("(toxicity.score >= 0.5) != (toxic = 1)").count() == 0
    assert found.where("toxic = 1 and (size(toxicity.sentences) != 1 or toxicity.sentences[0] not like '%you Grobnik')").count() == 0


def test_toxicity_of_odd_rows(spark):
    docs = odd_docs(spark)
    model = toxicity.train(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert toxicity.score_toxicity(docs, model).where("toxicity.score = 0.01 or abs(toxicity.score - 0.01) < 1e-9").count() == docs.count()


def test_held_out_quality(spark):
    docs = read(spark, sf_dir(), "documents")
    good = read(spark, sf_dir(), "labels").select("doc_id", F.col("quality").alias("good"))
    found = quality.score_quality(docs, good.where("doc_id % 3 != 0")).join(good.where("doc_id % 3 = 0"), "doc_id")
    right = found.select(F.avg(((F.col("quality") >= 0.5) == (F.col("good") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_sparse_sites_lean_on_their_host(spark):
    rows = [(i, "bad" if i < 300 else "fine", "p" if i % 300 else "q", int(i >= 290)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, good int")
    odds = {(r.host, r.path): r.site_odds for r in quality.site_odds(docs, docs.select("doc_id", "good"), "source", "lang").collect()}
    assert odds["bad", "q"] < 0 < odds["fine", "q"]


def test_one_contrary_label_moves_a_path_little(spark):
    """Hosts differ here, and their paths do not: that difference must not count as one between paths."""
    rows = [(i, "fine", "p" if i else "q", int(i > 0)) for i in range(300)] + [(i, "bad", "pq"[i % 2], 0) for i in range(300, 600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, good int")
    odds = {(r.host, r.path): r.site_odds for r in quality.site_odds(docs, docs.select("doc_id", "good"), "source", "lang").collect()}
    assert odds["bad", "p"] < 0 < odds["fine", "q"] < odds["fine", "p"]


def test_quality_with_clashing_and_dotted_columns(spark):
    docs = odd_docs(spark).withColumns({"site": F.lit(1), "_site_odds": F.lit(2), "a.b": F.lit(3), "host": F.lit(4), "lang": F.lit("x")})
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("good"))
    found = quality.score_quality(docs, labels)
    assert found.columns[:-1] == docs.columns and found.count() == docs.count()


def test_line_tokens_of_very_long_runs(spark):
    runs = [" ", "\n", "\t", "\u3000", "a", "!"]
    texts = [f"x{c * 300_000}{end}" for c in runs for end in ("", "y")] + ["x" + " " * 1_000_000 + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = token_counts.count_field_tokens(docs, ["text"], queries.vocabulary(queries.RANK_FILE), between="").select("doc_id", F.col("field_tokens")["text"].alias("n"))
    encoded = docs.select("doc_id", F.size(bpe.encode(spark, F.col("text"), queries.vocabulary(queries.BPE_FILE))).alias("m"))
    assert counted.join(encoded, "doc_id").where("n != m").count() == 0


def test_quality_of_odd_rows(spark):
    docs = odd_docs(spark).withColumn("lang", F.lit(None).cast("string"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("good"))
    found = quality.score_quality(docs, labels)
    assert found.columns == [*docs.columns, "quality_"] and found.count() == docs.count()
    assert found.where("quality_ is null or quality_ < 0 or quality_ > 1").count() == 0
    assert quality.score_quality(docs, labels.where("good = 1")).where("quality_ = 0.5").count() == docs.count()
