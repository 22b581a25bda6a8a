"""Token counts of a text's sections or a record's fields, from one encoding of the whole.

Cutting a text first and encoding the pieces gives other tokens at the cuts. So the whole text is
encoded once, every token gets the span of characters that it covers, and the spans are joined to the
sections'. A token that crosses a boundary counts for the section with most of its
characters, and of two with as many for the earlier one.
"""

from __future__ import annotations

import base64
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.bpe import read_vocabulary
from fraudlens.llm.common import free_name, text_runs

#: How the vocabularies split a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the tokenizer's pattern search would run out of stack; all but its last character is one word.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
SECTIONS = "array<struct<start: int, end: int, tokens: int>>"


@cache
def _encoding(file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and each token's number of bytes."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    size[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), size


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text, however long its white space is."""
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def token_spans(text: str, data: np.ndarray, file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token and the one after its last; `data` is the text in UTF-8."""
    encoding, size = _encoding(file)
    ends = np.cumsum(size[token_ids(encoding, text)]) if text else np.zeros(0, np.int64)
    character = np.cumsum((data & 0xC0) != 0x80) - 1  # of each byte
    starts = np.concatenate([np.zeros(min(1, len(ends)), np.int64), ends[:-1]])
    return character[starts], character[ends - 1] + 1


def tokens_per_section(starts: np.ndarray, ends: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Tokens of each section; `edges` has the sections' first characters and the text's length."""
    inner = edges[1:-1]
    section = np.searchsorted(inner, starts, side="right")
    last = np.searchsorted(inner, ends, side="left")
    for i in np.flatnonzero(section < last):  # the few that cross a boundary
        parts = np.arange(section[i], last[i] + 1)
        section[i] = parts[np.argmax(np.minimum(edges[parts + 1], ends[i]) - np.maximum(edges[parts], starts[i]))]
    return np.bincount(section, minlength=len(edges) - 1)


def section_tokens(spark: SparkSession, text: Column, vocabulary: str, starts: Column | None = None) -> Column:
    """The sections of a text with their first character, end, and number of tokens.

    `starts` has the first character of each section, rising from 0; by default each line with its line
    break is one. `vocabulary` is the path of a rank file. An empty or NULL text has one empty section
    per start, and by lines just one. The tokens of all sections add up to the whole text's.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary(spark, vocabulary))

    @F.arrow_udf(SECTIONS)
    def count(texts: pa.Array, starts: pa.Array) -> pa.Array:
        found, lengths = [], [0]
        for first, data, offsets in text_runs(texts):
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                own = data[a:b]
                begin, end = token_spans(own.tobytes().decode(), own, shared.value)
                size = int(((own & 0xC0) != 0x80).sum())
                given = starts[first + i].as_py()
                if given is None:
                    lines = np.cumsum((own & 0xC0) != 0x80)[own == 10]
                    given = [0, *lines[lines < size]]
                edges = np.minimum([*given, size], size)
                found.append(np.stack([edges[:-1], edges[1:], tokens_per_section(begin, end, edges)]))
                lengths.append(len(edges) - 1)
        columns = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1).astype(np.int32)
        sections = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["start", "end", "tokens"])
        return pa.ListArray.from_arrays(np.cumsum(lengths).astype(np.int32), sections)

    return count(text, F.lit(None).cast("array<int>") if starts is None else starts.cast("array<int>"))


def count_line_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """A row for each line of each document: doc_id, line (from 0), start, end, tokens."""
    sections = docs.select("doc_id", section_tokens(docs.sparkSession, F.col("text"), vocabulary).alias("lines"))
    return sections.select("doc_id", F.posexplode("lines").alias("line", "x")).select("doc_id", "line", "x.*")


def count_field_tokens(rows: DataFrame, fields: list[str], vocabulary: str, between: str = "\n") -> DataFrame:
    """`rows` with a column `field_tokens`: a map from each field to its tokens in the joined record.

    The fields are joined with `between`, which belongs to the field before it; NULL counts as ''. If
    `field_tokens` is taken, underscores are added to the new column's name.
    """
    values = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    starts, at = [], F.lit(0)
    for value in values:
        starts.append(at)
        at = at + F.length(value) + len(between)
    sections = section_tokens(rows.sparkSession, F.concat_ws(between, *values), vocabulary, F.array(*starts))
    return rows.withColumn(
        free_name(rows, "field_tokens"), F.map_from_arrays(F.array(*map(F.lit, fields)), F.transform(sections, lambda s: s["tokens"]))
    )
