"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one encoding, and that encoding ends in one token. So it is
enough to store that last token for each prefix: an Aho-Corasick automaton of the vocabulary
finds the tokens that end there, and the right one is the token that BPE would leave standing
next to the last token of the shorter prefix. Following the last tokens back from the end gives
the ids. Time is linear in the text, however long a word is.

Texts are encoded many at a time: they are cut into words, and each different word is encoded
once, together with the others, one prefix length after another.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from fraudlens.llm.common import text_runs

#: How byte-level vocabularies cut a text into words, with \s as Unicode's White_Space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Longer words, in bytes, are encoded one at a time.
LONG = 64
#: Stands between words while they are encoded together; no byte has this letter.
BETWEEN = "\u0100"

# Kinds of bytes: a letter, a mark or digit, white space, or a part of a longer character.
LETTER, MARK, WHITE, PART = range(4)
KIND = np.full(256, PART, np.uint8)
KIND[:128] = [LETTER if chr(b).isalpha() else WHITE if b in b"\t\n\v\f\r " else MARK for b in range(128)]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Marks bytes of joined UTF-8 texts where a word is sure to start. Other words may start elsewhere.

    These are white space after another character, what follows a single white character other
    than a space, and a mark after a letter. Each part between them has the words it has in the text.
    """
    kind = KIND[data]
    solid = kind < WHITE
    # Characters of two bytes from C3 on, and of three from E4 on, are no white space.
    solid[1:] |= (kind[1:] == PART) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    solid[2:] |= (kind[2:] == PART) & (data[:-2] >= 0xE4) & (data[:-2] < 0xF0)
    white = kind == WHITE
    start = np.zeros(len(data), bool)
    start[1:] = white[1:] & solid[:-1] | (kind[:-1] == LETTER) & (kind[1:] == MARK) & ((data[1:] < 48) | (data[1:] > 57))
    start[2:] |= solid[:-2] & white[1:-1] & (data[1:-1] != 32) & (kind[2:] < WHITE)
    return start


def joined_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for bytes: printable Latin-1 characters stand
    for themselves, the others for the characters from U+0100 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Remembered(dict):
    """Results of `work` by argument. When `limit` of them are held they grow old, and those not
    asked for again by the next time are forgotten."""

    def __init__(self, work, limit: int):
        super().__init__()
        self.work, self.limit, self.old = work, limit, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.work(key)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class BytePairEncoder:
    """Encodes and decodes with a vocabulary file of the `tokenizers` library, given as its bytes.

    The file must be byte-level BPE in which each merge makes a token of its own.
    """

    def __init__(self, file: bytes, remember: int = 1 << 20):
        spec = json.loads(file)
        model, letters = spec["model"], byte_letters()
        if model["type"] != "BPE" or spec["normalizer"] or len({"".join(m) for m in model["merges"]}) != len(model["merges"]):
            raise ValueError("not a byte-level BPE vocabulary with one merge per token")
        vocabulary = model["vocab"]
        self.pieces = np.empty(1 + max(*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])), object)
        self.pieces[:] = b""
        for token, number in vocabulary.items():
            self.pieces[number] = bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, number in self.special.items():
            self.pieces[number] = content.encode()
        self.special_at = re.compile(b"|".join(re.escape(content.encode()) for content in self.special)) if self.special else None

        # A token's rank is the merge that makes it; bytes are there from the start.
        self.rank: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, made = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merge_rank[pair], self.rank[made], self.halves[made] = rank, rank, pair
        # The last number is no token: it stands for the start of a word, next to which every token fits.
        self.size = [*map(len, self.pieces), 1]
        self.sizes = np.array(self.size)
        # The key of a pair of tokens is left * number of tokens + right.
        self.fits = _Remembered(lambda pair: self.stand_together(*divmod(pair, len(self.size)), len(self.merge_rank)), remember)
        # The same for many pairs at once: twice the key, plus 1 if they fit, in the place that the key's hash gives.
        self.judged = np.full(1 << remember.bit_length(), -1)

        # Tokens that encoding never gives, as other merges come first, take no part.
        self.automaton, given = ahocorasick.Automaton(), set()
        for token, number in sorted(vocabulary.items(), key=lambda item: self.rank.get(item[1], -1)):
            rank = self.rank.get(number, -1)
            if rank < 0 or (given.issuperset(self.halves[number]) and self.stand_together(*self.halves[number], rank)):
                given.add(number)
                if rank >= 0:
                    self.automaton.add_word(self.pieces[number].decode("latin-1"), number)
        self.byte = {self.pieces[n][0]: n for n in given if len(self.pieces[n]) == 1}
        self.automaton.make_automaton()
        self.bytes = np.array([self.byte[b] for b in range(256)])

    def stand_together(self, left: int, right: int, before: int) -> bool:
        """Whether tokens `left` and `right` stay apart in the encoding of their joined bytes,
        as far as merges of a rank below `before` go.

        Going back in time, the two tokens fall into their halves, the later made first; at
        each step the pieces that touch must not have been merged before one of them was used
        up. Of two equal pairs that overlap, the one further left merges first.
        """
        left_used = right_used = before
        while True:
            merged = self.merge_rank.get((left, right), before)
            if merged < left_used and merged < before and merged <= right_used:
                return False
            made_left, made_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if made_left > made_right:
                left_used, left = made_left, self.halves[left][1]
            elif made_right >= 0:
                right_used, right = made_right, self.halves[right][0]
            else:
                return True

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, as 32-bit integers in bytes."""
        raw = word.encode()
        # Single bytes stand until a longer token proves to be the last one.
        last, size, fits, tokens, done = [self.byte[b] for b in raw], self.size, self.fits, len(self.size), -1
        for end, number in self.automaton.iter(raw.decode("latin-1")):
            if end != done:
                before = end - size[number]
                if before < 0 or fits[last[before] * tokens + number]:
                    last[end], done = number, end
        ids, end = [], len(raw) - 1
        while end >= 0:
            ids.append(last[end])
            end -= size[last[end]]
        return array("i", reversed(ids)).tobytes()

    def fit(self, pairs: np.ndarray) -> np.ndarray:
        """Whether the tokens of each pair stay apart, for the keys of many pairs."""
        place = lambda keys: (keys * 0x9E3779B1 >> 12) & (len(self.judged) - 1)
        known = self.judged[place(pairs)]
        result, new = (known & 1).astype(bool), np.flatnonzero(known >> 1 != pairs)
        if len(new):
            keys, which = np.unique(pairs[new], return_inverse=True)
            fits = np.array([self.stand_together(*divmod(key, len(self.size)), len(self.merge_rank)) for key in keys.tolist()])
            self.judged[place(keys)] = 2 * keys + fits
            result[new] = fits[which]
        return result

    def encode_short_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, joined, and how many each word has; no word may be longer than LONG."""
        letters = BETWEEN + BETWEEN.join([word.encode().decode("latin-1") for word in words]) + BETWEEN
        data = np.frombuffer(letters.encode("utf-16-le"), np.uint16)
        between = np.flatnonzero(data == ord(BETWEEN))
        last = self.bytes[data & 255]  # single bytes stand until a longer token proves to be the last one
        last[between] = len(self.pieces)

        # Tokens by the length of the prefix that they end; those that end one prefix come longest first.
        found = np.fromiter(chain.from_iterable(self.automaton.iter(letters)), np.int32).reshape(-1, 2)
        end, number = found[:, 0], found[:, 1]
        row = np.arange(len(end))
        nth = row - np.maximum.accumulate(np.where(np.diff(end, prepend=-1) != 0, row, 0))
        prefix = end - np.repeat(between[:-1], np.diff(between))[end]
        turn = (prefix * LONG + nth).astype(np.uint16)
        order = np.argsort(turn, kind="stable")
        end, number = end[order], number[order]
        before = end - self.sizes[number]
        done = np.zeros(len(data), bool)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(turn))])
        for i in np.flatnonzero(np.diff(bounds)):
            here = slice(bounds[i], bounds[i + 1])
            left = ~done[end[here]]
            ends, numbers = end[here][left], number[here][left]
            right = self.fit(last[before[here][left]] * len(self.size) + numbers)
            last[ends[right]], done[ends[right]] = numbers[right], True

        # Back from the end of every word, token by token.
        steps, count = [], np.zeros(len(words), np.int64)
        at, word = between[1:] - 1, np.arange(len(words))
        while len(word):
            token = last[at]
            steps.append((word, token))
            count[word] += 1
            at = at - self.sizes[token]
            more = last[at] != len(self.pieces)
            at, word = at[more], word[more]
        ends = np.cumsum(count)
        ids = np.empty(count.sum(), np.int32)
        for i, (word, token) in enumerate(steps, 1):
            ids[ends[word] - i] = token
        return ids, count

    def encode_words(self, words: list[str], together: int = 20_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many words, and where each word's ids start in them and how many it has."""
        alone = np.array([word in self.special or 4 * len(word) > LONG and len(word.encode()) > LONG for word in words])
        order = np.argsort(alone, kind="stable")
        short, others = np.split(order, [len(words) - alone.sum()])
        parts = [self.encode_short_words([words[i] for i in short[at : at + together]]) for at in range(0, len(short), together)]
        for word in map(words.__getitem__, others):
            ids = [self.special[word]] if word in self.special else np.frombuffer(self.encode_word(word), np.int32)
            parts.append((ids, [len(ids)]))
        first, count = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        count[order] = np.concatenate([n for _, n in parts])
        first[order] = np.cumsum(count[order]) - count[order]
        return np.concatenate([ids for ids, _ in parts]), first, count

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, joined, and where each text's ids start, with the end as a last item.

        `data` has the texts' UTF-8 bytes and `offsets` their places. The strings of special tokens become those tokens.
        """
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = np.append(word_starts(data), True)
        cut[offsets] = True
        if self.special_at and self.special_at.search(raw := data.tobytes()):
            for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                for found in self.special_at.finditer(raw, begin, end):
                    cut[found.start() : found.end()] = False
                    cut[[found.start(), found.end()]] = True
        starts = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.string(), len(starts) - 1, buffers).dictionary_encode()

        # Most pieces are one word; the numbers of all pieces' words, and how many words each has:
        number, inside, n_words = {}, [], []
        for piece in pieces.dictionary.to_pylist():
            whole = piece.isalpha() or piece[0] == " " and piece[1:].isalpha() or piece in self.special
            words = [piece] if whole else WORDS.findall(piece)
            inside += [number.setdefault(word, len(number)) for word in words]
            n_words.append(len(words))
        ids, first, count = self.encode_words(list(number))
        ids = ids[joined_ranges(first[inside], count[inside])]
        count = np.add.reduceat(count[inside], np.cumsum(n_words) - n_words)
        first = np.cumsum(count) - count

        which = pieces.indices.to_numpy()
        before = np.concatenate([[0], np.cumsum(count[which])])
        return ids[joined_ranges(first[which], count[which])], before[np.searchsorted(starts, offsets)]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        data = np.frombuffer(text.encode(), np.uint8)
        return self.encode_texts(data, np.array([0, len(data)]))[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(self.pieces[ids]).decode("utf-8", "replace")


@cache
def _encoder(file: bytes) -> BytePairEncoder:
    """One encoder per Python worker and vocabulary, as building it takes about a second."""
    return BytePairEncoder(file)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file's content, from a local path or any store that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def _ids(encoder: BytePairEncoder, texts: pa.Array) -> pa.ListArray:
    ids, offsets = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for _, data, places in text_runs(texts, limit=8 << 20):
        found, at = encoder.encode_texts(data, places)
        ids.append(found)
        offsets.append(offsets[-1][-1] + at[1:])
    return pa.ListArray.from_arrays(np.concatenate(offsets).astype(np.int32), np.concatenate(ids))


def _texts(encoder: BytePairEncoder, lists: pa.ListArray) -> pa.StringArray:
    return pa.array([encoder.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists], pa.string())


def encode(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The text's ids, array<int>; NULL and '' give an empty array.

    `vocabulary` is the path of the file; its content, a few MB, goes to the executors.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary(spark, vocabulary))

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        return _ids(_encoder(shared.value), texts)

    return ids(text)


def decode(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The text of an array of ids; NULL and an empty array give ''."""
    shared = spark.sparkContext.broadcast(read_vocabulary(spark, vocabulary))

    @F.arrow_udf(StringType())
    def texts(lists: pa.Array) -> pa.Array:
        return _texts(_encoder(shared.value), lists)

    return texts(ids)


def encode_and_decode(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """A struct of the text's `ids` and of `decoded`, the text that these ids give.

    Where both are needed, this encodes once. Of `decode(encode(text))` beside `encode(text)`, Spark runs the encoding twice.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary(spark, vocabulary))

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        ids = _ids(encoder, texts)
        return pa.StructArray.from_arrays([ids, _texts(encoder, ids)], names=["ids", "decoded"])

    return both(text)
