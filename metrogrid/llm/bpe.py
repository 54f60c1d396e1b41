"""Byte-level BPE encoding and decoding over a trie of distinct words.

BPE has a useful property: the encoding of a prefix is the encoding of a
shorter prefix plus one token, and that last token is unique. So one integer per
trie node, the last token of the node's prefix, describes the encodings of all
words below it. Distinct words are visited in sorted order, which is the
depth-first order of their trie; what neighbours share is computed once.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space as tokenizers see it; Python's \s also has the separators 1C-1F.
_SPACE, _SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# A run of white space with the word after it: no pre-token crosses its borders.
_SEGMENT = re.compile(f"{_SPACE}*{_SOLID}+|{_SPACE}+")
# The split pattern of byte-level BPE vocabularies of this family.
_PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Encodings that a worker keeps: two generations of this size each. A full one
# replaces the older, whose words come back when they are seen again.
MAX_CACHE_BYTES = 16 << 20
MAX_CACHED_PAIRS = 150_000
MAX_CACHED_CHARS = 64
GROUP_CHARS = 500_000
GROUP_TOKENS = 250_000


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file:
    printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary, from the text of its ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model, alphabet = config["model"], byte_alphabet()
        pre = config.get("pre_tokenizer") or {}
        if (pre.get("type"), pre.get("add_prefix_space")) != ("ByteLevel", False) or config.get("normalizer"):
            raise ValueError("only byte-level vocabularies without normalizer or prefix space are supported")
        raw = {text: "".join(chr(alphabet[c]) for c in text) for text in model["vocab"]
               if all(c in alphabet for c in text)}
        self.ids = {raw[text]: i for text, i in model["vocab"].items() if text in raw}
        self.merges: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            merged = model["vocab"][left + right]
            if merged in self.halves:
                raise ValueError(f"token {merged} has two merges")
            a, b = model["vocab"][left], model["vocab"][right]
            self.merges[a, b] = rank
            self.halves[merged] = (rank, a, b)
        self.special = {t["content"]: t["id"] for t in config.get("added_tokens") or []}
        self.bytes = {i: text.encode("latin-1") for text, i in self.ids.items()}
        self.bytes |= {i: text.encode() for text, i in self.special.items()}
        self._special = re.compile("(" + "|".join(
            re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self.forget()

    def forget(self) -> None:
        """Drop all but the vocabulary."""
        self._cache: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._cache_bytes = 0
        self._apart: dict[tuple[int, int], bool] = {}

    def _border_holds(self, left: int, right: int) -> bool:
        """Whether BPE leaves `left` and `right` side by side.

        Replays their merges backwards. At each moment the border lies between
        two pieces; had a merge joined these before either went into a larger
        piece of its own side, the border would have vanished.
        """
        never, byte = len(self.merges), (-1, 0, 0)
        ends_left = ends_right = never
        while True:
            joined = self.merges.get((left, right), never)
            # Equal ranks are merged from left to right.
            if joined < ends_left and joined <= ends_right and joined < never:
                return False
            made_left, made_right = self.halves.get(left, byte), self.halves.get(right, byte)
            if made_left == made_right == byte:
                return True
            if made_left[0] > made_right[0]:
                ends_left, _, left = made_left
            else:
                ends_right, right, _ = made_right

    def _extend(self, last: list[int], word: str) -> None:
        """`last` has the last token of each prefix so far, with 0 for the empty
        one; go on to all prefixes of `word`."""
        ids, apart = self.ids, self._apart
        for end in range(len(last), len(word) + 1):
            # Only one token fits, so the order is free; most tokens are short.
            for begin in range(end - 1, -1, -1):
                token = ids.get(word[begin:end])
                if token is None:
                    continue
                if begin:
                    pair = (last[begin], token)
                    holds = apart.get(pair)
                    if holds is None:
                        holds = apart[pair] = self._border_holds(*pair)
                    if not holds:
                        continue
                last.append(token)
                break

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Packed 32-bit token ids of each distinct pre-token."""
        out, last, before = {}, [0], ""
        for raw, word in sorted((w.encode().decode("latin-1"), w) for w in words):
            shared, most = 0, min(len(raw), len(before))
            while shared < most and raw[shared] == before[shared]:
                shared += 1
            del last[shared + 1:]
            self._extend(last, raw)
            tokens, end = array("i"), len(raw)
            while end:
                tokens.append(last[end])
                end -= len(self.bytes[last[end]])
            tokens.reverse()
            out[word] = tokens.tobytes()
            before = raw
        return out

    def _segments(self, text: str) -> list[str]:
        if self._special is None or not self._special.search(text):
            return _SEGMENT.findall(text)
        parts = self._special.split(text)  # special strings are at the odd places
        return list(chain.from_iterable([p] if i % 2 else _SEGMENT.findall(p) for i, p in enumerate(parts)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit token ids of each text."""
        if self._cache_bytes > MAX_CACHE_BYTES:
            self._older, self._cache, self._cache_bytes = self._cache, {}, 0
        if len(self._apart) > MAX_CACHED_PAIRS:
            self._apart = {}
        cache = self._cache
        if not cache:
            cache.update((t, np.int32(i).tobytes()) for t, i in self.special.items())
        split = [self._segments(t) for t in texts]
        unseen = set(chain.from_iterable(split)).difference(cache)
        again = {s: self._older[s] for s in unseen.intersection(self._older)}
        fresh = {s: [s] if s[1:].isalpha() and s[0] == " " else _PRETOKEN.findall(s)
                 for s in unseen.difference(again)}
        parts = set(chain.from_iterable(fresh.values()))
        words = {p: found for p in parts if (found := cache.get(p) or self._older.get(p)) is not None}
        words |= self.encode_words(parts.difference(words))
        known = {s: b"".join(map(words.__getitem__, parts)) for s, parts in fresh.items()}
        long = {s: known.pop(s) for s in fresh if len(s) > MAX_CACHED_CHARS}
        known |= again
        cache.update(known)
        self._cache_bytes += sum(map(sys.getsizeof, chain(known, known.values())))
        if long:
            return [b"".join([long[s] if s in long else cache[s] for s in segments]) for segments in split]
        return [b"".join(map(cache.__getitem__, segments)) for segments in split]


@lru_cache(maxsize=2)
def loaded(tokenizer_json: str) -> ByteBpe:
    """The vocabulary, kept for later tasks of a worker."""
    return ByteBpe(tokenizer_json)


@lru_cache(maxsize=2)
def token_bytes(tokenizer_json: str) -> pa.LargeBinaryArray:
    """The bytes of each token id, and an empty last entry for unknown ids."""
    known = ByteBpe(tokenizer_json).bytes
    return pa.array([known.get(i, b"") for i in range(max(known) + 2)], pa.large_binary())


def runs(sizes: pa.Array, most: int) -> Iterator[slice]:
    """Ranges of rows whose `sizes` add up to at most `most`; a larger row is alone."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield slice(start, end)
        start = end


def encode(bpe: ByteBpe, texts: pa.StringArray) -> Iterator[pa.ListArray]:
    """Token ids of each text, run by run; null stays null."""
    for rows in runs(pc.utf8_length(texts), GROUP_CHARS):
        packed = bpe.encode([t or "" for t in texts[rows].to_pylist()])
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
        yield pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)), mask=texts[rows].is_null())


def decode(ids: pa.ListArray, table: pa.LargeBinaryArray) -> pa.StringArray:
    """The text of each list of token ids; null stays null, unknown ids are
    skipped, broken UTF-8 gives U+FFFD."""
    flat = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
    unknown = len(table) - 1
    pieces = table.take(pa.array(np.where((flat < 0) | (flat > unknown), unknown, flat)))
    sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], sizes.cumsum()])
    borders = np.concatenate([[0], ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).cumsum()])
    joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [
        None, pa.py_buffer(ends[borders].astype(np.int64)), pieces.buffers()[2]])
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([x.as_py().decode("utf-8", "replace") for x in joined], pa.string())
    return pc.if_else(ids.is_valid(), texts, None)


def encode_column(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """Token ids (array of int) of a text column; null stays null, an empty text
    gives an empty array. Strings of added tokens become those tokens."""
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = loaded(vocabulary.value)
        try:
            for batch in batches:
                yield from encode(bpe, batch)
        finally:
            # The worker waits for other tasks now; its memory is theirs.
            bpe.forget()
            pa.default_memory_pool().release_unused()

    return encode_texts.asNondeterministic()(text)


def decode_column(spark: SparkSession, ids: Column, tokenizer_json: str) -> Column:
    """The text of an array of token ids; null stays null."""
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_bytes(vocabulary.value)
        for batch in batches:
            for rows in runs(batch.value_lengths(), GROUP_TOKENS):
                yield decode(batch[rows], table)

    return decode_ids.asNondeterministic()(ids)


def tokenize(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of column `text` in column `ids`; a column that
    already has that name is replaced. All other columns and rows stay."""
    return docs.withColumn(ids, encode_column(docs.sparkSession, F.col(text), tokenizer_json))


def detokenize(docs: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """`docs` with column `text` replaced by what the token ids in `ids` stand for."""
    return docs.withColumn(text, decode_column(docs.sparkSession, F.col(ids), tokenizer_json))
