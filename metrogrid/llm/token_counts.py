"""Exact token counts with bounded memory, also for huge documents.

For vocabularies whose pre-tokenizer drops white space, tokens never depend on
what lies beyond a white-space character. Texts up to one chunk are counted by
their distinct words, each encoded once. A longer text is encoded as
overlapping chunks with token offsets; two neighbours are spliced where both
start a token at the same place right after white space, and the overlap is
widened until there is such a place.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Runs between white space as tokenizers see it; Python's \s also has 1C-1F.
_WORD = re.compile(r"[\S\x1c-\x1f]+")

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
MAX_CACHED = 500_000
MAX_CACHED_CHARS = 64


class TokenCounter:
    """Counts tokens of texts with the vocabulary in the text of a ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        steps = (json.loads(tokenizer_json).get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        if (steps[0].get("type"), steps[0].get("behavior"), steps[0].get("invert")) != ("Split", "Removed", True):
            raise ValueError("only vocabularies whose pre-tokenizer drops white space are supported")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk_chars, overlap_chars
        self._cache: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if len(self._cache) > MAX_CACHED:
            self._cache.clear()
        cache = self._cache
        split = [_WORD.findall(t) if len(t) <= self.chunk else [] for t in texts]
        fresh = list(set(chain.from_iterable(split)).difference(cache))
        counts = map(len, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False))
        known = dict(zip(fresh, counts))
        long = {w: known.pop(w) for w in fresh if len(w) > MAX_CACHED_CHARS}
        cache.update(known)
        find = cache.__getitem__ if not long else lambda w: long[w] if w in long else cache[w]
        return [sum(map(find, words)) if len(t) <= self.chunk else self.count_spliced(t)
                for t, words in zip(texts, split)]

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where the tokens of text[begin:end] start, in the whole text."""
        encoded = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        return [begin + a for a, _ in encoded.offsets]

    def count_spliced(self, text: str) -> int:
        """Tokens of one text from overlapping chunks."""
        total, valid_from, begin, overlap = 0, 0, 0, self.overlap
        end = self.chunk + overlap
        here = self._starts(text, begin, end)
        while end < len(text):
            next_begin = end - overlap
            next_end = next_begin + self.chunk + overlap
            after = self._starts(text, next_begin, next_end)
            both = set(after).intersection(s for s in here if s > next_begin)
            border = min((s for s in both if text[s - 1].isspace() and text[s - 1] not in "\x1c\x1d\x1e\x1f"),
                         default=None)
            if border is None:
                # No common stable start: let this chunk reach further.
                overlap *= 2
                end = next_begin + overlap
                here = self._starts(text, begin, end)
                continue
            total += sum(valid_from <= s < border for s in here)
            valid_from, begin, end, here, overlap = border, next_begin, next_end, after, self.overlap
        return total + sum(s >= valid_from for s in here)


@lru_cache(maxsize=2)
def loaded(tokenizer_json: str, chunk_chars: int) -> TokenCounter:
    """The counter, kept with the words it has counted for later tasks of a worker."""
    return TokenCounter(tokenizer_json, chunk_chars)


def token_count_column(spark: SparkSession, text: Column, tokenizer_json: str,
                       chunk_chars: int = CHUNK_CHARS) -> Column:
    """Number of tokens of a text column, without added special tokens; null and
    empty texts have 0. Strings of special tokens inside a text count as these."""
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = loaded(vocabulary.value, chunk_chars)
        for batch in batches:
            counts: list[int] = []
            for start in range(0, len(batch), 1000):
                counts += counter.count([t or "" for t in batch[start:start + 1000].to_pylist()])
            yield pa.array(counts, pa.int64())

    return count.asNondeterministic()(text)
