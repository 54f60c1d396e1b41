"""Licence notices in documents, found through a positional index of rare words.

Each licence has a template. Its words that are rarest in the corpus are indexed
with their positions. A document looks up those of its words that are indexed;
each hit proposes where a template would start. Where hits agree on the start, but
for a few words left out or added, the template's words are looked for in their
order, together with a phrase that must be there.
Plain phrases (`PHRASES`) are reported wherever they stand.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that are reported by themselves, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Licences known by a name and a version: label, name, versions. The first group
# also has the notice that the Free Software Foundation gives in its licences.
_GNU = (
    ("gpl", "gnu general public license", ("1", "2", "3")),
    ("lgpl", "gnu library general public license", ("2",)),
    ("lgpl", "gnu lesser general public license", ("2 1", "3")),
    ("agpl", "gnu affero general public license", ("3",)),
)
_NAMED = (
    *_GNU,
    ("gpl", "gpl", ("1", "2", "3")),
    ("lgpl", "lgpl", ("2 1", "3")),
    ("agpl", "agpl", ("3",)),
    ("gfdl", "gnu free documentation license", ("1 1", "1 2", "1 3")),
    ("epl", "eclipse public license", ("1 0", "2 0")),
    ("mpl", "mozilla public license", ("1 1", "2 0")),
    ("apache", "apache license", ("1 1", "2 0")),
    ("artistic", "artistic license", ("1 0", "2 0")),
    ("bsl", "boost software license", ("1 0",)),
)
# Creative Commons: the part of the label, and how the notices write it.
_CC_PARTS = {"by": ("attribution",), "nc": ("noncommercial", "non commercial"), "sa": ("sharealike", "share alike"),
             "nd": ("noderivatives", "noderivs", "no derivatives")}
_CC_KINDS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("2 0", "2 5", "3 0", "4 0")


def _dotted(label: str, version: str) -> str:
    return f"{label}-{version.replace(' ', '.') if ' ' in version else version + '.0'}"


def _templates() -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """Label, notice, and phrases that it must contain; words as _words() gives them."""
    yield "apache-2.0", "licensed under the apache license version 2 0", ("apache license", "2")
    yield "mit", "released under the mit license", ("mit license",)
    yield ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           ("hereby granted free of charge",))
    yield ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           ("source and binary forms",))
    yield "bsd", "licensed under the bsd license", ("bsd",)
    yield "bsd", "use of this source code is governed by a bsd style license", ("bsd style license",)
    yield "gpl-3.0", "this work is licensed under the gnu general public license version 3", ("gnu general public license version 3",)
    yield "mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)
    yield ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           ("with or without fee",))
    yield "unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)
    yield "cc0-1.0", "under cc0", ("cc0",)
    yield "cc0-1.0", "cc0 1 0 universal", ("cc0 1 0",)
    yield "cc0-1.0", "under the creative commons zero", ("creative commons zero",)
    yield "cc0-1.0", "has waived all copyright and related or neighboring rights to", ("waived all copyright and related",)
    for label, name, versions in _NAMED:
        if label not in PHRASES.values():
            yield label, f"licensed under the {name}", (name,)
        for version in versions:
            for written in (version, f"version {version}", f"v {version}", f"v{version}"):
                yield _dotted(label, version), f"licensed under the {name} {written}", (f"{name} {written}",)
            if name == label:
                yield _dotted(label, version), f"under the {name}v{version}", (f"{name}v{version}",)
    for label, name, versions in _GNU:
        for version in versions:
            yield (_dotted(label, version), f"redistribute it and or modify it under the terms of the {name} as published by the "
                   f"free software foundation either version {version} of the license", (name, f"version {version} of the license"))
            yield _dotted(label, version), f"under the terms of version {version} of the {name}", (f"version {version} of the {name}",)
    for kind in _CC_KINDS:
        for version in _CC_VERSIONS:
            short = f"cc {kind.replace('-', ' ')} {version}"
            yield _dotted(f"cc-{kind}", version), f"licensed under {short}", (short,)
        for parts in itertools.product(*[_CC_PARTS[part] for part in kind.split("-")]):
            name = f"creative commons {' '.join(parts)}"
            yield f"cc-{kind}", f"licensed under a {name} license", (f"{name} license",)
            for version in _CC_VERSIONS:
                for written in (version, f"license {version}", f"license version {version}"):
                    yield _dotted(f"cc-{kind}", version), f"licensed under a {name} {written}", (f"{name} {written}",)


TEMPLATES = tuple(_templates())

# Indexed words of each template, hits that must agree, by how many words their
# starts may differ ("the terms of" is often added), and the share of a template's
# words that must be there in order.
RARE_WORDS = 4
MIN_HITS = 2
SLACK = 3
MIN_COVERAGE = 0.75

# Bytes of words: digits, letters in lower case, and all of longer characters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def word_rarity(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Inverse document frequency over all of `docs` of each template word."""
    vocabulary = {w for _, notice, _ in TEMPLATES for w in notice.encode().split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = defaultdict(int), 0
        for batch in batches:
            rows += batch.num_rows
            for value in batch.column(0):
                for word in vocabulary.intersection(_words(value.as_py())):
                    found[word.decode()] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(["", *found], pa.string()), pa.array([rows, *found.values()], pa.int64())], ["word", "n"])

    # One row for each template word, and the number of documents.
    counts = dict(docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n")).toPandas().itertuples(index=False))
    total = counts.pop("", 0)
    return {w.decode(): math.log((total + 1) / (counts.get(w.decode(), 0) + 1)) for w in vocabulary}


def _bits(notice: list[bytes]) -> dict[bytes, int]:
    """For each word of a notice, a number with the bits of its positions set."""
    bits: dict[bytes, int] = defaultdict(int)
    for position, word in enumerate(notice):
        bits[word] |= 1 << position
    return dict(bits)


def _in_order(bits: dict[bytes, int], size: int, words: list[bytes]) -> tuple[int, int]:
    """How many of a notice's `size` words stand in `words` in the same order, and
    how many of `words` it takes to find them (the longest common subsequence, with
    all positions of the notice in the bits of one number)."""
    full = (1 << size) - 1
    open_, most, taken = full, 0, 0
    for i, word in enumerate(words):
        if word in bits:
            hit = open_ & bits[word]
            open_ = ((open_ + hit) | (open_ - hit)) & full
            if size - open_.bit_count() > most:
                most, taken = size - open_.bit_count(), i + 1
    return most, taken


class LicenseIndex:
    def __init__(self, rarity: dict[str, float]):
        self.templates = [(label, notice.encode().split(), [p.encode().split() for p in phrases])
                          for label, notice, phrases in TEMPLATES]
        self.bits = [(_bits(notice), _bits(notice[::-1])) for _, notice, _ in self.templates]
        self.needed = [frozenset(w for phrase in phrases for w in phrase) for _, _, phrases in self.templates]
        self.phrases = [(p.encode().split(), label) for p, label in PHRASES.items()]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words, _) in enumerate(self.templates):
            rare = sorted(set(words), key=lambda w: (-rarity.get(w.decode(), math.inf), w))[:RARE_WORDS]
            for position, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((number, position))
        self.starts = {words[0] for words, _ in self.phrases}
        self.keys = self.starts.union(self.postings)

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, int, int, bool, float]]]:
        """Number of words, and places as (label, first word, end, is a plain
        phrase, score), in order."""
        words, places, votes = _words(text), set(), defaultdict(set)
        for at, word in [(i, w) for i, w in enumerate(words) if w in self.keys]:
            if word in self.starts:
                for phrase, label in self.phrases:
                    if words[at:at + len(phrase)] == phrase:
                        places.add((at, at + len(phrase), label, True, 1.0))
            for number, position in self.postings.get(word, ()):
                votes[at - position, number].add(word)
        last: dict[str, tuple[int, int, str, bool, float]] = {}
        for start, number in sorted(votes):
            hits = set().union(*[votes.get((start + k, number), ()) for k in range(-SLACK, SLACK + 1)])
            place = self._verify(number, start, words) if len(hits) >= MIN_HITS else None
            if not place:
                continue
            # Close starts and like templates find the same notice: the best one stays.
            before = last.get(place[2])
            if before and place[0] < before[1]:
                if place[4] <= before[4]:
                    continue
                places.discard(before)
            last[place[2]] = place
            places.add(place)
        # A licence without its version gives way to the same one with it.
        exact = {(label.rpartition("-")[0], at) for a, b, label, plain, _ in places
                 if not plain and label[-1].isdigit() for at in range(a, b)}
        places = {p for p in places if p[3] or not any((p[2], at) in exact for at in range(p[0], p[1]))}
        return len(words), [(label, a, b, plain, score) for a, b, label, plain, score in sorted(places)]

    def _verify(self, number: int, start: int, words: list[bytes]) -> tuple[int, int, str, bool, float] | None:
        """The notice of a template at about `start`, if it is there."""
        label, notice, phrases = self.templates[number]
        forward, backward = self.bits[number]
        first = max(start - SLACK, 0)
        near = words[first:max(start + len(notice) + SLACK, 0)]
        if not self.needed[number].issubset(near):
            return None
        found, end = _in_order(forward, len(notice), near)
        if found < MIN_COVERAGE * len(notice):
            return None
        there = near[end - _in_order(backward, len(notice), near[end - 1::-1])[1]:end]
        if not all(any(there[i:i + len(phrase)] == phrase for i in range(len(there))) for phrase in phrases):
            return None
        return first + end - len(there), first + end, label, False, found / len(notice)


PLACES = "n_words long, places array<struct<label:string,start:long,end:long,is_phrase:boolean,score:double>>"


def license_column(spark: SparkSession, text: Column, rarity: dict[str, float]) -> Column:
    """Struct of `n_words` and `places`: each licence notice or phrase with its
    label, word range and score. A null or empty text has 0 words, no places."""

    @F.arrow_udf(PLACES)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = LicenseIndex(rarity)
        place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                           ("is_phrase", pa.bool_()), ("score", pa.float64())])
        kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(place))])
        names = place.names
        for batch in batches:
            found = (index.scan(value.as_py()) for value in batch)
            yield pa.array([{"n_words": n, "places": [dict(zip(names, p)) for p in places]} for n, places in found], kind)

    return scan.asNondeterministic()(text)
