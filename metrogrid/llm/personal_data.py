"""Personal data in documents: patterns, made consistent by a skip-chain CRF.

Patterns find complete e-mail addresses, IP addresses, card and phone numbers.
They miss the same data in another form: a phone number repeated without its
country code, the local part of an address. A conditional random field labels
all tokens that could belong to personal data. Neighbours are linked (the
chain), and so are distant tokens that are equal or contain the same long part
(the skips); loopy message passing spreads the patterns' labels over the links.
Names, that is local parts without a digit, are looked for as whole tokens and
linked to their address. Ordinary words of the corpus are no names: after
support@example.com, "support" still is a word like any other.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
LABELS = OTHER + 1

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where its run of digits does; without the look-behind, a huge
# run would be searched again from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\s]*[0-9@][^\s]*")
_WORD = re.compile(r"[^\s]+")
_EDGES = ".,;:!?\"'()[]{}<>|*#&%$"

SHAPES = 65_536
NAME = SHAPES  # the shape of all names: it says nothing about their label
EDGE_PART = 5
BP_STEPS = 8
MIN_PROBABILITY = 0.9
# A task hands on its counts when it has so many, to keep them small in memory.
MAX_COUNTS = 100_000
# A word is ordinary if it stands in this share of the documents, and in so many.
ORDINARY_SHARE = 0.001
ORDINARY_DOCS = 5
# The longest local part that an address can have.
MAX_NAME = 64


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so that long texts take linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at), at
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Spans (start, end, kind) by start and kind, and what looked like one of
    them but failed its check."""
    if not _HINT.search(text):
        return [], []
    spans, failed = [(a, b, 0) for a, b in _emails(text)], []
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]  # int() refuses very long runs
        good = all(len(p) <= 3 and int(p) <= 255 for p in parts)
        spans.append((*m.span(), 1)) if good else failed.append(m.span())
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((*m.span(), 2))
        elif len(digits) >= 14:
            failed.append(m.span())
    for m in _PHONE.finditer(text) if "+" in text else ():
        good = 10 <= sum(c.isdigit() for c in m[0]) <= 15
        spans.append((*m.span(), 3)) if good else failed.append(m.span())
    return sorted(spans, key=lambda s: (s[0], s[2])), failed


class Nodes:
    """Tokens of many documents that could be personal data, and their links."""

    def __init__(self) -> None:
        self.where: list[tuple[int, int, int]] = []  # document, start, end
        self.shape: list[int] = []
        self.label: list[int] = []  # of the pattern that covers it, else OTHER
        self.chain: list[tuple[int, int]] = []
        self.skip: list[tuple[int, int]] = []

    def add_names(self, doc: int, text: str, spans: list[tuple[int, int, int]], ordinary: frozenset[str]) -> None:
        """Tokens that repeat the name of an address in `text`, each linked to a
        node for that address. Names with a digit are nodes by `add` already."""
        names: dict[str, int | tuple[int, int]] = {}  # to the address, or to its node once it has one
        for start, end, kind in spans:
            if kind == 0:
                name = text[start:text.index("@", start)].strip(_EDGES).lower()
                if len(name) >= EDGE_PART and name not in ordinary and re.search("[a-z]", name) and not _HINT.search(name):
                    names.setdefault(name, (start, end))
        for m in _WORD.finditer(text) if names else ():
            token = m[0].strip(_EDGES)
            address = names.get(token.lower())
            if address is None:
                continue
            if isinstance(address, tuple):
                names[token.lower()] = address = self._node(doc, *address, NAME, 0)
            start = m.start() + len(m[0]) - len(m[0].lstrip(_EDGES))
            self.skip.append((address, self._node(doc, start, start + len(token), NAME, OTHER)))

    def _node(self, doc: int, start: int, end: int, shape: int, label: int) -> int:
        self.where.append((doc, start, end))
        self.shape.append(shape)
        self.label.append(label)
        return len(self.where) - 1

    def add(self, doc: int, text: str, spans: list[tuple[int, int, int]], failed: list[tuple[int, int]]) -> None:
        last_end, before, seen, at, bad = -2, -1, {}, 0, 0
        for m in _TOKEN.finditer(text) if _HINT.search(text) else ():
            raw = m[0]
            token = raw.strip(_EDGES)
            start = m.start() + len(raw) - len(raw.lstrip(_EDGES))
            end, node = start + len(token), len(self.where)
            if not token:
                continue
            while at < len(spans) and spans[at][1] <= start:
                at += 1
            while bad < len(failed) and failed[bad][1] <= start:
                bad += 1
            covered = at < len(spans) and spans[at][0] < end
            wrong = bad < len(failed) and failed[bad][0] < end and not covered
            # Runs of letters, and of digits longer than any number here, count as equally long.
            shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"9{20,}", "99", re.sub(r"[0-9]", "9", token))) + "!" * wrong
            self._node(doc, start, end, zlib.crc32(shape.encode()) % SHAPES, spans[at][2] if covered else OTHER)
            if m.start() == last_end + 1:
                self.chain.append((before, node))
            last_end, before = m.end(), node
            # Each part links to the latest token that has it: linear in repeats.
            for part in {token.lower(), *re.split(r"[@()]", token.lower())}:
                if len(part) >= EDGE_PART and not wrong:
                    if part in seen:
                        self.skip.append((seen[part], node))
                    seen[part] = node


class PersonalDataModel:
    """CRF potentials: of shapes, of chain links and of skip links; and the
    ordinary words."""

    def __init__(self, shapes: np.ndarray, chain: np.ndarray, skip: np.ndarray, ordinary: frozenset[str] = frozenset()):
        share = (shapes.sum(axis=0) + 1) / (shapes.sum() + LABELS)
        known = np.log((shapes + 2 * share) / (shapes.sum(axis=1, keepdims=True) + 2))
        self.unary = np.concatenate([known, np.zeros((1, LABELS))])
        self.ordinary = ordinary
        self.chain, self.skip = self._association(chain), self._association(skip)

    @staticmethod
    def _association(pairs: np.ndarray) -> np.ndarray:
        """Log of how much more often labels meet than by chance; symmetric."""
        joint = pairs + pairs.T + 1.0 + 200.0 * np.eye(LABELS)
        joint /= joint.sum()
        alone = joint.sum(axis=0)
        return np.log(joint / np.outer(alone, alone))

    def probabilities(self, nodes: Nodes) -> np.ndarray:
        """Label probabilities of all nodes after loopy message passing. Tokens
        that a pattern covers keep their label."""
        unary = self.unary[nodes.shape].copy()
        label = np.array(nodes.label)
        fixed = label < OTHER
        unary[fixed] = -30.0
        unary[fixed, label[fixed]] = 0.0
        links = np.array(nodes.chain + nodes.skip, np.int64).reshape(-1, 2)
        kind = np.concatenate([np.broadcast_to(p, (n, LABELS, LABELS)) for p, n in
                               ((self.chain, len(nodes.chain)), (self.skip, len(nodes.skip)))])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        kind, n = np.concatenate([kind, kind]), len(links)
        messages = np.zeros((2 * n, LABELS))
        reverse = np.concatenate([np.arange(n, 2 * n), np.arange(n)])
        belief = unary.copy()
        for _ in range(BP_STEPS if n else 0):
            sent = belief[source] - messages[reverse]
            new = np.logaddexp.reduce(kind + sent[:, :, None], axis=1)
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
            belief = unary.copy()
            np.add.at(belief, target, messages)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)

    def find(self, texts: list[str | None]) -> list[list[tuple[int, int, int, bool]]]:
        """Spans of each text as (start, end, kind, found by a pattern), in order."""
        nodes, out = Nodes(), []
        for doc, text in enumerate(texts):
            spans, failed = pattern_spans(text or "")
            out.append([(*s, True) for s in spans])
            nodes.add(doc, text or "", spans, failed)
            nodes.add_names(doc, text or "", spans, self.ordinary)
        if nodes.where:
            chances = self.probabilities(nodes)
            best = chances.argmax(axis=1)
            for i in np.flatnonzero((best != OTHER) & (np.array(nodes.label) == OTHER)
                                    & (chances.max(axis=1) >= MIN_PROBABILITY)):
                doc, start, end = nodes.where[i]
                out[doc].append((start, end, int(best[i]), False))
        return [sorted(spans, key=lambda s: (s[0], s[2], s[1])) for spans in out]


def learn(docs: DataFrame, text: str = "text") -> PersonalDataModel:
    """Fit the potentials piecewise on the patterns' own labels in all documents, and
    find the ordinary words of these. Names are left out of the fit, as no pattern
    can label them."""
    total = docs.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int, int], int] = defaultdict(int)

        def counted() -> pa.RecordBatch:
            columns = zip(*[(*k, n) for k, n in found.items()] or [("shape", 0, OTHER, 0)])
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["what", "a", "b", "n"])

        for batch in batches:
            for value in batch.column(0):
                content, nodes = value.as_py() or "", Nodes()
                spans, failed = pattern_spans(content)
                nodes.add(0, content, spans, failed)
                for word in {w.strip(_EDGES) for w in set(content.lower().split())}:
                    if EDGE_PART <= len(word) <= MAX_NAME:
                        found["word " + word, 0, 0] += 1
                for pair in zip(nodes.shape, nodes.label):
                    found["shape", *pair] += 1
                for what, links in (("chain", nodes.chain), ("skip", nodes.skip)):
                    for a, b in links:
                        found[what, nodes.label[a], nodes.label[b]] += 1
                if len(found) >= MAX_COUNTS:
                    yield counted()
                    found.clear()
        yield counted()

    tables = {"shape": np.zeros((SHAPES, LABELS)), "chain": np.zeros((LABELS, LABELS)), "skip": np.zeros((LABELS, LABELS))}
    ordinary, least = set(), max(ORDINARY_DOCS, ORDINARY_SHARE * total)
    # At most (SHAPES + 2 * LABELS) * LABELS rows, and the ordinary words: at most
    # 1 / ORDINARY_SHARE times the words of an average document.
    for row in docs.select(text).mapInArrow(count, "what string, a long, b long, n long").groupBy("what", "a", "b").agg(
            F.sum("n").alias("n")).where(~F.col("what").startswith("word ") | (F.col("n") >= least)).toLocalIterator():
        if row["what"].startswith("word "):
            ordinary.add(row["what"][5:])
        else:
            tables[row["what"]][row["a"], row["b"]] = row["n"]
    return PersonalDataModel(tables["shape"], tables["chain"], tables["skip"], frozenset(ordinary))


def personal_data_column(spark: SparkSession, text: Column, model: PersonalDataModel) -> Column:
    """Array of spans: `start`, `end` (code points, end exclusive), `kind`, and
    whether a pattern found it. Null and empty texts have none."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<start:long,end:long,kind:string,by_pattern:boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()),
                                   ("by_pattern", pa.bool_())]))
        for batch in batches:
            found = []
            for start in range(0, len(batch), 500):
                found += shared.value.find(batch[start:start + 500].to_pylist())
            yield pa.array([[{"start": a, "end": b, "kind": KINDS[k], "by_pattern": p} for a, b, k, p in spans]
                            for spans in found], kind)

    return find.asNondeterministic()(text)


def redact_column(spark: SparkSession, text: Column, model: PersonalDataModel) -> Column:
    """The text with each span of personal data replaced by its kind in angle
    brackets, as in ``<phone>``; overlapping spans become one. Null stays null."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out: list[str | None] = []
            for start in range(0, len(batch), 500):
                texts = batch[start:start + 500].to_pylist()
                out += [None if t is None else _replace(t, s) for t, s in zip(texts, shared.value.find(texts))]
            yield pa.array(out, pa.string())

    return redact.asNondeterministic()(text)


def _replace(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    parts, done = [], 0
    for start, end, kind, _ in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
