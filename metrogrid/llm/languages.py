"""Language identification of documents that may mix languages.

Each language has a distribution over hashed byte trigrams. A document is cut
into stretches of bytes, and expectation-maximisation finds the proportions in
which the languages produced them. The language set is the one with the best
log-likelihood after a penalty for each further language (as in the Bayesian
information criterion).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
STRETCH = 48
EM_STEPS = 12
GROUP_BYTES = 4_000_000

# ASCII letters and all bytes of longer characters stay, the rest separates words.
_CLEAN = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that starts at each byte."""
    b = np.concatenate([_CLEAN[data], np.full(2, 32, np.uint32)])
    mixed = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(0x9E3779B1)
    # White space only carries no evidence.
    return np.where(b[:-2] + b[1:-1] + b[2:] == 96, 0, 1 + (mixed >> 16) % (BUCKETS - 1))


def _joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each ended by a space, and where each starts."""
    raw = [(t or "").encode() + b" " for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


class LanguageModel:
    """Log-likelihoods of trigram buckets for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.1
        smoothed[:, 0] = 1
        logs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        logs[:, 0] = 0
        self.logs = logs.astype(np.float32)

    def mixtures(self, texts: list[str | None], penalty: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Proportions (texts x languages) and whether each language is in the set."""
        data, starts = _joined(texts)
        grams = _trigrams(data)
        # Stretches never cross a text's border.
        per_text = -(-np.diff(starts) // STRETCH)
        first = np.concatenate([[0], per_text.cumsum()])
        text_of = np.repeat(np.arange(len(texts)), per_text)
        cuts = starts[text_of] + (np.arange(first[-1]) - first[text_of]) * STRETCH
        scores = np.stack([np.add.reduceat(log[grams], cuts) for log in self.logs], axis=1).astype(np.float64)
        top = scores.max(axis=1, keepdims=True)
        likely = np.exp(scores - top)
        shares = np.full((len(texts), len(self.languages)), 1 / len(self.languages))
        for _ in range(EM_STEPS):
            weight = likely * shares[text_of]
            weight /= weight.sum(axis=1, keepdims=True)
            shares = np.add.reduceat(weight, first[:-1]) / per_text[:, None]
        # Sets of the 1, 2, ... largest shares, by penalised likelihood.
        ranks = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1, kind="stable")
        best, chosen = np.full(len(texts), -np.inf), np.zeros(shares.shape, bool)
        for size in range(1, len(self.languages) + 1):
            within = np.where(ranks < size, np.maximum(shares, 1e-300), 0)
            within /= within.sum(axis=1, keepdims=True)
            fit = np.log(np.maximum((likely * within[text_of]).sum(axis=1), 1e-300))
            value = np.add.reduceat(fit, first[:-1]) - penalty * size * np.log(per_text + 1)
            better = value > best + 1e-9
            best, chosen = np.where(better, value, best), np.where(better[:, None], ranks < size, chosen)
        kept = np.where(chosen, shares, 0)
        return kept / kept.sum(axis=1, keepdims=True), chosen


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language. Without any such row the
    model knows no language, and everything is undetermined."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    languages = sorted(r[0] for r in rows.select(lang).distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    numbered = rows.select(
        F.lower(F.col(text)).alias("text"), F.array_position(F.lit(languages), F.col(lang)).alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for text_, lang_ in zip(batch.column(0), batch.column(1)):
                grams = _trigrams(np.frombuffer(text_.as_py().encode(), np.uint8))
                np.add.at(counts[lang_.as_py() - 1], grams, 1)
        of, bucket = counts.nonzero()
        yield pa.RecordBatch.from_arrays(
            [pa.array(of), pa.array(bucket), pa.array(counts[of, bucket])], ["lang", "bucket", "n"])

    # At most BUCKETS rows for each language reach the driver.
    found = numbered.mapInArrow(count, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), BUCKETS))
    counts[found["lang"], found["bucket"]] = found["n"]
    return LanguageModel(languages, counts)


def language_column(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct of the main language `lang`, its share of the text `score`, and all
    `languages` in the text, the largest share first. A text that is null or has
    no letter is `und` with score 0 and no languages."""
    shared = spark.sparkContext.broadcast((model.languages, model.logs))

    @F.arrow_udf("lang string, score double, languages array<string>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, logs = shared.value
        own = LanguageModel.__new__(LanguageModel)
        own.languages, own.logs = languages, logs
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("languages", pa.list_(pa.string()))])
        for batch in batches:
            rows = []
            for run in text_runs(batch.to_pylist()):
                shares, chosen = own.mixtures(run)
                order = np.argsort(-shares, axis=1, kind="stable")
                for share, ranks, n in zip(shares, order, chosen.sum(axis=1)):
                    rows.append((languages[ranks[0]], min(1.0, float(share[ranks[0]])), [languages[i] for i in ranks[:n]]))
            yield pa.array([dict(zip(("lang", "score", "languages"), r)) for r in rows], kind)

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                       F.array().cast("array<string>").alias("languages"))
    if not model.languages:
        return nothing
    return F.when(text.rlike(r"\p{L}"), identify.asNondeterministic()(F.lower(text))).otherwise(nothing)


def text_runs(texts: list[str | None]) -> Iterator[list[str | None]]:
    """`texts` in runs of about GROUP_BYTES, at least one text each."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= GROUP_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run
