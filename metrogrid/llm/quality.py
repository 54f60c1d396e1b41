"""Document quality and toxicity from classifiers and the sites' own records.

A classifier gives evidence for each document. Sites add to it: the rate of a
host is shrunk toward the rate of all documents, that of a path on the host
toward the host's, the more the fewer documents it has (hierarchical empirical
Bayes). How strongly to shrink follows from how much sites differ. A document's
own score doesn't count for its site, so that no evidence is used twice.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.llm.checkpoints import saved

FEATURES = 1 << 17
# Labelled documents learned from, about; chosen by a hash of their id.
SAMPLE_DOCS = 10_000
TARGETS = ("poor", "toxic")
# Pseudo-documents of prior evidence where sites don't differ.
MOST_PRIOR = 10_000.0


def _parts(text: Column) -> Column:
    """Distinct words, and marks for the share of symbols, capitals and repeated words."""
    words = F.split(F.lower(text), r"[^\p{L}]+")
    size = F.greatest(F.length(text), F.lit(1))
    marks = {
        "symbols": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,]+", "")) / size,
        "capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / size,
        "distinct": F.size(F.array_distinct(words)) / F.size(words),
    }
    return F.concat(F.array_distinct(words), F.array(*[
        F.concat(F.lit(f"#{name}="), F.floor(10 * share).cast("string")) for name, share in marks.items()]))


def _featured(docs: DataFrame, text: str) -> DataFrame:
    parts = docs.withColumn("_parts", _parts(F.coalesce(F.col(text), F.lit(""))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_parts", outputCol="_features").transform(parts)


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
          sample_docs: int = SAMPLE_DOCS) -> dict[str, LogisticRegressionModel]:
    """A classifier for each of TARGETS that has both classes among the labels
    (`quality` 0 or 1, `toxic` 0 or 1)."""
    share = min(1.0, sample_docs / max(1, labels.count()))
    chance = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_003)) / 1_000_003
    # At most about sample_docs rows of three numbers.
    sample = F.broadcast(labels.where(chance < share).select(
        key, (1 - F.col("quality")).cast("double").alias("poor"), F.col("toxic").cast("double").alias("toxic")))
    rows = saved(_featured(docs.select(key, text).join(sample, key), text).select("_features", *TARGETS))
    models = {}
    for target in TARGETS:
        known = rows.where(F.col(target).isNotNull())
        if known.select(target).distinct().count() == 2:
            models[target] = LogisticRegression(
                featuresCol="_features", labelCol=target, probabilityCol=f"_{target}", predictionCol=f"_{target}_class",
                rawPredictionCol=f"_{target}_raw", regParam=0.002, maxIter=30).fit(known)
    return models


def _logit(p: Column) -> Column:
    within = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(within / (1 - within))


def _strength(groups: DataFrame, target: str, toward: Column) -> float:
    """Pseudo-documents of prior evidence, by the method of moments: many if
    groups differ no more than the scores within a group do."""
    n, total = F.col("n"), F.col(target)
    row = groups.agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(n * (total / n - toward) ** 2).alias("spread"),
        F.sum(F.col(f"{target}_squares") - total ** 2 / n).alias("within")).first()
    if not row["n"] or row["n"] == row["groups"]:
        return MOST_PRIOR
    within = max(row["within"], 0.0) / (row["n"] - row["groups"])
    between = (row["spread"] - row["groups"] * within) / row["n"]
    return min(MOST_PRIOR, max(1.0, within / max(between, 1e-12)))


def score(docs: DataFrame, models: dict[str, LogisticRegressionModel], host: Column, path: Column,
          text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: key, probabilities `poor` and `toxic`, and the classifier's
    own `poor_text` and `toxic_text`.

    Documents without host or path form a site of their own. Null and empty
    texts are judged by the same features. A target without a classifier has
    probability 0. Repeated rows are judged one by one.
    """
    rows = _featured(docs.select(F.col(key), F.col(text), F.coalesce(host.cast("string"), F.lit("")).alias("_host"),
                                 F.coalesce(path.cast("string"), F.lit("")).alias("_path")), text)
    for model in models.values():
        rows = model.transform(rows)
    rows = saved(rows.select(key, "_host", "_path", *[
        (vector_to_array(f"_{t}")[1] if t in models else F.lit(0.0)).alias(f"{t}_text") for t in TARGETS]))

    return with_sites(rows, key)


def with_sites(rows: DataFrame, key: str) -> DataFrame:
    """Classifier scores `poor_text` and `toxic_text` combined with the scores of the
    other documents on the same `_host` and `_path`."""
    sums = [F.sum(f"{t}_text").alias(t) for t in TARGETS] + [F.sum(F.col(f"{t}_text") ** 2).alias(f"{t}_squares") for t in TARGETS]
    paths = saved(rows.groupBy("_host", "_path").agg(F.count("*").alias("n"), *sums))
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), *[
        F.sum(name).alias(name) for t in TARGETS for name in (t, f"{t}_squares")])
    total = hosts.agg(F.sum("n"), *[F.sum(t) for t in TARGETS]).first()
    rates = {t: (total[i + 1] or 0.0) / (total[0] or 1) for i, t in enumerate(TARGETS)}
    paths = paths.join(hosts.select("_host", F.col("n").alias("host_n"), *[
        F.col(t).alias(f"host_{t}") for t in TARGETS]), "_host")

    def combined(target: str) -> Column:
        k_host = _strength(hosts, target, F.lit(rates[target]))
        host_rate = lambda own, n: (F.col(f"host_{target}") - own + k_host * rates[target]) / (F.col("host_n") - n + k_host)
        k_path = _strength(paths, target, host_rate(F.lit(0.0), 0))
        own = F.col(f"{target}_text")
        site_rate = (F.col(target) - own + k_path * host_rate(own, 1)) / (F.col("n") - 1 + k_path)
        site = _logit(site_rate) - _logit(F.lit(rates[target]))
        return 1 / (1 + F.exp(-_logit(own) - site))

    return rows.join(paths, ["_host", "_path"]).select(
        key, *[combined(t).alias(t) for t in TARGETS], *[f"{t}_text" for t in TARGETS])
