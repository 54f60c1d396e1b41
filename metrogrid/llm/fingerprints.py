"""Document fingerprints: all shingle hashes below a fixed threshold.

The hashes below the threshold are the same share of every document, whatever
its length, so sketches can be merged by union, and the overlap of two sketches
estimates both likeness and how far a small document is contained in a large
one. Short texts have too few such hashes to tell much, so that the LEAST_KEPT
lowest are kept of every text. Two sketches are compared up to the hash to which
both are complete; texts of fewer than LEAST_KEPT shingles are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogrid.llm.checkpoints import saved

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 8
LEAST_KEPT = 64


def _threshold(kept_share: float) -> int:
    return int(-2**63 + kept_share * 2**64)


def with_sketch(rows: DataFrame, text: Column, name: str, kept_share: float = KEPT_SHARE) -> DataFrame:
    """`rows` with the sorted sketch of `text` in column `name`; null counts as
    empty. A text of fewer than SHINGLE_WORDS words has one shingle of them all."""
    limit = _threshold(kept_share)
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    split = rows.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    # Shifted copies side by side give all runs of words in one pass.
    n = F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.lit(1))
    runs = F.arrays_zip(*[F.slice("_words", F.lit(k + 1), n).alias(f"w{k}") for k in range(SHINGLE_WORDS)])
    hashes = F.sort_array(F.array_distinct(F.transform(runs, lambda run: F.xxhash64(run))))
    return split.withColumn(name, F.filter(hashes, lambda h, i: (h < limit) | (i < LEAST_KEPT))).drop("_words")


def _comparable(a: Column, b: Column, kept_share: float) -> tuple[Column, Column]:
    """The hashes of both sketches up to the one to which both are complete."""
    def complete_to(sketch: Column) -> Column:
        highest = F.get(sketch, F.size(sketch) - 1)
        return F.when(F.size(sketch) < LEAST_KEPT, F.lit(2**63 - 1)).otherwise(
            F.greatest(highest, F.lit(_threshold(kept_share) - 1)))

    end = F.least(complete_to(a), complete_to(b))
    return F.filter(a, lambda h: h <= end), F.filter(b, lambda h: h <= end)


def likeness(a: Column, b: Column, kept_share: float = KEPT_SHARE) -> Column:
    """Estimated Jaccard similarity of two documents from their sketches; 1 for two
    without words."""
    low_a, low_b = _comparable(a, b, kept_share)
    common = F.size(F.array_intersect(low_a, low_b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(common / (F.size(low_a) + F.size(low_b) - common))


def containment(a: Column, b: Column, kept_share: float = KEPT_SHARE) -> Column:
    """Estimated share of document `a` that is also in `b`; 1 for one without words,
    null if `a` has no hash that a sketch of `b` would hold."""
    low_a, low_b = _comparable(a, b, kept_share)
    return F.when(F.size(a) == 0, 1.0).when(
        F.size(low_a) > 0, F.size(F.array_intersect(low_a, low_b)) / F.size(low_a))


def printed(sketch: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def next_lower(rows: DataFrame, key: str) -> DataFrame:
    """For each distinct `key`, the next lower one in `next_key`; the lowest is
    followed by the highest. Works on ranges of keys, then on the ranges' heads."""
    ranged = saved(rows.repartitionByRange(F.col(key)).withColumn("_range", F.spark_partition_id()))
    down = Window.partitionBy("_range").orderBy(F.col(key).desc())
    # One row for each range.
    heads = ranged.groupBy("_range").agg(F.max(key).alias("_head"))
    top = heads.agg(F.max("_head")).first()[0]
    after = F.lead("_head").over(Window.partitionBy(F.lit(0)).orderBy(F.col("_range").desc()))
    heads = heads.select("_range", F.coalesce(after, F.lit(top)).alias("_after"))
    return ranged.withColumn("next_key", F.lead(key).over(down)).join(F.broadcast(heads), "_range").withColumn(
        "next_key", F.coalesce("next_key", "_after")).drop("_range", "_after")


def compare_with_edits(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of documents and of edited copies, to see how they hold up.

    In the copy, the last third of the characters is replaced by as many from
    the start of the next document in descending order of `key`. Returns key,
    `n_chars`, `edited_text`, the sketches `sketch`, `edited_sketch` and
    `next_sketch`. Null texts count as empty; rows without a key are left out;
    of repeated keys, each row is compared, with one of the next key's texts.
    """
    own = with_sketch(docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text")), F.col("_text"), "_sketch")
    lengths = docs.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_to")).agg(
        F.max(F.floor(F.coalesce(F.length(text), F.lit(0)) / 3)).cast("int").alias("_take"))
    links = next_lower(lengths, "_to")
    given = own.join(links, F.col("_key") == F.col("next_key")).groupBy("_to").agg(
        F.min(F.struct(F.substring(F.col("_text"), F.lit(1), F.col("_take")).alias("start"),
                       F.col("_sketch").alias("sketch"))).alias("_next"))
    n_chars = F.length("_text")
    take = F.floor(n_chars / 3).cast("int")
    both = own.join(given, F.col("_key") == F.col("_to")).select(
        F.col("_key").alias(key), n_chars.cast("long").alias("n_chars"), F.col("_sketch").alias("sketch"),
        F.col("_next.sketch").alias("next_sketch"),
        F.concat(F.substring(F.col("_text"), F.lit(1), n_chars - take),
                 F.substring(F.col("_next.start"), F.lit(1), take)).alias("edited_text"))
    return with_sketch(both, F.col("edited_text"), "edited_sketch")
