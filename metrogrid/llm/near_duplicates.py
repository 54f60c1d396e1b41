"""Groups of near-duplicate documents by MinHash, odd sketches and exact checks.

1. Documents with equal shingle sets are one node.
2. MinHash samples in bands give buckets of nodes that may be similar. In each
   bucket, all nodes are compared with its most central one only, the pivot, so
   the number of pairs grows with the bucket, not with its square.
3. Odd sketches, bitmaps of the samples' parity, drop pairs that are far apart:
   the bits in which two of them differ tell the similarity.
4. The other pairs are compared on their full sets. The symmetric difference of
   a node and its pivot is kept: for two nodes x, y of one pivot p,
   |x ^ y| = |(x ^ p) ^ (y ^ p)|, so all further links around a pivot follow
   exactly from these small differences.
5. Connected components of the links are the groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.llm.checkpoints import id_set, saved
from metrogrid.llm.components import connected_components
from metrogrid.llm.shingles import SAMPLES, min_hashes, mixed, most_different_bits, odd_sketch, shingle_set, word_hashes

BAND_ROWS = 4
# Chance that a pair right at the threshold shares no bucket.
MISS_CHANCE = 1e-6
# A pair less similar than this isn't compared; similar nodes both that far from
# a pivot meet in buckets without it.
FAR = 0.4
# Shingles of differences in one task; larger pivots' groups are split in blocks.
BLOCK_SHINGLES = 2_000_000
TEXTS_AT_ONCE = 500


def band_count(percent: int) -> int:
    """Bands needed for MISS_CHANCE, at most what the samples give."""
    same = (percent / 100) ** BAND_ROWS
    needed = 1 if same == 1 else math.ceil(math.log(MISS_CHANCE) / math.log(1 - same))
    if needed * BAND_ROWS > SAMPLES:
        raise ValueError(f"a similarity of {percent} % is too low for {SAMPLES} samples")
    return needed


def _described(text: Column, shingle_words: int, bands: int) -> Column:
    """Struct of each text's `n_shingles`, `set_id`, `bands` and `sketch`."""

    @F.arrow_udf("n_shingles long, set_id binary, bands array<long>, sketch array<long>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64())),
                          ("sketch", pa.list_(pa.int64()))])
        numbers = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            rows = []
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                for words in word_hashes(batch[start:start + TEXTS_AT_ONCE].to_pylist()):
                    shingles = shingle_set(words, shingle_words)
                    if not len(shingles):
                        rows.append({"n_shingles": 0})
                        continue
                    samples, keys = min_hashes(shingles), mixed(numbers)
                    for row in samples[:bands * BAND_ROWS].reshape(bands, BAND_ROWS).T:
                        keys = mixed(keys ^ row)
                    rows.append({"n_shingles": len(shingles), "bands": keys.view(np.int64), "sketch": odd_sketch(samples),
                                 "set_id": hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()})
            yield pa.array(rows, kind)

    return describe.asNondeterministic()(text)


def _compared(pivot_text: Column, text: Column, shingle_words: int) -> Column:
    """Struct of the set sizes of two texts and their symmetric difference."""

    @F.arrow_udf("pivot_size long, size long, difference array<long>")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("pivot_size", pa.int64()), ("size", pa.int64()), ("difference", pa.list_(pa.int64()))])
        for batch in batches:
            rows = []
            for start in range(0, len(batch[0]), TEXTS_AT_ONCE):
                a, b = ([shingle_set(w, shingle_words) for w in word_hashes(side[start:start + TEXTS_AT_ONCE].to_pylist())]
                        for side in batch)
                rows += [{"pivot_size": len(x), "size": len(y),
                          "difference": np.setxor1d(x, y, assume_unique=True).view(np.int64)} for x, y in zip(a, b)]
            yield pa.array(rows, kind)

    return compare.asNondeterministic()(pivot_text, text)


def _linked(total: Column, differing: Column, percent: int) -> Column:
    """Jaccard similarity of at least `percent` from set sizes, in whole numbers:
    the intersection is (total - differing) / 2, the union (total + differing) / 2."""
    return 100 * (total - differing) >= percent * (total + differing)


def _candidates(nodes: DataFrame) -> DataFrame:
    """Pairs of each bucket's pivot and another node that isn't far from it."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = saved(buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"))
    # The most central node has most neighbours in all its buckets together.
    central = shared.join(shared.groupBy("node").agg(F.sum("n").alias("weight")), "node")
    pivots = central.groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("top"))
    pairs = shared.join(pivots, "bucket").select(F.col("top.node").alias("pivot"), "node").where(
        "pivot != node").distinct()
    sketches = nodes.select("node", "sketch")
    differing = F.aggregate(F.zip_with("sketch", "pivot_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                            F.lit(0), lambda total, n: total + n)
    return pairs.join(sketches, "node").join(
        sketches.select(F.col("node").alias("pivot"), F.col("sketch").alias("pivot_sketch")), "pivot").where(
        differing <= most_different_bits(FAR)).select("pivot", "node")


def _links_around_pivots(compared: DataFrame, percent: int) -> DataFrame:
    """Links between nodes of one pivot of which at least one has no link to it."""
    size = F.size("difference") + 1
    groups = compared.groupBy("pivot").agg(
        F.ceil(F.sum(size) / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("n"),
        F.sum((~F.col("linked")).cast("int")).alias("loose")).where("loose > 0 and n > 1")
    rows = compared.join(groups, "pivot").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # Each pair of blocks meets in one task: (row, column) with row <= column.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = rows.select("pivot", "node", "size", "difference", "linked", "block", other.alias("other")).select(
        "pivot", "node", "size", "difference", "linked", "block",
        F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"))

    def link(table: pa.Table) -> pa.Table:
        node, sizes = table["node"].to_numpy(), table["size"].to_numpy()
        loose = ~table["linked"].to_numpy()
        lists = table["difference"].combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        values, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(node)), lengths)
        order = np.argsort(values, kind="stable")
        ranked, owners = values[order], owner[order]
        group, found = np.arange(len(node)), []
        starts = np.concatenate([[0], lengths.cumsum()])
        for i in np.flatnonzero(loose):
            own = values[starts[i]:starts[i + 1]]
            first, last = np.searchsorted(ranked, own), np.searchsorted(ranked, own, "right")
            counts = last - first
            at = np.repeat(first - np.concatenate([[0], counts.cumsum()[:-1]]), counts) + np.arange(counts.sum())
            common = np.bincount(owners[at], minlength=len(node))
            differing, total = lengths + lengths[i] - 2 * common, sizes + sizes[i]
            near = np.flatnonzero(100 * (total - differing) >= percent * (total + differing))
            # One link to each group that isn't connected yet is enough.
            joined, chosen = np.unique(group[near], return_index=True)
            fresh = joined != group[i]
            found += [(int(node[i]), int(node[j])) for j in near[chosen[fresh]]]
            group[np.isin(group, joined)] = group[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return placed.groupBy("pivot", "row", "column").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text",
                          key: str = "doc_id") -> DataFrame:
    """Documents whose shingle sets have a Jaccard similarity of at least `percent`,
    joined into groups.

    Returns a row for each row of `docs`: `doc_id`, `n_shingles`, `component_id`
    (the smallest key in its group) and `kept` (whether that is its own). Null,
    empty and blank texts have no shingles and form no group. `key` is a whole
    number; rows that repeat one are texts of the same document, and rows with a
    null key only belong to groups by equal sets.
    """
    bands = band_count(percent)
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = saved(docs.select("doc_id", _described(F.col("text"), shingle_words, bands).alias("d")).select("doc_id", "d.*"))
    nodes = saved(rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "bands", "sketch")).alias("first"), F.min("doc_id").alias("node")).select(
        "set_id", "node", "first.bands", "first.sketch"))

    pairs = saved(_candidates(nodes.where("node is not null")))
    ids = pairs.select(F.explode(F.array("pivot", "node")).alias("doc_id"))
    texts = docs.join(id_set(ids), "doc_id", "left_semi").where("text is not null")
    both = pairs.join(texts.select(F.col("doc_id").alias("pivot"), F.col("text").alias("pivot_text")), "pivot").join(
        texts.select(F.col("doc_id").alias("node"), "text"), "node")
    compared = both.select("pivot", "node", _compared(F.col("pivot_text"), F.col("text"), shingle_words).alias("c"))
    compared = saved(compared.select("pivot", "node", "c.size", "c.difference", _linked(
        F.col("c.pivot_size") + F.col("c.size"), F.size("c.difference"), percent).alias("linked")))
    links = compared.where("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.union(_links_around_pivots(compared, percent)))

    found = rows.select("doc_id", "n_shingles", "set_id").join(nodes.select("set_id", "node"), "set_id", "left").join(
        groups, "node", "left")
    component = F.coalesce("component", "node", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))
