"""Benchmark passages in documents, found by spaced seeds.

A seed is the hash of some of the words in a short window; a fixed mask says
which. A replaced word breaks only the seeds whose mask selects it, so that of
several masks one still hits. Each hit says how a benchmark item would lie on the
document; the words around it then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.llm.checkpoints import id_set, saved

# Positions of the selected words in a window of SPAN words. However the replaced
# words of a leak (see MIN_SHARE) lie, one of these masks misses them all somewhere.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 4, 6, 7))
SPAN = 8
# Items of fewer words than SPAN leak if they stand in a document word for word;
# those below SHORTEST are common phrases and are left out.
SHORTEST = 4
# An item leaks if some run of WINDOW of its words (or all, if fewer) has this
# share in place.
WINDOW = 20
MIN_SHARE = 0.8
# More seeds of benchmark items than this are joined by a shuffle. A seed takes
# some 50 bytes in a broadcast.
MAX_BROADCAST_SEEDS = 1_000_000


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case; null counts as empty."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(rows: DataFrame, keep: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """A row for each place in column `_words` where a mask fits: `keep`, `_at` and `_seed`."""
    past_end = F.array_repeat(F.lit(None).cast("long"), SPAN - 1)
    hashed = rows.withColumn("_hashes", F.concat(F.transform("_words", lambda w: F.xxhash64(w)), past_end))
    shifted = [F.slice("_hashes", F.lit(k + 1), F.size("_words")).alias(f"w{k}") for k in range(SPAN)]
    windows = hashed.select(keep, F.posexplode(F.arrays_zip(*shifted)).alias("_at", "_window"))
    word = lambda k: F.col("_window")[f"w{k}"]
    return windows.select(keep, "_at", F.explode(F.array(*[
        F.when(word(mask[-1]).isNotNull(), F.xxhash64(F.lit(str(mask)), *[word(k) for k in mask]))
        for mask in masks])).alias("_seed")).where("_seed is not null")


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id",
               item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """Benchmark items that stand in documents, also with some words replaced.

    Returns a row for each document and item: `doc_id`, `item_id`, `first_word`
    (where the item starts in the document, in words; negative if its start is
    cut off) and `share` of its words in place. Items of fewer than SPAN words
    count only word for word. Items of fewer than SHORTEST words are too short to
    tell a leak from chance and are left out, as are rows with null keys. Rows
    that repeat a key count as one document or item.
    """
    doc_words = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("doc_id"), words(F.col(text)).alias("_words"))
    item_words = items.where(F.col(item_key).isNotNull()).select(
        F.col(item_key).alias("item_id"), words(F.col(item_text)).alias("_words"))

    n_words = F.size("_words")
    item_seeds, masks = _seeds(item_words.where(n_words >= SPAN), "item_id", MASKS), MASKS
    # At most SPAN - SHORTEST lengths.
    short = item_words.select(n_words.alias("n")).where(F.col("n").between(SHORTEST, SPAN - 1)).distinct().collect()
    for (n,) in short:
        whole = tuple(range(n))
        item_seeds = item_seeds.union(_seeds(item_words.where(n_words == n), "item_id", (whole,)))
        masks = tuple(dict.fromkeys((*masks, whole)))
    item_seeds = item_seeds.withColumnRenamed("_at", "_item_at")
    if item_seeds.count() <= MAX_BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    hits = saved(_seeds(doc_words, "doc_id", masks).join(item_seeds, "_seed").select(
        "doc_id", "item_id", (F.col("_at") - F.col("_item_at")).alias("first_word")).distinct())

    # Only the words of documents with hits are shuffled.
    doc_words = doc_words.join(id_set(hits.select("doc_id")), "doc_id", "left_semi")
    aligned = hits.join(item_words.withColumnRenamed("_words", "_item_words"), "item_id").join(doc_words, "doc_id")
    same = F.transform(F.col("_item_words"), lambda word, i: F.when(
        (F.col("first_word") + i >= 0) & (word == F.get("_words", F.col("first_word") + i)), 1).otherwise(0))
    size = F.least(F.size("_same"), F.lit(WINDOW))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("_same") - size + 1),
        lambda start: F.aggregate(F.slice("_same", start, size), F.lit(0), lambda total, x: total + x)))
    found = aligned.withColumn("_same", same).where(best / size >= MIN_SHARE).select(
        "doc_id", "item_id", "first_word",
        (F.aggregate("_same", F.lit(0), lambda total, x: total + x) / F.size("_same")).alias("share"))
    return found.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("share", (-F.col("first_word")).alias("_back"))).alias("_best")).select(
        "doc_id", "item_id", (-F.col("_best._back")).cast("long").alias("first_word"), F.col("_best.share").alias("share"))
