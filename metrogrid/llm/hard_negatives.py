"""Hard negatives: rows of another label that score a little lower than a positive.

A window of scores below the positive's holds the negatives of a pair. They are
found by threshold joins. Blocks of rows are indexed by strips of dimensions; a
strip lists only the rows whose remaining components, by their norm, could still
decide. Scores are added up strip by strip, and pairs are dropped once the norms
of what remains can't lift them over the threshold. Thresholds start high and are
lowered for those windows that aren't full, until all are full or searched whole.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogrid.llm.vectors import PACK_QUERIES, Best, blocks, packs, stored, visit

STRIP = 8
# Parts of a window, from its upper end, that are searched one after another.
WINDOW_PARTS = (0.25, 1.0)
# For windows without ends: thresholds as parts of the highest possible score.
OPEN_PARTS = (0.3, -1.0)


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of what follows each strip's start, one column more than strips."""
    starts = np.arange(0, vectors.shape[1], STRIP)
    squares = np.add.reduceat(vectors ** 2, starts, axis=1)
    return np.sqrt(np.column_stack([squares[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros(len(vectors))]))


def scores_from(queries: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (query, row, score) whose inner product is at least `least` of the
    query; both tables have whole numbers."""
    query_rest, row_rest = _rest_norms(queries), _rest_norms(rows)
    # A strip indexes the rows for which the norm from there on can reach a threshold.
    indexed = row_rest[:, :-1] * query_rest[:, :-1].max(axis=0) >= max(least.min(), 1e-9)
    depth = indexed.sum(axis=1)
    order = np.argsort(-depth, kind="stable")
    rows, row_rest, depth = rows[order], row_rest[order], depth[order]
    total, asked, alive = np.zeros((len(queries), len(rows))), np.arange(len(queries)), np.arange(len(rows))
    for strip in range(indexed.shape[1]):
        listed = int(np.searchsorted(-depth[alive], -strip))  # those that go deeper than this strip
        if not listed:
            break
        part = slice(strip * STRIP, (strip + 1) * STRIP)
        total[:, :listed] += queries[asked, part] @ rows[alive[:listed], part].T
        if strip % 2:  # looking costs about as much as adding
            left = np.minimum(depth[alive], strip + 1)
            possible = total + query_rest[asked][:, left] * row_rest[alive, left] + 1e-6 >= least[asked, None]
            some_rows, some_queries = possible.any(axis=0), possible.any(axis=1)
            if some_rows.mean() < 0.7 or some_queries.mean() < 0.7:
                total = total[np.ix_(some_queries, some_rows)]
                asked, alive = asked[some_queries], alive[some_rows]
    left = depth[alive]
    query, row = np.nonzero(total + query_rest[asked][:, left] * row_rest[alive, left] + 1e-6 >= least[asked, None])
    score, query, row = total[query, row], asked[query], alive[row]
    # What wasn't indexed is added for the few pairs that are left.
    for stop in np.unique(depth[row]):
        if stop < indexed.shape[1]:
            some = np.flatnonzero(depth[row] == stop)
            score[some] += np.einsum("ij,ij->i", queries[query[some], stop * STRIP:], rows[row[some], stop * STRIP:])
    good = score >= least[query]
    return query[good], order[row[good]], score[good]


class _Search:
    """A pack of queries with their windows; `facts` has the anchors' ids, the
    windows' ends and the threshold, column after column."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, facts: np.ndarray, k: int, same_label: bool):
        self.anchors, self.low, self.high, least = facts.reshape(4, -1)
        self.labels, self.vectors, self.same_label = labels, vectors, same_label
        self.best = Best(ids, k, np.maximum(self.low, least))

    def look(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        query, row, score = scores_from(self.vectors, self.best.floor, vectors)
        good = ((labels[row] == self.labels[query]) == self.same_label) & (score <= self.high[query]) & (ids[row] != self.anchors[query])
        self.best.add(query[good], score[good], ids[row[good]])


def best_in_windows(queries: DataFrame, pages: DataFrame, k: int, same_label: bool, thresholds: list[Column]) -> DataFrame:
    """The `k` best rows in each query's window of scores: `query_id`, `rank`,
    `vec_id` and `score`. `queries` has `id`, `anchor`, `label`, `vector`, `low` and
    `high`; only rows with the same label, or with another one, count.

    Each of `thresholds` is tried in turn for the windows that aren't full yet; the
    last must be at or below every window's lower end.
    """
    done, (open_queries, count) = [], stored(queries)
    for number, threshold in enumerate(thresholds):
        if not count:
            break
        number_of_packs = -(-count // PACK_QUERIES)
        asking = packs(open_queries.withColumn("least", threshold), F.pmod(F.xxhash64("id"), F.lit(number_of_packs)),
                       "anchor", "low", "high", "least")
        visits = pages.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number_of_packs - 1).cast("long"))).alias("pack"),
                              F.lit(0.0).alias("turn"), "*")
        found = visit(asking, visits,
                      lambda ids, labels, vectors, facts: _Search(ids, labels, vectors, facts, k, same_label),
                      lambda search, part, ids, labels, vectors, facts: search.look(ids, labels, vectors))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        found, _ = stored(found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
        if number == len(thresholds) - 1:
            done.append(found)
            break
        full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
        done.append(found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi"))
        open_queries, count = stored(open_queries.join(full, "id", "left_anti"))
    if not done:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, done)


def mine(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, low_percent: int, high_percent: int) -> DataFrame:
    """Hard negatives of each anchor and each of its `positives` best rows of the
    same label: the `negatives` best rows of other labels that score between
    `low_percent` and `high_percent` of the positive's score.

    Both tables come from `vectors.whole_vectors`; an anchor's own id is never a
    result, equal scores go by smaller id. Returns `anchor_id`, `positive_id`,
    `rank` from 1, `negative_id`, `positive_score` and `negative_score`. A pair
    whose window is empty, as for a negative positive score, has no rows.
    """
    pages, _ = stored(blocks(rows))
    square = lambda: F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = rows.agg(F.max(square())).first()[0] or 0.0
    bound = F.sqrt(square() * longest)
    no_end = F.lit(float("inf"))
    asked = anchors.select("id", F.col("id").alias("anchor"), "label", "vector", (-no_end).alias("low"), no_end.alias("high"))
    near = best_in_windows(asked, pages, positives, True, [bound * part if part > 0 else -no_end for part in OPEN_PARTS])

    # A pair of anchor and positive is a query of its own.
    pairs = near.join(anchors.withColumnRenamed("id", "query_id"), "query_id").select(
        F.col("query_id").alias("anchor"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "label", "vector")
    pairs, _ = stored(pairs.withColumn("id", F.monotonically_increasing_id()))
    percent = lambda p: F.col("positive_score") * p
    windows = pairs.where("positive_score >= 0").select(
        "id", "anchor", "label", "vector", F.ceil(percent(low_percent) / 100).alias("low"), F.floor(percent(high_percent) / 100).alias("high"))
    threshold = lambda part: F.col("high") - (F.col("high") - F.col("low")) * part
    found = best_in_windows(windows, pages, negatives, False, [threshold(part) for part in WINDOW_PARTS])
    return found.join(pairs.withColumnRenamed("id", "query_id"), "query_id").select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
