"""Exact search for the highest inner products with a paged metric tree.

One more coordinate gives all rows the same length; then high inner products are
short distances, and the triangle inequality holds. The tree has two levels of
nodes below its root. Every row belongs to the nearest routing row; its rows are
cut into pages, each with a centre, the radius that covers it, the distance from
the centre to the routing row, and the distance of each entry to the centre.
Packs of queries see their pages in the order of the least possible distance.
The stored distances rule out pages before they are sent to a task, pages there,
and entries of pages, without computing their distance to the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrogrid.llm.vectors import PACK_QUERIES, Best, blocks, matrix, packs, stored, visit

ROUTING_ROWS = 64
# A pack has a row for each routing row when pages are chosen, some 40 bytes each.
MAX_BROADCAST_PACKS = 10_000
# Distances are rounded; scores are exact.
SLACK = 1e-6


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the coordinate that makes them as long as the longest."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _page(vectors: np.ndarray, longest: float, routing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows by their distance to the page's centre, the row nearest to their mean;
    the centre's distance to each routing row, and those distances."""
    rows = _lifted(vectors, longest)
    centre = rows[_distances(rows, rows.mean(axis=0)[None])[:, 0].argmin()][None]
    apart = _distances(rows, centre)[:, 0]
    order = np.argsort(apart, kind="stable")
    return order, np.concatenate([_distances(centre, routing)[0], centre[0], apart[order]])


class _Search:
    """A pack of queries on its way through the pages."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, routing_ids: np.ndarray, routing: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.points = np.column_stack([vectors, np.zeros(len(ids))])
        self.squares = (vectors ** 2).sum(axis=1)
        self.to_routing = _distances(self.points, routing)
        # Routing rows are rows too: the k-th best of them is a first bound.
        scores = np.where(routing_ids == ids[:, None], -np.inf, vectors @ routing[:, :-1].T)
        known = -np.partition(-scores, k - 1, axis=1)[:, k - 1] if len(routing_ids) >= k else np.full(len(ids), -np.inf)
        self.best = Best(ids, k, known)

    def within(self) -> np.ndarray:
        """How far away a row can be and still be among the best."""
        return np.sqrt(np.maximum(self.squares + self.longest - 2 * self.best.floor, 0)) * (1 + SLACK) + SLACK

    def look(self, part: int, row_ids: np.ndarray, rows: np.ndarray, facts: np.ndarray) -> None:
        nodes, width = self.to_routing.shape[1], self.points.shape[1]
        to_node, centre, apart = facts[part], facts[nodes:nodes + width], facts[nodes + width:]
        within = self.within()
        near = np.flatnonzero(np.abs(self.to_routing[:, part] - to_node) - apart[-1] <= within)
        to_centre = _distances(self.points[near], centre[None])[:, 0]
        keep = to_centre - apart[-1] <= within[near]
        near, to_centre = near[keep], to_centre[keep]
        if not len(near):
            return
        first = np.searchsorted(apart, (to_centre - within[near]).min())
        last = np.searchsorted(apart, (to_centre + within[near]).max(), side="right")
        scores = self.vectors[near] @ rows[first:last].T
        query, row = np.nonzero(scores >= self.best.floor[near][:, None])
        other = row_ids[first + row] != self.ids[near[query]]
        query, row = query[other], row[other]
        self.best.add(near[query], scores[query, row], row_ids[first + row])


def highest_products(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The `k` rows with the highest inner product for each query, or all if there
    are fewer: `query_id`, `rank` from 1, `vec_id` and `score`, equal scores by
    smaller id. A row with the query's own id is not a result.

    Both tables come from `vectors.whole_vectors` and have vectors of one size.
    """
    spark = rows.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = rows.agg(F.max(square)).first()[0] or 0.0
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(ROUTING_ROWS).collect()
    routing_ids = np.array([r["id"] for r in sample], np.int64)
    routing = _lifted(matrix(np.array([r["vector"] for r in sample]), len(sample)), longest) if sample else np.zeros((0, 1))
    tree = spark.sparkContext.broadcast((routing_ids, routing, longest))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, routing, longest = tree.value
        for batch in batches:
            points = _lifted(matrix(batch.column("vector").flatten().to_numpy(), batch.num_rows), longest)
            apart = _distances(points, routing) if batch.num_rows else np.zeros((0, 2))
            two = np.argsort(apart, axis=1, kind="stable")[:, :2]
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(two[:, 0], pa.int32()), pa.array(two[:, -1], pa.int32())], [*batch.schema.names, "node", "beside"])

    placed = "id long, label int, vector array<int>, node int, beside int"
    pages = blocks(rows.mapInArrow(place, placed).repartitionByRange("node", "beside", "id").sortWithinPartitions("node", "beside", "id"),
                   lambda vectors: _page(vectors, tree.value[2], tree.value[1]), "node")

    # Neighbouring queries share a pack; a node with many gets several.
    asked, total = stored(queries.mapInArrow(place, placed))
    counts = {r["node"]: r["count"] for r in asked.groupBy("node").count().collect()}  # at most ROUTING_ROWS
    order = np.argsort(_distances(routing[:1], routing)[0]) if sample else []
    first, spans, seen = [0] * len(sample), [1] * len(sample), 0
    for node in map(int, order):
        size = counts.get(node, 0)
        first[node], spans[node] = seen // PACK_QUERIES, max(1, -(-size // PACK_QUERIES))
        seen += size
    at = lambda values: F.element_at(F.array(*[F.lit(v) for v in values or [0]]), F.col("node") + 1)
    asking, _ = stored(packs(asked, at(first) + F.pmod(F.xxhash64("id"), at(spans))))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routing_ids, routing, longest = tree.value
        for batch in batches:
            for pack, ids, vectors in zip(*(batch.column(c) for c in ("pack", "ids", "vectors"))):
                ids = ids.values.to_numpy()
                search = _Search(ids, matrix(vectors.values.to_numpy(), len(ids)), k, routing_ids, routing, longest)
                within, nodes = search.within()[:, None], len(routing_ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([pack.as_py()] * nodes), pa.array(np.arange(nodes), pa.int32()),
                    pa.array((search.to_routing - within).min(axis=0)), pa.array((search.to_routing + within).max(axis=0)),
                    pa.array(search.to_routing.min(axis=0))], ["pack", "part", "low", "high", "nearest"])

    reached = asking.select("pack", "ids", "vectors").mapInArrow(reach, "pack long, part int, low double, high double, nearest double")
    if total <= MAX_BROADCAST_PACKS * PACK_QUERIES:
        reached = F.broadcast(reached)
    to_node, radius = F.element_at("facts", F.col("part") + 1), F.element_at("facts", -1)
    visits = pages.join(reached, "part").where((to_node - radius <= F.col("high")) & (to_node + radius >= F.col("low"))).withColumn(
        "turn", F.greatest(F.lit(0.0), F.col("nearest") - to_node - radius))

    found = visit(asking, visits,
                  lambda ids, labels, vectors, facts: _Search(ids, vectors, k, *tree.value),
                  lambda search, part, ids, labels, vectors, facts: search.look(part, ids, vectors, facts))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
