"""Exact work on many vectors: blocks of rows that tasks score against packs of queries.

Components are whole numbers, so that products of matrices are exact and equal
scores are equal in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.session import work_dir

# Scores of up to 8192 such components are exact in double precision.
MAX_COMPONENT = 2**20
PACK_QUERIES = 512
BLOCK_ROWS = 4096
# The rows that a pack has to see are dealt over so many tasks.
SLICES = 8

BLOCK = "ids array<long>, labels array<int>, vectors array<int>, facts array<double>"


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int, label: Column | None = None) -> DataFrame:
    """Rows as `id`, `label` and `vector`, each component x as floor(scale * x).

    Rows without a key take no part, nor do vectors that are null or have a
    component that is null, not finite or, scaled, beyond MAX_COMPONENT. Of rows
    that share a key one stays. Shorter vectors are filled up with zeros.
    """
    scaled = lambda x: x.cast("double") * scale
    usable = F.coalesce(F.forall(vector, lambda x: F.abs(scaled(x)) <= MAX_COMPONENT), F.lit(False))
    found = rows.where(F.col(key).isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"), (F.lit(0) if label is None else label).cast("int").alias("label"),
        F.transform(vector, lambda x: F.floor(scaled(x)).cast("int")).alias("vector")).where("label is not null")
    if not found.groupBy("id").count().where("count > 1").isEmpty():
        found = found.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one")).select("id", "one.*")
    sizes = found.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] != sizes[1]:
        found = found.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), F.lit(sizes[1]) - F.size("vector"))))
    return found


def matrix(values: np.ndarray, rows: int) -> np.ndarray:
    return values.reshape(rows, -1).astype(np.float64)


def blocks(rows: DataFrame, describe: Callable | None = None, together: str | None = None) -> DataFrame:
    """Rows of `id`, `label` and `vector` in blocks of up to BLOCK_ROWS, one row each
    with the columns of BLOCK, and `part`, the value of column `together` that they
    share. `describe` gives a block's order of rows and its `facts`."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, vectors = batch.column("id"), batch.column("label"), batch.column("vector")
            groups = batch.column(together).to_numpy() if together else np.zeros(len(ids), np.int32)
            borders = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(ids)] if len(ids) else []
            for begin, border in zip(borders, borders[1:]):
                for start in range(begin, border, BLOCK_ROWS):
                    rows = slice(start, min(start + BLOCK_ROWS, border))
                    flat = vectors[rows].flatten().to_numpy()
                    order, facts = describe(matrix(flat, len(ids[rows]))) if describe else (slice(None), [])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([ids[rows].to_numpy()[order]]), pa.array([labels[rows].to_numpy()[order]]),
                        pa.array([flat.reshape(len(ids[rows]), -1)[order].ravel()]),
                        pa.array([facts], pa.list_(pa.float64())), pa.array([groups[start]], pa.int32())],
                        ["ids", "labels", "vectors", "facts", "part"])

    return rows.mapInArrow(cut, BLOCK + ", part int")


def packs(queries: DataFrame, pack: Column, *facts: str) -> DataFrame:
    """Queries that share a value of `pack`, one row each with the columns of BLOCK;
    `facts` has the named columns of each query, column after column."""
    rows = queries.groupBy(pack.cast("long").alias("pack")).agg(F.collect_list(F.struct(
        "id", "label", "vector", *[F.col(f).cast("double").alias(f) for f in facts])).alias("rows"))
    return rows.select("pack", F.col("rows.id").alias("ids"), F.col("rows.label").alias("labels"),
                       F.flatten("rows.vector").alias("vectors"),
                       F.flatten(F.array(*[F.col(f"rows.{f}") for f in facts])).alias("facts") if facts
                       else F.array().cast("array<double>").alias("facts"))


class Best:
    """The `k` best rows of each query so far: high scores first, then small ids."""

    def __init__(self, ids: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.k, self.floor = ids, k, floor.copy()
        self.query, self.score, self.row = (np.zeros(0, t) for t in (np.int64, np.float64, np.int64))

    def add(self, query: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        """Take new rows in, and raise `floor` to the last score of full queries."""
        if not len(query):
            return
        query, score, row = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.row, row)))
        order = np.lexsort((row, -score, query))
        query, score, row = query[order], score[order], row[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        self.query, self.score, self.row = query[keep], score[keep], row[keep]
        full = place == self.k - 1
        self.floor[query[full]] = np.maximum(self.floor[query[full]], score[full])

    def batch(self, pack: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(self.query), pack)), pa.array(self.ids[self.query]), pa.array(self.row),
            pa.array(self.score.astype(np.int64))], ["pack", "query_id", "vec_id", "score"])


def visit(queries: DataFrame, visits: DataFrame, start: Callable, look: Callable) -> DataFrame:
    """Let each pack of `queries` see its blocks: `visits` has `pack`, `turn` and the
    columns of BLOCK and `part`. A task sees the blocks of one pack by `turn`.

    `start(ids, labels, vectors, facts)` gives the state of a pack, whose `best`
    is a Best; `look(state, part, ids, labels, vectors, facts)` takes in a block.
    Returns `pack`, `query_id`, `vec_id` and `score` of what each task kept.
    """
    columns = ["ids", "labels", "vectors", "facts"]
    # A pack's own row comes first in each of its slices.
    first = queries.select("pack", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"),
                           F.lit(-1.0).alias("turn"), *columns, F.lit(-1).alias("part"))
    rest = visits.select("pack", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(SLICES)).cast("int").alias("slice"), "turn", *columns, "part")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = pack = None
        for batch in batches:
            lists = [batch.column(c) for c in columns]
            for i, (number, part) in enumerate(zip(batch.column("pack").to_pylist(), batch.column("part").to_pylist())):
                ids, labels, vectors, facts = (c[i].values.to_numpy() for c in lists)
                if part == -1:
                    if state is not None:
                        yield state.best.batch(pack)
                    state, pack = start(ids, labels, matrix(vectors, len(ids)), facts), number
                else:
                    look(state, part, ids, labels, matrix(vectors, len(ids)), facts)
        if state is not None:
            yield state.best.batch(pack)

    dealt = first.unionByName(rest).repartition("pack", "slice").sortWithinPartitions("pack", "slice", "turn")
    return dealt.mapInArrow(work, "pack long, query_id long, vec_id long, score long")


def stored(rows: DataFrame) -> tuple[DataFrame, int]:
    """`rows`, written to a table in the session's shared folder, and their number."""
    path = work_dir(rows.sparkSession, "vectors")
    rows.write.parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return rows, rows.count()
