"""Merkle manifest of a dataset: one root for all rows, and a short proof for each.

The rows of a group (such as a language) are the leaves of a tree, in the order of
their key; the groups' roots are the leaves of the tree above. Every level is a
table of nodes. A node finds the siblings of its run with equijoins on their
computed places, and the first of each run emits the parent. Going down again,
each node puts its siblings before the proof of its parent. Nodes and siblings are
stored and shuffled as bytes, which take half the room of hex text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.session import work_dir

PROOF = "array<struct<before:string,after:string>>"
RAW_PROOF = "array<struct<before:binary,after:binary>>"


def digest(*values: Column) -> Column:
    """Hex SHA-256 of some values: each by its size in bytes, a colon and its text;
    nulls are a dash, so that no two lists of values give the same bytes."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of `proof`."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _text(digests: Column) -> Column:
    """Hex text of one or more digests in bytes."""
    return F.lower(F.hex(digests))


def _written(rows: DataFrame) -> DataFrame:
    path = work_dir(rows.sparkSession, "manifest")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with `_at`, the place in its `_tree` by `order`, and `_size`, the rows
    of that tree. No task sees more than a range of rows, however large a tree is."""
    rows = _written(rows.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order).withColumn(
        "_row", F.monotonically_increasing_id()))
    # Row numbers go on within a range, whose number is in their upper bits.
    rows = rows.withColumn("_range", F.shiftright("_row", 33))
    ranges = rows.groupBy("_tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).groupBy("_tree").agg(
        F.array_sort(F.collect_list(F.struct("_range", "_first", "_n"))).alias("_all"))
    before = F.aggregate(F.filter("_all", lambda r: r["_range"] < F.col("_one._range")), F.lit(0).cast("long"), lambda n, r: n + r["_n"])
    size = F.aggregate("_all", F.lit(0).cast("long"), lambda n, r: n + r["_n"])
    ranges = ranges.select("_tree", "_all", F.explode("_all").alias("_one")).select(
        "_tree", F.col("_one._range").alias("_range"), (before - F.col("_one._first")).alias("_shift"), size.alias("_size"))
    return rows.join(ranges, ["_tree", "_range"]).withColumn("_at", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift")


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of the trees over `nodes` (`_tree`, `_at`, `_size`, `_hash`), from
    the leaves up, with the siblings `before` and `after` each node in its run.
    Digests are bytes."""
    levels, width = [], nodes.agg(F.max("_size")).first()[0] or 0
    while width:
        slot, joined = F.col("_at") % fanout, nodes
        for shift in range(1, fanout):
            place = F.col("_at").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("_at") - slot + (slot + shift) % fanout
            sibling = nodes.select("_tree", F.col("_at").alias("_place"), F.col("_hash").alias(f"_hash{shift}"))
            joined = joined.withColumn("_place", place).join(sibling, ["_tree", "_place"], "left").drop("_place")
        # A sibling `shift` slots on stands after the node, unless it wrapped around.
        wraps = lambda shift: slot + shift >= fanout
        none = F.lit(b"")
        side = lambda wanted: F.concat(none, *[
            F.when(wraps(s) if wanted else ~wraps(s), F.coalesce(F.col(f"_hash{s}"), none)).otherwise(none) for s in range(1, fanout)])
        level = joined.select("_tree", "_at", "_size", "_hash", side(True).alias("before"), side(False).alias("after"))
        levels.append(level if width == 1 else _written(level))
        nodes = levels[-1].where((slot == 0) & (F.col("_size") > 1)).select(
            "_tree", F.floor(F.col("_at") / fanout).alias("_at"), F.ceil(F.col("_size") / fanout).alias("_size"),
            F.unhex(F.sha2(_text(F.concat("_hash", "after")), 256)).alias("_hash"))
        width = 0 if width == 1 else -(-width // fanout)
    return levels


def _proofs(levels: list[DataFrame], fanout: int) -> DataFrame:
    """`_tree`, `_at`, `_root` and `_proof` of all leaves, in bytes."""
    known = None
    for level in reversed(levels):
        top = level.where("_size = 1").select("_tree", "_at", F.col("_hash").alias("_root"), F.array().cast(RAW_PROOF).alias("_proof"))
        if known is not None:
            above = known.withColumnRenamed("_at", "_up")
            top = top.unionByName(level.where("_size > 1").withColumn("_up", F.floor(F.col("_at") / fanout)).join(above, ["_tree", "_up"]).select(
                "_tree", "_at", "_root", F.concat(F.array(F.struct("before", "after")), "_proof").alias("_proof")))
        known = top
    return known


def build(rows: DataFrame, group: str, key: str, leaf: str, fanout: int = 2) -> DataFrame:
    """`rows` with `subroot` (of the row's group), `root` and `proof`.

    Column `leaf` has the digest of each row in lower-case hex. Groups are ordered
    by their bytes, a null group is the first; leaves are ordered by `key`, null
    first, then by digest. Runs of `fanout` nodes have one parent; the last run of a
    level may be shorter, even one node. A single leaf is its own root. Columns
    `subroot`, `root` and `proof` of `rows` are replaced; names with an underscore
    are taken.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _written(_numbered(rows.drop("subroot", "root", "proof").withColumn("_tree", tree), key, leaf))
    levels = _levels(leaves.select("_tree", "_at", "_size", F.unhex(F.col(leaf)).alias("_hash")), fanout)
    if not levels:
        return leaves.drop("_tree", "_at", "_size").withColumns(
            {"subroot": F.lit(""), "root": F.lit(""), "proof": F.array().cast(PROOF)})
    roots = reduce(DataFrame.unionByName, [level.where("_size = 1").select(F.col("_tree").alias("_name"), "_hash") for level in levels])
    tops = _written(_numbered(roots.withColumn("_tree", F.lit("")), "_name"))
    above = _proofs(_levels(tops.drop("_name"), fanout), fanout).select("_at", F.col("_root").alias("root"), F.col("_proof").alias("_above"))
    above = tops.select(F.col("_name").alias("_tree"), "_at").join(above, "_at").drop("_at")
    proofs = _proofs(levels, fanout).withColumnRenamed("_root", "subroot").join(above, "_tree")
    proof = F.transform(F.concat("_proof", "_above"), lambda run: F.struct(
        _text(run["before"]).alias("before"), _text(run["after"]).alias("after")))
    return leaves.drop("_size").join(proofs, ["_tree", "_at"]).withColumns(
        {"subroot": _text(F.col("subroot")), "root": _text(F.col("root")), "proof": proof}).drop("_tree", "_at", "_proof", "_above")
