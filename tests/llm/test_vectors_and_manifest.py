"""Vector search, hard negatives and manifests against brute force. All rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from metrogrid.llm import hard_negatives, manifest, metric_tree, vectors

VECTORS = "key long, v array<double>, label int, score string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def table():
    """Small vectors with many ties, a large group of copies, and unusable rows."""
    chance = random.Random(7)
    rows = [(i, [chance.randrange(-9, 10) / 4 for _ in range(11)], chance.randrange(3), "x") for i in range(500)]
    rows += [(1000 + i, [0.5] * 11, 1, "x") for i in range(300)]
    rows += [(20, rows[20][1], rows[20][2], "x"), (2000, None, 1, "x"), (2020, [1.0, None], 1, "x"), (2040, [NAN] * 11, 1, "x"),
             (2060, [INF] * 11, 1, "x"), (None, [1.0] * 11, 1, "x"), (2080, [2.0] * 3, 2, None), (2100, [], 1, "x"), (2120, [1e300], 1, "x")]
    return rows


def usable(rows, scale):
    import math
    good = {key: ([math.floor(x * scale) for x in v] + [0] * (11 - len(v)), label) for key, v, label, _ in rows
            if key is not None and v is not None and all(x is not None and abs(x) < 1e6 for x in v)}
    return good


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_highest_products_equal_brute_force(spark, table, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 40)
    rows, good = vectors.whole_vectors(spark.createDataFrame(table, VECTORS), "key", "v", scale=8), usable(table, 8)
    want = set()
    for q in (k for k in good if k % 20 == 0):
        best = sorted((-product(good[q][0], v), k) for k, (v, _) in good.items() if k != q)[:5]
        want |= {(q, place, k, -s) for place, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in metric_tree.highest_products(rows, rows.where("id % 20 = 0"), 5).collect()} == want
    few = rows.where("id < 3")
    assert metric_tree.highest_products(few, few, 5).count() == 6
    assert metric_tree.highest_products(rows.limit(0), rows.limit(0), 5).count() == 0


def test_hard_negatives_equal_brute_force(spark, table):
    rows, good = vectors.whole_vectors(spark.createDataFrame(table, VECTORS), "key", "v", 8, F.col("label")), usable(table, 8)
    want = set()
    for a in (k for k in good if k % 50 == 0):
        ranked = sorted((-product(good[a][0], v), k) for k, (v, _) in good.items() if k != a)
        for p_score, p in [x for x in ranked if good[x[1]][1] == good[a][1]][:3]:
            window = [(s, k) for s, k in ranked if good[k][1] != good[a][1] and 30 * -p_score <= 100 * -s <= 90 * -p_score]
            want |= {(a, p, place, n, -p_score, -s) for place, (s, n) in enumerate(window[:4], 1)}
    mined = hard_negatives.mine(rows, rows.where("id % 50 = 0"), 3, 4, 30, 90)
    assert {tuple(r) for r in mined.collect()} == want and want
    assert hard_negatives.mine(rows.limit(0), rows.limit(0), 3, 4, 30, 90).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_roots_and_proofs(spark, fanout):
    groups = {None: 1, "": 2, "b": 27, "a": 10, "é": 5, "z": 4}
    rows = [(i if i % 9 else None, name, f"text {i}", "mine") for name, n in groups.items() for i in range(n)]
    rows += [(3, "a", "text 3", "mine")]  # a repeated row is a leaf of its own
    docs = spark.createDataFrame(rows, "id long, lang string, text string, root string")
    leaf = lambda text: manifest.digest(F.col("id"), F.col("lang"), text)
    built = manifest.build(docs.withColumn("leaf", leaf(F.col("text"))), "lang", "id", "leaf", fanout)
    changed = F.when(F.col("id") == 3, "other").otherwise(F.col("text"))
    got = built.select("*", manifest.fold(leaf(changed), F.col("proof")).alias("folded")).collect()
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    subroots = []
    for name in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        own = sorted(((r[0] is not None, r[0] or 0, sha(*map(written, r[:3]))) for r in rows if r[1] == name))
        subroots.append(root_of([h for _, _, h in own], fanout))
        assert {r.subroot for r in got if r.lang == name} == {subroots[-1]}
    assert len(got) == len(rows) and {r.root for r in got} == {root_of(subroots, fanout)}
    assert all((r.folded == r.root) == (r.id != 3) for r in got)
    assert manifest.build(docs.limit(0).withColumn("leaf", F.lit("")), "lang", "id", "leaf").count() == 0
