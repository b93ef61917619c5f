"""Merkle manifests against a plain Python version, with trees of every shape."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from riverbed.llm.merkle import fold, merkle_manifest, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The root, and for each leaf the siblings' digests from the lowest level up."""
    proofs, nodes, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, grown = [], []
        for at in range(0, len(nodes), fanout):
            run = nodes[at:at + fanout]
            for k, own in enumerate(members[at:at + fanout]):
                for leaf in own:
                    proofs[leaf] += run[:k] + run[k + 1:]
            above.append(digest(*run))
            grown.append(sum(members[at:at + fanout], []))
        nodes, members = above, grown
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, block", [(2, 2), (3, 3), (2, 8)])
def test_equals_a_plain_version(spark, fanout, block):
    rng, rows = random.Random(fanout), []
    for lang, n in [("en", 37), (None, 1), ("", 2), ("fr", 16), ("é", 17), ("de", 5)]:
        rows += [(rng.randrange(10 ** 6), rng.choice([None, "web", "é|:"]), lang, rng.choice([None, 0, -3]), rng.choice([None, "", "a\nb"]), "x")
                 for _ in range(n)]
    rows += [rows[0], rows[0], (None, None, "en", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.withColumn("leaf", row_digest("doc_id", "source", "lang", "n_chars", "text"))
    got = merkle_manifest(leaves, fanout=fanout, block=block).withColumn("folded", fold("leaf", "proof")).collect()

    one = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((r[0] is not None, r[0], digest(*map(one, r[:5]))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([x[2] for x in sorted(groups[g])], fanout) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order], fanout)
    want = []
    for g, up in zip(order, upper):
        want += [(str(g), leaf[2], trees[g][0], root, digest(*proof, *up)) for leaf, proof in zip(sorted(groups[g]), trees[g][1])]
    found = [(str(r.lang), r.leaf, r.subroot, r.root, digest(*[s.left + s.right for s in r.proof])) for r in got]
    assert sorted(found) == sorted(want)
    assert {r.folded for r in got} == {root}


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("made up").alias("text"))
    got = merkle_manifest(docs.withColumn("leaf", row_digest("doc_id", "text")), block=4)
    changed = F.when(F.col("doc_id") % 7 == 0, row_digest("doc_id", F.lit("altered"))).otherwise(F.col("leaf"))
    rows = got.select("doc_id", (fold(changed, "proof") == F.col("root")).alias("intact")).collect()
    assert len(rows) == 50 and {r.doc_id for r in rows if not r.intact} == set(range(0, 50, 7))


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle_manifest(docs.withColumn("leaf", row_digest("doc_id"))).collect() == []
