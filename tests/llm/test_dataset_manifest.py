"""Manifests against a tree built in memory. All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from paywatch.llm.dataset_manifest import build_manifest, digest, fold, proof_digests


def sha(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def climb(nodes, fanout):
    """The top and, for each node, what stands left and right of its way there."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for start in runs:
            run = nodes[start : start + fanout]
            for j in range(len(run)):
                for leaf in below[start + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
        below = [sum(below[start : start + fanout], []) for start in runs]
        nodes = [sha(*nodes[start : start + fanout]) for start in runs]
    return nodes[0], paths


def expected(rows, fanout):
    parts = {}
    for row in sorted(rows, key=lambda row: (row[1] is not None, (row[1] or "").encode(), row[0], row[2])):
        parts.setdefault(row[1], []).append(row)
    tops = {part: climb([leaf for _, _, leaf in found], fanout) for part, found in parts.items()}
    root, above = climb([top for top, _ in tops.values()], fanout)
    return sorted((doc, leaf, tops[part][0], root, path + up) for (part, found), up in zip(parts.items(), above, strict=True)
                  for (doc, _, leaf), path in zip(found, tops[part][1], strict=True))


@pytest.mark.parametrize(("fanout", "levels"), [(2, 10), (2, 2), (3, 1)])
def test_equals_a_tree_in_memory(spark, fanout, levels):
    rng = random.Random(3)
    rows = [(i * 7 % 101, rng.choice(["en", "en", "en", None, "é", "z"]), sha(str(i % 90))) for i in range(95)] + [(5, "lone", sha("x"))]
    rows += [(200, "en", sha("again"))] * 3
    leaves = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, lang string, leaf string, top_words string")
    found = build_manifest(leaves, fanout=fanout, levels=levels).withColumn("folded", fold("leaf", "path")).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(side) for side in r.path]) for r in found) == expected(rows, fanout)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), digest("id").alias("leaf"))
    manifest = build_manifest(rows)
    assert manifest.filter(fold(digest(F.col("doc_id") + 1), "path") == F.col("root")).count() == 0


def test_values_cannot_run_together(spark):
    row = spark.createDataFrame([("ab", "c", None, "é")], "a string, b string, n string, u string")
    got = row.select(digest("a", "b", "n", "u"), digest(F.lit("a"), F.lit("bc"), "n", "u"), digest("n")).first()
    assert got[0] == sha("2:ab1:c-2:é") and got[0] != got[1] and got[2] == sha("-")


def test_one_row_and_no_row(spark):
    one = spark.createDataFrame([(1, None, sha("x"))], "doc_id long, lang string, leaf string")
    row = build_manifest(one).select("*", proof_digests("path").alias("proof")).first()
    assert row.root == row.subroot == row.leaf and row.path == [] and row.proof == ""
    assert build_manifest(one.filter("false")).count() == 0
