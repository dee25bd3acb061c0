"""The hash tree and its proofs against trees built as plain lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rangeforge.llm import merkle_manifest
from rangeforge.llm.ordered_numbers import numbered


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for every leaf its neighbours to the left and right on each level."""
    places, proofs = list(range(len(hashes))), [[] for _ in hashes]
    while len(hashes) > 1:
        for leaf, place in enumerate(places):
            run = hashes[place // 3 * 3 : place // 3 * 3 + 3]
            proofs[leaf].append((run[: place % 3], run[place % 3 + 1 :]))
            places[leaf] = place // 3
        hashes = [sha(*hashes[i : i + 3]) for i in range(0, len(hashes), 3)]
    return hashes[0], proofs


def check(spark, rows):
    """``rows``: (group, order, leaf, offered)."""
    found = merkle_manifest.manifest(spark.createDataFrame(rows, "source string, doc_id long, leaf string, offered string").repartition(5), "source", "doc_id")
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    trees = [tree([r[2] for r in own]) for own in groups.values()]
    root, upper = tree([t[0] for t in trees])
    expected = []
    for own, (subroot, proofs), above in zip(groups.values(), trees, upper, strict=True):
        for row, proof in zip(own, proofs, strict=True):
            folded = row[3]
            for left, right in proof + above:
                folded = sha(*left, folded, *right)
            siblings = "".join(h for left, right in proof + above for h in left + right)
            expected.append((*row, subroot, root, siblings, folded))
    columns = ["source", "doc_id", "leaf", "offered", "subroot", "root", F.lower(F.hex("proof")), "folded_root"]
    assert sorted(map(tuple, found.select(*columns).collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2}, {"a": 1, "b": 1}, {None: 4, "": 1, "é": 730, "z": 3, "Z": 28}, {f"g{i}": 1 + i % 3 for i in range(740)}])
def test_proofs_of_small_trees(spark, sizes):
    rows = [(g, i, sha(str(g), str(i)), sha("changed" if i % 4 == 1 else str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    check(spark, rows)


def test_large_groups_share_no_single_lookup(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "BLOCK", 100)
    check(spark, [("hot" if i < 7000 else f"g{i % 7}", i, sha(str(i)), sha(str(i))) for i in range(7300)])


def test_repeated_rows_and_missing_ids(spark):
    check(spark, [("a", None, sha("x"), sha("x")), ("a", 5, sha("y"), sha("y")), ("a", 5, sha("y"), sha("y")), (None, 5, sha("y"), sha("y"))])


def test_no_rows(spark):
    none = spark.createDataFrame([], "source string, doc_id long, leaf string, offered string")
    assert merkle_manifest.manifest(none, "source", "doc_id").count() == 0


def test_hash_covers_every_value_and_tells_null_from_text(spark):
    row = spark.createDataFrame([(1, None, "é", "-")], "a long, b string, c string, d string")
    got = row.select(merkle_manifest.record_hash([F.col(c) for c in "abcd"])).first()[0]
    assert got == sha("1:1", "-", "2:é", "1:-")


def test_numbers_follow_the_order(spark):
    table = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    assert numbered(table, ["v"]).where("v != number").count() == 0
