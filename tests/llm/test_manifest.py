"""The manifest of small made-up tables against trees built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top of the nodes, and per node the hashes beside it, level by level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        tops, groups = [], []
        for a in range(0, len(nodes), 8):
            run = nodes[a:a + 8]
            for k in range(len(run)):
                for i in members[a + k]:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            tops.append(digest(*run))
            groups.append(sum(members[a:a + 8], []))
        nodes, members = tops, groups
    return nodes[0], proofs


def none_first(value):
    return value is not None, value if value is not None else 0


def expected(rows):
    """(id, leaf, subroot, root, proof) for rows of (id, lang, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    ordered = [sorted(groups[name], key=lambda row: (none_first(row[0]), leaf(*row))) for name in names]
    trees = [tree([leaf(*row) for row in some]) for some in ordered]
    root, above = tree([top for top, _ in trees])
    return sorted((str(row[0]), leaf(*row), top, root, tuple(own + upper))
                  for some, (top, proofs), upper in zip(ordered, trees, above) for row, own in zip(some, proofs))


@pytest.mark.parametrize("count", [1, 8, 9, 700, 4200])
def test_manifest_equals_plain_trees(spark, count):
    rng = random.Random(count)
    rows = [(i, "en" if i % 3 else rng.choice(["de", "é", "", None, "x"]), f"text {rng.random()}") for i in range(count)]
    if count > 9:
        rows += [(None, "en", "no id"), (5, "en", None), (5, "en", None), (7, "en", "again"), (9, "one", "é" * 30_000)]
    # Columns with names that the operator uses itself.
    docs = spark.createDataFrame([(*row, 1, "row") for row in rows],
                                 "doc_id bigint, lang string, text string, at int, tree string").repartition(5)
    found = manifest.manifest(docs, manifest.leaf_hash(docs.doc_id, docs.lang, docs.text))
    got = sorted((str(r.id), r.leaf, r.subroot, r.root,
                  tuple((bytes(run.before).decode(), bytes(run.after).decode()) for run in r.proof))
                 for r in found.collect())
    assert got == expected(rows)


def test_only_changed_copies_fail(spark):
    docs = spark.createDataFrame([(i, "s", "en" if i < 30 else "fr", 4, f"Text {i}") for i in range(40)] + [(99, None, None, None, None)],
                                 "doc_id bigint, source string, lang string, n_chars int, text string")
    copied = F.when(docs.doc_id % 10 == 0, F.lower(docs.text)).otherwise(docs.text)
    rows = manifest.checked_copies(docs, copied).collect()
    assert {r.doc_id for r in rows if not r.verified} == {0, 10, 20, 30}
    assert all((r.folded_root == r.root) == r.verified for r in rows) and len({r.root for r in rows}) == 1


def test_empty_manifest(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars int, text string")
    assert manifest.checked_copies(docs, docs.text).count() == 0
