"""Merkle manifest: one root hash that vouches for every document of a dataset.

Each document is a leaf.  The leaves of a group (a language, a source) form
a tree in the order of their ids: every run of eight nodes has one parent,
up to a single subroot.  The subroots of all groups, in the order of the
groups, form another tree of the same kind, whose top is the root.  A
document's proof is what its runs hold beside it on the way to the root.
With it, one document can be checked without the others.

Leaves are numbered by a range-partitioned sort and cut into aligned blocks
of 512, so a group of any size is dealt over many tasks.  A block keeps each
of its levels as one string of hashes of equal width: substrings of it are
the runs to hash and the proofs to hand out.  The tops of the blocks are
the leaves of the next pass, which returns the upper part of the proofs.

Hashes are SHA-256 of the concatenated inputs, as 64 lower-case hex digits,
also where a hash is itself an input.

Odd input: NULL values hash as ``-`` and sort first, as values and as
groups; rows that repeat an id are leaves of their own, equal rows in either
order; an empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import bind

RUN = 8
DIGITS = 64
#: Levels that a block covers, and so how many leaves it holds.
BLOCK_LEVELS = 3
BLOCK = RUN ** BLOCK_LEVELS

LEAVES = ["tree", "id", "leaf", "row"]


def leaf_hash(*values: Column) -> Column:
    """The hash of a row's values: each as its byte count, ``:`` and its text, NULL as ``-``."""
    texts = [value.cast("string") for value in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``at``, their place in their tree from 0, and ``n``, the tree's size."""
    order = ["tree", "id", "leaf"]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(dealt.withColumn("mark", F.monotonically_increasing_id()), "leaves")
    # The upper bits of a mark number the task, the lower ones its rows.
    rows = rows.withColumn("task", F.shiftright("mark", 33))
    parts = rows.groupBy("tree", "task").agg(F.count("*").alias("size"), F.min("mark").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        F.col("tree").alias("of_tree"), F.col("task").alias("of_task"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return (rows.join(parts, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("task") == F.col("of_task")))
            .select(*LEAVES, (F.col("mark") + F.col("shift")).alias("at"), "n"))


def _parents(level: Column) -> Column:
    """The level above: the hash of each run, in one string."""
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(RUN * DIGITS))
    return F.array_join(F.transform(
        starts, lambda at: F.sha2(F.substring(level, at, F.lit(RUN * DIGITS)), 256)), "").cast("binary")


def _siblings(level: Column, at: Column) -> Column:
    """What stands before and after node ``at`` in its run."""
    first = F.floor(at / RUN) * RUN
    return F.struct(
        F.substring(level, (first * DIGITS + 1).cast("int"), ((at - first) * DIGITS).cast("int")).alias("before"),
        F.substring(level, ((at + 1) * DIGITS + 1).cast("int"),
                    ((first + RUN - at - 1) * DIGITS).cast("int")).alias("after"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of the nodes numbered in their trees, each with the proof of its top."""
    block = F.floor(F.col("at") / BLOCK)
    blocks = (nodes.groupBy("tree", "n", block.alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("at", "leaf", "row"))).alias("nodes"))
              .withColumn("level0", F.array_join("nodes.leaf", "").cast("binary")))
    for k in range(BLOCK_LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", _parents(F.col(f"level{k}")))
    # A tree ends at the level where one node is left.
    height = sum((F.col("n") > RUN ** k).cast("int") for k in range(BLOCK_LEVELS))
    levels = F.array(*[f"level{k}" for k in range(BLOCK_LEVELS + 1)])
    blocks = stored(blocks.select(
        "tree", "n", "block", F.transform("nodes", lambda node: node["row"]).alias("rows"),
        F.slice(levels, 1, BLOCK_LEVELS).alias("levels"), height.alias("height"),
        F.element_at(levels, height + 1).cast("string").alias("top")), "blocks")

    if blocks.where(F.col("n") > BLOCK).isEmpty():
        return blocks.withColumn("above", F.array().cast("array<struct<before: binary, after: binary>>"))
    tops = blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("at"),
                         F.col("top").alias("leaf"), F.lit(None).cast("boolean").alias("row"))
    upper = _proofs(_blocks(tops)).select(F.col("tree").alias("of_tree"), F.col("at").alias("of_block"),
                                          F.col("proof").alias("above"), "top")
    same = F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block"))
    return blocks.drop("top").join(upper, same).drop("of_tree", "of_block")


def _proofs(blocks: DataFrame, *more: str) -> DataFrame:
    """(tree, at, row, leaf, proof, top) per node, and ``more`` columns of its block."""
    def with_proofs(levels: Column) -> Column:
        def proof(slot: Column) -> Column:
            siblings = [_siblings(levels[k], F.floor(slot / RUN ** k)) for k in range(BLOCK_LEVELS)]
            return F.slice(F.array(*siblings), F.lit(1), F.col("height"))

        return F.transform("rows", lambda row, slot: F.struct(
            (F.col("block") * BLOCK + slot).alias("at"), row.alias("row"), proof(slot).alias("proof"),
            F.substring(levels[0], slot * DIGITS + 1, F.lit(DIGITS)).cast("string").alias("leaf")))

    nodes = blocks.select("tree", "top", "above", *more, F.explode(bind(F.col("levels"), with_proofs)).alias("node"))
    return nodes.select("tree", "node.at", "node.row", "node.leaf",
                        F.concat("node.proof", "above").alias("proof"), "top", *more)


def manifest(docs: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang",
             keep: dict[str, Column] | None = None) -> DataFrame:
    """(id, leaf, proof, subroot, root, kept) per document.

    ``leaf`` is the document's hash, such as ``leaf_hash`` of its columns.
    ``kept`` is a struct of the columns in ``keep``, which are handed through.
    ``proof`` lists per level, from the leaf to the root, the hashes before
    and after the document's node in its run.
    """
    kept = F.struct(docs[id_col].alias("id"), *[value.alias(name) for name, value in (keep or {}).items()])
    leaves = stored(docs.select(docs[group_col].alias("tree"), docs[id_col].alias("id"),
                                leaf.alias("leaf"), kept.alias("row")), "hashes")
    blocks = _blocks(_numbered(leaves))
    subroots = blocks.select(F.lit(0).alias("tree"), F.col("tree").alias("id"), F.col("top").alias("leaf"),
                             F.struct(F.col("tree").alias("id")).alias("row")).distinct()
    groups = _proofs(_blocks(_numbered(subroots))).select(
        F.col("row.id").alias("of_tree"), F.col("proof").alias("beside"), F.col("top").alias("root"))
    blocks = (blocks.join(groups, F.col("tree").eqNullSafe(F.col("of_tree")))
              .withColumn("above", F.concat("above", "beside")))
    return _proofs(blocks, "root").select(
        F.col("row.id").alias("id"), "leaf", "proof", F.col("top").alias("subroot"), "root", F.col("row").alias("kept"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(
        F.concat(run["before"], node.cast("binary"), run["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """The hash of all hashes in a proof, from left to right and level by level."""
    return F.sha2(F.aggregate(proof, F.lit("").cast("binary"), lambda seen, run: F.concat(
        seen, run["before"], run["after"])), 256)


def checked_copies(docs: DataFrame, copied: Column,
                   columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                   text_col: str = "text", id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """The manifest of ``docs``, and whether each document's copy still leads to its root.

    ``copied`` is the text that the copy holds in place of ``text_col``.
    """
    copy = leaf_hash(*[copied if name == text_col else docs[name] for name in columns])
    found = manifest(docs, leaf_hash(*[docs[name] for name in columns]), id_col, group_col, {"copy": copy})
    return found.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"),
        folded(F.col("kept.copy"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
