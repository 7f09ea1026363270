"""Merkle manifest of a dataset: digests of its rows, one root, and a proof for each row.

Each group of rows, such as a language, is a tree: its row digests in order, and
above them the digests of every eight neighbours, until one is left. The groups'
own roots are the leaves of a last tree. Who keeps the root can check any row
with that row's proof alone.

Trees are built by rolling up ranks in base eight. A block of 4096 rows nests
within a single row: grouping by all digits but the last gives runs of eight
structs, grouping these by all digits but the last two gives runs of runs, and
so on, with one shuffle. One transform then walks down the nested structs and
collects each row's siblings, and an explode returns the rows, without a join.
Blocks and groups are leaves of higher trees, built alike; only these, with one
row for each block or group, are joined to the blocks.

Texts are read once, for their digests. A block never holds more than 4096 rows,
so a group with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.llm.storage import stored
from lexicount.operators.ranking import number_rows

WIDTH = 8
# Levels in a block.
BLOCK_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF = "array<struct<left:string,right:string>>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of values that are told apart by their lengths: `-` for null, else bytes, `:`, value."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a row digest leads to by way of a proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _parent(digests: Column, run: Column) -> Column:
    """Digest above a run. A lone node that is the first of its level is the root already."""
    return F.when((F.size(digests) == 1) & (run == 0), digests[0]).otherwise(F.sha2(_joined(digests), 256))


def _step(digests: Column, place: Column, parent: Column) -> Column:
    """What a proof needs for one level: the node's siblings, or nothing if it is the root."""
    sides = F.struct(
        _joined(F.slice(digests, F.lit(1), place)).alias("left"),
        _joined(F.slice(digests, place + 2, F.lit(WIDTH))).alias("right"),
    )
    return F.when(digests[0] == parent, F.array().cast(_PROOF)).otherwise(F.array(sides))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest the nodes (tree, place, digest, item) of every block: tree, place of the block, node."""
    digits = [F.pmod(F.floor(F.col("place") / WIDTH ** n), F.lit(WIDTH)).cast("int").alias(f"digit{n}")
              for n in range(BLOCK_LEVELS)]
    rows = nodes.select(
        "tree", F.floor(F.col("place") / WIDTH ** BLOCK_LEVELS).alias("block"), *digits, F.struct("digest", "item").alias("node")
    ).repartition("tree", "block")
    for level in range(BLOCK_LEVELS):
        above = [f"digit{n}" for n in range(level + 1, BLOCK_LEVELS)]
        run = reduce(lambda total, digit: total + F.col(digit), above, F.col("block"))  # zero for the first run only
        below = F.sort_array(F.collect_list(F.struct(f"digit{level}", "node")))["node"]
        rows = rows.groupBy("tree", "block", *above).agg(below.alias("below")).select(
            "tree", "block", *above, F.struct(_parent(F.col("below.digest"), run).alias("digest"), "below").alias("node")
        )
    return rows.select("tree", F.col("block").alias("place"), "node")


def _proofs(node: Column, above: Column, level: int | None = None) -> Column:
    """All items nested below a node, a block by default, with their proofs."""
    level = level or BLOCK_LEVELS
    below = node["below"]

    def under(child: Column, place: Column) -> Column:
        proof = F.concat(_step(below["digest"], place, node["digest"]), above)
        if level == 1:
            return F.struct(child["item"].alias("item"), child["digest"].alias("leaf"), proof.alias("proof"))
        return _proofs(child, proof, level - 1)

    found = F.transform(below, under)
    return found if level == 1 else F.flatten(found)


def _trees(nodes: DataFrame) -> DataFrame:
    """Blocks of all trees over `nodes` (tree, position from 1, digest, item): tree, node, above, root.

    `above` is the proof of the block's own digest. It comes from a tree over
    the blocks, which is built the same way.
    """
    largest = nodes.agg(F.max("position")).collect()[0][0] or 0
    blocks = stored(_blocks(nodes.withColumn("place", F.col("position") - 1)), "merkle-blocks")
    if largest <= WIDTH ** BLOCK_LEVELS:
        return blocks.select("tree", "node", F.array().cast(_PROOF).alias("above"), F.col("node.digest").alias("root"))
    upper = _trees(blocks.select("tree", (F.col("place") + 1).alias("position"), "node.digest", F.col("place").alias("item")))
    proofs = stored(upper.select("tree", "root", F.explode(_proofs(F.col("node"), F.col("above"))).alias("of")).select(
        F.col("tree").alias("of_tree"), F.col("of.item").alias("of_place"), F.col("of.proof").alias("above"), "root"
    ), "merkle-upper")
    same = blocks["tree"].eqNullSafe(proofs["of_tree"]) & (blocks["place"] == proofs["of_place"])
    return blocks.join(proofs, same).select("tree", "node", "above", "root")


def manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """Digest and proof of each row: `order`, leaf, subroot (of its group), root, proof, and `keep`.

    `leaf` is the row's digest. Groups are trees of their own, ordered by their
    value with null first. Within one, rows ascend by `order`, null first; rows
    that tie ascend by digest, so repeated rows have defined places. A proof is a
    list of left and right siblings, from the leaf up; `fold` applies it. An empty
    table gives no rows.
    """
    keep = keep or {}
    leaves = rows.select(
        F.col(group).alias("tree"), F.col(order).alias("by"), leaf.alias("digest"),
        F.struct(F.col(order).alias("by"), *[c.alias(name) for name, c in keep.items()]).alias("item"),
    )
    numbered = number_rows(leaves, ["by", "digest", "item"], within="tree", name="merkle-leaves")
    trees = _trees(numbered)
    # Every block of a group knows the group's root; one of each group is enough.
    subroots = trees.groupBy("tree").agg(F.min("root").alias("digest"))
    ranked = number_rows(subroots.select(F.col("tree").alias("item"), "digest"), ["item"], name="merkle-groups")
    top = _trees(ranked.withColumn("tree", F.lit(0))).select("root", F.explode(_proofs(F.col("node"), F.col("above"))).alias("of"))
    top = stored(top.select(F.col("of.item").alias("group"), F.col("root").alias("top"), F.col("of.proof").alias("last")), "merkle-top")
    joined = trees.join(top, trees["tree"].eqNullSafe(top["group"])).select(
        F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.explode(_proofs(F.col("node"), F.concat("above", "last"))).alias("of"),
    )
    return joined.select(
        F.col("of.item.by").alias(order), F.col("of.leaf").alias("leaf"), "subroot", "root", F.col("of.proof").alias("proof"),
        *[F.col(f"of.item.{name}").alias(name) for name in keep],
    )


def check_received(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Prove for each document whether the text that arrived is the one in the manifest.

    doc_id, leaf, subroot and root describe the documents as they were;
    proof_sha256 sums up the siblings in the proof. folded_root is where the
    received text leads, and verified says whether that is the root.
    """
    came = row_digest(*FIELDS[:-1], received)
    proven = manifest(docs, row_digest(*FIELDS), "lang", "doc_id", {"came": came})
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(_joined(siblings), 256).alias("proof_sha256"),
        fold("came", "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
