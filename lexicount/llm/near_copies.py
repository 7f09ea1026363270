"""Near-duplicate documents by a chosen-path similarity join on shingle sets.

Documents with the same set count as one. The others descend several
independent trees: at a node each document selects minwise tokens of its set,
and documents that select the same token move on together. A node takes one
token and every fourth node two, so that a pair at the threshold expects to
share one child at any depth. Some pairs still part in a tree, and more of them
the deeper it is; the number of trees is such that a pair at the threshold stays
together in one of them with the wanted chance even at the greatest depth. Nodes
that have become small are compared exhaustively; a crowded node branches on.

Large groups of near copies never part: most of such a node moves on together.
A node that keeps so much of the one before it stops branching and is cut into
slices, and each slice is compared with itself and with the node's smallest
document. Almost all then belong to that document's group; those that don't are
compared with the whole node, slice by slice. All other nodes lose more than
branching adds, so the trees don't grow with the size of groups.

Comparing has two steps. Inside a node, minwise signatures pick the documents
that may be similar; their full sets then decide, each group once however many
trees found it. Only links to the smallest document of a group leave it.

Lists of nodes and groups grow with the corpus, so they are joined with texts
and signatures by merging at every size, never by a broadcast.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.components import components, local_roots
from lexicount.llm.shingles import mix, shingle_sets
from lexicount.llm.storage import stored

WORDS = 5
PERCENT = 80
# Minwise tokens known of each set: those that trees select, and the base of estimates.
TOKENS = 80
# Documents compared exhaustively in a node.
SMALL = 512
# Four standard errors of an estimate from TOKENS tokens.
MARGIN = 0.18
# A crowded node with this share of the documents of the node before it is dense.
DENSE = 0.7
# So is one that is still crowded after so many choices.
DEPTH = 10
# Least chance that a pair at the threshold is compared, if its nodes are crowded down to the greatest depth.
RECALL = 0.99
# Rows handled by one call of a grouped function.
CALL_ROWS = 50_000
CALL_TEXTS = 2_000


def trees_needed(share: float, depth: int, recall: float) -> int:
    """Trees in which a pair that shares `share` of its tokens stays together to `depth` with the chance `recall`."""
    parted = 0.0
    for _ in range(depth):
        child = 1 - share + share * parted
        parted = 0.75 * child + 0.25 * child ** 2
    return math.ceil(math.log(1 - recall) / math.log(1 - share * (1 - parted)))


TREES = trees_needed(PERCENT / 100, DEPTH, RECALL)


# ------------------------------------------------------------------ sets

_MULTIPLIERS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minwise tokens of non-empty sets, one row each."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.concatenate(sets)
    out = np.empty((len(sets), TOKENS), np.int32)
    for i, multiplier in enumerate(_MULTIPLIERS):
        out[:, i] = np.minimum.reduceat((values * multiplier) >> np.uint64(32), starts).astype(np.uint32).view(np.int32)
    return out


def describe_sets(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the set (null if empty) and its minwise tokens."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                sets = list(shingle_sets(part.column(1).to_pylist(), words))
                full = [s for s in sets if len(s)]
                tokens = iter(signatures(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                              for s in sets], pa.binary()),
                    pa.array([next(tokens) if len(s) else None for s in sets], pa.list_(pa.int32())),
                ], names=["doc_id", "n_shingles", "set_key", "tokens"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, set_key binary, tokens array<int>"
    )


# ------------------------------------------------------------------ trees

def _crowd(nodes: DataFrame) -> DataFrame:
    """Rows of nodes with more than one document, with its size and whether it is `small` or `dense`.

    `before` is the size of the node that a row comes from.
    """
    sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.max("before").alias("before")).where("n > 1")
    small = F.col("n") <= SMALL
    kinds = sizes.select("node", "n", small.alias("small"), (~small & (F.col("n") >= DENSE * F.col("before"))).alias("dense"))
    return stored(nodes.drop("before").join(kinds, "node"), "tree-nodes")


def leaves(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Small nodes of all trees with at least two documents, and dense ones: node, doc_id (and n)."""
    step = TOKENS // TREES
    roots = F.array(*[F.xxhash64(F.lit(t), F.col("tokens")[t * step]) for t in range(TREES)])
    whole = sets.count() + 1
    level = _crowd(sets.select("doc_id", F.explode(roots).alias("node"), F.lit(whole).alias("before")))
    small = level.where("small").select("node", "doc_id")
    dense = level.where("dense").select("node", "doc_id", "n")
    for _ in range(DEPTH):
        crowded = level.where("NOT small AND NOT dense")
        if crowded.isEmpty():
            return small, dense
        choice = [F.pmod(F.xxhash64("node", F.lit(i)), F.lit(TOKENS)).cast("int") for i in range(3)]
        chosen = F.when(choice[2] % 4 == 0, F.array(*choice[:2])).otherwise(F.array(choice[0]))
        # Signatures are looked up again at each level: carried along, each would travel once for every tree.
        moved = crowded.hint("merge").join(sets, "doc_id").select("doc_id", "tokens", "node", "n", F.explode(chosen).alias("i"))
        level = _crowd(moved.select(
            "doc_id", F.xxhash64("node", "i", F.col("tokens")[F.col("i")]).alias("node"), F.col("n").alias("before")
        ))
        small = small.unionByName(level.where("small").select("node", "doc_id"))
        dense = dense.unionByName(level.where("dense").select("node", "doc_id", "n"))
    return small, dense.unionByName(level.where("NOT small AND NOT dense").select("node", "doc_id", "n"))


def sliced(dense: DataFrame) -> DataFrame:
    """Rows of dense nodes with the node's number of slices, their own slice and the node's smallest document."""
    heads = dense.groupBy("node").agg(F.min("doc_id").alias("head"))
    slices = F.ceil(F.col("n") / (SMALL // 2)).cast("int")
    return dense.join(heads, "node").select(
        "node", "doc_id", "head", slices.alias("slices"), F.pmod(F.xxhash64("doc_id"), slices).cast("int").alias("slice")
    )


def with_heads(slices: DataFrame) -> DataFrame:
    """node, doc_id: one small node for each slice and the smallest document."""
    node = F.xxhash64("node", "slice").alias("node")
    return slices.select(node, "doc_id").unionByName(
        slices.select(node, F.col("head").alias("doc_id")).distinct()
    ).distinct()


def with_others(slices: DataFrame, links: DataFrame) -> DataFrame:
    """node, doc_id: documents that aren't in the group of their node's smallest one, with each slice of the node."""
    group = components(links)
    heads = slices.select("node", "head").distinct().join(group, F.col("head") == F.col("id"), "left").select(
        "node", F.coalesce("component", "head").alias("head_group")
    )
    apart = stored(
        slices.join(group, F.col("doc_id") == F.col("id"), "left").join(heads, "node")
        .where(F.coalesce("component", "doc_id") != F.col("head_group")).select("node", "doc_id", "slices"),
        "apart",
    )
    sizes = apart.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / (SMALL // 2)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    node = F.xxhash64("node", "part", "slice").alias("node")
    return apart.join(sizes, "node").select(
        "node", "doc_id", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    ).select(node, "doc_id").unionByName(
        slices.join(sizes, "node").select(
            "node", "doc_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "slice"
        ).select(node, "doc_id")
    ).distinct()


@lru_cache(maxsize=32)
def _pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def _runs(keys: np.ndarray) -> Iterator[slice]:
    """Runs of equal keys in a sorted array."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, int)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield slice(a, b)


def candidate_groups(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """group_id, doc_id: documents of a node whose signatures look similar; equal groups once."""
    least = (percent / 100 - MARGIN) * TOKENS

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by([("node", "ascending"), ("doc_id", "ascending")])
        docs = table["doc_id"].to_numpy()
        tokens = table["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        groups, members = [], []
        for run in _runs(table["node"].to_numpy()):
            left, right = _pairs(run.stop - run.start)
            own = tokens[run]
            near = np.zeros(len(left), np.int16)
            for i in range(TOKENS):
                near += own[left, i] == own[right, i]
            near = near >= least
            if near.any():
                roots = local_roots(len(own), left[near], right[near])
                order = np.argsort(roots, kind="stable")
                for same in _runs(roots[order]):
                    if same.stop - same.start > 1:
                        found = docs[run][order[same]]
                        digest = hashlib.blake2b(found.tobytes(), digest_size=8).digest()
                        groups.append(np.full(len(found), int.from_bytes(digest, "little", signed=True)))
                        members.append(found)
        none = [np.zeros(0, np.int64)]
        return pa.table({"group_id": np.concatenate(groups or none), "doc_id": np.concatenate(members or none)})

    nodes = stored(nodes, "leaves")
    calls = max(1, nodes.count() // CALL_ROWS)
    rows = nodes.hint("merge").join(sets, "doc_id").select("node", "doc_id", "tokens")
    found = rows.groupBy(F.pmod("node", F.lit(calls))).applyInArrow(find, "group_id bigint, doc_id bigint")
    return stored(found.distinct(), "candidates")


# ------------------------------------------------------------------ full sets

def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.int64)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        out += (part @ part.T).astype(np.int64)
    return out


def confirmed_links(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """a, b: documents of a group joined by links on full sets, each to the smallest it reaches."""

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group_id", "ascending"), ("doc_id", "ascending")])
        ids, texts = table["doc_id"].to_numpy(), table["text"]
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for run in _runs(table["group_id"].to_numpy()):
            sets = list(shingle_sets(texts[run].to_pylist(), words))
            sizes = np.array([len(s) for s in sets])
            common = common_counts(sets)
            linked = np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1)
            roots = local_roots(len(sets), *np.nonzero(linked))
            moved = roots != np.arange(len(sets))
            left.append(ids[run][moved])
            right.append(ids[run][roots[moved]])
        return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})

    calls = max(1, groups.count() // CALL_TEXTS)
    rows = groups.hint("merge").join(texts, "doc_id").select("group_id", "doc_id", "text")
    return rows.groupBy(F.pmod("group_id", F.lit(calls))).applyInArrow(confirm, "a bigint, b bigint")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
                percent: int = PERCENT) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of runs of `words` words share at
    least `percent` hundredths of their union. component_id is the smallest
    document reachable by links. Texts without words, null ones included, are
    linked with nothing. Rows that repeat an id share a group, which holds the near
    copies of all their texts; so do rows without an id whose texts are near copies,
    and it has no id if no other row belongs to it.
    """
    described = stored(describe_sets(docs, doc_id, text, words), "shingle-sets")
    if described.count() > described.agg(F.count_distinct("doc_id")).collect()[0][0]:
        return _row_copies(docs, doc_id, text, words, percent)
    same = described.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("tokens").alias("tokens")
    )
    same = stored(same, "distinct-sets")
    distinct = same.where("first_id IS NOT NULL").select(F.col("first_id").alias("doc_id"), "tokens").dropDuplicates(["doc_id"])

    small, dense = leaves(distinct)
    slices = None if dense.isEmpty() else stored(sliced(dense), "slices")
    groups = candidate_groups(small if slices is None else small.unionByName(with_heads(slices)), distinct, percent)
    # Most documents have no candidates; the texts of the others are all that is needed from here on.
    ids = groups.select("doc_id").unionByName(dense.select("doc_id")).distinct()
    whole = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    texts = stored(whole.join(ids.hint("merge"), "doc_id", "left_semi"), "candidate-texts")
    links = stored(confirmed_links(groups, texts, words, percent), "links")
    if slices is not None:
        others = candidate_groups(with_others(slices, links), distinct, percent)
        links = links.unionByName(confirmed_links(others, texts, words, percent))
    linked = components(links)
    places = same.join(linked, F.col("first_id") == F.col("id"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    return described.join(places, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _row_copies(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """`near_copies` where ids repeat or are missing: rows get numbers of their own, and rows of an id are joined afterwards."""
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("number"), F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")
    ), "numbered")
    groups = near_copies(rows, "number", "text", words, percent)
    found = stored(groups.join(rows.select("number", "id"), F.col("doc_id") == F.col("number")).select(
        "id", "n_shingles", F.col("component_id").alias("of")
    ), "row-groups")
    named = stored(found.join(found.groupBy("of").agg(F.min("id").alias("low")), "of"), "named-groups")
    joined = components(named.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("id", "node")
    return named.join(joined, F.col("low") == F.col("node"), "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "low").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
