"""Language-model scores by masked pseudo-likelihood.

Every token of a text is predicted from the two tokens before it and the two
behind it, and the log probabilities are summed. A text that goes on as the
corpus does scores high; garbled or foreign text scores low.

The network is small: embeddings of the four neighbours are added and squashed,
and the token is found by walking down a binary tree of all tokens. At each node
the hidden values decide how likely either side is, so every token, however
rare, has a probability that depends on its neighbours, and those of all tokens
add up to one. The tree is a Huffman tree: frequent tokens take few steps. An
untrained tree gives the frequencies of the corpus.

Counts cover all texts, and training covers every token of all texts: in each
turn a partition trains a copy of the network on its share of the tokens, and
the copies are averaged, a few at a time, before the next turn. What belongs to
one token or node is averaged by how often each copy used it, so that what only
a few partitions hold isn't lost among the others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.byte_bpe import default_vocabulary
from lexicount.llm.storage import stored
from lexicount.llm.token_counts import encoding

OFFSETS = (-2, -1, 1, 2)
HIDDEN = 16
# Tokens with an embedding of their own as neighbours.
EMBEDDED = 4096
# Rounds of training; together they mask every token once.
TURNS = 2
BATCH = 1024
STEP = 0.08
# Copies of the network that are averaged at a time.
FAN = 16


class Vocabulary:
    """Embedding row of each token and its way down a Huffman tree, from corpus counts."""

    def __init__(self, counts: np.ndarray):
        size = len(counts)
        order = np.argsort(-counts, kind="stable")
        self.row = np.full(size, EMBEDDED, np.int32)
        self.row[order[:EMBEDDED]] = np.arange(min(EMBEDDED, size))

        # Leaves by ascending weight, then nodes as they are made, whose weights ascend, too.
        leaves = order[::-1]
        weight = [*(counts[leaves] + 0.5).tolist(), *[np.inf] * (size - 1)]
        above, leaf, inner = np.zeros(2 * size - 1, np.int64), 0, size
        for made in range(size, 2 * size - 1):
            pair = []
            for _ in range(2):
                if leaf < size and (inner >= made or weight[leaf] <= weight[inner]):
                    pair.append(leaf)
                    leaf += 1
                else:
                    pair.append(inner)
                    inner += 1
            weight[made] = weight[pair[0]] + weight[pair[1]]
            above[pair] = made
        weight = np.array(weight)
        below = np.argsort(above[:-1], kind="stable").reshape(-1, 2)
        second = np.zeros(2 * size - 1, bool)
        second[below[:, 1]] = True
        # Log odds of the second side of every node.
        self.odds = np.log(weight[below[:, 1]] / weight[below[:, 0]]).astype(np.float32)

        token, node, side = [], [], []
        at, own = np.arange(size), leaves
        while (open_ := at < 2 * size - 2).any():
            at, own = at[open_], own[open_]
            token.append(own)
            node.append(above[at] - size)
            side.append(second[at])
            at = above[at]
        token = np.concatenate(token or [np.zeros(0, np.int64)])
        by_token = np.argsort(token, kind="stable")
        self.steps = np.bincount(token, minlength=size)
        self.first = np.cumsum(self.steps) - self.steps
        # Small numbers are sorted faster.
        self.node = np.concatenate(node)[by_token].astype(np.min_scalar_type(size))
        self.side = np.concatenate(side)[by_token]

    def ways(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nodes and sides on the ways to all tokens in a row, where each way starts, and its steps."""
        steps = self.steps[tokens]
        starts = np.cumsum(steps) - steps
        at = np.repeat(self.first[tokens] - starts, steps) + np.arange(steps.sum())
        return self.node[at], self.side[at], starts, steps


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sums of their rows of values, and how many rows each has."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(values.take(order, axis=0), first, axis=0), np.diff(np.r_[first, len(keys)])


class Network:
    """Embeddings e by neighbour place, hidden bias b, and weights w of the tree's nodes, their bias last."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 0):
        random = np.random.default_rng(seed)
        self.vocabulary = vocabulary
        self.p = {
            # The last two rows of each place stand for all rarer tokens and for the edge of a text.
            "e": (0.1 * random.standard_normal((len(OFFSETS) * (EMBEDDED + 2), HIDDEN))).astype(np.float32),
            "b": np.zeros(HIDDEN, np.float32),
            "w": np.c_[np.zeros((len(vocabulary.odds), HIDDEN), np.float32), vocabulary.odds],
        }
        # How many examples used each row.
        self.uses = {k: np.zeros((*v.shape[:-1], 1), np.float32) for k, v in self.p.items()}

    def hidden(self, neighbours: np.ndarray) -> np.ndarray:
        """Hidden values, and a one for the bias of the nodes."""
        total = self.p["b"] + self.p["e"].take(neighbours[:, 0], axis=0)
        for k in range(1, len(OFFSETS)):
            total += self.p["e"].take(neighbours[:, k] + k * (EMBEDDED + 2), axis=0)
        out = np.ones((len(neighbours), HIDDEN + 1), np.float32)
        out[:, :-1] = np.tanh(total)
        return out

    def log_probabilities(self, neighbours: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Log probability of each token between its neighbours."""
        node, side, starts, steps = self.vocabulary.ways(tokens)
        odds = np.einsum("ij,ij->i", np.repeat(self.hidden(neighbours), steps, axis=0), self.p["w"].take(node, axis=0))
        odds = np.where(side, odds, -odds)
        return np.add.reduceat(np.minimum(odds, 0) - np.log(1 + np.exp(-np.abs(odds))), starts)

    def gradients(self, neighbours: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Gradients of the mean negative log probability.

        By example for the sum before squashing; by node for w, with the nodes
        and how many examples came by.
        """
        node, side, starts, steps = self.vocabulary.ways(tokens)
        hidden, w = self.hidden(neighbours), self.p["w"].take(node, axis=0)
        passed = np.repeat(hidden, steps, axis=0)
        odds = np.einsum("ij,ij->i", passed, w)
        error = ((0.5 + 0.5 * np.tanh(0.5 * odds) - side) / len(tokens)).astype(np.float32)[:, None]
        to_sum = np.add.reduceat(error * w, starts, axis=0)[:, :-1] * (1 - hidden[:, :-1] ** 2)
        return to_sum, *_summed(node, np.multiply(passed, error, out=passed))

    def fit(self, batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> int:
        """One pass with step sizes that shrink with the gradients seen; returns the examples."""
        seen = {k: np.full_like(v, 1e-6) for k, v in self.p.items()}

        def move(name: str, rows, gradient: np.ndarray, times) -> None:
            squares = seen[name][rows] + gradient * gradient
            seen[name][rows] = squares
            self.p[name][rows] -= STEP * gradient / np.sqrt(squares)
            self.uses[name][rows] += times

        places, count = np.arange(len(OFFSETS), dtype=np.int32) * (EMBEDDED + 2), 0
        for neighbours, tokens in batches:
            to_sum, nodes, by_node, times = self.gradients(neighbours, tokens)
            move("w", nodes, by_node, times[:, None])
            move("b", ..., to_sum.sum(axis=0), len(tokens))
            rows, total, times = _summed((neighbours + places).T.ravel(), np.tile(to_sum, (len(OFFSETS), 1)))
            move("e", rows, total, times[:, None])
            count += len(tokens)
        return count


def neighbours_of(rows: np.ndarray) -> np.ndarray:
    """Embedding rows around every token of a text."""
    reach = max(OFFSETS)
    padded = np.concatenate([np.full(reach, EMBEDDED + 1, np.int32), rows, np.full(reach, EMBEDDED + 1, np.int32)])
    return np.stack([padded[reach + k:reach + k + len(rows)] for k in OFFSETS], axis=1)


def _ids(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", "<u4")


def token_counts(ids: DataFrame, size: int) -> np.ndarray:
    """How often each of `size` tokens occurs in all texts; the driver gets one row for each token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                total += np.bincount(_ids(packed), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["token", "n"])

    out = np.zeros(size)
    for row in ids.select("ids").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(
            F.sum("n").alias("n")).collect():
        out[row.token] = row.n
    return out


def masked(ids: np.ndarray, turn: int, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours and ids of the tokens of a text that this turn masks."""
    at = np.arange(turn, len(ids), TURNS)
    return neighbours_of(vocabulary.row[ids])[at], ids[at]


def in_batches(examples: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Examples of short texts together and those of long ones in parts: at most BATCH at a time."""
    held, count = [], 0
    for example in examples:
        held.append(example)
        count += len(example[1])
        if count >= BATCH:
            near, target = (np.concatenate(c) for c in zip(*held, strict=True))
            whole = count - count % BATCH
            for at in range(0, whole, BATCH):
                yield near[at:at + BATCH], target[at:at + BATCH]
            held, count = [(near[whole:], target[whole:])], count - whole
    if count:
        yield tuple(np.concatenate(c) for c in zip(*held, strict=True))


def train(ids: DataFrame, vocabulary: Vocabulary) -> Network:
    """Train on all texts, given by their `ids`."""
    network = Network(vocabulary)

    def add(table: pa.Table) -> pa.Table:
        return _row(table["part"][0].as_py() // FAN, *_average(table["copy"].to_pylist()))

    for turn in range(TURNS):
        start = network.p

        def fit(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            own = Network(vocabulary)
            own.p = {k: v.copy() for k, v in start.items()}

            examples = (masked(_ids(packed), turn, vocabulary) for batch in batches for packed in batch.column(0).to_pylist())
            if own.fit(in_batches(examples)):
                yield from _row(TaskContext.get().partitionId(), own.p, own.uses).to_batches()

        schema = "part bigint, copy binary"
        copies = stored(ids.select("ids").mapInArrow(fit, schema), "network-copies")
        while copies.count() > FAN:
            copies = stored(copies.groupBy(F.floor(F.col("part") / FAN)).applyInArrow(add, schema), "network-copies")
        rows = [r.copy for r in copies.orderBy("part").collect()]
        if rows:
            network.p = _average(rows)[0]
    return network


def _average(copies: list[bytes]) -> tuple[dict, dict]:
    """Mean parameters, each row weighted by its uses, and all uses. Unused rows are equal in all copies."""
    total: dict = {}
    uses: dict = {}
    for own, used in map(pickle.loads, copies):
        for k, v in own.items():
            total[k] = total.get(k, 0) + (used[k].astype(np.float64) + 1e-6) * v
            uses[k] = uses.get(k, 0) + used[k]
    return {k: (v / (uses[k].astype(np.float64) + 1e-6 * len(copies))).astype(np.float32) for k, v in total.items()}, uses


def _row(part: int, own: dict, uses: dict) -> pa.Table:
    return pa.table({"part": pa.array([part], pa.int64()), "copy": pa.array([pickle.dumps((own, uses))], pa.binary())})


def log_likelihood(ids: np.ndarray, network: Network) -> float:
    """Sum of the log probabilities of all tokens of a text."""
    near, total = neighbours_of(network.vocabulary.row[ids]), 0.0
    for at in range(0, len(ids), BATCH):
        total += float(network.log_probabilities(near[at:at + BATCH], ids[at:at + BATCH]).sum())
    return total


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Train on all texts and score them: doc_id, n_tokens, log_likelihood, mean_log_likelihood.

    Null and empty texts have no tokens, the sum 0 and no mean. Rows that
    repeat an id are scored each.
    """
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("binary")
    def tokens(texts: pa.Array) -> pa.Array:
        encode = encoding(path)[0].encode_ordinary
        return pa.array([np.array(encode(t or ""), "<u4").tobytes() for t in texts.to_pylist()], pa.binary())

    ids = stored(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), tokens(F.col(text)).alias("ids")), "ids")
    network = train(ids, Vocabulary(token_counts(ids, len(encoding(path)[1]))))

    @F.arrow_udf("double")
    def likelihoods(packed: pa.Array) -> pa.Array:
        return pa.array([log_likelihood(_ids(p), network) for p in packed.to_pylist()], pa.float64())

    scored = ids.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        likelihoods("ids").alias("log_likelihood"))
    return scored.withColumn("mean_log_likelihood", F.expr("log_likelihood / nullif(n_tokens, 0)"))
