"""Toxicity scores from a small recurrent network over word and character inputs.

Texts are read in overlapping windows. A gated recurrent network runs over a
window in both directions, attention picks the words that matter, and the
highest window decides the score of a text, so one insult in a long text counts
as much as in a short one.

Each word gives the network its own weight and those of its character runs: how
surely they belong to toxic or to clean training texts. Endings and spellings
never seen in training thus still carry the weight of their parts.

Only the labels of a bounded sample are gathered for training, which numpy does
in seconds on the driver. Scoring runs where the texts are and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.llm.shingles import mix

# Labelled texts of each class that training gathers at most, chosen by hash.
TRAINING_TEXTS = 2000
# One training text in so many only sets how window scores become probabilities.
CALIBRATE_EVERY = 4
WINDOW, STRIDE = 32, 24
# Hashed slots for the weights of words and of character runs.
SLOT_BITS = 17
RUNS = (3, 4, 5)
INPUTS = 5
HIDDEN = 8
THRESHOLD = 0.3
# Windows scored at a time, and bytes of text read at a time.
BATCH = 512
TEXT_BYTES = 1 << 18
# Letters, digits and all bytes of characters beyond ASCII make words.
_IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def runs_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and character runs in lower-cased UTF-8 bytes that begin and end with a space.

    Returns where words start; the slot of each word; and for each of its bytes
    the slots of the runs that begin just before it (-1 where a run would leave
    the word and its edges), with the first of them for each word.
    """
    inside = _IN_WORD[data]
    data = np.where(inside, data, np.uint8(32))
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    at = np.flatnonzero(inside) - 1
    padded = np.r_[data, np.zeros(8, np.uint8)]
    grams = np.ndarray((len(data),), "<u8", padded, 0, (1,))[at]
    slots, whole = np.empty((len(RUNS), len(at)), np.int64), np.ones(len(at), bool)
    for k, n in enumerate(RUNS):
        if k:
            whole = whole & inside[np.minimum(at + n - 2, len(data) - 1)]
        hashed = mix((grams & np.uint64((1 << 8 * n) - 1)) + np.uint64(n))
        slots[k] = np.where(whole, (hashed >> np.uint64(64 - SLOT_BITS)).astype(np.int64), -1)
        if not k:
            first = np.searchsorted(at, starts - 1)
            # The runs of a word, in any order, are enough to know it by.
            words = mix(np.add.reduceat(hashed, first)) if len(first) else hashed
    return starts, (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64), slots, first


def text_bytes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts with a space around each, and where each ends."""
    parts = [(t or "").lower().encode("utf-8") for t in texts]
    return (np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8),
            np.cumsum([len(p) + 1 for p in parts], dtype=np.int64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def windows_of(n: int) -> np.ndarray:
    """Starts of overlapping windows that cover n words; an empty text has one."""
    return np.unique(np.r_[np.arange(0, max(1, n - WINDOW + 1), STRIDE), max(0, n - WINDOW)])


class Network:
    """A bidirectional gated recurrent network with attention pooling.

    Parameters by name: for each direction input weights w, recurrent weights u
    and bias b of the update, reset and candidate gates; attention a; output o, c.
    """

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"a": start(2 * HIDDEN), "o": start(2 * HIDDEN), "c": np.zeros(1, np.float32)}
        for side in "lr":
            self.p |= {side + "w": start(INPUTS, 3 * HIDDEN), side + "u": start(HIDDEN, 3 * HIDDEN),
                       side + "b": np.zeros(3 * HIDDEN, np.float32)}

    def _run(self, side: str, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        w, u, b = (self.p[side + k] for k in "wub")
        order = range(x.shape[1]) if side == "l" else range(x.shape[1] - 1, -1, -1)
        gates, h = x @ w + b, np.zeros((len(x), HIDDEN), np.float32)
        out, steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in order:
            back = h @ u
            zr = _sigmoid(gates[:, t, :2 * HIDDEN] + back[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(gates[:, t, 2 * HIDDEN:] + r * back[:, 2 * HIDDEN:])
            new = np.where(there[:, t, None], n + z * (h - n), h)
            steps.append((t, h, z, r, n, back[:, 2 * HIDDEN:]))
            out[:, t] = h = new
        return out, steps

    def forward(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probabilities of windows x (window, word, input); `there` marks real words."""
        (left, left_steps), (right, right_steps) = (self._run(side, x, there) for side in "lr")
        h = np.concatenate([left, right], axis=2)
        attention = np.where(there, h @ self.p["a"], -30)
        attention = np.exp(attention - attention.max(axis=1, keepdims=True))
        attention /= attention.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", attention, h)
        return _sigmoid(pooled @ self.p["o"] + self.p["c"]), (x, there, h, attention, pooled, left_steps, right_steps)

    def gradients(self, saved: tuple, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the summed log loss; `error` is probability minus label."""
        x, there, h, attention, pooled, *steps = saved
        g = {"o": error @ pooled, "c": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["o"]
        to_weight = np.einsum("bh,bth->bt", to_pooled, h)
        to_score = attention * (to_weight - (attention * to_weight).sum(axis=1, keepdims=True))
        to_score = np.where(there, to_score, 0)
        g["a"] = np.einsum("bt,bth->h", to_score, h)
        to_h = attention[:, :, None] * to_pooled[:, None] + to_score[:, :, None] * self.p["a"]
        for k, side in enumerate("lr"):
            u = self.p[side + "u"]
            own = to_h[:, :, k * HIDDEN:(k + 1) * HIDDEN]
            g |= {side + name: np.zeros_like(self.p[side + name]) for name in "wub"}
            carry = np.zeros((len(x), HIDDEN), np.float32)
            for t, h0, z, r, n, back in reversed(steps[k]):
                total = carry + own[:, t]
                live = np.where(there[:, t, None], total, 0)
                to_n = live * (1 - z) * (1 - n * n)
                to_z = live * (h0 - n) * z * (1 - z)
                to_r = to_n * back * r * (1 - r)
                to_gates = np.concatenate([to_z, to_r, to_n], axis=1)
                to_back = np.concatenate([to_z, to_r, to_n * r], axis=1)
                g[side + "w"] += x[:, t].T @ to_gates
                g[side + "b"] += to_gates.sum(axis=0)
                g[side + "u"] += h0.T @ to_back
                carry = to_back @ u.T + np.where(there[:, t, None], live * z, total)
        return g

    def fit(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray, epochs: int, seed: int) -> None:
        """Minimise the log loss with Adam; both classes weigh the same."""
        random = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 0.02, 0.98)
        weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 128)):
                chance, saved = self.forward(x[rows], there[rows])
                g = self.gradients(saved, ((chance - labels[rows]) * weight[rows] / len(rows)).astype(np.float32))
                step += 1
                for k, v in self.p.items():
                    first[k] = 0.9 * first[k] + 0.1 * g[k]
                    second[k] = 0.999 * second[k] + 0.001 * g[k] ** 2
                    v -= 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)


class Model:
    """Weights of words and character runs, the network that reads them, and its calibration."""

    def __init__(self, word_weights: np.ndarray, run_weights: np.ndarray, seed: int):
        self.word_weights = word_weights
        # The last slot stands for runs that aren't there.
        self.run_weights = np.r_[run_weights, np.float32(0)]
        self.network = Network(seed)
        self.slope, self.shift = 1.0, 0.0

    def inputs(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Network inputs of the words of each text."""
        data, ends = text_bytes(texts)
        starts, words, slots, first = runs_of(data)
        x = np.ones((len(starts), INPUTS), np.float32)
        if len(starts):
            runs = self.run_weights[slots]
            x[:, 0] = self.word_weights[words]
            x[:, 1] = np.maximum.reduceat(runs.max(axis=0), first)
            x[:, 2] = np.minimum.reduceat(runs.min(axis=0), first)
            x[:, 3] = np.add.reduceat(runs.sum(axis=0), first) / np.add.reduceat((slots >= 0).sum(axis=0), first)
        return np.split(x, np.searchsorted(starts, ends[:-1]))

    def windows(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its windows, and which of their words are there."""
        for x in self.inputs(texts):
            at = windows_of(len(x))[:, None] + np.arange(WINDOW)
            padded = np.concatenate([x, np.zeros((max(0, WINDOW - len(x)), INPUTS), np.float32)])
            yield padded[at], at < max(1, len(x))

    def highest(self, texts: Sequence[str | None]) -> np.ndarray:
        """The score of the highest window of each text."""
        out = np.zeros(len(texts))
        for run in _runs(texts):
            found = list(self.windows(texts[run]))
            x, there = (np.concatenate(c) for c in zip(*found, strict=True))
            chance = np.concatenate([self.network.forward(x[a:a + BATCH], there[a:a + BATCH])[0]
                                     for a in range(0, len(x), BATCH)])
            out[run] = np.maximum.reduceat(chance, np.cumsum([0, *(len(w) for w, _ in found[:-1])]))
        return out

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return _sigmoid(self.slope * _logit(self.highest(texts)) + self.shift)

    def calibrate(self, texts: Sequence[str | None], labels: np.ndarray) -> None:
        """Fit a logistic curve from highest windows to labels that training hasn't seen."""
        x = np.stack([_logit(self.highest(texts)), np.ones(len(texts))], axis=1)
        n = np.bincount(labels, minlength=2)
        # Labels a little inside 0 and 1 keep the curve finite where classes part cleanly.
        wanted = np.where(labels == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
        w = np.array([1.0, 0.0])
        for _ in range(50):
            chance = _sigmoid(x @ w)
            curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
            w += np.clip(np.linalg.solve(curve, x.T @ (wanted - chance) - 1e-3 * (w - [1, 0])), -1, 1)
        self.slope, self.shift = max(float(w[0]), 0.05), float(w[1])


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p.astype(np.float64), 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def _runs(texts: Sequence[str | None]) -> Iterator[slice]:
    """Neighbouring texts to read at a time."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text or "") > TEXT_BYTES:
            yield slice(first, i)
            first, held = i, 0
        held += len(text or "")
    if len(texts):
        yield slice(first, len(texts))


def _weights(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How surely each slot belongs to toxic texts (row 1 of `counts`) or to clean ones (below 0).

    The signed root of the likelihood ratio: chance alone rarely gives more than
    4, whatever the number of texts, which is scaled to 1 here.
    """
    seen = counts.sum(axis=0)
    wanted = totals[:, None] / max(1, totals.sum()) * seen
    ratio = 2 * (counts * np.log(np.maximum(counts, 1e-9) / np.maximum(wanted, 1e-9))).sum(axis=0)
    return (np.sign(counts[1] - wanted[1]) * np.minimum(np.sqrt(np.maximum(ratio, 0)) / 4, 3)).astype(np.float32)


def train(texts: Sequence[str | None], labels: Sequence[int], stand_for: tuple[float, float] = (1, 1),
          seed: int = 0) -> Model:
    """Fit a model to whole texts and their labels (1: toxic).

    `stand_for` says how many labelled texts each clean and each toxic one
    stands for, so that probabilities are those of all texts.

    Which window of a toxic text is the toxic one isn't known: it is the one with
    the clearest words at first, then the one that the network rates highest.
    Clean texts give random windows at first, then their highest as well.
    """
    labels, random = np.array(labels, np.int64), np.random.default_rng(seed)
    # Every fourth text of each class, in random order, is left for calibration.
    order = random.permutation(len(labels))
    order = order[np.argsort(labels[order], kind="stable")]
    spared = order[::CALIBRATE_EVERY]
    used = np.setdiff1d(order, spared)
    totals = np.bincount(labels[used], minlength=2)
    words, runs = np.zeros((2, 1 << SLOT_BITS)), np.zeros((2, 1 << SLOT_BITS))
    for i in used:
        _, own, parts, _ = runs_of(text_bytes([texts[i]])[0])
        words[labels[i], np.unique(own)] += 1
        runs[labels[i], np.unique(parts[parts >= 0])] += 1
    model = Model(_weights(words, totals), _weights(runs, totals), seed)
    if not totals.all():
        # One class only: its label is all there is to learn.
        model.network.p["o"][:] = 0
        model.network.p["c"][:] = 5 if totals[1] else -5
        return model

    windows = [next(model.windows([texts[i]])) for i in used]
    chosen_x, chosen_there, chosen_label = [], [], []
    for turn in range(3):
        for (x, there), label in zip(windows, labels[used], strict=True):
            if turn:
                rating = model.network.forward(x, there)[0]
            else:
                rating = x[:, :, :2].sum(axis=2).max(axis=1) if label else random.random(len(x))
            best = np.argsort(-rating)[:1 if label else 2]
            chosen_x.append(x[best])
            chosen_there.append(there[best])
            chosen_label.append(np.full(len(best), label, np.float32))
        model.network.fit(*(np.concatenate(c) for c in (chosen_x, chosen_there, chosen_label)), epochs=3, seed=turn)
    model.calibrate([texts[i] for i in spared], labels[spared])
    model.shift += float(np.log(stand_for[1] / stand_for[0]))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, doc_id: str = "doc_id", text: str = "text",
                    label: str = "toxic", most: int = TRAINING_TEXTS) -> DataFrame:
    """Texts with a 0 or 1 label where `usable` holds: doc_id, text, label, stands_for.

    `usable` is a condition on the id column `doc_id`. Of each class at most
    `most` ids are taken; stands_for is the number of labelled ids for each.
    """
    marked = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & usable
    )
    sizes = marked.groupBy("label").agg(F.greatest(F.lit(1.0), F.count(F.lit(1)) / most).alias("stands_for"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    parts = [marked.where(F.col("label") == k).orderBy(*order).limit(most) for k in (0, 1)]
    whole = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # At most twice `most` ids.
    chosen = parts[0].unionByName(parts[1]).join(sizes, "label")
    return whole.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label", "stands_for")


def train_on(sample: DataFrame) -> Model:
    """Fit a model to a bounded sample: doc_id, text, label, stands_for."""
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.label, r.text or ""))
    stand_for = {r.label: r.stands_for for r in rows}
    return train([r.text for r in rows], [r.label for r in rows], (stand_for.get(0, 1), stand_for.get(1, 1)))


def score_text(text: str | Column, model: Model) -> Column:
    """Toxicity between 0 and 1 of a text column; null texts count as empty."""

    @F.arrow_udf("double")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(model.score(batch.to_pylist()), pa.float64())

    return scores(text)
