"""Byte-level BPE as a lazily determinised transducer, and a streaming decoder.

A BPE encoding is characterised by its neighbours: a token sequence is the
encoding of its bytes exactly when no merge could have happened across any of
its token boundaries. That makes encoding a finite-state job: read bytes, keep
every token that may be in progress together with the token before it, and drop
what becomes impossible. Of the tokens that end at a byte exactly one fits, so
each state has a last token. `Transducer` compiles this on demand: each
(state, byte) step is computed once, and the tokens of a word are its states'
last tokens, read from its end backwards.

`encode_text` and `decode_ids` are column functions, so they run inside any
DataFrame plan, need no shuffle and hold one Arrow batch at a time. Ids travel
as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Split pattern that belongs to the vocabulary: contractions, words, numbers,
# symbols (each with an optional leading space) and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# Memory bounds of a running task (about 0.15 GB). Full tables of states and pairs take
# nothing new: what is frequent came early. Pieces and words have a table each.
CACHED_PIECES = 300_000
CACHED_STATES = 50_000
CACHED_PAIRS = 80_000
# Ids decoded at a time.
DECODE_STEP = 65_536


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of `base64(token) rank`."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes one word at a time; all transitions are shared between words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # Each prefix of a token, held once.
        self.prefixes = {token[:i]: token[:i] for token in ranks for i in range(1, len(token) + 1)}
        self._parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        # A hypothesis is (token before, bytes of the token in progress). A state is its
        # hypotheses, the steps known from it, and the rank and length of its last token.
        self.start = (((b"", b""),), {}, None)
        self.states = {self.start[0]: self.start}

    def parts(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes `token`; None for a single byte."""
        if token not in self._parts:
            pieces = [token[i:i + 1] for i in range(len(token))]
            while len(pieces) > 2:
                rank, at = min(
                    (self.ranks.get(a + b, len(self.ranks)), i)
                    for i, (a, b) in enumerate(zip(pieces, pieces[1:], strict=False))
                )
                pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
            self._parts[token] = tuple(pieces) if len(pieces) == 2 else None
        return self._parts[token]

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """Tokens that stood at one edge of `token` while it grew, each with the rank that ended it."""
        key = (token, side)
        if key not in self._edges:
            out, until = [(token, float("inf"))], token
            while pair := self.parts(until):
                out.append((pair[side], self.ranks[until]))
                until = pair[side]
            self._edges[key] = out
        return self._edges[key]

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether no merge crosses the boundary between two neighbouring tokens."""
        if not left:
            return True
        key = (left, right)
        known = self._fits.get(key)
        if known is None:
            known = not self.crossed(left, right)
            if len(self._fits) < CACHED_PAIRS:
                self._fits[key] = known
        return known

    def crossed(self, left: bytes, right: bytes) -> bool:
        """Whether a merge would have happened across the boundary while both tokens grew."""
        rank_of, starts = self.ranks.get, self.edge(right, 0)
        for a, a_end in self.edge(left, 1):
            for b, b_end in starts:
                # Of two merges of the same rank the left one happens first.
                if (rank := rank_of(a + b)) is not None and rank < a_end and rank <= b_end:
                    return True
        return False

    def step(self, state: tuple, byte: int) -> tuple:
        """The state after one more byte."""
        live, last, ranks, prefixes, one = [], None, self.ranks, self.prefixes, bytes((byte,))
        for before, partial in state[0]:
            grown = prefixes.get(partial + one)
            if grown is not None:
                live.append((before, grown))
                if last is None and grown in ranks and self.fits(before, grown):
                    last = grown
        live.append((last, b""))
        hypotheses = tuple(live)
        following = self.states.get(hypotheses)
        if following is None:
            following = (hypotheses, {}, (ranks[last], len(last)))
            if len(self.states) >= CACHED_STATES:
                return following
            self.states[hypotheses] = following
        state[1][byte] = following
        return following

    def encode(self, word: bytes) -> list[int]:
        if word in self.ranks:
            return [self.ranks[word]]
        state, last = self.start, []
        for byte in word:
            state = state[1].get(byte) or self.step(state, byte)
            last.append(state[2])
        out, at = [], len(word)
        while at:
            rank, length = last[at - 1]
            out.append(rank)
            at -= length
        out.reverse()
        return out

    def clear(self) -> None:
        """Free all states at once: they lead to each other, which would keep them until a full collection."""
        for _, steps, _ in self.states.values():
            steps.clear()
        self.states = {self.start[0]: self.start}


class Cache(dict):
    """Text to packed ids (None where a text can't stand alone), filled on demand.

    When half of the room is taken, entries retire; those asked for again come back.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.retired: dict[str, bytes | None] = {}

    def __missing__(self, text: str) -> bytes | None:
        packed = self.retired[text] if text in self.retired else self.encode(text)
        if len(text) < 100:  # very long keys are rare and would fill the memory
            if len(self) >= CACHED_PIECES // 2:
                self.retired = dict(self)
                self.clear()
            self[text] = packed
        return packed


def encoder(transducer: Transducer):
    """A function from text to packed ids, with tables that grow while it is used."""
    matches = regex.compile(SPLIT).findall
    words = Cache(lambda word: array("I", transducer.encode(word.encode("utf-8"))).tobytes())
    word_ids = words.__getitem__

    def after_space(rest: str) -> bytes | None:
        if rest.isalpha() and rest.isascii():
            return word_ids(" " + rest)
        if rest.strip() != rest or not rest:
            return None
        return b"".join(map(word_ids, matches(" " + rest)))

    spaced = Cache(after_space)

    def encode(text: str | None) -> bytes:
        # A match always starts at a single space between two visible characters,
        # so what stands between such spaces is looked up as a whole.
        first, *rest = (text or "").split(" ")
        packed = list(map(spaced.__getitem__, rest))
        if None in packed or first.strip() != first or rest and not first:
            return b"".join(map(word_ids, matches(text)))
        return b"".join(map(word_ids, matches(first))) + b"".join(packed)

    return encode


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decode(packed: bytes | None, table: list[bytes]) -> str:
    """Text of packed ids, a bounded number of ids at a time.

    A character may be cut between two steps: the incremental decoder keeps its
    first bytes as state. Bytes that never make a character become U+FFFD.
    """
    ids = memoryview(packed or b"").cast("I")
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    out = [
        machine.decode(b"".join([table[i] for i in ids[at:at + DECODE_STEP]]))
        for at in range(0, len(ids), DECODE_STEP)
    ]
    return "".join(out) + machine.decode(b"", final=True)


def encode_text(text: str | Column, vocabulary: str | None = None) -> Column:
    """Packed ids of a text column; null and empty texts give no ids (an empty value).

    `vocabulary` is a rank file that every executor can open; special tokens
    are ordinary text.
    """
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Built for each task: workers outlive tasks, and would keep its tables.
        transducer = Transducer(read_ranks(path))
        encode = encoder(transducer)
        for texts in batches:
            yield pa.array([encode(text.as_py()) for text in texts], pa.binary())  # one text at a time
        transducer.clear()

    return packed_ids(text)


def decode_ids(ids: str | Column, vocabulary: str | None = None) -> Column:
    """Text of a column of packed ids; null gives an empty text."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("string")
    def text(packed: pa.Array) -> pa.Array:
        table = token_bytes(path)
        return pa.array([decode(ids.as_py(), table) for ids in packed], pa.string())

    return text(ids)
