"""Near copies and repeated passages against brute force, with odd rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from lexicount.llm import near_copies, repeated_passages
from lexicount.llm.components import components

WORDS = [f"w{i}" for i in range(500)]
DOCS = "doc_id long, text string, node string"


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text, n):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall("[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def varied_copies(seed, groups, copies, length, changes):
    draw = random.Random(seed)
    out = []
    for _ in range(groups):
        base = [draw.choice(WORDS) for _ in range(length)]
        for _ in range(copies):
            text = list(base)
            for _ in range(draw.randint(0, changes)):
                text[draw.randrange(length)] = draw.choice(WORDS)
            out.append(" ".join(text))
    draw.shuffle(out)
    return out


def check_near_copies(spark, texts, words):
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in near_copies.near_copies(df, words=words).collect()}
    sets = [shingles(t, words) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = smallest_reachable(range(len(texts)), links)
    assert links
    assert {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i for i, r in got.items() if r.kept} == set(root.values())


def test_near_copies_match_brute_force(spark):
    odd = ["", None, " \t\n", "one two", "ONE  two", "one two three", "é x y z w", "long " * 20_000]
    check_near_copies(spark, varied_copies(1, 12, 6, 80, 5) + odd, words=4)


def test_near_copies_in_crowded_nodes(spark, monkeypatch):
    """A group much larger than a small node, whose members aren't all linked with each other."""
    monkeypatch.setattr(near_copies, "SMALL", 16)
    check_near_copies(spark, varied_copies(2, 2, 120, 150, 8), words=4)


def test_trees_keep_pairs_at_the_threshold_together():
    """Follow pairs that share four fifths of their tokens down crowded trees."""
    draw = random.Random(7)

    def together(depth):
        if not depth:
            return True
        children = 2 if draw.random() < 0.25 else 1
        return any(draw.random() < 0.8 and together(depth - 1) for _ in range(children))

    found = sum(
        any(draw.random() < 0.8 and together(near_copies.DEPTH) for _ in range(near_copies.TREES)) for _ in range(4000)
    )
    assert found / 4000 > 0.98


def test_near_copies_of_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_copies.near_copies(empty).count() == 0
    same = spark.createDataFrame([(3, "a b c", ""), (3, "a b c", ""), (None, None, None), (7, "a b c", "")], DOCS)
    rows = sorted((r.doc_id or -1, r.component_id or -1) for r in near_copies.near_copies(same).collect())
    assert rows == [(-1, -1), (3, 3), (3, 3), (7, 3)]


def test_near_copies_of_different_texts_under_one_id(spark):
    one, other, third = varied_copies(4, 3, 1, 60, 0)
    rows = [(5, one, ""), (5, other, ""), (2, other + " end", ""), (9, one + " end", ""), (4, third, ""),
            (None, third, ""), (None, "alone here and now", "")]
    got = near_copies.near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 4, False), (2, 2, True), (4, 4, True), (5, 2, False), (5, 2, False), (9, 2, False)
    ]


def without_repeats(texts, size=50):
    """Remaining bytes and number of removed runs, by trying every string of `size` bytes."""
    seen, out = {}, []
    for number, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        windows = [data[i:i + size] for i in range(len(data) - size + 1)]
        for i, window in enumerate(windows):
            if seen.get(window, number) < number:
                gone[i:i + size] = b"\1" * size
        for window in windows:
            seen.setdefault(window, number)
        out.append((bytes(b for b, g in zip(data, gone, strict=True) if not g), len(re.findall(b"\1+", bytes(gone)))))
    return out


@pytest.mark.parametrize("block_bytes", [repeated_passages.BLOCK_BYTES, 3000])
def test_repeated_passages_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 5 * block_bytes)
    draw = random.Random(5)
    letters = [chr(c) for c in (*range(97, 123), 32, 0x2603, 0xE9)]
    passages = ["".join(draw.choices(letters, k=k)) for k in (30, 49, 50, 51, 90, 400)]
    texts = ["".join(draw.choice([*passages, "".join(draw.choices(letters, k=40))]) for _ in range(draw.randint(0, 9)))
             for _ in range(60)]
    texts += ["", None, "x" * 49, "x" * 50, "x" * 51, "x" * 5000, "\0" * 60, "\0" * 70, texts[3], texts[3]]
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], DOCS)
    got = {r.row.doc_id: (bytes(r.kept), r.n_spans) for r in repeated_passages.remove_repeats(df).collect()}
    assert got == dict(enumerate(without_repeats(texts)))


def test_repeated_passages_of_repeated_and_missing_ids(spark, monkeypatch):
    """Made-up rows: ids of several texts, and many rows without one."""
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 2000)
    draw = random.Random(9)
    passages = ["".join(draw.choices("abcdefgh ", k=k)) for k in (50, 60, 120, 300)]
    ids = [draw.choice([None, None, *range(8)]) for _ in range(70)]
    texts = ["".join(draw.choice([*passages, "".join(draw.choices("ijklmnop", k=30))]) for _ in range(draw.randint(1, 6))) for _ in ids]
    order = [99 if i is None else i for i in ids]
    first = {}
    for i, t in zip(order, texts, strict=True):
        for at in range(len(t) - 49):
            first[t[at:at + 50]] = min(i, first.get(t[at:at + 50], 99))
    want = []
    for i, t in zip(order, texts, strict=True):
        gone = {p for at in range(len(t) - 49) if first[t[at:at + 50]] < i for p in range(at, at + 50)}
        want.append("".join(c for p, c in enumerate(t) if p not in gone))
    df = spark.createDataFrame([(i, t, str(n)) for n, (i, t) in enumerate(zip(ids, texts, strict=True))], DOCS)
    got = {int(r.row[1]): bytes(r.kept).decode() for r in repeated_passages.remove_repeats(df).collect()}
    assert got == dict(enumerate(want))


def test_repeated_passages_of_empty_table_and_cut_characters(spark):
    empty = repeated_passages.remove_repeats(spark.createDataFrame([], DOCS))
    assert empty.count() == 0
    cut = spark.createDataFrame([("aé".encode()[:2],), (None,)], "kept binary")
    assert [r[0] for r in cut.select(repeated_passages.whole_characters("kept")).collect()] == ["a", ""]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(9, 9), (None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(101, 161), 100) | dict.fromkeys(range(6, 60), 5)


def test_surroundings_are_compared_a_few_at_a_time(monkeypatch):
    """Texts that share passages of 60 bytes, each between other bytes."""
    monkeypatch.setattr(repeated_passages, "COMPARED", 20)
    compare, sizes = repeated_passages.window_classes, []
    monkeypatch.setattr(repeated_passages, "window_classes", lambda rows: sizes.append(len(rows)) or compare(rows))
    draw = random.Random(7)
    passages = ["".join(draw.choices("abcdefghij", k=60)) for _ in range(100)]
    texts = ["".join(p + "".join(draw.choices("klmnopqrst", k=40)) for p in passages) for _ in range(2)]
    block = pa.table({"block": pa.array([0, 0], pa.int64()), "row": [0, 1], "doc_id": [0, 1], "data": [t.encode() for t in texts]})
    replies = repeated_passages.repeated_keys(repeated_passages.anchor_keys(block, 1))
    spans = repeated_passages.earlier_spans(repeated_passages.surroundings(block, replies, 1))
    kept = repeated_passages.without_spans(block, spans)
    assert list(zip(kept["kept"].to_pylist(), kept["n_spans"].to_pylist(), strict=True)) == without_repeats(texts)
    assert len(sizes) > 5 and max(sizes) <= 22
