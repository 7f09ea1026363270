"""The Merkle manifest against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256

import pytest

from lexicount.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, digest string, tree int"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(values) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and proofs of a list of digests."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for leaf, place in enumerate(at):
            run, i = runs[place // 8], place % 8
            proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            at[leaf] = place // 8
        nodes = [_hash(*run) for run in runs]
    return nodes[0], proofs


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], _leaf(row[:5]), _leaf([*row[:4], row[5]])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for _, leaf, _ in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]) for g in order}
    root, last = _tree([trees[g][0] for g in order])
    for g, above in zip(order, last, strict=True):
        for (doc_id, leaf, came), proof in zip(
            sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, r[1])), trees[g][1], strict=True
        ):
            proof = proof + above
            folded = came
            for left, right in proof:
                folded = _hash(left, folded, right)
            yield (doc_id, leaf, trees[g][0], root, _hash(*[a + b for a, b in proof]), folded, folded == root)


def _documents():
    sizes = {"en": 700, None: 9, "zh": 8, "de": 1, "": 65, "é": 64, "fr": 2, "it": 3, "pt": 4, "sv": 17}
    doc_id = 0
    for lang, count in sizes.items():
        for i in range(count):
            doc_id += 1
            text = [None, "", "Ärger — 10:5", "x" * 3000, f"Text {doc_id}"][i % 5]
            came = text.lower() if text and doc_id % 3 == 0 else text
            yield (doc_id, None if i % 7 == 0 else "web", lang, None if text is None else len(text), text, came, "clash", i)


@pytest.mark.parametrize("levels", [4, 1])
def test_proofs_match_a_recursive_tree(spark, monkeypatch, levels):
    """Small blocks put several levels above them."""
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    rows = list(_documents())
    found = merkle_manifest.check_received(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(tuple(r) for r in found) == sorted(_expected(rows))
    changed = {r[0] for r in rows if r[4] != r[5]}
    assert {r.doc_id for r in found if not r.verified} == changed and changed


def test_repeated_rows_null_ids_and_small_tables(spark):
    rows = [(None, "a", "en", 1, "x", "x", None, None)] * 3 + [(5, "a", "en", 1, "y", "y", None, None)] * 10
    found = merkle_manifest.check_received(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, _expected(rows)))
    single = merkle_manifest.check_received(spark.createDataFrame(rows[:1], SCHEMA)).collect()[0]
    assert single.leaf == single.subroot == single.root == single.folded_root and single.verified
    assert merkle_manifest.check_received(spark.createDataFrame([], SCHEMA)).collect() == []
