"""Token ids, their files and section counts against the tokenizer libraries."""

from __future__ import annotations

import random
from functools import lru_cache
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexicount.llm import byte_bpe, id_files, token_counts

TEXTS = [
    "", None, " ", "  two  spaces ", "It's done, isn't it?\n\n\tYes!!", "naïve café 東京 ☃ \U0001f600", "a" * 3000,
    "<|endoftext|> is text", "\0\x1c\x1d x", "x y 　 z", "1234567 89", "ends\n", "\n", "ÀÉ İstanbul", " the the the",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0, 0) for i, t in enumerate(TEXTS)] + [(None, "no id", 0, 0), (3, "again", 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int, ids int").repartition(3)


def test_byte_bpe_column_matches_the_library(docs):
    library = token_counts.encoding(byte_bpe.default_vocabulary())[0]
    ids = docs.select("text", byte_bpe.encode_text("text").alias("ids"))
    for row in ids.select("text", "ids", byte_bpe.decode_ids("ids").alias("back")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")


@lru_cache(maxsize=1)
def encoder():
    return byte_bpe.encoder(byte_bpe.Transducer(byte_bpe.read_ranks(byte_bpe.default_vocabulary())))


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_byte_bpe_of_any_text(text):
    path = byte_bpe.default_vocabulary()
    packed = encoder()(text)
    assert np.frombuffer(packed, "<u4").tolist() == token_counts.encoding(path)[0].encode_ordinary(text)
    assert byte_bpe.decode(packed, byte_bpe.token_bytes(path)) == text


def test_decoding_across_steps_and_broken_bytes(monkeypatch):
    monkeypatch.setattr(byte_bpe, "DECODE_STEP", 1)
    table = [b"\xe2", b"\x98", b"\x83", b"a"]
    assert byte_bpe.decode(np.array([0, 1, 2, 3], "<u4").tobytes(), table) == "☃a"
    assert byte_bpe.decode(np.array([0, 3, 0], "<u4").tobytes(), table) == "�a�"
    assert byte_bpe.decode(None, table) == ""


def test_id_files_hold_what_the_library_encodes(spark, docs, tmp_out):
    tokenizer = Tokenizer.from_file(id_files.default_tokenizer())
    tokenizer.encode_special_tokens = True
    id_files.write_ids(docs, tmp_out)
    rows = sorted(id_files.read_ids(spark, tmp_out).collect(), key=lambda r: r.start)
    assert len(rows) == len(TEXTS) + 2
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows[:-1])]).tolist()
    wanted = {(i, t or "") for i, t in enumerate(TEXTS)} | {(None, "no id"), (3, "again")}
    assert {(r.doc_id, zlib.crc32(r.ids)) for r in rows} == {
        (i, zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes()))
        for i, t in wanted
    }


def test_id_files_of_an_empty_table(spark, docs, tmp_out):
    id_files.write_ids(docs.limit(0), tmp_out)
    assert id_files.read_ids(spark, tmp_out).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=400))
def test_blocks_hold_any_ids(ids):
    ids = np.array(ids, np.uint32)
    blocks, starts = id_files.pack(ids)
    assert (id_files.unpack(blocks, starts, len(ids)) == ids).all()


def test_outliers_do_not_widen_a_block():
    ids = np.array([5] * 120 + [4_000_000_000] * 8, np.uint32)
    assert len(id_files.pack(ids)[0]) == id_files.HEADER + 8 * 5


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_add_up_and_follow_the_rule(rule):
    path = byte_bpe.default_vocabulary()
    library = token_counts.encoding(path)[0]
    draw = random.Random(6)
    for text in filter(None, TEXTS):
        cuts = sorted(draw.sample(range(len(text) + 1), min(3, len(text))))
        ends = np.array([*cuts, len(text)])
        wanted, at = [0] * len(ends), 0
        for token in library.encode_ordinary(text):
            size = len(library.decode_single_token_bytes(token))
            byte = at if rule == "first" else at + size - 1
            char = next(i for i in range(len(text)) if len(text[:i + 1].encode()) > byte)
            wanted[next(k for k, end in enumerate(ends) if char < end)] += 1
            at += size
        assert token_counts.count_in_sections(text, ends, path, rule).tolist() == wanted


def test_line_counts(docs):
    library = token_counts.encoding(byte_bpe.default_vocabulary())[0]
    rows = token_counts.line_tokens(docs).collect()
    of = {i: [r for r in rows if r.doc_id == i] for i in range(len(TEXTS)) if i != 3}
    for i, lines in of.items():
        text = TEXTS[i] or ""
        assert sum(r.n_tokens for r in lines) == len(library.encode_ordinary(text))
        assert [r.n_chars for r in sorted(lines, key=lambda r: r.line_no)] == [
            len(line) for line in re.findall("[^\n]*\n|[^\n]+", text) or [""]
        ]


def test_a_word_is_encoded_once_whatever_stands_behind_it(monkeypatch):
    transducer, words = byte_bpe.Transducer({bytes([i]): i for i in range(256)}), []
    encode = transducer.encode
    monkeypatch.setattr(transducer, "encode", lambda word: words.append(word) or encode(word))
    packed = byte_bpe.encoder(transducer)("a word word. word, (word) word")
    assert np.frombuffer(packed, "<u4").tolist() == list(b"a word word. word, (word) word")
    assert words.count(b" word") == 1
