"""Token ids in compact files: patched frame-of-reference blocks with an index.

Ids are stored in blocks of 128. A block keeps its smallest id once and the
differences to it in as many bits as nine tenths of them need; the few that
need more go to an exception list behind the block. Block starts are indexed,
so one block can be read alone.

The files are a Parquet folder written by Spark: any store works, a task that
is lost is simply run again, and a reader sees whole files only. A row holds a
run of neighbouring documents. Block layout, little-endian:

    minimum uint32 | width uint8 | exceptions uint8 | 128 packed differences |
    position uint8 of each exception | difference uint32 of each exception
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
BLOCK = 128
HEADER = 6
# Share of a block's differences that must fit into its packed width.
FITTING = 0.9
# Documents in one row of the files, unless they hold more ids than ROW_IDS.
ROW_DOCUMENTS = 256
ROW_IDS = 1 << 20
# Pieces of text remembered by each Python worker (about 80 MB), and texts encoded at a time.
CACHED_PIECES = 300_000
TEXTS = 64
MARKS = tuple(".,;:!?")

FILE_SCHEMA = (
    "file_no int, file_start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block_starts array<bigint>, blocks binary"
)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


# ------------------------------------------------------------------ encoding

@lru_cache(maxsize=4)
def piece_encoder(path: str) -> Callable[[list[str | None]], Iterator[bytes]]:
    """A function from texts to their packed ids; built once per Python worker.

    The tokenizer drops white space, so what stands between blanks is encoded
    on its own, and what is frequent once only.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has given this task one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    known: dict[str, bytes] = {}

    def encoded(pieces: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def learn(pieces: list[str]) -> None:
        # Letters are one word, and a mark behind them is another: many such pieces
        # are encoded in one call and cut apart at word ends.
        marked = [p for p in pieces if p[-1:] in MARKS and p[:-1].lower().isalpha()]
        words = [p for p in pieces if p.lower().isalpha()] + marked
        if words:
            ids = encoded([" ".join(words)])[0]
            ends = np.flatnonzero(ends_word[ids]) + 1
            last = np.r_[np.arange(len(words) - len(marked)), len(words) - len(marked) + 1 + 2 * np.arange(len(marked))]
            if len(ends) == len(words) + len(marked):
                packed, at = ids.tobytes(), [0, *(4 * ends[last]).tolist()]
                known.update((w, packed[a:b]) for w, a, b in zip(words, at[:-1], at[1:], strict=True))
        rest = [p for p in pieces if p not in known]
        known.update(zip(rest, (ids.tobytes() for ids in encoded(rest)), strict=True))

    def encode(texts: list[str | None]) -> Iterator[bytes]:
        for at in range(0, len(texts), TEXTS):
            parts = [(text or "").replace("\n", " ").split(" ") for text in texts[at:at + TEXTS]]
            new = list({p for pieces in parts for p in pieces if p not in known})
            learn(new)
            for pieces in parts:
                yield b"".join([known[p] for p in pieces])
            if len(known) > CACHED_PIECES:  # what is frequent came early
                for piece in new:
                    del known[piece]

    return encode


# ------------------------------------------------------------------ blocks

def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of `ids` as bytes, and where each block starts."""
    if not len(ids):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    n = -(-len(ids) // BLOCK)
    rows = np.full(n * BLOCK, ids[-1], np.uint32)
    rows[:len(ids)] = ids
    rows = rows.reshape(n, BLOCK)
    low = rows.min(axis=1)
    rows = rows - low[:, None]
    fitting = np.partition(rows, int(FITTING * BLOCK) - 1, axis=1)[:, int(FITTING * BLOCK) - 1]
    widths = np.frexp(fitting.astype(np.float64))[1].astype(np.int64)  # bits of an integer
    over = rows >= (np.uint64(1) << widths.astype(np.uint64))[:, None]
    exceptions = over.sum(axis=1)
    sizes = HEADER + widths * (BLOCK // 8) + 5 * exceptions
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(sizes.sum(), np.uint8)

    out[starts[:, None] + np.arange(4)] = low.astype("<u4").view(np.uint8).reshape(n, 4)
    out[starts + 4], out[starts + 5] = widths, exceptions
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        bits = (rows[at][:, :, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
        packed = np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little")
        out[starts[at][:, None] + HEADER + np.arange(packed.shape[1])] = packed
    block, position = np.nonzero(over)
    nth = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
    tail = (starts + HEADER + widths * (BLOCK // 8))[block]
    out[tail + nth] = position
    values = rows[block, position].astype("<u4").view(np.uint8).reshape(-1, 4)
    out[(tail + exceptions[block] + 4 * nth)[:, None] + np.arange(4)] = values
    return out, starts


def unpack(blocks: np.ndarray, starts: np.ndarray, n_ids: int) -> np.ndarray:
    """The first `n_ids` ids held by the blocks that begin at `starts`."""
    n = len(starts)
    low = np.ascontiguousarray(blocks[starts[:, None] + np.arange(4)]).view("<u4")
    widths, exceptions = blocks[starts + 4].astype(np.int64), blocks[starts + 5].astype(np.int64)
    rows = np.zeros((n, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        packed = blocks[starts[at][:, None] + HEADER + np.arange(width * (BLOCK // 8))]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(at), BLOCK, width)
        whole = np.zeros((len(at), BLOCK, 4), np.uint8)
        filled = np.packbits(bits, axis=2, bitorder="little")
        whole[:, :, :filled.shape[2]] = filled
        rows[at] = whole.view("<u4")[:, :, 0]
    block = np.repeat(np.arange(n), exceptions)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    tail = (starts + HEADER + widths * (BLOCK // 8))[block]
    values = blocks[(tail + exceptions[block] + 4 * nth)[:, None] + np.arange(4)]
    rows[block, blocks[tail + nth]] = np.ascontiguousarray(values).view("<u4").ravel()
    return (rows + low.reshape(n, 1)).ravel()[:n_ids]


# ------------------------------------------------------------------ files

def _runs(lengths: np.ndarray) -> Iterator[slice]:
    """Runs of documents that share a row."""
    first, held = 0, 0
    for i, length in enumerate(lengths):
        if i > first and (i - first == ROW_DOCUMENTS or held + length > ROW_IDS):
            yield slice(first, i)
            first, held = i, 0
        held += length
    if first < len(lengths):
        yield slice(first, len(lengths))


def _write_rows(tokenizer: str, end_id: int | None):
    """Texts to rows of the files, so many documents at a time as a row holds."""
    schema = pa.schema([
        ("file_no", pa.int32()), ("file_start", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
        ("block_starts", pa.list_(pa.int64())), ("blocks", pa.binary()),
    ])
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, written, encode = TaskContext.get().partitionId(), 0, piece_encoder(tokenizer)
        for batch in (b.slice(at, ROW_DOCUMENTS) for b in batches for at in range(0, b.num_rows, ROW_DOCUMENTS)):
            packed = [ids + end for ids in encode(batch.column(1).to_pylist())]
            lengths = np.array([len(ids) // 4 for ids in packed], np.int64)
            for run in _runs(lengths):
                ids = np.frombuffer(b"".join(packed[run]), "<u4")
                blocks, starts = pack(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([file_no], pa.int32()), pa.array([written]), pa.array([len(ids)]),
                    pa.array([batch.column(0)[run].to_pylist()], pa.list_(pa.int64())),
                    pa.array([lengths[run]], pa.list_(pa.int64())),
                    pa.array([starts], pa.list_(pa.int64())), pa.array([blocks.tobytes()]),
                ], schema=schema)
                written += len(ids)

    return rows


def write_ids(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
              tokenizer: str | None = None, end_id: int | None = END_ID) -> None:
    """Encode every text and write the ids to a new folder in ascending order of `doc_id`.

    Texts are range-partitioned by id, so files follow one another and none is
    larger than its range. Null and empty texts hold the end id only (none
    without an `end_id`). `tokenizer` is a file that every executor can open.
    Null ids come first; equal ids stay next to each
    other in no fixed order.
    """
    ordered = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).orderBy("doc_id")
    rows = ordered.mapInArrow(_write_rows(tokenizer or default_tokenizer(), end_id), FILE_SCHEMA)
    rows.write.mode("errorifexists").parquet(path)


def _unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            starts = np.array(row["block_starts"], np.int64)
            ids = unpack(np.frombuffer(row["blocks"], np.uint8), starts, row["n_ids"]).astype("<u4")
            ends = np.cumsum(row["lengths"], dtype=np.int64)
            begins = ends - np.array(row["lengths"], np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(begins + row["file_start"] + row["before"]),
                pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary()),
            ], names=["doc_id", "start", "ids"])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of id files: doc_id, start (ids of all documents before), packed ids.

    Only one row per file is gathered to place the files behind each other.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    files = rows.groupBy("file_no").agg(F.sum("n_ids").alias("n"))
    before = F.expr("sum(n) OVER (ORDER BY file_no) - n").alias("before")
    # One row for each file: a few bytes for each task that wrote.
    placed = rows.join(F.broadcast(files.select("file_no", before)), "file_no")
    return placed.select("file_start", "before", "n_ids", "doc_ids", "lengths", "block_starts", "blocks").mapInArrow(
        _unpack_rows, "doc_id bigint, start bigint, ids binary"
    )
