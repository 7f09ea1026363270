"""Remove passages that earlier documents already hold, byte for byte.

A byte goes when some string of 50 bytes over it also starts in a document with
a smaller id. Equal strings are found by sorting suffixes with bucket pointers:
suffixes are bucketed by their first 8 bytes, and a bucket is refined by
sorting on the bucket numbers at later offsets. Each refinement reuses the
numbers of the last one, so 8 bytes become 16, 32 and 50.

A corpus has too many suffixes to sort them all, and most are seen once. So
every window of 50 bytes names an anchor, the 16 bytes in it with the smallest
hash: equal windows name equal anchors. One exchange of 4-byte anchor keys
finds the anchors of more than one document, and only their surroundings are
sorted, each bucket of anchors by itself. No window is lost by this, and none
is removed on a hash alone.

Documents are handled in blocks of similar size. A block sends a surrounding
that many of its documents share only once, so copies of a text shrink before
they are exchanged. The texts are shuffled to their blocks once; all steps
reuse that exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.llm.shingles import mix

WINDOW = 50
ANCHOR = 16
# Bytes around an anchor that windows over it can touch, and the anchor's place there.
BEFORE = WINDOW - ANCHOR
AROUND = BEFORE + WINDOW
# Texts in a block and anchors in a bucket, given in bytes of text.
BLOCK_BYTES = 400_000
BUCKET_BYTES = 6_000_000
# Surroundings whose windows are compared at a time (about 3 KB each).
COMPARED = 10_000
_STEP = 1 << 18
_LAST = np.iinfo(np.int64).max


class Block:
    """The texts of a block as one byte array, documents in ascending order.

    Rows that share an id are in the order of their texts, so a place in the array
    means the same whenever the block is read.
    """

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("doc_id", "ascending"), ("data", "ascending")])
        self.ids = self.table["doc_id"].fill_null(_LAST).to_numpy()
        texts = [t or b"" for t in self.table["data"].to_pylist()]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = np.r_[0, self.ends[:-1]].astype(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, hash and document number of every anchor."""
        places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        document = np.repeat(np.arange(len(self.ends), dtype=np.int32), self.ends - self.starts)
        for at in range(0, len(self.data) - WINDOW + 1, _STEP):
            part = self.data[at:at + _STEP + WINDOW - 1]
            grams = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,))
            h = mix(grams[:-8] * np.uint64(0x9E3779B97F4A7C15) + grams[8:])
            # Smallest hash, then first place, of all anchors in a window.
            low = (h & ~np.uint64(0xFFFFF)) | np.arange(len(h), dtype=np.uint64)
            width, reach = 1, BEFORE + 1
            while 2 * width <= reach:
                low = np.minimum(low[:-width], low[width:])
                width *= 2
            low = np.minimum(low[:len(low) - (reach - width)], low[reach - width:])
            inside = document[at:at + len(low)] == document[at + WINDOW - 1:at + WINDOW - 1 + len(low)]
            place = (low[inside] & np.uint64(0xFFFFF)).astype(np.int64)
            place = place[np.r_[True, place[1:] != place[:-1]]] if len(place) else place
            places.append(place + at)
            hashes.append(h[place])
        place, first = np.unique(np.concatenate(places), return_index=True)
        return place, np.concatenate(hashes)[first], document[place]


def _split(h: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of an anchor in the upper half, its key there in the lower."""
    return ((h & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)) << np.uint64(32) | h >> np.uint64(32)


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal buckets in a sorted array."""
    edges = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True]) if len(buckets) else [0]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(buckets[a]), slice(a, b)


def _table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)]
                    if rows else [pa.array([], t) for t in schema.types], schema=schema)


_KEYS = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.binary())])
_ROWS = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("docs", pa.binary()), ("places", pa.binary()),
                   ("around", pa.binary()), ("spans", pa.binary())])
_SPANS = pa.schema([("block", pa.int64()), ("spans", pa.binary())])


def anchor_keys(table: pa.Table, buckets: int) -> pa.Table:
    """Keys of a block's anchors by bucket; a key of several documents stands there twice."""
    _, h, document = Block(table).anchors()
    key = _split(h, buckets)
    order = np.lexsort((document, key))
    key, document = key[order], document[order]
    new = np.r_[True, (key[1:] != key[:-1]) | (document[1:] != document[:-1])] if len(key) else np.zeros(0, bool)
    key = key[new]
    third = np.r_[False, False, key[2:] == key[:-2]][:len(key)]
    key = key[~third]
    block = table["block"][0].as_py()
    return _table(_KEYS, [(bucket, block, key[run].astype("<u4").tobytes())
                          for bucket, run in _by_bucket(key >> np.uint64(32))])


def repeated_keys(table: pa.Table) -> pa.Table:
    """The keys of a bucket that more than one document has, for each block that has them."""
    rows = [np.frombuffer(keys, "<u4") for keys in table["keys"].to_pylist()]
    every = np.sort(np.concatenate(rows))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    found = []
    for bucket, block, keys in zip(table["bucket"].to_pylist(), table["block"].to_pylist(), rows, strict=True):
        place = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        if len(repeated) and len(own := np.unique(keys[repeated[place] == keys])):
            found.append((bucket, block, own.tobytes()))
    return _table(_KEYS, found)


def surroundings(table: pa.Table, replies: pa.Table, buckets: int) -> pa.Table:
    """What stands around a block's repeated anchors, by bucket.

    A surrounding that an earlier document of the block has as well is removed
    here and now; its span travels along.
    """
    if not table.num_rows or not replies.num_rows:
        return _table(_ROWS, [])
    block = Block(table)
    place, h, document = block.anchors()
    key = _split(h, buckets)
    known = np.sort(np.concatenate([
        np.frombuffer(keys, "<u4").astype(np.uint64) | np.uint64(bucket) << np.uint64(32)
        for bucket, keys in zip(replies["bucket"].to_pylist(), replies["keys"].to_pylist(), strict=True)
    ]))
    repeated = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
    place, key, document = place[repeated], key[repeated], document[repeated]

    # Bytes outside the document are zero, and the last two bytes say how many are inside.
    low = np.minimum(place - block.starts[document], BEFORE)
    high = np.minimum(block.ends[document] - place, WINDOW)
    padded = np.r_[np.zeros(BEFORE, np.uint8), block.data, np.zeros(WINDOW, np.uint8)]
    around = np.empty((len(place), AROUND + 2), np.uint8)
    around[:, :AROUND] = np.lib.stride_tricks.sliding_window_view(padded, AROUND)[place]
    offset = np.arange(-BEFORE, WINDOW)
    around[:, :AROUND][(offset < -low[:, None]) | (offset >= high[:, None])] = 0
    around[:, AROUND], around[:, AROUND + 1] = low, high

    ids = block.ids[document]
    _, first, same = np.unique(around.view(f"V{AROUND + 2}").ravel(), return_index=True, return_inverse=True)
    early = ids[first[same]] < ids
    number = table["block"][0].as_py()
    spans = np.stack([(place - low)[early], (place + high)[early]], axis=1)
    out = [(number % buckets, number, b"", b"", b"", spans.astype("<i8").tobytes())] if len(spans) else []

    send = np.flatnonzero(~early)
    send = send[np.argsort(key[send] >> np.uint64(32), kind="stable")]
    for bucket, run in _by_bucket(key[send] >> np.uint64(32)):
        rows = send[run]
        out.append((bucket, number, ids[rows].astype("<i8").tobytes(), place[rows].astype("<i8").tobytes(),
                    around[rows].tobytes(), b""))
    return _table(_ROWS, out)


def window_classes(texts: np.ndarray) -> np.ndarray:
    """Bucket numbers of all windows in rows of AROUND bytes: equal numbers for equal windows."""

    def refined(first: np.ndarray, later: np.ndarray) -> np.ndarray:
        pointers = first.astype(np.uint64) << np.uint64(32) | later.astype(np.uint64)
        return np.unique(pointers, return_inverse=True)[1].reshape(first.shape)

    rows = np.ascontiguousarray(texts)
    grams = np.ndarray((len(rows), AROUND - 7), "<u8", rows, 0, (AROUND, 1))
    bucket, length = np.unique(grams, return_inverse=True)[1].reshape(grams.shape), 8
    while length < WINDOW:
        later = min(length, WINDOW - length)
        bucket = refined(bucket[:, :bucket.shape[1] - later], bucket[:, later:])
        length += later
    return bucket


def _whole_groups(items: np.ndarray, group: np.ndarray) -> Iterator[np.ndarray]:
    """Ascending items in parts of about COMPARED; those of a group stay together."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, np.int64)
    cuts = starts[1:][starts[1:] // COMPARED != starts[:-1] // COMPARED]
    for part in np.split(order, cuts):
        if len(part):
            yield items[np.sort(part)]


def earlier_spans(table: pa.Table) -> pa.Table:
    """Spans of a bucket's surroundings that a document with a smaller id has as well."""
    out = [(b, s) for b, s in zip(table["block"].to_pylist(), table["spans"].to_pylist(), strict=True) if s]
    rows = [r for r in table.select(["block", "docs", "places", "around"]).to_pylist() if r["docs"]]
    if not rows:
        return _table(_SPANS, out)
    ids, places = (np.frombuffer(b"".join(r[c] for r in rows), "<i8") for c in ("docs", "places"))
    blocks = np.repeat([r["block"] for r in rows], [len(r["docs"]) // 8 for r in rows])
    around = np.frombuffer(b"".join(r["around"] for r in rows), np.uint8).reshape(-1, AROUND + 2)
    order = np.argsort(ids, kind="stable")
    ids, places, blocks, around = ids[order], places[order], blocks[order], around[order]
    low, high = around[:, AROUND].astype(np.int64), around[:, AROUND + 1].astype(np.int64)

    # Each distinct surrounding once, held by its smallest document.
    _, first, same = np.unique(around.view(f"V{AROUND + 2}").ravel(), return_index=True, return_inverse=True)
    holder = np.sort(first)
    same = np.searchsorted(holder, first[same])
    anchors = np.ascontiguousarray(around[holder][:, BEFORE:BEFORE + ANCHOR]).view(f"V{ANCHOR}").ravel()
    _, kind, times = np.unique(anchors, return_inverse=True, return_counts=True)
    several = np.flatnonzero(times[kind] > 1)

    # First and last window of a surrounding that an earlier document has. Equal windows
    # name equal anchors, so surroundings of different anchors need no comparison.
    starts = np.full(len(holder), AROUND)
    ends = np.zeros(len(holder), np.int64)
    for part in _whole_groups(several, kind[several]):
        rows_of = holder[part]
        window = np.arange(BEFORE + 1)
        valid = (window >= BEFORE - low[rows_of][:, None]) & (window + WINDOW <= BEFORE + high[rows_of][:, None])
        row, at = np.nonzero(valid)
        classes = window_classes(around[rows_of][:, :AROUND])[row, at]
        _, seen, of = np.unique(classes, return_index=True, return_inverse=True)
        again = ids[rows_of[row[seen[of]]]] < ids[rows_of[row]]
        np.minimum.at(starts, part[row[again]], at[again])
        np.maximum.at(ends, part[row[again]], at[again] + WINDOW)
    later = ids[holder[same]] < ids
    begin = places - BEFORE + np.where(later, BEFORE - low, starts[same])
    end = places - BEFORE + np.where(later, BEFORE + high, ends[same])
    hit = np.flatnonzero(begin < end)
    hit = hit[np.argsort(blocks[hit], kind="stable")]
    spans = np.stack([begin[hit], end[hit]], axis=1).astype("<i8")
    out += [(block, spans[run].tobytes()) for block, run in _by_bucket(blocks[hit])]
    return _table(_SPANS, out)


def without_spans(table: pa.Table, found: pa.Table) -> pa.Table:
    """The rows of a block with what is left of their texts."""
    block = Block(table)
    spans = np.frombuffer(b"".join(found["spans"].to_pylist()), "<i8").reshape(-1, 2)
    change = np.zeros(len(block.data) + 1, np.int64)
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, spans[:, 1], -1)
    gone = np.cumsum(change[:-1]) > 0
    kept, removed, runs = [], [], []
    for a, b in zip(block.starts, block.ends, strict=True):
        own = gone[a:b]
        kept.append(block.data[a:b][~own].tobytes())
        removed.append(int(own.sum()))
        runs.append(int((own & ~np.r_[False, own[:-1]]).sum()))
    return pa.table({
        "row": block.table["row"], "kept": pa.array(kept, pa.binary()),
        "n_bytes": pa.array(block.ends - block.starts), "n_removed": pa.array(removed, pa.int64()),
        "n_spans": pa.array(runs, pa.int64()),
    })


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every text: row, kept, n_bytes, n_removed, n_spans.

    `row` holds the other columns, `kept` the remaining UTF-8 bytes; a cut may
    fall inside a character. Null texts count as empty. Documents without an id
    come after all others; rows that share an id, or have none, don't take from
    each other, and are dealt to different blocks by their texts.
    """
    total = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")).cast("bigint"))).collect()[0][0] or 0
    blocks, buckets = 1 + total // BLOCK_BYTES, 1 + total // BUCKET_BYTES
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    texts = docs.select(
        F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(blocks)).alias("block"), rest.alias("row"),
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("data"),
    )
    by_block = texts.groupBy("block")

    keys = by_block.applyInArrow(lambda t: anchor_keys(t, buckets), "bucket bigint, block bigint, keys binary")
    replies = keys.groupBy("bucket").applyInArrow(repeated_keys, "bucket bigint, block bigint, keys binary")
    around = by_block.cogroup(replies.groupBy("block")).applyInArrow(
        lambda t, r: surroundings(t, r, buckets),
        "bucket bigint, block bigint, docs binary, places binary, around binary, spans binary",
    )
    spans = around.groupBy("bucket").applyInArrow(earlier_spans, "block bigint, spans binary")
    row = texts.schema["row"].dataType.simpleString()
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        without_spans, f"row {row}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    )


def whole_characters(kept: str | Column) -> Column:
    """Text of remaining bytes, without characters that a cut went through."""

    @F.arrow_udf("string")
    def text(data: pa.Array) -> pa.Array:
        return pa.array([(d or b"").decode("utf-8", "ignore") for d in data.to_pylist()], pa.string())

    return text(kept)
