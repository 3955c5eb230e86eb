"""Removing long byte strings that occurred earlier in the corpus.

A string of LENGTH bytes is recognised wherever it stands by its anchor: of
the ANCHOR-byte strings in it, the one with the smallest hash.  Neighbouring
strings mostly share an anchor, so texts are cut into segments with one anchor
each.  Equal strings have equal anchors, hence only segments that meet at an
anchor have to be compared:

* Segments that are equal as a whole are recognised by their hash; all but the
  earliest are repeats.
* Segments that differ but share an anchor are compared by a suffix array over
  their bytes, taken in blocks of eight that are aligned to the anchor.
  Neighbouring suffixes with a long common beginning are the repeats; only the
  few bytes beside their whole blocks are compared one by one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.suffix_array import suffix_array
from hirelens.session import fresh_dir, materialize

LENGTH, ANCHOR = 100, 32
BLOCK = 8
#: Whole blocks that any string of LENGTH bytes holds.
BLOCKS = (LENGTH - BLOCK + 1) // BLOCK
#: Blocks in one suffix array, if no single anchor has more.
ARRAY_BLOCKS = 200_000
#: Rows with one doc_id but other texts are told apart by bits of the text's hash above the position.
POSITION_BITS = 40
HASH_BITS = 16

_random = np.random.default_rng(2)
_BYTES = _random.integers(1, 2**64, 256, dtype=np.uint64)
_FACTOR = int(_random.integers(2**62, 2**63)) | 5


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64."""
    powers = [np.full(n, f % 2**64, np.uint64) for f in (_FACTOR, pow(_FACTOR, -1, 2**64))]
    for p in powers:
        p[0] = 1
    return np.multiply.accumulate(powers[0]), np.multiply.accumulate(powers[1])


def _mix(h: np.ndarray) -> np.ndarray:
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """Hashes of any part of a byte string, from sums over its beginning."""

    def __init__(self, raw: np.ndarray):
        power, self.inverse = _powers(1 << (len(raw) + 1).bit_length())
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES[raw] * power[:len(raw)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def all_of(self, size: int) -> np.ndarray:
        """Of every part with ``size`` bytes."""
        return _mix((self.sums[size:] - self.sums[:-size]) * self.inverse[:len(self.sums) - size] + np.uint64(size))


def segments(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, sizes, anchors (position and hash) and hashes of the segments of a text."""
    hashes = Hashes(raw)
    grams = hashes.all_of(ANCHOR)
    low = np.uint64(2**32 - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    at = (least & low).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    ends = np.r_[starts[1:], len(at)] + LENGTH - 1
    return starts, ends - starts, at[starts], grams[at[starts]], hashes.of(starts, ends)


def text_bits(raw: bytes) -> int:
    return (xxhash.xxh64_intdigest(raw) & ((1 << HASH_BITS) - 1)) << POSITION_BITS


COLUMNS = ("key", "content", "doc", "place", "size", "anchor_at")


def _runs(doc: np.ndarray, place: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching parts of one document joined up."""
    order = np.lexsort((place, doc))
    doc, place, end = doc[order], place[order], (place + size)[order]
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (place[1:] > end[:-1])]) if len(doc) else order
    last = np.r_[first[1:], len(doc)] - 1 if len(doc) else order
    return doc[first], place[first], end[last] - place[first]


def _earliest(doc: np.ndarray, place: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows that are equal in ``same``: the first by document and place, and the later ones.

    They come in the order of ``same``, its last column first.  Rows that are
    equal in all columns, as repeated documents give them, count as one.
    """
    order = np.lexsort((place, doc, *same))

    def changed(*columns: np.ndarray) -> np.ndarray:
        return np.any([np.r_[True, v[order][1:] != v[order][:-1]][:len(order)] for v in columns], axis=0)

    new = changed(*same)
    return order[new], order[~new & changed(doc, place)]


def _repeated(table: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, ...]]:
    """The earliest of equal segments, sorted by anchor, and the parts that the others cover."""
    first, later = _earliest(*(table[c] for c in ("doc", "place", "content", "key")))
    return ({c: v[first] for c, v in table.items()}, _runs(*(table[c][later] for c in ("doc", "place", "size"))))


def _frame(table: dict[str, np.ndarray], parts: tuple[np.ndarray, ...]) -> pd.DataFrame:
    """Segments to compare and, with anchor_at -1, parts known to be repeats."""
    doc, place, size = parts
    # Spread over the tasks by their own hash, as they have nothing to meet.
    known = {"key": _mix(place.astype(np.uint64) ^ (doc.astype(np.uint64) << np.uint64(24))).view(np.int64),
             "content": np.zeros(len(doc), np.int64), "doc": doc, "place": place, "size": size,
             "anchor_at": np.full(len(doc), -1)}
    return pd.DataFrame({c: np.concatenate([table[c], known[c]]) for c in COLUMNS})


SEGMENTS = "key long, content long, doc long, place long, size long, anchor_at long"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of all texts; those that repeat within a batch are settled here."""
    for batch in batches:
        found: list[tuple[np.ndarray, ...]] = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            raw = text.as_buffer() if text.is_valid else b""
            if len(raw) >= LENGTH:
                starts, sizes, at, keys, contents = segments(np.frombuffer(raw, np.uint8))
                found.append((keys.view(np.int64), contents.view(np.int64), np.full(len(starts), doc),
                              starts + text_bits(raw), sizes, at - starts))
        if found:
            table = dict(zip(COLUMNS, map(np.concatenate, zip(*found))))
            yield pa.RecordBatch.from_pandas(_frame(*_repeated(table)), preserve_index=False)


def _settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of all segments with an anchor: repeats, and the different ones that have to be compared."""
    frames = list(frames)
    if frames:
        f = pd.concat(frames, ignore_index=True)
        known = f[f["anchor_at"] < 0]
        table, parts = _repeated({c: f[c].to_numpy()[f["anchor_at"].to_numpy() >= 0] for c in COLUMNS})
        same = table["key"][1:] == table["key"][:-1]
        shared = np.r_[False, same] | np.r_[same, False] if len(table["key"]) else np.zeros(0, bool)
        yield pd.concat([known, _frame({c: v[shared] for c, v in table.items()}, parts)], ignore_index=True)


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments to compare."""
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            raw = text.encode()
            own = text_bits(raw)
            for w in wanted:
                start = w["place"] - own
                if 0 <= start <= len(raw):
                    rows.append((w["key"], doc, w["place"], w["anchor_at"], raw[start:start + w["size"]]))
        if rows:
            columns = zip(("key", "doc", "place", "anchor_at", "bytes"), zip(*rows))
            yield pa.RecordBatch.from_pydict({n: pa.array(c, pa.binary() if n == "bytes" else pa.int64())
                                              for n, c in columns})


def repeated_parts(doc: np.ndarray, place: np.ndarray, anchor_at: np.ndarray,
                   pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, place, size) of the strings in some pieces that stand earlier in another piece."""
    sizes = np.array([len(p) for p in pieces])
    skipped = anchor_at % BLOCK
    blocks = (sizes - skipped) // BLOCK
    aligned = b"".join(p[s:s + BLOCK * n] for p, s, n in zip(pieces, skipped.tolist(), blocks.tolist()))
    # Symbols: 0 ends the text, 1 ends a piece, larger ones are blocks.
    first = np.cumsum(blocks + 1) - blocks - 1
    text = np.ones(int((blocks + 1).sum()) + 1, np.int64)
    inside = np.ones(len(text), bool)
    inside[first + blocks], inside[-1] = False, False
    text[inside] = np.unique(np.frombuffer(aligned, ">u8"), return_inverse=True)[1] + 2
    text[-1] = 0
    order = np.array(suffix_array(text.tolist()))

    # Suffixes whose common beginning has BLOCKS blocks are neighbours and get one number.
    left = np.zeros(len(text), np.int64)
    left[inside] = (np.repeat(first + blocks, blocks) - np.flatnonzero(inside))
    order = order[left[order] >= BLOCKS]
    alike = np.ones(max(len(order) - 1, 0), bool)
    for i in range(BLOCKS):
        alike &= text[order[1:] + i] == text[order[:-1] + i]
    number = np.zeros(len(text), np.int64)
    number[order] = np.cumsum(np.r_[True, ~alike])[:len(order)]
    found = np.zeros(len(text), bool)
    found[order[1:][alike]] = found[order[:-1][alike]] = True

    # Around each such block string: the strings of LENGTH bytes that begin less than a block before it.
    spot = np.flatnonzero(found)
    piece = np.searchsorted(first, spot, side="right") - 1
    lead = np.arange(BLOCK)
    begin = (skipped[piece] + BLOCK * (spot - first[piece]))[:, None] - lead
    fits = (begin >= 0) & (begin + LENGTH <= sizes[piece][:, None])
    inner = (number[spot][:, None] * BLOCK + lead)[fits]
    piece, begin = np.broadcast_to(piece[:, None], begin.shape)[fits], begin[fits]
    if not len(piece):
        return piece, piece, piece
    # They are equal if their block strings have one number and the few bytes on both sides agree.
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(pieces), np.uint8), BLOCK)
    at = (np.cumsum(sizes) - sizes)[piece] + begin
    outer = [windows[at + i].view(np.uint64)[:, 0] for i in (0, LENGTH - 2 * BLOCK, LENGTH - BLOCK)]
    _, again = _earliest(doc[piece], place[piece] + begin, *outer, inner)
    piece, begin = piece[again], begin[again]
    return _runs(doc[piece], place[piece] + begin, np.full(len(piece), LENGTH))


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats within the pieces of each anchor; several anchors go into one suffix array."""
    def parts(f: pd.DataFrame) -> pd.DataFrame:
        found = repeated_parts(*(f[c].to_numpy() for c in ("doc", "place", "anchor_at")), f["bytes"].tolist())
        return pd.DataFrame(dict(zip(("doc", "place", "size"), found)))

    held, size = [], 0
    for f in frames:
        # Rows are sorted by anchor; the last one's may go on in the next frame.
        group = np.cumsum(f["bytes"].str.len().to_numpy()) // BLOCK
        keys = f["key"].to_numpy()
        changes = np.flatnonzero(np.r_[not held or held[-1]["key"].iloc[-1] != keys[0], keys[1:] != keys[:-1]])
        start = 0
        for change in changes.tolist():
            if size + group[change - 1] * (change > 0) - (group[start - 1] if start else 0) >= ARRAY_BLOCKS:
                held.append(f.iloc[start:change])
                yield parts(pd.concat(held, ignore_index=True))
                held, size, start = [], 0, change
        if start < len(f):
            size += int(group[-1] - (group[start - 1] if start else 0))
            held.append(f.iloc[start:])
    if held:
        yield parts(pd.concat(held, ignore_index=True))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that their repeats cover."""
    for batch in batches:
        rows = []
        for text, places, sizes in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            raw, removed, spans = (text or "").encode(), 0, 0
            kept = raw
            if places:
                start = np.array(places) - text_bits(raw)
                own = (start >= 0) & (start < len(raw))
                start, end = start[own], start[own] + np.array(sizes)[own]
                edges = np.bincount(start, minlength=len(raw) + 1) - np.bincount(end, minlength=len(raw) + 1)
                covered = np.cumsum(edges[:-1]) > 0
                removed, spans = int(covered.sum()), int((covered & ~np.r_[False, covered[:-1]]).sum())
                kept = np.frombuffer(raw, np.uint8)[~covered].tobytes()
            rows.append((len(raw), removed, spans, kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the bytes that a string of LENGTH bytes covers which also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one; strings are judged on the texts as they come, and never cross texts.
    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept (binary).  A NULL text is empty.  NULL ids come first.  Rows that are
    repeated with id and text count as one document and have the same result.
    """
    spark = docs.sparkSession
    lowest = F.lit(-2**63).cast("long")
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc"), "text")
    cut = texts.select("doc", "text").mapInArrow(_cut, SEGMENTS)
    settled = materialize(cut.repartition("key").mapInPandas(_settle, SEGMENTS), fresh_dir(spark, "repeats"))

    wanted = settled.where("anchor_at >= 0").groupBy(F.col("doc").alias("of")).agg(
        F.collect_set(F.struct("key", "place", "size", "anchor_at")).alias("wanted"))
    once = texts.select("doc", "text")
    pieces = once.join(wanted, F.col("doc") == F.col("of")).select("doc", "text", "wanted").mapInArrow(
        _fetch, "key long, doc long, place long, anchor_at long, bytes binary")
    compared = pieces.repartition("key").sortWithinPartitions("key", "doc", "place").mapInPandas(
        _compare, "doc long, place long, size long")
    parts = settled.where("anchor_at < 0").select("doc", "place", "size").unionByName(compared)
    by_doc = materialize(parts.groupBy(F.col("doc").alias("of")).agg(F.collect_list("place").alias("places"),
                                                                     F.collect_list("size").alias("sizes")),
                         fresh_dir(spark, "repeats-parts"))
    return texts.join(by_doc, F.col("doc") == F.col("of"), "left").select("doc_id", "text", "places", "sizes").mapInArrow(
        _remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, "
                 "n_spans long, kept binary")
