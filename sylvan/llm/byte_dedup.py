"""Remove text that starts earlier in the corpus, byte by byte.

A window is ``length`` consecutive bytes of one document.  Every byte covered by
a window that also starts earlier goes: in a document with a smaller ``doc_id``
or before it in the same one.

Equal windows are found by sorting suffixes, but not those of all bytes at once:

1. *Anchors.*  Each window is owned by the smallest hash among its 20-byte grams,
   so equal windows are owned by equal grams at the same distance.  Windows
   whose gram occurs only once in the corpus are unique and need no sorting.
2. *Slices.*  Neighbouring windows with one owner form a slice of text.  Slices
   with the same gram meet in one task.  Equal slices are folded into the
   earliest one, first where they are read, so a passage that stands in a third
   of all documents sends one row per task.  Where a gram stands in very many
   places, its slices are cut into shorter ones that share nearly all their
   bytes, which deals them out over many tasks.
3. *Suffix arrays.*  A task sorts the suffixes that start at the windows of its
   different slices, and equal neighbours show which windows repeat.
4. The covered bytes are cut out of the whole texts.

Hashes only decide what is compared; windows count as equal by their bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.suffixes import sort_suffixes
from sylvan.llm.words import BYTE_STEP, row_chunks, span_hashes, text_buffer

GRAM = 20
# Bytes hashed at a time, at most 2**20: a place in them has to fit in 20 bits.
CHUNK = 1 << 20
_PLACE = np.uint64(CHUNK - 1)
# A gram with more places than a task should sort at once (about 10 MB of slices)
# has its slices cut into windows that start at most so far apart.
CROWD, CROWDED_WINDOWS = 50_000, 8
# Slices held by a task before they are sent on or sorted.
HELD_SLICES = 1 << 16
# Texts cut at a time.
CUT_ROWS = 256

_VALUES = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)
SLICE = "key long, doc_id long, start int, version long, windows int, text binary"


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut repeated windows out of ``docs`` (``doc_id`` long, ``text``), taken as UTF-8.

    Returns one row per input row: ``doc_id, n_bytes, n_removed``, ``n_spans`` (runs
    of removed bytes) and ``kept``, the remaining bytes; a cut may fall within a
    character.  ``length`` is from 40 to 280.

    A null text is empty.  A row without ``doc_id`` has no place in the order: it
    keeps all its bytes and removes none elsewhere.  Repeated rows of one
    ``doc_id`` do not remove each other; if their texts differ, each loses what starts
    earlier in any of them, and one keeps what starts at the same byte.  Other columns
    are ignored.
    """
    docs = docs.select("doc_id", "text")
    named = docs.where(F.col("doc_id").isNotNull())
    # Counted and looked up from one shuffle: both sides need the same rows of it.
    owners = (named.mapInArrow(_owners(length), "gram long, doc_id long, place long")
              .where("gram is not null and doc_id is not null and place is not null").repartition("gram"))
    often = owners.groupBy("gram").agg(F.count_if(F.col("doc_id").isNotNull() | (F.col("place") > 0)).alias("n")).where("n > 1")
    places = (owners.join(often.hint("shuffle_hash"), "gram")
              .select("doc_id", F.when(F.col("n") > CROWD, -F.col("place")).otherwise(F.col("place")).alias("place"))
              .groupBy("doc_id").agg(F.collect_set("place").alias("places")))
    runs = (named.join(places.hint("shuffle_hash"), "doc_id").mapInArrow(_slices(length), SLICE)
            .repartition("key").sortWithinPartitions("key").mapInArrow(_repeats(length), "doc_id long, version long, run long")
            .groupBy("doc_id").agg(F.collect_list(F.struct("version", "run")).alias("runs")))
    none = F.lit(None).cast("array<struct<version: long, run: long>>")
    return (named.join(runs.hint("shuffle_hash"), "doc_id", "left")
            .unionByName(docs.where(F.col("doc_id").isNull()).withColumn("runs", none))
            .mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def _chunks(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """First row, start and end of parts of a buffer; parts of one long text
    overlap, so that each window lies in one of them."""
    for row, stop in row_chunks(offsets, CHUNK):
        start, end = int(offsets[row]), int(offsets[stop])
        yield row, start, min(end, start + CHUNK)
        while end - start > CHUNK:
            start += CHUNK - length + 1
            yield row, start, min(end, start + CHUNK)


def _owners(length: int) -> Callable:
    """Runs of windows with one owner: the hash of its gram, and in ``place`` the
    first window's start, the owner's distance from it and the number of windows,
    in 8 bits each but the start."""
    width = length - GRAM + 1

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = text_buffer(batch.column(1))
            for row, start, end in _chunks(offsets, length):
                n = end - start - length + 1
                if n < 1:
                    continue
                at = np.arange(end - start - GRAM + 1)
                hashes = span_hashes(_VALUES[data[start:end]], at, at + GRAM, BYTE_STEP)
                least = hashes & ~_PLACE | at.astype(np.uint64)
                size = 1
                while 2 * size <= width:
                    least, size = np.minimum(least[:-size], least[size:]), 2 * size
                owner = (np.minimum(least[:n], least[width - size:][:n]) & _PLACE).astype(np.int64)
                # Windows that run over the end of a text are none.
                change = np.zeros(n + 1, np.int64)
                inner = offsets[row + 1:][offsets[row + 1:] < end] - start
                np.add.at(change, np.clip(inner - length + 1, 0, n), 1)
                np.add.at(change, np.minimum(inner, n), -1)
                windows = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                owner = owner[windows]
                first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (np.diff(windows) > 1))[:len(windows)])
                counts, windows, owner = np.diff(first, append=len(windows)), windows[first], owner[first]
                text = np.searchsorted(offsets, windows + start, "right") - 1
                place = (windows + start - offsets[text] << 16) + (owner - windows << 8) + counts
                yield pa.RecordBatch.from_pydict({"gram": hashes[owner].view(np.int64), "doc_id": ids[text], "place": place})

    return owners


def _short_slices(start: int, owner: int, windows: int) -> Iterator[tuple[int, int, int]]:
    """Cut a slice into blocks of windows by their distance from the owner: each
    block's last possible start, its first window and its number of windows."""
    for last in range(owner, start - 1, -CROWDED_WINDOWS):
        low, high = max(start, last - CROWDED_WINDOWS + 1), min(start + windows - 1, last)
        if low <= high:
            yield last, low, high - low + 1


def _slices(length: int) -> Callable:
    """Slices of text with a key that equal windows share, and without text the
    windows that repeat an earlier slice of the same task."""
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest, later = {}, []
        for batch in batches:
            for doc, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places"), strict=True):
                raw = text.as_py().encode()
                version = zlib.crc32(raw)
                for key, start, windows in keyed(raw, np.sort(places.values.to_numpy()).tolist()):
                    windows = min(windows, len(raw) - length + 1 - start)
                    if windows < 1:
                        continue
                    piece = raw[start:start + windows + length - 1]
                    place = doc, start, version
                    before, _ = earliest.setdefault(piece, (place, key))
                    if place < before:
                        earliest[piece] = place, key
                    if place != before:
                        later.append((*max(place, before), windows))
                if len(earliest) + len(later) > HELD_SLICES:
                    yield rows(earliest, later)
        yield rows(earliest, later)

    def keyed(raw: bytes, places: list[int]) -> Iterator[tuple[int, int, int]]:
        for place in places:
            start, owner, windows = abs(place) >> 16, abs(place) >> 8 & 255, abs(place) & 255
            owner += start
            if place > 0:
                yield xxhash.xxh64_intdigest(raw[owner:owner + GRAM]), start, windows
            else:
                for last, first, n in _short_slices(start, owner, windows):
                    yield xxhash.xxh64_intdigest(raw[last:last - CROWDED_WINDOWS + 1 + length]), first, n

    def rows(earliest: dict, later: list) -> pa.RecordBatch:
        # Rows without text have nothing to meet: any key will do.
        found = [(key, *place, len(piece) - length + 1, piece) for piece, (place, key) in earliest.items()]
        found += [(place[1] * BYTE_STEP % 2**64, *place, None) for place in later]
        columns = list(zip(*found, strict=True)) or [()] * 6
        batch = pa.RecordBatch.from_arrays(
            [pa.array(np.array(columns[0], np.uint64).view(np.int64)),
             *(pa.array(x, kind) for x, kind in zip(columns[1:], (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()), strict=True))],
            names=["key", "doc_id", "start", "version", "windows", "text"])
        earliest.clear()
        later.clear()
        return batch

    return slices


def _repeats(length: int) -> Callable:
    """Runs of window starts that repeat earlier ones; slices arrive by key."""
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) < HELD_SLICES:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            keys = rows["key"].to_numpy()
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield found(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
        if held:
            yield found(pa.Table.from_batches(held))

    def found(rows: pa.Table) -> pa.RecordBatch:
        places = np.stack([rows[x].to_numpy().astype(np.int64) for x in ("doc_id", "version", "start")])
        windows, texts = rows["windows"].to_numpy().astype(np.int64), rows["text"].to_pylist()
        # By document, start and version.
        number = np.empty(len(texts), np.int64)
        order = np.lexsort(places[[1, 2, 0]])
        number[order] = np.cumsum(np.append(False, np.diff(places[:, order]).any(axis=0)))[:len(texts)]
        earliest, later = {}, []
        for i, n in zip(order.tolist(), number[order].tolist(), strict=True):
            if texts[i] is None or number[earliest.setdefault(texts[i], i)] < n:
                later.append(i)
        later = np.array(later, np.int64)
        repeated = [(places[:, later], windows[later])]
        # Only a key with different slices needs sorting.
        slices = np.sort(np.fromiter(earliest.values(), np.int64, len(earliest)))
        keys = rows["key"].to_numpy()[slices]
        same = keys[1:] == keys[:-1]
        slices = slices[(np.append(same, False) | np.append(False, same))[:len(slices)]]
        if len(slices):
            repeated.append(compared([texts[i] for i in slices], places[:, slices], windows[slices]))
        places, windows = zip(*repeated, strict=True)
        return _runs(np.concatenate(places, axis=1), np.concatenate(windows))

    def compared(texts: list[bytes], places: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Single windows that an earlier slice has as well."""
        own = np.repeat(np.arange(len(texts)), windows)
        step = np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = np.cumsum(windows + length - 1) - (windows + length - 1)
        order, new = sort_suffixes(np.frombuffer(b"".join(texts), np.uint8), at[own] + step, length)
        places = places[:, own]
        places[2] += step
        places, group = places[:, order], np.cumsum(new)
        places = places[:, np.lexsort((*places[[1, 2, 0]], group))]
        later = (places != places[:, np.flatnonzero(new)[group - 1]]).any(axis=0)
        return places[:, later], np.ones(int(later.sum()), np.int64)

    return repeats


def _runs(places: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    """Join what touches; a run has its start above its end's 32 bits."""
    order = np.lexsort(places[::-1])
    (docs, versions, starts), ends = places[:, order], (places[2] + windows)[order]
    new = np.append(True, (docs[1:] != docs[:-1]) | (versions[1:] != versions[:-1]) | (starts[1:] > ends[:-1]))[:len(docs)]
    first = np.flatnonzero(new)
    ends = np.maximum.reduceat(ends, first) if len(first) else ends
    return pa.RecordBatch.from_pydict({"doc_id": docs[first], "version": versions[first], "run": (starts[first] << 32) + ends})


def _cut(length: int) -> Callable:
    """Drop the bytes covered by the runs of window starts beside each text."""
    def own_runs(raw: bytes, runs: pa.StructArray) -> list[int]:
        versions, found = (x.to_numpy() for x in runs.flatten())
        return np.sort(found[versions == zlib.crc32(raw)]).tolist()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, CUT_ROWS) for whole in batches for at in range(0, whole.num_rows, CUT_ROWS)):
            columns = [[], [], [], []]
            for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
                raw, kept, spans, end = (text.as_py() or "").encode(), [], 0, 0
                for run in own_runs(raw, runs.values) if runs.is_valid else ():
                    start, stop = run >> 32, min((run & 0xFFFFFFFF) + length - 1, len(raw))
                    if start > end or not spans:
                        kept.append(raw[end:start])
                        spans += 1
                    end = max(end, stop)
                kept = b"".join([*kept, raw[end:]])
                for column, value in zip(columns, (len(raw), len(raw) - len(kept), spans, kept), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut
