"""Remove passages that already stand in an earlier document.

A window is ``size`` consecutive words of one document.  Every word covered
by a window that also starts in a document with a smaller ``doc_id`` goes;
the first document keeps the passage.

1. *Count-min prefilter.*  Each task counts the windows of its documents in
   a two-row sketch, and the partition sketches are merged block by block.
   A merged count is never below the true number of documents, so a window
   with a count of one is in one document only and needs no further work.
2. *Exact pass.*  Windows estimated to repeat are grouped by a 96-bit hash.
   Inside a task, every document but the first of a group is settled at once;
   only the task's first document goes into the shuffle, so a passage that
   stands in a third of all documents sends one row per task.
3. The covered words are cut out of the whole texts.

The sketch is the only thing broadcast.  Its size follows the corpus up to
``max_cells`` bits; a larger corpus passes more windows to the exact pass and
never loses one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.llm.words import SPACED, WORD_STEPS, mixed, span_hashes, window_starts, words_of

BLOCK = 1 << 20
# Windows held by a task before they are grouped and sent on.
FLUSH = 1 << 20
# Texts cut at a time.
CUT_ROWS = 256


def remove_repeated_passages(docs: DataFrame, size: int = 50, max_cells: int = 1 << 30) -> DataFrame:
    """Cut repeated passages out of ``docs`` (``doc_id`` long, ``text``).

    Returns one row per input row: ``doc_id, n_words, n_removed`` (long) and
    ``kept``, the remaining words joined by one space.  Words are separated by
    ASCII white space and compared unchanged.

    A null or blank text has no words.  A row without ``doc_id`` has no place
    in the order: it keeps all its words and removes none elsewhere.  Repeated
    rows of one ``doc_id`` count as one document and get the same result.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where(F.col("doc_id").isNotNull())
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(named, size, max_cells))
    first = named.mapInArrow(_candidates(sketch, size, settled=False), "hash long, rest long, doc_id long")
    # The upper half of ``rest`` belongs to the hash, the lower is the position.
    same, start = Window.partitionBy("hash", F.shiftright("rest", 32)), F.col("rest").bitwiseAND(0xFFFFFFFF)
    across = (first.withColumn("first", F.min("doc_id").over(same)).where(F.col("doc_id") > F.col("first"))
              .select("doc_id", (F.shiftleft(start, 32) + start + 1).alias("run")))
    within = named.mapInArrow(_candidates(sketch, size, settled=True), "doc_id long, run long")
    runs = across.unionByName(within).groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    return (docs.join(runs.hint("shuffle_hash"), "doc_id", "left")
            .mapInArrow(_cut(size), "doc_id long, n_words long, n_removed long, kept string"))


def repeated_cells(docs: DataFrame, size: int, max_cells: int) -> tuple[int, dict[int, bytes]]:
    """The merged sketch: its number of cells, and by block of cells the
    compressed bits of those that count two documents or more.

    The first half of the cells is the first row, the second half the second.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    cells = min(max(2 * BLOCK, 1 << int(chars).bit_length()), max_cells)
    merged = (docs.mapInArrow(_partition_sketch(cells, size), "block int, once binary, more binary")
              .repartition("block").sortWithinPartitions("block")
              .mapInArrow(_merge_sketches, "block int, more binary"))
    return cells, {row.block: bytes(row.more) for row in merged.toLocalIterator()}


def _unpacked(sketch: tuple[int, dict[int, bytes]]) -> np.ndarray:
    cells, blocks = sketch
    bits = np.zeros((cells // BLOCK, BLOCK // 8), np.uint8)
    for block, packed in blocks.items():
        bits[block] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return bits.ravel()


def _windows(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Document ids, start positions and both hashes of a batch's windows."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for words in words_of(batch.column(1), SPACED):
        starts = window_starts(words.bounds, size)
        text = np.searchsorted(words.bounds, starts, "right") - 1
        yield (ids[words.first + text], starts - words.bounds[text],
               *(span_hashes(words.hashes, starts, starts + size, step) for step in WORD_STEPS))


def _cells(hashes: tuple[np.ndarray, ...], cells: int) -> list[np.ndarray]:
    shift = np.uint64(65 - cells.bit_length() + 1)
    return [(h >> shift).astype(np.uint32) + np.uint32(row * (cells // 2)) for row, h in enumerate(hashes)]


def _partition_sketch(cells: int, size: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for ids, _, *hashes in _windows(batch, size):
                # A window counts once for each document.
                _, one = np.unique(hashes[0] + mixed(ids.astype(np.uint64)), return_index=True)
                held.append(np.concatenate(_cells([h[one] for h in hashes], cells)))
                n += len(one)
            if n > 4 * FLUSH:
                yield from blocks(held)
                n = 0
        if n:
            yield from blocks(held)

    def blocks(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = np.concatenate(held)
        held.clear()
        found.sort()
        edges = np.searchsorted(found, np.arange(0, cells + 1, BLOCK))
        for block, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a == b:
                continue
            part = found[a:b].astype(np.int64) - block * BLOCK
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int32()),
                "once": [_gaps(np.unique(part))], "more": [_gaps(np.unique(part[1:][part[1:] == part[:-1]]))]})

    return sketch


def _gaps(cells: np.ndarray) -> bytes:
    """Ascending cells as the gaps between them, a byte for each 255 or less."""
    long, short = np.divmod(np.diff(cells, prepend=0), 255)
    coded = np.full(len(cells) + long.sum(), 255, np.uint8)
    coded[np.arange(len(cells)) + np.cumsum(long)] = short
    return coded.tobytes()


def _flags(gaps: bytes) -> np.ndarray:
    """The bits of the cells coded by :func:`_gaps`."""
    coded = np.frombuffer(gaps, np.uint8)
    flags = np.zeros(BLOCK, bool)
    flags[np.cumsum(coded, dtype=np.int64)[coded < 255]] = True
    return np.packbits(flags)


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of each block; rows arrive ordered by block."""
    block = once = more = None

    def merged() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "more": [zlib.compress(more, 1)]})

    for batch in batches:
        for number, *packed in zip(*(batch.column(i) for i in range(3)), strict=True):
            new_once, new_more = (_flags(x.as_buffer()) for x in packed)
            if number.as_py() != block:
                if block is not None:
                    yield merged()
                block, once, more = number.as_py(), new_once, new_more
            else:
                more |= new_more | (once & new_once)
                once |= new_once
    if block is not None:
        yield merged()


def _candidates(sketch, size: int, settled: bool) -> Callable:
    """Windows estimated to repeat, grouped inside the task.

    ``settled``: give the runs of windows that an earlier document of the same
    task has; otherwise the windows of each group's first document, which
    other tasks may have earlier.
    """
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _unpacked(sketch.value)
        held, n = [], 0
        for batch in batches:
            for ids, starts, *hashes in _windows(batch, size):
                maybe = np.ones(len(ids), bool)
                for cell in _cells(hashes, 8 * len(bits)):
                    maybe &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                held.append([x[maybe] for x in (*hashes, ids, starts)])
                n += int(maybe.sum())
                if n > FLUSH:
                    yield grouped(held)
                    n = 0
        if n:
            yield grouped(held)

    def grouped(held: list) -> pa.RecordBatch:
        h1, h2, ids, starts = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        order = np.lexsort((starts, ids, h2, h1))
        h1 = h1[order]
        h2 = h2[order]
        ids = ids[order]
        starts = starts[order]
        new = np.ones(len(h1), bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        later = ids != ids[new][np.cumsum(new) - 1]
        if not settled:
            # In the order of the texts, where neighbours compress well.
            rest = (h2 >> np.uint64(32) << np.uint64(32)).view(np.int64) + starts
            back = np.argsort(order[~later])
            return pa.RecordBatch.from_pydict({
                name: x[~later][back] for name, x in (("hash", h1.view(np.int64)), ("rest", rest), ("doc_id", ids))})
        ids, starts = ids[later], starts[later]
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)
        last = np.roll(new, -1)
        return pa.RecordBatch.from_pydict({"doc_id": ids[new], "run": (starts[new] << 32) + starts[last] + 1})

    return candidates


def _cut(size: int) -> Callable:
    """Drop the words covered by the runs of window starts beside each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, CUT_ROWS) for whole in batches for at in range(0, whole.num_rows, CUT_ROWS)):
            counts, removed, kept = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if runs.is_valid and words:
                    run = runs.values.to_numpy()
                    change = np.zeros(len(words) + size + 1, np.int64)
                    np.add.at(change, np.minimum(run >> 32, len(words)), 1)
                    np.add.at(change, np.minimum((run & 0xFFFFFFFF) + size - 1, len(words)), -1)
                    words = list(compress(words, np.cumsum(change)[:len(words)] == 0))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    return cut
