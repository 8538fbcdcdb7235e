"""Pack tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full sequences and a rest.  The
rests are packed by minimum bin slack: for the longest rest left, a subset-sum
over bitsets finds the other lengths that fill the sequence closest to its
capacity.  Only the number of pieces of each length matters for that, so the
plan is made from a histogram of at most ``capacity`` rows, and each choice is
repeated as often as the counts allow.  Spark then numbers the pieces of each
length and looks their places up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.llm.tokens import share_tokenizer, word_ids
from sylvan.session import cut_lineage

# Groups in which the pieces of one length are numbered.
NUMBERING_GROUPS = 1024


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
         with_ids: bool = True) -> DataFrame:
    """Place the tokens of ``docs`` (``doc_id`` long, ``text``) in sequences of
    at most ``capacity`` tokens; ``end_id`` follows each document.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` of its little-endian 32-bit ids,
    ``doc_tokens``, ``sequence_id`` (from 0 on), ``offset`` in the sequence
    and, with ``with_ids``, the ``ids`` themselves as bytes.

    A null or empty text is a document of the end token alone.  Repeated rows
    and rows without ``doc_id`` are packed like any other.  Other columns are
    ignored.
    """
    vocabulary = share_tokenizer(docs.sparkSession, tokenizer_path)
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    pieces = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .mapInArrow(_cut(vocabulary, capacity, end_id, with_ids), columns))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))
    return numbered(pieces).mapInArrow(_place(plan), columns + ", sequence_id long, offset long")


def _cut(vocabulary, capacity: int, end_id: int, with_ids: bool) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = word_ids(vocabulary.value), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = known.of(text.as_py()) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece)[:5 + with_ids])
            types = [pa.int64()] * 5 + [pa.binary()] * with_ids
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                                             if rows else [pa.array([], t) for t in types], names=names)

    return cut


def numbered(pieces: DataFrame) -> DataFrame:
    """Add ``number``, counting the pieces of each length from 0.

    One length may hold a large share of all pieces (copies), so pieces are
    numbered inside hashed groups, and each group starts where the one before
    it ends.
    """
    columns = [c for c in pieces.columns if c != "ids"]
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(NUMBERING_GROUPS)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (grouped.groupBy("length", "group").count()
              .select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    inside = Window.partitionBy("length", "group").orderBy(*(c for c in columns if c != "length"))
    return (grouped.withColumn("inside", F.row_number().over(inside)).join(firsts, ["length", "group"])
            .select(*pieces.columns, (F.col("first") + F.col("inside") - 1).alias("number")))


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of the available lengths with the largest sum within ``room``.

    Bit ``s`` of ``reach`` says that some choice sums to ``s``.  The bitset
    before each step is kept, so the choice is read off backwards.
    """
    reach, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            copies = min(copies, left)
            steps.append((reach, length, copies))
            reach |= reach << (length * copies) & within
            left, copies = left - copies, 2 * copies
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, from the number of pieces by length.

    Rows of ``length, first, each, sequence, offset``: from number ``first``
    of that length on, ``each`` pieces go into every sequence from ``sequence``
    on, side by side from ``offset``.  Rows are ordered by length and first.
    """
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fill({k: n for k, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(plan) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, each, sequences, offsets = plan.value.T
        starts = (lengths << 44) + firsts
        for batch in batches:
            length, number = (batch.column(x).to_numpy() for x in ("length", "number"))
            row = np.searchsorted(starts, (length << 44) + number, "right") - 1
            turn, slot = np.divmod(number - firsts[row], each[row])
            kept = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequences[row] + turn), pa.array(offsets[row] + slot * length)],
                names=[*kept, "sequence_id", "offset"])

    return place
