"""Find phrases whose words stand together far more often than apart.

Set-oriented mining over occurrence relations.  A relation holds every place
where a phrase of one length starts, sorted by place; neighbouring words of one
piece of text have places that differ by one.

1. The places of all words are persisted, in blocks of about a million words.
2. Each block counts its phrases, the counts are added up over all blocks, and
   phrases below the least count are dropped.
3. A semi-join leaves the places of frequent phrases in each block.  A merge-join
   of these sorted places with themselves, one place further on, gives the
   places of phrases longer by one word; back to step 2.

A longer phrase is named by the frequent phrases that begin and end it, so its
count is exact, and the counts of all its beginnings and endings are at hand for
the score.  Whatever is shuffled has one entry for a phrase and block at most, so
the most common phrase of a corpus costs no more than one for a million words.
Entries of longer phrases travel in arrays, dealt by phrase into parts of a few
million entries at most, which keeps them to a few bytes each.  Arrays are
compressed where they are made, since an executor holds many rows of them at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.llm.words import WORD_STEPS, mixed, row_chunks, text_buffer
from sylvan.session import cut_lineage, scratch_path

# Words in a block; a longer text is a block of its own.
BLOCK_WORDS = 1 << 20
# Bits of a phrase's number within its block; the block stands above them.
NUMBER_BITS = 28
SCALE = 2_000_000
# Parts in which each language's phrases are ranked before the final ranking.
RANK_PARTS = 64

_BYTES = np.arange(256, dtype=np.uint8)
_MARK = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_APART = _MARK | (_BYTES == 32) | (_BYTES == 9)
_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

# Entries of phrases that one task adds up, at most.
PART_ENTRIES = 1 << 20

# Rows hold long arrays, so a page of a file must not wait for a hundred of them:
# readers keep whole pages in memory.
WRITING = {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1", "compression": "zstd"}

# Places are held as the gaps between them, which are short and compress well.
# Binary columns hold arrays of numbers, see _stored.
WORDS = "block long, gaps binary, numbers binary, groups array<struct<lang: string, word: string, n: int>>"
# A block of phrases is one row of places and a row for each part of its phrases.
PHRASES = "block long, gaps binary, numbers binary, part int, firsts binary, seconds binary, counts binary"
COUNTED = "block long, numbers binary, ids binary, phrases array<struct<id: long, first: long, second: long, a: long>>"


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, inside: int = 80) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (``text, lang``).

    A phrase is 2 to ``longest`` words between two punctuation marks or line
    ends, lower-cased (A-Z), with ``least`` or more occurrences in the language.
    Cut after some word, it scores ``floor(2000000 a / (l + r))``, where ``a``
    counts the phrase and ``l`` and ``r`` its two parts; the lowest score of all
    cuts counts.  A phrase is left out if a longer one that holds it has at
    least ``inside`` percent of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts all words of
    the language.  A null language is ``und``, a null text is empty.  Repeated
    rows count as often as they occur, ties are ordered by ``a`` and the phrase's
    bytes, and an empty table gives no rows.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    relation = _persisted(texts.mapInArrow(_word_places, WORDS), "places")
    groups = relation.select("block", F.posexplode("groups").alias("number", "group")).select("block", "number", "group.*")
    totals = cut_lineage(groups.groupBy("lang").agg(F.sum("n").alias("n")))
    frequent = _frequent_words(groups, least)
    phrases = [frequent.where("place = id").select("id", "lang", "a", F.col("word").alias("phrase"), F.col("word").alias("last"),
                                                   F.array("a").alias("heads"), F.array("a").alias("tails"))]
    frequent, named = frequent.select("block", "number", "id"), _named_words
    # A block has no more phrases than words.
    parts = (totals.agg(F.sum("n")).first()[0] or 0) // PART_ENTRIES + 1
    found = []
    for _ in range(longest - 1):
        relation = _persisted(relation.select("block", "gaps", "numbers").groupBy("block")
                              .cogroup(frequent.groupBy("block")).applyInArrow(_extending(named, parts), PHRASES), "places")
        counted = _counted_phrases(relation.where("part is not null"), parts, least)
        relation = relation.where("part is null")
        longer = counted.selectExpr("inline(phrases)")
        if len(phrases) > 1:
            found.append(_not_inside(phrases[-1], longer, inside))
        phrases.append(cut_lineage(_described(longer, phrases[-1])))
        frequent, named = counted.select("block", "numbers", "ids"), _named_phrases
    return _ranked(reduce(DataFrame.unionByName, [*found, phrases[-1]]), totals, top)


def _persisted(relation: DataFrame, name: str) -> DataFrame:
    path = scratch_path(relation.sparkSession, name)
    relation.write.options(**WRITING).parquet(path)
    return relation.sparkSession.read.parquet(path)


def _frequent_words(groups: DataFrame, least: int) -> DataFrame:
    """Words of each block that occur ``least`` times in all blocks, with that
    count ``a``; the first ``place`` of a word in any block is its ``id``."""
    same = Window.partitionBy("lang", "word")
    places = groups.select((F.shiftleft("block", NUMBER_BITS) + F.col("number")).alias("place"), "lang", "word", "n")
    counted = (places.withColumn("a", F.sum("n").over(same)).withColumn("id", F.min("place").over(same))
               .where(F.col("a") >= least))
    # Only a word's first row needs to say which one it is.
    slim = counted.select("place", "id", "a", *(F.when(F.col("place") == F.col("id"), F.col(x)).alias(x) for x in ("lang", "word")))
    return _persisted(slim, "words").withColumns({
        "block": F.shiftright("place", NUMBER_BITS), "number": F.col("place").bitwiseAND((1 << NUMBER_BITS) - 1).cast("int")})


def _counted_phrases(entries: DataFrame, parts: int, least: int) -> DataFrame:
    """For each block, the ``numbers`` and ``ids`` of its phrases that occur
    ``least`` times in all blocks; ``phrases`` lists each of these once."""
    def added(key: tuple, rows: pa.Table) -> pa.Table:
        return _added(rows, key[0].as_py(), parts, least)

    return _persisted(entries.select("part", "block", "numbers", "firsts", "seconds", "counts")
                      .groupBy("part").applyInArrow(added, COUNTED), "phrases")


def _extending(named: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
               parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def longer(relation: pa.Table, frequent: pa.Table) -> pa.Table:
        return _longer_places(relation, *named(frequent), parts)

    return longer


def _described(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Add words, language and counts: ``heads[k]`` counts the first ``k + 1``
    words, ``tails[k]`` the last ``k + 1``."""
    begin = shorter.select(F.col("id").alias("first"), "lang", "phrase", "heads")
    end = shorter.select(F.col("id").alias("second"), "last", "tails")
    return (longer.join(begin, "first").join(end, "second")
            .select("id", "lang", "a", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last",
                    F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails")))


def _not_inside(phrases: DataFrame, longer: DataFrame, inside: int) -> DataFrame:
    """Drop phrases that mostly occur inside a longer one.

    Phrases longer by one word suffice: one that is still longer occurs no
    more often than the part of it that is longer by one.
    """
    holding = (longer.select(F.explode(F.array("first", "second")).alias("id"), F.col("a").alias("more"))
               .groupBy("id").agg(F.max("more").alias("more")))
    return (phrases.join(holding, "id", "left")
            .where(F.col("more").isNull() | (F.col("more").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * inside))
            .drop("more"))


def _ranked(phrases: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    def cut(head, place):
        """The score of a cut after ``place + 1`` words."""
        tail = F.element_at("tails", F.size("tails") - place - 1)
        score = F.call_function("div", F.col("a").cast("decimal(20,0)") * SCALE, head + tail)
        return F.struct(score.alias("score"), place.alias("k"), head.alias("l"), tail.alias("r"))

    cuts = F.transform(F.slice("heads", 1, F.size("heads") - 1), cut)
    scored = phrases.withColumn("cut", F.array_min(cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.hash("phrase"), F.lit(RANK_PARTS))
    best = (scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    return (best.join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _stored(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then all second ones, and so on, compressed
    behind their length: the upper bytes are mostly zero and take no room."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _restored(data: bytes, kind: type) -> np.ndarray:
    raw = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _stored_gaps(ascending: np.ndarray) -> bytes:
    """Ascending numbers as the gaps between them, which are short."""
    return _stored(np.diff(ascending.astype(np.int64), prepend=0))


def _restored_gaps(*rows: bytes) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(np.cumsum(_restored(x, np.int64)) for x in rows)])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_restored(x, kind) for x in column.to_pylist())])


def _words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Words of consecutive texts, with their rows and places."""
    data, offsets = text_buffer(texts)
    for row, stop in row_chunks(offsets):
        raw, at = data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        if not len(raw):
            continue
        first = np.zeros(len(raw) + 1, bool)
        first[at] = True
        inside = ~_APART[raw]
        starts = np.flatnonzero(inside & (first[:-1] | ~np.append(False, inside[:-1])))
        filled = np.cumsum(inside)
        ends = np.append(filled[starts] - 1, filled[-1]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(_LOWERED[raw[inside]]))
        # Marks and ends of texts leave a gap between places.
        pieces = np.cumsum(_MARK[raw] | first[:-1])
        yield words, row + np.searchsorted(at, starts, "right") - 1, np.arange(len(starts)) + pieces[starts]


def _word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of words."""
    block, langs, held, n, end = TaskContext.get().partitionId() << 15, {}, [], 0, 0

    def counted() -> pa.RecordBatch:
        words, lang, places = zip(*held, strict=True)
        words, lang = pa.concat_arrays(words).dictionary_encode(), np.concatenate(lang)
        different = len(words.dictionary)
        groups, numbers, counts = np.unique(lang * different + words.indices.to_numpy(), return_inverse=True, return_counts=True)
        named = pa.StructArray.from_arrays(
            [pa.array(list(langs)).take(pa.array(groups // different)), words.dictionary.take(pa.array(groups % different)),
             pa.array(counts, pa.int32())], names=["lang", "word", "n"])
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), pa.array([_stored_gaps(np.concatenate(places))]),
             pa.array([_stored(numbers.astype(np.int32))]), pa.ListArray.from_arrays([0, len(named)], named)],
            names=["block", "gaps", "numbers", "groups"])

    for batch in batches:
        lang = np.array([langs.setdefault(x, len(langs)) for x in batch.column("lang").to_pylist()], np.int64)
        for words, rows, places in _words(batch.column("text")):
            if not len(words):
                continue
            held.append((words, lang[rows], places + end))
            end += int(places[-1]) + 2
            n += len(words)
            if n >= BLOCK_WORDS:
                yield counted()
                block, held, n, end = block + 1, [], 0, 0
    if n:
        yield counted()


def _named_words(frequent: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return frequent["number"].to_numpy(), frequent["id"].to_numpy()


def _named_phrases(frequent: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _restored_gaps(*frequent["numbers"].to_pylist()), _restored_gaps(*frequent["ids"].to_pylist())


def _longer_places(relation: pa.Table, often: np.ndarray, named: np.ndarray, parts: int) -> pa.Table:
    """Places of the phrases longer by one word in a block: those where a
    frequent phrase starts and another one place further on.  ``often`` are the
    numbers of frequent phrases in the block and ``named`` their ids.  The longer
    phrases follow, dealt into ``parts`` by what they consist of."""
    schema = pa.schema({"block": pa.int64(), "gaps": pa.binary(), "numbers": pa.binary(), "part": pa.int32(),
                        "firsts": pa.binary(), "seconds": pa.binary(), "counts": pa.binary()})
    if not relation.num_rows or not len(often):
        return schema.empty_table()
    places, numbers = _restored_gaps(relation["gaps"][0].as_py()), _restored(relation["numbers"][0].as_py(), np.int32)
    ids = np.full(numbers.max() + 1, -1)
    ids[often] = named
    kept = ids[numbers] >= 0
    places, numbers = places[kept], numbers[kept].astype(np.int64)
    begin = np.flatnonzero(np.diff(places) == 1)
    if not len(begin):
        return schema.empty_table()
    pairs, own, counts = np.unique((numbers[begin] << 32) + numbers[begin + 1], return_inverse=True, return_counts=True)
    firsts, seconds, counts = ids[pairs >> 32], ids[pairs & 0xFFFFFFFF], counts.astype(np.int32)
    part = mixed(firsts.view(np.uint64) * np.uint64(WORD_STEPS[0]) + seconds.view(np.uint64)) % np.uint64(parts)
    # Phrases are numbered by part and by what they consist of, so all but the
    # seconds ascend within a part.
    order = np.lexsort((seconds, firsts, part))
    renumbered = np.empty(len(order), np.int32)
    renumbered[order] = np.arange(len(order))
    block = relation["block"][0].as_py()
    rows = [{"block": block, "gaps": _stored_gaps(places[begin]), "numbers": _stored(renumbered[own])}]
    firsts, seconds, counts, part = firsts[order], seconds[order], counts[order], part[order]
    for its in np.split(np.arange(len(order)), np.flatnonzero(np.diff(part)) + 1):
        rows.append({"block": block, "numbers": _stored_gaps(its), "part": int(part[its[0]]), "firsts": _stored_gaps(firsts[its]),
                     "seconds": _stored(seconds[its]), "counts": _stored(counts[its])})
    return pa.Table.from_pylist(rows, schema)


def _added(entries: pa.Table, part: int, parts: int, least: int) -> pa.Table:
    """Add up the counts of a part's phrases over all blocks."""
    firsts, seconds = _restored_gaps(*entries["firsts"].to_pylist()), _joined(entries["seconds"], np.int64)
    order = np.lexsort((seconds, firsts))
    firsts, seconds = firsts[order], seconds[order]
    new = np.append(True, (np.diff(firsts) != 0) | (np.diff(seconds) != 0))
    begin = np.flatnonzero(new)
    total = np.add.reduceat(_joined(entries["counts"], np.int32)[order].astype(np.int64), begin)
    often = total >= least
    # Numbers that no other part gives, and small, since they are sent back.
    names = np.where(often, (np.cumsum(often) - 1) * parts + part, -1)
    ids = np.empty(len(order), np.int64)
    ids[order] = names[np.cumsum(new) - 1]
    numbers, named, end = [], [], 0
    for row in entries["numbers"].to_pylist():
        own = _restored_gaps(row)
        its = ids[end:end + len(own)]
        numbers.append(_stored_gaps(own[its >= 0]))
        named.append(_stored_gaps(its[its >= 0]))
        end += len(own)
    begin = begin[often]
    phrases = pa.StructArray.from_arrays(
        [pa.array(x) for x in (names[often], firsts[begin], seconds[begin], total[often])], names=["id", "first", "second", "a"])
    # The part's first row lists its phrases.
    lists = pa.ListArray.from_arrays(pa.array([0] + [len(phrases)] * len(numbers), pa.int32()), phrases)
    return pa.table({"block": entries["block"], "numbers": pa.array(numbers, pa.binary()), "ids": pa.array(named, pa.binary()),
                     "phrases": lists})
