"""Find near-duplicate documents by SimHash fingerprints.

Fingerprints within ``max_bits`` differing bits are linked.  Multi-index
hashing finds the links without comparing all pairs: a fingerprint is cut into
two segments, and if two fingerprints differ in at most ``r`` bits, then the
first segments differ in at most ``r // 2`` bits or the second ones in at most
``(r - 1) // 2``.  So each fingerprint looks up every value of the small
Hamming ball around its segments in that segment's table, and the matches are
verified on all 64 bits.

Equal fingerprints are folded into one before the search, so a group of
copies costs one row however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.operators.components import connected_components
from sylvan.session import by_shuffle, cut_lineage

SEED = 42
SEGMENT_BITS = 32


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group ``docs`` (``doc_id`` long, ``text``) by linked fingerprints.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a long holding
    the 64 bits) and ``component_id``, the smallest ``doc_id`` that can be
    reached over links.  Words are separated by ASCII white space, A-Z are
    lower-cased, and a text of fewer words than ``shingle`` is one shingle.

    A null or blank text has fingerprint zero and is linked like any other.  A
    row without ``doc_id`` takes part but never names a component; if no row
    of a component has one, ``component_id`` is null.  Repeated rows each keep
    their row.  Other columns are ignored.
    """
    return grouped(docs, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """What :func:`near_duplicates` returns, with the ``component`` itself (its
    smallest fingerprint) and a hash of the text, ``content``."""
    prints = cut_lineage(fingerprints(docs, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(distinct.select(F.col("fingerprint").alias("id")), links(distinct, max_bits))
    groups = groups.select(F.col("id").alias("fingerprint"), "component").join(by_shuffle(distinct), "fingerprint")
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(by_shuffle(names), "component").select("fingerprint", "component", "component_id")
    return (prints.join(by_shuffle(named), "fingerprint")
            .select("doc_id", "content", "fingerprint", "component", "component_id"))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included: a bit is
    1 if it is set in over half of the shingles' XXH64 values."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter([xxhash.xxh64_intdigest(x, SEED) for x in map(b" ".join, runs)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``content``, a hash of the text, of each row."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "fingerprint": found.view(np.int64), "content": batch.column(2)})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("content"))
            .mapInArrow(prints, "doc_id long, fingerprint long, content long"))


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``src < dst`` of distinct fingerprints within ``max_bits``."""
    found = None
    segments = (F.shiftrightunsigned("fingerprint", SEGMENT_BITS), F.col("fingerprint").bitwiseAND(2**SEGMENT_BITS - 1))
    for segment, radius in zip(segments, (max_bits // 2, (max_bits - 1) // 2), strict=True):
        if radius < 0:
            continue
        ball = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), n)]
        table = distinct.select(segment.alias("key"), F.col("fingerprint").alias("dst"))
        probes = (distinct.select(F.col("fingerprint").alias("src"), segment.alias("own"),
                                  F.explode(F.array(*(F.lit(x).cast("long") for x in ball))).alias("flips"))
                  .select("src", F.col("own").bitwiseXOR(F.col("flips")).alias("key")))
        matched = (probes.join(by_shuffle(table), "key")
                   .where((F.col("src") < F.col("dst"))
                          & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
                   .select("src", "dst"))
        found = matched if found is None else found.unionByName(matched)
    return found


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, left of each
    group of near-duplicates.

    Equal rows of that ``doc_id`` and text are reduced to one.  Different texts of
    one ``doc_id`` are judged apart, so a text leaves only if its like stays.  Rows
    without ``doc_id`` stay, since nothing tells which of them to keep.
    """
    first = (grouped(docs, shingle, max_bits).where(F.col("doc_id") == F.col("component_id"))
             .groupBy("component", "doc_id").agg(F.min("content").alias("content"))
             .select(F.col("doc_id").alias("_kept_id"), F.col("content").alias("_kept_text")))
    named = docs.where(F.col("doc_id").isNotNull()).withColumn("_text_hash", F.xxhash64("text"))
    kept = named.join(by_shuffle(first), (F.col("doc_id") == F.col("_kept_id")) & (F.col("_text_hash") == F.col("_kept_text")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash").unionByName(docs.where(F.col("doc_id").isNull()))
