"""Find benchmark phrases in training documents with an FM-index.

Every task indexes its share of the documents, shard by shard, and searches
all phrases of the benchmark in each shard at once:

* words that no phrase contains only separate stretches, so the index holds
  just the stretches long enough to contain a phrase;
* backward search narrows each phrase's range of suffixes word by word, with
  ranks from a wavelet matrix over the Burrows-Wheeler transform;
* sampled suffix positions give the places, which are merged into spans.

No document leaves its task.  The phrases are broadcast, behind a check of
their size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.words import ALPHANUMERIC_LOWER, window_starts, words_of

# Indexed words, and documents, after which a task closes a shard.
SHARD_WORDS = 1 << 20
SHARD_DOCS = 1 << 17
SAMPLE_EVERY = 8


@dataclass
class Phrases:
    """Phrases as rows of word numbers, aligned right; 0 is any other word."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, share: float = 0.05,
                       max_benchmark_chars: int = 1 << 26) -> DataFrame:
    """Find the phrases of ``benchmark`` (``item_id``, ``text``) in ``docs``.

    A phrase is ``size`` consecutive words of an item, or all words of a
    shorter item.  Words are runs of ASCII letters and digits and of all
    other non-ASCII characters; A-Z are lower-cased.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside a found phrase), ``spans`` (merged, as word positions, end
    exclusive), ``items`` (ids found, as sorted strings) and ``contaminated``,
    true if at least ``share`` of the words, and one, are hit.

    A null or wordless text has no words and is clean; a null or wordless item
    has no phrase.  An item without ``item_id`` counts for hits but is not
    listed; repeated items are listed once.  Other columns are ignored.  A
    benchmark of more than ``max_benchmark_chars`` characters is refused:
    search it in parts.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > max_benchmark_chars:
        raise ValueError(f"the benchmark has {chars} characters, more than max_benchmark_chars={max_benchmark_chars}")
    rows = benchmark.select(F.col("item_id").cast("string"), "text").distinct().collect()
    phrases = docs.sparkSession.sparkContext.broadcast(phrases_of([r[0] for r in rows], [r[1] for r in rows], size))
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .mapInArrow(_search(phrases), "doc_id long, n_words long, n_hit long, "
                         "spans array<struct<start: int, end: int>>, items array<string>"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * (1 / share) >= F.col("n_words")))


def phrases_of(item_ids: list[str | None], texts: list[str | None], size: int) -> Phrases:
    """Number the benchmark's words and lay its phrases out as a matrix."""
    hashes, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for words in words_of(pa.array(texts, pa.string()), ALPHANUMERIC_LOWER):
        hashes.append(words.hashes)
        bounds.append(words.bounds[1:] + bounds[-1][-1])
    hashes, bounds = np.concatenate(hashes), np.concatenate(bounds)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    starts = np.concatenate([window_starts(bounds, size), bounds[short]])
    lengths = np.concatenate([np.full(len(starts) - len(short), size), counts[short]])
    at = starts[:, None] + lengths[:, None] - size + np.arange(size)
    words = np.where(at >= starts[:, None], numbers[np.maximum(at, 0)] + 1 if len(numbers) else 0, 0)
    return Phrases(vocabulary, words, lengths, np.searchsorted(bounds, starts, "right") - 1, item_ids)


class FmIndex:
    """Full-text index of word numbers, where 0 separates stretches.

    ``text`` ends with a 0.
    """

    def __init__(self, text: np.ndarray):
        order = _suffix_order(text)
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.size = len(text)
        # Every stretch's first word is sampled, so no walk meets a separator.
        self.sampled = (order % SAMPLE_EVERY == 0) | (text[order - 1] == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def step(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows where suffixes begin that put ``words`` before those of ``rows``."""
        low = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            one = (words >> bit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            rows = np.where(one, zeros + ones[rows], rows - ones[rows])
        return self.before[words] + rows - low

    def word_before(self, rows: np.ndarray) -> np.ndarray:
        words = np.zeros_like(rows)
        for _, ones, zeros in self.levels:
            one = ones[rows + 1] > ones[rows]
            words = 2 * words + one
            rows = np.where(one, zeros + ones[rows], rows - ones[rows])
        return words

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) row of the suffixes that begin with each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        live = np.arange(len(phrases))
        for k in range(phrases.shape[1]):
            live = live[(lengths[live] > k) & (low[live] < high[live])]
            words = phrases[live, -1 - k]
            # A word that the text lacks may exceed the numbers counted.
            known = words < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, words = live[known], words[known]
            low[live], high[live] = self.step(words, low[live]), self.step(words, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes at ``rows``."""
        places, walked = np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            here = self.sampled[rows]
            places[left[here]] = self.samples[self.sample_rank[rows[here]]] + walked
            left, rows = left[~here], rows[~here]
            rows = self.step(self.word_before(rows), rows)
            walked += 1
        return places


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the sorted length.

    Separators are ordered by position, so comparisons end with the stretch.
    """
    n = len(text)
    separators = np.flatnonzero(text == 0)
    key = text + len(separators)
    key[separators] = np.arange(len(separators))
    order = np.argsort(key, kind="stable")
    key = key[order]
    slots, rank, reach = np.arange(n), np.empty(n, np.int64), 1
    while True:
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = slots[tied]
        if not len(slots):
            return order
        here = order[slots]
        key = rank[here] * n + rank[here + reach]
        by = np.argsort(key, kind="stable")
        order[slots], key = here[by], key[by]
        reach *= 2


def _search(phrases) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: Phrases = phrases.value
        shard = _Shard(wanted)
        for batch in batches:
            shard.add(batch)
            if shard.indexed >= SHARD_WORDS or shard.docs >= SHARD_DOCS:
                yield shard.result()
                shard = _Shard(wanted)
        if shard.docs:
            yield shard.result()

    return search


class _Shard:
    """Documents of one task, indexed and searched together."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.docs, self.indexed = phrases, 0, 0
        self.shortest = phrases.lengths.min() if len(phrases.lengths) else 0
        self.ids, self.counts, self.parts = [], [], []

    def add(self, batch: pa.RecordBatch) -> None:
        self.ids.append(batch.column(0))
        vocabulary = self.phrases.vocabulary
        for words in words_of(batch.column(1), ALPHANUMERIC_LOWER):
            self.counts.append(np.diff(words.bounds))
            if len(vocabulary) and len(words.hashes):
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[at] == words.hashes
                self._keep_stretches(np.where(known, at + 1, 0), words.bounds, self.docs + words.first)
        self.docs += batch.num_rows

    def _keep_stretches(self, numbers: np.ndarray, bounds: np.ndarray, first_doc: int) -> None:
        cut = np.zeros(len(numbers) + 1, bool)
        cut[bounds] = True
        known = np.concatenate([[False], numbers > 0, [False]])
        starts = np.flatnonzero(known[1:] & (cut | ~known[:-1]))
        ends = np.flatnonzero(known[:-1] & (cut | ~known[1:]))
        long = ends - starts >= self.shortest
        starts, lengths = starts[long], (ends - starts)[long]
        if not len(starts):
            return
        # Each stretch and the separator after it.
        sizes = lengths + 1
        at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        text = numbers[np.minimum(at, len(numbers) - 1)]
        text[np.cumsum(sizes) - 1] = 0
        doc = np.searchsorted(bounds, starts, "right") - 1
        self.parts.append((text, np.repeat(first_doc + doc, sizes), at - np.repeat(bounds[doc], sizes)))
        self.indexed += len(text)

    def result(self) -> pa.RecordBatch:
        hit = np.zeros(self.docs, np.int64)
        spans, items = [[] for _ in range(self.docs)], [set() for _ in range(self.docs)]
        if self.parts:
            text, doc, word = (np.concatenate(x) for x in zip(*self.parts, strict=True))
            index, phrases = FmIndex(text), self.phrases
            low, high = index.search(phrases.words, phrases.lengths)
            counts = high - low
            rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            places = index.locate(rows)
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, places, 1)
            np.add.at(change, places + np.repeat(phrases.lengths, counts), -1)
            covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
            hit = np.bincount(doc[covered[1:-1]], minlength=self.docs)
            for a, b in zip(np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(covered[:-1] & ~covered[1:]),
                            strict=True):
                spans[doc[a]].append({"start": int(word[a]), "end": int(word[b - 1]) + 1})
            pairs = np.unique(doc[places] * len(phrases.item_ids) + np.repeat(phrases.items, counts))
            for d, item in zip(*np.divmod(pairs, len(phrases.item_ids)), strict=True):
                if phrases.item_ids[item] is not None:
                    items[d].add(phrases.item_ids[item])
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.concat_arrays(self.ids), "n_words": np.concatenate([*self.counts, np.zeros(0, np.int64)]),
            "n_hit": hit, "spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))),
            "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 13, share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged.

    Texts are named by a hash for the search, so rows without ``doc_id`` and
    repeated rows are judged by their own text.
    """
    name = F.xxhash64("text", F.length("text"))
    found = find_contamination(docs.select(name.alias("doc_id"), "text"), benchmark, size, share)
    gone = found.where("contaminated").select(F.col("doc_id").alias("gone")).distinct()
    return (docs.select(F.struct("*").alias("row"), name.alias("name")).join(gone, F.col("name") == F.col("gone"), "left_anti")
            .select("row.*"))
