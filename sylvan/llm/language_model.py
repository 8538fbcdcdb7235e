"""Score texts with a log-bilinear language model.

The model predicts the next word from the vectors of the words before it in
two steps: their weighted sum is compared with every class's output vector by a
matrix product, and then with those of the words in the class; a softmax each
gives normalised probabilities.  The most frequent words are classes of their
own, further words share classes with words about as frequent, and one class is
for rare words, whose probability is shared out by smoothed counts.  So each
text's probability is a proper one over all words, known or not.

Training uses noise-contrastive estimation in numpy on every training text:
each task trains from the same start on its own texts, and what the tasks
changed is averaged, each vector weighted by how much a task learned of it.  Word counts cover all training
texts.  Words that make up a fixed share of all words are broadcast, which
bounds their number, and have vectors of their own; the rest are the rare ones,
whose counts are looked up by a join.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.llm.words import SPACED_LOWER, words_of
from sylvan.session import cut_lineage

# Words with at least one occurrence in so many are broadcast: never more than this.
BROADCAST_WORDS = 1 << 20
CONTEXT = 4
END = np.uint64(0)
# Words held by a task before they are counted or trained on.
HELD_WORDS = 1 << 21
# Words drawn from a word's class to learn it by.
CLASS_NOISE = 3
# Where Adagrad's sums start for words within classes: lower than for classes,
# so that the few changes of a less frequent word count for more.
WORD_START = 1e-6
# Where they start for each part of the model.
SEEN = (1e-4, 1e-4, 1e-4, 1e-4, WORD_START, WORD_START)
# Rows of parameters in a row of the shuffle that joins them.
BLOCK_ROWS = 1 << 10
CHANGES = "part int, row int, change binary, learned binary"
# Words that a task learns from at least: with fewer, tasks learn little before they are joined.
TASK_WORDS = 1 << 21
# Consecutive words that are learned together, with the context of the first.
RUN = 16
# Tokens scored at a time.
BATCH = 256


@dataclass
class Lexicon:
    """Frequent words, ordered by hash, with their counts and numbers; the
    number of words and of different words in all training texts.

    Words are numbered by frequency, and the number after the last stands for
    all rare words.  Class ``c`` has the numbers from ``starts[c]`` to
    ``starts[c + 1]``; ``number_counts`` are the occurrences of each number.
    """

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    total: int
    different: int
    starts: np.ndarray
    number_counts: np.ndarray

    def __post_init__(self):
        self.sizes = np.diff(self.starts)
        self.class_of = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.class_counts = np.add.reduceat(self.number_counts, self.starts[:-1])
        self.sums = np.concatenate([[0], np.cumsum(self.number_counts + 1)])

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (0: not a frequent word) and numbers."""
        other = len(self.words)
        if not other:
            return np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), other - 1)
        known = self.words[at] == words
        return np.where(known, self.counts[at], 0), np.where(known, self.numbers[at], other)

    def shares(self) -> np.ndarray:
        """The share of each number in its class."""
        return (self.number_counts + 1) / (self.class_counts + self.sizes)[self.class_of]

    def draw(self, classes: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Numbers from each of the ``classes``, by their shares."""
        low, high = self.sums[self.starts[classes]], self.sums[self.starts[classes + 1]]
        return np.searchsorted(self.sums, random.integers(low[:, None], high[:, None], (len(classes), CLASS_NOISE)), "right") - 1


@dataclass
class Model:
    """Input vectors of the words (one more for the start of a text), the weights
    of each place before the word, output vectors and biases of the classes and
    of the words within them."""

    inputs: np.ndarray
    places: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray
    word_outputs: np.ndarray
    word_biases: np.ndarray

    @classmethod
    def fresh(cls, lexicon: Lexicon, size: int) -> Model:
        random, numbers = np.random.default_rng(11), len(lexicon.number_counts)
        inputs, outputs = (random.normal(0, 0.1, (n, size)).astype(np.float32) for n in (numbers + 1, len(lexicon.sizes)))
        return cls(inputs, np.full((CONTEXT, size), 1 / CONTEXT, np.float32), outputs,
                   np.log(noise_shares(lexicon)).astype(np.float32),
                   np.zeros((numbers, size), np.float32), np.log(lexicon.shares()).astype(np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.places, self.outputs, self.biases, self.word_outputs, self.word_biases]

    def copy(self) -> Model:
        return Model(*(x.copy() for x in self.parts()))

    def predicted(self, vectors: np.ndarray) -> np.ndarray:
        """What the ``vectors`` of consecutive numbers predict for each but the first ``CONTEXT``."""
        return sum(vectors[..., CONTEXT - k:vectors.shape[-2] - k, :] * self.places[k - 1] for k in range(1, CONTEXT + 1))

    def log_probabilities(self, sequence: np.ndarray, lexicon: Lexicon) -> np.ndarray:
        """Natural logarithms of the probability of each number of a padded ``sequence``."""
        after = np.flatnonzero(sequence[CONTEXT:] < len(lexicon.number_counts))
        numbers, predicted = sequence[CONTEXT:][after], self.predicted(self.inputs[sequence])[after]
        # Biases are the outputs of a last value that is always one.
        predicted, outputs = _with_biases(predicted, np.ones(len(numbers), np.float32)), _with_biases(self.outputs, self.biases)
        found, classes = np.empty(len(numbers)), lexicon.class_of[numbers]
        # Batches whose scores stay in the processor's cache.
        for at in range(0, len(numbers), BATCH):
            part = slice(at, at + BATCH)
            found[part] = _log_softmax(predicted[part], outputs, classes[part])
        shared = np.flatnonzero(lexicon.sizes[classes] > 1)
        shared = shared[np.argsort(classes[shared], kind="stable")]
        for own in np.split(shared, np.flatnonzero(np.diff(classes[shared])) + 1) if len(shared) else ():
            start, end = lexicon.starts[classes[own[0]]:][:2]
            outputs = _with_biases(self.word_outputs[start:end], self.word_biases[start:end])
            for at in range(0, len(own), BATCH):
                part = own[at:at + BATCH]
                found[part] += _log_softmax(predicted[part], outputs, numbers[part] - start)
        return found


def _log_softmax(predicted: np.ndarray, outputs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    scores = predicted @ outputs.T
    found = scores[np.arange(len(scores)), chosen].astype(float)
    with np.errstate(over="ignore"):
        sums = np.exp(scores, out=scores).sum(axis=1)
    # Only rows whose sum overflows or nearly vanishes need their own maximum.
    extreme = np.flatnonzero((sums < 1e-20) | (sums > 1e30))
    if not len(extreme):
        return found - np.log(sums)
    sums[extreme] = 1
    found -= np.log(sums)
    scores = predicted[extreme] @ outputs.T
    tops = scores.max(axis=1)
    found[extreme] = scores[np.arange(len(scores)), chosen[extreme]] - tops - np.log(np.exp(scores - tops[:, None]).sum(axis=1))
    return found


def _with_biases(outputs: np.ndarray, biases: np.ndarray) -> np.ndarray:
    return np.column_stack([outputs, biases])


def noise_shares(lexicon: Lexicon) -> np.ndarray:
    return (lexicon.class_counts + 1) / (lexicon.class_counts + 1).sum()


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bounds and hashes of the tokens of consecutive texts: their
    words, lower-cased, and an end each."""
    for words in words_of(texts, SPACED_LOWER):
        yield words.first, words.bounds + np.arange(len(words.bounds)), np.insert(words.hashes, words.bounds[1:], END)


def _padded(numbers: np.ndarray, bounds: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """The numbers of consecutive texts, with starts of a text before each."""
    return np.insert(numbers, np.repeat(bounds[:-1], CONTEXT), len(lexicon.number_counts))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and its number ``n`` in all texts, ends included."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def counted() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": counts})

        for batch in batches:
            for _, _, words in _tokens(batch.column(0)):
                held.append(words)
                n += len(words)
                if n > HELD_WORDS:
                    yield counted()
                    held, n = [], 0
        if n:
            yield counted()

    return docs.select("text").mapInArrow(counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_starts(number_counts: np.ndarray) -> np.ndarray:
    """Where classes of words start, by frequency, with the end of the last.

    A token is compared with all classes and then with the words of its own.  The
    fewest comparisons are made if those within each class are as many as those
    with the class.  The last number, for rare words, is a class of its own.
    """
    words, sums, starts = len(number_counts) - 1, np.concatenate([[0], np.cumsum(number_counts)]).tolist(), [0]
    while starts[-1] < words:
        start = starts[-1]
        starts.append(bisect_right(range(words), sums[-1], start + 1, words, key=lambda end: (sums[end] - sums[start]) * (end - start)))
    return np.array([*starts, words + 1])


def lexicon_of(counts: DataFrame) -> Lexicon:
    """The words that are broadcast, in classes."""
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") >= total / BROADCAST_WORDS).toArrow()
    words, n = frequent["word"].to_numpy().astype(np.int64).view(np.uint64), frequent["n"].to_numpy().astype(np.int64)
    order = np.argsort(words)
    words, n = words[order], n[order]
    ranked = np.lexsort((words, -n))
    numbers = np.empty(len(words), np.int64)
    numbers[ranked] = np.arange(len(words))
    number_counts = np.append(n[ranked], total - n.sum())
    return Lexicon(words, n, numbers, total, different, class_starts(number_counts), number_counts)


def train(docs: DataFrame, lexicon: Lexicon, size: int = 24, rounds: int = 1) -> Model:
    """Train on all ``docs``, joining what the tasks learned after each round."""
    context, model = docs.sparkSession.sparkContext, Model.fresh(lexicon, size)
    # By the data alone, so that a larger cluster learns the same.
    tasks = max(1, lexicon.total // max(TASK_WORDS, 32 * len(lexicon.number_counts)))
    for number in range(rounds):
        shared = context.broadcast((lexicon, model))
        changes = (docs.select("text").coalesce(tasks).mapInArrow(_train_task(shared, 0.1 / (1 + number)), CHANGES)
                   .repartition("part", "row").mapInArrow(_joined, CHANGES).toArrow())
        _apply(model, changes.to_batches())
    return model


def _train_task(shared, rate: float) -> Callable:
    """What a task changes in each row of the parameters, and how much it learned there."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, start = shared.value
        model = start.copy()
        learner = Learner(model, lexicon, rate, TaskContext.get().partitionId())
        for batch in batches:
            for _, bounds, tokens in _tokens(batch.column(0)):
                learner.learn(_padded(lexicon.find(tokens)[1], bounds, lexicon))
        for part, (new, old, seen, least) in enumerate(zip(model.parts(), start.parts(), learner.seen, SEEN, strict=True)):
            for row in range(0, len(new), BLOCK_ROWS):
                rows = slice(row, row + BLOCK_ROWS)
                if (seen[rows] > least).any():
                    yield _changes([(part, row, new[rows] - old[rows], seen[rows] - np.float32(least))])

    return task


def _changes(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    parts, firsts, values, learned = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), pa.array(firsts, pa.int32()),
         *(pa.array([x.astype(np.float32).tobytes() for x in column], pa.binary()) for column in (values, learned))],
        names=["part", "row", "change", "learned"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of the tasks' changes of each row.  A task counts by what it
    learned of the row, so those that never saw a word don't dilute it."""
    sums = {}
    for batch in batches:
        for part, row, change, learned in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            learned = np.frombuffer(learned, np.float32).astype(float)
            change = np.frombuffer(change, np.float32).reshape(len(learned), -1) * learned[:, None]
            before = sums.get((part, row), (0, 0))
            sums[part, row] = before[0] + change, before[1] + learned
    if sums:
        yield _changes([(*key, change / np.where(learned > 0, learned, 1)[:, None], learned)
                        for key, (change, learned) in sums.items()])


def _apply(model: Model, batches: list[pa.RecordBatch]) -> None:
    for batch in batches:
        for part, row, change, learned in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            values = model.parts()[part][row:row + len(learned) // 4]
            values += np.frombuffer(change, np.float32).reshape(values.shape)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-score))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


class Learner:
    """Noise-contrastive estimation with Adagrad: the model learns to tell each
    next class from noise drawn by the classes' shares, and each word from
    others of its class.  The words of a batch share its noise."""

    def __init__(self, model: Model, lexicon: Lexicon, rate: float, seed: int, noise: int = 64):
        self.model, self.lexicon, self.rate, self.noise = model, lexicon, rate, noise
        self.random, self.shares = np.random.default_rng(seed), noise_shares(lexicon)
        # One sum of squares for each row.
        self.seen = [np.full(len(x), start, np.float32)
                     for x, start in zip(model.parts(), SEEN, strict=True)]
        self.offsets = np.log(noise * self.shares).astype(np.float32)
        self.word_offsets = np.log(CLASS_NOISE * lexicon.shares()).astype(np.float32)

    def learn(self, sequence: np.ndarray, batch: int = 2048) -> None:
        """Learn from a padded ``sequence``, in batches of short runs from all over it."""
        sequence = np.append(sequence, np.full(-(len(sequence) - CONTEXT) % RUN, len(self.lexicon.number_counts)))
        runs = np.lib.stride_tricks.sliding_window_view(sequence, RUN + CONTEXT)[::RUN]
        order = self.random.permutation(len(runs))
        for at in range(0, len(order), batch // RUN):
            self._step(runs[order[at:at + batch // RUN]])

    def _step(self, runs: np.ndarray) -> None:
        model, lexicon, following = self.model, self.lexicon, runs[:, CONTEXT:].ravel()
        after = np.flatnonzero(following < len(lexicon.number_counts))
        if not len(after):
            return
        # Words of one class stand together.
        classes = lexicon.class_of[following[after]]
        order = np.argsort(classes)
        after, classes, n = after[order], classes[order], len(after)
        numbers, firsts = following[after], np.flatnonzero(np.diff(classes, prepend=-1))
        present, vectors = classes[firsts], model.inputs[runs]
        group = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=n))
        predicted = model.predicted(vectors).reshape(-1, vectors.shape[-1])[after]

        noise = self.random.choice(len(self.shares), self.noise, p=self.shares)
        outputs = model.outputs[classes]
        real = _chance(_products(predicted, outputs) + (model.biases - self.offsets)[classes]) - 1
        false = _chance(predicted @ model.outputs[noise].T + (model.biases - self.offsets)[noise])
        towards = real[:, None] * outputs + false @ model.outputs[noise]
        class_changes = np.concatenate([np.add.reduceat(real[:, None] * predicted, firsts), false.T @ predicted])
        class_biases = np.concatenate([np.add.reduceat(real, firsts), false.sum(axis=0)])

        # The word itself and others of its class, if there are any.
        others, inner = lexicon.draw(present, self.random), lexicon.sizes[classes] > 1
        own = model.word_outputs[numbers]
        errors = (_chance(_products(predicted, own) + model.word_biases[numbers] - self.word_offsets[numbers]) - 1) * inner
        towards += errors[:, None] * own
        changes, biases = [errors[:, None] * predicted], [errors]
        for other in others.T:
            drawn = model.word_outputs[other][group]
            errors = _chance(_products(predicted, drawn) + (model.word_biases[other] - self.word_offsets[other])[group]) * inner
            towards += errors[:, None] * drawn
            changes.append(np.add.reduceat(errors[:, None] * predicted, firsts))
            biases.append(np.add.reduceat(errors, firsts))

        back, inputs = np.zeros((len(following), towards.shape[1]), np.float32), np.zeros_like(vectors)
        back[after] = towards
        back = back.reshape(len(runs), RUN, -1)
        places = np.empty_like(model.places)
        for k in range(1, CONTEXT + 1):
            before = slice(CONTEXT - k, CONTEXT - k + RUN)
            places[k - 1] = np.einsum("ijk,ijk->k", back, vectors[:, before])
            inputs[:, before] += back * model.places[k - 1]
        self._descend([0], runs.ravel(), [inputs.reshape(-1, inputs.shape[-1])], n)
        self._descend([1], np.arange(CONTEXT), [places], n)
        self._descend([2, 3], np.append(present, noise), [class_changes, class_biases], n)
        self._descend([4, 5], np.concatenate([numbers, others.T.ravel()]), [np.concatenate(changes), np.concatenate(biases)], n)

    def _descend(self, parts: list[int], at: np.ndarray, changes: list[np.ndarray], n: int) -> None:
        """Change the rows ``at`` of some parts of the model; repeated rows add up."""
        order = np.argsort(at)
        at = at[order]
        firsts = np.flatnonzero(np.diff(at, prepend=-1))
        at = at[firsts]
        for part, change in zip(parts, changes, strict=True):
            change = np.add.reduceat(change[order], firsts, axis=0)
            change /= n
            squares = np.einsum("ij,ij->i", change, change) / change.shape[1] if change.ndim > 1 else change ** 2
            seen = self.seen[part][at] + squares
            self.seen[part][at] = seen
            change *= (self.rate / np.sqrt(seen)).reshape(-1, *[1] * (change.ndim - 1))
            self.model.parts()[part][at] -= change


def score(docs: DataFrame, counts: DataFrame, lexicon: Lexicon, model: Model) -> DataFrame:
    """Score all ``docs`` (``doc_id`` long, ``text``) with a trained model.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and an
    end), ``n_known`` (those in ``counts``), ``base_score``, the base-10
    logarithm of the text's probability by add-one word counts alone, and
    ``score``, the same by the model.

    A null or blank text is an end alone.  Rows without ``doc_id`` and
    repeated rows keep their rows.  Other columns are ignored.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, model))
    scored = (keyed.mapInArrow(_score_task(shared), "doc_id long, row long, n_tokens long, known long, "
                               "logs double, model double")
              # Equal rows share the sums of their rare words.
              .withColumn("copies", F.count("*").over(Window.partitionBy("row"))))
    rare = (keyed.select("row", "text").mapInArrow(_rare_words(shared), "row long, word long, times long")
            .join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    joined = (scored.join(rare, "row", "left")
              .withColumn("found", F.coalesce(F.col("found") / F.col("copies"), F.lit(0)).cast("long"))
              .withColumn("logs", F.col("logs") + F.coalesce(F.col("more") / F.col("copies"), F.lit(0.0))))
    return joined.select("doc_id", "n_tokens", (F.col("known") + F.col("found")).alias("n_known"),
                         (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(lexicon.total + lexicon.different + 1))))
                         .alias("base_score"),
                         (F.col("model") + F.coalesce(F.col("more") / F.col("copies"), F.lit(0.0))).alias("score"))


def _score_task(shared) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model = shared.value
        other = len(lexicon.words)
        # Counts and different words of the last class, and one for the unknown.
        rest = np.log10(lexicon.number_counts[other] + lexicon.different - other + 1)
        for batch in batches:
            columns = [[], [], [], []]
            for _, bounds, tokens in _tokens(batch.column("text")):
                counts, numbers = lexicon.find(tokens)
                logs = np.log10(counts + 1)
                chances = model.log_probabilities(_padded(numbers, bounds, lexicon), lexicon) / np.log(10)
                chances += np.where(numbers == other, logs - rest, 0)
                starts = bounds[:-1]
                for column, values in zip(columns, (np.ones(len(tokens), np.int64), (counts > 0).astype(np.int64), logs, chances), strict=True):
                    column.append(np.add.reduceat(values, starts))
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("row"), *(pa.array(np.concatenate(x)) for x in columns)],
                    names=["doc_id", "row", "n_tokens", "known", "logs", "model"])

    return task


def _rare_words(shared) -> Callable:
    """Words that are not broadcast, with their number in each text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, _ = shared.value
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for first, bounds, tokens in _tokens(batch.column("text")):
                rare = np.flatnonzero(lexicon.find(tokens)[0] == 0)
                text, tokens = np.searchsorted(bounds, rare, "right") - 1, tokens[rare]
                order = np.lexsort((tokens, text))
                text, tokens = text[order], tokens[order]
                new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (tokens[1:] != tokens[:-1])])[:len(text)])
                yield pa.RecordBatch.from_pydict({"row": rows[first + text[new]], "word": tokens[new].view(np.int64),
                                                  "times": np.diff(new, append=len(text))})

    return task


def learn_and_score(docs: DataFrame, held_out) -> DataFrame:
    """Learn from the rows of ``docs`` where the column ``held_out`` is not true
    and score all rows; adds ``train_tokens``, the number of training tokens."""
    training = docs.where(~F.coalesce(held_out, F.lit(False))).select("text")
    counts = cut_lineage(count_words(training))
    lexicon = lexicon_of(counts)
    return (score(docs, counts, lexicon, train(training, lexicon))
            .withColumn("train_tokens", F.lit(lexicon.total).cast("long")))
