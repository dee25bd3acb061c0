"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a word's class from the two words before it: frequent words are
classes of their own, all others share classes by their ending, inside which a
smoothed word frequency decides. It is trained in parallel: in every round each
partition takes the current parameters through its own texts, and the results are
averaged by their number of tokens. Because the score is a sum over the two context
words, one matrix product gives the normaliser of every possible context, so token
probabilities are exact.

Counts cover every training word. The most frequent ones are looked up in memory; the
rest, whose number grows with the corpus, are joined to their counts by Spark.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeforge.llm.common import documents_of, stored, text_slices

#: Words held in memory by every task, and those of them that are classes of their own.
WORDS_HELD = 100_000
OWN_CLASS = 960
#: Classes that the other words share, by their last two bytes.
SHARED_CLASSES = 64
CLASSES = OWN_CLASS + SHARED_CLASSES
#: The end of a text is a token. It is written as a line feed, which no word contains.
END = b"\n"
DIMENSIONS = 16
BATCH = 2048
NOISE_WORDS = 128
ROUNDS = 1
LEARNING_RATE = 0.1
#: Distinct words counted in a task before they are handed on.
COUNTED_AT_ONCE = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the most frequent words and totals of the rest."""

    words: list[bytes]
    counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    distinct: int

    @cached_property
    def index(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words)}

    def classes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Places of all tokens in ``words`` (-1: not held), their classes, and the tokens."""
        tokens: list[bytes] = []
        for text in texts:
            tokens += text.lower().split()
            tokens.append(END)
        get = self.index.get
        place = np.fromiter((get(t, -1) for t in tokens), np.int64, len(tokens))
        kind = place.copy()
        shared = np.flatnonzero((place < 0) | (place >= OWN_CLASS))
        kind[shared] = [OWN_CLASS + zlib.crc32(tokens[i][-2:]) % SHARED_CLASSES for i in shared.tolist()]
        return place, kind, tokens


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n`` for every word of ``docs`` and for the ends of texts.

    Words are split at white space, with A-Z in lower case.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for _, texts in text_slices(batches):
            counts[END] += len(texts)
            for text in texts:
                counts.update(text.lower().split())
            if len(counts) > COUNTED_AT_ONCE:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    return documents_of(docs).mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Take the most frequent words to the driver and only totals of all others.

    Words are told apart by the size class of their count, so that only words that are
    held leave the executors: at most ``WORDS_HELD`` of them, in whole size classes.
    """
    size_class = F.floor(F.log2("n") * 64)
    least, held_words = 1 << 40, 0
    for r in sorted(counts.groupBy(size_class.alias("size")).count().collect(), reverse=True):
        held_words += r["count"]
        if held_words > WORDS_HELD:
            break
        least = r["size"]
    held = sorted(counts.where(size_class >= least).collect(), key=lambda r: (-r["n"], bytes(r["word"])))
    words = [bytes(r["word"]) for r in held]
    if END in words[OWN_CLASS:]:
        at = words.index(END)
        held[at], held[OWN_CLASS - 1] = held[OWN_CLASS - 1], held[at]
        words = [bytes(r["word"]) for r in held]
    kind = F.crc32(F.substring("word", -2, 2)) % SHARED_CLASSES
    totals = counts.groupBy(kind.cast("int").alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in totals:
        tokens[OWN_CLASS + r["kind"]], distinct[OWN_CLASS + r["kind"]] = r["n"], r["words"]
    all_tokens, all_words = int(tokens.sum()), int(distinct.sum())
    numbers = np.array([r["n"] for r in held], np.int64)
    for i, word in enumerate(words[:OWN_CLASS]):
        shared = OWN_CLASS + zlib.crc32(word[-2:]) % SHARED_CLASSES
        tokens[i], distinct[i] = numbers[i], 1
        tokens[shared] -= numbers[i]
        distinct[shared] -= 1
    return Vocabulary(words, numbers, tokens, distinct, all_tokens, all_words)


class LogBilinear:
    """Parameters in one vector: context and target vectors, place weights, biases."""

    def __init__(self, values: np.ndarray) -> None:
        size = CLASSES * DIMENSIONS
        self.values = values
        self.context = values[:size].reshape(CLASSES, DIMENSIONS)
        self.target = values[size : 2 * size].reshape(CLASSES, DIMENSIONS)
        self.place = values[2 * size : 2 * size + 2 * DIMENSIONS].reshape(2, DIMENSIONS)
        self.bias = values[2 * size + 2 * DIMENSIONS :]

    @classmethod
    def start(cls, words: Vocabulary) -> LogBilinear:
        rng = np.random.default_rng(7)
        vectors = rng.normal(0, 0.1, 2 * CLASSES * DIMENSIONS)
        return cls(np.concatenate([vectors, np.ones(2 * DIMENSIONS), np.log(_noise(words))]).astype(np.float32))

    def log_probabilities(self, kind: np.ndarray, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Natural log of P(kind | last, before) for each token."""
        near, far, norm = self._tables
        return near[last, kind] + far[before, kind] - norm[last, before]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        near = (self.context * self.place[0]) @ self.target.T + self.bias
        far = (self.context * self.place[1]) @ self.target.T
        top, top_far = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
        norm = np.log(np.exp(near - top) @ np.exp(far - top_far).T) + top + top_far.T
        return near, far, norm

    def learn(self, words: Vocabulary, slices: Iterator[list[bytes]]) -> int:
        """Take the parameters once through the texts; returns the number of tokens."""
        rng = np.random.default_rng(11)
        noise = _noise(words)
        odds = np.log(NOISE_WORDS * noise).astype(np.float32)
        steps = np.cumsum(noise)
        squares = np.full_like(self.values, 1.0)
        seen = 0
        for texts in slices:
            _, kind, _ = words.classes(texts)
            last, before = contexts(kind, words)
            seen += len(kind)
            for at in range(0, len(kind), BATCH):
                drawn = np.minimum(np.searchsorted(steps, rng.random(NOISE_WORDS)), CLASSES - 1)
                gradient = self._gradient(kind[at : at + BATCH], last[at : at + BATCH], before[at : at + BATCH], drawn, odds)
                squares += gradient**2
                self.values += LEARNING_RATE * gradient / np.sqrt(squares)
        return seen

    def _gradient(self, kind, last, before, drawn, odds) -> np.ndarray:
        near, far = self.context[last], self.context[before]
        guess = near * self.place[0] + far * self.place[1]
        target, noise = self.target[kind], self.target[drawn]
        right = 1 - _sigmoid((guess * target).sum(axis=1) + self.bias[kind] - odds[kind])
        wrong = -_sigmoid(guess @ noise.T + self.bias[drawn] - odds[drawn])
        to_guess = right[:, None] * target + wrong @ noise
        to_target = _summed(kind, right[:, None] * guess)
        np.add.at(to_target, drawn, wrong.T @ guess)
        to_context = _summed(last, to_guess * self.place[0]) + _summed(before, to_guess * self.place[1])
        to_bias = np.bincount(kind, right, CLASSES) + np.bincount(drawn, wrong.sum(axis=0), CLASSES)
        to_place = np.stack([(near * to_guess).sum(axis=0), (far * to_guess).sum(axis=0)])
        return np.concatenate([to_context.ravel(), to_target.ravel(), to_place.ravel(), to_bias]).astype(np.float32)


def _summed(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    cells = (rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel()
    return np.bincount(cells, values.ravel(), CLASSES * DIMENSIONS).reshape(CLASSES, DIMENSIONS)


def _noise(words: Vocabulary) -> np.ndarray:
    return (words.class_tokens + 1) / (words.class_tokens + 1).sum()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def contexts(kind: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The two classes before each token; nothing before a text's start but its end mark."""
    end = words.index.get(END, 0)
    last = np.concatenate([[end], kind[:-1]])
    before = np.concatenate([[end], last[:-1]])
    return last, np.where(last == end, end, before)


def train(docs: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> LogBilinear:
    """Train over all ``docs``, averaging the partitions' parameters after every round."""
    model = LogBilinear.start(words)
    texts = documents_of(docs)
    for _ in range(rounds):
        learned = texts.mapInArrow(_learner(model.values, words), "tokens long, parameters array<float>")
        parts = learned.select("tokens", F.posexplode("parameters").alias("at", "value"))
        weighted = parts.groupBy("at").agg((F.sum(F.col("value").cast("double") * F.col("tokens")) / F.sum("tokens")).alias("value"))
        rows = sorted(weighted.collect())
        if rows:
            model = LogBilinear(np.array([r["value"] for r in rows], np.float32))
    return model


def _learner(values: np.ndarray, words: Vocabulary):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LogBilinear(values.copy())
        tokens = model.learn(words, (texts for _, texts in text_slices(batches)))
        if tokens:
            yield pa.record_batch([pa.array([tokens], pa.int64()), pa.array([model.values], pa.list_(pa.float32()))], names=["tokens", "parameters"])

    return learn


def score(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: LogBilinear) -> DataFrame:
    """Score every document; each row of ``docs`` gives one row, repeated ids included.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens with a count), ``base_score``
    (log10 probability by word frequency with add-one smoothing) and ``score`` (by the
    model). An empty or null text is scored for its end alone.
    """
    scored = stored(documents_of(docs).mapInArrow(_scorer(words, model), "row long, doc_id long, word binary, n_tokens long, n_known long, base_score double, score double"), "scores")
    rare = scored.where("word IS NOT NULL").join(counts, "word")
    gained = F.log10(F.col("n") + 1)
    found = rare.select("row", "doc_id", F.lit(0).cast("long").alias("n_tokens"), F.lit(1).cast("long").alias("n_known"), gained.alias("base_score"), gained.alias("score"))
    whole = scored.where("word IS NULL").drop("word").unionByName(found)
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return whole.groupBy("row", "doc_id").agg(*sums).drop("row")


def _scorer(words: Vocabulary, model: LogBilinear):
    """Rows of whole documents, and one row for each word whose count is not held here.

    Such a word is scored as if it had no count; its count adds log10(n + 1) to both scores.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        log_counts = np.append(np.log10(words.counts + 1.0), 0)
        base = np.log10(words.tokens + words.distinct + 1.0)
        shares = np.log10(np.maximum(words.class_tokens + words.class_words, 0) + 1)
        for ids, texts in text_slices(batches):
            place, kind, tokens = words.classes(texts)
            last, before = contexts(kind, words)
            by_count = log_counts[place]
            value = model.log_probabilities(kind, last, before).astype(float) / np.log(10)
            value += np.where(kind < OWN_CLASS, 0, by_count - shares[kind])
            ends = np.flatnonzero(kind == words.index.get(END, -1)) if END in words.index else _ends(texts)
            starts = np.concatenate([[0], ends[:-1] + 1])
            rows = row + np.arange(len(ids))
            row += len(ids)
            doc_of = np.repeat(np.arange(len(ids)), np.diff(np.append(starts, len(kind))))
            rare = np.flatnonzero(place < 0)
            ids = np.array(ids, dtype=object)
            columns = [
                (rows, rows[doc_of[rare]], pa.int64()),
                (ids, ids[doc_of[rare]], pa.int64()),
                ([None] * len(ids), [tokens[i] for i in rare.tolist()], pa.binary()),
                (np.diff(np.append(starts, len(kind))), np.zeros(len(rare), np.int64), pa.int64()),
                (np.add.reduceat((place >= 0).astype(np.int64), starts), np.zeros(len(rare), np.int64), pa.int64()),
                (np.add.reduceat(by_count - base, starts), np.zeros(len(rare)), pa.float64()),
                (np.add.reduceat(value, starts), np.zeros(len(rare)), pa.float64()),
            ]
            names = ["row", "doc_id", "word", "n_tokens", "n_known", "base_score", "score"]
            for part in (0, 1):
                yield pa.record_batch([pa.array(c[part], c[2]) for c in columns], names=names)

    return scored


def _ends(texts: list[bytes]) -> np.ndarray:
    return np.cumsum([len(t.split()) + 1 for t in texts]) - 1
