"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad; its features describe the line and its neighbours, and
neighbouring labels influence each other. Training lines take their document's label.
A document's score is the length-weighted mean of its lines' forward-backward
marginals, put on a probability scale with the training documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rangeforge.llm.common import documents_of, text_slices

#: Labelled documents that the model is fitted on: a hash-ordered sample of at most this many per label.
SAMPLE_PER_LABEL = 1500
#: Character classes whose shares describe a line.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:'\"()-?", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~")
LINE_FEATURES = len(CLASSES) + 5
_SPACE = 2


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features, of equal neighbouring labels, and the final scale."""

    weights: np.ndarray
    same_label: float
    scale: tuple[float, float] = (1.0, 0.0)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length, and the number of lines of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = (ends - starts).astype(np.float32)
    shares = []
    for characters in CLASSES:
        member = np.zeros(256, np.uint8)
        member[list(characters)] = 1
        shares.append(np.sqrt(np.add.reduceat(member[data], starts, dtype=np.int32) / np.maximum(lengths, 1)))
    words = shares[_SPACE] ** 2 * lengths + 1
    own = np.stack([*shares, _repeated_words(texts), np.log1p(lengths) / 5, np.log1p(lengths / words) / 2, lengths == 0, np.ones_like(lengths)], axis=1).astype(np.float32)
    counts = np.fromiter((t.count(b"\n") + 1 for t in texts), np.int64, len(texts))
    first = np.zeros(len(own), bool)
    first[np.cumsum(counts) - counts] = True
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(np.roll(first, -1)[:, None], 0, np.roll(own, -1, axis=0))
    return np.concatenate([own, before, after], axis=1), lengths, counts


def _repeated_words(texts: list[bytes]) -> np.ndarray:
    """Share of each line's words that the line already had."""
    shares = []
    for text in texts:
        for line in text.split(b"\n"):
            words = line.split()
            shares.append(1 - len(set(words)) / len(words) if words else 0)
    return np.array(shares, np.float32)


def line_marginals(unary: np.ndarray, counts: np.ndarray, same_label: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and that it has the label of the line before.

    ``unary`` is the log-odds of every line by itself. All texts advance together,
    longest first, one line at a time.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    sizes = counts[order]
    alive = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")
    forward = np.zeros_like(unary)
    backward = np.zeros_like(unary)

    def passed(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + same_label, 0) - np.logaddexp(odds, same_label)

    for t, n in enumerate(alive):
        at = first[:n] + t
        forward[at] = unary[at] + (passed(forward[at - 1]) if t else 0)
    for t in range(len(alive) - 1, 0, -1):
        at = first[: alive[t]] + t
        backward[at - 1] = passed(unary[at] + backward[at])
    odds = forward + backward
    same = np.zeros_like(unary)
    inner = np.ones(len(unary), bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    a, b = forward[at - 1], unary[at] + backward[at]
    alike = np.logaddexp(a + b, 0) + same_label
    same[at] = _sigmoid(alike - np.logaddexp(a, b))
    return _sigmoid(odds), same


def document_scores(model: LineModel, texts: list[bytes]) -> np.ndarray:
    """Probability that each text is good; an empty text is one empty line."""
    features, lengths, counts = line_features(texts)
    return _sigmoid(model.scale[0] * _mean_log_odds(model, features, lengths, counts) + model.scale[1])


def _mean_log_odds(model: LineModel, features, lengths, counts) -> np.ndarray:
    good, _ = line_marginals(features @ model.weights, counts, model.same_label)
    starts = np.cumsum(counts) - counts
    weight = lengths + 1
    mean = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 250, decay: float = 1e-3) -> LineModel:
    """Fit by Adam on the regularised log-likelihood, both labels weighing the same."""
    features, lengths, counts = line_features(texts)
    label = np.repeat(labels.astype(np.float32), counts)
    per_doc = np.where(labels == 1, 1 / max(1, (labels == 1).sum()), 1 / max(1, (labels == 0).sum())) / counts
    weight = np.repeat(per_doc, counts).astype(np.float32)
    inner = np.ones(len(label), bool)
    inner[np.cumsum(counts) - counts] = False
    parameters = np.zeros(features.shape[1] + 1)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        good, same = line_marginals(features @ parameters[:-1].astype(np.float32), counts, float(parameters[-1]))
        gradient = np.append(features.T @ (weight * (label - good)), (weight * (inner - same)).sum()) - decay * parameters
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        parameters += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model = LineModel(parameters[:-1].astype(np.float32), float(parameters[-1]))
    return LineModel(model.weights, model.same_label, _scale(_mean_log_odds(model, features, lengths, counts), labels))


def _scale(odds: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression of the labels on one value, by Newton steps; the slope stays positive."""
    x = np.stack([odds, np.ones_like(odds)], axis=1).astype(float)
    w = np.array([1.0, 0.0])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w += np.linalg.solve(hessian, x.T @ (labels - p) - 1e-2 * (w - [1, 0]))
    return max(float(w[0]), 1e-3), float(w[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> LineModel:
    """Fit on at most ``per_label`` labelled documents of each label, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null in
    either are left out. Only this bounded sample reaches the driver. Without any
    labelled document the model scores everything 0.5.
    """
    chosen = None
    for label in (0, 1):
        some = labels.where(F.col("quality") == label).select(F.col("doc_id").cast("long").alias("doc_id"), "quality").where("doc_id IS NOT NULL")
        some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = sorted(documents_of(docs).join(F.broadcast(chosen), "doc_id").collect())
    if not rows:
        return LineModel(np.zeros(3 * LINE_FEATURES, np.float32), 0.0)
    return fit([r["text"].encode() for r in rows], np.array([r["quality"] for r in rows]))


def quality_of(model: LineModel):
    """A column function from a text (not null) to its score, 0 to 1."""

    @F.arrow_udf(DoubleType())
    def quality(text: pa.Array) -> pa.Array:
        batch = pa.record_batch([pa.nulls(len(text), pa.int64()), text], names=["doc_id", "text"])
        return pa.array(np.concatenate([document_scores(model, texts).astype(float) for _, texts in text_slices([batch])]))

    return quality


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document."""
    return documents_of(docs).select("doc_id", quality_of(model)("text").alias("score"))
