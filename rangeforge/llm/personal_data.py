"""Find personal data: fixed patterns, and a conditional random field for what they miss.

Patterns find emails, IP addresses, card numbers and international phone numbers. A
linear-chain conditional random field over word shapes, trained from the small table
in ``personal_data_examples``, adds spans that are written in other ways. A span the
field can add always holds a digit or an at sign, so it reads only the words around
those; a text without them has no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rangeforge.llm.common import documents_of, text_slices
from rangeforge.llm.personal_data_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
#: Labels of the field: no personal data, the first word of a span, and its later words.
LABELS = ("", *KINDS, *(f"later {kind}" for kind in KINDS))
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match starts where a row of digits starts; trying every digit would take quadratic time.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words on each side of a digit or at sign that the field reads.
AROUND = 3

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, leftmost and without overlaps within a kind."""
    found = [("email", *span) for span in _emails(text)]
    if _SIGN.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_at_most_255(part) for part in m.group().split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m.group())]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Go from at sign to at sign, so long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or (len(part) == 3 and part <= "255")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def word_features(words: list[str]) -> list[list[str]]:
    """Names of the features of every word: its shape, and its neighbours' shapes.

    A word that begins a line has a line break in front.
    """
    breaks = [w.startswith("\n") for w in words]
    words = [w.lstrip("\n") for w in words]
    shapes = [_shape(w) for w in words]
    openings = _card_openings(words)
    padded = ["<start>", *shapes, "<end>"]
    features = []
    for i, (word, shape) in enumerate(zip(words, shapes, strict=True)):
        digits = len(_digits(word))
        features.append(
            [
                "bias",
                f"shape={shape}",
                f"digits={min(digits, 20)}",
                f"before={padded[i]}",
                f"after={padded[i + 2]}",
                f"at={'@' in word}",
                f"card={_is_card(word)}",
                f"plain={digits == 0 and '@' not in word}",
                f"line={breaks[i]}",
                f"parted={i > 0 and words[i - 1].endswith((',', ';'))}",
                f"opens={i in openings}",
            ]
        )
    return features


def _card_openings(words: list[str]) -> set[int]:
    """Words that open a card number written in several groups of digits, leftmost and longest first."""
    found, free = set(), 0
    for i in range(len(words)):
        if i < free:
            continue
        joined = ""
        for to, word in enumerate(words[i : i + 5], i + 1):
            joined += word
            if not (word.isascii() and word.isdigit()) or len(joined) > 19:
                break
            if to > i + 1 and _is_card(joined):
                found.add(i)
                free = to
    return found


def _shape(word: str) -> str:
    """Upper-case letters as A, others as a, digits as 9, with runs of letters shortened to one."""
    marked = "".join("9" if "0" <= c <= "9" else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:40])
    return re.sub(r"([Aa])\1+", r"\1", marked)


@dataclass
class ShapeField:
    """Feature weights by label and transition weights, in the order of ``LABELS``."""

    weights: np.ndarray
    transitions: np.ndarray
    features: dict[str, int] = field(default_factory=dict)

    def scores(self, words: list[str]) -> np.ndarray:
        known = self.features
        return np.array([self.weights[[known[f] for f in fs if f in known]].sum(axis=0) for fs in word_features(words)])

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """Best label sequence of every run of words, by Viterbi.

        Runs are padded to the longest, so those of similar length are decoded together.
        """
        alike: dict[int, list[int]] = {}
        for i, run in enumerate(runs):
            alike.setdefault(len(run).bit_length(), []).append(i)
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(runs)
        for places in alike.values():
            for i, labels in zip(places, self._decode_together([runs[i] for i in places]), strict=True):
                found[i] = labels
        return found

    def _decode_together(self, runs: list[list[str]]) -> list[np.ndarray]:
        lengths = np.array([len(r) for r in runs])
        flat = self.scores([w for r in runs for w in r])
        unary = np.zeros((len(runs), lengths.max(), flat.shape[1]))
        unary[np.repeat(np.arange(len(runs)), lengths), np.concatenate([np.arange(n) for n in lengths])] = flat
        best = unary[:, 0]
        back = np.zeros(unary.shape, np.int64)
        for t in range(1, unary.shape[1]):
            options = best[:, :, None] + self.transitions
            live = (t < lengths)[:, None]
            back[:, t] = np.where(live, options.argmax(axis=1), np.arange(flat.shape[1]))
            best = np.where(live, options.max(axis=1) + unary[:, t], best)
        label = best.argmax(axis=1)
        labels = np.zeros(unary.shape[:2], np.int64)
        for t in range(unary.shape[1] - 1, -1, -1):
            labels[:, t] = label
            label = back[np.arange(len(runs)), t, label]
        return [row[:n] for row, n in zip(labels, lengths, strict=True)]


def train(examples: list[list[tuple[str, str]]] = EXAMPLES, steps: int = 200, decay: float = 0.02) -> ShapeField:
    """Fit the field by gradient ascent on the regularised log-likelihood.

    ``examples`` are lists of (word, label), with labels from ``LABELS``.
    """
    labels = [np.array([LABELS.index(label) for _, label in e]) for e in examples]
    named = [word_features([w for w, _ in e]) for e in examples]
    index = {f: i for i, f in enumerate(sorted({f for e in named for fs in e for f in fs}))}
    matrices = []
    for e in named:
        matrix = np.zeros((len(e), len(index)))
        for row, fs in zip(matrix, e, strict=True):
            row[[index[f] for f in fs]] = 1
        matrices.append(matrix)
    size = len(LABELS)
    weights, transitions = np.zeros((len(index), size)), np.zeros((size, size))
    for _ in range(steps):
        to_weights, to_transitions = -decay * weights, -decay * transitions
        for matrix, label in zip(matrices, labels, strict=True):
            single, pairs = _expected(matrix @ weights, transitions)
            to_weights += matrix.T @ (np.eye(size)[label] - single)
            np.add.at(to_transitions, (label[:-1], label[1:]), 1)
            to_transitions -= pairs
        weights += 0.1 * to_weights
        transitions += 0.1 * to_transitions
    return ShapeField(weights, transitions, index)


def _expected(unary: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label marginals and summed pair marginals by the forward-backward algorithm."""
    emit, move = np.exp(unary - unary.max(axis=1, keepdims=True)), np.exp(transitions)
    forward, backward = emit.copy(), np.ones_like(emit)
    forward[0] /= forward[0].sum()
    for t in range(1, len(emit)):
        forward[t] *= forward[t - 1] @ move
        forward[t] /= forward[t].sum()
    pairs = np.zeros_like(transitions)
    for t in range(len(emit) - 1, 0, -1):
        joint = forward[t - 1][:, None] * move * (emit[t] * backward[t])
        pairs += joint / joint.sum()
        backward[t - 1] = move @ (emit[t] * backward[t])
        backward[t - 1] /= backward[t - 1].sum()
    single = forward * backward
    return single / single.sum(axis=1, keepdims=True), pairs


def find_spans(texts: list[str], model: ShapeField) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that the field adds, none overlapping."""
    base = [pattern_spans(t) for t in texts]
    runs, places = [], []
    for i, text in enumerate(texts):
        for run in _runs(text):
            ends = [run[0][0], *(b for _, b in run)]
            runs.append([("\n" if "\n" in text[end:a] else "") + text[a:b] for end, (a, b) in zip(ends, run)])
            places.append((i, run))
    added: list[list[Span]] = [[] for _ in texts]
    for labels, (i, run) in zip(model.decode(runs), places, strict=True):
        at = 0
        while at < len(run):
            to = at + 1
            kind = LABELS[labels[at]].removeprefix("later ")
            while to < len(run) and kind and LABELS[labels[to]] == f"later {kind}":
                to += 1
            if kind:
                start, end = _trimmed(texts[i], run[at][0], run[to - 1][1])
                if _plausible(kind, texts[i][start:end]):
                    added[i].append((kind, start, end))
            at = to
    return [(b, _apart(a, b)) for a, b in zip(added, base, strict=True)]


def _plausible(kind: str, text: str) -> bool:
    """What any span of a kind must hold, however it is written."""
    if kind == "email":
        return "@" in text[1:-1]
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(_at_most_255(p) for p in parts)
    if kind == "card":
        return _is_card(text) and not any(c.isalpha() for c in text)
    return 7 <= len(_digits(text)) <= 15 and not any(c.isalpha() for c in text)


def _apart(added: list[Span], base: list[Span]) -> list[Span]:
    """The added spans that overlap no span of the patterns."""
    taken = sorted((a, b) for _, a, b in base)
    ends = np.maximum.accumulate([b for _, b in taken]) if taken else []
    kept = []
    for span in added:
        before = bisect_left(taken, (span[2],))
        if not before or ends[before - 1] <= span[1]:
            kept.append(span)
    return kept


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start, end


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Places of the words around every word with a digit or at sign; near ones share a run."""
    if not _SIGN.search(text):
        return
    words = [m.span() for m in _WORD.finditer(text)]
    run: list[tuple[int, int]] = []
    reach = 0
    for i, (a, b) in enumerate(words):
        if _SIGN.search(text, a, b):
            start = max(i - AROUND, 0)
            if start > reach and run:
                yield run
                run = []
            run += words[start if not run else max(start, reach) : min(i + AROUND + 1, len(words))]
            reach = min(i + AROUND + 1, len(words))
    if run:
        yield run


def find_personal_data(docs: DataFrame, model: ShapeField | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``added`` of every document.

    Both are arrays of (kind, start, end) in code points, ordered by start, then kind
    as in ``KINDS``. An empty or null text has none.
    """
    model = model or train()
    order = {kind: i for i, kind in enumerate(KINDS)}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for ids, texts in text_slices(batches):
            spans = find_spans([t.decode() for t in texts], model)
            columns = [
                pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in sorted(x[part], key=lambda s: (s[1], order[s[0]]))] for x in spans], kind)
                for part in (0, 1)
            ]
            yield pa.record_batch([pa.array(ids, pa.int64()), *columns], names=["doc_id", "base", "added"])

    spans = "array<struct<kind: string, start: long, end: long>>"
    return documents_of(docs, id_col, text_col).mapInArrow(found, f"doc_id long, base {spans}, added {spans}")
