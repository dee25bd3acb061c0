"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for packing, so the plan is made
from a histogram with one entry per length, however many documents there are. Bin
completion takes the largest remaining length, lists the undominated ways to fill
the rest of its sequence, and repeats the best one as often as the histogram allows;
branch and bound then tries other fillings while fewer sequences are still possible.
Pieces find their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangeforge.llm.common import documents_of, stored, text_slices
from rangeforge.llm.word_pieces import encoder

#: Ranks within one length are counted in this many independent parts.
RANK_PARTS = 1024
#: Fillings listed for one largest piece, and sequences of choices tried in all.
FILLINGS_LISTED = 8
CHOICES_TRIED = 5_000

Pattern = tuple[int, tuple[tuple[int, int], ...]]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, append ``end_id``, and cut only what is longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers). An empty or null text is
    one piece that holds ``end_id`` alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for ids, texts in text_slices(batches):
            rows = []
            for doc, body in zip(ids, encoder(definition).encode(texts), strict=True):
                data = memoryview(body + end)
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents_of(docs, id_col, text_col).mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``; sequences have no gaps.

    ``pieces`` has ``length`` (1 to ``capacity``), ``doc_id``, ``piece`` and any other
    columns. Rows that are equal in all of them are packed one by one.
    """
    pieces = stored(pieces, "pieces")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS))
    sizes = pieces.groupBy("length", part.alias("part")).count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("part", part).withColumn("rank", F.row_number().over(within) - 1)
    ranked = ranked.join(offsets, ["length", "part"]).withColumn("rank", (F.col("rank") + F.col("before")).cast("long"))
    place = _places(slots(plan(histogram, capacity)))
    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, F.col("place.sequence_id"), F.col("place.offset"))


def _places(table: np.ndarray):
    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        at = np.empty(len(length), np.int64)
        for n in np.unique(length):
            low, high = np.searchsorted(table[0], [n, n + 1])
            these = length == n
            at[these] = low + np.searchsorted(table[1, low:high], rank[these], side="right") - 1
        _, first_rank, times, sequence, offset = table[:, at]
        copy, turn = np.divmod(rank - first_rank, times)
        return pd.DataFrame({"sequence_id": sequence + copy, "offset": offset + turn * length})

    return place


def slots(patterns: list[Pattern]) -> np.ndarray:
    """Where pieces of each length go, by rank: columns of (length, first rank, pieces
    per sequence, first sequence, offset), ordered by length and rank."""
    used: dict[int, int] = {}
    rows = []
    sequence = 0
    for repeat, filling in patterns:
        offset = 0
        for length, times in filling:
            rank = used.get(length, 0)
            rows.append((length, rank, times, sequence, offset))
            used[length] = rank + times * repeat
            offset += length * times
        sequence += repeat
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def plan(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Fill sequences from a histogram of lengths: (repeats, ((length, times), ...)).

    The best-fit plan is the first incumbent. Fillings are then chosen depth first,
    the fullest ones before others, until the waste bound proves that no plan has
    fewer sequences or ``CHOICES_TRIED`` choices were made. Every plan is complete.
    """
    total = sum(n * c for n, c in histogram.items())
    bound = max(ceil(total / capacity), sum(c for n, c in histogram.items() if 2 * n > capacity))
    best = best_fit(histogram, capacity)
    best_size = sum(repeat for repeat, _ in best)
    tried = 0
    stack = [(histogram, 0, total, None)]  # counts left, sequences used, tokens left, patterns so far
    while stack and best_size > bound and tried < CHOICES_TRIED:
        left, used, tokens, path = stack.pop()
        if used + ceil(tokens / capacity) >= best_size:
            continue
        if not left:
            best, best_size = _unrolled(path), used
            continue
        tried += 1
        steps = []
        for filling in fillings(left, capacity):
            repeat = min(left[n] // times for n, times in filling)
            rest = {n: c - repeat * dict(filling).get(n, 0) for n, c in left.items()}
            tokens_left = tokens - repeat * sum(n * t for n, t in filling)
            steps.append(({n: c for n, c in rest.items() if c}, used + repeat, tokens_left, (path, (repeat, filling))))
        stack.extend(reversed(steps))
    return best


def best_fit(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing over a histogram: sequences that are filled alike move together."""
    open_by_room: dict[int, list[Pattern]] = {}
    rooms: list[int] = []
    for length in sorted(histogram, reverse=True):
        count = histogram[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(count, capacity // length)
                placed = [(count // each, ((length, each),))]
                if count % each:
                    placed.append((1, ((length, count % each),)))
                count = 0
            else:
                room = rooms[at]
                repeat, filling = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room]
                    del rooms[at]
                each = min(count, room // length)
                filled = min(repeat, count // each)
                placed = [(filled, (*filling, (length, each)))]
                if repeat > filled:
                    placed.append((repeat - filled, filling))
                count -= filled * each
            for repeat, filling in placed:
                room = capacity - sum(n * times for n, times in filling)
                if room not in open_by_room:
                    insort(rooms, room)
                open_by_room.setdefault(room, []).append((repeat, filling))
    return [pattern for patterns in open_by_room.values() for pattern in patterns]


def _unrolled(path) -> list[Pattern]:
    patterns = []
    while path:
        path, pattern = path
        patterns.append(pattern)
    return patterns[::-1]


def fillings(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, int], ...]]:
    """Ways to fill a sequence around the largest piece left, fullest first.

    A filling is left out if another piece fits beside it, or if one of its pieces
    could give way to a larger one that fits: such a filling is dominated.
    """
    largest = max(left)
    lengths = sorted(left)
    found: list[tuple[int, tuple[tuple[int, int], ...]]] = []
    visits = 0

    def extend(room: int, below: int, chosen: tuple[tuple[int, int], ...]) -> bool:
        """True once the search can stop."""
        nonlocal visits
        visits += 1
        at = bisect_right(lengths, min(room, below))
        fits = False
        while at:
            at -= 1
            length = lengths[at]
            free = left[length] - (length == largest)
            if free > 0:
                fits = True
                times = min(free, room // length)
                if extend(room - times * length, length - 1, (*chosen, (length, times))) or visits > 50 * FILLINGS_LISTED:
                    return True
        if not fits and not _dominated(chosen, room, lengths, left, largest):
            found.append((room, chosen))
        return room == 0 or len(found) >= FILLINGS_LISTED

    extend(capacity - largest, largest, ())
    if not found:
        found.append((0, _greedy(left, lengths, capacity, largest)))
    merged = []
    for _, chosen in sorted(found, key=lambda x: x[0]):
        counts = {largest: 1}
        for length, times in chosen:
            counts[length] = counts.get(length, 0) + times
        merged.append(tuple(counts.items()))
    return merged


def _greedy(left: dict[int, int], lengths: list[int], capacity: int, largest: int) -> tuple[tuple[int, int], ...]:
    room, chosen = capacity - largest, []
    for length in reversed(lengths):
        times = min(left[length] - (length == largest), room // length)
        if times > 0:
            chosen.append((length, times))
            room -= times * length
    return tuple(chosen)


def _dominated(chosen, room: int, lengths: list[int], left: dict[int, int], largest: int) -> bool:
    taken = dict(chosen)
    for length in taken:
        at = bisect_right(lengths, length + room) - 1
        while at >= 0 and lengths[at] > length:
            if left[lengths[at]] - (lengths[at] == largest) > taken.get(lengths[at], 0):
                return True
            at -= 1
    return False
