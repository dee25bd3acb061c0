"""Remove passages that occur more than once, found by sorting suffixes.

A passage is a string of ``length`` bytes. Sorting all suffixes of a corpus on one
machine is out of reach, so they are dealt into buckets first: every passage has one
anchor, its substring with the smallest hash, and equal passages have equal anchors.
Only anchors that occur more than once matter. Neighbouring passages with the same
anchor form one segment of text; equal segments are collapsed before they move, and
each bucket of different segments is sorted in two stages (``suffix_order``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeforge.llm.common import documents_of, stored, text_slices
from rangeforge.llm.suffix_order import repeated_starts

#: Bytes of an anchor. Longer ones repeat by chance less often; shorter ones give longer segments.
ANCHOR = 128
#: Segments of one anchor that are sorted in one task.
BLOCK_SEGMENTS = 20_000
#: Bytes of segments sorted together.
BYTES_AT_ONCE = 6_000_000
_SEGMENT = "doc long, start long, count int, anchor long, digest binary"


def segments(text: bytes, length: int, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the passages of a text by their anchors.

    Returns the first passage start of each segment, the number of passages in it and
    the anchor's hash. The segment's text has ``count + length - 1`` bytes. Of several
    smallest hashes in a passage the first counts.
    """
    n = len(text) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = _rolling(text, anchor)
    window = length - anchor + 1
    best = _sliding_argmin(hashes, window)
    starts = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
    return starts, np.diff(np.append(starts, n)), hashes[best[starts]].view(np.int64)


def _rolling(text: bytes, size: int) -> np.ndarray:
    """A well-mixed 64-bit hash of every substring of ``size`` bytes (a power of two)."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    value = (data + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    step, factor = 1, np.uint64(0xD6E8FEB86659FD93)
    while step < size:
        value = value[:-step] * factor + value[step:]
        value ^= value >> np.uint64(29)
        factor = np.uint64(int(factor) * 0xBF58476D1CE4E5B9 & (1 << 64) - 1 | 1)
        step *= 2
    return value


def _sliding_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Place of the first smallest value in every window, by doubling."""
    place = np.arange(len(values))
    low = values
    step = 1

    def smaller(gap: int) -> None:
        nonlocal place, low
        right = low[gap:] < low[: len(low) - gap]
        place = np.where(right, place[gap:], place[: len(place) - gap])
        low = np.where(right, low[gap:], low[: len(low) - gap])

    while 2 * step <= window:
        smaller(step)
        step *= 2
    if window > step:
        smaller(window - step)
    return place


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Starts of passages that occur anywhere else too, as runs per document.

    Returns ``doc_id`` and ``runs``, an array of (start, count): ``count`` passages in a
    row, beginning at byte ``start``, each have another occurrence, possibly in the
    same document and possibly overlapping. Documents without any are left out, as are
    those without an id. Ids must not repeat.
    """
    texts = documents_of(docs, id_col, text_col).where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    found = stored(texts.mapInArrow(_segment_rows(length), _SEGMENT), "segments")
    kinds = found.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "count")).alias("one"))
    kinds = stored(kinds, "segment-kinds")
    anchors = kinds.groupBy("anchor").agg(F.sum("copies").alias("occurrences"), F.count("*").alias("kinds")).where("occurrences > 1")
    anchors = stored(anchors, "anchors")
    # Segments whose whole text occurs twice need no sorting, but other segments may share passages with them.
    compared = kinds.join(anchors.where("kinds > 1"), "anchor").select("anchor", "digest", "copies", "one", "kinds")
    partly = stored(_compare(compared, texts, length), "repeated-starts")
    whole = found.join(kinds.where("copies > 1").select("digest"), "digest", "left_semi").select("doc", "start", "count")
    unique = kinds.where("copies = 1").select("digest", F.col("one.doc").alias("doc"), F.col("one.start").alias("at"))
    partial = partly.join(unique, "digest").select("doc", (F.col("at") + F.col("start")).alias("start"), "count")
    return whole.unionByName(partial).groupBy(F.col("doc").alias("doc_id")).agg(F.array_sort(F.collect_list(F.struct("start", "count"))).alias("runs"))


def _segment_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            parts = [segments(text, length) for text in texts]
            digests = [
                xxhash.xxh3_128_digest(text[a : a + n + length - 1])
                for text, (starts, counts, _) in zip(texts, parts, strict=True)
                for a, n in zip(starts.tolist(), counts.tolist(), strict=True)
            ]
            doc = np.repeat(np.array(ids, np.int64), [len(p[0]) for p in parts])
            starts, counts, anchors = (np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in range(3))
            yield pa.record_batch([pa.array(doc), pa.array(starts), pa.array(counts, pa.int32()), pa.array(anchors), pa.array(digests, pa.binary())], names=["doc", "start", "count", "anchor", "digest"])

    return rows


def _compare(compared: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Runs of passages (digest, start, count) that a segment shares with others of its anchor.

    Segments of an anchor with very many kinds are cut into blocks, and every pair of
    blocks is sorted together.
    """
    wanted = compared.groupBy(F.col("one.doc").alias("doc_id")).agg(
        F.collect_list(F.struct("anchor", "digest", F.col("one.start").alias("start"), F.col("one.count").alias("count"), "kinds")).alias("wanted")
    )
    cut = texts.join(wanted, "doc_id").mapInArrow(_cut(length), "anchor long, digest binary, kinds long, body binary")
    blocks = F.when(F.col("kinds") > BLOCK_SEGMENTS, F.ceil(F.col("kinds") / (BLOCK_SEGMENTS // 2))).otherwise(1).cast("int")
    split = cut.withColumn("own", F.pmod(F.xxhash64("digest"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    bucket = F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other"))
    rows = split.select(bucket.alias("bucket"), "digest", "body").repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(_sorted_buckets(length), "digest binary, start int, count int").distinct()


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for i in range(batch.num_rows):
                text, wanted = texts[i].as_py(), batch.column(2)[i].as_py()
                bodies = [text[w["start"] : w["start"] + w["count"] + length - 1] for w in wanted]
                yield pa.record_batch(
                    [pa.array([w[k] for w in wanted], t) for k, t in (("anchor", pa.int64()), ("digest", pa.binary()), ("kinds", pa.int64()))] + [pa.array(bodies, pa.binary())],
                    names=["anchor", "digest", "kinds", "body"],
                )

    return cut


def _sorted_buckets(length: int):
    """Small buckets are sorted together. A segment that several of them hold is taken once,
    as its passages would otherwise count as repeated."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bodies: dict[bytes, bytes] = {}
        last = None
        size = 0
        for batch in batches:
            for bucket, digest, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if size >= BYTES_AT_ONCE and bucket != last:
                    yield shared(bodies)
                    bodies, size = {}, 0
                last = bucket
                if digest not in bodies:
                    bodies[digest] = body
                    size += len(body)
        yield shared(bodies)

    def shared(bodies: dict[bytes, bytes]) -> pa.RecordBatch:
        digests = list(bodies)
        body, start, count = repeated_starts(list(bodies.values()), length)
        return pa.record_batch([pa.array([digests[i] for i in body.tolist()], pa.binary()), pa.array(start, pa.int32()), pa.array(count, pa.int32())], names=["digest", "start", "count"])

    return found


def remove_spans(text: bytes, runs: list[tuple[int, int]] | None, length: int) -> tuple[bytes, int]:
    """Drop every byte that one of the repeated passages covers; returns the rest and the number of gaps."""
    kept, at, gaps, end = [], 0, 0, -1
    for start, count in sorted(runs or []):
        if start > end:
            kept.append(text[at:start])
            gaps += 1
        end = max(end, start + count + length - 1)
        at = end
    kept.append(text[at:])
    return b"".join(kept), gaps


def removal(length: int):
    """For (doc_id, text, runs) rows: sizes before and after, and the hash of what is left."""

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column(1).cast(pa.binary())
            for doc, text, runs in zip(batch.column(0), texts, batch.column(2), strict=True):
                body = text.as_py()
                kept, gaps = remove_spans(body, [(r["start"], r["count"]) for r in runs.as_py() or []], length)
                rows.append((doc.as_py(), len(body), len(body) - len(kept), gaps, hashlib.sha256(kept).hexdigest()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return removed
