"""Keep a repeated line only in the first document that holds it.

Lines are compared by a 128-bit hash of their key. The hashes are range-partitioned
together with the document id, so a line that a third of all documents share is
spread over many partitions, and each partition is read once in order: the first
document of a hash keeps the line, later ones lose it. Only the hash on a
partition's edge needs word from its neighbours, which takes one row per partition.
The result is a small compressed bitmap per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from rangeforge.llm.common import documents_of, stored, text_slices

_LINES = "h1 long, h2 long, doc_id long, pos int"
_FOUND = "kind string, h1 long, h2 long, doc_id long, pos int"


def keep_bitmaps(docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide which lines each document keeps.

    A line's key is the line without white space at its ends and with A-Z in lower
    case. Keys of at least ``min_chars`` characters that several documents hold are
    kept in the one with the smallest id, every time they occur there, and dropped
    elsewhere. Returns ``doc_id``, ``n_dropped`` and ``keep_bitmap`` for documents
    that lose lines: bit i of the zlib-compressed bitmap is 1 if line i stays, and
    lines beyond its end stay. Documents without an id keep all their lines and
    take no part.
    """
    lines = documents_of(docs, id_col, text_col).where("doc_id IS NOT NULL").mapInArrow(_line_hashes(min_chars), _LINES)
    ordered = lines.repartitionByRange("h1", "h2", "doc_id").sortWithinPartitions("h1", "h2", "doc_id", "pos")
    found = stored(ordered.mapInArrow(_later_occurrences, _FOUND), "lines")
    edges = found.where("kind != 'drop'")
    first = edges.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"))
    late_heads = edges.where("kind = 'head'").join(first, ["h1", "h2"]).where("doc_id > first_doc")
    dropped = found.where("kind = 'drop'").select("doc_id", "pos").unionByName(late_heads.select("doc_id", "pos"))
    per_doc = dropped.groupBy("doc_id").agg(F.collect_set("pos").alias("dropped"))
    return per_doc.select("doc_id", F.size("dropped").cast("long").alias("n_dropped"), _bitmap("dropped").alias("keep_bitmap"))


def _line_hashes(min_chars: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for ids, texts in text_slices(batches):
            digests, docs, positions = [], [], []
            for doc, text in zip(ids, texts, strict=True):
                for pos, line in enumerate(text.split(b"\n")):
                    if len(line) >= min_chars:
                        key = line.strip().lower()
                        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                            digests.append(digest(key))
                            docs.append(doc)
                            positions.append(pos)
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pa.record_batch(
                [pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), pa.array(docs, pa.int64()), pa.array(positions, pa.int32())],
                names=["h1", "h2", "doc_id", "pos"],
            )

    return hashes


def _later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that an earlier document of this partition holds, and the partition's edges.

    ``head`` rows are the lines of the first document of the first hash, whose fate
    depends on the partitions before; the one ``tail`` row names the last hash and
    its first document here.
    """
    head = None
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc, pos = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        new = np.ones(len(h1), bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        if last is None:
            head = last = (h1[0], h2[0], doc[0])
        new[0] = (h1[0], h2[0]) != last[:2]
        start = np.maximum.accumulate(np.where(new, np.arange(len(h1)), -1))
        first_doc = np.where(start >= 0, doc[start], last[2])
        at_head = (h1 == head[0]) & (h2 == head[1]) & (doc == head[2])
        later = (doc != first_doc) & ~at_head
        yield _rows("drop", h1[later], h2[later], doc[later], pos[later])
        yield _rows("head", h1[at_head], h2[at_head], doc[at_head], pos[at_head])
        last = (h1[-1], h2[-1], first_doc[-1])
    if last is not None:
        yield _rows("tail", *(np.array([x], np.int64) for x in last), np.array([-1], np.int32))


def _rows(kind: str, h1, h2, doc, pos) -> pa.RecordBatch:
    return pa.record_batch([pa.array([kind] * len(h1), pa.string()), pa.array(h1), pa.array(h2), pa.array(doc), pa.array(pos)], names=["kind", "h1", "h2", "doc_id", "pos"])


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def packed(positions) -> bytes:
        keep = np.ones((int(max(positions)) // 8 + 1) * 8, bool)
        keep[np.asarray(positions)] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


@F.pandas_udf(StringType())
def kept_lines(text: pd.Series, keep_bitmap: pd.Series) -> pd.Series:
    """The lines of a text that its bitmap keeps; all of them without a bitmap."""

    def kept(value: str, bitmap: bytes | None):
        if bitmap is None or value is None:
            return value
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        lines = value.split("\n")
        return "\n".join(line for i, line in enumerate(lines) if i >= len(keep) or keep[i])

    return pd.Series([kept(*x) for x in zip(text, keep_bitmap, strict=True)], dtype=object)
