"""Near-duplicate documents by 64-bit SimHash fingerprints.

Documents with equal fingerprints are one node. Nodes can only be within the radius
of each other if several of a fingerprint's bands agree, so nodes are dealt by
combinations of bands and compared inside those buckets on bit planes
(``bit_planes``); every bucket returns one link per node at most. A bucket that is
too large for one task is cut into blocks, and each pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeforge.llm.bit_planes import linked_roots
from rangeforge.llm.common import documents_of, stored, text_slices
from rangeforge.llm.components import connected_components

SEED = 42
#: Largest number of fingerprints that are compared with each other in one task.
BLOCK_ROWS = 50_000
#: Rows gathered before whole buckets are compared together.
ROWS_AT_ONCE = 100_000


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding 64 bits) of every document.

    A bit is set if it is set in over half of the XXH64 hashes of the document's word
    shingles, repeats included. Shorter texts are one shingle; texts without words
    have fingerprint 0. Words are split at white space, with A-Z in lower case.
    """
    return documents_of(docs, id_col, text_col).mapInArrow(_fingerprint_batches(shingle_words), "doc_id long, fingerprint long")


def near_duplicate_groups(prints: DataFrame, max_bits: int = 4, bands: int | None = None, same_bands: int = 2) -> DataFrame:
    """Add ``component_id``: the smallest document id reachable over links.

    Fingerprints link if at most ``max_bits`` bits differ. ``bands`` defaults to
    ``max_bits + same_bands``, the fewest that leave ``same_bands`` bands equal in
    every linked pair, so no link is missed. Documents without an id keep a null
    component and link with nothing.
    """
    bands = bands or max_bits + same_bands
    prints = stored(prints, "document-fingerprints")
    nodes = stored(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    components = connected_components(_links(nodes, max_bits, bands, bands - max_bits))
    labelled = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    found = prints.join(labelled, "fingerprint", "left")
    return found.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def _links(nodes: DataFrame, max_bits: int, bands: int, same: int) -> DataFrame:
    edges = np.linspace(0, 64, bands + 1).astype(int)
    masks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges[:-1], edges[1:], strict=True)]
    keys = []
    for i, chosen in enumerate(combinations(masks, same)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))))
    dealt = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = dealt.groupBy("key").count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.coalesce(F.ceil(F.col("count") / (BLOCK_ROWS // 2)), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    split = dealt.join(sizes, "key", "left").withColumn("blocks", blocks).withColumn("own", own)
    split = split.select("node", "fingerprint", "key", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    bucket = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    rows = split.select(bucket.alias("bucket"), "fingerprint", "node").repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(_bucket_links(max_bits), "a long, b long")


def _bucket_links(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            if held.shape[1] >= ROWS_AT_ONCE:
                whole = int(np.searchsorted(held[0], held[0][-1]))
                yield compared(held[:, :whole])
                held = held[:, whole:]
        yield compared(held)

    def compared(rows: np.ndarray) -> pa.RecordBatch:
        same = np.zeros(rows.shape[1], bool)
        if rows.shape[1]:
            same[1:] = rows[0][1:] == rows[0][:-1]
            same[:-1] |= same[1:]
        bucket, prints, node = rows[:, same]
        root = linked_roots(np.ascontiguousarray(prints).view(np.uint64), bucket, max_bits)
        joined = root != np.arange(len(root))
        return pa.record_batch([pa.array(node[joined]), pa.array(node[root[joined]])], names=["a", "b"])

    return links


def _fingerprint_batches(shingle_words: int):
    # Row p * 256 + v of the table holds the bits of value v at byte p of a hash.
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    offsets = np.arange(8) * 256
    place = np.uint64(1) << np.arange(64, dtype=np.uint64)

    def fingerprint(text: bytes) -> int:
        words = text.lower().split()
        if not words:
            return 0
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        size = min(shingle_words, len(words))
        starts = np.concatenate([[0], ends[: len(words) - size] + 1]).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)], np.uint64)
        counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + offsets).ravel(), minlength=2048).reshape(8, 256) @ byte_bits
        return int(place[counts.ravel() * 2 > len(hashes)].sum())

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            values = np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(values)], names=["doc_id", "fingerprint"])

    return prints
