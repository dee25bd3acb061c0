"""Hamming-distance links among many 64-bit fingerprints, compared bit by bit.

Fingerprints lie in lanes: plane b holds bit b of 64 fingerprints in each machine
word, so one XOR compares a query's bit with 64 candidates. Differences are counted
in carry-save counters that start so high that they overflow at one more than the
radius; a block of 64 candidates is abandoned once every lane has overflowed.
"""

from __future__ import annotations

import numpy as np

from rangeforge.llm.local_sets import join_sets, settled

#: Query-block pairs that are compared at once.
PAIRS_AT_ONCE = 1 << 15
#: Planes added between two looks for blocks to abandon.
PLANES_PER_LOOK = 8


def linked_roots(fingerprints: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first one of its connected set within its group.

    ``group`` is sorted, and only members of one group are compared. Two are linked
    if at most ``radius`` bits differ. Only this one root per row is returned, so
    the result is linear in the rows however dense the links are.
    """
    n = len(fingerprints)
    roots = np.arange(n)
    if n < 2:
        return roots
    ends = np.searchsorted(group, group, side="right")
    planes = _planes(fingerprints)
    first_block, last_block = (np.arange(n) + 1) // 64, (ends - 1) // 64
    blocks = np.where(ends - 1 > np.arange(n), last_block - first_block + 1, 0)
    totals = np.cumsum(blocks)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(totals, (totals[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
        count = blocks[at:to]
        query = np.repeat(np.arange(at, to), count)
        block = first_block[query] + np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
        join_sets(roots, *_close(fingerprints, planes, query, block, ends, radius))
        at = to
    return settled(roots)


def _planes(fingerprints: np.ndarray) -> np.ndarray:
    lanes = np.zeros(-(-len(fingerprints) // 64) * 64, np.uint64)
    lanes[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def _close(fingerprints, planes, query, block, ends, radius) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) within the radius among the given query-block pairs."""
    width = max(1, int(radius).bit_length())
    start = (1 << width) - 1 - radius
    ones = ~np.uint64(0)
    counters = [np.full(len(query), ones if start >> i & 1 else 0, np.uint64) for i in range(width)]
    over = np.zeros(len(query), np.uint64)
    for b in range(64):
        carry = planes[b][block] ^ (np.uint64(0) - (fingerprints[query] >> np.uint64(b) & np.uint64(1)))
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        over |= carry
        if b % PLANES_PER_LOOK == PLANES_PER_LOOK - 1:
            live = np.flatnonzero(over != ones)
            if len(live) < 0.9 * len(query):
                query, block, over = query[live], block[live], over[live]
                counters = [c[live] for c in counters]
    near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pair, lane = np.nonzero(near)
    a, b = query[pair], block[pair] * 64 + lane
    inside = (b > a) & (b < ends[a])
    return a[inside], b[inside]
