"""Sort suffixes in two stages and find strings that start in several places.

Only suffixes smaller than their successor are sorted directly. All others follow from
them: going through the order by first byte, the suffix one byte longer than each
sorted one takes the next free place of its own first byte. Neighbours in the final
order are then compared for their common prefix. Order beyond ``depth`` bytes does not
matter here, so comparisons stop there.
"""

from __future__ import annotations

import numpy as np


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, ordered by at least their first ``depth`` bytes.

    The array ends with a 0 byte that occurs nowhere else at its end's depth; suffixes
    that agree in their first ``depth`` bytes stand next to each other.
    """
    n = len(data)
    smaller = _smaller_than_next(data)
    direct = _sorted_directly(data, np.flatnonzero(smaller), depth)
    first = data[direct]
    cuts = np.searchsorted(first, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    last = n - 1
    if not smaller[last]:
        waiting[data[last]].append(np.array([last]))
    for byte in range(256):
        head = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        induced = [head]
        while len(head):
            head = head[head > 0] - 1
            head = head[(data[head] == byte) & ~smaller[head]]
            induced.append(head)
        block = np.concatenate([*induced, direct[cuts[byte] : cuts[byte + 1]]])
        order.append(block)
        longer = block[block > 0] - 1
        longer = longer[(data[longer] > byte)]
        kinds = data[longer]
        by_byte = np.argsort(kinds, kind="stable")
        longer, kinds = longer[by_byte], kinds[by_byte]
        bounds = [*(np.flatnonzero(kinds[1:] != kinds[:-1]) + 1).tolist(), len(kinds)]
        for a, b in zip([0, *bounds], bounds):
            if b > a:
                waiting[kinds[a]].append(longer[a:b])
    return np.concatenate(order)


def _smaller_than_next(data: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last one is not."""
    rises = np.zeros(len(data), bool)
    rises[:-1] = data[:-1] < data[1:]
    differs = np.ones(len(data), bool)
    differs[:-1] = data[:-1] != data[1:]
    place = np.where(differs, np.arange(len(data)), len(data))
    return rises[np.minimum.accumulate(place[::-1])[::-1]]


def _sorted_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time, each time only those that are still tied."""
    words = _words(data, depth)
    order = starts[np.argsort(words[starts], kind="stable")]
    key = words[order]
    tied = _tied(key[1:] == key[:-1])
    group = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else key
    at = 8
    while at < depth and tied.any():
        places = np.flatnonzero(tied)
        these, groups = order[places], group[places]
        key = words[these + at]
        within = np.lexsort((key, groups))
        order[places] = these[within]
        key = key[within]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (groups[1:] != groups[:-1])])
        group[places] = places[0] + np.cumsum(new)
        still = _tied(~new[1:])
        tied = np.zeros_like(tied)
        tied[places[still]] = True
        at += 8
    return order


def _tied(equal: np.ndarray) -> np.ndarray:
    return np.concatenate([equal, [False]]) | np.concatenate([[False], equal])


def _words(data: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from every place on, as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(depth + 16, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        padded = (padded[:-step] << np.uint64(8 * step)) | padded[step:]
    return padded


def repeated_starts(bodies: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes that start at several places of ``bodies``.

    Returns runs of such places: the body, the first start and the number of starts in
    a row. No string reaches from one body into the next.
    """
    if not bodies:
        return (np.empty(0, np.int64),) * 3
    sizes = np.array([len(b) for b in bodies])
    first = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"\0".join(bodies) + b"\0", np.uint8)
    order = suffix_order(data, length)
    body = np.repeat(np.arange(len(bodies)), sizes + 1)
    whole = first[body] + sizes[body] - np.arange(len(data)) >= length
    order = order[whole[order]]
    alike = _common_prefix_reaches(data, order[:-1], order[1:], length)
    repeated = np.zeros(len(data), bool)
    repeated[order[_tied(alike)]] = True
    edge = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return body[starts], starts - first[body[starts]], ends - starts


def _common_prefix_reaches(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether neighbouring suffixes share their first ``length`` bytes."""
    words = _words(data, length)
    alive = np.arange(len(a))
    for at in [*range(0, length - 7, 8), length - 8]:
        alive = alive[words[a[alive] + at] == words[b[alive] + at]]
    reaches = np.zeros(len(a), bool)
    reaches[alive] = True
    return reaches
