"""A flat neighbour graph over vectors, built by robust pruning and searched by range.

All functions work on the vectors of one shard, with unit length. The graph gives every
vector a few neighbours in different directions. A search starts at the medoid, moves
greedily towards the query, and widens from everything it finds within the range.
"""

from __future__ import annotations

import numpy as np

#: Nearest vectors considered as neighbours, and neighbours kept.
CONSIDERED = 64
NEIGHBOURS = 16
#: A candidate is pruned if a kept neighbour is this many times closer to it.
SPREAD = 1.2
#: Best vectors a search goes on from, and how far below the range it still widens.
BEAM = 12
MARGIN = 0.04
#: Query-vector pairs and graph edges handled at once.
PAIRS_AT_ONCE = 2_000_000
EDGES_AT_ONCE = 50_000


def build(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of every vector, as rows of places filled up with -1."""
    n = len(vectors)
    graph = np.full((n, NEIGHBOURS), -1, np.int64)
    considered = min(CONSIDERED, n - 1)
    if considered < 1:
        return graph
    step = max(1, min(512, PAIRS_AT_ONCE // n))
    for at in range(0, n, step):
        own = np.arange(at, min(n, at + step))
        alike = vectors[own] @ vectors.T
        alike[np.arange(len(own)), own] = -np.inf
        near = np.argpartition(-alike, considered - 1, axis=1)[:, :considered]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(alike, near, 1), axis=1, kind="stable"), 1)
        graph[own] = _pruned(vectors, near, np.take_along_axis(alike, near, 1))
    return graph


def _pruned(vectors: np.ndarray, near: np.ndarray, alike: np.ndarray) -> np.ndarray:
    rows = np.arange(len(near))
    kept = np.full((len(near), NEIGHBOURS), -1, np.int64)
    others = vectors[near]
    far = np.sqrt(np.maximum(2 - 2 * alike, 0))
    left = np.ones(near.shape, bool)
    for i in range(NEIGHBOURS):
        some = left.any(axis=1)
        if not some.any():
            break
        pick = left.argmax(axis=1)
        kept[some, i] = near[rows, pick][some]
        between = np.sqrt(np.maximum(2 - 2 * np.einsum("nkd,nd->nk", others, others[rows, pick]), 0))
        left &= SPREAD * between > far
        left[rows, pick] = False
    return kept


def search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, reach: float):
    """Yield (query, found) places of all pairs whose cosine is at least ``reach``.

    ``queries`` are places in ``vectors``. A query is also entered at its own place.
    """
    n = len(vectors)
    centre = vectors.mean(axis=0)
    medoid = int((vectors @ centre).argmax())
    step = max(1, PAIRS_AT_ONCE // n)
    for at in range(0, len(queries), step):
        own = queries[at : at + step]
        alike = np.full((len(own), n), -np.inf)
        alike[:, medoid] = vectors[own] @ vectors[medoid]
        alike[np.arange(len(own)), own] = 1.0
        opened = np.zeros(alike.shape, bool)
        while True:
            best = np.partition(alike, n - BEAM, axis=1)[:, n - BEAM, None] if n > BEAM else -np.inf
            query, place = np.nonzero(~opened & (alike > -np.inf) & ((alike >= best) | (alike >= reach - MARGIN)))
            if not len(query):
                break
            opened[query, place] = True
            for i in range(0, len(query), EDGES_AT_ONCE):
                _look(vectors, graph, own, alike, query[i : i + EDGES_AT_ONCE], place[i : i + EDGES_AT_ONCE])
        query, found = np.nonzero(alike >= reach)
        other = own[query] != found
        yield own[query[other]], found[other]


def compare_all(vectors: np.ndarray, queries: np.ndarray, reach: float):
    """Yield the same pairs as ``search``, found without a graph by comparing every pair."""
    step = max(1, PAIRS_AT_ONCE // len(vectors))
    for at in range(0, len(queries), step):
        own = queries[at : at + step]
        query, found = np.nonzero(vectors[own] @ vectors.T >= reach)
        other = own[query] != found
        yield own[query[other]], found[other]


def _look(vectors, graph, own, alike, query, place) -> None:
    """Compare queries with the neighbours of the places they have reached."""
    next_places = graph[place]
    query = np.repeat(query, next_places.shape[1])
    next_places = next_places.ravel()
    new = next_places >= 0
    new[new] = alike[query[new], next_places[new]] == -np.inf
    pairs = np.unique(query[new] * len(vectors) + next_places[new])
    query, next_places = np.divmod(pairs, len(vectors))
    alike[query, next_places] = np.einsum("nd,nd->n", vectors[own[query]], vectors[next_places])
