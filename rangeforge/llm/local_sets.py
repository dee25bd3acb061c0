"""Connected sets among the rows of one task, held as an array of roots."""

from __future__ import annotations

import numpy as np


def join_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of linked rows in place; a set's root is its smallest row."""
    while len(a):
        roots[:] = settled(roots)
        a, b = roots[a], roots[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))


def settled(roots: np.ndarray) -> np.ndarray:
    while True:
        up = roots[roots]
        if np.array_equal(up, roots):
            return roots
        roots = up
