"""Cluster vectors around centroids in exact integer arithmetic.

Every vector keeps its dot product with every centroid. When centroids move, only
their changed components are multiplied again and added to the kept products; the
squared distance then follows from the product and the two lengths. All numbers are
integers, so updated products equal recomputed ones, whatever the order of the rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeforge.llm.common import stored
from rangeforge.session import ship_package

#: Largest size of an integer component. Squared distances of up to 256 such components fit 64 bits.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Clusters:
    """``members``: id, cluster (from 0) and squared distance of every vector.
    ``centroids``: the final centroids, as integers, in the order of their numbers."""

    members: DataFrame
    centroids: list[list[int]]


def integer_vectors(vectors: DataFrame, dims: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the components as floor(scale * component).

    Vectors that are null, have another length or hold null or non-finite components are
    left out. A component beyond ``LARGEST`` is an error, as distances would overflow.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.when(F.abs(v) * scale <= LARGEST, F.floor(v * scale).cast("int")).otherwise(F.raise_error(F.lit(f"a vector component is larger than {LARGEST // scale}")).cast("int")))
    return vectors.where((F.size(x) == dims) & finite).select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("x"))


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    dims: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clusters:
    """Assign every usable vector to the nearest of ``clusters`` centroids after ``rounds`` updates.

    The first centroids are the vectors with the smallest sha256 of ``<seed>:<id>``; vectors
    without an id never serve as one. Ties go to the centroid with the smaller number.
    An updated centroid is the floor of its vectors' mean; one without vectors stays.
    Rows that share an id count separately. Fewer usable vectors than centroids give
    fewer centroids, and none give an empty result. Only centroids reach Spark's driver.
    """
    ship_package(vectors.sparkSession)
    kept = stored(integer_vectors(vectors, dims, scale, id_col, vector_col), "integer-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.where("vec_id is not null").orderBy(order, "x").limit(clusters).collect()
    if not first:
        return Clusters(kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), [])
    centroids = np.array([r["x"] for r in first], np.int64)
    start = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    length = F.aggregate("x", F.lit(0).cast("long"), lambda total, v: total + v.cast("long") * v)
    # Zero centroids have zero products, so the first update is like any other.
    state = kept.select("vec_id", "x", length.alias("length"), F.struct(start.alias("products")).alias("now"))
    held = None
    moved = centroids
    for done in range(rounds + 1):
        # Kept in the executors: a lost one repeats at most these narrow steps for its own rows.
        after = state.select("vec_id", "x", "length", _nearest(moved, centroids)("x", "length", "now.products").alias("now")).persist(StorageLevel.MEMORY_AND_DISK)
        if done == rounds:
            break
        new = _means(after, centroids)
        if held is not None:
            held.unpersist()
        state = held = after
        moved, centroids = new - centroids, new
    members = stored(after.select("vec_id", "now.cluster", "now.distance"), "clusters")
    for table in (after, held):
        if table is not None:
            table.unpersist()
    return Clusters(members, centroids.tolist())


def _nearest(moved: np.ndarray, centroids: np.ndarray):
    """Update the products by the centroids' changes and find the nearest centroid."""
    changes = [(k, np.flatnonzero(row), row[row != 0]) for k, row in enumerate(moved) if row.any()]
    lengths = (centroids * centroids).sum(axis=1)

    @F.arrow_udf("products array<long>, cluster int, distance long")
    def nearest(x: pa.Array, length: pa.Array, products: pa.Array) -> pa.Array:
        n = len(x)
        vectors = x.flatten().to_numpy().reshape(n, centroids.shape[1])
        dots = products.flatten().to_numpy().reshape(n, len(centroids)).copy()
        for k, places, change in changes:
            dots[:, k] += vectors[:, places].astype(np.int64) @ change
        distances = length.to_numpy()[:, None] - 2 * dots + lengths
        best = distances.argmin(axis=1)
        offsets = np.arange(0, dots.size + 1, len(centroids), dtype=np.int32)
        columns = [pa.ListArray.from_arrays(offsets, dots.ravel()), pa.array(best, pa.int32()), pa.array(distances[np.arange(n), best])]
        return pa.StructArray.from_arrays(columns, ["products", "cluster", "distance"])

    return nearest


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floor of the mean of each cluster's vectors; a cluster without any keeps its centroid."""
    dims = centroids.shape[1]
    sums = [F.sum(F.get("x", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(dims)]
    new = centroids.copy()
    for row in assigned.groupBy("now.cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        new[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(dims)]
    return new
