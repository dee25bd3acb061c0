"""Near-duplicate vectors by cosine, found with a neighbour graph built in shards.

Equal vectors are one node. Nodes go to the shards of their nearest centres, several
each, so that shards overlap; each shard builds a graph, and a node's neighbours from
all its shards are united. Every node is then searched for in its home shard. Found
pairs are checked in double precision and never leave the task: only link counts and
one link per node to its connected set do. Recall is measured against a brute-force
search for a sample. If it is too low, all pairs of a shard are compared instead, and
then shards overlap more, until recall is reached or every pair has been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangeforge.llm import vector_graph
from rangeforge.llm.common import stored
from rangeforge.llm.components import connected_components
from rangeforge.llm.local_sets import join_sets, settled
from rangeforge.session import ship_package

#: Nodes per shard aimed at, most centres, and vectors that centres are fitted on.
SHARD_NODES = 1000
MOST_CENTRES = 4096
SAMPLE = 20_000
#: Nodes of one shard that are searched in one task; larger shards are cut into pairs of blocks.
BLOCK_NODES = 6000
#: Vectors whose links are counted by brute force at first, and at most in one pass.
AUDITED = 200
AUDITED_AT_ONCE = 2000
#: Vectors with links that recall is measured on; more are audited until so many are found.
LINKED = 50


def near_duplicates(vectors: DataFrame, reach: float = 0.93, overlap: int = 4, least_recall: float = 0.95) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``reach``.

    ``vectors`` has ``vec_id``, ``embedding`` (all of one length) and ``label``. Returns
    ``vec_id``, ``n_links`` and ``component_id``, the smallest id reachable over links.
    Vectors without a label, and null or zero vectors or those with null or non-finite
    components, link with nothing. ``overlap`` is the number of shards per vector.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    nodes = stored(rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-nodes")
    centres = fit_centres(nodes)
    compare_all = False
    while True:
        found = stored(_search(nodes, centres, min(overlap, len(centres)), reach, compare_all), "vector-links")
        counts = found.where("other IS NULL").groupBy("node").agg(F.sum("links").alias("links"))
        if (compare_all and overlap >= len(centres)) or recall(nodes, counts, reach) >= least_recall:
            break
        overlap *= 2 if compare_all else 1
        compare_all = True
    components = connected_components(found.where("other IS NOT NULL").select("node", "other"))
    labelled = nodes.join(counts, "node", "left").join(components, "node", "left")
    labelled = labelled.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = rows.where(usable).join(labelled, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def fit_centres(nodes: DataFrame, rounds: int = 5) -> np.ndarray:
    """Spherical k-means on at most ``SAMPLE`` vectors chosen by a hash of their ids."""
    size = nodes.count()
    share = min(1.0, 1.2 * SAMPLE / max(size, 1))
    some = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(share * 1_000_000)).orderBy(F.xxhash64("node")).limit(SAMPLE)
    sample = _unit(np.array([r["embedding"] for r in some.select("embedding").collect()]))
    count = min(MOST_CENTRES, max(1, -(-size // SHARD_NODES)), max(1, len(sample)))
    centres = sample[:count]
    for _ in range(rounds if count > 1 else 0):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        empty = ~sums.any(axis=1)
        sums[empty] = centres[empty]
        centres = _unit(sums)
    return centres


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, safely for very large and small components."""
    if not len(vectors):
        return vectors.reshape(0, 1)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return _unit(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def _search(nodes: DataFrame, centres: np.ndarray, overlap: int, reach: float, compare_all: bool) -> DataFrame:
    placed = nodes.mapInArrow(_nearest(centres, overlap), "label int, node long, copies long, embedding array<double>, shards array<int>")
    dealt = stored(placed, "vector-places").withColumn("shard", F.explode("shards"))
    sizes = stored(dealt.groupBy("label", "shard").agg(F.ceil(F.count("*") / (BLOCK_NODES // 2)).cast("int").alias("blocks")).where("blocks > 2"), "large-shards")
    blocks = F.coalesce("blocks", F.lit(1))
    split = dealt.join(sizes, ["label", "shard"], "left").withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn("mate", F.explode(F.sequence(F.lit(0), blocks - 1)))
    split = split.withColumn("low", F.least("own", "mate")).withColumn("high", F.greatest("own", "mate")).drop("blocks", "mate")
    keys = ["label", "shard", "low", "high"]
    if compare_all:
        return split.groupBy(*keys).applyInArrow(_shard_links(reach, compare_all), "node long, other long, links long")
    edges = split.select(*keys, "node", "embedding").groupBy(*keys).applyInArrow(_shard_graph, "node long, neighbours array<long>")
    united = edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    return split.join(united, "node").groupBy(*keys).applyInArrow(_shard_links(reach, compare_all), "node long, other long, links long")


def _nearest(centres: np.ndarray, overlap: int):
    """Add the nearest centres of each vector, the nearest first."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                alike = _matrix(batch.column("embedding")) @ centres.T
                shards = np.argsort(-alike, axis=1, kind="stable")[:, :overlap].astype(np.int32)
                columns = [batch.column("label").cast(pa.int32()), *(batch.column(c) for c in ("node", "copies", "embedding")), pa.array(list(shards), pa.list_(pa.int32()))]
                yield pa.record_batch(columns, names=["label", "node", "copies", "embedding", "shards"])

    return nearest


def _shard_graph(table: pa.Table) -> pa.Table:
    nodes = table["node"].to_numpy()
    graph = vector_graph.build(_matrix(table["embedding"]))
    return pa.table({"node": nodes, "neighbours": pa.array([nodes[row[row >= 0]] for row in graph], pa.list_(pa.int64()))})


def _shard_links(reach: float, compare_all: bool):
    """Links of the shard's own nodes, and of guests whose home this node does not visit.

    With blocks, two nodes meet in one pair of blocks, or in all pairs of their common
    block; there only the pair of the block with itself counts.
    """

    def links(table: pa.Table) -> pa.Table:
        nodes, copies, own = (table[c].to_numpy() for c in ("node", "copies", "own"))
        vectors = _matrix(table["embedding"])
        shards = np.stack(table["shards"].to_pylist())
        shard, mixed = table["shard"][0].as_py(), table["low"][0].as_py() != table["high"][0].as_py()
        home = shards[:, 0]
        count = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        own_nodes = np.flatnonzero(home == shard)
        if compare_all:
            pairs = vector_graph.compare_all(vectors, own_nodes, reach)
        else:
            pairs = vector_graph.search(vectors, _local(nodes, table["neighbours"]), own_nodes, reach)
        for a, b in pairs:
            if mixed:
                apart = own[a] != own[b]
                a, b = a[apart], b[apart]
            np.add.at(count, a, copies[b])
            unseen = (home[b] != shard) & ~(shards[a] == home[b][:, None]).any(axis=1)
            np.add.at(count, b[unseen], copies[a[unseen]])
            join_sets(roots, a, b)
        roots = settled(roots)
        counted, joined = np.flatnonzero(count), np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table(
            {
                "node": np.concatenate([nodes[counted], nodes[joined]]),
                "other": pa.array([None] * len(counted) + nodes[roots[joined]].tolist(), pa.int64()),
                "links": np.concatenate([count[counted], np.zeros(len(joined), np.int64)]),
            }
        )

    return links


def _local(nodes: np.ndarray, neighbours: pa.ChunkedArray) -> np.ndarray:
    """Places of the united neighbours that are in this shard, as rows filled up with -1."""
    lists = neighbours.combine_chunks()
    lengths = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(nodes, kind="stable")
    at = np.minimum(np.searchsorted(nodes[order], values), len(nodes) - 1)
    place = np.where(nodes[order][at] == values, order[at], -1)
    graph = np.full((len(nodes), max(1, int(lengths.max(initial=0)))), -1, np.int64)
    graph[np.repeat(np.arange(len(nodes)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = place
    return graph


def recall(nodes: DataFrame, counts: DataFrame, reach: float) -> float:
    """Share of the true links of a sample of nodes that the search found.

    The sample grows until ``LINKED`` of its nodes have links or it holds all nodes.
    """
    parts = max(1, nodes.count() // AUDITED)
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(parts))
    seen = linked = found = true = 0
    while seen < parts and linked < LINKED:
        more = max(1, min(3 * seen, AUDITED_AT_ONCE // AUDITED))
        sample = nodes.where((part >= seen) & (part < seen + more))
        rows = sample.join(counts, "node", "left").select("node", "label", "embedding", F.coalesce("links", F.lit(0)).alias("links")).collect()
        truth = _true_links(nodes, rows, reach) if rows else {}
        linked += sum(n > 0 for n in truth.values())
        true += sum(truth.values())
        found += sum(min(r["links"], truth[r["node"]]) for r in rows)
        seen += more
    return found / true if true else 1.0


def _true_links(nodes: DataFrame, rows: list, reach: float) -> dict[int, int]:
    """Links of the nodes in ``rows``, counted by comparing them with all nodes."""
    wanted = _unit(np.array([r["embedding"] for r in rows]))
    labels, ids = np.array([r["label"] for r in rows]), np.array([r["node"] for r in rows])
    step = max(1, vector_graph.PAIRS_AT_ONCE // len(rows))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                some = batch.slice(at, step)
                label, node, copies = (some.column(c).to_numpy() for c in ("label", "node", "copies"))
                row, one = np.nonzero(_matrix(some.column("embedding")) @ wanted.T >= reach)
                linked = (label[row] == labels[one]) & (node[row] != ids[one])
                np.add.at(total, one[linked], copies[row[linked]])
        yield pa.record_batch([pa.array(ids), pa.array(total)], names=["node", "n"])

    return {r["node"]: r["n"] for r in nodes.mapInArrow(counted, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).collect()}
