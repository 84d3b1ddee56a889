"""Near-duplicate embeddings, found by walking a graph of neighbours.

Vectors are dealt to overlapping shards: to the nearest of many centres and to the next ones. Each shard builds
a flat graph in which every vector keeps a few neighbours in different directions (robust pruning). The
neighbour lists of all shards are joined, and each vector then looks for its near duplicates in every shard it is in: a greedy walk
from the shard's medoid leads to its surroundings, and from each near vector found the search goes on to that one's neighbours. All
links are verified by their cosine. An audit compares a number of vectors with all others and, while
too few links are found, the search is repeated with wider walks and more overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardledger.llm.components import connected_components
from cardledger.llm.working import stored

MIN_COSINE = 0.95
#: Vectors that a shard has on average, and the most in one graph; a shard with more gets several.
SHARD_ROWS, GRAPH_ROWS = 4096, 8192
#: Most centres that vectors are dealt to. They are vectors of the data, picked by hash.
MAX_CENTRES = 8192
OVERLAP = 2
NEIGHBOURS = 16
WALK = 24
#: A neighbour is left out if a kept one is this much closer to it than the vector itself.
PRUNING = 1.1
AUDITED, MIN_RECALL = 1024, 0.98
_BATCH = 256


def _units(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of length one; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.zeros((len(column), dimensions))
    lengths = np.diff(np.asarray(column.offsets))
    rows[np.arange(dimensions) < lengths[:, None]] = np.asarray(column.flatten())
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _look_around(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` best vectors that greedy walks from `start` meet, and their cosines; -1 fills up."""
    n, rows = len(queries), np.arange(len(queries))
    best = np.full((n, width), -1)
    best[:, 0] = start
    cosines = np.full((n, width), -np.inf)
    cosines[:, 0] = queries @ vectors[start]
    visited = best < 0
    while len(rows):
        open_ = np.where(visited[rows], -np.inf, cosines[rows])
        at = open_.argmax(axis=1)
        rows, at = (x[open_[np.arange(len(rows)), at] > -np.inf] for x in (rows, at))
        if not len(rows):
            break
        visited[rows, at] = True
        near = graph[best[rows, at]]
        new = (near >= 0) & ~(near[:, :, None] == best[rows][:, None, :]).any(axis=2)
        found = np.where(new, np.einsum("qnd,qd->qn", vectors[near], queries[rows]), -np.inf)
        every = np.concatenate([cosines[rows], found], axis=1)
        order = np.argpartition(-every, width - 1, axis=1)[:, :width]
        cosines[rows] = np.take_along_axis(every, order, 1)
        best[rows] = np.take_along_axis(np.concatenate([best[rows], np.where(new, near, -1)], axis=1), order, 1)
        visited[rows] = np.take_along_axis(np.concatenate([visited[rows], ~new], axis=1), order, 1)
    return best, cosines


def _pruned(vectors: np.ndarray, node: np.ndarray, pool: np.ndarray, degree: int) -> np.ndarray:
    """For each node up to `degree` of its pool: first those in different directions, then the nearest others; -1 fills up."""
    pool = np.sort(pool, axis=1)
    pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = -1
    near = vectors[pool]
    distance = 2 - 2 * np.einsum("qnd,qd->qn", near, vectors[node])
    distance[(pool < 0) | (pool == node[:, None])] = np.inf
    rows, open_ = np.arange(len(node)), distance.copy()
    for place in range(degree):
        pick = open_.argmin(axis=1)
        alive = np.flatnonzero(open_[rows, pick] < np.inf)
        if not len(alive):
            break
        pick = pick[alive]
        to_pick = 2 - 2 * np.einsum("qnd,qd->qn", near[alive], near[alive, pick])
        open_[alive] = np.where(PRUNING**2 * to_pick <= open_[alive], np.inf, open_[alive])
        open_[alive, pick] = np.inf
        distance[alive, pick] = place - degree  # before all others
    order = np.argsort(distance, axis=1)[:, :degree]
    kept = np.full((len(node), degree), -1)
    kept[:, :order.shape[1]] = np.where(np.take_along_axis(distance, order, 1) < np.inf, np.take_along_axis(pool, order, 1), -1)
    return kept


def _medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(axis=0)).argmax())


def build_graph(vectors: np.ndarray, degree: int = NEIGHBOURS, width: int = WALK) -> np.ndarray:
    """Up to `degree` neighbours of every row of unit vectors; -1 fills up.

    Rows enter the graph in growing batches. Each looks for its surroundings in the graph so far, keeps pruned
    neighbours, and becomes a neighbour of theirs.
    """
    n = len(vectors)
    medoid, order = _medoid(vectors), np.random.default_rng(0).permutation(n)
    order = np.r_[medoid, order[order != medoid]]
    graph = np.full((n, degree), -1)
    done = 1
    while done < n:
        batch = order[done:done + min(done, _BATCH)]
        pool, _ = _look_around(vectors, graph, medoid, vectors[batch], width)
        graph[batch] = _pruned(vectors, batch, np.concatenate([pool, graph[batch]], axis=1), degree)
        source, place = np.nonzero(graph[batch] >= 0)
        target, source = graph[batch][source, place], batch[source]
        by_target = np.argsort(target, kind="stable")
        target, source = target[by_target], source[by_target]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        backward = np.full((len(nodes), count.max(initial=0)), -1)
        backward[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        graph[nodes] = _pruned(vectors, nodes, np.concatenate([graph[nodes], backward], axis=1), degree)
        done += len(batch)
    return graph


def near_in_graph(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, own: np.ndarray, min_cosine: float,
                  width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) with at least `min_cosine` that walks from the medoid and their expansion find.

    `own` has each query's own row, or -1; the search goes on from there too.
    """
    best, cosines = _look_around(vectors, graph, _medoid(vectors), queries, width)
    query, place = np.nonzero(cosines >= min_cosine)
    n = len(vectors)
    found = new = np.unique(np.r_[query * n + best[query, place], np.flatnonzero(own >= 0) * n + own[own >= 0]])
    while len(new):
        near = graph[new % n]
        codes = np.unique(((new // n * n)[:, None] + near)[near >= 0])
        codes = codes[~np.isin(codes, found, assume_unique=True)]
        new = codes[np.einsum("pd,pd->p", vectors[codes % n], queries[codes // n]) >= min_cosine]
        found = np.union1d(found, new)
    return found // n, found % n


def _nearest_centres(centres: np.ndarray, overlap: int):
    """Add to each vector the shards that it is in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = _units(batch.column(1), centres.shape[1]) @ centres.T
            shards = np.sort(np.argpartition(-cosines, overlap - 1, axis=1)[:, :overlap], axis=1)
            ends = np.arange(len(shards) + 1) * overlap
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shards.ravel(), pa.int32()))],
                                             [*batch.schema.names, "shards"])
    return run


def _graph_of_part(dimensions: int):
    def run(part: pa.Table) -> pa.Table:
        ids = np.asarray(part["id"])
        graph = build_graph(_units(part["embedding"], dimensions))
        kept = graph >= 0
        ends = np.r_[0, np.cumsum(kept.sum(axis=1))]
        return pa.table({"id": ids, "neighbours": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[graph[kept]], pa.int64()))})
    return run


def _local_graph(ids: np.ndarray, neighbours: pa.Array) -> np.ndarray:
    """Neighbour lists as row numbers, without the neighbours that are elsewhere."""
    neighbours = neighbours.combine_chunks()
    lengths, targets = np.diff(np.asarray(neighbours.offsets)), np.asarray(neighbours.flatten())
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, targets, sorter=order), len(ids) - 1)]
    graph = np.full((len(ids), max(1, lengths.max(initial=0))), -1)
    graph[np.arange(graph.shape[1]) < lengths[:, None]] = np.where(ids[at] == targets, at, -1)
    return graph


def _smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked id with the smallest id that it reaches over the links a to b."""
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    lowest = np.arange(len(nodes))
    while (lowest[a] != lowest[b]).any():
        low = np.minimum(lowest[a], lowest[b])
        for end in (lowest[a], lowest[b], a, b):
            np.minimum.at(lowest, end, low)
        lowest = lowest[lowest]
    return nodes, nodes[lowest]


def _search_part(dimensions: int, min_cosine: float, width: int):
    """Links of a block of vectors to one graph: how many each has, and a few links that connect the same vectors."""
    def run(nodes: pa.Table, asked: pa.Table) -> pa.Table:
        columns = {"id": pa.array([], pa.int64()), "weight": pa.array([], pa.int64()), "other": pa.array([], pa.int64())}
        if not nodes.num_rows or not asked.num_rows:
            return pa.table(columns)
        ids, query_ids = np.asarray(nodes["id"]), np.asarray(asked["id"])
        order = np.argsort(ids)
        own = order[np.minimum(np.searchsorted(ids, query_ids, sorter=order), len(ids) - 1)]
        own = np.where(ids[own] == query_ids, own, -1)
        vectors, queries = _units(nodes["embedding"], dimensions), _units(asked["embedding"], dimensions)
        graph = _local_graph(ids, nodes["neighbours"])
        parts = [near_in_graph(vectors, graph, queries[i:i + _BATCH], own[i:i + _BATCH], min_cosine, width) for i in range(0, len(queries), _BATCH)]
        query, row = (np.concatenate(x) for x in zip(*((q + i * _BATCH, r) for i, (q, r) in enumerate(parts))))
        # Two vectors can meet in several shards; they are linked in the first that both are in.
        shards, query_shards = (np.asarray(t["shards"].combine_chunks().flatten()).reshape(t.num_rows, -1) for t in (nodes, asked))
        here = asked["shard"][0].as_py()
        earlier = ((query_shards[query][:, :, None] == shards[row][:, None, :]) & (query_shards[query] < here)[:, :, None]).any(axis=(1, 2))
        counts = (ids[row] != query_ids[query]) & ~earlier
        query, row = query[counts], row[counts]
        weights = np.bincount(query, np.asarray(nodes["copies"])[row], len(query_ids)).astype(np.int64)
        linked, lowest = _smallest_linked(query_ids[query], ids[row])
        found = np.flatnonzero(weights)
        return pa.table({"id": np.r_[query_ids[found], linked], "weight": np.r_[weights[found], np.zeros(len(linked), np.int64)],
                         "other": np.r_[query_ids[found], lowest]})
    return run


def _true_links(queries: np.ndarray, ids: np.ndarray, min_cosine: float):
    """How many of the rows each audited vector is linked with, by comparing them all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            cosines = queries @ _units(batch.column(1), queries.shape[1]).T
            near = (cosines >= min_cosine) & (np.asarray(batch.column(0)) != ids[:, None])
            total += near @ np.asarray(batch.column(2))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["id", "true_links"])
    return run


def _links(classes: DataFrame, centres: np.ndarray, overlap: int, width: int, min_cosine: float) -> DataFrame:
    """Rows of id, weight and other: the weights of an id add up to its links; id and other are in one group."""
    dimensions = centres.shape[1]
    dealt = stored(classes.mapInArrow(_nearest_centres(centres, overlap), "id long, embedding array<double>, copies long, shards array<int>")
                   .withColumn("shard", F.explode("shards")), "sharded-vectors")
    parts = dealt.groupBy("shard").agg(F.ceil(F.count("*") / GRAPH_ROWS).cast("int").alias("parts"))
    dealt = dealt.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    neighbours = (dealt.groupBy("shard", "part").applyInArrow(_graph_of_part(dimensions), "id long, neighbours array<long>")
                  .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))
    numbers = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    nodes = dealt.join(stored(neighbours, "neighbours"), "id").withColumn("block", numbers)
    asked = dealt.withColumnRenamed("part", "block").withColumn("part", numbers)
    asked = asked.toDF(*asked.columns)  # columns of its own, so that both sides can be told apart
    keys = ["shard", "part", "block"]
    return (nodes.select(*keys, "id", "embedding", "copies", "shards", "neighbours").groupBy(*keys)
            .cogroup(asked.select(*keys, "id", "embedding", "shards").groupBy(*keys))
            .applyInArrow(_search_part(dimensions, min_cosine, width), "id long, weight long, other long"))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The near-duplicate group of every vector: vec_id, n_links, component_id and kept.

    `vectors` has vec_id and embedding. Vectors with a cosine of at least `min_cosine` are linked. `n_links` counts the other vectors
    that were found to be linked, `component_id` is the smallest vec_id that can be reached over links, and `kept` marks the
    vector with that id. Equal vectors are compared once, however many there are; rows with an equal vec_id and vector count as one. Vectors that are
    NULL, zero or hold NULL or non-finite components link with nothing, and of two vectors of different lengths the shorter is filled up with zeros.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(F.col("vec_id").isNotNull() & usable, x).alias("embedding"))
    rows = rows.withColumn("name", F.when(F.col("embedding").isNotNull(), F.struct(
        F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))))
    ids = rows.where("name is not null").groupBy("name", "vec_id").agg(F.first("embedding").alias("embedding"))
    classes = stored(ids.groupBy("name").agg(F.min("vec_id").alias("id"), F.first("embedding").alias("embedding"), F.count("*").alias("copies")), "distinct-vectors")
    size, dimensions = classes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    classes = classes.select("name", "id", "embedding", "copies")
    compared = classes.select("id", "embedding", "copies")

    wanted = min(MAX_CENTRES, max(1, size * OVERLAP // SHARD_ROWS))
    picked = compared.orderBy(F.xxhash64("id"), "id").limit(max(wanted, AUDITED)).toArrow()
    sample = _units(picked["embedding"], dimensions) if picked.num_rows else np.ones((1, dimensions))
    centres = sample[:1]
    for centre in sample[1:wanted]:  # a group of near copies gets one centre
        if (centres @ centre).max() < min_cosine - 0.05:
            centres = np.vstack([centres, centre])
    truth = stored(compared.mapInArrow(_true_links(sample[:AUDITED], np.asarray(picked["id"])[:AUDITED], min_cosine), "id long, true_links long")
                   .groupBy("id").agg(F.sum("true_links").alias("true_links")), "audited-vectors")
    overlap, width = min(OVERLAP, len(centres)), WALK
    while True:
        links = stored(_links(compared, centres, overlap, width, min_cosine), "vector-links")
        counts = links.groupBy("id").agg(F.sum("weight").alias("n_links"))
        found, true = truth.join(counts, "id", "left").agg(F.coalesce(F.sum("n_links"), F.lit(0)), F.coalesce(F.sum("true_links"), F.lit(0))).first()
        if found >= MIN_RECALL * true or overlap == len(centres):
            break
        overlap, width = min(2 * overlap, len(centres)), 2 * width
    groups = connected_components(links.select("id", "other"))
    named = (classes.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("name", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return rows.join(stored(named, "vector-groups"), "name", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
