"""The k vectors with the largest inner product for each query, found exactly.

Candidates are processed in blocks of descending length. All vectors are rotated onto the
principal directions of the candidates, so that the first few coordinates hold most of a product. A
candidate is ruled out when its partial sum plus the Cauchy-Schwarz bound of the rest cannot reach the
query's k-th best score so far; only the others are multiplied out, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cardledger.llm.working import stored

BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 512
#: Query blocks are dealt to so many groups of candidate blocks.
STRIPS = 64
#: Share of the coordinates that the partial sums take.
HEAD = 4
_LARGEST = 2**63 - 1
_BLOCK = "strip int, ids binary, vectors binary, longest double"


def _whole(vectors: DataFrame, id_: str, vector: str, scale: int) -> DataFrame:
    """Ids and scaled whole-number vectors, without those that hold NULL or non-finite components."""
    x = F.col(vector).cast("array<double>")
    usable: Column = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col(id_).isNotNull() & F.col(vector).isNotNull() & usable)
            .select(F.col(id_).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector"))
            .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))))


def _one_per_id(rows: DataFrame) -> DataFrame:
    """Of rows with an equal id, the one with the largest vector, compared component by component."""
    return rows.groupBy("id").agg(F.max(F.struct("vector", "norm")).alias("row")).select("id", "row.*")


def _without_repeats(vectors: DataFrame, id_: str, vector: str, scale: int) -> DataFrame:
    """Usable vectors, one per id. Only vectors whose id repeats are grouped; the others are not moved."""
    repeated = stored(vectors.groupBy(id_).count().where("count > 1").select(id_), "repeated-ids")
    return (_whole(vectors.join(repeated, id_, "left_anti"), id_, vector, scale)
            .union(_one_per_id(_whole(vectors.join(repeated, id_, "left_semi"), id_, vector, scale))))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = np.zeros((len(column), dimensions))
    lengths = np.diff(np.asarray(column.offsets))
    rows[np.arange(dimensions) < lengths[:, None]] = np.asarray(column.flatten())
    return rows


def _blocks(size: int, dimensions: int):
    """Pack rows, which come by descending norm, into blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                ids, norms = np.asarray(part.column(0)), np.asarray(part.column(2))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[0]) % STRIPS], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                     pa.array([_matrix(part.column(1), dimensions).tobytes()], pa.binary()), pa.array([float(norms.max())])],
                    ["strip", "ids", "vectors", "longest"])
    return run


def _gram(dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            for block in batch.column(0).to_pylist():
                rows = np.frombuffer(block).reshape(-1, dimensions)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])
    return run


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; those beyond 64 bits become the nearest 64-bit number."""
    bound = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if bound < 2**53:
        return (queries @ rows.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    scores = exact(queries) @ exact(rows).T if queries.shape[1] else np.zeros((len(queries), len(rows)), object)
    return np.vectorize(lambda s: max(-_LARGEST, min(_LARGEST, s)), otypes=[np.int64])(scores)


def _best_of_block(query_ids, queries, floors, ids, rows, rotation, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query places, candidate ids and scores of each query's k best in one block that reach its floor."""
    head = max(1, queries.shape[1] // HEAD)
    q, c = queries @ rotation, rows @ rotation
    rest = np.linalg.norm(q[:, head:], axis=1)[:, None] * np.linalg.norm(c[:, head:], axis=1)
    slack = 1e-9 * (1 + np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(c, axis=1))
    possible = q[:, :head] @ c[:, :head].T + rest + slack >= floors[:, None]
    near = np.flatnonzero(possible.any(axis=0))
    scores = _products(queries, rows[near])
    fits = possible[:, near] & (scores >= floors[:, None]) & (ids[near] != query_ids[:, None])
    if len(near) > k:
        lowest = np.where(fits, scores, -_LARGEST - 1)
        fits &= scores >= np.partition(lowest, -k, axis=1)[:, -k][:, None]
    at, column = np.nonzero(fits)
    found, values = ids[near][column], scores[at, column]
    order = np.lexsort((found, -values, at))
    at, found, values = at[order], found[order], values[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    return at[place < k], found[place < k], values[place < k]


def _search(rotation: np.ndarray, k: int):
    """Score pairs of a query block and a candidate block; `floors` are scores that each query has reached elsewhere."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = len(rotation)
        for batch in batches:
            for query_ids, queries, floors, ids, rows in zip(*(batch.column(i).to_pylist() for i in range(5))):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                floors = np.frombuffer(floors) if floors else np.full(len(query_ids), -np.inf)
                at, found, scores = _best_of_block(query_ids, np.frombuffer(queries).reshape(len(query_ids), d), floors,
                                                   ids, np.frombuffer(rows).reshape(len(ids), d), rotation, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[at]), pa.array(found), pa.array(scores)],
                                                 ["query_id", "vec_id", "score"])
    return run


def _with_floors(rotation: np.ndarray, k: int):
    """Add to each query block the k-th best scores within one block of long candidates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = len(rotation)
        for batch in batches:
            for longest, query_ids, queries, ids, rows in zip(*(batch.column(i).to_pylist() for i in range(5))):
                q, c = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                at, _, scores = _best_of_block(q, np.frombuffer(queries).reshape(len(q), d), np.full(len(q), -np.inf), c,
                                               np.frombuffer(rows).reshape(len(c), d), rotation, k)
                full = np.bincount(at, minlength=len(q)) == k
                floors = np.full(len(q), -np.inf)
                floors[full] = np.minimum.reduceat(scores, np.searchsorted(at, np.flatnonzero(full))) if full.any() else []
                yield pa.RecordBatch.from_arrays([pa.array([longest]), pa.array([query_ids]), pa.array([queries]),
                                                  pa.array([floors.tobytes()])], ["longest", "ids", "vectors", "floors"])
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k best candidates of every query: query_id, rank (from 1), vec_id and score.

    `vectors` and `queries` have vec_id and embedding. Components x become floor(scale * x), and the
    score is the inner product of these whole numbers. Equal scores are ranked by the smaller
    vec_id, and a query never finds its own id. If there are fewer than k candidates, all are
    returned. Rows with an equal vec_id count once; if their vectors differ, the largest one counts, compared
    component by component. Vectors that are NULL or hold NULL or non-finite components take no part, and of two vectors of
    different lengths the shorter is filled up with zeros.
    """
    rows, asked = (_without_repeats(df, "vec_id", "embedding", scale) for df in (vectors, queries))
    dimensions = max(1, *(df.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0] for df in (rows, asked)))
    by_length = [F.desc("norm"), F.col("id")]
    packed = [stored(df.repartitionByRange(*by_length).sortWithinPartitions(*by_length)
                     .mapInArrow(_blocks(size, dimensions), _BLOCK), label)
              for df, size, label in ((rows, BLOCK_ROWS, "vector-blocks"), (asked, QUERY_BLOCK_ROWS, "query-blocks"))]
    candidates, blocks = packed
    cells = (candidates.select("vectors").mapInArrow(_gram(dimensions), "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect())
    gram = np.array([c["value"] for c in cells]).reshape(dimensions, dimensions) if cells else np.eye(dimensions)
    rotation = np.linalg.eigh(gram)[1][:, ::-1].copy()

    longest = candidates.orderBy(F.desc("longest"), "ids").limit(1).select(F.col("ids").alias("top_ids"), F.col("vectors").alias("top_vectors"))
    ready = stored(blocks.join(F.broadcast(longest)).select("longest", "ids", "vectors", "top_ids", "top_vectors")
                   .mapInArrow(_with_floors(rotation, k), "longest double, ids binary, vectors binary, floors binary"), "ready-queries")
    dealt = ready.withColumn("strip", F.explode(F.sequence(F.lit(0), F.lit(STRIPS - 1))))
    found = (dealt.join(candidates.select("strip", F.col("ids").alias("vec_ids"), F.col("vectors").alias("rows")), "strip")
             .select("ids", "vectors", "floors", "vec_ids", "rows")
             .mapInArrow(_search(rotation, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
