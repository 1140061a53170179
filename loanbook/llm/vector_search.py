"""Exact search for the vectors with the largest inner products, by branch and bound over columns.

Vectors become integers and are held column by column.  Products are summed
one block of dimensions after the other; after each block a candidate goes on
only if what it has, plus the most that its remaining dimensions can add
(the product of the remaining lengths), still reaches the query's k-th best.
Survivors are compacted, so later blocks touch few of them.

Queries are sent to the tasks in slices of bounded size.  Each slice starts
with bounds from a first look at a few candidates, so that tasks return little
more than the final answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import stored

DIMENSION_BLOCK = 16
QUERY_SLICE_BYTES = 16 << 20  # of one broadcast slice of queries
FIRST_LOOK = 2_000  # candidates that give the starting bounds
LONG = -2 ** 63, 2 ** 63 - 1


def as_integers(vector: Column | str, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector is null or has a null or non-finite component."""
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


class _Block:
    """Vectors as columns, with the lengths of what remains from each block of dimensions on."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, step: int = DIMENSION_BLOCK):
        self.largest = max(float(vectors.max(initial=0)), -float(vectors.min(initial=0)))
        self.ids, self.columns = ids, np.ascontiguousarray(vectors.T)
        self.starts = range(0, vectors.shape[1], step)
        squares = self.columns.astype(np.float64) ** 2
        self.rest = np.sqrt(np.array([squares[d:].sum(axis=0) for d in self.starts] + [np.zeros(len(ids))]))


def _best(query: np.ndarray, query_rest: np.ndarray, own: int, block: _Block, bound: float, k: int,
          step: int = DIMENSION_BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's candidates that may be among the query's k best."""
    # A little less than the bound makes up for rounding of the lengths.
    least = bound - 1e-9 * abs(bound) - 1 if bound > LONG[0] else -np.inf
    alive = np.flatnonzero(block.ids != own)
    scores = np.zeros(len(alive), block.columns.dtype)
    for b, d in enumerate(block.starts):
        part = block.columns[d : d + step]
        scores = scores + query[d : d + step] @ (part if len(alive) == part.shape[1] else part[:, alive])
        stay = scores + query_rest[b + 1] * block.rest[b + 1][alive] * (1 + 1e-9) >= least
        alive, scores = alive[stay], scores[stay]
    if scores.dtype == object:
        scores = np.clip(scores, *LONG).astype(np.int64)
    if len(alive) > k:
        worst = np.partition(scores, -k)[-k]
        alive, scores = alive[scores >= worst], scores[scores >= worst]
    return block.ids[alive], scores


def _search(queries: _Block, blocks: Iterator[_Block], bounds: np.ndarray, k: int) -> Iterator[tuple]:
    bounds = bounds.copy()
    best = [np.empty(0)] * len(queries.ids)
    for block in blocks:
        # Doubles hold sums of products exactly below 2 ** 53, and longs below 2 ** 63; Python's integers hold all.
        top = queries.largest * block.largest * max(len(block.columns), 1)
        exact = np.float64 if top < 2.0 ** 53 and max(queries.largest, block.largest) < 2.0 ** 53 else np.int64 if top < 2.0 ** 62 else object
        block.columns, vectors = block.columns.astype(exact), queries.columns.T.astype(exact)
        for q, own in enumerate(queries.ids):
            ids, scores = _best(vectors[q], queries.rest[:, q], own, block, bounds[q], k)
            if len(ids):
                best[q] = np.sort(np.concatenate([best[q], scores]))[-k:]
                if len(best[q]) == k:
                    bounds[q] = max(bounds[q], best[q][0])
                yield own, ids, scores


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        if batch.num_rows:
            yield _Block(batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score``: each query's k largest inner products with all other rows.

    Ties go to the smaller key, and a query with fewer candidates gets them
    all.  Rows with the query's own key are not its candidates.  Vectors that
    are null, or hold a null or non-finite component, take no part; neither do
    null keys.  Vectors are compared with those of the same number of dimensions.
    A score that no long can hold counts as the largest or smallest long.
    """
    usable = stored(vectors.select(F.col(key).cast("long").alias("id"), as_integers(vector, scale).alias("v"), is_query.alias("q"))
                    .where("id is not null and v is not null"), "vectors")
    answers = None
    for size, n in sorted(usable.where("q").groupBy(F.size("v")).count().collect()):
        rows = usable.where(F.size("v") == size).select("id", "v", "q")
        first = rows.sparkSession.sparkContext.broadcast(rows.select("id", "v").limit(FIRST_LOOK).toArrow().combine_chunks().to_batches())
        parts = -(-n * max(size, 1) * 8 // QUERY_SLICE_BYTES)
        for part in range(parts):
            chosen = rows.where("q").where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", "v").distinct()
            found = _answers(rows.select("id", "v"), chosen, first, k)
            answers = found if answers is None else answers.union(found)
    if answers is None:
        answers = usable.select(F.col("id").alias("query_id"), "id", F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def _answers(rows: DataFrame, chosen: DataFrame, first: Broadcast, k: int) -> DataFrame:
    spark = rows.sparkSession

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries in _blocks(iter([batch])):
                seen: dict[int, dict[int, float]] = {}
                for own, ids, scores in _search(queries, _blocks(iter(first.value)), np.full(len(queries.ids), -np.inf), k):
                    seen.setdefault(own, {}).update(zip(ids.tolist(), scores.tolist()))
                # The k-th best of any k different candidates is a bound for the k-th best of all.
                bounds = [float(sorted(seen[q].values())[-k]) if len(seen.get(q, ())) >= k else -np.inf for q in queries.ids.tolist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bounds, pa.float64())], names=["id", "v", "bound"])

    table = chosen.mapInArrow(look, "id long, v array<long>, bound double").toArrow().combine_chunks().to_batches()
    if not table:
        return spark.createDataFrame([], "query_id long, id long, score long")
    queries = next(_blocks(iter(table)))
    shared = spark.sparkContext.broadcast((queries.ids, queries.columns.T, table[0].column("bound").to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, bounds = shared.value
        for own, found, scores in _search(_Block(ids, vectors), _blocks(batches), bounds, k):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), own)), pa.array(found), pa.array(scores.astype(np.int64))],
                                             names=["query_id", "id", "score"])

    return rows.mapInArrow(run, "query_id long, id long, score long")
