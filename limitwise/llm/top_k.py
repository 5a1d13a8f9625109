"""Exact top-k search by refining score histograms.

All candidates are scored against every query, several times over; no score
is kept. Each pass counts scores in equal bins of the range in which a
query's k-th best score must lie, and narrows the range to one bin, until it
holds a single score. The last pass keeps what scores higher, and of the ties
those with the smallest ids.

Queries are taken in blocks of fixed size, and each block is sent to all
tasks. A task reports only bins down to its own k-th best score, at most k a
query, since lower ones cannot matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limitwise.session import stored


QUERY_BLOCK = 4096
CANDIDATES_AT_ONCE = 512
BINS = 1024
# Sums of products are exact in double precision up to the first bound, in 64-bit integers up to the second.
_EXACT = 2**53
_LARGEST = 2**62


def _matrix(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    """Vectors as rows; missing trailing components count as 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    table = np.zeros((len(vectors), width), kind)
    table[np.arange(width)[None, :] < lengths[:, None]] = vectors.flatten().to_numpy()
    return table


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """The k highest integer inner products of each query with all other rows.

    Components are multiplied by `scale` and rounded down. Returns (query_id,
    rank, id, score), rank from 1, ties to the smaller id; fewer rows if there
    are fewer candidates. A row is no candidate for queries with its own id.
    Vectors that are null or hold null or non-finite components take no part.
    Raises ValueError if scores may exceed 2**62 (with 64 components, from
    about a million on).
    Repeated rows are candidates once each; other columns are ignored.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = stored(
        vectors.filter(F.col(id_col).isNotNull() & finite).select(
            F.col(id_col).cast("long").alias("id"),
            F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asked"),
        ),
        "integer-vectors",
    )
    largest = F.array_max(F.transform("vector", F.abs))
    row = usable.agg(F.max(largest).alias("component"), F.max(F.size("vector")).alias("width")).first()
    width, bound = row["width"] or 0, (row["width"] or 0) * (row["component"] or 0) ** 2
    if bound >= _LARGEST:
        raise ValueError("scores of these vectors exceed a long")
    kind = np.float64 if bound < _EXACT else np.int64
    asked = usable.filter("asked").dropDuplicates(["id"]).select("id", "vector").toLocalIterator(prefetchPartitions=True)
    found = None
    while block := list(islice(asked, QUERY_BLOCK)):
        ids = np.array([row["id"] for row in block], np.int64)
        queries = _matrix(pa.array([row["vector"] for row in block], pa.list_(pa.int64())), width, kind)
        best = _search_block(usable.select("id", "vector"), spark.sparkContext.broadcast((ids, queries)), len(ids), k, bound)
        found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    return found


def _scores(batches: Iterator[pa.RecordBatch], block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(candidate ids, whether the pair counts, scores) with a row for each query."""
    query_ids, queries = block.value
    for batch in batches:
        for start in range(0, len(batch), CANDIDATES_AT_ONCE):
            part = batch.slice(start, CANDIDATES_AT_ONCE)
            ids = part.column("id").to_numpy()
            scores = (queries @ _matrix(part.column("vector"), queries.shape[1], queries.dtype).T).astype(np.int64)
            yield ids, ids[None, :] != query_ids[:, None], scores


def _search_block(candidates: DataFrame, block, n: int, k: int, bound: int) -> DataFrame:
    """Top k of each query of a block. The k-th best score of query i lies in [low[i], low[i] + width)."""
    low, width = np.full(n, -bound, np.int64), 2 * bound + 1
    while width > 1:
        step = -(-width // BINS)

        def count(batches, low=low, step=step):
            bins = np.zeros((n, BINS + 1), np.int64)
            first_bin = np.arange(n)[:, None] * (BINS + 1)
            for _, counts, scores in _scores(batches, block):
                # Scores beyond the range are counted together in the last bin.
                place = np.minimum((scores - low[:, None]) // step, BINS)
                bins += np.bincount((first_bin + place)[counts & (place >= 0)], minlength=bins.size).reshape(bins.shape)
            higher = np.cumsum(bins[:, ::-1], axis=1)[:, ::-1] - bins
            queries, places = np.nonzero((bins > 0) & (higher < k))
            yield pa.RecordBatch.from_pydict({"query": queries, "bin": places, "n": bins[queries, places]})

        counted = candidates.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        higher = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("n")
        reached = counted.withColumn("higher", higher).filter(F.col("higher") < k).groupBy("query").agg(F.min("bin").alias("bin"))
        low = low.copy()
        for row in reached.collect():
            low[row["query"]] += row["bin"] * step
        width = step

    def select(batches):
        best_ids, best_scores = [np.empty(0, np.int64)] * n, [np.empty(0, np.int64)] * n
        for ids, counts, scores in _scores(batches, block):
            for query in np.flatnonzero((counts & (scores >= low[:, None])).any(axis=1)):
                kept = counts[query] & (scores[query] >= low[query])
                all_ids = np.append(best_ids[query], ids[kept])
                all_scores = np.append(best_scores[query], scores[query][kept])
                order = np.lexsort((all_ids, -all_scores))[:k]
                best_ids[query], best_scores[query] = all_ids[order], all_scores[order]
        asked = np.repeat(block.value[0], [len(ids) for ids in best_ids])
        yield pa.RecordBatch.from_arrays(
            [pa.array(asked), pa.array(np.concatenate(best_ids)), pa.array(np.concatenate(best_scores))], ["query_id", "id", "score"]
        )

    kept = candidates.mapInArrow(select, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
