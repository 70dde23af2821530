"""Exact top-k inner-product search by pivot-table elimination.

Every vector is stored with its distances to a set of pivots. For a query, the largest difference
between its own pivot distances and a vector's is a lower bound on their distance, by the triangle
inequality, and so gives an upper bound on the inner product. Candidates are evaluated in order of
that bound until no bound that is left reaches the k-th best score found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.llm.storage import stored
from saleslens.sources.tables import read_table

BLOCK = "dims int, n int, ids binary, vectors binary, pivots binary"
FOUND = "query_id bigint, vec_id bigint, score bigint"
# Integers up to here are exact in double precision.
EXACT = 2.0**53


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _blocks(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray], rows: int) -> Iterator[pa.RecordBatch]:
    """Pack vectors of equal length into blocks, each with its table of distances to the pivots."""
    for batch in batches:
        ids, lists = batch["vec_id"].to_numpy(zero_copy_only=False), batch["scaled"]
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        for dims in np.unique(lengths):
            chosen = np.flatnonzero(lengths == dims)
            flat = lists.take(pa.array(chosen)).flatten().to_numpy(zero_copy_only=False)
            vectors = flat.astype(np.float64).reshape(len(chosen), dims)
            for start in range(0, len(chosen), rows):
                part = vectors[start : start + rows]
                to_pivots = _distances(part, pivots.get(int(dims), part[:0]))
                packed = [ids[chosen[start : start + rows]], part, to_pivots]
                columns = [[int(dims)], [len(part)], *([x.tobytes()] for x in packed)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), *[pa.binary()] * 3), strict=True)],
                    names=["dims", "n", "ids", "vectors", "pivots"],
                )


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products, saturating at the range of a long."""
    if np.abs(vectors).max(initial=0) * np.abs(query).sum() < EXACT:
        return (vectors @ query).astype(np.int64)
    whole = np.array([[int(x) for x in row] for row in vectors], dtype=object).reshape(vectors.shape)
    products = whole @ np.array([int(x) for x in query], dtype=object)
    return np.array([max(-(2**63), min(2**63 - 1, int(x))) for x in products], dtype=np.int64)


def _unpack(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, dims = row[f"{side}_n"], row["dims"]
    ids = np.frombuffer(row[f"{side}_ids"], np.int64)
    vectors = np.frombuffer(row[f"{side}_vectors"], np.float64).reshape(n, dims)
    return ids, vectors, np.frombuffer(row[f"{side}_pivots"], np.float64).reshape(n, -1)


def _search(batches: Iterator[pa.RecordBatch], k: int, step: int = 256) -> Iterator[pa.RecordBatch]:
    """The k best of each block of vectors for each query of a block."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            query_ids, queries, query_pivots = _unpack(row, "q")
            ids, vectors, pivots = _unpack(row, "v")
            squares, out = (vectors**2).sum(1), []
            for query_id, query, to_pivots in zip(query_ids, queries, query_pivots, strict=True):
                apart = np.abs(pivots - to_pivots).max(1, initial=0)
                bounds = (squares + query @ query - apart**2) / 2
                bounds += 1 + 1e-9 * (squares + query @ query)  # rounding of the distances
                order = np.argsort(-bounds)
                best_ids, best = ids[:0], np.empty(0, np.int64)
                for start in range(0, len(order), step):
                    if len(best) == k and bounds[order[start]] < best[-1]:
                        break
                    tried = order[start : start + step]
                    tried = tried[ids[tried] != query_id]
                    best_ids = np.concatenate([best_ids, ids[tried]])
                    best = np.concatenate([best, _scores(vectors[tried], query)])
                    top = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[top], best[top]
                out.append((np.full(len(best), query_id), best_ids, best))
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])


def top_inner_products(
    vectors: DataFrame, query_every: int = 100, k: int = 10, scale: int = 1024, pivots: int = 64, block_rows: int = 1024
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Takes ``vec_id`` and ``embedding``. Components are compared as integers, floor(scale * x).
    Queries are the rows whose vec_id is divisible by ``query_every``; every other row is a
    candidate. Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.

    Vectors that are null, or hold a null or non-finite component, take no part, and neither do
    rows with a null vec_id. Vectors are compared with those of the same length only. Repeated
    rows are candidates each; of several query vectors with one id the smallest is used. Scores
    beyond a long saturate. Other columns are ignored. The pivots are a sample of ``pivots``
    vectors; they change the work, never the result.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite)
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), scaled.alias("scaled"))
    chosen: dict[int, list] = {}
    for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect():
        chosen.setdefault(len(r["scaled"]), []).append(r["scaled"])
    tables = {dims: np.array(x, dtype=np.float64).reshape(len(x), dims) for dims, x in chosen.items()}
    pack = partial(_blocks, pivots=tables, rows=block_rows)
    asked = rows.where(F.col("vec_id") % query_every == 0).groupBy("vec_id").agg(F.min("scaled").alias("scaled"))
    asked = asked.repartition(1 + asked.count() // block_rows)

    def side(blocks: DataFrame, name: str) -> DataFrame:
        return blocks.select("dims", "lane", *[F.col(c).alias(f"{name}_{c}") for c in ("n", "ids", "vectors", "pivots")])

    # Every block of queries meets every block of vectors of the same length. The vectors are
    # dealt over lanes, and each lane gets all the queries, so no task holds all of either. The copies
    # for the lanes make the queries far larger than their files, so they must not be broadcast.
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = stored(rows.mapInArrow(pack, BLOCK), "vector-blocks")
    candidates = candidates.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    queries = stored(asked.mapInArrow(pack, BLOCK), "query-blocks")
    queries = queries.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    pairs = side(candidates, "v").join(side(queries, "q").hint("merge"), ["dims", "lane"])
    found = pairs.mapInArrow(partial(_search, k=k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches for every hundredth embedding."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"))
