import math
import random

from saleslens.llm import vector_search
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int"


def best(rows, every, k):
    import numpy as np

    good = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in good]
    out = set()
    for q, a in whole:
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in whole if i != q and len(b) == len(a))
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_matches_all_pairs_with_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[10][1]) for i in range(20)]  # ties
    rows += [(400, None), (401, [None] + [1.0] * 7), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (None, [1.0] * 8)]
    rows += [(500, [1.0, 2.0]), (501, [3.0, 4.0]), (600, []), (700, [1e15] * 3), (701, [-1e15, 1.0, 1.0])]
    docs = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).selectExpr("*", "1 AS dims", "2 AS lane")
    got = {tuple(r) for r in vector_search.top_inner_products(docs, query_every=20, k=7, pivots=5, block_rows=50).collect()}
    want = best(rows, 20, 7)
    saturated = {(q, r, v, max(-(2**63), min(2**63 - 1, s))) for q, r, v, s in want}
    assert got == saturated


def test_empty_table(spark):
    assert vector_search.top_inner_products(spark.createDataFrame([], SCHEMA)).collect() == []


def test_queries_are_not_broadcast(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0], 0) for i in range(300)], SCHEMA)
    found = vector_search.top_inner_products(vectors)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_whole_table(spark):
    tables = data_dir("sf0.01")
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    assert {tuple(r) for r in vector_search.nearest_vectors(spark, tables).collect()} == best(rows, 100, 10)
