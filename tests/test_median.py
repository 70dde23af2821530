"""The exact distributed median against a brute-force median, on skewed made-up groups."""

import random
import statistics

from pyspark.sql import functions as F

from saleslens.operators.median import approx_group_medians, exact_group_medians, order_bucket


def brute(rows):
    groups = {}
    for k, v in rows:
        if k is None:
            continue
        groups.setdefault(k, []).append(v)
    out = {}
    for k, vs in groups.items():
        present = [v for v in vs if v is not None]
        out[k] = (len(vs), len(present), statistics.median(present) if present else None)
    return out


def test_exact_medians_match_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    # One group holds a third of the rows; values repeat, include zero, negatives and nulls.
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"g{rnd.randrange(40)}"
        r = rnd.random()
        if r < 0.05:
            v = None
        elif r < 0.15:
            v = float(rnd.choice([0.0, -1.5, 2.5, 2.5, 1e-9, 3000.5]))
        else:
            v = round(rnd.uniform(-50, 5000), rnd.choice([0, 1, 4, 6]))
        rows.append((key, v))
    rows += [(None, 1.0), ("only_null", None), ("single", 4.25), ("pair", 1.0), ("pair", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.row_count, r.value_count, r.median) for r in exact_group_medians(df, ["k"], "v").collect()}
    assert got == brute(rows)


def test_order_bucket_never_decreases(spark):
    values = sorted(
        [0.0, -0.0, 1.0, 2.0, 4.0, 8.0 - 1e-15, 8.0, 8.0 + 1e-15, 0.5, -0.5, -1e300, 1e300, 5e-324, -5e-324, 3.999999999]
        + [random.Random(3).uniform(-1e6, 1e6) for _ in range(500)]
    )
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", order_bucket(F.col("v")).alias("b"))
    rows = sorted(((r.v, r.b) for r in df.collect()))
    buckets = [b for _, b in rows]
    assert buckets == sorted(buckets)


def test_approx_medians_stay_within_rank_bounds(spark):
    rnd = random.Random(11)
    rows = [(f"g{i % 5}", float(rnd.randrange(100000))) for i in range(20000)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in approx_group_medians(df, ["k"], "v").collect()}
    for k in got:
        vs = sorted(v for kk, v in rows if kk == k)
        m = len(vs)
        lo, hi = vs[-(-49 * m // 100) - 1], vs[-(-51 * m // 100) - 1]
        assert lo <= got[k] <= hi
