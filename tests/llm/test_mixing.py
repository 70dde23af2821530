import heapq
import re

import pytest
from pyspark.sql import functions as F

from saleslens.llm import mixing
from tests.conftest import data_dir
from tests.llm.helpers import documents


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share out by weight and cap, again and again, until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = share * sum(sizes.values()), {}
    while True:
        rest = total - sum(capped.values())
        open_ = [s for s in names if s not in capped]
        got = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if got[s] > most * sizes[s]}
        if not over:
            return capped | got
        capped |= over


def test_seats_follow_the_highest_quotients(spark):
    votes = [53, 24, 23, 1, 0, 900, 24, 7, 7]
    for seats in (0, 1, 3, 7, 50, 1001):
        quota = [0] * len(votes)
        heap = [(-v, i) for i, v in enumerate(votes) if v]
        heapq.heapify(heap)
        for _ in range(seats):
            _, i = heapq.heappop(heap)
            quota[i] += 1
            heapq.heappush(heap, (-votes[i] / (2 * quota[i] + 1), i))
        cells = spark.createDataFrame([(i, v, seats) for i, v in enumerate(votes)], "i int, votes long, seats long")
        got = mixing.apportion(cells, "votes", "seats", [F.col("i")], [])
        assert [r["quota"] for r in got.orderBy("i").collect()] == quota


def test_mix_meets_its_targets(spark):
    tables = data_dir("sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source").collect()
    size = {d["doc_id"]: len(re.findall("[^\x20\x09-\x0d]+", d["text"] or "")) for d in docs}
    by_source = {}
    for d in docs:
        by_source[d["source"]] = by_source.get(d["source"], 0) + size[d["doc_id"]]
    want, taken = targets(by_source), dict.fromkeys(by_source, 0)
    rows = mixing.source_mix(spark, tables).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == by_source[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    for source, words in taken.items():
        assert abs(words - want[source]) <= max(32, 0.002 * want[source])
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.source_mix(spark, tables).collect()))


def test_odd_rows(spark):
    texts = ["a b c", "a b c", None, "", " \t", "x " * 5000, "y"]
    docs = documents(spark, texts, ["s", "s", "s", None, "t", None, ""])
    docs = docs.union(docs.where("doc_id = 0")).selectExpr("*", "1 AS place", "2 AS quota", "3 AS size", "4 AS target")
    rows = mixing.mix_sources(docs).collect()
    assert sorted((r["doc_id"], r["size"]) for r in rows) == [(0, 3), (0, 3), (1, 3), (2, 0), (3, 0), (4, 0), (5, 5000), (6, 1)]
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert mixing.mix_sources(docs.limit(0)).collect() == []
    assert {r["target"] for r in mixing.mix_sources(docs.where("size(split(text, 'a')) = 9 OR doc_id = 4")).collect()} == {0.0}
