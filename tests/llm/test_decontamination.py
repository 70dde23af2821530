import hashlib
import random
import re
import time

import numpy as np
import pytest

from saleslens.llm import decontamination as decon
from tests.conftest import data_dir
from tests.llm.helpers import documents, words


def find_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def overlap(texts, items, window=10):
    """(words, words hit, items found) per text, by comparing every window of every item."""
    windows = {}
    for name, text in items:
        w = find_words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(name)
    out = []
    for text in texts:
        w, hit, named = find_words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if (found := windows.get(tuple(w[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    named |= found
        out.append((len(w), len(hit), sorted(n for n in named if n is not None)))
    return out


def marked(docs, benchmark, **options):
    rows = decon.find_benchmark_passages(docs, benchmark, **options).orderBy("doc_id").collect()
    hit = lambda m: sum(s["last"] - s["first"] + 1 for s in m["spans"])
    return [(r["matches"]["n_words"], hit(r["matches"]), list(r["matches"]["items"])) for r in rows]


@pytest.mark.parametrize("block_chars", [10**7, 300])
def test_passages_equal_brute_force(spark, block_chars):
    rng = random.Random(5)
    bodies = [words(rng, n, 60) for n in (40, 12, 10, 4, 1, 25)]
    items = [(str(i), " ".join(b)) for i, b in enumerate(bodies)] + [("twin", " ".join(bodies[0])), (None, "null id words"), ("none", None), ("blank", "-- !")]
    texts = [" ".join(words(rng, rng.randrange(60), 60)) for _ in range(30)]
    for body in bodies:
        texts += [", ".join(words(rng, 9, 60) + body[:11] + words(rng, 3, 60) + body[-10:]).upper(), " ".join(body)]
    texts += ["", None, "null-id WORDS", "é" * 9, " ".join(words(rng, 9000, 60) + bodies[0])]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    assert marked(docs, benchmark, block_chars=block_chars) == overlap(texts, items)
    clean = [i for i, found in enumerate(overlap(texts, items)) if not found[1]]
    assert [r["doc_id"] for r in decon.decontaminate(docs, benchmark).orderBy("doc_id").collect()] == clean


def test_the_longest_match_lies_within_one_item(spark):
    rng = random.Random(6)
    passage = words(rng, 20, 10**9)
    bodies = [passage[:12], passage[2:], ["solo"], ["solo", "duo"], *(words(rng, 30, 2) for _ in range(4))]
    texts = [passage, passage[:12], passage[:9], ["solo", "solo"], *(words(rng, 40, 2) for _ in range(9))]

    def longest(text):
        runs = {" ".join(text[i:j]) for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
        shared = [b[i:j] for b in bodies for i in range(len(b)) for j in range(i + min(10, len(b)), len(b) + 1)]
        return max((len(s) for s in shared if " ".join(s) in runs), default=0)

    benchmark = spark.createDataFrame([(str(i), " ".join(b)) for i, b in enumerate(bodies)], "item_id string, text string")
    docs = documents(spark, [" ".join(t) for t in texts])
    want = [longest(t) for t in texts]
    assert want[:4] == [18, 12, 0, 1]
    for block_chars in (10**7, 300):
        found = decon.find_benchmark_passages(docs, benchmark, block_chars=block_chars).orderBy("doc_id").collect()
        assert [r["matches"]["longest"] for r in found] == want


def test_empty_tables_and_clashing_names(spark):
    docs = documents(spark, ["one two", "one two"]).selectExpr("*", "1 AS row", "2 AS matches", "3 AS items")
    benchmark = spark.createDataFrame([("a", "two")], "item_id string, text string")
    found = decon.find_benchmark_passages(docs, benchmark)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "items", "matches"]
    assert [(r["text"], r["row"], r["items"]) for r in found.collect()] == [("one two", 1, 3)] * 2
    assert marked(docs, benchmark.limit(0)) == [(2, 0, [])] * 2
    assert marked(docs.limit(0), benchmark) == []


def test_whole_table(spark):
    tables = data_dir("sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id").collect()
    items = [(str(r["item_id"]), r["text"]) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    want = overlap([d["text"] for d in docs], items)
    got = {r["doc_id"]: r for r in decon.benchmark_overlap(spark, tables).collect()}
    assert sum(n > 0 for _, n, _ in want) > 0
    for d, (n, hit, named) in zip(docs, want, strict=True):
        r = got[d["doc_id"]]
        digest = hashlib.sha256(",".join(named).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (n, hit, len(named), digest, hit > 0)


def test_repeated_words_take_linear_time():
    def seconds(size):
        began = time.perf_counter()
        tests, hasher = decon.TestSuffixes([("a", "la " * size)], 10), decon.WordHasher(decon.ALPHANUMERIC)
        hashes, bounds = hasher(["la " * 10 * size, "no la"])
        text_of = np.repeat([0, 1], np.diff(bounds))
        at, rows = tests.find(hashes, text_of)
        assert len(at) == 10 * size - 9
        assert tests.longest(at, rows, hashes, text_of) == {0: size}
        return time.perf_counter() - began

    assert seconds(20_000) < 20 * max(seconds(2_000), 0.05)


def test_a_large_benchmark_is_small_in_memory():
    rng = np.random.default_rng(1)
    items = [(str(i), " ".join(map(str, rng.integers(0, 50_000, 200)))) for i in range(2_000)]
    tests = decon.TestSuffixes(items, 10)
    held = sum(x.nbytes for x in vars(tests).values() if isinstance(x, np.ndarray))
    # A benchmark of 20 million characters is ten times as large.
    assert held < 50_000_000
