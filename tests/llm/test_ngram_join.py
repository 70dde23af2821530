import random
import re

import numpy as np
import pyarrow as pa

from saleslens.llm import ngram_join
from saleslens.llm.components import connected_components
from tests.conftest import data_dir
from tests.llm.helpers import documents, near_copies, words


def gram_set(text, n):
    found = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not found:
        return set()
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))}


def groups(texts, n, threshold):
    """Sizes and components by comparing every pair that shares an n-gram."""
    sets = {i: gram_set(t, n) for i, t in texts.items()}
    parent, having = {i: i for i in texts}, {}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        for j in {j for g in sets[i] for j in having.get(g, ())}:
            both = len(sets[i] & sets[j])
            if 100 * both >= threshold * (len(sets[i]) + len(sets[j]) - both):
                lo, hi = sorted((root(i), root(j)))
                parent[hi] = lo
        for g in sets[i]:
            having.setdefault(g, []).append(i)
    return {i: (len(sets[i]), root(i)) for i in texts}


def linked(docs, **options):
    return {r["doc_id"]: (r["size"], r["component"]) for r in ngram_join.link_documents(docs, **options).collect()}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500), (120, 300)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {300: 100, 500: 500}
    assert {r["node"]: r["component"] for r in got} == want


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.randrange(1, 80))) for _ in range(60)]
    passage = words(rng, 30)
    texts += [" ".join(passage + words(rng, rng.randrange(30))) for _ in range(40)]
    for length, copies, edits in ((40, 60, 3), (150, 80, 8), (6, 10, 1)):
        base = words(rng, length)
        texts += near_copies(rng, base, copies, edits) + [" ".join(base)] * 3
    # A chain: each text changes a little of the one before.
    link = words(rng, 120)
    for k in range(30):
        link = link[:4 * k] + words(rng, 2, 10**9) + link[4 * k + 2 :]
        texts.append(" ".join(link))
    texts += ["", None, " \t\n", "One two", "one\ttwo", "one", "É a", "é a", "a a a a a a a a", "a a a a a"]
    rng.shuffle(texts)
    docs = documents(spark, texts)
    for n, threshold in ((5, 80), (4, 85), (2, 60)):
        assert linked(docs, n=n, threshold=threshold, fragment_grams=500) == groups(dict(enumerate(texts)), n, threshold)


def test_repeated_null_and_missing_rows(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "x y z"])
    odd = docs.union(docs.where("doc_id = 1")).union(docs.selectExpr("CAST(NULL AS long)", "text", "lang", "source", "n_chars"))
    assert linked(odd.selectExpr("*", "1 AS size", "2 AS a", "3 AS gram")) == {0: (2, 0), 1: (2, 0), 2: (1, 2)}
    assert linked(docs.limit(0)) == {}


def test_whole_table(spark):
    tables = data_dir("sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = ngram_join.near_duplicate_groups(spark, tables).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups(texts, 4, 85)


def test_every_ngram_of_a_full_fragment_has_its_own_code():
    grams = np.arange(1, 5_000_001, dtype=np.uint64) << np.uint64(12)
    both, sizes = np.concatenate([grams, grams]), np.zeros(0)
    rows = [(3, np.array([1, 2]), np.array([len(grams)] * 2), both, sizes)]
    shared = ngram_join._shared(pa.table(ngram_join._packs(rows)), groups=1)
    codes = np.frombuffer(shared["grams"][0].as_buffer(), dtype=np.int64)
    assert len(np.unique(codes)) == len(grams) and (codes >= 0).all()


def test_pages_of_one_template_meet_no_more_than_they_must(spark):
    rng = random.Random(12)
    template = words(rng, 170, 10**9)
    # Each page has enough of the template to be a copy of it, but not of another page.
    pages = [" ".join(template + words(rng, 40, 10**9)) for _ in range(3000)]
    alone = ngram_join.link_documents(documents(spark, pages))
    assert alone.where("doc_id != component").count() == 0
    joined = ngram_join.link_documents(documents(spark, [*pages[:50], " ".join(template)]))
    assert joined.where("component != 0").count() == 0
