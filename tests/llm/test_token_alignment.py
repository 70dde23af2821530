import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from saleslens.llm import token_alignment
from saleslens.llm.token_alignment import Postings, align_tokenizers, aligned_documents, byte_level, pieces
from tests.conftest import data_dir
from tests.llm.helpers import documents, words

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]


def encode(texts, *paths):
    """Whole texts at once, with a space before them; none if a tokenizer changes their bytes."""
    found = iter(token_alignment.encode([" " + text for text in texts if text], *paths))
    return [next(found) or ([], []) if text else ([], []) for text in texts]


def spans(ids, vocabulary):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(vocabulary.tokens[i])))
        at = out[-1][2]
    return out


def brute_force(texts, paths):
    """Every result column per text, by comparing each token with each other one."""
    known = byte_level(paths[0])[1], pieces(paths[1])[1]
    found = []
    for a, b in encode(texts, *paths):
        a, b = spans(a, known[0]), spans(b, known[1])
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {f for *_, f in b})
        groups = []
        for lo, hi in zip([0, *ends], ends, strict=False):
            groups.append("|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b)))
        found.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in found for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (
            n_a, n_b, len(groups), len(links),
            sum(counts[link] == best[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for n_a, n_b, groups, links in found
    ]


def scores(docs, paths):
    return [tuple(r)[1:] for r in align_tokenizers(docs, *paths).document_scores().orderBy("doc_id").collect()]


TEXTS = [
    "Hello  world", "", None, " ", "déjà vu <|endoftext|> <s> </s> <unk>", "\n\n\ttabs", "▁ is a piece sign", "日本語 😀😀",
    "a", "the the the the", "ﬁ ligature ½", "é combining", "x" * 3000, "\x00 zero",
]


def test_alignment_equals_brute_force(spark, paths):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(words(rng, rng.randrange(40), 30)) for _ in range(60)]
    docs = documents(spark, texts)
    expected = brute_force(texts, paths)
    assert expected[0][0] and not expected[6][0]
    assert scores(docs, paths) == expected
    assert scores(docs.repartition(7), paths) == expected


def test_pair_counts(spark, paths):
    texts = ["the cat", "the the cat", "le chat", None]
    counts = {(r["a"], r["b"]): r for r in align_tokenizers(documents(spark, texts), *paths).pair_counts().collect()}
    (a, b), *_ = encode(["the"], *paths)
    the = counts[a[0], b[0]]
    assert (the["docs"], the["links"], the["best"]) == (2, 3, True)


def test_bitmaps_keep_every_count(paths):
    rng = random.Random(1)
    n_docs, n_pairs = 500, 40
    # Pair k is in every document with a chance that grows with k, so both forms of bitmaps occur.
    entries = [(p, d, rng.choice([1, 1, 2, 3, 900])) for p in range(n_pairs) for d in range(n_docs) if rng.random() < p / 60]
    arrays = [np.array(column) for column in zip(*entries, strict=True)]
    postings = Postings.build(*arrays, n_docs)
    again = Postings.from_bytes(postings.to_bytes())
    totals = Counter()
    for pair, doc, weight in zip(*(x.tolist() for x in again.entries(n_docs)), strict=True):
        totals[pair, doc] += weight
    assert totals == {(p, d): n for p, d, n in entries}
    docs, links = again.totals(n_pairs, n_docs)
    assert docs.tolist() == [sum(p == k for p, _, _ in entries) for k in range(n_pairs)]
    assert links.tolist() == [sum(n for p, _, n in entries if p == k) for k in range(n_pairs)]


def test_repeated_rows_and_odd_tables(spark, paths):
    docs = documents(spark, ["one text", "one text", None])
    rows = docs.union(docs).selectExpr("if(doc_id = 1, null, doc_id) doc_id", "text", "1 as block", "2 as pairs")
    got = align_tokenizers(rows, *paths).document_scores().collect()
    one = brute_force(["one text"] * 4, paths)[0]
    assert sorted((r["doc_id"] is None, *r[1:]) for r in got if r["n_a"]) == [(False, *one)] * 2 + [(True, *one)] * 2
    assert len(got) == 6
    assert align_tokenizers(documents(spark, []), *paths).document_scores().collect() == []


def test_alignment_of_the_documents_table(spark, paths):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    rows = aligned_documents(spark, folder).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == [d["doc_id"] for d in docs]
    for row, (a, b) in zip(rows, encode([d["text"] for d in docs], *paths), strict=True):
        assert (row["n_a"], row["n_b"]) == (len(a), len(b))
        # Ranges that cover the same bytes overlap once per end, and shared ends count once.
        assert row["n_links"] == len(a) + len(b) - row["n_groups"]
