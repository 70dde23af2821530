import random
import re

import pytest

from saleslens.llm.license_scan import PHRASES, find_licenses, license_mentions
from tests.conftest import data_dir
from tests.llm.helpers import documents, words


def find_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def places(text, phrases):
    w = find_words(text)
    return sorted((i, label) for label, p in phrases for i in range(len(w)) if w[i : i + len(q := find_words(p))] == q)


def best_block(text, wording, threshold):
    """The most distinct words of the wording in any block, or 0 below the threshold."""
    w, known = find_words(text), find_words(wording)
    reach = len(known) + max(4, len(known) // 4)
    best = max((len(set(known).intersection(w[i : i + reach])) for i in range(len(w))), default=0)
    return best / len(set(known)) if best >= threshold * len(set(known)) else 0.0


def found(docs, *args, **options):
    return [r["licenses"] for r in find_licenses(docs, *args, **options).orderBy("doc_id").collect()]


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_blocks_equal_brute_force(spark, threshold):
    rng = random.Random(3)
    # One wording per run: longer ones would hide shorter ones that they contain.
    texts = [" ".join(words(rng, rng.randrange(80), 25)) for _ in range(150)] + ["", None, "- !", "w1 w2", "w1"]
    docs = documents(spark, texts)
    for size in (1, 3, 12):
        wording = " ".join(words(rng, size, 25))
        got = found(docs, [], [("x", wording)], threshold)
        assert [r["score"] for r in got] == [best_block(t, wording, threshold) for t in texts]
        assert [r["labels"] for r in got] == [["x"] if best_block(t, wording, threshold) else [] for t in texts]


def test_phrases_equal_brute_force(spark):
    rng = random.Random(4)
    phrases = [("a", "w1 w2"), ("b", "w1 w2 w1"), ("c", "w0 w0"), ("a", "w3")]
    texts = [" ".join(words(rng, rng.randrange(60), 4)) for _ in range(100)] + ["w1 w2", "w1", None, "W1-w2, w1", "w0"]
    for row, text in zip(found(documents(spark, texts), phrases, []), texts, strict=True):
        expected = places(text, phrases)
        assert row["n_words"] == len(find_words(text)) and row["n_phrases"] == len(expected)
        assert row["phrase_labels"] == row["labels"] == sorted({label for _, label in expected})
        ends = (expected[0][0], expected[-1][0]) if expected else (None, None)
        assert (row["first_phrase"], row["last_phrase"]) == ends


def test_usual_license_lines(spark):
    lines = {
        "Released under the MIT License.": "mit",
        "Licensed under the terms of the MIT license": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache-2",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Text under CC BY 4.0": "cc-by",
        "licensed under the GNU General Public License, version 3": "gpl-3",
        "the GNU Lesser General Public License, version 3": "lgpl-3",
        "Redistribution and use in source and binary form, with or without any modification, is permitted provided "
        "that the following conditions are met:": "bsd",
        "The general public met under a tree; the license of the driver was version 3.": "",
        "Mit dem Auto unter die Brücke": "",
    }
    filler = " ".join(words(random.Random(1), 5000))
    docs = documents(spark, [f"{filler}\n{line}\n{filler}" for line in lines])
    assert [",".join(r["labels"]) for r in found(docs)] == list(lines.values())


def test_long_text_of_rare_words_and_odd_tables(spark):
    text = "mit license under " * 100_000
    rows = found(documents(spark, [text, text]))
    assert [(r["labels"], len(r["matches"])) for r in rows] == [(["mit"], 1)] * 2
    docs = documents(spark, ["under the MIT license"]).selectExpr("text", "1 as licenses", "'x' as label")
    assert find_licenses(docs).columns == ["text", "licenses", "label"]
    assert find_licenses(docs).first()["licenses"]["labels"] == ["mit"]
    assert found(documents(spark, [])) == []


def test_mentions_in_the_documents_table(spark):
    folder = data_dir("sf0.001")
    rows = {r["doc_id"]: r for r in license_mentions(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(rows) == len(docs)
    for doc in docs:
        row, expected = rows[doc["doc_id"]], places(doc["text"], PHRASES)
        assert (row["n_words"], row["n_base"]) == (len(find_words(doc["text"])), len(expected))
        assert row["base_labels"] == ",".join(sorted({label for _, label in expected}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
