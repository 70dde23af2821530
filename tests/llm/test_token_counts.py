import os
import random

import pytest

from saleslens.llm import token_counts as tc
from tests.llm.helpers import documents

PIECES = ["word", " ", "  ", "\n", "é", "don't", "...", "12345", " ", "\x1c", "漢字", " a", "\t", "x" * 50]


@pytest.fixture
def ranks(spark):
    return tc.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_edited_counts_equal_full_counts(ranks, monkeypatch):
    monkeypatch.setattr(tc, "LEAF_CHARS", 20)
    rng, count = random.Random(4), tc.token_counter(ranks.value)
    for _ in range(150):
        text = "".join(rng.choice(PIECES) + rng.choice(["", " "]) for _ in range(rng.randrange(120)))
        tree = tc.TokenTree.build(text, count)
        assert (tree.tokens[1], tree.chars[1]) == (count(text), len(text))
        for _ in range(8):
            start = rng.randrange(len(text) + 1)
            stop = min(len(text), start + rng.choice([0, 0, 1, 5, 60]))
            new = "".join(rng.choice(PIECES) for _ in range(rng.randrange(6)))
            want = text[:start] + new + text[stop:]
            text, _ = tree.replace(text, start, stop, new, count)
            assert text == want
            assert (tree.tokens[1], tree.chars[1]) == (count(text), len(text))


def test_only_the_edited_part_is_encoded(ranks):
    count = tc.token_counter(ranks.value)
    text = "some plain words " * 20_000
    tree = tc.TokenTree.build(text, count)
    text, encoded = tree.replace(text, 150_000, 150_005, "new", count)
    assert encoded < 2000 and tree.tokens[1] == count(text)


def test_leaves_split_when_a_text_grows(ranks):
    count = tc.token_counter(ranks.value)
    tree = tc.TokenTree.build("", count)
    text, encoded = tree.replace("", 0, 0, "some plain words " * 20_000, count)
    assert encoded == len(text)
    for place in (0, 170_000, len(text)):
        text, encoded = tree.replace(text, place, place + 3, "new", count)
        assert encoded < 2000 and tree.tokens[1] == count(text) and tree.chars[1] == len(text)


def test_rows_with_odd_edits(spark, ranks):
    count = tc.token_counter(ranks.value)
    docs = documents(spark, ["some text here", None, "", "no edits", "no edits", "abcdef"])
    edits = {0: [(5, 9, "words"), (100, 200, " end")], 1: [(0, 5, "new")], 2: [(-3, -1, None)], 5: [(1, 4, "X"), (2, 3, None), None]}
    table = spark.createDataFrame(list(edits.items()), "doc_id long, edits array<struct<start:int,stop:int,new:string>>")
    rows = docs.join(table, "doc_id", "left").withColumn("token_tree", tc.token_tree(ranks)).selectExpr("*", "1 AS done", "2 AS chars")
    got = tc.apply_edits(rows, ranks).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == ["some words here end", "new", "", "no edits", "no edits", "aXdef"]
    assert all(r["token_tree"]["tokens"][1] == count(r["text"]) and r["lang"] == "en" for r in got)
    assert tc.apply_edits(rows.limit(0), ranks).collect() == []
