import hashlib

from pyspark.sql import functions as F

from saleslens.llm import line_dedup
from saleslens.session import shared_output_dir
from tests.conftest import data_dir
from tests.llm.helpers import documents


def expected(texts, min_docs, min_chars=1):
    def key(line):
        folded = "".join(c.lower() if c.isascii() else c for c in line)
        return folded.strip(" \t\n\x0b\x0c\r")

    seen = {}
    for text in texts:
        for k in {key(line) for line in (text or "").split("\n")}:
            seen[k] = seen.get(k, 0) + 1
    bad = {k for k, n in seen.items() if n >= min_docs and len(k) >= min_chars}
    return [[line for line in (t or "").split("\n") if key(line) not in bad] for t in texts]


def clean(spark, docs, min_docs=10):
    runs = line_dedup.LineRuns(spark, shared_output_dir(spark, "test-runs"), fanout=2, min_docs=min_docs)
    return line_dedup.drop_repeated_lines(docs, runs), runs


def test_frequent_lines_go_from_every_document(spark):
    texts = [f"own line {i}\n  Shared LINE \t\nown end {i}" for i in range(5)]
    texts += ["shared line", "", None, "\n\n", "É shared line\nÉ", "é shared line", "own line 1\n", "own line 1\n"]
    got, runs = clean(spark, documents(spark, texts), min_docs=3)
    rows = {r["doc_id"]: r for r in got.collect()}
    for i, lines in enumerate(expected(texts, 3)):
        assert rows[i]["text"] == "\n".join(lines)
        total = len((texts[i] or "").split("\n"))
        assert tuple(rows[i]["line_stats"]) == (total, total - len(lines))
        assert rows[i]["lang"] == "en"
    # Four batches at a fan-out of two merge into a single run.
    assert [level for level, _ in runs.runs] == [2]


def test_later_batches_are_held_against_earlier_ones(spark):
    runs = line_dedup.LineRuns(spark, shared_output_dir(spark, "test-runs"), min_docs=3)
    first = documents(spark, ["a line\nx", "a line\ny"])
    assert [r["text"] for r in line_dedup.drop_repeated_lines(first, runs).orderBy("doc_id").collect()] == ["a line\nx", "a line\ny"]
    reopened = line_dedup.LineRuns(spark, runs.folder, runs=list(runs.runs), min_docs=3)
    later = line_dedup.drop_repeated_lines(documents(spark, ["a line\nz"]), reopened)
    assert [r["text"] for r in later.collect()] == ["z"]


def test_frequent_lines_are_not_counted_again(spark):
    runs = line_dedup.LineRuns(spark, shared_output_dir(spark, "test-runs"), min_docs=3)

    def added(texts):
        lines = F.transform(line_dedup.text_lines(F.col("text")), lambda line: line_dedup.line_fingerprint(line, 1))
        runs.add(documents(spark, texts).select(lines.alias("lines")))
        return sorted(r["docs"] for r in spark.read.parquet(runs.runs[-1][1]).collect())

    assert added(["menu\nfooter", "menu", "menu\nown"]) == [1, 1, 3]
    # Of the second batch only the footer is counted, which becomes frequent with the third.
    assert added(["menu\nfooter", "menu"]) == [1]
    assert runs.frequent().count() == 1
    assert added(["footer\nmenu"]) == [1]
    assert runs.frequent().count() == 2


def test_very_long_text(spark):
    long = "\n".join(f"line {i}" for i in range(200_000))
    got, _ = clean(spark, documents(spark, [long, "line 5\nx", "line 5"]), min_docs=3)
    assert sorted(r["line_stats"]["n_dropped"] for r in got.collect()) == [1, 1, 1]


def test_empty_table_and_clashing_names(spark):
    docs = documents(spark, ["a\nb"]).selectExpr("doc_id", "text", "1 AS key", "2 AS hit", "3 AS doc", "4 AS kept", "5 AS n_lines")
    got, _ = clean(spark, docs)
    assert got.drop("line_stats").collect() == docs.collect()
    got, _ = clean(spark, docs.limit(0))
    assert got.collect() == []


def test_whole_table_digests(spark):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id").collect()
    lines = expected([d["text"] for d in docs], 10)
    want = {d["doc_id"]: hashlib.sha256("\n".join(k).encode()).hexdigest() for d, k in zip(docs, lines, strict=True)}
    assert {r["doc_id"]: r["kept_sha256"] for r in line_dedup.repeated_lines(spark, tables).collect()} == want
