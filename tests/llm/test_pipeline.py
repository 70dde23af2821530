import random

from pyspark.sql import functions as F

import corpus_pipeline
from saleslens.llm.mixing import mix_sources
from tests.llm.helpers import documents, near_copies, words


def test_every_stage_works_on_what_the_last_one_kept(spark, tmp_path):
    rng = random.Random(8)
    passage = " ".join(words(rng, 20))
    own = [words(rng, 80, 10**9) for _ in range(30)]
    texts = [" ".join(w) + ("\nRead more here" if i < 12 else "") for i, w in enumerate(own)]
    texts += near_copies(rng, own[20], 5, 1)  # 30 to 34
    texts += [" ".join(words(rng, 30, 10**9)) + " " + passage]  # 35
    texts += [" ".join(w + "###" for w in words(rng, 2) * 30) for _ in range(20)]  # 36 to 55
    docs = documents(spark, texts, [f"s{i % 3}" for i in range(len(texts))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i < 36), 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) <= set(range(30)) and len(rows) > 20
    assert all(r["text"] == " ".join(own[i]) and r["n_chars"] == len(r["text"]) for i, r in rows.items())
    assert all(0 < r["taken"] <= 2 * r["size"] for r in rows.values())


def test_the_mix_keeps_rows_apart_without_unique_ids(spark, tmp_path):
    texts = [f"t{i} " * (20 + i) for i in range(60)]
    docs = documents(spark, texts, [f"s{i % 3}" for i in range(60)])
    doc_id = F.when(F.col("doc_id") < 20, None).when(F.col("doc_id") < 40, 7).otherwise(F.col("doc_id"))
    docs = docs.withColumn("doc_id", doc_id).selectExpr("*", "'old' AS size", "'old' AS taken", "1 AS key", "2 AS doc")
    docs = docs.union(docs.where("doc_id = 50"))
    corpus_pipeline.source_mix(spark, docs, "").write.parquet(f"{tmp_path}/mix")
    rows = spark.read.parquet(f"{tmp_path}/mix").collect()
    want = sorted((r["doc_id"] or 0, r["size"], r["taken"]) for r in mix_sources(docs).where("taken > 0").collect())
    assert sorted((r["doc_id"] or 0, r["size"], r["taken"]) for r in rows) == want
    assert all(r["size"] == len(r["text"].split()) and (r["key"], r["doc"]) == (1, 2) for r in rows)
    assert sum(r["doc_id"] is None for r in rows) > 5 and sum(r["doc_id"] == 7 for r in rows) > 5


def test_an_empty_table_passes_every_stage(spark, tmp_path):
    docs = documents(spark, ["a"]).limit(0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_copies_under_one_id_are_still_copies(spark, tmp_path):
    rng = random.Random(5)
    copied, other = (" ".join(words(rng, 60, 10**9)) for _ in range(2))
    docs = documents(spark, [copied, other, None, None])
    rows = docs.union(docs.where("doc_id = 0")).union(docs.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long")))
    rows = rows.union(docs.where("doc_id = 1").withColumn("text", F.lit(copied))).selectExpr("*", "1 AS component", "'x' AS key")
    rows.write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert kept.columns == rows.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted(["", "", copied, other])


def test_columns_named_like_results_pass_the_stages(spark):
    docs = documents(spark, [f"line {i}\nshared" for i in range(12)]).selectExpr("*", "1 AS line_stats", "2 AS matches")
    kept = corpus_pipeline.line_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r["text"], r["line_stats"], r["n_chars"]) for r in kept.collect()} == {(t := f"line {i}", 1, len(t)) for i in range(12)}
