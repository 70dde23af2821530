import random

import numpy as np
from pyspark.sql import functions as F

from saleslens.llm import quality
from tests.conftest import data_dir
from tests.llm.helpers import documents, words

LABELS = "doc_id long, quality int, toxic int"


def auc(score, label):
    ranks = np.argsort(np.argsort(score)) + 1
    ones = label.sum()
    return (ranks[label == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(label) - ones))


def test_tables_learn_steps_and_interactions():
    rng = np.random.default_rng(0)
    x = rng.random((6000, 3))
    y = (((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)) | (x[:, 2] > 0.9)).astype(float)
    model = quality.AdditiveModel.fit(x[:4000], y[:4000])
    assert (0, 1) in model.pairs
    assert auc(model.score(x[4000:]), y[4000:]) > 0.95


def test_held_out_documents_are_scored_well(spark):
    tables = data_dir("sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = quality.scored_quality(spark, tables).join(labels, "doc_id", "left").toPandas()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert rows["score"].between(0, 1).all()
    unseen = rows[rows["held_out"] & rows["quality"].notna()]
    assert auc(unseen["score"].to_numpy(), unseen["quality"].to_numpy()) > 0.98
    assert (unseen["predicted"] == unseen["quality"]).mean() > 0.97


def test_filter_keeps_good_rows_whole(spark):
    rng = random.Random(2)
    good = [" ".join(words(rng, 60)) for _ in range(60)]
    bad = [" ".join(w + "###" for w in words(rng, 3) * 20) for _ in range(40)]
    docs = documents(spark, good + bad + [None, "", good[0], "x" * 500_000]).selectExpr("*", "1 AS score", "2 AS label")
    labels = spark.createDataFrame([(i, int(i < 60), None) for i in range(100)] + [(5, None, 0), (999, 1, 0)], LABELS)
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids & set(range(100)) == set(range(60)) and 102 in ids
    # Without labels there is nothing to reject by.
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == 104
    assert quality.keep_good_documents(docs.limit(0), labels).collect() == []


def test_labels_outside_the_fold_have_no_influence(spark):
    docs = documents(spark, [f"a {i} b" * (1 + i % 7) for i in range(80)])
    learn = F.col("doc_id") < 40
    one, two = (
        quality.fit_quality(docs, spark.createDataFrame([(i, i % 2 if i < 40 else flip, 0) for i in range(80)], LABELS), learn)
        for flip in (0, 1)
    )
    assert one.start == two.start and all((a == b).all() for a, b in zip(one.tables, two.tables, strict=True))
