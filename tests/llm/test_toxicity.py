"""The insults are part of what is tested; the texts are made up for the tests."""

import time

from pyspark.sql import functions as F

from saleslens.llm import toxicity
from tests.conftest import data_dir
from tests.llm.helpers import documents
from tests.llm.test_quality import LABELS, auc


def test_features_see_disguise_and_second_person():
    lexicon = {"idiot$": 4.0, "stupid$": 4.0, "achli": 5.0}
    names = ("weight", "hits", "kinds", "strongest", "near you", "capitals", "marks", "disguised", "hidden")
    see = lambda text: dict(zip(names, toxicity.text_features(text, lexicon), strict=True))
    assert see("you are an idiot")["near you"] > 0 == see("an idiot, they say")["near you"]
    assert see("das achlichste")["strongest"] == 5.0
    assert see("an 1d10t and an id!ot")["hidden"] == 2.0
    for text in ("1diot", "you $tupid!", "an id*ot", "(*diot)", "1d**t"):
        assert see(text)["hidden"] >= 1.0 and see(text)["disguised"] > 0, text
    for text in ("$price 5th 1st", "**bold** *item", "id*om", "1diom", "plain idiot"):
        assert see(text)["hidden"] == 0.0, text
    assert see("$price 5th *item")["disguised"] == 0.0
    assert see(None) == see("") and not any(see("").values())


def test_held_out_documents_are_scored_well(spark):
    tables = data_dir("sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = toxicity.scored_toxicity(spark, tables).join(labels, "doc_id", "left").toPandas()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert rows["score"].between(0, 1).all()
    unseen = rows[rows["held_out"] & rows["toxic"].notna()]
    assert auc(unseen["score"].to_numpy(), unseen["toxic"].to_numpy()) > 0.95
    assert unseen[unseen["toxic"] == 1]["predicted"].mean() > 0.85
    assert unseen[unseen["toxic"] == 0]["predicted"].mean() < 0.01


def test_odd_rows(spark):
    docs = documents(spark, ["you idiot", "fine", "fine", None, "", "x " * 100_000]).selectExpr("*", "1 AS features", "2 AS row")
    few = spark.createDataFrame([(0, 1, 1), (1, 1, 0), (2, 1, None)], LABELS)
    for labels in (few, few.limit(0)):
        model = toxicity.fit_toxicity(docs, labels, F.lit(True))
        scored = model.score(docs)
        assert scored.columns == [*docs.columns, "toxicity"]
        assert all(0 <= r["toxicity"] <= 1 for r in scored.collect())
        assert model.score(docs.limit(0)).collect() == []


def test_stars_hide_letters_but_not_whole_words():
    lexicon = {"idiot$": 4.0, "achli": 5.0} | {f"{a}{b}{c}x$": 4.0 for a in "abcdefghijklm" for b in "abcdefghijklm" for c in "nopqrstuvwxyz"}
    hidden = lambda text: toxicity.text_features(text, lexicon)[-1]
    assert hidden("****hello") == hidden("***") == hidden("i***t") == hidden("**bold**") == 0
    assert hidden("id*ot") == hidden("**id*ot**") == 1
    began = time.perf_counter()
    assert hidden(" ".join(f"****x{i} a*b*{i}c" for i in range(7_000))) == 0
    assert hidden("a*b" * 30_000) == 0
    assert time.perf_counter() - began < 1


def test_a_column_named_toxicity_is_replaced(spark):
    docs = documents(spark, ["fine"]).selectExpr("text", "'old' AS toxicity")
    assert toxicity.ToxicityModel({}, 0.25).score(docs).collect() == [("fine", 0.25)]
