"""Toxicity from gradient-boosted trees over dense features, with isotonic calibration.

The main features are densities of a lexicon: a few insults given here, and the word stems that
mark toxic documents in the labelled data, which also covers other languages. Others measure how
close such words stand to a second-person pronoun, and how much a text shouts or disguises words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.storage import stored
from saleslens.llm.training import fold, training_rows
from saleslens.sources.tables import read_table

INSULTS = "clown disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid trash ugly vermin worthless".split()
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine tu te toi ton ta vous votre tú ti usted tus".split())
WORD = re.compile(r"[^\W\d_]+")
DISGUISE = re.compile(r"[*@$!013457]+(?=[^\W\d_])")
# A word once its signs are letters again; a star stands for any one letter. Several stars at an end
# are decoration.
STARRED = re.compile(r"(?:[^\W\d_]|\*)+")
DECORATION = re.compile(r"^\*{2,}|(?<!\*)\*{2,}$")
SPACE = re.compile(r"\s")
PLAIN = str.maketrans("@$!013457", "asioieast")
STEMS = range(4, 9)
NEAR = 4
THRESHOLD = 0.7


def stems(word: str) -> list[str]:
    """The entries under which a word may stand in the lexicon: itself, marked, and its stems."""
    return [word + "$", *(word[:n] for n in STEMS if n <= len(word))]


def next_letters(lexicon: dict[str, float]) -> dict[str, set[str]]:
    """The letters that follow each beginning of a lexicon entry."""
    following: dict[str, set[str]] = {}
    for entry in lexicon:
        for i, letter in enumerate(entry):
            following.setdefault(entry[:i], set()).add(letter)
    return following


def in_lexicon(word: str, lexicon: dict[str, float], following: dict[str, set[str]]) -> bool:
    """Whether a word, in which stars stand for any one letter, has an entry in the lexicon.

    At least half of the entry's letters must be there.
    """
    if "*" not in word:
        return any(s in lexicon for s in stems(word))
    starts, stars = {""}, 0
    for i, letter in enumerate(word, 1):
        stars += letter == "*"
        starts = {
            start + c
            for start in starts
            for c in following.get(start, ())
            if c == letter or (letter == "*" and c != "$")
        }
        if i in STEMS and 2 * stars <= i and any(start in lexicon for start in starts):
            return True
        if not starts:
            return False
    return 2 * stars <= len(word) and any(start + "$" in lexicon for start in starts)


def disguised_words(text: str) -> Iterator[tuple[str, int]]:
    """Each stretch without white space that has signs in place of letters, with how many count.

    Signs within a word do. If there are none, those at the start of a word may.
    """
    end = 0
    for match in DISGUISE.finditer(text):
        start = match.start()
        if start < end:
            continue
        while start and not text[start - 1].isspace():
            start -= 1
        after = SPACE.search(text, match.end())
        end = after.start() if after else len(text)
        signs = [m.start() for m in DISGUISE.finditer(text, start, end)]
        inner = sum(at > 0 and text[at - 1].isalpha() for at in signs)
        yield text[start:end], inner or -len(signs)


def text_features(
    text: str | None, lexicon: dict[str, float], following: dict[str, set[str]] | None = None
) -> list[float]:
    """Lexicon weight and hits per word, strongest hit, hits near "you", capitals, marks, disguise.

    A sign within a word is a disguise. One at its start may as well be a price or a list mark, so it
    counts only if the plain word is in the lexicon. ``following`` saves working out
    ``next_letters`` for every text.
    """
    text = text or ""
    lower = text.lower()
    words = WORD.findall(lower)
    n, size = max(len(words), 1), max(len(text), 1)
    weights = {w: best for w in set(words) if (best := max(map(lexicon.get, stems(w), [0.0] * 6), default=0.0)) > 0}
    hits = [i for i, w in enumerate(words) if w in weights] if weights else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    disguised = hidden = 0
    known: dict[str, bool] = {}
    for token, signs in disguised_words(lower):
        if token not in known:
            if following is None and "*" in token:
                following = next_letters(lexicon)
            # A closing "!" is more often a mark than a letter, so the word is tried without it too.
            forms = {token.translate(PLAIN), token.rstrip("!").translate(PLAIN)}
            starred = {DECORATION.sub("", w) for form in forms for w in STARRED.findall(form)}
            known[token] = any(in_lexicon(w, lexicon, following or {}) for w in starred)
        hidden += known[token] * abs(signs)
        disguised += abs(signs) if known[token] or signs > 0 else 0
    return [
        sum(weights[words[i]] for i in hits) / n,
        math.log1p(len(hits)),
        float(len(weights)),
        max(weights.values(), default=0.0),
        near / n,
        sum(map(str.isupper, text)) / size,
        (text.count("!") + text.count("?")) / size,
        disguised / n,
        float(hidden),
    ]


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"], strict=True):
            words = set(WORD.findall((text or "").lower()))
            (toxic if label else clean).update({s for w in words for s in stems(w)})
        rows = [(s, n, clean[s]) for s, n in toxic.items()] + [(s, 0, n) for s, n in clean.items() if s not in toxic]
        yield pd.DataFrame(rows, columns=["stem", "toxic", "clean"])


def learn_lexicon(rows: DataFrame, least: int = 4, most: int = 5000) -> dict[str, float]:
    """Word stems that mark toxic documents, with their log-odds, and the given insults.

    A stem counts if at least ``least`` toxic documents have it and it is far more frequent among
    them. The strongest ``most`` are kept.
    """
    toxic_docs, docs = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    counted = rows.select("text", "label").mapInPandas(_count_stems, "stem string, toxic long, clean long")
    totals = counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic_docs + 1)) - F.log((F.col("clean") + 0.5) / (docs - toxic_docs + 1))
    strong = totals.where(F.col("toxic") >= least).withColumn("odds", odds).where("odds > 3.5")
    top = strong.orderBy(F.desc("odds"), "stem").limit(most).collect()
    return {word + "$": 4.0 for word in INSULTS} | {r["stem"]: float(r["odds"]) for r in top}


@dataclass
class ToxicityModel:
    """A lexicon, the trees over its features and the calibration; without trees, a constant."""

    lexicon: dict[str, float]
    base: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity``, the probability from 0 to 1, to rows with a ``text``.

        A null text scores as an empty one. An existing ``toxicity`` is replaced; all rows and other
        columns are kept.
        """
        docs = docs.drop("toxicity")
        if self.trees is None:
            return docs.withColumn("toxicity", F.lit(self.base))
        row = docs.select(F.struct("*").alias("row"), _features(self.lexicon).alias("features"))
        scored = self.calibration.transform(self.trees.transform(row))
        # Calibration makes steps; a trace of the raw probability keeps the order within a step.
        raw = F.get(_to_array("probability"), 1)
        toxicity = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.999 * F.col("calibrated") + 0.001 * raw))
        return scored.select("row.*", toxicity.alias("toxicity"))


def _to_array(column: str) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(column))


def _features(lexicon: dict[str, float]) -> Column:
    def features(texts: pd.Series) -> pd.Series:
        following = next_letters(lexicon)
        return pd.Series([text_features(text, lexicon, following) for text in texts])

    features.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return array_to_vector(F.pandas_udf(features, "array<double>").asNondeterministic()("text"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, max_rows: int = 20_000) -> ToxicityModel:
    """Fit the model to at most about ``max_rows`` labelled documents for which ``learn`` holds.

    Half of them teach the lexicon, a third the trees and the rest the calibration, so that no
    step is judged by rows it has learned from.
    """
    rows = stored(training_rows(docs, labels, "toxic", learn, max_rows), "toxicity-training")
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(6))
    lexicon = learn_lexicon(rows.where(part < 3))
    ready = stored(rows.where(part >= 3).select("label", part.alias("part"), _features(lexicon).alias("features")), "toxicity-features")
    ones, total = ready.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    model = ToxicityModel(lexicon, (ones + 1) / (total + 2))
    if ready.where("part < 5").select("label").distinct().count() < 2 or ready.where("part = 5").limit(1).count() == 0:
        return model
    boosted = GBTClassifier(labelCol="label", maxDepth=3, maxIter=15, stepSize=0.3, maxBins=64, minInstancesPerNode=5, seed=1)
    model.trees = boosted.fit(ready.where("part < 5"))
    isotonic = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="label", predictionCol="calibrated")
    model.calibration = isotonic.fit(model.trees.transform(ready.where("part = 5")))
    return model


def scored_toxicity(spark: SparkSession, tables_dir: str, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Every document's toxicity, from a model that never saw the labels of the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = fold(F.col("doc_id"), folds) == held_out
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), ~out)
    scored = model.score(docs).select("doc_id", out.alias("held_out"), F.col("toxicity").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
