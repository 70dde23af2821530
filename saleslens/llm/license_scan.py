"""Finding license wording in texts by an exact set-similarity join with known wordings.

A *block* of a text is a number of consecutive words, as many as a wording has and some room. It
matches the wording if it contains enough of its distinct words. To find all such blocks without
comparing each, the words of all wordings are ordered from rare to common over the whole corpus:

- Prefix filter: a matching block has one of a wording's rarest words, as many as it may lack plus
  one. Text far from these is never looked at.
- Length filter: a text with fewer words than a match needs can't have one.
- Positional filter: around a rare word there must stand enough other words of the wording.

What is left is counted exactly. The wordings are few and short, so every task gets all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.words import ALPHANUMERIC, WordHasher, text_chunks
from saleslens.sources.tables import read_table

# Phrases that name a license for certain; their words must stand in a row.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Usual wordings of public licenses. Short ones must be there whole, in any order.
WORDINGS = (
    ("mit", "under MIT license"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the software without restriction",
    ),
    ("apache-2", "Apache License 2 0"),
    ("gpl-2", "GNU General Public License version 2"),
    ("gpl-3", "GNU General Public License version 3"),
    ("lgpl-2", "GNU Lesser General Public License version 2"),
    ("lgpl-3", "GNU Lesser General Public License version 3"),
    ("agpl-3", "GNU Affero General Public License version 3"),
    ("mpl-2", "Mozilla Public License version 2"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "CC BY 4 0"),
    ("cc-by-sa", "CC BY SA 4 0"),
    ("cc-by-nd", "CC BY ND 4 0"),
    ("cc-by-nc", "CC BY NC 4 0"),
    ("cc-by-nc-sa", "CC BY NC SA 4 0"),
    ("cc-by-nc-nd", "CC BY NC ND 4 0"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-sa", "Creative Commons Attribution ShareAlike License"),
    ("cc-by-nc", "Creative Commons Attribution NonCommercial License"),
    ("cc-by-nc-sa", "Creative Commons Attribution NonCommercial ShareAlike License"),
)

MATCH = pa.struct(
    [("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("containment", pa.float64())]
)
FOUND = {
    "n_words": pa.int64(),
    "n_phrases": pa.int64(),
    "first_phrase": pa.int64(),
    "last_phrase": pa.int64(),
    "phrase_labels": pa.list_(pa.string()),
    "labels": pa.list_(pa.string()),
    "score": pa.float64(),
    "matches": pa.list_(MATCH),
}
FOUND_TYPE = (
    "struct<n_words:bigint,n_phrases:bigint,first_phrase:bigint,last_phrase:bigint,phrase_labels:array<string>,"
    "labels:array<string>,score:double,"
    "matches:array<struct<label:string,first:bigint,last:bigint,containment:double>>>"
)


@dataclass
class Wording:
    """A wording as word hashes. ``needed`` of its distinct words must stand within ``reach`` words."""

    label: str
    words: np.ndarray
    needed: int
    reach: int
    in_row: bool

    @property
    def distinct(self) -> np.ndarray:
        return np.unique(self.words)


def hashed_wordings(
    phrases: Iterable[tuple[str, str]], wordings: Iterable[tuple[str, str]], threshold: float
) -> list[Wording]:
    """Phrases fill a block of their own length; other wordings get some room for words in between."""
    out, hasher = [], WordHasher(ALPHANUMERIC)
    for in_row, pairs in ((True, phrases), (False, wordings)):
        for label, text in pairs:
            words, _ = hasher([text])
            if not len(words):
                raise ValueError(f"the wording for {label!r} has no words")
            distinct = len(np.unique(words))
            needed = distinct if in_row else math.ceil(threshold * distinct)
            reach = len(words) if in_row else len(words) + max(4, len(words) // 4)
            out.append(Wording(label, words, needed, reach, in_row))
    return out


def _count_words(texts: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    hasher, counts = WordHasher(ALPHANUMERIC), np.zeros(len(vocabulary) + 1, dtype=np.int64)
    for batch in texts:
        column = batch["text"].to_pylist()
        for start, stop in text_chunks(column):
            counts += np.bincount(placed(hasher(column[start:stop])[0], vocabulary), minlength=len(counts))
    yield pa.RecordBatch.from_arrays([pa.array(range(len(vocabulary))), pa.array(counts[:-1])], names=["word", "n"])


def placed(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted vocabulary, or its length for words that are not in it."""
    place = np.searchsorted(vocabulary, words)
    return np.where(np.append(vocabulary, np.uint64(0))[place] == words, place, len(vocabulary))


class Scanner:
    """Finds the blocks of texts that match any of the wordings.

    ``counts`` says how often each word of the sorted ``vocabulary`` occurs in the corpus. It decides
    which words are looked for first and changes no result.
    """

    def __init__(self, wordings: list[Wording], vocabulary: np.ndarray, counts: np.ndarray):
        self.wordings, self.vocabulary, self.hasher = wordings, vocabulary, WordHasher(ALPHANUMERIC)
        self.has = np.zeros((len(wordings), len(vocabulary)), dtype=bool)
        self.rare = np.zeros_like(self.has)
        for i, wording in enumerate(wordings):
            places = np.searchsorted(vocabulary, wording.distinct)
            self.has[i, places] = True
            by_frequency = places[np.lexsort((places, counts[places]))]
            self.rare[i, by_frequency[: len(places) - wording.needed + 1]] = True
        # A wording gives way where one with all its words and more is found in the same place.
        self.wider = [
            [j for j, other in enumerate(self.has) if (mine & ~other).sum() == 0 and other.sum() > mine.sum()]
            for mine in self.has
        ]

    def near_rare(self, i: int, at: np.ndarray, word: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The hits of a wording from which a match could be made: the three filters."""
        wording, rare = self.wordings[i], self.rare[i][word]
        if not rare.any():
            return np.zeros(0, dtype=np.int64)
        mine = np.flatnonzero(self.has[i][word])
        places = at[mine]
        seeds = at[rare & (lengths >= wording.needed)]
        around = np.searchsorted(places, seeds + wording.reach) - np.searchsorted(places, seeds - wording.reach, "right")
        seeds = seeds[around >= wording.needed]
        if not len(seeds):
            return seeds
        after = np.searchsorted(seeds, places)
        before = seeds[np.maximum(after - 1, 0)]
        after = seeds[np.minimum(after, len(seeds) - 1)]
        return mine[np.minimum(np.abs(places - before), np.abs(places - after)) < wording.reach]

    def blocks(self, i: int, at: np.ndarray, word: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where matching blocks start, their last word that counts, and how many words they have.

        A word counts in all blocks that start after its last occurrence and reach it, so the
        number of distinct words in a block is that of such ranges around its start.
        """
        wording = self.wordings[i]
        order = np.lexsort((at, word))
        earlier = np.full(len(at), -1)
        same = word[order[1:]] == word[order[:-1]]
        earlier[order[1:][same]] = at[order[:-1][same]]
        opens = np.sort(np.maximum(np.maximum(earlier + 1, at - wording.reach + 1), begins))
        # Moving a block on to its next word loses none, so only these starts are looked at.
        starts = np.unique(at)
        found = np.searchsorted(opens, starts, "right") - np.searchsorted(at, starts, "left")
        good = found >= wording.needed
        starts, found = starts[good], found[good]
        ends = begins[np.searchsorted(at, starts)]
        last = np.searchsorted(at, starts + wording.reach) - 1
        # The next text's words don't belong to the block.
        last = np.minimum(last, np.searchsorted(begins, ends, "right") - 1)
        return starts, at[last], found

    def in_row(self, i: int, words: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Of blocks that have all words of a phrase, those that have them in a row."""
        phrase = self.wordings[i].words
        starts = starts[starts + len(phrase) <= bounds[np.searchsorted(bounds, starts, "right")]]
        return starts[(words[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)]

    def scan(self, texts: list[str | None]) -> list[dict]:
        words, bounds = self.hasher(texts)
        lengths = np.diff(bounds)
        word = placed(words, self.vocabulary)
        at = np.flatnonzero(word < len(self.vocabulary))
        word, text_of = word[at], np.searchsorted(bounds, at, "right") - 1
        phrases: dict[int, list[tuple[int, str]]] = {}
        spans: dict[int, tuple[np.ndarray, ...]] = {}
        for i, wording in enumerate(self.wordings):
            hits = self.near_rare(i, at, word, lengths[text_of])
            if not len(hits):
                continue
            starts, lasts, found = self.blocks(i, at[hits], word[hits], bounds[text_of[hits]])
            if wording.in_row:
                for start in self.in_row(i, words, bounds, starts).tolist():
                    phrases.setdefault(int(np.searchsorted(bounds, start, "right")) - 1, []).append((start, wording.label))
            elif len(starts):
                spans[i] = joined(starts, lasts, found)
        matches: dict[int, list[dict]] = {}
        for i, (firsts, lasts, found) in spans.items():
            keep = np.ones(len(firsts), dtype=bool)
            for j in self.wider[i]:
                if j in spans:
                    place = np.minimum(np.searchsorted(spans[j][1], firsts), len(spans[j][1]) - 1)
                    keep &= (spans[j][0][place] > lasts) | (spans[j][1][place] < firsts)
            distinct = int(self.has[i].sum())
            for first, last, n in zip(firsts[keep].tolist(), lasts[keep].tolist(), found[keep].tolist(), strict=True):
                text = int(np.searchsorted(bounds, first, "right")) - 1
                begin = int(bounds[text])
                match = {"label": self.wordings[i].label, "first": first - begin, "last": last - begin}
                matches.setdefault(text, []).append(match | {"containment": n / distinct})
        return [
            summary(n, sorted(phrases.get(i, [])), int(bounds[i]), matches.get(i, []))
            for i, n in enumerate(lengths.tolist())
        ]


def joined(starts: np.ndarray, lasts: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join blocks that overlap. Both ends are inclusive; the best count stays."""
    new = np.append(True, starts[1:] > np.maximum.accumulate(lasts)[:-1])
    first = np.flatnonzero(new)
    return starts[first], np.maximum.reduceat(lasts, first), np.maximum.reduceat(found, first)


def summary(n_words: int, phrases: list[tuple[int, str]], begin: int, matches: list[dict]) -> dict:
    certain = {label for _, label in phrases}
    return {
        "n_words": n_words,
        "n_phrases": len(phrases),
        "first_phrase": phrases[0][0] - begin if phrases else None,
        "last_phrase": phrases[-1][0] - begin if phrases else None,
        "phrase_labels": sorted(certain),
        "labels": sorted(certain | {m["label"] for m in matches}),
        "score": 1.0 if phrases else max((m["containment"] for m in matches), default=0.0),
        "matches": sorted(matches, key=lambda m: (m["first"], m["last"], m["label"])),
    }


def _found(scanner: Scanner) -> Column:
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            rows = [row for start, stop in text_chunks(texts) for row in scanner.scan(texts[start:stop])]
            columns = [pa.array([row[name] for row in rows], kind) for name, kind in FOUND.items()]
            yield pa.StructArray.from_arrays(columns, names=list(FOUND))

    scan.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scan, FOUND_TYPE)("text")


def find_licenses(
    docs: DataFrame,
    phrases: Iterable[tuple[str, str]] = PHRASES,
    wordings: Iterable[tuple[str, str]] = WORDINGS,
    threshold: float = 0.9,
) -> DataFrame:
    """Add ``licenses`` to rows with a ``text``: which licenses its wording names, and where.

    ``phrases`` and ``wordings`` are (label, text) pairs. A phrase counts wherever its words stand in a
    row. A wording counts where a block of about its length has ``threshold`` of its distinct words,
    so up to nine words must all be there. It doesn't count where a longer wording with all its words
    is found too. Words are runs of digits, letters and non-ASCII characters, without regard to ASCII
    case.

    ``licenses`` holds n_words, n_phrases, first_phrase and last_phrase (word positions from 0, null
    without phrases), phrase_labels, labels (both kinds), the score (the highest containment, 0
    without matches), and the matches with their label, first and last word and containment.

    A null or empty text has no words and no licenses. Repeated rows each get the same result. An
    existing column ``licenses`` is replaced; all rows and other columns are kept.
    """
    known = hashed_wordings(phrases, wordings, threshold)
    vocabulary = np.unique(np.concatenate([wording.words for wording in known]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_words(batches, vocabulary)

    counted = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(vocabulary), dtype=np.int64)
    # One row per word of the wordings, whatever the size of the corpus.
    for word, n in counted.collect():
        counts[word] = n
    return docs.withColumn("licenses", _found(Scanner(known, vocabulary, counts)))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, where certain license phrases stand, and all licenses it names."""
    found = find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.col("licenses.n_phrases").alias("n_base"),
        F.col("licenses.first_phrase").alias("first_word"),
        F.col("licenses.last_phrase").alias("last_word"),
        F.array_join("licenses.phrase_labels", ",").alias("base_labels"),
        F.array_join("licenses.labels", ",").alias("labels"),
        F.col("licenses.score").alias("score"),
    )
