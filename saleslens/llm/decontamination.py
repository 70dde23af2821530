"""Finding benchmark passages in a corpus with suffix arrays, and removing affected documents.

The corpus is cut into shards of about two million characters. In each shard the word positions
are sorted by the words that follow them, which is a suffix array. The suffixes of all benchmark
items are then looked up by binary search, all at once. Positions whose next words include one
that no benchmark item has can't begin a match, so they are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.words import ALPHANUMERIC, WordHasher, long_ngrams, mixed, text_chunks
from saleslens.sources.tables import read_table

MATCHES = "struct<n_words:bigint,longest:bigint,spans:array<struct<first:int,last:int>>,items:array<string>>"
SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32())])
ARROW_MATCHES = pa.struct(
    [("n_words", pa.int64()), ("longest", pa.int64()), ("spans", pa.list_(SPAN)), ("items", pa.list_(pa.string()))]
)


class TestSuffixes:
    """The windows of a block of benchmark items: ``window`` words each, or a shorter item whole.

    Everything is held in arrays, about 100 bytes per word of the items, so that tasks can be sent a
    large benchmark.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.names = [name for name, _ in items]
        self.hashes, self.bounds = WordHasher(ALPHANUMERIC)([text for _, text in items])
        self.vocabulary, ids = np.unique(self.hashes, return_inverse=True)
        sizes = np.diff(self.bounds)
        counts = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
        item = np.repeat(np.arange(len(items), dtype=np.int32), counts)
        starts = np.arange(len(item)) + (self.bounds[:-1] - np.cumsum(counts) + counts)[item]
        ids = np.append(ids.astype(np.int32), np.full(window, -1, dtype=np.int32))
        windows = np.empty((len(starts), window), dtype=np.int32)
        for k in range(window):
            windows[:, k] = np.where(starts + k < self.bounds[1:][item], ids[starts + k], -1)
        order = np.lexsort(windows.T[::-1])
        windows, item = windows[order], item[order]
        new = np.ones(len(windows), dtype=bool)
        new[1:] = (windows[1:] != windows[:-1]).any(axis=1)
        self.words = windows[new]
        self.lengths = (self.words >= 0).sum(axis=1)
        # The items that have each window, one after the other.
        self.owner_cuts, self.owners = np.append(np.flatnonzero(new), len(item)), item

    def __len__(self) -> int:
        return len(self.words)

    def items_with(self, rows: np.ndarray) -> np.ndarray:
        """The numbers of all items that have any of the windows."""
        parts = [self.owners[self.owner_cuts[row] : self.owner_cuts[row + 1]] for row in np.unique(rows).tolist()]
        return np.unique(np.concatenate(parts)) if parts else self.owners[:0]

    def find(self, hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows occur in a shard: word positions, and the window found at each."""
        none = np.empty(0, dtype=np.int64)
        if not len(self) or not len(hashes):
            return none, none
        window, shortest = self.words.shape[1], int(self.lengths.min())
        places = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[places] == hashes
        ids = np.concatenate([np.where(known, places, -2), np.full(window, -2)])
        texts = np.concatenate([text_of, np.full(window, -1)])
        at = np.flatnonzero(known)
        for k in range(1, shortest):
            at = at[(ids[at + k] >= 0) & (texts[at + k] == texts[at])]
        if not len(at):
            return none, none
        ahead = at[:, None] + np.arange(window)
        suffixes = np.where(texts[ahead] == texts[at][:, None], ids[ahead], -2)
        order = np.lexsort(suffixes.T[::-1])
        at, suffixes = at[order], suffixes[order]
        lo, hi = self._search(suffixes, upper=False), self._search(suffixes, upper=True)
        counts = hi - lo
        rows = np.repeat(np.arange(len(lo)), counts)
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return at[lo[rows] + steps], rows

    def longest(self, at: np.ndarray, rows: np.ndarray, hashes: np.ndarray, text_of: np.ndarray) -> dict[int, int]:
        """The most words in a row that each text shares with a single item.

        Takes what ``find`` returns. A longer match than a window shows as windows found at one word
        after the other. How much of such a run a single item has is found by halving.
        """
        window = self.words.shape[1]
        longest: dict[int, int] = {}
        for text, length in zip(text_of[at].tolist(), self.lengths[rows].tolist(), strict=True):
            longest[text] = max(longest.get(text, 0), length)
        whole = self.lengths[rows] == window
        at, rows = at[whole], rows[whole]
        order = np.argsort(at, kind="stable")
        at, rows = at[order], rows[order]
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(text_of[at]) != 0)) + 1
        for lo, hi in zip([0, *breaks.tolist()], [*breaks.tolist(), len(at)], strict=True):
            if lo == hi:
                continue
            text, run = int(text_of[at[lo]]), hashes[at[lo] : at[hi - 1] + window]
            if len(run) > longest[text]:
                longest[text] = self._most_shared(run, self.items_with(rows[lo:hi]), longest[text])
        return longest

    def _most_shared(self, run: np.ndarray, items: np.ndarray, known: int) -> int:
        """The most consecutive words of ``run`` that one of the items has, at least ``known``."""
        parts = []
        for i in items.tolist():
            # A word of its own after each item keeps matches within it.
            parts += [self.hashes[self.bounds[i] : self.bounds[i + 1]], mixed(np.array([i], dtype=np.uint64))]
        known_words = np.concatenate(parts)
        longest_item = int(np.diff(self.bounds)[items].max())

        def shared(n: int) -> bool:
            return bool(np.isin(long_ngrams(run, n), long_ngrams(known_words, n)).any())

        least, most = known, min(len(run), longest_item)
        middle = most  # Mostly one item has the whole run.
        while least < most:
            least, most = (middle, most) if shared(middle) else (least, middle - 1)
            middle = (least + most + 1) // 2
        return least

    def _search(self, suffixes: np.ndarray, upper: bool) -> np.ndarray:
        """For each window, the first suffix not below it, or with ``upper`` the first above it."""
        lo, hi = np.zeros(len(self.words), dtype=np.int64), np.full(len(self.words), len(suffixes))
        while (open_ := lo < hi).any():
            mid = (lo + hi) // 2
            there = suffixes[np.minimum(mid, len(suffixes) - 1)]
            differs = (there != self.words) & (self.words >= 0)
            column = differs.argmax(axis=1)[:, None]
            a, b = np.take_along_axis(there, column, 1)[:, 0], np.take_along_axis(self.words, column, 1)[:, 0]
            right = open_ & np.where(differs.any(axis=1), a < b, upper)
            lo, hi = np.where(right, mid + 1, lo), np.where(open_ & ~right, mid, hi)
        return lo


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that overlap. Both ends are inclusive."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _mark(batches: Iterator[pa.RecordBatch], sent: Broadcast, keep_text: bool) -> Iterator[pa.RecordBatch]:
    tests, hasher = sent.value, WordHasher(ALPHANUMERIC)
    for batch in batches:
        texts, earlier = batch["text"].to_pylist(), batch["matches"].to_pylist()
        found = []
        for start, stop in text_chunks(texts):
            hashes, bounds = hasher(texts[start:stop])
            text_of = np.repeat(np.arange(stop - start), np.diff(bounds))
            at, rows = tests.find(hashes, text_of)
            longest = tests.longest(at, rows, hashes, text_of)
            spans: dict[int, list[tuple[int, int]]] = {}
            found_in: dict[int, list[int]] = {}
            for text, first, row in zip(text_of[at].tolist(), (at - bounds[text_of[at]]).tolist(), rows.tolist(), strict=True):
                spans.setdefault(text, []).append((first, first + int(tests.lengths[row]) - 1))
                found_in.setdefault(text, []).append(row)
            items = {text: {tests.names[i] for i in tests.items_with(np.array(rows))} - {None} for text, rows in found_in.items()}
            for i, n in enumerate(np.diff(bounds).tolist()):
                old = earlier[start + i] or {"longest": 0, "spans": [], "items": []}
                both = merged([*((s["first"], s["last"]) for s in old["spans"]), *spans.get(i, [])])
                found.append(
                    {
                        "n_words": n,
                        "longest": max(old["longest"], longest.get(i, 0)),
                        "spans": [{"first": first, "last": last} for first, last in both],
                        "items": sorted({*old["items"], *items.get(i, ())}),
                    }
                )
        text = batch["text"] if keep_text else pa.nulls(len(batch), batch["text"].type)
        matches = pa.array(found, type=ARROW_MATCHES)
        yield pa.RecordBatch.from_arrays([text, batch["row"], matches], names=["text", "row", "matches"])


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, keep_text: bool = True, block_chars: int = 20_000_000
) -> DataFrame:
    """Add ``matches`` to documents: their number of words, the length of the longest verbatim match
    with a single benchmark item, the spans of words that repeat items, and the ids of those items.

    A match is ``window`` consecutive words of an item, or a whole item that is shorter. Matches
    that overlap are joined in ``spans``, also those of different items; a span has the positions
    of its first and last word. Words are runs of digits, letters and non-ASCII characters, without
    regard to ASCII case. With ``keep_text`` off the text comes back null, which saves its way
    back from the tasks.

    The benchmark is sent to the tasks in blocks of about ``block_chars`` characters; a larger
    one takes further passes over the rows. Null and empty texts have no words. Items without
    words match nothing. Items with a null id mark spans but are not listed. All other columns
    pass through, except that an existing ``matches`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + int(total) // block_chars
    others = [F.col(c) for c in docs.columns if c not in ("text", "matches")]
    marked = docs.select("text", F.struct(*(others or [F.lit(0)])).alias("row"), F.lit(None).cast(MATCHES).alias("matches"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(TestSuffixes([tuple(r) for r in part.collect()], window))
        mark = partial(_mark, sent=sent, keep_text=keep_text or block < blocks - 1)
        marked = marked.mapInArrow(mark, marked.schema)
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "matches"]
    return marked.select(*columns, "matches")


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Remove the documents that hold a passage of the benchmark; the others stay as they are."""
    return find_benchmark_passages(docs, benchmark, window).where(F.size("matches.spans") == 0).drop("matches")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat benchmark passages, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), keep_text=False)
    lengths = F.transform("matches.spans", lambda span: (span["last"] - span["first"] + 1).cast("bigint"))
    hit = F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, length: total + length)
    return found.select(
        "doc_id",
        F.col("matches.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("matches.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.col("matches.longest").alias("longest_match"),
    )
