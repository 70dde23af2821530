"""Token counts that follow edits without encoding whole documents again.

A document's text is cut into runs of whole pre-tokens, which are the leaves of a segment tree.
Every node keeps the characters and tokens below it. An edit finds its leaves by character offset,
encodes only those again, with the neighbours that the cut depends on, and updates the sums on the
way to the root, where the total stands.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TREE = "struct<chars:array<int>,tokens:array<int>>"
UPDATED = "struct<text:string,chars:array<int>,tokens:array<int>,encoded_chars:int>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Between a character and a single space before another one, every pre-token ends. Text on either
# side is encoded the same with or without the other.
CUT = re.compile(r"(?<=\S) (?=\S)")
LEAF_CHARS = 400

Counter = Callable[[str], int]


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer's rank file (one base64 token and its rank per line) for all tasks."""
    with open(path, "rb") as lines:
        return spark.sparkContext.broadcast({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


def token_counter(ranks: dict[bytes, int]) -> Counter:
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def cut(text: str, size: int = LEAF_CHARS) -> list[str]:
    """Cut a text at the first place after every ``size`` characters where pre-tokens end."""
    parts, start = [], 0
    while found := CUT.search(text, start + size):
        parts.append(text[start : found.start()])
        start = found.start()
    return [*parts, text[start:]]


class TokenTree:
    """A segment tree over a text's leaves: node i sums nodes 2i and 2i + 1, leaves come last."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @staticmethod
    def build(text: str, count: Counter) -> TokenTree:
        return TokenTree.of_leaves([(len(part), count(part)) for part in cut(text)])

    @staticmethod
    def of_leaves(leaves: list[tuple[int, int]]) -> TokenTree:
        """A tree over leaves of (characters, tokens), padded with empty ones to a power of two."""
        width = 1 << (len(leaves) - 1).bit_length()
        sums = np.zeros((2, 2 * width), dtype=np.int32)
        sums[:, width : width + len(leaves)] = np.array(leaves).T
        while width > 1:
            width //= 2
            sums[:, width : 2 * width] = sums[:, 2 * width : 4 * width : 2] + sums[:, 2 * width + 1 : 4 * width : 2]
        return TokenTree(*sums)

    def find(self, offset: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; the last one at the end."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if offset >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def set(self, leaf: int, part: str, count: Counter) -> None:
        node = leaf + self.leaves
        for sums, value in ((self.chars, len(part)), (self.tokens, count(part) if part else 0)):
            change, i = value - sums[node], node
            while i:
                sums[i] += change
                i //= 2

    def grow(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Put more leaves in the place of some. The others keep their counts; none is encoded."""
        old = list(zip(self.chars[self.leaves :].tolist(), self.tokens[self.leaves :].tolist(), strict=True))
        kept = [leaf for leaf in old[:first] if leaf[0]], [leaf for leaf in old[last + 1 :] if leaf[0]]
        grown = TokenTree.of_leaves([*kept[0], *leaves, *kept[1]])
        self.chars, self.tokens, self.leaves = grown.chars, grown.tokens, grown.leaves

    def replace(self, text: str, start: int, stop: int, new: str, count: Counter) -> tuple[str, int]:
        """Replace a span of ``text``; returns the new text and how much of it was encoded."""
        first, at = self.find(start)
        last, end = self.find(max(stop - 1, start))
        end += int(self.chars[last + self.leaves])
        while True:
            region = text[at:start] + new + text[stop:end]
            if at and not (region[:1] == " " and region[1:2].strip()):
                first, at = self.find(at - 1)
            elif end < len(text) and not region[-1:].strip():
                last, begin = self.find(end)
                end = begin + int(self.chars[last + self.leaves])
            else:
                break
        slots, parts = last - first + 1, cut(region)
        if len(parts) > slots:
            self.grow(first, last, [(len(part), count(part)) for part in parts])
            return text[:at] + region + text[end:], len(region)
        for i in range(slots):
            self.set(first + i, parts[i] if i < len(parts) else "", count)
        return text[:at] + region + text[end:], len(region)


def token_tree(ranks: Broadcast) -> Column:
    """The token tree of the column ``text``; its total is ``tokens[1]``. Null is an empty text."""

    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = token_counter(ranks.value)
        for texts in batches:
            trees = [TokenTree.build(text or "", count) for text in texts]
            yield pd.DataFrame({"chars": [t.chars.tolist() for t in trees], "tokens": [t.tokens.tolist() for t in trees]})

    build.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(build, TREE).asNondeterministic()("text")


def apply_edits(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Apply each document's edits to its text and token tree.

    Takes ``text``, ``token_tree`` (see :func:`token_tree`) and ``edits``, a list of
    (start, stop, new) in code points of the text as it was. Returns all columns with text and
    tree updated, ``edits`` dropped, and ``encoded_chars``: how many characters were encoded.

    Edits are applied from the last to the first. Offsets beyond the text mean its end, one that
    reaches into a later edit stops there, and a null ``new`` deletes. Null edits, and
    edits without both offsets, change nothing. An existing ``encoded_chars`` is replaced.
    """
    docs = docs.drop("encoded_chars")

    def update(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        count = token_counter(ranks.value)
        for texts, trees, edits in batches:
            rows = []
            for text, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], edits, strict=True):
                text, encoded = text or "", 0
                tree = TokenTree(np.array(chars, dtype=np.int32), np.array(tokens, dtype=np.int32))
                limit = len(text)
                for edit in sorted(changes, key=lambda e: (e["start"], e["stop"]), reverse=True):
                    start = min(max(int(edit["start"]), 0), limit)
                    stop = min(max(int(edit["stop"]), start), limit)
                    text, size = tree.replace(text, start, stop, edit["new"] or "", count)
                    limit, encoded = start, encoded + size
                rows.append((text, tree.chars.tolist(), tree.tokens.tolist(), encoded))
            yield pd.DataFrame(rows, columns=["text", "chars", "tokens", "encoded_chars"])

    update.__annotations__ = {
        "batches": Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]],
        "return": Iterator[pd.DataFrame],
    }
    whole = F.filter("edits", lambda edit: edit["start"].isNotNull() & edit["stop"].isNotNull())
    wanted = F.coalesce(whole, F.array().cast("array<struct<start:int,stop:int,new:string>>"))
    done = F.pandas_udf(update, UPDATED).asNondeterministic()("text", "token_tree", wanted)
    others = [c for c in docs.columns if c not in ("text", "token_tree", "edits")]
    updated = docs.select(F.struct(*(others or [F.lit(0)])).alias("row"), done.alias("done"))
    made = {"text": F.col("done.text"), "token_tree": F.struct("done.chars", "done.tokens")}
    columns = [(made[c] if c in made else F.col("row")[c]).alias(c) for c in docs.columns if c != "edits"]
    return updated.select(*columns, F.col("done.encoded_chars").alias("encoded_chars"))
