"""Aligning the tokens of two tokenizers, with corpus-wide counts from inverted pair bitmaps.

Both tokenizers cut the same bytes. Two tokens are *linked* if their byte ranges overlap. To count
how often each pair of token ids is linked, documents are numbered within blocks. For every pair, a
block keeps a compressed bitmap of the documents that have it, and more bitmaps for how often:
plane k holds the documents whose number of links has bit k set. Documents are counted by OR-merging
the planes and links by weighing each plane's bits.

Counts are summed over the blocks. They then go back to each block along its postings, which say
which documents a pair's count belongs to. A pair that every document has is still only one row
per block, so frequent pairs need no care.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.storage import stored
from saleslens.llm.words import text_chunks
from saleslens.sources.tables import read_table

# A word has the white space before it. It starts with a space that follows no other white space.
WORD = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
BLOCK_CHARS = 4_000_000
BLOCK_DOCS = 65_536  # Positions within a block fit 16 bits.
PER_DOC = ("n_a", "n_b", "n_groups", "n_links")

BLOCKS = (
    "block bigint, doc_ids array<bigint>, groups array<string>, "
    + ", ".join(f"{name} array<bigint>" for name in PER_DOC)
    + ", pairs array<bigint>, docs array<bigint>, links array<bigint>, postings binary"
)
SCORES = f"doc_id bigint, {', '.join(f'{n} bigint' for n in PER_DOC)}, n_best bigint, count_sum bigint, groups_sha256 string"


@dataclass
class Vocabulary:
    """For each token id, its length in bytes, the bytes themselves, and the id as text."""

    tokens: list[bytes]

    def __post_init__(self):
        self.sizes = np.array([len(token) for token in self.tokens], dtype=np.int64)
        numbers = range(len(self.tokens))
        self.inner, self.last_a, self.last_b = (np.array([f"{i}{end}" for i in numbers], dtype=object) for end in ",|;")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves,
    the others take the letters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def byte_level(path: str):
    """A byte-level BPE tokenizer file, and its vocabulary."""
    from tokenizers import Tokenizer

    # Spark already keeps all cores busy.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    letters, tokens = byte_letters(), [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return tokenizer, Vocabulary(tokens)


@cache
def pieces(path: str):
    """A SentencePiece model file, and its vocabulary."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [
        bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]
    return model, Vocabulary(tokens)


def pair_code(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a << 32 | b


def encode(texts: list[str], path_a: str, path_b: str) -> list[tuple[list[int], list[int]] | None]:
    """The token ids of texts that begin with a space; None where a tokenizer doesn't keep the bytes."""
    (tokenizer, known_a), (model, known_b) = byte_level(path_a), pieces(path_b)
    ids_a = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    # The model puts a space before every text that isn't empty.
    ids_b = model.encode([text[1:] for text in texts], num_threads=1)
    out: list[tuple[list[int], list[int]] | None] = []
    for text, a, b in zip(texts, ids_a, ids_b, strict=True):
        both, data = (a, b or [model.piece_to_id("▁")]), text.encode()
        same = all(b"".join(map(v.tokens.__getitem__, ids)) == data for v, ids in zip((known_a, known_b), both, strict=True))
        out.append(both if same else None)
    return out


def encode_words(words: list[str], path_a: str, path_b: str, at_once: int = 500) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token ids of all words in a row by both tokenizers, and each word's bytes.

    Words are encoded many at a time, as one text. A word that a tokenizer changes has no tokens and
    -1 bytes.
    """
    texts: list[list[str]] = [[]]
    for word in words:
        texts[-1].append(word)
        # White space at the end would join with the next word's.
        if len(texts[-1]) >= at_once or word[-1].isspace():
            texts.append([])
    texts = [text for text in texts if text]
    ids: list[tuple[list[int], list[int]]] = []
    sizes: list[int] = []
    for text, found in zip(texts, encode(["".join(text) for text in texts], path_a, path_b), strict=True):
        each = [found] if found else encode(text, path_a, path_b)
        ids += [pair for pair in each if pair]
        sizes += [len(word.encode()) if found or pair else -1 for word, pair in zip(text, each * len(text) if found else each, strict=True)]
    flat = (np.fromiter(chain.from_iterable(pair[side] for pair in ids), dtype=np.int64) for side in (0, 1))
    return *flat, np.array(sizes, dtype=np.int64)


class Words:
    """Distinct words with their alignment: tokens, groups and links of each.

    No token of either tokenizer runs from a word into the space before the next, so the alignment of
    a text is that of its words in a row.
    """

    def __init__(self, path_a: str, path_b: str):
        self.paths, self.number = (path_a, path_b), {}
        self.groups: list[str] = []
        self.counts = np.zeros((3, 0), dtype=np.int64)
        self.whole = np.zeros(0, dtype=bool)
        self.links = np.zeros(0, dtype=np.int64)
        self.link_cuts = np.zeros(1, dtype=np.int64)

    def numbers(self, texts: list[str | None]) -> list[list[int]]:
        """The words of each text, as numbers. New ones are aligned first."""
        known, number = len(self.number), self.number
        out = [[number.setdefault(word, len(number)) for word in WORD.findall(" " + text)] if text else [] for text in texts]
        if len(number) > known:
            self.align(list(number)[known:])
        return out

    def align(self, words: list[str]) -> None:
        a, b = byte_level(self.paths[0])[1], pieces(self.paths[1])[1]
        ids_a, ids_b, sizes = encode_words(words, *self.paths)
        ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
        word_ends = np.cumsum(np.maximum(sizes, 0))
        cuts_a, cuts_b = (np.append(0, np.searchsorted(ends, word_ends, "right")) for ends in (ends_a, ends_b))
        # Every stretch between neighbouring ends lies in one token of each side: that is a link.
        ends = np.union1d(ends_a, ends_b)
        shared_a, shared_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        # A group's tokens are written side by side: a token comes after those of earlier groups.
        closed_a, closed_b = np.flatnonzero(shared_a) + 1, np.flatnonzero(shared_b) + 1
        group_a, group_b = np.cumsum(shared_a) - shared_a, np.cumsum(shared_b) - shared_b
        written = np.empty(len(ids_a) + len(ids_b), dtype=object)
        written[np.arange(len(ids_a)) + np.append(0, closed_b)[group_a]] = np.where(shared_a, a.last_a[ids_a], a.inner[ids_a])
        written[np.arange(len(ids_b)) + closed_a[group_b]] = np.where(shared_b, b.last_b[ids_b], b.inner[ids_b])
        written, cuts = written.tolist(), (cuts_a + cuts_b).tolist()
        self.groups += ["".join(written[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        n_groups = np.diff(np.append(0, np.cumsum(shared_a))[cuts_a])
        self.counts = np.hstack([self.counts, [np.diff(cuts_a), np.diff(cuts_b), n_groups]])
        self.whole = np.append(self.whole, sizes >= 0)
        link_cuts = np.searchsorted(ends, word_ends, "right")
        self.link_cuts = np.append(self.link_cuts, self.link_cuts[-1] + link_cuts)
        pairs = pair_code(ids_a[np.searchsorted(ends_a, ends)], ids_b[np.searchsorted(ends_b, ends)])
        self.links = np.append(self.links, pairs)

    def links_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs linked in each of the words, and the place in ``words`` that each link belongs to."""
        n = np.diff(self.link_cuts)[words]
        place = np.repeat(np.arange(len(words)), n)
        return self.links[np.arange(len(place)) + (self.link_cuts[words] - np.cumsum(n) + n)[place]], place


class Postings:
    """Bitmaps of documents, one per pair and plane, each stored in the smaller of two forms.

    A sparse bitmap lists the positions of its bits, a dense one has a bit per document.
    """

    def __init__(self, pair: np.ndarray, plane: np.ndarray, n_bits: np.ndarray, sparse: np.ndarray, dense: np.ndarray):
        self.pair, self.plane, self.n_bits, self.sparse, self.dense = pair, plane, n_bits, sparse, dense

    @staticmethod
    def is_dense(n_bits: np.ndarray, n_docs: int) -> np.ndarray:
        return 16 * n_bits.astype(np.int64) > n_docs

    @classmethod
    def build(cls, pair: np.ndarray, doc: np.ndarray, count: np.ndarray, n_docs: int) -> Postings:
        """From how often each document has each pair (numbered), in order of pair and document."""
        columns = [], [], [], [], []
        for k in range(int(count.max(initial=0)).bit_length()):
            is_set = count >> k & 1 == 1
            has, first, n_bits = np.unique(pair[is_set], return_index=True, return_counts=True)
            docs, dense = doc[is_set], cls.is_dense(n_bits, n_docs)
            in_dense = np.repeat(dense, n_bits)
            rows = np.zeros((int(dense.sum()), n_docs), dtype=bool)
            rows[np.repeat(np.arange(len(rows)), n_bits[dense]), docs[in_dense]] = True
            parts = (has, np.full(len(has), k), n_bits, docs[~in_dense], np.packbits(rows, axis=1).ravel())
            for column, part in zip(columns, parts, strict=True):
                column.append(part)
        kinds = (np.uint32, np.uint8, np.uint32, np.uint16, np.uint8)
        return cls(*(np.concatenate([*column, np.zeros(0)]).astype(kind) for column, kind in zip(columns, kinds, strict=True)))

    def entries(self, n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pair, document and weight of every set bit."""
        dense = self.is_dense(self.n_bits, n_docs)
        rows = np.unpackbits(self.dense.reshape(int(dense.sum()), -1), axis=1, count=n_docs) if dense.any() else np.zeros((0, 1))
        row, dense_doc = np.nonzero(rows)
        bitmap = np.concatenate([np.repeat(np.flatnonzero(~dense), self.n_bits[~dense]), np.flatnonzero(dense)[row]])
        doc = np.concatenate([self.sparse, dense_doc]).astype(np.int64)
        return self.pair[bitmap].astype(np.int64), doc, np.int64(1) << self.plane[bitmap].astype(np.int64)

    def totals(self, n_pairs: int, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
        """Per pair, the documents in any of its planes, and its links."""
        pair, doc, _ = self.entries(n_docs)
        docs = np.bincount(np.unique(pair * n_docs + doc) // max(n_docs, 1), minlength=n_pairs)
        links = np.zeros(n_pairs, dtype=np.int64)
        np.add.at(links, self.pair, self.n_bits.astype(np.int64) << self.plane.astype(np.int64))
        return docs, links

    def to_bytes(self) -> bytes:
        parts = (self.pair, self.plane, self.n_bits, self.sparse, self.dense)
        return np.array([len(part) for part in parts], dtype=np.int64).tobytes() + b"".join(p.tobytes() for p in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> Postings:
        parts, at = [], 40
        for size, kind in zip(np.frombuffer(data, np.int64, 5), (np.uint32, np.uint8, np.uint32, np.uint16, np.uint8), strict=True):
            parts.append(np.frombuffer(data, kind, size, at))
            at += parts[-1].nbytes
        return cls(*parts)


def _text_ranges(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of about half a million characters, or of 10,000 texts if that is less."""
    for start, stop in text_chunks(texts, 500_000):
        yield from ((at, min(at + 10_000, stop)) for at in range(start, stop, 10_000))


class Block:
    """Documents in a row, up to about ``BLOCK_CHARS`` characters, with the words they have."""

    def __init__(self, number: int, path_a: str, path_b: str):
        self.number, self.words = number, Words(path_a, path_b)
        self.doc_ids: list[int | None] = []
        self.groups: list[str] = []
        self.word = [np.zeros(0, dtype=np.int64)]
        self.n_words: list[int] = []
        self.chars = 0

    def add(self, doc_ids: list[int | None], texts: list[str | None]) -> None:
        for numbers in self.words.numbers(texts):
            mine = np.array(numbers, dtype=np.int64)
            if not self.words.whole[mine].all():
                numbers, mine = [], mine[:0]
            written = "".join(map(self.words.groups.__getitem__, numbers))[:-1]
            self.groups.append(hashlib.sha256(written.encode()).hexdigest() if written else "")
            self.word.append(mine)
            self.n_words.append(len(mine))
        self.doc_ids += doc_ids
        self.chars += sum(len(text or "") for text in texts)

    def is_full(self, more: int) -> bool:
        return bool(self.doc_ids) and (self.chars >= BLOCK_CHARS or len(self.doc_ids) + more > BLOCK_DOCS)

    def row(self) -> pa.RecordBatch:
        n_docs, n_words = len(self.doc_ids), len(self.words.groups)
        doc = np.repeat(np.arange(n_docs), self.n_words)
        used, times = np.unique(doc * n_words + np.concatenate(self.word), return_counts=True)
        doc, word = used // max(n_words, 1), used % max(n_words, 1)
        codes, place = self.words.links_of(word)
        pairs, pair = np.unique(codes, return_inverse=True)
        entry, of_entry = np.unique(pair * n_docs + doc[place], return_inverse=True)
        count = np.zeros(len(entry), dtype=np.int64)
        np.add.at(count, of_entry, times[place])
        postings = Postings.build(entry // n_docs, entry % n_docs, count, n_docs)
        docs, links = postings.totals(len(pairs), n_docs)
        row = {"block": self.number, "doc_ids": self.doc_ids, "groups": self.groups}
        sums = np.zeros((4, n_docs), dtype=np.int64)
        for total, each in zip(sums, (*self.words.counts, np.diff(self.words.link_cuts)), strict=True):
            np.add.at(total, doc, times * each[word])
        row |= dict(zip(PER_DOC, sums, strict=True)) | {"pairs": pairs, "docs": docs, "links": links, "postings": postings.to_bytes()}
        kinds = {"block": pa.int64(), "groups": pa.list_(pa.string()), "postings": pa.binary()}
        return pa.RecordBatch.from_pydict({k: pa.array([v], kinds.get(k, pa.list_(pa.int64()))) for k, v in row.items()})


def _blocks(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    block = Block(TaskContext.get().partitionId() << 32, path_a, path_b)
    for batch in batches:
        doc_ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
        for start, stop in _text_ranges(texts):
            if block.is_full(stop - start):
                yield block.row()
                block = Block(block.number + 1, path_a, path_b)
            block.add(doc_ids[start:stop], texts[start:stop])
    if block.doc_ids:
        yield block.row()


def _scored(key: tuple, block: pa.Table, counts: pa.Table) -> pa.Table:
    """Bring the corpus-wide counts of a block's pairs back to its documents."""
    row = {name: block[name][0].values if name in ("doc_ids", "groups", *PER_DOC) else None for name in block.column_names}
    n_docs = len(row["doc_ids"])
    postings = Postings.from_bytes(block["postings"][0].as_py())
    place = counts["place"].to_numpy()
    count, best = np.zeros(len(place), dtype=np.int64), np.zeros(len(place), dtype=bool)
    count[place], best[place] = counts["links"].to_numpy(), counts["best"].to_numpy()
    pair, doc, weight = postings.entries(n_docs)
    count_sum, n_best = np.zeros(n_docs, dtype=np.int64), np.zeros(n_docs, dtype=np.int64)
    np.add.at(count_sum, doc, weight * count[pair])
    np.add.at(n_best, doc, weight * best[pair])
    columns = [row["doc_ids"], *(row[name] for name in PER_DOC), pa.array(n_best), pa.array(count_sum), row["groups"]]
    return pa.Table.from_arrays(columns, names=["doc_id", *PER_DOC, "n_best", "count_sum", "groups_sha256"])


@dataclass
class TokenAlignment:
    """The aligned corpus. ``blocks`` is a written table; the others are computed from it."""

    blocks: DataFrame

    def pair_counts(self) -> DataFrame:
        """Every linked pair of ids: a, b, how many documents have it (docs), its links, and whether no
        other partner of b has more (best)."""
        rows = self.blocks.select(F.explode(F.arrays_zip("pairs", "docs", "links")).alias("x")).select("x.*")
        totals = rows.groupBy("pairs").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links"))
        b = F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1))
        totals = stored(totals.select(F.shiftright("pairs", 32).alias("a"), b.alias("b"), "docs", "links"), "token-pairs")
        most = totals.groupBy(F.col("b").alias("of")).agg(F.max("links").alias("most"))
        return totals.join(most, F.col("b") == F.col("of")).select("a", "b", "docs", "links", (F.col("links") == F.col("most")).alias("best"))

    def document_scores(self) -> DataFrame:
        """One row per document: its tokens, groups and links, how many links are the best of their b
        (n_best), the sum of its links' counts, and the SHA-256 of its groups written out."""
        counts = self.pair_counts().select(F.shiftleft("a", 32).bitwiseOR(F.col("b")).alias("pair"), "links", "best")
        asked = self.blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair"))
        back = asked.join(counts, "pair").select("of", "place", "links", "best")
        blocks = self.blocks.drop("pairs", "docs", "links")
        return blocks.groupBy("block").cogroup(back.groupBy("of")).applyInArrow(_scored, SCORES)


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> TokenAlignment:
    """Align the tokens of a byte-level BPE (``path_a``, a tokenizers file) and of a SentencePiece
    model with byte fallback (``path_b``) over all documents (``doc_id``, ``text``).

    Texts are encoded with a space before them and without special tokens. Null and empty texts have
    no tokens, and neither have texts whose bytes one of the tokenizers changes. Rows that repeat a
    doc_id, or have none, are documents of their own. An empty table gives no rows. Other columns
    are not used.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return TokenAlignment(stored(rows.mapInArrow(partial(_blocks, path_a=path_a, path_b=path_b), BLOCKS), "token-blocks"))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens by both tokenizers, their groups and links, and the links' corpus counts."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(docs, *paths).document_scores()
