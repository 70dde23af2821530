"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

The n-grams of the corpus are cut into fragments by hash. Each fragment holds, for all documents,
only the n-grams in its range. It counts how many documents have each n-gram, drops those that a
single document has, and numbers the rest from rare to common. What is left of a document is all
that it can share with others. If that is too little to reach the threshold, it has no partner.

The others are compared only if they share one of their rarest n-grams, as many as a partner
might lack. Shared n-grams of such a pair are counted per slice of the global order and summed.
Groups of near copies hold far more pairs than documents, so a first round compares each document
only with the most typical one for each rare n-gram. A second round compares the pairs that the
first did not join, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.components import connected_components
from saleslens.llm.storage import stored
from saleslens.llm.words import NOT_SPACE, WordHasher, mixed, ngrams, text_chunks
from saleslens.sources.tables import read_table

# An n-gram's code: number of documents (capped), fragment, number within the fragment. Codes
# sort from rare to common.
FRAGMENT_BITS, NUMBER_BITS = 23, 24
MOST_DOCS = (1 << 16) - 1
COMMON_FRAGMENT = (1 << FRAGMENT_BITS) - 1

PACKS = "part int, doc_ids binary, counts binary, grams binary, sizes binary"
SETS = "doc_id bigint, size bigint, shared int, typical double, grams array<bigint>, marks array<bigint>"
# Bits of the bitmap that each document keeps of its n-grams.
BITS = 256


def _gram_sets(batch: pa.RecordBatch, hasher: WordHasher, n: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    ids, texts = batch["doc_id"].to_numpy(zero_copy_only=False), batch["text"].to_pylist()
    for start, stop in text_chunks(texts):
        words, bounds = hasher(texts[start:stop])
        yield ids[start:stop], [np.unique(ngrams(words[a:b], n)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _list_grams(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(NOT_SPACE)
    for batch in batches:
        for _, sets in _gram_sets(batch, hasher, n):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], names=["gram"])


def _packs(rows: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> dict[str, pa.Array]:
    """Rows of (part, doc ids, n-grams per document, n-grams, set sizes) with the arrays as bytes."""
    columns = {"part": pa.array([r[0] for r in rows], pa.int32())}
    for k, (name, kind) in enumerate((("doc_ids", np.int64), ("counts", np.int32), ("grams", np.int64), ("sizes", np.int64)), 1):
        columns[name] = pa.array([r[k].astype(kind).tobytes() for r in rows], pa.binary())
    return columns


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in table[name]])


def _pack(batches: Iterator[pa.RecordBatch], n: int, fragments: int, common: Broadcast) -> Iterator[pa.RecordBatch]:
    """Cut every document's n-grams into fragments. Very common ones get their code at once."""
    hasher, known = WordHasher(NOT_SPACE), common.value
    code_of_common = (MOST_DOCS << (FRAGMENT_BITS + NUMBER_BITS)) | (COMMON_FRAGMENT << NUMBER_BITS)
    for batch in batches:
        for ids, sets in _gram_sets(batch, hasher, n):
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            grams, docs = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            place = np.searchsorted(known, grams)
            is_common = np.append(known, np.uint64(0))[place] == grams if len(known) else np.zeros(len(grams), dtype=bool)
            coded = place[is_common] | code_of_common
            rows = [(-1 - int(ids[0]) % fragments, ids, np.bincount(docs[is_common], minlength=len(sets)), coded, sizes)]
            grams, docs = grams[~is_common], docs[~is_common]
            fragment = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(fragment, kind="stable")
            cuts = np.searchsorted(fragment[order], np.arange(fragments + 1))
            for f in np.flatnonzero(np.diff(cuts)):
                part = order[cuts[f] : cuts[f + 1]]
                counts = np.bincount(docs[part], minlength=len(sets))
                rows.append((int(f), ids[counts > 0], counts[counts > 0], grams[part], sizes[:0]))
            yield pa.RecordBatch.from_pydict(_packs(rows))


def _shared(table: pa.Table, groups: int) -> pa.Table:
    """Of one fragment: the n-grams that several documents have, as codes, dealt by document."""
    fragment = table["part"][0].as_py()
    ids, counts = _unpacked(table, "doc_ids", np.int64), _unpacked(table, "counts", np.int32)
    grams, sizes = _unpacked(table, "grams", np.uint64), _unpacked(table, "sizes", np.int64)
    if fragment < 0:
        codes = grams.view(np.int64)
    else:
        order = np.argsort(grams)
        new = np.ones(len(grams), dtype=bool)
        new[1:] = grams[order[1:]] != grams[order[:-1]]
        df = np.diff(np.append(np.flatnonzero(new), len(grams)))
        number = np.empty(len(df), dtype=np.int64)
        number[np.argsort(df, kind="stable")] = np.arange(len(df))
        code = (np.minimum(df, MOST_DOCS).astype(np.int64) << FRAGMENT_BITS | fragment) << NUMBER_BITS | number
        codes = np.empty(len(grams), dtype=np.int64)
        codes[order] = np.where(df > 1, code, -1)[np.cumsum(new) - 1]
        sizes = np.zeros(len(ids), dtype=np.int64)
    docs = np.repeat(np.arange(len(ids)), counts)[codes >= 0]
    codes = codes[codes >= 0]
    counts = np.bincount(docs, minlength=len(ids))
    group = (mixed(ids.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
    by_group, of_gram = np.argsort(group, kind="stable"), np.argsort(group[docs], kind="stable")
    doc_cuts = np.searchsorted(group[by_group], np.arange(groups + 1))
    gram_cuts = np.searchsorted(group[docs][of_gram], np.arange(groups + 1))
    rows = []
    for g in np.flatnonzero(np.diff(doc_cuts)):
        mine = by_group[doc_cuts[g] : doc_cuts[g + 1]]
        mine = mine[(counts[mine] > 0) | (fragment < 0)]
        rows.append((int(g), ids[mine], counts[mine], codes[of_gram[gram_cuts[g] : gram_cuts[g + 1]]], sizes[mine]))
    return pa.table(_packs(rows))


def _assembled(table: pa.Table, threshold: int) -> pa.Table:
    """The documents of one group: set size, n-grams shared with others, and how typical they are.

    Where enough are shared to have a partner, the n-grams are listed from rare to common, and
    each of them flips a bit of ``marks``.
    """
    ids, counts, codes, sizes = (
        _unpacked(table, name, kind) for name, kind in (("doc_ids", np.int64), ("counts", np.int32), ("grams", np.int64), ("sizes", np.int64))
    )
    unique, doc = np.unique(ids, return_inverse=True)
    size = np.zeros(len(unique), dtype=np.int64)
    np.maximum.at(size, doc, sizes)
    of_gram = np.repeat(doc, counts)
    order = np.lexsort((codes, of_gram))
    codes, of_gram = codes[order], of_gram[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (of_gram[1:] != of_gram[:-1])
    codes, of_gram = codes[new], of_gram[new]
    shared = np.bincount(of_gram, minlength=len(unique))
    df = codes >> (FRAGMENT_BITS + NUMBER_BITS)
    typical = np.bincount(of_gram, weights=np.log2(df), minlength=len(unique)) / np.maximum(size, 1)
    hopeful = (100 * shared >= threshold * size) & (size > 0)
    offsets = np.concatenate([[0], np.cumsum(np.where(hopeful, shared, 0))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes[hopeful[of_gram]]))
    flips = np.bincount(of_gram * BITS + codes % BITS, minlength=len(unique) * BITS).reshape(-1, BITS)[hopeful]
    starts = np.concatenate([[0], np.cumsum(hopeful * (BITS // 64))]).astype(np.int32)
    marks = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.packbits(flips % 2, axis=1).ravel().view(np.int64)))
    columns = {"doc_id": unique, "size": size, "shared": shared.astype(np.int32), "typical": typical}
    return pa.table(columns | {"grams": lists, "marks": marks})


def _by_group(function: Callable[..., pa.Table], **options: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        return function(table, **options)

    return run


def _common_grams(docs: DataFrame, n: int, rows: int, least: int = 20, most: int = 200_000) -> np.ndarray:
    """N-grams seen ``least`` times in a sample of at most about 200,000 documents, sorted.

    Spreading them keeps any one n-gram from filling a fragment. They only order the work: a
    missing or needless entry changes no result.
    """
    sample = docs.sample(min(0.05, 200_000 / max(rows, 1)), seed=5)
    seen = sample.mapInArrow(partial(_list_grams, n=n), "gram bigint").groupBy("gram").count()
    top = seen.where(F.col("count") >= least).orderBy(F.desc("count"), "gram").limit(most)
    return np.sort(np.array([r[0] for r in top.select("gram").collect()], dtype=np.int64).view(np.uint64))


def _prefix(threshold: int) -> Column:
    """The rarest n-grams of a document of which every partner must have one.

    A partner has at least ``threshold`` percent of the document's n-grams, so it can't lack more
    than the rest. N-grams that no other document has come first and are already gone.
    """
    lacking = F.floor(F.col("size") * (100 - threshold) / 100)
    return F.slice("grams", 1, F.greatest(lacking + 1 - (F.col("size") - F.col("shared")), F.lit(0)).cast("int"))


def _may_link(threshold: int) -> Column:
    """Whether a pair that shares an n-gram could reach the threshold.

    At most, all that the shorter list has before the n-gram is common, and all that the shorter
    rest has after it.
    """
    after = F.least(F.col("x.shared") - F.col("x.at"), F.col("y.shared") - F.col("y.at"))
    common = F.least("x.at", "y.at") + after
    return 100 * common >= threshold * (F.col("x.size") + F.col("y.size") - common)


def _light(document: str, threshold: int) -> Column:
    """Whether a document has few n-grams of its own. In any pair that links, one of the two has.

    All n-grams that only one of them has count against the pair, at most (100 - threshold) for every
    ``threshold`` in common; so not both can have more than half of that.
    """
    own = F.col(f"{document}.size") - F.col(f"{document}.shared")
    return 2 * threshold * own <= (100 - threshold) * F.col(f"{document}.shared")


def _alike(threshold: int) -> Column:
    """Whether a pair's bitmaps are alike enough: every bit that differs is an n-gram that does."""
    differ = sum(F.bit_count(F.col("marks")[i].bitwiseXOR(F.col("other_marks")[i])) for i in range(BITS // 64))
    twice_common = F.col("x.shared") + F.col("y.shared") - differ
    return 100 * twice_common >= threshold * (2 * (F.col("x.size") + F.col("y.size")) - twice_common)


def _linked(pairs: DataFrame, sets: DataFrame, threshold: int, slices: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold: overlaps are counted per slice, then summed."""
    cut = sets.select(
        "doc_id",
        "size",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(slices - 1)),
                lambda k: F.filter("grams", lambda gram: F.pmod(gram, F.lit(slices)) == k),
            )
        ).alias("slice", "grams"),
    )
    left = pairs.join(cut.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), "slice", F.col("grams").alias("grams_a")), "a")
    right = cut.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), "slice", F.col("grams").alias("grams_b"))
    partial_overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    counted = left.join(right, ["b", "slice"]).select("a", "b", "size_a", "size_b", partial_overlap.alias("part"))
    total = counted.groupBy("a", "b", "size_a", "size_b").agg(F.sum("part").alias("overlap"))
    return total.where(100 * F.col("overlap") >= threshold * (F.col("size_a") + F.col("size_b") - F.col("overlap"))).select("a", "b")


def link_documents(
    docs: DataFrame, n: int = 5, threshold: int = 80, fragment_grams: int = 2_000_000, slices: int = 4
) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``threshold``
    percent or more, directly or through others.

    Takes ``doc_id`` and ``text``; returns one row per document: doc_id, size (distinct n-grams)
    and component (the smallest doc_id of its group). Words are separated by white space, without
    regard to ASCII case. A text of fewer than ``n`` words has one n-gram, all of it.

    Null, empty and blank texts have no n-grams and are alone. Rows with a null doc_id are left
    out. Rows that repeat a doc_id count as one document with all their n-grams. An empty table
    returns no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    rows, chars = docs.agg(F.count(F.lit(1)), F.sum(F.char_length("text"))).first()
    # A word has about six characters with its space. At two, the least possible, a fragment still
    # has a number for each of its n-grams.
    if 3 * fragment_grams > (1 << NUMBER_BITS) * 3 // 4:
        raise ValueError("fragment_grams is too large to number the n-grams of a fragment")
    fragments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + (rows + (chars or 0)) // (6 * fragment_grams))
    if fragments >= COMMON_FRAGMENT:
        raise ValueError("fragment_grams is too small for a corpus of this size")
    common = spark.sparkContext.broadcast(_common_grams(docs, n, rows))
    packed = docs.mapInArrow(partial(_pack, n=n, fragments=fragments, common=common), PACKS)
    shared = packed.groupBy("part").applyInArrow(_by_group(_shared, groups=fragments), PACKS)
    whole = stored(shared.groupBy("part").applyInArrow(_by_group(_assembled, threshold=threshold), SETS), "gram-sets")
    hopeful = whole.where(F.size("grams") > 0)

    # Documents with the same n-grams stand behind the first of them.
    same = F.when(F.size("grams") == F.col("size"), F.struct(F.xxhash64(F.lit(1), "grams"), F.xxhash64(F.lit(2), "grams")))
    keyed = hopeful.select("doc_id", same.alias("key"))
    firsts = keyed.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("b"))
    twins = stored(keyed.join(firsts, "key").where("doc_id != b").select(F.col("doc_id").alias("a"), "b"), "twins")
    sets = hopeful.join(twins, F.col("doc_id") == F.col("a"), "left_anti")

    document = F.struct("doc_id", "size", "shared", F.col("place").alias("at"), "typical").alias("x")
    posted = sets.select("*", F.posexplode(_prefix(threshold)).alias("place", "gram")).select("gram", document)
    posted = stored(posted, "postings")
    typical = posted.groupBy("gram").agg(F.max_by("x", F.struct("x.typical", "x.doc_id")).alias("y"), F.count(F.lit(1)).alias("docs"))
    first = posted.join(typical.where("docs > 1"), "gram").where("x.doc_id != y.doc_id").where(_may_link(threshold))
    pair = [F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")]
    links = stored(_linked(first.select(*pair).distinct(), sets, threshold, slices), "links")

    groups = connected_components(links)
    labelled = posted.join(groups, F.col("x.doc_id") == F.col("node"), "left").select(
        "gram", "x", F.coalesce("component", "x.doc_id").alias("group")
    )
    labelled = stored(labelled, "labelled-postings")
    main = labelled.groupBy("gram").agg(
        F.max_by("group", F.struct("x.typical", "x.doc_id")).alias("main"), F.min("group").alias("lo"), F.max("group").alias("hi")
    )
    marks = sets.select(F.col("doc_id").alias("of"), "marks")
    contested = labelled.join(main.where("lo != hi").select("gram", "main"), "gram").join(marks, F.col("x.doc_id") == F.col("of"))
    contested = stored(contested.select("gram", "x", "group", "main", "marks"), "contested-postings")
    others = contested.select("gram", F.col("x").alias("y"), F.col("group").alias("other"), F.col("marks").alias("other_marks"))
    # Pages of one template that each add much text of their own meet only those that don't.
    outer, light = contested.where("group != main"), _light("x", threshold)
    apart = outer.where(light).join(others, "gram").unionByName(outer.where(~light).join(others.where(_light("y", threshold)), "gram"))
    apart = apart.where("group != other")
    rest = apart.where(_may_link(threshold)).where(_alike(threshold)).select(*pair).distinct()
    links = links.union(_linked(rest, sets, threshold, slices)).union(twins)
    groups = connected_components(links)
    return whole.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "size", F.coalesce("component", "doc_id").alias("component")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of four-word shingles and the group it links to at 85 percent."""
    docs = read_table(spark, tables_dir, "documents")
    return link_documents(docs, n=4, threshold=85).select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id")
    )
