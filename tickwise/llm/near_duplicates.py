"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

1. Documents with the same shingle set form a class; one member stands for it.
2. Every hash function gives two signature values, the smallest and the
   largest hash of the set.  Eight values form a band key; classes at the
   linking threshold share one of the 64 bands but for one pair in 100,000.
3. Classes joined by a chain of shared bands form a family.  Inside a family
   every link is decided on the full sets, by a search that visits each class
   once and only looks at classes that are not linked yet.
4. A family beyond ``BLOCK`` classes is searched in blocks that share their
   most central class.  What a block cannot link to that class is compared
   with all other blocks, in chunks, so no task ever holds a whole family.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import SPACED_WORD, lower_ascii, whole
from tickwise.session import materialize

SIMILARITY = 80  # percent
BANDS, ROWS = 64, 8
BLOCK = 4096
# Ids sent to every executor up to this count (about 16 bytes each).
BROADCAST_IDS = 1_000_000

_random = np.random.default_rng(7)
_MIX = _random.integers(0, 2**32, (2, BANDS * ROWS // 2), np.uint64).astype(np.uint32) | np.uint32(1)
_BAND = _random.integers(0, 2**63, (BANDS, ROWS), np.uint64) | np.uint64(1)


def _with_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text_hash and ``shingles`` of every row.

    ``shingles`` are hashes of the distinct ``size``-word shingles; a shorter
    text is one shingle, a text without words has none.
    """
    split = F.regexp_extract_all(lower_ascii(whole(F.col("text"))), F.lit(SPACED_WORD), F.lit(0))
    # The words come out of a one-element generator, so they are split once, not once per use.
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.array(split)).alias("words"))
    w = F.col("words")
    runs = F.transform(F.sequence(F.lit(0), F.size(w) - size),
                       lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
    return words.select("doc_id", "text_hash", F.when(F.size(w) >= size, F.array_distinct(runs))
                        .when(F.size(w) > 0, F.array(F.xxhash64(w)))
                        .otherwise(F.array().cast("array<bigint>")).alias("shingles"))


def extremes(shingles: np.ndarray, functions: int = BANDS * ROWS // 2) -> np.ndarray:
    """Smallest, then largest value of each hash function over a non-empty set."""
    low = (shingles.astype(np.uint64) >> np.uint64(20)).astype(np.uint32)
    least, most = np.full(functions, 2**32 - 1, np.uint32), np.zeros(functions, np.uint32)
    for at in range(0, len(low), 512):  # blocks that fit the processor's cache
        values = (low[at:at + 512] ^ _MIX[0, :functions, None]) * _MIX[1, :functions, None]
        np.minimum(least, values.min(axis=1), out=least)
        np.maximum(most, values.max(axis=1), out=most)
    return np.concatenate([least, most])


def _sign(batches):
    for batch in batches:
        shingles = batch.column(2)
        flat, offsets = shingles.flatten().to_numpy(), shingles.offsets.to_numpy() - shingles.offsets[0].as_py()
        sizes, classes, bands = np.diff(offsets), [], []
        for a, b in zip(offsets, offsets[1:]):
            one = flat[a:b]
            # A sum over mixed hashes does not depend on their order.
            classes.append(int((one * (one >> 29 | 1)).sum() ^ (one * 31 + 1).sum()) if a < b else None)
            keys = (extremes(one).reshape(ROWS, BANDS).T.astype(np.uint64) * _BAND).sum(axis=1) if a < b else []
            bands.append(np.asarray(keys, np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n_shingles", "class", "bands"])


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node reachable, over undirected edges (a, b)."""
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label"))
                         .withColumnRenamed("a", "node"), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("near")))
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        following = materialize(
            labels.join(near.withColumnRenamed("a", "node"), "node")
            .withColumn("near", F.least("near", "label")).join(jump, "near")
            .select("node", F.least("near", "far").alias("label"), (F.col("label") != F.least("near", "far")).alias("new")),
            "labels")
        labels = following.select("node", "label")
        if following.where("new").isEmpty():
            return labels


class _Sets:
    """Shingle sets of one search, for quick exact comparisons."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        values, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.marks = np.zeros(len(values), bool)
        self.signs = np.array([extremes(s, 32) for s in sets])

    def linked(self, x: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` are similar enough to ``x``.

        The 64 signature values screen first: at the threshold about 51 of
        them agree, and fewer than 26 practically never do.
        """
        small, large = np.minimum(self.sizes[others], self.sizes[x]), np.maximum(self.sizes[others], self.sizes[x])
        others = others[100 * small >= SIMILARITY * large]
        if self.sizes[x] > 20:
            others = others[(self.signs[others] == self.signs[x]).sum(axis=1) >= 26]
        if not len(others):
            return others
        own = self.flat[self.starts[x]:self.starts[x] + self.sizes[x]]
        self.marks[own] = True
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[others] - (ends - sizes), sizes)
        common = np.add.reduceat(self.marks[self.flat[at]].astype(np.int64), ends - sizes)
        self.marks[own] = False
        return others[100 * common >= SIMILARITY * (sizes + self.sizes[x] - common)]


def search(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of the first set it is linked to by a chain."""
    index, label = _Sets(sets), np.arange(len(sets))
    unseen = np.arange(len(sets))
    while len(unseen):
        first, unseen = unseen[0], unseen[1:]
        todo = [first]
        while todo and len(unseen):
            found = index.linked(todo.pop(), unseen)
            label[found] = first
            unseen = np.setdiff1d(unseen, found, assume_unique=True)
            todo += found.tolist()
    return label


def _arrays(table: pa.Table) -> list[np.ndarray]:
    return [np.asarray(s.values) for s in table.column("shingles")]


def _search_bins(table: pa.Table) -> pa.Table:
    """Links (class, first class of its chain) of every (family, block) in the table."""
    table = table.sort_by([("family", "ascending"), ("block", "ascending"), ("hub", "descending")])
    keys = np.stack([table.column("family").to_numpy(), table.column("block").to_numpy()])
    cuts = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
    classes, firsts = table.column("class").to_numpy(), []
    for a, b in zip([0, *cuts], [*cuts, len(classes)]):
        firsts.append(classes[a:b][search(_arrays(table.slice(a, b - a)))])
    return pa.table({"family": table.column("family"), "block": table.column("block"), "a": pa.array(classes),
                     "b": pa.array(np.concatenate(firsts))})


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links between the rest of other blocks (``rest``) and one block: one for each chain of its members."""
    classes, rest = table.column("class").to_numpy(), table.column("rest").to_numpy(zero_copy_only=False)
    chains = table.column("chain").to_numpy()
    index, members, pairs = _Sets(_arrays(table)), np.flatnonzero(~rest), []
    for x in np.flatnonzero(rest) if len(members) else []:
        pairs += [(classes[x], chain) for chain in np.unique(chains[index.linked(x, members)])]
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def _links(families: DataFrame, block: int) -> DataFrame:
    """Edges (a, b) that connect what is linked inside ``families`` (family, class, central, shingles)."""
    sizes = families.groupBy("family").agg(F.count("*").alias("n"), F.max(F.struct("central", "class")).alias("top"))
    placed = materialize(families.join(sizes, "family").select(
        "family", "class", "shingles", F.ceil(F.col("n") / block).alias("blocks"),
        (F.col("class") == F.col("top.class")).alias("hub")), "families")
    in_block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("long")
    spread = placed.withColumn("block", F.explode(F.when(
        F.col("hub"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(in_block))))
    bins = max(1, placed.count() // 1000)
    found = materialize(
        spread.withColumn("bin", F.pmod(F.xxhash64("family", "block"), F.lit(bins))).groupBy("bin")
        .applyInArrow(_search_bins, "family bigint, block bigint, a bigint, b bigint"), "links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return found.select("a", "b")
    # The hub comes first in its block's search, so what it reaches carries its class.
    hubs = large.where("hub").select(F.col("class").alias("b"))
    rest = (found.join(large.select(F.col("class").alias("a"), "shingles", "blocks"), "a").join(hubs, "b", "left_anti")
            .withColumn("chunk", F.pmod(F.xxhash64("a", F.lit(1)), F.col("blocks"))))
    targets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("to")
    visitors = rest.select("family", "chunk", F.col("a").alias("class"), F.col("b").alias("chain"), "shingles",
                           F.lit(True).alias("rest"), "block",
                           targets).where("to != block").drop("block")
    chunks = rest.select("family", "chunk").distinct()
    # The hub lies in every block and starts a chain in each: itself.
    chain_of = found.select(F.col("a").alias("class"), F.col("b").alias("chain")).distinct()
    members = large.withColumn("to", in_block).join(chunks, "family").join(chain_of, "class").select(
        "family", "chunk", "class", "chain", "shingles", F.lit(False).alias("rest"), "to")
    across = visitors.unionByName(members).groupBy("family", "chunk", "to").applyInArrow(
        _compare_blocks, "a bigint, b bigint")
    return found.select("a", "b").union(across)


def near_duplicates(docs: DataFrame, size: int = 2, block: int = BLOCK) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_hash, n_shingles, component_id.

    ``component_id`` is the smallest doc_id reachable over links of at least 80
    percent Jaccard similarity.  NULL and empty texts have no shingles and stay
    alone.  A NULL doc_id never is the smallest, except where a document has no other.
    """
    signed = materialize(_with_sets(docs, size).mapInArrow(
        _sign, "doc_id bigint, text_hash bigint, n_shingles bigint, class bigint, bands array<bigint>"), "signatures")
    classes = signed.where("class is not null").groupBy("class").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("one"), F.min("doc_id").alias("least"), F.first("bands").alias("bands"))
    keys = classes.select("class", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("class").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = materialize(keys.join(shared, "key").select(F.col("class").alias("a"), "b", "n"), "bands")
    family = connect(stars).withColumnsRenamed({"node": "class", "label": "family"})
    central = stars.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("central"))
    wanted = materialize(family.join(central, "class").join(classes.select("class", "one", "least"), "class")
                         .select("family", "class", "central", "least", F.col("one.doc_id").alias("id"),
                                 F.col("one.text_hash").alias("h")), "wanted")
    few = F.broadcast if wanted.count() <= BROADCAST_IDS else lambda df: df
    texts = docs.select("doc_id", "text").join(
        few(wanted.select("id", "h")), F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("h")))
    sets = _with_sets(texts, size).dropDuplicates(["doc_id", "text_hash"])
    families = sets.join(few(wanted), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("h")))
    label = connect(_links(families.select("family", "class", "central", "shingles"), block))
    least = wanted.select(F.col("class").alias("node"), "least").join(label, "node")
    smallest = least.groupBy("label").agg(F.min("least").alias("smallest"))
    of_class = (classes.select(F.col("class").alias("node"), "least").join(label, "node", "left")
                .join(smallest, "label", "left").select(F.col("node").alias("class"),
                                                        F.coalesce("smallest", "least").alias("component")))
    return signed.drop("bands").join(of_class, "class", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """``docs`` with one document of each group; documents without words all stay.

    The document with the group's smallest id stays, once if its row is repeated.
    """
    found = materialize(near_duplicates(docs, size), "near-duplicates")
    counted = found.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("n"), F.first("n_shingles").alias("size"), F.first("component_id").alias("component_id"))
    gone = counted.where("size > 0 and not doc_id <=> component_id")
    twice = counted.where("size > 0 and doc_id <=> component_id and n > 1")

    def matched(df: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        rows = materialize(rows.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("h")), "rows")
        rows = F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows
        return df.join(rows, df["doc_id"].eqNullSafe(rows["id"]) & (F.xxhash64(df["text"]) == rows["h"]), how)

    kept = matched(docs, gone, "left_anti")
    return matched(kept, twice, "left_anti").unionByName(
        matched(kept, twice, "left_semi").dropDuplicates(["doc_id", "text"]))
