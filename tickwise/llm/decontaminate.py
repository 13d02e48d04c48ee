"""Benchmark passages inside documents, by a prefix-filtered set join.

Every benchmark item is cut into windows (13 consecutive words, or the whole
item when it is shorter).  A document can only hold a window if it holds each
of the window's shingles, so the join needs one of them: the shingle that is
rarest over all documents.  A match fixes where the window would start; it
counts once it lies inside the document and all its words are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import plain_words
from tickwise.session import materialize

WINDOW = 13
SHINGLE = 3
# Benchmark shingles are sent to every executor up to this count (16 bytes each).
BROADCAST_SHINGLES = 1_000_000


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))).otherwise(F.array().cast("array<bigint>"))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """One row per item and distinct window: item_id, words, shingle (size in words)."""
    words = items.select("item_id", plain_words(F.col("text")).alias("all")).where(F.size("all") > 0)
    return words.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("all") - (window - 1), F.lit(1))),
        lambda i: F.slice(F.col("all"), i, window))).alias("words")).distinct().withColumn(
        "shingle", F.least(F.size("words"), F.lit(SHINGLE)))


def _occurrences(docs: DataFrame, wanted: DataFrame, sizes: list[int]) -> DataFrame:
    """Every place (``at``) where ``docs`` hold a ``wanted`` (shingle, hash); words stay behind, only numbers go on."""
    # The words come out of a one-element generator, so they are split once, not once per size.
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.explode(F.array(plain_words(F.col("text")))).alias("words"))
    by_size = words.select("doc_id", "text_hash", F.explode(F.array(*[
        F.struct(F.lit(k).alias("shingle"), _shingles(F.col("words"), k).alias("hashes")) for k in sizes])).alias("s"))
    placed = by_size.select("doc_id", "text_hash", "s.shingle", F.posexplode("s.hashes").alias("at", "hash"))
    few = F.broadcast(wanted) if wanted.count() <= BROADCAST_SHINGLES else wanted
    return placed.join(few, ["shingle", "hash"])


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where ``docs`` (doc_id, text) repeat ``items`` (item_id, text).

    Returns one row per distinct (doc_id, text) with a hit: ``doc_id``,
    ``text_hash`` (xxhash64 of the text), ``n_hit`` (words inside any
    occurrence) and ``items`` (ids of the items found).  NULL and empty texts
    on either side have no words and match nothing.  Texts of any length are
    read whole, twice: to find shingles, and to check the words of those with
    a possible hit.
    """
    windows = _windows(items, window)
    # At least one size, so that empty benchmarks keep the plan and its schema.
    sizes = sorted(r[0] for r in windows.select("shingle").distinct().collect()) or [SHINGLE]
    parts = [windows.where(F.col("shingle") == k).select(
        "item_id", F.array_join("words", " ").alias("window"), F.size("words").alias("length"), "shingle",
        F.posexplode(_shingles(F.col("words"), k)).alias("lead", "hash")) for k in sizes]
    shingles = materialize(reduce(DataFrame.unionByName, parts), "benchmark-shingles")
    found = materialize(_occurrences(docs, shingles.select("shingle", "hash").distinct(), sizes), "shingle-places")
    # A window is looked up by its rarest shingle; one with an absent shingle occurs nowhere.
    counts = found.groupBy("shingle", "hash").count()
    anchors = (shingles.join(counts, ["shingle", "hash"], "left").groupBy("item_id", "window", "length", "shingle")
               .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "lead", "hash")).alias("a")).where("a.n > 0")
               .select("item_id", "window", "length", "shingle", "a.lead", "a.hash"))
    start = F.col("at") - F.col("lead")
    possible = materialize(
        found.join(anchors, ["shingle", "hash"]).where(start >= 0)
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("h"))
        .agg(F.collect_set(F.struct(start.alias("start"), (start + F.col("length")).alias("end"), "window", "item_id"))
             .alias("possible")), "possible-hits")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("h"))
    # Two numbers for each document pick the texts to check, so the others are not shuffled.
    ids = possible.select("id", "h")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_SHINGLES else ids
    texts = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(ids, same, "left_semi")
             .join(possible, same))
    words = texts.select("doc_id", "text_hash", "possible", F.explode(F.array(plain_words(F.col("text")))).alias("words"))
    hits = F.filter("possible", lambda p: F.array_join(
        F.slice("words", p["start"] + 1, p["end"] - p["start"]), " ") == p["window"])
    hits = words.select("doc_id", "text_hash", F.explode(F.array(hits)).alias("hits")).where(F.size("hits") > 0)
    spans = F.array_sort(F.array_distinct(F.transform("hits", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["upto"], s["end"]).alias("upto"),
            (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["upto"]), F.lit(0))).alias("n")),
        lambda acc: acc["n"])
    return hits.select("doc_id", "text_hash", covered.alias("n_hit"), F.array_distinct("hits.item_id").alias("items")
                       ).dropDuplicates(["doc_id", "text_hash"])


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty belongs to a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; other columns are unchanged."""
    hits = benchmark_hits(docs, items)
    texts = docs.select(F.col("doc_id"), F.col("text"), F.xxhash64("text").alias("text_hash"))
    found = F.broadcast(hits) if hits.limit(BROADCAST_SHINGLES + 1).count() <= BROADCAST_SHINGLES else hits
    bad = (texts.join(found.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("h"), "n_hit"),
                      F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("h")))
           .where(contaminated(F.col("n_hit"), F.size(plain_words(F.col("text")))))
           .select(F.col("id").alias("bad_id"), F.col("h").alias("bad_hash")).distinct())
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_hash"]),
                     "left_anti")
