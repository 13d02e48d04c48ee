"""Removal of long byte strings that occur more than once in a corpus.

The search refines buckets of text positions, as suffix-array construction by
bucket pointers does, but keeps only what can still repeat:

1. Every string of ``length`` bytes falls into the bucket of its smallest
   100-byte gram.  Neighbouring strings share that gram, so a text needs one
   row per run of them, about one for 150 bytes.
2. Buckets with a single run are settled.  In the others, positions start in
   the bucket of their own gram.  Each is then sorted by its bucket and the
   bucket at the offset where its gram ends, which gives buckets of strings
   twice as long; these serve the next step in turn, until strings have
   ``length`` bytes.
3. Strings that still share a bucket repeat; the bytes they cover are removed.

The strings of a bucket with very many runs are dealt to several tasks by
their hash, so that no task receives such a bucket whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize

LENGTH = 400
GRAM = 100
# Runs of one bucket up to which it is refined in one task.
BUCKET_RUNS = 1000
# Rows of two numbers that are sent to every executor (16 MB).
BROADCAST_ROWS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 2**63, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def string_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all substrings of each size, from one running sum."""
    up, down = _power_tables(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:len(data)])])
    found = []
    for size in sizes:
        n = max(0, len(data) - size + 1)
        h = (sums[size:size + n] - sums[:n]) * down[:n]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        found.append(h ^ (h >> np.uint64(29)))
    return found


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in linear time."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, first and last start, and grams equal to the bucket's, of each run of strings.

    A run's strings have the same smallest gram.  If it holds that gram twice,
    as periodic text does, its strings may repeat inside the run.
    """
    gram = min(GRAM, length)
    if len(data) < length:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    width, grams = length - gram + 1, string_hashes(data, (gram,))[0]
    least = _smallest(grams, width)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    bucket, last = least[first], np.append(first[1:], len(least)) - 1
    sizes = last - first + width
    ends = np.cumsum(sizes)
    inside = grams[np.arange(ends[-1]) + np.repeat(first - (ends - sizes), sizes)]
    return bucket, first, last, np.add.reduceat((inside == np.repeat(bucket, sizes)).astype(np.int64), ends - sizes)


def refine_buckets(grams: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each run the starts of its strings of ``length`` bytes that occur more than once in all runs.

    ``grams`` holds the hashes of all grams of each run.
    """
    ends = np.cumsum([len(g) for g in grams])
    left = np.repeat(ends, [len(g) for g in grams]) - np.arange(ends[-1])
    size, live = min(GRAM, length), np.arange(ends[-1])
    keys = np.concatenate(grams)
    while True:
        _, bucket, members = np.unique(keys, return_inverse=True, return_counts=True)
        shared = members[bucket] > 1
        live, bucket = live[shared], bucket[shared]
        if size == length:
            return [found - start for found, start in zip(
                np.split(live, np.searchsorted(live, ends[:-1])), [0, *ends[:-1]])]
        buckets = np.full(len(left), -1)  # -1: settled
        buckets[live] = bucket
        step = min(size, length - size)
        live = live[left[live] > step]
        live = live[buckets[live + step] >= 0]
        keys = buckets[live] * len(members) + buckets[live + step]
        size += step


def _bytes(text) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Merged byte ranges of strings that begin at the sorted ``starts``."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(s[0]), int(s[-1]) + length) for s in np.split(starts, cut)]


SPAN = "struct<start:bigint,stop:bigint>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _as_spans(rows: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"start": a, "stop": b} for a, b in row] for row in rows], _SPANS)


def repeated_spans(docs: DataFrame, length: int = LENGTH, bucket_runs: int = BUCKET_RUNS) -> DataFrame:
    """doc_id, text_hash and ``spans``: sorted, disjoint byte ranges of ``docs`` (doc_id, text) to remove.

    Documents without repeated strings have no row.  A text that several rows
    hold is repeated as a whole if it has at least ``length`` bytes.
    """
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    texts = materialize(named.groupBy("text_hash").agg(F.count("*").alias("copies"), F.min("doc_id").alias("one")),
                        "texts")
    copied = materialize(texts.where("copies > 1"), "copied")
    few = F.broadcast if copied.count() <= BROADCAST_ROWS else lambda df: df
    # One row stands for all copies of a text.
    single = named.join(few(copied.select("text_hash", "one")), "text_hash", "left").where(
        "one is null or doc_id <=> one").select("doc_id", "text_hash", "text")

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(_bytes(t), length) for t in batch.column(2)]
            names = [np.repeat(bucket, np.minimum(times, 2)) for bucket, _, _, times in found]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names).view(np.int64))], ["bucket"])

    shared = materialize(single.mapInArrow(buckets, "bucket bigint").groupBy("bucket").agg(F.count("*").alias("n"))
                         .where("n > 1"), "buckets")
    few_buckets = F.broadcast if shared.count() <= BROADCAST_ROWS else lambda df: df

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, text in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = _bytes(text)
                bucket, first, last, _ = runs(data, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()] * len(first), pa.int64()),
                     pa.array([text_hash.as_py()] * len(first), pa.int64()), pa.array(bucket.view(np.int64)),
                     pa.array(first), pa.array([data[a:b + length].tobytes() for a, b in zip(first, last)], pa.binary())],
                    ["doc_id", "text_hash", "bucket", "at", "run"])

    open_runs = materialize(single.mapInArrow(
        strings, "doc_id bigint, text_hash bigint, bucket bigint, at bigint, run binary")
        .join(few_buckets(shared), "bucket"), "runs")

    def refine(table: pa.Table) -> pa.Table:
        grams = [string_hashes(np.frombuffer(r.as_py(), np.uint8), (min(GRAM, length),))[0] for r in table.column("run")]
        starts = [at + again for at, again in zip(table.column("at").to_pylist(), refine_buckets(grams, length))]
        return pa.table({"doc_id": table.column("doc_id"), "text_hash": table.column("text_hash"),
                         "spans": _as_spans([_spans(s, length) for s in starts])})

    bins = max(1, open_runs.count() // 5000)
    schema = f"doc_id bigint, text_hash bigint, spans array<{SPAN}>"
    usual = (open_runs.where(F.col("n") <= bucket_runs).withColumn("bin", F.pmod("bucket", F.lit(bins)))
             .groupBy("bin").applyInArrow(refine, schema).select("doc_id", "text_hash", F.explode("spans").alias("span")))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The strings of each run, dealt by their hash to ``shares`` tasks."""
        for batch in batches:
            rows = []
            for doc_id, text_hash, bucket, at, run, shares in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = string_hashes(np.frombuffer(run, np.uint8), (length,))[0]
                share = (hashes >> np.uint64(20)) % np.uint64(shares)
                for one in np.unique(share):
                    where = np.flatnonzero(share == one)
                    rows.append((doc_id, text_hash, bucket, int(one), at + where, hashes[where].view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2)],
                ["doc_id", "text_hash", "bucket", "share", "starts", "hashes"])

    def refine_share(table: pa.Table) -> pa.Table:
        hashes = [h.values.to_numpy() for h in table.column("hashes")]
        _, name, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        again = np.split(count[name] > 1, np.cumsum([len(h) for h in hashes])[:-1])
        spans = [_spans(s.values.to_numpy()[a], length) for s, a in zip(table.column("starts"), again)]
        return pa.table({"doc_id": table.column("doc_id"), "text_hash": table.column("text_hash"),
                         "spans": _as_spans(spans)})

    hot = (open_runs.where(F.col("n") > bucket_runs)
           .select("doc_id", "text_hash", "bucket", "at", "run", F.ceil(F.col("n") / bucket_runs).alias("shares"))
           .mapInArrow(dealt, "doc_id bigint, text_hash bigint, bucket bigint, share bigint, starts array<bigint>, "
                              "hashes array<bigint>")
           .groupBy("bucket", "share").applyInArrow(refine_share, schema)
           .select("doc_id", "text_hash", F.explode("spans").alias("span")))

    merged = F.aggregate(
        F.array_sort(F.collect_list("span")), F.array().cast(f"array<{SPAN}>"),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)["stop"] >= s["start"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                             F.greatest(F.element_at(done, -1)["stop"], s["stop"]).alias("stop")))))
        .otherwise(F.concat(done, F.array(s))))
    parts = usual.unionByName(hot).groupBy("doc_id", "text_hash").agg(merged.alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.octet_length("text").cast("bigint").alias("stop")))
    copies = (named.join(few(copied.select("text_hash")), "text_hash").where(F.octet_length("text") >= length)
              .select("doc_id", "text_hash", whole.alias("spans")).dropDuplicates(["doc_id", "text_hash"]))
    return parts.join(few(copied.select("text_hash")), "text_hash", "left_anti").unionByName(copies)


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_bytes, ``spans`` (removed byte ranges), and ``kept``
    (the remaining bytes).  NULL and empty texts keep nothing and lose nothing.
    """
    spans = materialize(repeated_spans(docs, length), "spans").withColumnsRenamed({"doc_id": "id", "text_hash": "h"})
    found = docs.select("doc_id", "text").join(
        spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("h")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept = [], []
            removed = [r or [] for r in batch.column(2).to_pylist()]
            for text, gone in zip(batch.column(1), removed):
                data, at, parts = (text.as_py() or "").encode("utf-8", "surrogatepass"), 0, []
                for span in gone:
                    parts.append(data[at:span["start"]])
                    at = span["stop"]
                sizes.append(len(data))
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, _SPANS), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    return found.select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id bigint, n_bytes bigint, spans array<{SPAN}>, kept binary")
