"""Phrases whose words stand together more often than their parts explain.

Every word of a text begins a suffix: the word and those after it, up to the
longest phrase and the end of its piece.  Equal suffixes of a task are added
up, then dealt to buckets by their language and first two words, so that a
bucket holds all occurrences of each of its phrases.  There a multikey
quicksort splits the suffixes three ways by one word at a time; the middle
part of a split holds one phrase, and its size is the phrase's count.  Parts
with fewer occurrences than asked for are left unsorted.  The few pairs of
words that make up more than a thousandth of a sample are dealt by their third
word too, and counted in parts.

Texts end at punctuation and line breaks, words at blanks and tabs.  NULL
languages count as ``und``, NULL texts as empty.  An empty table gives an
empty result.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text import whole
from tickwise.session import materialize

LOWERED = bytes(b + 32 if 65 <= b <= 90 else 10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))
SUFFIXES_AT_ONCE = 1_000_000
SUFFIXES_SENT = 50_000  # about as many leave a task in one batch
BUCKET_BYTES = 1_500_000  # of text, whose suffixes make up one bucket
SAMPLED_TEXTS = 2000
HOT_SHARE = 0.001


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of all texts, with the piece and the text of each."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    lowered = data[ends[0]:ends[-1]].to_pybytes().translate(LOWERED) if ends[-1] > ends[0] else b""
    texts = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(lowered)])
    pieces = pc.split_pattern(texts, "\n")
    text_of_piece = pc.list_parent_indices(pieces).to_numpy()
    words = pc.split_pattern(pieces.flatten(), " ")
    piece = pc.list_parent_indices(words).to_numpy()
    flat = words.flatten()
    real = pc.not_equal(flat, "")
    piece = piece[real.to_numpy(zero_copy_only=False)]
    return flat.filter(real), piece, text_of_piece[piece]


@dataclass
class Suffixes:
    """Different suffixes and how often each occurs.

    ``codes`` has a row for the language and one for each word, numbers of
    ``names``; 0 stands past the end of a piece.
    """

    names: list[str]
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[pa.Array, pa.Array, np.ndarray]], longest: int) -> Suffixes:
        """Add up the suffixes of parts of a corpus: words, their languages and their pieces."""
        words = pa.concat_arrays([p[0] for p in parts]).dictionary_encode()
        langs = pa.concat_arrays([p[1] for p in parts]).dictionary_encode()
        names = ["", *words.dictionary.to_pylist(), *langs.dictionary.to_pylist()]
        code = words.indices.to_numpy() + 1
        columns = [langs.indices.to_numpy() + 1 + len(words.dictionary)]
        for ahead in range(longest):
            padded = [np.append(p[2], np.full(ahead, -1)) for p in parts]
            same = np.concatenate([p[ahead:] == p[:len(p) - ahead] for p in padded])
            columns.append(np.where(same, np.roll(code, -ahead), 0))
        keys = [str(i) for i in range(len(columns))]
        table = pa.table([*columns, np.ones(len(code), np.int64)], [*keys, "n"]).group_by(keys).aggregate([("n", "sum")])
        return cls(names, np.stack([table[k].to_numpy() for k in keys]), table["n_sum"].to_numpy())

    def prefix_hash(self, words: int) -> np.ndarray:
        """A number for the language and first ``words`` words of each suffix, the same in every task."""
        of_name = np.array([zlib.crc32(n.encode()) for n in self.names], np.uint64)
        total = np.zeros(len(self.counts), np.uint64)
        for codes in self.codes[:words + 1]:
            total = (total ^ of_name[codes]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return total

    def packed(self, rows: np.ndarray) -> bytes:
        """Some of the suffixes with the names that they use."""
        used, codes = np.unique(np.append(0, self.codes[:, rows]), return_inverse=True)
        small = np.uint16 if len(used) < 65536 else np.uint32
        codes = codes[1:].reshape(len(self.codes), -1).astype(small)
        return pickle.dumps(([self.names[u] for u in used], codes, self.counts[rows].astype(np.uint32)))

    @classmethod
    def unpacked(cls, packs: list[bytes]) -> Suffixes:
        parts = [pickle.loads(p) for p in packs]
        every = pa.array([n for p in parts for n in p[0]], pa.string()).dictionary_encode()
        ends = np.cumsum([0] + [len(p[0]) for p in parts])
        index = every.indices.to_numpy()  # the empty name comes first and keeps the number 0
        codes = [index[start:][p[1]] for p, start in zip(parts, ends)]
        return cls(every.dictionary.to_pylist(), np.concatenate(codes, axis=1), np.concatenate([p[2] for p in parts]).astype(np.int64))


def _task(longest: int, make_rows):
    """A task from (lang, text) to what ``make_rows`` makes of its suffixes, a million words at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for part in (part for batch in batches for part in _slices(batch)):
            words, piece, text = _words(part.column(1))
            if len(words):
                waiting.append((words.cast(pa.string()), part.column(0).take(pa.array(text)), piece))
                size += len(words)
            if size >= SUFFIXES_AT_ONCE:
                # The words are let go before their suffixes are sent.
                found, waiting, size = Suffixes.of(waiting, longest), [], 0
                yield from make_rows(found)
                del found
                pa.default_memory_pool().release_unused()
        if size:
            found, waiting = Suffixes.of(waiting, longest), []
            yield from make_rows(found)

    return count


def _word_rows(found: Suffixes) -> Iterator[pa.RecordBatch]:
    names = pa.array(found.names, pa.string())
    yield pa.record_batch([names.take(pa.array(c)) for c in found.codes] + [pa.array(found.counts)], ["lang", "phrase", "count"])


def _hot_pairs(texts: DataFrame, total: int) -> np.ndarray:
    """Hashes of the pairs of words that are more than ``HOT_SHARE`` of a sample: fewer than ``1 / HOT_SHARE``."""
    def pairs(found: Suffixes) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([pa.array(found.prefix_hash(2).view(np.int64)), pa.array(found.counts)], ["pair", "n"])

    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(max(1, total // SAMPLED_TEXTS))) == 0)
    counts = sample.mapInArrow(_task(2, pairs), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.crossJoin(counts.agg(F.sum("n").alias("total"))).where(F.col("n") > HOT_SHARE * F.col("total"))
    return np.array([r.pair for r in counts.collect()], np.int64)


def _dealer(longest: int, buckets: int, hot: np.ndarray):
    def rows(found: Suffixes) -> Iterator[pa.RecordBatch]:
        """Suffixes of two or more words, packed by bucket; those of hot pairs have buckets below zero."""
        pair = found.prefix_hash(2)
        by_third = -1 - (found.prefix_hash(min(3, longest)) % np.uint64(buckets)).astype(np.int64)
        bucket = np.where(np.isin(pair.view(np.int64), hot), by_third, (pair % np.uint64(buckets)).astype(np.int64))
        order = np.lexsort((pair, bucket))
        order = order[found.codes[2][order] > 0]
        numbers, starts = np.unique(bucket[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        for some in np.split(np.arange(len(numbers)), np.flatnonzero(np.diff(starts // SUFFIXES_SENT)) + 1):
            packs = [found.packed(order[starts[b]:ends[b]]) for b in some]
            yield pa.record_batch([pa.array(numbers[some]), pa.array(packs, pa.binary())], ["bucket", "suffixes"])

    return rows


def _slices(batch: pa.RecordBatch, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``most`` bytes of text each."""
    sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(sizes):
        before = sizes[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(sizes, before + most)))
        yield batch.slice(first, stop - first)
        first = stop


def equal_parts(columns: list[np.ndarray], weights: np.ndarray, least: int, partial: int = 0) -> Iterator[tuple[int, int, int]]:
    """(pointer, length, count) of the prefixes of coded suffixes; the pointer leads to one suffix with the prefix.

    ``columns[d]`` is each suffix's word ``d``, 0 past its end.  Prefixes with
    fewer than ``least`` occurrences are left out, except those of up to
    ``partial`` words, of which there are more elsewhere.
    """
    todo = [(np.arange(len(weights)), 0)]
    while todo:
        pointers, depth = todo.pop()
        if not len(pointers) or depth >= partial and weights[pointers].sum() < least:
            continue
        words = columns[depth][pointers]
        pivot = words[len(words) // 2]
        same = pointers[words == pivot]
        if len(same) < len(pointers):
            todo += [(pointers[words < pivot], depth), (pointers[words > pivot], depth)]
        if pivot > 0:
            count = int(weights[same].sum())
            if count >= least or depth < partial:
                yield int(same[0]), depth + 1, count
            if depth + 1 < len(columns):
                todo.append((same, depth + 1))


def _bucket_sorter(least: int):
    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Frequent phrases of two or more words of one bucket of suffixes."""
        suffixes = Suffixes.unpacked(table["suffixes"].to_pylist())
        partial = 3 if key[0].as_py() < 0 else 0  # the language and two words
        if not partial:  # a frequent phrase begins with two words that are frequent here
            frequent = [np.bincount(c, suffixes.counts)[c] >= least for c in suffixes.codes[1:3]]
            rows = np.flatnonzero(frequent[0] & frequent[1])
            suffixes = Suffixes(suffixes.names, suffixes.codes[:, rows], suffixes.counts[rows])
        columns = [suffixes.codes[0] + 1, *suffixes.codes[1:]]  # a language may be empty, a word may not
        found = [f for f in equal_parts(columns, suffixes.counts, least, partial) if f[1] > 2]
        phrases = [[suffixes.names[c] for c in suffixes.codes[:size, pointer]] for pointer, size, _ in found]
        return pa.table({"lang": pa.array([p[0] for p in phrases], pa.string()),
                         "phrase": pa.array([" ".join(p[1:]) for p in phrases], pa.string()),
                         "size": pa.array([f[1] - 1 for f in found], pa.int64()),
                         "count": pa.array([f[2] for f in found], pa.int64())})

    return count


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of ``docs`` (lang, text) with at least ``least`` occurrences, and of all words per language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole(F.col("text")).alias("text"))
    words = texts.mapInArrow(_task(1, _word_rows), "lang string, phrase string, count bigint")
    words = materialize(words.groupBy("lang", "phrase").agg(F.sum("count").alias("count")), "words")

    size = texts.agg(F.count("*").alias("texts"), F.sum(F.octet_length("text")).alias("bytes")).first()
    rows = _dealer(longest, (size.bytes or 0) // BUCKET_BYTES + 1, _hot_pairs(texts, size.texts))
    longer = (texts.mapInArrow(_task(longest, rows), "bucket bigint, suffixes binary").groupBy("bucket")
              .applyInArrow(_bucket_sorter(least), "lang string, phrase string, size bigint, count bigint")
              .groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count")))
    single = words.select("lang", "phrase", F.lit(1).cast("long").alias("size"), "count")
    counts = materialize(single.unionByName(longer).where(F.col("count") >= least), "phrases")
    return counts, words.groupBy("lang").agg(F.sum("count").alias("n"))


def _part(first: int | Column, length: Column | None = None) -> Column:
    words = F.split("phrase", " ")
    rest = F.size(words) - first + 1 if length is None else length
    return F.array_join(F.slice(words, first, rest), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase with ``a`` occurrences is cut in two parts with ``l`` and ``r``
    occurrences; its score is the lowest ``floor(10^6 a^2 / (l r))`` of all
    cuts, the first of equals.  Phrases go out that stand inside a longer one
    which occurs at least ``inside`` percent as often.
    """
    counts, totals = count_phrases(docs, longest, least)
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"))

    inner = phrases.where("size > 2").withColumn("part", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size").cast("int") - 1), lambda length: F.transform(
            F.sequence(F.lit(1), F.col("size").cast("int") - length + 1), lambda at: _part(at, length))))))
    longer = inner.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("longer_a"))
    kept = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer_a").isNull() | (100 * F.col("longer_a") < inside * F.col("a"))))

    cut = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)))
    cut = cut.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    scored = (cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First within shares of a language, so that no task ranks all of its phrases.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = (scored.withColumn("share", share)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
