"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits that stand
for letters become plain letters.  The lexicon is learned from labelled
documents: word beginnings and whole words that are far more frequent in
toxic documents, with their log-odds as weights.  An Aho-Corasick automaton
finds all entries in one pass.  Phrases in which an entry is harmless are
exceptions, learned too.  The weight found, relative to the text's length,
gives the score through a fitted logistic curve.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("асеіјорѕхуԁһԛԝвкмнтαεικνορτυχ", "aceijopsxydhqwbkmhtaeiknoptux"))
# Digits and signs read as letters inside words.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
WORD = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"(?<=[^\W\d_])[013457@$!]+(?=[^\W\d_])|(?<!\S)[013457@$]+(?=[^\W\d_]{2})")
PREFIXES = range(4, 10)
# Labelled documents used for learning, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000


def fold(text: str | None) -> str:
    """Words of plain lower-case letters, one space around each."""
    text = unicodedata.normalize("NFKC", text or "").lower().translate(str.maketrans(LOOK_ALIKES))
    text = DISGUISED.sub(lambda m: "".join(DIGITS[c] for c in m[0]), text)
    return f" {' '.join(WORD.findall(text))} "


@dataclass
class Lexicon:
    """Entries start at a word's beginning; those that end in a space are whole words."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def __post_init__(self):
        self._finder = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            self._finder.add_word(entry, (len(entry), weight))
        if self.weights:
            self._finder.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions, self.curve)

    def hits(self, folded: str) -> list[tuple[str, float]]:
        """(previous and matched word, weight), one per word: its heaviest entry."""
        best: dict[int, float] = {}
        for end, (size, weight) in self._finder.iter(folded) if self.weights else ():
            start = end - size + 1
            best[start] = max(weight, best.get(start, 0.0))
        found = []
        for start, weight in best.items():
            phrase = folded[folded.rfind(" ", 0, start) + 1:folded.index(" ", start + 1)]
            if phrase not in self.exceptions:
                found.append((phrase, weight))
        return found

    def features(self, folded: str) -> tuple[float, float]:
        """Total weight, and weight per hundred words, both dampened."""
        total = sum(w for _, w in self.hits(folded))
        return math.log1p(total), math.log1p(100 * total / max(folded.count(" ") - 1, 20))

    def score(self, text: str | None) -> float:
        total, density = self.features(fold(text))
        bias, a, b = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + a * total + b * density))))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents per word beginning and whole word, summed per batch."""
    for batch in batches:
        seen = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = set(fold(text.as_py()).split())
            seen[toxic].update({f" {w[:n]}" for w in words for n in PREFIXES if len(w) >= n} | {f" {w} " for w in words})
        entries = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(entries, pa.string()), pa.array([seen[1][e] for e in entries], pa.int64()),
             pa.array([seen[0][e] for e in entries], pa.int64())], ["entry", "toxic", "clean"])


def _select(rows: list, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Weights of telling entries; a longer entry must tell more than the beginning it contains."""
    weights: dict[str, float] = {}
    for r in sorted(rows, key=lambda r: (len(r["entry"]), r["entry"])):
        weight = (math.log((r["toxic"] + 0.5) / (n_toxic + 1)) - math.log((r["clean"] + 0.5) / (n_clean + 1)))
        inside = max((weights.get(r["entry"][:n], 0.0) for n in range(2, len(r["entry"]))), default=0.0)
        if weight > max(2.0, inside + 1.0):
            weights[r["entry"]] = weight
    return weights


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by damped Newton steps, both classes with equal total weight."""
    x = np.column_stack([np.ones(len(x)), x])
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - y)) + 0.1 * w
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return tuple(float(v) for v in w)


def learn_lexicon(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Lexicon:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1), on about ``most`` labels if there are more.

    The labels are chosen before any text is read, so the chosen ids are few
    whatever the size of the corpus; their texts are fetched and stored once.
    Without both labels the lexicon is empty and every score is low.
    """
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    share = min(1.0, most / max(labels.count(), 1))
    few = (labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
           .select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    chosen = materialize(docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "toxic"), "labelled-texts")
    totals = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({})
    counted = (chosen.mapInArrow(_counts, "entry string, toxic bigint, clean bigint").groupBy("entry")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where((F.col("toxic") >= 2) & (F.col("toxic") * n_clean > 5 * F.col("clean") * n_toxic)).collect())
    lexicon = Lexicon(_select(counted, n_toxic, n_clean))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [lexicon.hits(fold(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([sorted({p for p, _ in h}) for h in hits], pa.list_(pa.string())), batch.column(1)],
                ["phrases", "toxic"])

    phrases = chosen.mapInArrow(found, "phrases array<string>, toxic int").select(F.explode("phrases").alias("p"), "toxic")
    harmless = (phrases.groupBy("p").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
                .where("toxic = 0 and n >= 3").collect())
    lexicon = Lexicon(lexicon.weights, frozenset(r["p"] for r in harmless))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [lexicon.features(fold(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in x], pa.float64()),
                                              pa.array([b for _, b in x], pa.float64()), batch.column(1)],
                                             ["total", "density", "toxic"])

    rows = chosen.mapInArrow(measured, "total double, density double, toxic int").collect()
    data = np.array([tuple(r) for r in rows], float)
    return Lexicon(lexicon.weights, lexicon.exceptions, _fit_curve(data[:, :2], data[:, 2]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs`` (doc_id, text); NULL counts as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lexicon.score(t.as_py()) for t in batch.column(1)], pa.float64())],
                ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
