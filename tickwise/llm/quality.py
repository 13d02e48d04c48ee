"""Document quality by weak supervision.

Each rule looks at one measure of a text and votes good (1), bad (-1) or
abstains (0).  Expectation-maximisation estimates from how the rules agree
over the whole corpus how often each votes good on good and on bad documents;
a document's score is the posterior probability of "good" given its votes.  A
rule that votes good on nearly everything so weighs nothing.  Only the counts
of the vote patterns (at most 3 to the number of rules, 2187) reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import free_name, spaced_words, whole

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
NO_LETTERS = r"[^\p{L}\p{M}]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _ordered_windows(words: Column) -> Column:
    """(hash, start) of every three-word window, in hash order."""
    return F.sort_array(F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda i: F.struct(F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"),
                           i.alias("at")))).otherwise(F.array().cast("array<struct<h:bigint,at:int>>")))


def _repeated_words(ordered: Column) -> Column:
    """Words inside the windows that occur at least twice.

    In hash order a window occurs again exactly if a neighbour has its hash.
    """
    again = F.transform(ordered, lambda w, k: F.when(
        (F.get(ordered, k - 1)["h"] == w["h"]) | (F.get(ordered, k + 1)["h"] == w["h"]), w["at"]))
    return F.aggregate(
        F.sort_array(F.array_compact(again)), F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda acc, at: F.struct((at + 3).alias("upto"),
                                 (acc["n"] + 3 - F.greatest(acc["upto"] - at, F.lit(0))).alias("n")),
        lambda acc: acc["n"]).cast("long")


def with_measures(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name`` of the measures that the rules judge.

    NULL and empty texts have zero in every measure.  The struct comes out of
    a one-element generator, which keeps later filters and uses of single
    measures from evaluating the text again.
    """
    words, lines, ordered = (free_name(docs, f"{name}_{n}") for n in ("words", "lines", "windows"))
    body = whole(F.col(text))
    split = docs.withColumns({
        words: spaced_words(F.col(text)),
        lines: F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0),
    }).withColumn(ordered, _ordered_windows(F.col(words)))
    measures = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col(ordered)).alias("n_repeat_words"),
        F.length(F.regexp_replace(body, NO_LETTERS, "")).cast("long").alias("n_letters"))
    return split.select(*docs.columns, F.explode(F.array(measures)).alias(name))


def base_failed(m: Column) -> Column:
    """Too short, or mostly repetition."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes(m: Column) -> dict[str, Column]:
    """One vote per rule from the measures ``m``."""
    n = F.greatest(m["n_words"], F.lit(1))
    mean_length = m["word_chars"] / n
    symbols, repeats = m["n_symbols"] / n, m["n_repeat_words"] / n
    dup_lines = m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1))
    letters = m["n_letters"] / F.greatest(m["word_chars"], F.lit(1))
    return {
        "length": _vote(m["n_words"] >= 2 * MIN_WORDS, m["n_words"] < MIN_WORDS),
        "word_length": _vote(mean_length.between(3, 10), (mean_length < 2) | (mean_length > 15)),
        "symbols": _vote(symbols < 0.02, symbols > 0.1),
        "dup_lines": _vote(dup_lines < 0.1, dup_lines > 0.3),
        "repeats": _vote(repeats < 0.2, repeats > 0.5),
        "words_per_line": _vote(n >= 8 * m["n_lines"], n < 3 * m["n_lines"]),
        "letters": _vote(letters >= 0.9, letters < 0.75),
    }


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of "good" before any vote, and how often each rule's votes on good and on bad documents are "good"."""

    prior: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    @property
    def accuracy(self) -> dict[str, float]:
        """Share of right votes of each rule, good and bad documents counting alike."""
        return {rule: (g + 1 - self.on_bad[rule]) / 2 for rule, g in self.on_good.items()}

    def score(self, m: Column) -> Column:
        """Posterior probability that the document is good."""
        odds = F.lit(self.prior)
        for rule, vote in votes(m).items():
            g, b = self.on_good[rule], self.on_bad[rule]
            odds = odds + F.when(vote > 0, _weight(1, g, b)).when(vote < 0, _weight(-1, g, b)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _weight(vote: int, on_good: float, on_bad: float) -> float:
    """What a vote adds to the log-odds of "good"."""
    if not vote:
        return 0.0
    return math.log(on_good / on_bad) if vote > 0 else math.log((1 - on_good) / (1 - on_bad))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rules: list[str], rounds: int = 50) -> VoteModel:
    """Expectation-maximisation over (votes, number of documents) patterns.

    A rule is taken to vote good at least as often on good documents as on bad
    ones, which also fixes which of the two classes is "good".  Two further
    votes at the rule's overall rate count for each class, so that a rule says
    little about a class it has hardly met.  Without documents the starting
    values are returned.
    """
    on_good, on_bad, share = [0.8] * len(rules), [0.2] * len(rules), 0.5
    total = sum(n for _, n in patterns)
    overall = [(sum(n for p, n in patterns if p[j] > 0) + 1) / (sum(n for p, n in patterns if p[j]) + 2)
               for j in range(len(rules))]
    for _ in range(rounds if total else 0):
        # Per rule: "good" votes and all votes, on good and on bad documents.
        counts, good = [[2 * rate, 2.0, 2 * rate, 2.0] for rate in overall], 0.0
        for pattern, n in patterns:
            odds = math.log(share / (1 - share)) + sum(map(_weight, pattern, on_good, on_bad))
            p = 1 / (1 + math.exp(-odds))
            good += n * p
            for count, v in zip(counts, pattern):
                if v:
                    count[0] += n * p * (v > 0)
                    count[1] += n * p
                    count[2] += n * (1 - p) * (v > 0)
                    count[3] += n * (1 - p)
        on_good = [min(0.99, max(0.01, c[0] / c[1])) for c in counts]
        on_bad = [min(g, max(0.01, c[2] / c[3])) for g, c in zip(on_good, counts)]
        share = min(0.95, max(0.05, good / total))
    return VoteModel(math.log(share / (1 - share)), dict(zip(rules, on_good)), dict(zip(rules, on_bad)))


def learn_votes(measured: DataFrame, name: str) -> VoteModel:
    """Fit the vote model on the documents of ``measured`` (see ``with_measures``) that pass the base limits.

    The others go whatever their votes, and would make "bad" mean short or repetitive.
    """
    m = F.col(name)
    ballot = votes(m)
    counted = (measured.where(~base_failed(m)).select(F.array(*ballot.values()).alias("votes"))
               .groupBy("votes").count().collect())
    return fit_votes(sorted((tuple(r["votes"]), r["count"]) for r in counted), list(ballot))


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that pass the base limits and score at least ``threshold``."""
    name = free_name(docs, "quality")
    measured = with_measures(docs, name, text)
    model = learn_votes(measured, name)
    m = F.col(name)
    return measured.where(~base_failed(m) & (model.score(m) >= threshold)).drop(name)
