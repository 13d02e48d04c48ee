"""Secrets in texts, found with one automaton for all rules.

The rules are sequences of byte classes.  Their joint search automaton is
determinised by subset construction and minimised, which gives one transition
array; a text is read once, byte by byte, whatever the number of rules.  Only
lines on which the automaton stops are looked at again, to get exact spans;
private keys, which go on over many lines, are looked for in the whole text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

ALNUM = string.ascii_letters + string.digits
Part = tuple[str, int, int | None]  # characters, least and most repetitions (None: any number)


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` gives the span; the match counts if group ``group`` has at
    least ``least`` characters.  ``shapes`` are sequences of character classes
    of which every counted match contains one; they are what the automaton
    looks for, and short ones keep it small.  Matches may contain line breaks
    only if ``across_lines`` is set.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    shapes: tuple[tuple[Part, ...], ...] = field(default=(), compare=False)
    across_lines: bool = False


def _any_case(word: str) -> tuple[Part, ...]:
    return tuple((c.lower() + c.upper() if c.isalpha() else c, 1, 1) for c in word)


def _exactly(text: str) -> tuple[Part, ...]:
    return tuple((c, 1, 1) for c in text)


NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
_NAME = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n)
                 for n in ["password", "passwd", "secret", "token"]) + "|[aA][pP][iI]_?[kK][eE][yY]"
_VALUE = ALNUM + "+/_.=-"
BASE = [
    Rule("assign", rf"""({_NAME})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, tuple(
        (*_any_case(n), ("\"'", 0, 1), (" ", 0, None), (":=", 1, 1), (" ", 0, None), ("\"'", 0, 1), (_VALUE, 6, 6))
        for n in NAMES)),
    Rule("access", r"AKIA[A-Z0-9]+", 20, 0, ((*_exactly("AKIA"), (string.ascii_uppercase + string.digits, 2, 2)),)),
    Rule("hex", r"[0-9a-f]+", 24, 0, (((string.digits + "abcdef", 24, 24),),)),
]
_KEY = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_GAP = r"(?:[\s>]|\\[nr])*"  # line breaks, also escaped ones, indents and quote marks
# From the BEGIN line through the END line; without one, to the end of the base64 lines, of which the last may be short.
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY}(?:[^-]*(?:-(?!----(?:BEGIN|END) )[^-]*)*-----END {_KEY}"
    rf"|(?:{_GAP}[A-Z][A-Za-z-]*: [^\n]*\n)*(?:{_GAP}[A-Za-z0-9+/=]{{16,}})+"
    r"(?:\s*\n[ \t>]*[A-Za-z0-9+/]{1,15}={0,2}(?=\s*(?:\n|$)))?(?:\s*\n[ \t>]*=[A-Za-z0-9+/]{4}(?=\s*(?:\n|$)))?|)")
MORE = [
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{30,}", 0, 0, ((*_exactly("gh"), ("opsur", 1, 1), ("_", 1, 1),
                                                         (ALNUM, 2, 2)),)),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0, ((*_exactly("eyJ"), (ALNUM + "_-", 1, 1)),)),
    Rule("private_key", _PRIVATE_KEY, 0, 0, (_exactly("-----BEGIN "),), across_lines=True),
]


@dataclass(frozen=True)
class Automaton:
    """``classes`` maps bytes to symbols; ``moves[state + symbol]`` is the next state; ``hit`` is final."""

    classes: bytes
    moves: list[int]
    start: int
    hit: int

    def finds(self, data: bytes) -> bool:
        state, moves = self.start, self.moves
        for symbol in data.translate(self.classes):
            state = moves[state + symbol]
        return state == self.hit


def compile_rules(rules: list[Rule]) -> Automaton:
    """One minimal automaton that ends in ``hit`` if a text contains any shape of any rule."""
    items: list[tuple[frozenset[int], str]] = []  # position: bytes, and how often they come
    starts = []
    for shape in (s for r in rules for s in r.shapes):
        starts.append(len(items))
        for chars, least, most in shape:
            of = frozenset(chars.encode())
            items += [(of, "one")] * least + ([(of, "many")] if most is None else [(of, "maybe")] * (most - least))
        items.append((frozenset(), "end"))

    def reach(positions: set[int]) -> frozenset[int]:
        found, todo = set(), list(positions)
        while todo:
            p = todo.pop()
            if p not in found:
                found.add(p)
                if items[p][1] in ("many", "maybe"):
                    todo.append(p + 1)
        return frozenset(found)

    # Bytes that every position treats alike share a symbol.
    alike: dict[tuple, int] = {}
    classes = bytes(alike.setdefault(tuple(b in of for of, _ in items), len(alike)) for b in range(256))
    sample = [classes.index(s) for s in range(len(alike))]

    first = reach(set(starts))
    states, table, final = {first: 0}, [], "hit"
    for current in (queue := [first]):
        row = []
        for byte in sample:
            step = {p if items[p][1] == "many" else p + 1 for p in current if byte in items[p][0]}
            after = reach(step) | first
            if any(items[p][1] == "end" for p in after):
                row.append(final)
                continue
            if after not in states:
                states[after] = len(states)
                queue.append(after)
            row.append(states[after])
        table.append(row)
    hit = len(table)
    table = [[hit if s == final else s for s in row] for row in table] + [[hit] * len(sample)]

    # States stay together while all their moves lead into the same blocks.
    block, n = [int(s == hit) for s in range(len(table))], 2
    while True:
        names: dict[tuple, int] = {}
        block = [names.setdefault((block[s], *(block[t] for t in row)), len(names)) for s, row in enumerate(table)]
        if len(names) == n:
            break
        n = len(names)
    width, moves = len(sample), [0] * (n * len(sample))
    for s, row in enumerate(table):
        moves[block[s] * width:(block[s] + 1) * width] = [block[t] * width for t in row]
    return Automaton(classes, moves, block[0] * width, block[hit] * width)


class SecretFinder:
    def __init__(self, rules: list[Rule]):
        self.automaton = compile_rules(rules)
        self.rules = [(r.kind, re.compile(r.pattern), r.group, r.least) for r in rules]
        self.across = [n for n, r in enumerate(rules) if r.across_lines]
        self.within = [n for n, r in enumerate(rules) if not r.across_lines]

    def _matches(self, part: str, at: int, rules: list[int]) -> Iterator[tuple[int, int, int, str]]:
        """(start, rule, end, kind) of the counted matches in ``part``, which begins at ``at``."""
        for n in rules:
            kind, pattern, group, least = self.rules[n]
            for m in pattern.finditer(part):
                if len(m[group]) >= least:
                    yield at + m.start(), n, at + m.end(), kind

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """(start, end, kind) of every secret, by start, then in the order of the rules."""
        if not text or not self.automaton.finds(text.encode("utf-8", "surrogatepass")):
            return []
        found, at = list(self._matches(text, 0, self.across)), 0
        for line in text.split("\n"):
            if self.automaton.finds(line.encode("utf-8", "surrogatepass")):
                found += self._matches(line, at, self.within)
            at += len(line) + 1
        return [(start, end, kind) for start, _, end, kind in sorted(found)]

    def redact(self, text: str | None) -> str | None:
        """``text`` with every secret replaced by its kind in brackets; overlapping ones become one."""
        merged: list[list] = []
        for start, end, kind in self.spans(text):
            if merged and start < merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end, kind])
        for start, end, kind in reversed(merged):
            text = f"{text[:start]}[{kind}]{text[end:]}"
        return text


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Secrets of ``docs`` (doc_id, text): doc_id and ``spans``, an array of (start, stop, kind).

    Positions are code points, ``stop`` exclusive.  NULL and empty texts have
    an empty array.  Every input row gives one row.
    """
    finder = SecretFinder(BASE + MORE if rules is None else rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            spans = [[{"start": a, "stop": b, "kind": k} for a, b, k in finder.spans(t.as_py())]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, spans array<struct<start:bigint,stop:bigint,kind:string>>")


def redact_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced; other columns and the row count are unchanged."""
    finder = SecretFinder(BASE + MORE if rules is None else rules)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([finder.redact(t.as_py()) for t in batch.column(at)], pa.string())
            yield batch.set_column(at, "text", texts)

    return docs.mapInArrow(clean, docs.schema)
