"""Personal data in texts: fixed patterns, and a learned tagger for the spellings they miss.

The patterns find e-mail addresses, network addresses, payment cards and
international phone numbers as they are usually written.  People also write
``anna (at) example dot org`` or leave out the plus of a phone number.  A
character tagger (:mod:`tickwise.llm.span_tagger`) learns such spans from
pieces of the corpus: those in which the patterns found something, and others
into which made-up values are written in many spellings.  It reads whole texts
in overlapping windows, and what the windows find is put together per text.

NULL and empty texts have no spans.  Texts of any length are read whole;
memory is bounded by the longest single text.  Repeated rows each give a row,
and an empty table gives an empty result.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.span_tagger import SpanTagger, character_classes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, stop, place of the kind in KINDS

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")  # cannot fail after a digit, so long runs are read once
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ to both sides, which stays linear on long runs of letters.
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = at - (len(name) - len(name.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        at, parts = run.start(), run[0].split(".")
        for first in range(0, len(parts) - 3, 4):
            four = parts[first:first + 4]
            stop = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield at, stop
            at = stop + 1


def pattern_spans(text: str, luhn: bool = True) -> list[Span]:
    """Spans of the fixed patterns by kind, then start; without ``luhn``, any 13 to 19 digits look like a card."""
    found = [(a, b, 0) for a, b in _emails(text)] + [(a, b, 1) for a, b in _addresses(text)]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m[0])
            if 13 <= len(digits) <= 19 and (not luhn or passes_luhn(digits)):
                found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


# -- other spellings --------------------------------------------------------

_AT = ["@", " @ ", " at ", " (at) ", "(at)", " [at] ", "[at]", " AT "]
_DOT = [".", " dot ", " (dot) ", "(dot)", " [dot] ", "[dot]", " DOT "]
# n: any digit
_PHONES = ["(nnn) nnn-nnnn", "nnn-nnn-nnnn", "nnn nnn nnnn", "nnn.nnn.nnnn", "0nnn nnn nn nn", "0nn/nnnnnnn", "0nnn-nnnnnn",
           "00nn nnn nnnnnn", "00nn-nn-nnnnnnn", "+nn (0) nnn/nnnnnn", "+n (nnn) nnn-nnnn", "0n nn nn nn nn", "0n.nn.nn.nn.nn"]
_OTHER_NUMBERS = ["20nn-0n-1n", "1n:nn:nn", "1n.0n.20nn", "n,nnn.nn", "nnnn", "nn", "n.nn.n", "20nn-20nn", "nnn nnn", "nnnnnnnnnnnn",
                  "20nn-0n-1n 1n:nn", "nn/nn/20nn", "$nn.nn", "nnn-n-nn", "nnnnnn"]


def _filled(form: str, draw: random.Random) -> str:
    return "".join(draw.choice(string.digits) if c == "n" else c for c in form)


def made_up_value(kind: int, words: list[str], draw: random.Random) -> str:
    """A made-up address or number of a kind in one of many spellings."""
    if kind == 0:
        at, dot = draw.choice(_AT), draw.choice(_DOT)
        name = draw.choice(["{0}", "{0}.{1}", "{0}{2}", "{0}_{1}", "{0}.{2}"]).format(
            draw.choice(words), draw.choice(words), draw.randrange(100))
        host = [draw.choice(words) + draw.choice(["", str(draw.randrange(10))]) for _ in range(draw.choice([1, 1, 2]))]
        return name + at + dot.join([*host, draw.choice(["com", "org", "net", "de", "fr", "es", "io", "edu", "co"])])
    if kind == 1:
        return draw.choice(["[.]", " . ", "(.)", ".", " dot "]).join(str(draw.randrange(256)) for _ in range(4))
    if kind == 2:
        groups = draw.choice([(4, 4, 4, 4), (4, 6, 5), (4, 4, 4, 4), (4, 4, 4, 1)])
        return draw.choice([".", "/", "_", "  ", " - ", "-", " "]).join(_filled("n" * n, draw) for n in groups)
    return _filled(draw.choice(_PHONES), draw)


_SPELLED_AT = re.compile(r"\s*[\[({]\s*at\s*[\])}]\s*|\s+at\s+|\s*@\s*", re.I)
_SPELLED_DOT = re.compile(r"\s*[\[({]\s*(?:dot|\.)\s*[\])}]\s*|\s+dot\s+|\s+\.\s+", re.I)
_ADDRESS = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}")


def plausible(kind: int, value: str) -> bool:
    """The exact check of a tagged span: it must be a value of its kind once its spelling is undone."""
    if "\n" in value:
        return False
    if kind == 0:
        spelled = _SPELLED_DOT.sub(".", _SPELLED_AT.sub("@", value))
        # "Ask at example.org" is no address: one of its signs must be written as in one.
        return _ADDRESS.fullmatch(spelled) is not None and re.search(r"@|[\[({]|\sdot\s", value, re.I) is not None
    if kind == 1:
        parts = _SPELLED_DOT.sub(".", value).split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    digits = _digits(value)
    if any(c.isalpha() for c in value):
        return False
    if kind == 2:
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and len(digits) < len(value)


# -- learning ---------------------------------------------------------------

SNIPPET = 96


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to eight pieces of each text: around pattern spans, and others."""
    for batch in batches:
        pieces = []
        for text in batch.column(0).to_pylist():
            draw = random.Random(len(text))
            spans = pattern_spans(text, luhn=False)
            for start, stop, _ in draw.sample(spans, min(4, len(spans))):
                at = max(0, min(start, stop - 1 - draw.randrange(SNIPPET)))
                pieces.append(text[at:at + SNIPPET])
            for _ in range(4):
                at = draw.randrange(max(1, len(text) - SNIPPET))
                pieces.append(text[at:at + SNIPPET])
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string())], ["piece"])


def labelled_snippets(pieces: list[str], count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags of ``count`` snippets: as found, or with a made-up value or number written in."""
    draw = random.Random(seed)
    pieces = sorted(p for p in pieces if p.strip()) or ["no text"]
    words = sorted({w for p in pieces for w in re.findall(r"[A-Za-z]{2,12}", p)}) or ["name"]
    codes, tags = np.zeros((count, SNIPPET), np.uint8), np.zeros((count, SNIPPET), np.int64)
    for row in range(count):
        text, kind, cut = draw.choice(pieces), None, 0
        choice = draw.random()
        value = ""
        if choice < 0.75:
            cut = draw.randrange(len(text))
            cut = max(text.rfind(" ", 0, cut), text.rfind("\n", 0, cut)) + 1
            if choice < 0.55:
                kind = draw.randrange(len(KINDS))
                value = made_up_value(kind, words, draw)
            else:
                value = _filled(draw.choice(_OTHER_NUMBERS), draw)
        left, right = text[:cut], text[cut:]
        if value and right:
            right = draw.choice([" ", " ", ". ", ", ", "\n"]) + right
        spans = pattern_spans(left, luhn=False)
        if kind is not None:
            spans.append((cut, cut + len(value), kind))
        after = cut + len(value)
        spans += [(a + after, b + after, k) for a, b, k in pattern_spans(right, luhn=False)]
        whole = left + value + right
        # A value near the end of the piece stays inside the snippet.
        shift = max(0, min(after + draw.randrange(20), len(whole)) - SNIPPET)
        seen = character_classes(whole)[shift:shift + SNIPPET]
        codes[row, :len(seen)] = seen
        for start, stop, k in sorted(spans, key=lambda s: -s[2]):
            start, stop = max(start - shift, 0), min(stop - shift, SNIPPET)
            if start < stop:
                tags[row, start:stop] = 2 * k + 2
                tags[row, start] = 2 * k + 1
    return codes, tags


def learn_tagger(docs: DataFrame, rows: int = 2000, snippets: int = 12_000, units: int = 12, rounds: int = 300) -> SpanTagger:
    """Fit the tagger on pieces of about ``rows`` texts of ``docs``, chosen by hash so that a rerun learns the same.

    The bound holds for this sample only; :func:`find_personal_data` reads every text.
    """
    share = max(1, docs.count() // rows)
    texts = docs.select("text").where("text <> ''").where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    pieces = [r.piece for r in texts.mapInArrow(_pieces, "piece string").limit(8 * rows).collect()]
    codes, tags = labelled_snippets(pieces, snippets)
    return SpanTagger.fresh(KINDS, units, seed=1).fit(codes, tags, rounds)


# -- finding ----------------------------------------------------------------

WINDOW, OVERLAP = 192, 64
WINDOWS_AT_ONCE = 256
CHARACTERS_AT_ONCE = 4_000_000


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[Span]]:
    """What the tagger finds in each text, put together from overlapping windows that cover all of it."""
    codes = [character_classes(t) for t in texts]
    joined = np.concatenate([np.zeros(0, np.uint8), *codes])
    windows, base = [], 0  # (length, start in joined, text)
    for n, part in enumerate(codes):
        last = max(0, len(part) - WINDOW)
        if len(part):
            windows += [(min(WINDOW, len(part)), base + start, n) for start in [*range(0, last, WINDOW - OVERLAP), last]]
        base += len(part)
    offsets = np.cumsum([0] + [len(p) for p in codes])
    windows.sort()
    found: list[list[Span]] = [[] for _ in texts]
    for first in range(0, len(windows), WINDOWS_AT_ONCE):
        block = windows[first:first + WINDOWS_AT_ONCE]
        lengths, starts = np.array([w[0] for w in block]), np.array([w[1] for w in block])
        steps = np.arange(lengths.max())[:, None]
        seen = np.where(steps < lengths, joined[np.minimum(starts + steps, len(joined) - 1)], 0)
        for w, start, stop, kind in tagger.spans(seen, lengths):
            _, at, n = block[w]
            at -= int(offsets[n])
            found[n].append((start + at, stop + at, kind))
    return [_reconciled(spans) for spans in found]


def _reconciled(spans: list[Span]) -> list[Span]:
    """Pieces of one kind that overlap are one span; where kinds overlap, the longest span stays."""
    merged: list[list[int]] = []
    for start, stop, kind in sorted(spans, key=lambda s: (s[2], s[0])):
        if merged and merged[-1][2] == kind and start < merged[-1][1]:
            merged[-1][1] = max(stop, merged[-1][1])
        else:
            merged.append([start, stop, kind])
    return _without_overlaps([], sorted(map(tuple, merged), key=lambda s: (s[0] - s[1], s)))


def _without_overlaps(fixed: list[Span], more: list[Span]) -> list[Span]:
    """Those of ``more``, in this order, that overlap neither ``fixed`` nor an earlier one."""
    taken, kept = set(), []
    for start, stop, _ in fixed:
        taken.update(range(start, stop))
    for span in more:
        places = range(span[0], span[1])
        if taken.isdisjoint(places):
            taken.update(places)
            kept.append(span)
    return kept


def _to_word_edges(text: str, span: Span) -> Span:
    """The span with the words that it cuts, without signs around it."""
    start, stop, kind = span
    while start > 0 and text[start - 1] in _LOCAL and stop - start < WINDOW:
        start -= 1
    while stop < len(text) and text[stop] in _LOCAL and stop - start < WINDOW:
        stop += 1
    while stop > start and not text[stop - 1].isalnum():
        stop -= 1
    while start < stop and not (text[start].isalnum() or text[start] in "(+"):
        start += 1
    return start, stop, kind


def all_spans(texts: list[str], tagger: SpanTagger) -> list[list[tuple[int, int, int, bool]]]:
    """(start, stop, kind, by pattern) of each text's personal data, by kind, then start."""
    result = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        fixed = pattern_spans(text)
        widened = (_to_word_edges(text, s) for s in tagged)
        more = _without_overlaps(fixed, [s for s in widened if plausible(s[2], text[s[0]:s[1]])])
        result.append(sorted([(*s, True) for s in fixed] + [(*s, False) for s in more], key=lambda s: (s[2], s[0])))
    return result


SPANS = "array<struct<start:bigint,stop:bigint,kind:string,by_pattern:boolean>>"


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Personal data of ``docs`` (doc_id, text): doc_id and ``spans``, an array of (start, stop, kind, by_pattern).

    Positions are code points, ``stop`` exclusive.  ``by_pattern`` tells the
    spans of the fixed patterns from those that the tagger adds.
    """
    fields = [("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size = 0, 0
            lengths = [len(t.as_py() or "") for t in batch.column(1)]
            for row, length in enumerate(lengths, 1):
                size += length
                if size >= CHARACTERS_AT_ONCE or row == len(lengths):
                    part = batch.slice(first, row - first)
                    found = all_spans([t or "" for t in part.column(1).to_pylist()], tagger)
                    spans = [[{"start": a, "stop": b, "kind": KINDS[k], "by_pattern": p} for a, b, k, p in s] for s in found]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(pa.struct(fields)))],
                                                     ["doc_id", "spans"])
                    first, size = row, 0

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, spans {SPANS}")
