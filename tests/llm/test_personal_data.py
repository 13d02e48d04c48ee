"""Personal data: fixed patterns against plain regular expressions, the tagger on made-up values."""

import hashlib
import random
import re

import numpy as np
import pytest

from tickwise.llm import personal_data as pd_spans
from tickwise.llm import queries
from tickwise.llm.span_tagger import N_CLASSES, SpanTagger, character_classes

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, d in enumerate(reversed(digits)):
        total += int(d) if place % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


def expected(text):
    found = []
    for n, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((*m.span(), n))
    return found


def made_up_texts():
    draw = random.Random(4)
    parts = ["a@b.co", "@", ".", "x", "_", "+1", "0", "12", "255", "256", "007", " ", "-", "4111 1111-1111 1111", "(3)", "é",
             "é@ü.de", "10.0.0.1", "+49 30 1234567", "\n", "79927398713", "4012888888881881", "²"]
    return ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(4000)]


def test_fixed_patterns():
    for text in made_up_texts():
        assert pd_spans.pattern_spans(text) == expected(text), text
    long_run = "a" * 300_000 + " " + "1" * 300_000 + "@" * 100_000
    assert pd_spans.pattern_spans(long_run) == []


def test_gradients_are_slopes():
    tagger = SpanTagger.fresh(("one", "two"), 3, seed=1)
    draw = np.random.default_rng(1)
    codes, tags = draw.integers(0, N_CLASSES, (6, 2)), draw.integers(0, 5, (6, 2))
    _, slopes = tagger.gradients(codes, tags)
    for values, slope in zip(tagger.parameters(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        middle, losses = values[at], []
        for step in (0.01, -0.01):
            values[at] = middle + step
            losses.append(tagger.gradients(codes, tags)[0])
        values[at] = middle
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slope[at], rel=0.02, abs=2e-3)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghilmnorstu", k=draw.randrange(2, 9))) for _ in range(300)]
    return [" ".join(draw.choices(words, k=draw.randrange(20, 200))) + draw.choice([".", " 2024", " 12:30"]) for _ in range(400)]


@pytest.fixture(scope="module")
def tagger(spark, corpus):
    return pd_spans.learn_tagger(spark.createDataFrame([(t,) for t in corpus[:200]], "text string"))


def test_tagger_on_held_out_texts(corpus, tagger):
    draw, texts, places = random.Random(2), [], []
    for n, text in enumerate(corpus[200:]):
        kind = n % 4
        value = pd_spans.made_up_value(kind, ["maria", "jones", "office"], draw)
        while not pd_spans.plausible(kind, value) or pd_spans.pattern_spans(value):
            value = pd_spans.made_up_value(kind, ["maria", "jones", "office"], draw)
        cut = text.rfind(" ", 0, draw.randrange(10, len(text))) + 1
        texts.append(f"{text[:cut]}{value} {text[cut:]}")
        places.append((cut, cut + len(value), kind, False))
    hits = sum(place in spans for place, spans in zip(places, pd_spans.all_spans(texts, tagger)))
    assert hits >= 0.75 * len(texts)
    assert sum(map(len, pd_spans.all_spans(corpus[200:], tagger))) <= 2


def test_spans_across_windows(corpus, tagger):
    # The same value is found wherever it stands in a text of several windows.
    value = "(555) 010-4477"  # made up
    text = " ".join(corpus[210:214])
    found = [pd_spans.all_spans([f"{text[:cut]} {value} {text[cut:]}"], tagger)[0] for cut in range(100, 500, 23)]
    assert sum((cut + 1, cut + 15, 3, False) in spans for cut, spans in zip(range(100, 500, 23), found)) >= len(found) - 2


def test_every_window_is_read(corpus, tagger):
    # Made up; neither a digit, an @ nor a spelled dot stands near these addresses.
    text = " ".join(corpus[210:214]).translate({ord(c): None for c in "0123456789"})
    found = 0
    for cut in range(100, 500, 23):
        at = text.rfind(" ", 0, cut) + 1
        spans = pd_spans.all_spans([f"{text[:at]}maria (at) office.org {text[at:]}"], tagger)[0]
        found += (at, at + 21, 0, False) in spans
    assert found >= 14


def plain_best_path(scores, moves):
    best, back = scores[0], []
    for now in scores[1:]:
        step = best[:, None] + moves
        back.append(step.argmax(axis=0))
        best = step.max(axis=0) + now
    path = [int(best.argmax())]
    for before in reversed(back):
        path.append(int(before[path[-1]]))
    return path[::-1]


def test_paths_are_searched_only_where_spans_may_be(corpus, tagger):
    # Made-up addresses stand in every tenth text.
    texts = [t[:150] + (" maria (at) office.org" if n % 10 == 0 else "") for n, t in enumerate(corpus[200:])]
    texts.sort(key=len)
    lengths = np.array([len(t) for t in texts])
    codes = np.zeros((lengths.max(), len(texts)), np.uint8)
    for n, text in enumerate(texts):
        codes[:len(text), n] = character_classes(text)
    scores = tagger.scores(codes, lengths)
    tagged = np.array([any(plain_best_path(scores[:, :, n], tagger.moves)) for n in range(len(texts))])
    searched = tagger._may_hold_spans(scores)
    assert tagged.sum() >= 10 and searched[tagged].all()
    assert searched.sum() <= tagged.sum() + 20
    assert {w for w, *_ in tagger.spans(codes, lengths)} == set(np.flatnonzero(tagged).tolist())


def test_query(spark, tmp_path, monkeypatch, tagger):
    monkeypatch.setattr(pd_spans, "learn_tagger", lambda docs: tagger)
    rows = [(n, t) for n, t in enumerate([None, "", "", *made_up_texts()[:300], "b " * 20_000 + " +1 (377) 555-0271"])]
    made = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    made.write.parquet(f"{tmp_path}/documents.parquet")
    made.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    for doc, text in rows:
        spans = expected(text)
        names = [f"{list(PATTERNS)[k]}:{a}:{b}" for a, b, k in spans]
        row = found[doc]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[2] == k for s in spans) for k in range(4)]
        assert row.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert set(names) <= set(row.spans.split(","))
    assert queries.personal_data_spans(spark, f"{tmp_path}/none").collect() == []
