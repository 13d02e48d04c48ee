"""Source divergence and collocations, compared with plain loops over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tickwise.llm import phrases, queries

SCHEMA = "doc_id long, text string, lang string, source string, item string, count int"


def made_up_docs(n=400, seed=3):
    draw = random.Random(seed)
    words = ["the", "The", "red", "fox", "of", "É", "été", "a1b", "x_y", "new york", "new\tyork", "in spite of", "z z", "\x1c"]
    marks = [" ", " ", " ", "  ", ". ", ", ", "\n", "\r\n", "\x0b", "!", "-"]
    docs = [(i, "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(60))),
             draw.choice(["en", "en", "de", "", None]), draw.choice(["s1", "s1", "s2", "s3", None, ""])) for i in range(n)]
    docs += [(n, None, "en", "silent"), (n, None, "en", "silent"), (None, "", "xx", "only"), (n + 1, "the red fox " * 20_000, "de", "s1"),
             (n + 2, "??", "xx", "other")]
    return [(*d, "extra", 1) for d in docs]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(made_up_docs(), SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/none/documents.parquet")
    return path


def expected_divergence(docs, top=200):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    rows = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= 3]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept} for s, c in groups.items()}
        for s in [s for s in groups if s is not None]:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in groups if o not in (s, None)]
            terms = [(t, (p[s][t] - p[None][t]) ** 2 // p[None][t]) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                rows += [(lang, s, part, i, v, r) for r, (i, v) in enumerate(items, 1) if part == "pair" or r <= top]
    return rows


def test_source_divergence(spark, folder):
    found = [tuple(r) for r in queries.source_divergence(spark, folder).collect()]
    assert sorted(found) == sorted(expected_divergence(made_up_docs()))
    assert queries.source_divergence(spark, f"{folder}/none").collect() == []


def expected_collocations(docs, longest=3, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or ("und" if lang is None else "")] += len(words)
            for size in range(1, longest + 1):
                counts[lang if lang is not None else "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


@pytest.mark.parametrize("bucket_bytes, hot_share", [(1_500_000, 0.9), (5000, 0.0001)])
def test_collocations(spark, folder, monkeypatch, bucket_bytes, hot_share):
    # Hot pairs are dealt by their third word and counted in parts.
    monkeypatch.setattr(phrases, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(phrases, "HOT_SHARE", hot_share)
    found = [tuple(r) for r in queries.collocations(spark, folder).collect()]
    assert sorted(found) == sorted(expected_collocations(made_up_docs()))
    assert queries.collocations(spark, f"{folder}/none").collect() == []


def test_suffixes_leave_a_task_in_small_batches(monkeypatch):
    texts = pa.record_batch([["en"] * 200, [f"word{i} of many, word{i} again" for i in range(200)]], ["lang", "text"])
    task = phrases._task(3, phrases._dealer(3, 50, np.array([], np.int64)))
    whole = [row for batch in task(iter([texts])) for row in batch.to_pylist()]
    monkeypatch.setattr(phrases, "SUFFIXES_SENT", 20)
    batches = list(task(iter([texts])))
    assert len(batches) > 10
    assert [row for batch in batches for row in batch.to_pylist()] == whole
