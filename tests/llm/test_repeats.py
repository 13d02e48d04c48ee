"""Repeated byte strings against a table of all substrings."""

import random
from collections import Counter, defaultdict

import pytest

from tickwise.llm.repeats import repeated_spans, cut_repeats


def brute(texts, length):
    places = defaultdict(list)
    for n, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            places[text[i:i + length]].append((n, i))
    hit = [set() for _ in texts]
    for found in places.values():
        for n, i in found if len(found) > 1 else ():
            hit[n].update(range(i, i + length))
    return [bytes(b for i, b in enumerate(t) if i not in hit[n]) for n, t in enumerate(texts)], [len(h) for h in hit]


@pytest.mark.parametrize("bucket_runs", [1000, 3])
def test_same_as_brute_force(spark, bucket_runs, monkeypatch):
    random.seed(5)
    word = lambda: "".join(random.choice("abcé ") for _ in range(30))
    passages = [word() * 1 + "".join(word() for _ in range(20)) for _ in range(3)]
    texts = [None, "", "short", "a" * 900, "xy" * 300]
    for i in range(40):
        cut = random.choice(passages)
        a = random.randrange(0, 120)
        texts.append("".join(word() for _ in range(random.randrange(12))) + cut[a:a + random.choice([200, 390, 420, 560])]
                     + "".join(word() for _ in range(random.randrange(12))))
    texts += texts[10:12]
    rows = [(None if i == 7 else i // 2 if i > 43 else i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept, n_gone = brute([(t or "").encode() for t in texts], 400)
    if bucket_runs == 1000:
        found = cut_repeats(docs).collect()
        assert Counter((r["doc_id"], bytes(r["kept"])) for r in found) == Counter(
            (d, k) for (d, _), k in zip(rows, kept))
    else:
        found = repeated_spans(docs, 400, bucket_runs).collect()
        assert sum(s["stop"] - s["start"] for r in found for s in r["spans"]) == sum(n_gone)
    assert sum(n_gone) > 5000


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
