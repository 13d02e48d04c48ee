"""Licence, benchmark, quality and shard operators against plain-Python versions."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.llm import licenses, queries
from tickwise.llm.quality import fit_votes
from tickwise.llm.sharding import shard_evenly

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEM = " ".join(f"q{i}" for i in range(20))
# Made-up rows: NULL and empty texts, a repeated row, a repeated id, a NULL id, ties and a long text.
TEXTS = [
    (1, None), (2, ""), (3, " \t\n "), (4, "Released under the MIT License."), (4, "Released under the MIT License."),
    (4, "other text of the same id"), (None, "cc by cc by CC-BY nc 4.0"), (5, f"start {ITEM} end {ITEM[:60]}"),
    (6, "É é gnu general public license\nApache License\nApache License"), (7, "a b c d a b c d x"),
    (8, " ".join(f"w{i % 977} {ITEM if i % 5000 == 0 else 'of'}" for i in range(40_000))), (9, "Short Item here"),
    (10, "x " * 70), (11, ITEM.upper()),
]
ITEMS = [(1, ITEM), (2, "short item"), (3, None), (4, ""), (10, ITEM[6:]), (10, ITEM[6:])]


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def whole_table(spark, folder, name):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(
        *(["doc_id", "text"] if name == "documents" else ["item_id", "text"])).collect()]


@pytest.fixture(scope="module", params=["odd rows", "table", "empty"])
def folder(request, spark, tmp_path_factory):
    if request.param == "table":
        return data_dir("sf0.001")
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(*r, 1, "x") for r in TEXTS] if request.param == "odd rows" else []
    spark.createDataFrame(rows, "doc_id long, text string, words int, license string").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def same(found, wanted):
    assert Counter(found) == Counter(wanted)


def test_benchmark_overlap(spark, folder):
    windows = defaultdict(set)
    for item, text in whole_table(spark, folder, "benchmark"):
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])].add(item)
    sizes, wanted = {len(w) for w in windows}, []
    for doc, text in whole_table(spark, folder, "documents"):
        w, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        wanted.append((doc, len(w), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(w)))
    same([tuple(r) for r in queries.benchmark_overlap(spark, folder).collect()], wanted)


def test_license_labels(spark, folder):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    wanted = []
    for doc, text in whole_table(spark, folder, "documents"):
        w = words(text)
        places = [(i, label) for p, label in phrases.items() for i in range(len(w))
                  if w[i:i + len(p.split())] == p.split()]
        wanted.append((doc, len(w), len(places), min((i for i, _ in places), default=None),
                       max((i for i, _ in places), default=None), ",".join(sorted({x for _, x in places}))))
    found = queries.license_labels(spark, folder).collect()
    same([tuple(r)[:6] for r in found], wanted)
    for r in found:
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_whole_license_texts(spark):
    """Texts without their titles, cut or changed; single rare words or a missing key phrase give no label."""
    texts = {x.label: x.notice for x in licenses.WHOLE}
    mit = texts["mit"].split()
    rows = {
        "whole": (texts["mit"], ["mit"]), "inside": (f"made up words {texts['mit'].upper()} and more", ["mit"]),
        "changed": (" ".join("it" if w == "software" else w for w in mit), ["mit"]),
        "no key phrase": (" ".join(mit[20:]), []), "key phrase alone": (" ".join(mit[:13]), None),
        "shuffled": (" ".join(sorted(mit)), []), "two": (f"{texts['zlib']} {texts['bsd']} {texts['zlib']}", ["bsd", "zlib"]),
        "begun before": (" ".join(texts["bsd"].split()[15:]), ["bsd"]), "null": (None, []), "empty": ("", []),
    }
    docs = spark.createDataFrame([(name, text, 1) for name, (text, _) in rows.items()], "name string, text string, license int")
    found = {r["name"]: r["license_"] for r in licenses.scan_licenses(docs).collect()}
    for name, (_, labels) in rows.items():
        assert labels is None or found[name]["labels"] == labels, name
    assert found["whole"]["score"] == found["inside"]["score"] == found["two"]["score"] == 1
    assert 0.9 < found["changed"]["score"] < 1 and found["null"]["score"] == 0
    assert licenses.scan_licenses(docs.limit(0)).isEmpty()


def test_quality_measures(spark, folder):
    wanted = []
    for doc, text in whole_table(spark, folder, "documents"):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        grams = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i, g in enumerate(zip(w, w[1:], w[2:])) if grams[g] > 1 for k in range(3)}
        wanted.append((doc, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                       len(lines) - len(set(lines)), len(again), len(w) < 50 or 100 * len(again) > 50 * len(w)))
    found = queries.quality_votes(spark, folder).collect()
    same([tuple(r)[:7] for r in found], wanted)
    assert not any(r["kept"] and r["base_failed"] for r in found)


def test_sized_shards(spark, folder):
    found = queries.sized_shards(spark, folder).collect()
    wanted = [(d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()))
              for d, t in whole_table(spark, folder, "documents")]
    same([tuple(r)[:3] for r in found], wanted)
    loads, slots = Counter(), defaultdict(list)
    for r in found:
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(40))
    if found and max(r["size"] for r in found) * 40 < sum(loads.values()):
        assert len(loads) == 40 and max(loads.values()) - min(loads.values()) <= 0.05 * sum(loads.values()) / 40


@pytest.mark.parametrize("n_ranges", [4, 256])
def test_copies_share_a_shard(spark, n_ranges):
    """Only groups at a shard's border are cut, however large their texts are and however full a range is."""
    groups = [(g, 1 + g % 40, 7000 if g % 50 == 0 else 100 + g % 90) for g in range(600)] + [(600, 9000, 100)]
    rows = [(g, size, i) for g, copies, size in groups for i in range(copies)]
    records = spark.createDataFrame(rows, "g int, size long, i int").select(
        "g", "size", F.xxhash64("g").alias("group_hash"), F.xxhash64("g", "i").alias("own_hash"))
    loads, shards, slots = Counter(), defaultdict(set), defaultdict(list)
    for r in shard_evenly(records, 8, n_ranges).collect():
        loads[r["shard"]] += r["size"]
        shards[r["g"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(rows)
    assert max(loads.values()) - min(loads.values()) <= 0.02 * sum(loads.values()) / 8
    assert sum(len(s) - 1 for s in shards.values()) <= 7


def test_votes_recover_rule_accuracies():
    """Three good rules outvote one that guesses."""
    model = fit_votes([((1, 1, 1, 1), 400), ((1, 1, 1, -1), 400), ((-1, -1, -1, 1), 100), ((-1, -1, -1, -1), 100)],
                      ["a", "b", "c", "guess"])
    assert model.accuracy["a"] > 0.95 and model.accuracy["guess"] < 0.65 and 1 < model.prior < 2


def test_rules_that_always_vote_good_weigh_nothing():
    """Two rules that tell documents apart are not outvoted by five that never do."""
    model = fit_votes([((1,) * 7, 900), ((1,) * 5 + (-1, -1), 50), ((1,) * 5 + (-1, 0), 50)], list("abcdefg"))
    assert all(model.on_good[r] == model.on_bad[r] for r in "abcde")
    assert model.on_good["f"] > 0.9 and model.on_bad["f"] < 0.1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_quality_verdict_agrees_with_labels(spark, scale):
    labels = spark.read.parquet(f"{data_dir(scale)}/labels.parquet").select("doc_id", "quality").dropDuplicates(["doc_id"])
    found = queries.quality_votes(spark, data_dir(scale)).where("not base_failed").join(labels, "doc_id").collect()
    counts = Counter((r["quality"], r["kept"]) for r in found)
    assert counts[0, False] >= 0.95 * (counts[0, False] + counts[0, True]) > 0
    assert counts[1, True] >= 0.99 * (counts[1, False] + counts[1, True]) > 0
