"""How the vocabulary of each source differs from the other sources of its language.

Terms are runs of letters: one ``bytes.translate`` lowers A-Z and blanks every
separator of a text, ``bytes.split`` gives its terms and a ``Counter`` per
document how often each occurs.  A task adds the counters of a source up
before anything is shuffled.

A source's share of a term is ``1 + floor(10^9 (count + 1) / (N + V))`` for the
``V`` terms that at least three documents of the language hold, of which ``N``
occurrences fall to the source; the divergence of shares ``p`` from ``q`` is
``floor((p - q)^2 / q)``.  All of it is whole-number arithmetic.

NULL languages, sources and texts count as empty.  Sources without terms take
part with ``N = 0``.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text import whole
from tickwise.session import materialize

UNIT = 1_000_000_000
BLANKED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
ENTRIES_AT_ONCE = 1_000_000
PARTS = 200


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) to (lang, source, term, count, docs), added up over the batches of a task.

    The empty term marks each source that occurs.
    """
    counts: dict[tuple[str, str], Counter] = {}
    docs: dict[tuple[str, str], Counter] = {}

    def rows() -> pa.RecordBatch:
        columns: list[list] = [[], [], [], [], []]
        for (lang, source), found in counts.items():
            columns[0] += [lang] * len(found)
            columns[1] += [source] * len(found)
            columns[2] += found.keys()
            columns[3] += found.values()
            columns[4] += map(docs[lang, source].__getitem__, found)
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        arrays[2] = arrays[2].cast(pa.string())
        counts.clear()
        docs.clear()
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "count", "docs"])

    entries = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            of_doc = Counter(text.encode().translate(BLANKED).split())
            key = lang, source
            if key not in counts:
                counts[key], docs[key] = Counter({b"": 0}), Counter()
            before = len(counts[key])
            counts[key].update(of_doc)
            docs[key].update(of_doc.keys())
            entries += len(counts[key]) - before
            if entries > ENTRIES_AT_ONCE:
                yield rows()
                entries = 0
    yield rows()


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 (count + 1) / total)``, three digits at a time so that 64 bits suffice."""
    rest, quotient = count + 1, 0
    for _ in range(3):
        whole_part, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + whole_part
    return 1 + quotient


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial divergences of all pairs of sources of a language, from the terms that at least one of them holds."""
    sums: dict[str, list] = {}  # language: sources, their shares of an absent term, divergence and terms by pair
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for lang in pc.unique(table["lang"]).to_pylist():
            part = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
            terms, totals = part["sources"].chunk(0), part["totals"][0].values
            names = totals.field("source")
            size = len(names)
            whole_size = totals.field("n").to_numpy() + part["terms"][0].as_py()
            if lang not in sums:
                absent = share(np.zeros(size, np.int64), np.maximum(whole_size, 1))
                sums[lang] = [names.to_pylist(), absent, np.zeros((size, size), np.int64), np.zeros((size, size), np.int64)]
            _, absent, value, covered = sums[lang]
            flat = terms.flatten()
            column = pc.index_in(flat.field("source"), value_set=names).to_numpy()
            row = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy())
            count = flat.field("count").to_numpy()
            present = count > 0
            row, column, count = row[present], column[present], count[present]
            step = max(1, 2_000_000 // size)
            for first in range(0, len(terms), step):
                here = slice(*np.searchsorted(row, [first, first + step]))
                p = np.tile(absent, (min(step, len(terms) - first), 1))
                held = np.zeros(p.shape, bool)
                p[row[here] - first, column[here]] = share(count[here], whole_size[column[here]])
                held[row[here] - first, column[here]] = True
                for g in range(size):
                    rows = np.flatnonzero(held[:, g])
                    other, lacking, own = p[rows], ~held[rows], p[rows, g][:, None]
                    value[g] += _divergence(own, other).sum(0)
                    value[:, g] += (_divergence(other, own) * lacking).sum(0)
                    covered[g] += len(rows)
                    covered[:, g] += lacking.sum(0)
    for lang, (names, absent, value, covered) in sums.items():
        for g, name in enumerate(names):
            others = np.delete(np.arange(len(names)), g)
            arrays = [pa.array([lang] * len(others), pa.string()), pa.array([name] * len(others), pa.string()),
                      pa.array([names[h] for h in others], pa.string()), pa.array(value[g, others]),
                      pa.array(covered[g, others]), pa.array(_divergence(absent[g], absent[others]))]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "source", "item", "value", "covered", "absent"])


def _share(count: Column, total: Column) -> Column:
    wide = (count + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", wide, total.cast("decimal(20,0)")) + 1


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergences within each language of ``docs`` (lang, source, text): lang, source, part, item, value, rank.

    Part ``pair``: from each other source of the language, over all kept
    terms.  Part ``term``: from the language as a whole, for the ``top_terms``
    terms that the source holds more often.  Ranks go by value, then item.
    """
    texts = docs.select(*[whole(F.col(c)).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(count_terms, "lang string, source string, term string, count bigint, docs bigint")
    # Dealt by term once; both groupings below keep that layout.
    by_source = (counts.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    terms = materialize(
        by_source.groupBy("lang", "term")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"),
             F.collect_list(F.struct("source", "count")).alias("sources"))
        .where((F.col("docs") >= least_docs) | (F.col("term") == "")), "terms")

    held = terms.select("lang", "term", F.col("count").alias("lang_count"), F.inline("sources"))
    totals = held.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    langs = terms.groupBy("lang").agg(F.sum("count").alias("lang_n"), F.count_if(F.col("term") != "").alias("terms"))
    sources = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("totals"))

    # A language's terms are dealt to many tasks, each with a copy of the few rows on its sources.
    part = F.pmod(F.xxhash64("term"), F.lit(PARTS)).alias("part")
    about = langs.join(sources, "lang").select("lang", "terms", "totals", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    pairs = (terms.select("lang", "sources", part).join(about, ["lang", "part"])
             .mapInArrow(_pair_sums, "lang string, source string, item string, value bigint, covered bigint, absent bigint")
             .groupBy("lang", "source", "item")
             .agg(F.sum("value").alias("value"), F.sum("covered").alias("covered"), F.max("absent").alias("absent"))
             .join(langs, "lang")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("value") + (F.col("terms") - F.col("covered")) * F.col("absent")).alias("value")))
    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(place))

    p = _share(F.col("count"), F.col("n") + F.col("terms"))
    q = _share(F.col("lang_count"), F.col("lang_n") + F.col("terms"))
    apart = F.col("p") - F.col("q")
    marked = (held.where("count > 0").join(totals.join(langs, "lang"), ["lang", "source"])
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
              .where("p > q")
              .select("lang", "source", "part", "item", F.call_function("div", apart * apart, F.col("q")).alias("value"))
              .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top_terms))
    return pairs.unionByName(marked)
