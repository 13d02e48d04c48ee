"""License scan with a positional index of rare words.

Licences are known by short key phrases and by whole texts.  The corpus tells
which of their words are rarest; only those are indexed, each with the licence
entry and its position there.  A document's words are looked up in that index,
and every hit votes for the place at which the entry would have to start.
Where enough words of one entry agree on a place, its mandatory key phrase is
verified word by word.  Common words such as "by" never start a comparison,
and a licence text is found without its title.  The score is the share of an
entry's words that stand in place around a verified phrase.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.license_texts import TEXTS
from tickwise.llm.text import free_name, plain_words


@dataclass(frozen=True)
class License:
    label: str
    phrase: str
    notice: str

    @property
    def lead(self) -> int:
        """Words of the notice before the key phrase."""
        at = f" {self.notice} ".index(f" {self.phrase} ")
        return len(self.notice[:at].split())


# The licences whose phrases every scan reports.
BASE = [
    License("gpl", "gnu general public license", "under the terms of the gnu general public license as published by"),
    License("apache", "apache license", "licensed under the apache license version 2 0"),
    License("cc-by", "cc by", "licensed under cc by 4 0"),
    License("mit", "mit license", "released under the mit license"),
]
# Further licences, reported beside those.
MORE = [
    License("lgpl", "gnu lesser general public license",
            "under the terms of the gnu lesser general public license as published by"),
    License("agpl", "gnu affero general public license",
            "under the terms of the gnu affero general public license as published by"),
    License("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    License("epl", "eclipse public license", "under the terms of the eclipse public license"),
    License("bsd", "redistribution and use in source and binary forms",
            "redistribution and use in source and binary forms with or without modification are permitted"),
    License("isc", "permission to use copy modify and or distribute this software",
            "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    License("unlicense", "free and unencumbered software released into the public domain",
            "this is free and unencumbered software released into the public domain"),
    License("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    License("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    License("cc0", "cc0 1 0 universal", "cc0 1 0 universal public domain dedication"),
]
# Whole texts and notices, found by several rare words; the key phrase must stand in its place.
WHOLE = [License(label, phrase, " ".join(re.findall("[a-z0-9]+", text.lower()))) for label, phrase, text in TEXTS]
RARE_WORDS = 8  # indexed words of a whole text
VOTES = 3  # of which so many must agree on its place

# A place is one number: the entry's number above 40 bits, its first word (which may lie before the document) below.
_ENTRY = 1 << 40
_ZERO = 1 << 32


def document_frequency(split: DataFrame, words: str, licenses: list[License]) -> dict[str, int]:
    """Number of documents with each word of the licences (a bounded vocabulary)."""
    vocabulary = sorted({w for x in licenses for w in x.notice.split()})
    found = (split.select(F.explode(F.array_distinct(F.filter(words, lambda w: w.isin(vocabulary)))).alias("word"))
             .groupBy("word").count().collect())
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in found}


def rare_postings(phrases: list[License], texts: list[License], frequency: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """Indexed word -> (entry, position): the rarest word of each phrase and the rarest words of each text."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for entry, item in enumerate(phrases + texts):
        words = item.notice.split()
        if entry < len(phrases):
            phrase = range(item.lead, item.lead + len(item.phrase.split()))
            chosen = [min(phrase, key=lambda i: (frequency[words[i]], i))]
        else:
            rare = sorted(set(words), key=lambda w: (frequency[w], w))[:RARE_WORDS]
            chosen = [i for i, w in enumerate(words) if w in rare]
        for i in chosen:
            postings.setdefault(words[i], []).append((entry, i))
    return postings


def _strings(lists: list[list[str]]) -> Column:
    return F.array(*[F.array(*[F.lit(w) for w in x]) for x in lists])


def _entry(place: Column) -> Column:
    return F.shiftright(place, 40).cast("int")


def _start(place: Column) -> Column:
    return (place.bitwiseAND(F.lit(_ENTRY - 1)) - _ZERO).cast("int")


def _votes(words: Column, postings: dict[str, list[tuple[int, int]]]) -> Column:
    """Sorted places that the indexed words of a document vote for."""
    index = F.create_map(*[c for word, found in postings.items() for c in (
        F.lit(word), F.array(*[F.lit(entry * _ENTRY + _ZERO - i).cast("long") for entry, i in found]))])
    hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(list(postings)), F.struct(w.alias("word"), i.alias("at")))),
                    lambda h: h.isNotNull())
    return F.sort_array(F.flatten(F.transform(hits, lambda h: F.transform(index[h["word"]], lambda p: p + h["at"]))))


def scan_licenses(docs: DataFrame, text: str = "text", base: list[License] | None = None,
                  more: list[License] | None = None, whole: list[License] | None = None) -> DataFrame:
    """``docs`` with a struct column ``license``.

    It holds ``n_words``, ``base_places`` (start positions of the base
    phrases), ``base_labels`` and ``labels`` (sorted, distinct) and ``score``
    (0 to 1).  ``base`` and ``more`` are found by their key phrase alone,
    ``whole`` texts by their rare words and key phrase.  NULL and empty texts
    have no places, no labels and score 0; long texts are scanned whole.  An
    input column named ``license`` is kept; the result then takes the next
    free name, ``license_``.
    """
    base, more, whole = (given if given is not None else usual
                         for given, usual in ((base, BASE), (more, MORE), (whole, WHOLE)))
    phrases, known = base + more, base + more + whole
    words, votes, places, out = (free_name(docs, n) for n in ("license_words", "license_votes", "license_places", "license"))
    split = docs.withColumn(words, plain_words(F.col(text)))
    w, v, found = F.col(words), F.col(votes), F.col(places)
    postings = rare_postings(phrases, whole, document_frequency(split, words, known))
    keys, notices = _strings([x.phrase.split() for x in known]), _strings([x.notice.split() for x in known])
    leads, labels = F.array(*[F.lit(x.lead) for x in known]), F.array(*[F.lit(x.label) for x in known])

    def agreed(place: Column, i: Column) -> Column:
        """The place, if the votes that its entry needs stand in a row from here."""
        needed = F.when(place < len(phrases) * _ENTRY, 1).otherwise(VOTES)
        return F.when(F.get(v, i + needed - 1) == place, place)

    def phrase_at(place: Column) -> Column:
        return _start(place) + F.get(leads, _entry(place))

    def verified(place: Column) -> Column:
        key = F.get(keys, _entry(place))
        return F.when(phrase_at(place) >= 0, F.slice(w, phrase_at(place) + 1, F.size(key)) == key).otherwise(False)

    def share(place: Column) -> Column:
        """Share of the entry's words that stand in place."""
        notice, before = F.get(notices, _entry(place)), F.greatest(-_start(place), F.lit(0))
        rest = F.slice(notice, before + 1, F.size(notice))
        same = F.zip_with(rest, F.slice(w, _start(place) + before + 1, F.size(rest)), lambda a, b: a.eqNullSafe(b))
        return F.size(F.filter(same, lambda x: x)) / F.size(notice)

    def labelled(of: Column) -> Column:
        return F.array_sort(F.array_distinct(F.transform(of, lambda p: F.get(labels, _entry(p)))))

    of_base = F.filter(found, lambda p: p < len(base) * _ENTRY)
    scanned = (split.withColumn(votes, _votes(w, postings))
               .withColumn(places, F.filter(F.array_distinct(F.array_compact(F.transform(v, agreed))), verified)))
    return scanned.withColumn(out, F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.transform(of_base, phrase_at).alias("base_places"),
        labelled(of_base).alias("base_labels"),
        labelled(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, share)), F.lit(0.0)).alias("score"))).drop(words, votes, places)
