"""Licence notices in texts, found by their rare words, in Spark SQL functions.

A notice is known by a key phrase, which must be there word for word, and by the
words that usually follow. Common words such as "license" would make every second
text a candidate. So the documents that hold each word of the key phrases are
counted first, and each phrase is looked up by its two rarest words: both point to
a place where the notice would have to begin, and only where they agree is the
whole phrase compared.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What stands between words once A-Z are lower case: ASCII without letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The one character outside ASCII whose lower case is a single ASCII letter.
KELVIN_SIGN = "\u212a"


class Notice(NamedTuple):
    """A licence's label, its key phrase, and the words that usually follow."""

    label: str
    phrase: str
    rest: str = ""


#: Short references to a licence.
REFERENCES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

#: Further references, and openings of licence texts.
NOTICES = (
    *REFERENCES,
    Notice("all-rights-reserved", "all rights reserved"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("agpl-3", "gnu affero general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mpl-2", "mozilla public license version 2"),
    Notice("mpl-2", "mozilla public license v 2"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc0", "cc0 1 0"),
    Notice("mit", "permission is hereby granted free of charge", "to any person obtaining a copy of this software"),
    Notice("isc", "permission to use copy modify and or distribute this software", "for any purpose with or without fee"),
    Notice("bsd", "redistribution and use in source and binary forms", "with or without modification are permitted"),
    Notice("unlicense", "free and unencumbered software released into the public domain"),
)


def text_words(text: Column) -> Column:
    """The words of a text (null: none), with A-Z as a-z."""
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN_SIGN), F.lit("\ufffd")))
    return F.array_remove(F.split(plain, SEPARATORS), "")


def word_rarity(docs: DataFrame, words: Sequence[str], text: str = "text") -> dict[str, float]:
    """The inverse document frequency of each of ``words`` in ``docs``."""
    listed = F.array(*map(F.lit, words))
    rows = docs.select(F.explode(F.array_intersect(text_words(F.col(f"`{text}`")), listed)).alias("word"))
    counts = {r["word"]: r["n"] for r in rows.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    most = max(counts.values(), default=0)
    return {w: math.log((most + 1) / (counts.get(w, 0) + 1)) for w in words}


def rare_places(phrase: Sequence[str], rarity: Mapping[str, float]) -> tuple[int, int]:
    """The places in ``phrase`` of its two rarest words."""
    first, second = sorted(range(len(phrase)), key=lambda at: (-rarity[phrase[at]], at))[:2]
    return first, second


def _beginnings(hits: Column, phrases: Sequence[Sequence[str]], places: Sequence[int]) -> Column:
    """Where each notice would begin if a hit were the word at its place in
    ``places``, as ``beginning * notices + notice``."""
    postings: dict[str, list[Column]] = {}
    for n, (phrase, at) in enumerate(zip(phrases, places, strict=True)):
        postings.setdefault(phrase[at], []).append(F.struct(F.lit(n).alias("notice"), F.lit(at).alias("at")))
    index = F.create_map(*(c for word, found in postings.items() for c in (F.lit(word), F.array(*found))))
    return F.flatten(
        F.transform(
            F.filter(hits, lambda h: F.map_contains_key(index, h["word"])),
            lambda h: F.transform(index[h["word"]], lambda p: (h["at"] - p["at"]) * len(phrases) + p["notice"]),
        )
    )


def find_licences(docs: DataFrame, notices: Sequence[Notice] = NOTICES, text: str = "text") -> DataFrame:
    """``docs`` with the licence notices in its ``text`` column.

    Adds or replaces ``n_words`` and ``notices``: an array of ``start`` (words before
    it), ``label``, ``phrase`` and ``share``, the part of the notice's words that stand
    in their places, by start. Every place of a key phrase is found. All other columns
    stay, but ``text`` goes. A null or empty text has no words; equal rows get equal
    notices. A key phrase needs at least two words.
    """
    phrases = [n.phrase.split() for n in notices]
    rarity = word_rarity(docs, sorted({w for p in phrases for w in p}), text)
    places = [rare_places(p, rarity) for p in phrases]
    rare = sorted({p[at] for p, pair in zip(phrases, places, strict=True) for at in pair})

    others = [c for c in docs.columns if c not in (text, "n_words", "notices")]
    read = docs.select(
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("record"),
        text_words(F.col(f"`{text}`")).alias("words"),
    )
    marked = F.transform("words", lambda w, at: F.when(w.isin(rare), F.struct(w.alias("word"), at.alias("at"))))
    hits = F.when(
        F.arrays_overlap("words", F.array(*map(F.lit, rare))), F.filter(marked, lambda h: h.isNotNull())
    )
    read = read.select("record", "words", hits.alias("hits"))
    agreed = F.array_intersect(
        _beginnings(F.col("hits"), phrases, [a for a, _ in places]),
        _beginnings(F.col("hits"), phrases, [b for _, b in places]),
    )
    known = F.array(
        *(
            F.struct(
                F.lit(n.label).alias("label"),
                F.lit(n.phrase).alias("phrase"),
                F.array(*map(F.lit, p)).alias("words"),
                F.array(*map(F.lit, [*p, *n.rest.split()])).alias("all"),
            )
            for n, p in zip(notices, phrases, strict=True)
        )
    )
    candidates = F.transform(
        F.filter(agreed, lambda c: c >= 0),
        lambda c: F.struct(
            F.floor(c / len(notices)).cast("int").alias("start"), known[c % len(notices)].alias("notice")
        ),
    )

    def in_place(c: Column, part: str) -> Column:
        """The text's words where those of the notice should stand."""
        return F.slice("words", c["start"] + 1, F.size(c["notice"][part]))

    def share(c: Column) -> Column:
        pairs = F.arrays_zip(in_place(c, "all").alias("is"), c["notice"]["all"].alias("should"))
        return F.size(F.filter(pairs, lambda p: p["is"] == p["should"])) / F.size(c["notice"]["all"])

    found = F.transform(
        F.filter(candidates, lambda c: in_place(c, "words") == c["notice"]["words"]),
        lambda c: F.struct(
            c["start"].alias("start"),
            c["notice"]["label"].alias("label"),
            c["notice"]["phrase"].alias("phrase"),
            share(c).alias("share"),
        ),
    )
    none = F.array().cast("array<struct<start:int,label:string,phrase:string,share:double>>")
    return read.select(
        *(F.col(f"record.`{c}`").alias(c) for c in others),
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.array_sort(found), none).alias("notices"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in the ``documents`` table: places of the short references,
    their labels, all labels, and how complete the best notice is."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_licences(docs).withColumn(
        "short", F.filter("notices", lambda n: n["phrase"].isin([r.phrase for r in REFERENCES]))
    )

    def labels(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(notices)["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("short").cast("long").alias("n_base"),
        F.array_min(F.col("short")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("short")["start"]).cast("long").alias("last_word"),
        labels("short").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["share"]), F.lit(0.0)).alias("score"),
    )
