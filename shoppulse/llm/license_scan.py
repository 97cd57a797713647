"""Licence notices in documents, found through a positional index of rare words.

Every notice is a sequence of words.  Counting in how many documents each of its
words occurs gives the notice's rarest words; only these are looked up in a
text.  A hit at position p of a word that stands at offset o in the notice
suggests that the notice starts at p - o.  Where all rare words of a notice
agree on a start, the notice's mandatory key phrase is compared word by word.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Anything that is not a letter, a digit or outside ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 2


@dataclass(frozen=True)
class Notice:
    """``key`` must stand in the text; ``whole`` is the longer wording that the score measures."""

    label: str
    key: str
    whole: str = ""
    basic: bool = False


# Short phrases that name a licence, then wordings of common licence texts.
NOTICES = (
    Notice("mit", "under the mit license", basic=True),
    Notice("apache-2", "apache license version 2", basic=True),
    Notice("cc-by-nc", "cc by nc", basic=True),
    Notice("apache-2-notice", "licensed under the apache license", "licensed under the apache license version 2 0"),
    Notice("cc-by-nc-4", "cc by nc 4", "licensed under cc by nc 4 0"),
    Notice("mit-grant", "permission is hereby granted free of charge",
           "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("bsd-terms", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("gpl", "gnu general public license", "under the terms of the gnu general public license"),
    Notice("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
)


def scan_words(text: Column) -> Column:
    """A text's words with A-Z lower-cased; other letters keep their case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def word_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of a fixed vocabulary occurs."""
    own = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    return {r["word"]: r["count"] for r in own.groupBy("word").count().collect()}


def rare_offsets(notice: Notice, frequencies: dict[str, int]) -> list[int]:
    """Offsets in the key phrase of its words with the highest inverse document frequency."""
    words = notice.key.split()
    return sorted(sorted(range(len(words)), key=lambda i: (frequencies.get(words[i], 0), i))[:RARE_WORDS])


def rare_word_index(words: DataFrame, notices: tuple[Notice, ...]) -> dict[str, list[tuple[int, int]]]:
    """For each rare word, the notices (by number) and offsets at which it stands."""
    frequencies = word_frequencies(words, sorted({w for n in notices for w in n.key.split()}))
    index: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        for offset in rare_offsets(notice, frequencies):
            index.setdefault(notice.key.split()[offset], []).append((number, offset))
    return index


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Find licence notices in whole texts.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of
    the basic phrases), ``first_word`` and ``last_word`` (their smallest and
    largest start, from 0, else null), ``base_labels``, ``labels`` (all notices'
    labels, sorted and joined by commas) and ``score`` (the best share of a
    notice's whole wording, 0 without any).  Null and empty texts have no words.
    """
    # A one-element explode keeps later steps from splitting the text again.
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.explode(F.array(scan_words(F.col("text")))).alias("words"))
    index = rare_word_index(words, notices)
    at = F.transform("words", lambda w, i: F.when(w.isin(list(index)), i))
    hits = F.filter(at, lambda i: i.isNotNull())
    # Per hit, the notices it suggests with their starts.
    postings = F.create_map(*[x for word, found in index.items() for x in (
        F.lit(word), F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(o).alias("offset")) for n, o in found]))])
    starts = F.flatten(F.transform("hits", lambda i: F.transform(
        postings[F.get("words", i)], lambda p: F.struct(p["notice"].alias("notice"), (i - p["offset"]).alias("start")))))
    needed = F.array(*[F.lit(min(RARE_WORDS, len(n.key.split()))) for n in notices])
    keys = F.array(*[F.array(*map(F.lit, n.key.split())) for n in notices])
    agreed = F.filter(F.array_distinct("starts"), lambda s: (s["start"] >= 0) & (
        F.size(F.filter("starts", lambda t: t == s)) == F.get(needed, s["notice"])))
    verified = F.filter("agreed", lambda s: F.slice("words", s["start"] + 1, F.size(F.get(keys, s["notice"])))
                        == F.get(keys, s["notice"]))

    wholes = F.array(*[F.array(*map(F.lit, (n.whole or n.key).split())) for n in notices])
    shifts = F.array(*[F.lit(len((n.whole or n.key).partition(n.key)[0].split())) for n in notices])

    def share(s: Column) -> Column:
        whole = F.get(wholes, s["notice"])
        same = F.filter(F.transform(whole, lambda w, i: w == F.get("words", s["start"] - F.get(shifts, s["notice"]) + i)),
                        lambda x: x)
        return F.size(same) / F.size(whole)

    labels = F.array(*[F.lit(n.label) for n in notices])
    basic = F.array(*[F.lit(i) for i, n in enumerate(notices) if n.basic])
    named = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda s: F.get(labels, s["notice"])))), ",")
    no_place = F.array().cast("array<struct<notice:int,start:int>>")
    found = (words.withColumn("hits", F.explode(F.array(hits)))
             .withColumn("starts", F.explode(F.array(F.when(F.size("hits") > 0, starts).otherwise(no_place))))
             .withColumn("agreed", F.explode(F.array(agreed)))
             .withColumn("places", F.explode(F.array(verified)))
             .withColumn("base", F.filter("places", lambda s: F.array_contains(basic, s["notice"]))))
    base_starts = F.transform("base", lambda s: s["start"])
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min(base_starts).cast("long").alias("first_word"), F.array_max(base_starts).cast("long").alias("last_word"),
        named("base").alias("base_labels"), named("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", share)), F.lit(0.0)).alias("score"))
