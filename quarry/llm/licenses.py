"""Licence notices in texts, found through a positional index of rare words.

Every phrase, and the key phrase of every notice, is indexed by its word that is rarest in the
corpus, with its place inside the phrase. Where such a word stands in a text, the place tells
where the phrase would begin; the words there are then compared. The rest of a notice is sought
near its key phrase, so other words may stand in between. All of it happens
within a text's own row, so nothing is shuffled but the word statistics.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import literal_words, plain_words


@dataclass(frozen=True)
class Notice:
    """A licence's wording, and the key phrase in it without which nothing counts as this licence."""

    label: str
    wording: str
    key_phrase: str


# Short phrases that count wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual notices of common licences, their headings, and sentences of the licence texts themselves.
NOTICES = (
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("apache", "licensed under the apache license", "apache license"),
    Notice("apache", "apache license version 2 0", "apache license"),
    Notice("apache", "licensed under apache 2 0", "apache 2 0"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "the mit license mit", "mit license mit"),
    Notice("mit", "mit license copyright c", "mit license"),
    Notice(
        "mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "copy of this software and associated documentation files",
    ),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    Notice("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    Notice("gpl", "redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("lgpl", "gnu lesser general public license version", "lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    Notice("agpl", "gnu affero general public license version", "affero general public license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("mpl", "licensed under the mozilla public license", "mozilla public license"),
    Notice("mpl", "mozilla public license version 2 0", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use"),
    Notice("bsd", "released under the bsd license", "bsd license"),
    Notice("bsd", "bsd 3 clause license", "bsd 3 clause"),
    Notice("bsd", "bsd 2 clause license", "bsd 2 clause"),
    Notice("cc-by", "licensed under a creative commons attribution license", "creative commons attribution"),
    Notice("cc-by", "creative commons attribution 4 0 international", "creative commons attribution"),
    Notice("cc0", "dedicated to the public domain under cc0", "cc0"),
    Notice("cc0", "cc0 1 0 universal", "cc0"),
)
# Share of a notice's words that must stand in or near its key phrase.
LEAST_SHARE = 0.7
# Other words that may stand between those of a notice, on each side of its key phrase.
SLACK = 6


def word_rarity(docs: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, float]:
    """Inverse document frequency over all of ``docs`` of each word of ``vocabulary``."""
    found = docs.select(F.explode(F.array_intersect(plain_words(text), literal_words(vocabulary))).alias("word"))
    # At most one row per word of the vocabulary.
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def _places(hits: Column, words: Column, phrase: list[str], rarity: dict[str, float]) -> Column:
    """Where ``phrase`` stands word for word, looked up by its rarest word."""
    rare = min(range(len(phrase)), key=lambda i: (-rarity[phrase[i]], i))
    begins = F.transform(F.filter(hits, lambda i: F.get(words, i) == phrase[rare]), lambda i: i - rare)

    def stands(first: Column) -> Column:
        same = first >= 0
        for k, word in enumerate(phrase):
            same &= F.coalesce(F.get(words, F.when(first >= 0, first + k)) == word, F.lit(False))
        return same

    return F.filter(begins, stands)


def _best_share(places: Column, words: Column, wording: list[str], key: list[str]) -> Column:
    """Largest share of ``wording`` in and near ``key`` at one of ``places``; 0 without any.

    Words before and after the key phrase are sought on their own side, each distinct one once.
    """
    offset = next(i for i in range(len(wording)) if wording[i:i + len(key)] == key)
    before, after = wording[:offset], wording[offset + len(key):]

    def near(side: list[str], first: Column, last: Column) -> Column:
        return F.size(F.array_intersect(F.slice(words, first + 1, last - first), literal_words(side))) if side else F.lit(0)

    def share(start: Column) -> Column:
        end = start + len(key)
        found = near(before, F.greatest(start - len(before) - SLACK, F.lit(0)), start) + near(after, end, end + len(after) + SLACK)
        return (found + len(key)) / (len(set(before)) + len(set(after)) + len(key))

    return F.coalesce(F.array_max(F.transform(places, share)), F.lit(0.0))


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES, text: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words, n_base, first_word, last_word, base_labels, labels, score`` added.

    ``n_base`` counts the places of all ``phrases``; ``first_word`` and ``last_word``
    are the smallest and largest word number at which one starts (null without any).
    ``labels`` adds the notices that match. ``score`` is the best share of a phrase's or notice's words
    that stand together, 0 where nothing matches. Labels are distinct, sorted and joined
    by commas. Null and empty texts have no words. Columns of ``docs`` with one of these names are replaced.
    """
    split = lambda s: re.findall(r"\w+", s.lower())
    bases, keys = [split(p) for p in phrases], [split(n.key_phrase) for n in notices]
    rarity = word_rarity(docs, sorted({w for phrase in bases + keys for w in phrase}), text)
    index = {min(phrase, key=lambda w: -rarity[w]) for phrase in bases + keys}

    words, hits = F.col("__words"), F.col("__hits")
    marked = docs.withColumn("__words", plain_words(text))
    numbers = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1)).otherwise(F.array().cast("array<int>"))
    marked = marked.withColumn("__hits", F.filter(numbers, lambda i: F.get(words, i).isin(*sorted(index))))

    for k, phrase in enumerate(bases):
        marked = marked.withColumn(f"__base_{k}", _places(hits, words, phrase, rarity))
    # Notices with the same key phrase share its places.
    numbers = {key: k for k, key in enumerate(dict.fromkeys(map(tuple, keys)))}
    marked = marked.withColumns({f"__key_{k}": _places(hits, words, list(key), rarity) for key, k in numbers.items()})
    marked = marked.withColumns({
        f"__notice_{k}": _best_share(F.col(f"__key_{numbers[tuple(key)]}"), words, split(notice.wording), key)
        for k, (notice, key) in enumerate(zip(notices, keys, strict=True))
    })

    places = F.concat(*[F.col(f"__base_{k}") for k in range(len(phrases))])
    named = [F.when(F.size(f"__base_{k}") > 0, F.lit(label)) for k, label in enumerate(phrases.values())]
    more = [F.when(F.col(f"__notice_{k}") >= LEAST_SHARE, F.lit(n.label)) for k, n in enumerate(notices)]
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")
    best = F.greatest(F.lit(0.0), *[F.when(F.col(f"__notice_{k}") >= LEAST_SHARE, F.col(f"__notice_{k}")) for k in range(len(notices))])
    marked = marked.withColumn("__places", places)
    added = {
        "n_words": F.size(words).cast("long"),
        "n_base": F.size("__places").cast("long"),
        "first_word": F.array_min("__places").cast("long"),
        "last_word": F.array_max("__places").cast("long"),
        "base_labels": joined(named),
        "labels": joined(named + more),
        "score": F.when(F.size("__places") > 0, 1.0).otherwise(best),
    }
    return marked.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], *[v.alias(c) for c, v in added.items()])


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every row of the ``documents`` table in folder ``root``."""
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
