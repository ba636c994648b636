"""Find software licences in texts with a positional index of rare licence words."""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.llm.common import stored
from payflow.llm.url_filter import LOWER, UPPER

#: Label, words that stand in a row, and a key phrase that the text must hold too.
TEMPLATES = [
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
    ("lgpl", "lesser general public license", "general public license"),
    ("agpl", "affero general public license", "general public license"),
    ("mpl", "mozilla public license", "public license"),
    ("epl", "eclipse public license", "public license"),
    ("bsd", "bsd license", "bsd license"),
    ("isc", "isc license", "isc license"),
    ("cc", "creative commons attribution", "creative commons"),
    ("apache-2.0", "apache license version 2 0", "apache license"),
    ("gpl-2.0", "general public license version 2", "general public license"),
    ("gpl-3.0", "general public license version 3", "general public license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software", "without restriction"),
    ("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted", "following conditions"),
]
BASE_LABELS = ("mit", "apache", "gpl")
#: Words too common to look up; the distance between the other words accounts for them.
COMMON = {"a", "and", "any", "are", "in", "is", "of", "or", "this", "to", "use", "with"}

SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _places(phrase: str) -> list[tuple[int, str]]:
    return [(i, w) for i, w in enumerate(phrase.split()) if w not in COMMON]


VOCABULARY = sorted({w for _, *phrases in TEMPLATES for p in phrases for _, w in _places(p)})


def _postings(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, number of words, and the places of licence words in each document."""
    lower = F.translate(F.coalesce(text_col, F.lit("")), UPPER, LOWER)
    split = documents.select(F.col(id_col), F.split(lower, SEPARATOR).alias("parts"))
    before = F.when(F.element_at("parts", 1) == "", 1).otherwise(0)  # a text may begin and end with a separator
    after = F.when((F.size("parts") > 1) & (F.element_at("parts", -1) == ""), 1).otherwise(0)
    place = F.transform("parts", lambda w, i: F.when(w.isin(VOCABULARY), F.struct(i.alias("at"), w.alias("word"))))
    return split.select(id_col, before.alias("before"), (F.size("parts") - before - after).cast("long").alias("n_words"),
                        F.filter(place, lambda p: p.isNotNull()).alias("places"))


def _starts(phrase: str, rarity: dict[str, float]) -> Column:
    """Where the phrase begins: its rarest word's places, intersected with those of its other words, each
    shifted by the word's distance from the phrase's first."""
    def shifted(offset: int, word: str) -> Column:
        return F.transform(F.filter("places", lambda p: p["word"] == word), lambda p: p["at"] - offset)

    rarest_first = sorted(_places(phrase), key=lambda x: -rarity[x[1]])
    found = reduce(F.array_intersect, (shifted(*x) for x in rarest_first))
    return F.when(F.exists("places", lambda p: p["word"] == rarest_first[0][1]), found).otherwise(F.array().cast("array<int>"))


def scan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, words, places of the three base phrases, labels and a score.

    `n_words` counts runs of ASCII letters, digits and characters beyond ASCII; `n_base` counts places of
    the base phrases, of which `first_word` and `last_word` are the smallest and largest (else null);
    `base_labels` and `labels` are distinct, sorted and comma-joined. `score` is the share of the text's
    licence words, weighted by rarity, that the found phrases explain.

    The texts are read once, to store the places of licence words; the rest works on these few. Null and
    empty texts have no words; repeated rows keep their own results; other columns are left out.
    """
    index = stored(_postings(documents, id_col, text_col), "licence-words")
    words = index.select(F.explode(F.array_distinct(F.transform("places", lambda p: p["word"]))).alias("word"))
    counts = {r["word"]: r["count"] for r in words.groupBy("word").count().collect()}  # a row for each vocabulary word at most
    total = index.count()
    rarity = {w: log((total + 2) / (counts.get(w, 0) + 1)) for w in VOCABULARY}

    found = index.withColumns({f"at_{i}": _starts(phrase, rarity) for i, (_, phrase, _) in enumerate(TEMPLATES)})
    holds = [F.when((F.size(f"at_{i}") > 0) & (F.lit(True) if key == phrase else F.size(_starts(key, rarity)) > 0), label)
             for i, (label, phrase, key) in enumerate(TEMPLATES)]
    base = F.concat(*(F.col(f"at_{i}") for i, (label, *_) in enumerate(TEMPLATES) if label in BASE_LABELS))
    labelled = found.select(
        id_col, "n_words", "before", base.alias("base"), F.array_sort(F.array_compact(F.array(*holds))).alias("holds"),
        F.array_distinct(F.transform("places", lambda p: p["word"])).alias("words"))

    weights = F.create_map(*(F.lit(x) for pair in rarity.items() for x in pair))
    explained_by = F.create_map(*(x for label, phrase, _ in TEMPLATES for x in (F.lit(label), F.array(*(F.lit(w) for _, w in _places(phrase))))))

    def weight(words: Column) -> Column:
        return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.element_at(weights, w))

    explained = F.array_intersect("words", F.flatten(F.transform("holds", lambda x: F.element_at(explained_by, x))))
    return labelled.select(
        id_col, "n_words", F.size("base").cast("long").alias("n_base"),
        (F.array_min("base") - F.col("before")).cast("long").alias("first_word"),
        (F.array_max("base") - F.col("before")).cast("long").alias("last_word"),
        F.array_join(F.filter("holds", lambda x: x.isin(*BASE_LABELS)), ",").alias("base_labels"), F.array_join("holds", ",").alias("labels"),
        F.when(F.size("holds") > 0, F.least(F.lit(1.0), weight(explained) / weight(F.col("words")))).otherwise(0.0).alias("score"),
    )
