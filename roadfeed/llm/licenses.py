"""License phrases and notices in documents, found by an exact set-similarity join.

Templates are compared with text blocks by containment: the share of a
template's distinct words that a block holds. The words of all templates are
ordered by how often the corpus has them. A block that holds enough of a
template must hold one of its rarest words, so only the places of these few
words are looked at (prefix filter). Blocks with too few words, and blocks with
too few template words from the one that matched on in this order, are dropped
(length and positional filters) before the words themselves are compared.

Words are runs of letters, digits and non-ASCII characters, with A-Z folded.
"""

from __future__ import annotations

import json
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Template(NamedTuple):
    label: str
    text: str
    containment: float | None = 0.8
    """None: the words must stand one after the other."""

    def words(self) -> list[str]:
        return self.text.split()


PHRASES = (
    Template("mit", "under the mit license", None),
    Template("apache-2", "apache license version 2", None),
    Template("cc-by-nc", "cc by nc", None),
)
# Opening or defining sentences of widely used licenses.
NOTICES = (
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("apache-2", "you may not use this file except in compliance with the apache license"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by", "this work is licensed under a creative commons attribution international license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)


def folded(words: Column) -> Column:
    return F.translate(words, UPPER, LOWER)


def word_order(words: DataFrame, templates: tuple[Template, ...]) -> dict[str, int]:
    """Rank of each template word by its count in ``words(words)``, rarest first. One row per template word is collected."""
    vocabulary = sorted({word for template in templates for word in template.words()})
    counts = (
        words.select(F.explode("words").alias("word"))
        .where(F.lower("word").isin(vocabulary))
        .groupBy(folded(F.col("word")).alias("word"))
        .count()
        .where(F.col("word").isin(vocabulary))
    )
    found = {row["word"]: row["count"] for row in counts.collect()}
    return {word: rank for rank, word in enumerate(sorted(vocabulary, key=lambda word: (found.get(word, 0), word)))}


KEYS = "key string, label string, phrase boolean, offset int, template array<string>, half int, needed int, later array<string>"


def prefixes(templates: tuple[Template, ...], order: dict[str, int]) -> tuple[Column, set[str]]:
    """The rarest words of each template, one of which every matching block holds: a struct for each, and the words.

    ``later`` has the word itself and all of the template's that come after it in
    the order. The structs travel as one literal, as long templates have many.
    """
    rows, rare = [], set()
    for template in templates:
        words = template.words()
        ranked = sorted(set(words), key=order.get)
        phrase = template.containment is None
        needed = len(ranked) if phrase else ceil(template.containment * len(ranked))
        for at, word in enumerate(ranked[: len(ranked) - needed + 1]):
            rare.add(word)
            row = (word, template.label, phrase, words.index(word), words if phrase else ranked, len(words), needed, ranked[at:])
            rows.append(dict(zip([column.split()[0] for column in KEYS.split(", ")], row)))
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{KEYS.replace(' ', ': ').replace(',:', ',')}>>"), rare


def can_hold(block: Column, later: Column, needed: Column) -> Column:
    """Whether a block has enough words for a template of which it holds none before the first of ``later``.

    The rarest word that the two share passes whenever they share enough. The
    template itself always has enough words left, as only its rarest are matched.
    """
    return F.size(F.array_intersect(block, later)) >= needed


def scan(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licenses named in each text.

    Returns a row per input row: doc_id, n_words, places (where phrases stand:
    structs of the first word's number, from 0, and the label), notices (labels
    of the notices that a block holds) and containment (the largest found).
    For each notice, a block is twice as long as it, and the next one starts
    halfway, so that a whole notice always lies in one. A null text is empty,
    repeated rows are judged apart, and an empty table gives an empty result.
    """
    templates = phrases + notices
    words = docs.select("doc_id", F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)).alias("words"))
    order = word_order(words, templates)
    rows, rare = prefixes(templates, order)
    keys = F.broadcast(docs.sparkSession.range(1).select(F.inline(rows)))

    # Each text also gives one row without a word, which carries its length.
    places = (
        words.withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", "words", F.posexplode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("at", "word"))
        .where(F.col("word").isNull() | F.lower("word").isin(sorted(rare)))
        .withColumn("key", folded(F.col("word")))
        .join(keys, "key", "left")
    )
    start = F.col("at") - F.col("offset")
    run = lambda begin, length: F.transform(F.slice("words", F.greatest(begin, F.lit(0)) + 1, length), folded)
    half = F.col("half")
    block = F.floor(F.col("at") / half).cast("int") * half
    held = lambda begin: F.when(
        (F.size("words") - begin >= F.col("needed")) & can_hold(run(begin, 2 * half), F.col("later"), F.col("needed")),
        F.size(F.array_intersect(run(begin, 2 * half), F.col("template"))),
    ).otherwise(0)
    judged = places.select(
        "row",
        "doc_id",
        "at",
        "word",
        "label",
        F.when(F.col("phrase") & (start >= 0) & (run(start, F.size("template")) == F.col("template")), start).alias("place"),
        F.when(~F.col("phrase"), F.greatest(held(block), held(F.greatest(block - half, F.lit(0)))) / F.size("template")).alias("share"),
        (F.col("needed") / F.size("template")).alias("least"),
    )
    notice = F.col("share") >= F.col("least")
    return judged.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("word").isNull(), F.col("at"))).cast("long").alias("n_words"),
        F.collect_list(F.when(F.col("place").isNotNull(), F.struct(F.col("place").cast("long").alias("word"), "label"))).alias("places"),
        F.collect_set(F.when(notice, F.col("label"))).alias("notices"),
        F.coalesce(F.max(F.when(F.col("place").isNotNull(), F.lit(1.0)).when(notice, F.col("share"))), F.lit(0.0)).alias("containment"),
    ).drop("row")
