"""Finds licence notices in texts: an exact similarity join of text blocks with templates of notices.

A text is cut into overlapping blocks of words, long enough that any notice of a template's length lies whole in one of
them. A block matches a template if it holds a given share of the template's distinct words, whatever their order and what
stands between them. The join looks only where a match can be:

* prefix: words are ordered by how often all texts use them, the rarest first. To hold the share asked for, a block must
  hold one of the template's first few words in this order, so blocks are reached by those rare words alone;
* length: a block with fewer of the templates' words than the share asks for cannot match;
* position: from the first shared word on, enough words must be left on both sides.

What passes is compared exactly. Phrases are templates of which every word is asked for; they count at each place where
their words stand one after the other.

Everything is built of Spark expressions. Only the templates' own words, a list bounded by the templates, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm.written import written

# Label and words of phrases that must stand word for word.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Label and text of notices that are found in other wordings too.
NOTICES = (
    ("mit", "under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "under the apache license version 2"),
    ("gpl", "under the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "under cc by nc"),
    ("cc-by-sa", "under cc by sa"),
)
# Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8

# Runs of digits, letters and characters beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _required(n_words: int, share: float) -> int:
    return math.ceil(share * n_words - 1e-9)


def _templates(phrases, notices, containment: float) -> list[tuple[str, list[str], int]]:
    """Label, words, and for notices the number of distinct words asked for (phrases: 0, every word in its place)."""
    return [(label, text.split(), 0) for label, text in phrases] + [
        (label, text.split(), _required(len(set(text.split())), containment)) for label, text in notices]


def _known_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Each text's number of words, and place and form of those that occur in templates."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_WORD), F.lit(0))
    placed = F.transform("_words", lambda word, i: F.struct(i.alias("place"), F.lower(word).alias("word"), F.octet_length(word).alias("size")))
    # Only A-Z are lower-cased: a letter beyond ASCII that becomes one of a-z gets shorter.
    known = F.filter(placed, lambda x: x["word"].isin(vocabulary) & (x["size"] == F.octet_length(x["word"])))
    return docs.select("doc_id", words.alias("_words")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.transform(known, lambda x: F.struct(x["place"].alias("place"), x["word"].alias("word"))).alias("known"))


def _by_rarity(known: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words, the rarest in the texts first."""
    counts = known.select(F.explode("known.word").alias("word")).groupBy("word").count()
    found = {row["word"]: row["count"] for row in counts.collect()}  # at most one row for each word of the templates
    return sorted(vocabulary, key=lambda word: (found.get(word, 0), word))


def _blocks(known: DataFrame, first_words: list[str], half: int) -> DataFrame:
    """Blocks of 2 * ``half`` words, one beginning every ``half`` words, that hold one of ``first_words``."""
    near = known.filter(F.exists("known", lambda x: x["word"].isin(first_words)))
    hits = near.select("row", F.inline("known"))
    own = F.floor(F.col("place") / half)
    hits = hits.withColumn("block", F.explode(F.array(own, own - 1)))
    blocks = hits.groupBy("row", "block").agg(
        F.max(F.col("word").isin(first_words)).alias("_near"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("hits"))
    return blocks.filter("_near").drop("_near")


def find_notices(docs: DataFrame, phrases=PHRASES, notices=NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text): doc_id, n_words, n_base (places of phrases), first_word and
    last_word (first and last such place, counted in words from 0, or NULL), base_labels (labels of phrases found), labels
    (those of notices too; both distinct, sorted, joined by commas) and score (largest share of a notice's or phrase's words
    found together).

    Words are told apart as in the templates: runs of digits, letters and characters beyond ASCII, with A-Z in lower case. A
    NULL or empty text has no words, no labels and a score of 0. Repeated rows are documents of their own.
    """
    templates = _templates(phrases, notices, containment)
    vocabulary = sorted({word for _, words, _ in templates for word in words})
    known = written(_known_words(docs, vocabulary), "license-words")
    order = _by_rarity(known, vocabulary)
    rank = {word: i for i, word in enumerate(order)}

    rows = []
    for label, words, required in templates:
        ranked = sorted({rank[word] for word in words})
        need = required or len(ranked)
        # Without one of these words, too few are left to reach what is asked for.
        rows += [(order[first], place, ranked, need, label, words if not required else None)
                 for place, first in enumerate(ranked[:len(ranked) - need + 1])]
    prefixes = docs.sparkSession.createDataFrame(
        rows, "word string, place int, ranked array<int>, need int, label string, phrase array<string>")

    half = max(len(words) for _, words, _ in templates)
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    blocks = _blocks(known, sorted({row[0] for row in rows}), half).withColumn(
        "held", F.array_sort(F.array_distinct(F.transform("hits", lambda x: ranks[x["word"]]))))
    reached = blocks.select("*", F.explode(F.array_distinct("hits.word")).alias("word")).join(F.broadcast(prefixes), "word")
    before = F.array_position("held", F.element_at("ranked", F.col("place") + 1)) - 1
    left = F.least(F.size("ranked") - F.col("place"), F.size("held") - before)
    # A pair is judged at the first word that both hold; there the words left on either side bound what they can share.
    shared = F.array_intersect("ranked", "held")
    likely = reached.filter((F.size("held") >= F.col("need")) & (left >= F.col("need")))
    matches = likely.withColumn("_shared", shared).filter(
        (F.size("_shared") >= F.col("need")) & (F.array_min("_shared") == F.element_at("ranked", F.col("place") + 1)))

    def stands(hit):
        rest = F.transform("phrase", lambda word, i: F.struct((hit["place"] + i).alias("place"), word.alias("word")))
        return F.forall(rest, lambda word: F.array_contains("hits", word))

    # A phrase that begins in the second half of a block is counted in the next one.
    begins = F.filter("hits", lambda hit: (hit["place"] < (F.col("block") + 1) * half) & (hit["place"] >= F.col("block") * half) & stands(hit))
    found = matches.select("row", "label", (F.size("_shared") / F.size("ranked")).alias("score"), F.col("phrase").isNotNull().alias("exact"),
                           F.when(F.col("phrase").isNotNull(), F.transform(begins, lambda hit: hit["place"])).alias("places"))
    found = found.filter(~F.col("exact") | (F.size("places") > 0))
    labels = found.groupBy("row").agg(
        F.sum(F.when(F.col("exact"), F.size("places"))).alias("n_base"), F.min(F.array_min("places")).alias("first_word"),
        F.max(F.array_max("places")).alias("last_word"), F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max("score").alias("score"))

    def text(column):
        return F.coalesce(F.array_join(F.array_sort(column), ","), F.lit("")).alias(column)

    return known.drop("known").join(labels, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"), text("base_labels"), text("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
