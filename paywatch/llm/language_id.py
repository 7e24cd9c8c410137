"""Language identification: word frequencies first, character n-grams for words the model has not seen.

Each language has log frequencies of its most common words. A word outside that list is scored by the longest of
its character n-grams that the model knows, falling back from four characters to one; every step down costs a fixed
penalty, as in back-off language models. A document's language is the one with the highest sum over its words.

Defined results: `und` with score 0 for a text that is NULL or has no letter; ties go to the alphabetically first
language; a model fitted on no rows answers `und` everywhere. Only the id, text and (for fitting) lang are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.llm.splits import HASH_STEPS, is_held_out, may_learn_from
from paywatch.llm.written import written

UNDETERMINED = "und"
#: Labelled documents that a model is fitted on, about (chosen by a hash of their ids).
TRAINING_DOCUMENTS = 10_000
#: Documents of each language among them, at least (all, if there are fewer), so that rare ones are learned from any input.
LEAST_OF_LANGUAGE = 2_000
#: Words and n-grams that a model keeps for each language.
WORDS_KEPT = 30_000
GRAMS_KEPT = 20_000
LONGEST_GRAM = 4
STEP_DOWN = float(np.log(0.4))
#: Distinct words that a worker remembers; beyond that it starts anew.
REMEMBERED = 300_000

_LETTERS = r"\p{L}+"
_WORD = regex.compile(_LETTERS)


@dataclass
class LanguageModel:
    """Log frequencies by language, in the order of `languages`: a row of `scores` for each word and n-gram, `floor` for others."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    floor: np.ndarray
    scores: np.ndarray | None = None

    def of_word(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return self.scores[known]
        padded = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            found = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i : i + n])) is not None]
            if found:
                return np.mean(self.scores[found], axis=0) + (LONGEST_GRAM + 1 - n) * STEP_DOWN
        return self.floor


class LanguageGuesser:
    """Scores texts with a model, remembering the words it has met."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self._start()

    def _start(self) -> None:
        self.place: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages)), dtype=np.float32)

    def guess(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall(text.lower()) if text else []
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        if len(self.place) > REMEMBERED:
            self._start()
        place = self.place
        for word in set(words).difference(place):
            at = place[word] = len(place)
            if at == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[at] = self.model.of_word(word)
        total = self.scores[np.fromiter(map(place.__getitem__, words), dtype=np.int64, count=len(words))].sum(0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _sample(labelled: DataFrame, most: int, least: int) -> DataFrame:
    """About `most` documents, and of each language about `least` or all it has."""
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n")).withColumn("all", F.sum("n").over(Window.partitionBy(F.lit(0))))
    share = F.least(F.lit(1.0), F.greatest(most / F.col("all"), least / F.col("n")))
    # A row for each language.
    joined = labelled.join(F.broadcast(sizes.select("lang", share.alias("share"))), "lang")
    return joined.where(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_STEPS)) < F.col("share") * HASH_STEPS).drop("share")


def fit_language_model(docs: DataFrame, most: int = TRAINING_DOCUMENTS, least: int = LEAST_OF_LANGUAGE) -> LanguageModel:
    """Count words and n-grams of labelled documents on the cluster; the driver gets only the most common ones."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & may_learn_from(F.col("doc_id")))
    sample = _sample(labelled.select("doc_id", "lang", "text"), most, least)
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_LETTERS), F.lit(0))).alias("item"))
    words = written(words.groupBy("lang", "item").agg(F.count("*").alias("n")), "language-words")
    padded = F.concat(F.lit(" "), "item", F.lit(" "))
    grams = words.select("lang", "n", padded.alias("w")).select(
        "lang", "n", F.explode(F.expr(
            f"flatten(transform(sequence(1, {LONGEST_GRAM}), k -> "
            "transform(sequence(1, greatest(length(w) - k + 1, 1)), i -> substring(w, i, k))))"
        )).alias("item"),
    ).groupBy("lang", "item").agg(F.sum("n").alias("n"))
    # Columns, since an object for each row would take many times the memory.
    tables = [_most_common(words, WORDS_KEPT).toArrow(), _most_common(grams, GRAMS_KEPT).toArrow()]
    languages = sorted({lang for table in tables for lang in table["lang"].unique().to_pylist()})
    places, scores = [], []
    for table in tables:
        spoken = np.array(pc.index_in(table["lang"], pa.array(languages, pa.string())), dtype=np.int64)
        n, total = np.array(table["n"], dtype=np.int64), np.array(table["total"], dtype=np.int64)
        totals = np.ones(len(languages), dtype=np.int64)
        totals[spoken] = total
        items = table["item"].unique()
        found = np.tile(np.log(0.5 / totals), (len(items), 1))
        found[np.array(pc.index_in(table["item"], items), dtype=np.int64), spoken] = np.log(n / total)
        first = sum(map(len, scores))
        places.append({item: first + k for k, item in enumerate(items.to_pylist())})
        scores.append(found)
    return LanguageModel(languages, *places, np.zeros(len(languages)), np.concatenate(scores))


def _most_common(counts: DataFrame, kept: int) -> DataFrame:
    """About `kept` items of each language, the most frequent ones; a hash chooses among those of the last frequency.

    Only a row for each frequency is ranked, so a language's vocabulary never meets in one task.
    """
    by_lang = Window.partitionBy("lang")
    frequencies = counts.groupBy("lang", "n").agg(F.count("*").alias("items")).select(
        "lang", "n", "items", F.sum("items").over(by_lang.orderBy(F.desc("n"))).alias("place"),
        F.sum(F.col("n") * F.col("items")).over(by_lang).alias("total"),
    )
    room = F.least(F.lit(1.0), (kept - F.col("place") + F.col("items")) / F.col("items"))
    last = frequencies.where(F.col("place") - F.col("items") < kept).groupBy("lang", "total").agg(
        F.min(F.struct("n", room.alias("room"))).alias("last")
    )
    # A row for each language of a bounded sample of documents.
    joined = counts.join(F.broadcast(last), "lang")
    chosen = F.pmod(F.xxhash64("item"), F.lit(HASH_STEPS)) < F.col("last.room") * HASH_STEPS
    return joined.where((F.col("n") > F.col("last.n")) | ((F.col("n") == F.col("last.n")) & chosen)).select(
        "lang", "item", "n", "total"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred and score (the language's posterior probability) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def guess(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        guesser = LanguageGuesser(shared.value)
        for batch in batches:
            found = [guesser.guess(text) for text in batch["text"]]
            yield batch[["doc_id", "held_out"]].assign(lang_pred=[x[0] for x in found], score=[x[1] for x in found])

    rows = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInPandas(guess, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents, with their columns, whose language is known with at least `least` probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Only texts go to Python, one at a time, and only the verdicts return.
    def is_known(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        guesser = LanguageGuesser(shared.value)
        for batch in batches:
            found = (guesser.guess(text.as_py()) for text in batch)
            yield pa.array([lang != UNDETERMINED and score >= least for lang, score in found], pa.bool_())

    return docs.where(F.arrow_udf(is_known, "boolean")("text"))
