"""Toxicity by compression distance: does text compress better after toxic or after ordinary text?

Two zstandard dictionaries are made from labelled documents: the words that are telling for toxic text, and those
telling for ordinary text. A word is telling if it follows many different words in one class and few in the other;
counting contexts instead of occurrences keeps copied passages from looking typical. Each word of a text is a
window, written several times so that a whole match outweighs a sequence's fixed cost, and is compressed after
either dictionary. How many windows the toxic dictionary shortens, and by how much, gives the document's score
through a logistic curve fitted on the labelled documents.

Defined results: NULL and empty texts get the score of a text without any telling window; without labelled
documents of both classes every score is the share of toxic labels (0 if there are none). Only doc_id and text
are read from the documents; doc_id serves the hold-out split and is no input of a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm.splits import bounded_sample, is_held_out, may_learn_from

#: Labelled documents of each class that a model is fitted on, at most (chosen by a hash of their ids).
TRAINING_DOCUMENTS = 4_000
#: A telling word has so many contexts at least, in all and per training document, and so many times the other class's share.
FEWEST_CONTEXTS = 7
LEAST_CONTEXTS = 0.005
LEAST_RATIO = 10.0
DICTIONARY_WORDS = 2_000
#: Scores from here on are predicted as toxic.
TOXIC_FROM = 0.3
#: Bytes saved by the toxic dictionary from which a window counts, for each feature.
SAVINGS = (4, 6)
REPEATS = 3
#: Distinct words that a worker remembers; beyond that it starts anew.
REMEMBERED = 400_000

_WORD = re.compile(r"\w+")
#: zstandard finds no match that starts in a dictionary's last bytes, so these must not be a word's.
_END = b"\n" * 32


def _window(word: str) -> str:
    return " ".join([word] * REPEATS)


def _contexts(texts: Iterable[str]) -> Counter[str]:
    pairs: set[tuple[str, str]] = set()
    for text in texts:
        words = _WORD.findall(text.lower())
        pairs.update(zip(["", *words], words))
    return Counter(word for _, word in pairs)


def _telling_words(own: Counter[str], n_own: int, other: Counter[str], n_other: int) -> bytes:
    """Dictionary content; the most telling words come last, where zstandard reaches them most cheaply."""
    weight = {}
    for word, n in own.items():
        ratio = (n / n_own) / ((other[word] + 0.5) / n_other)
        if n >= max(FEWEST_CONTEXTS, LEAST_CONTEXTS * n_own) and ratio >= LEAST_RATIO:
            weight[word] = n * math.log(ratio)
    chosen = sorted(weight, key=lambda word: (weight[word], word))[-DICTIONARY_WORDS:]
    return " ".join(map(_window, chosen)).encode() + _END


class CompressionJudge:
    """Features and scores of texts under a pair of dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes, weights: np.ndarray) -> None:
        self.toxic, self.ordinary, self.weights = toxic, ordinary, weights
        self._after_toxic, self._after_ordinary = self._compressor(toxic), self._compressor(ordinary)
        self._saved: dict[str, int] = {}

    def __reduce__(self) -> tuple:
        return CompressionJudge, (self.toxic, self.ordinary, self.weights)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=64, dict_size=max(len(content), 64), min_match=4, write_content_size=False, write_dict_id=False
        )
        words = zstandard.ZstdCompressionDict(content.ljust(64), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

    def saved(self, word: str) -> int:
        """Bytes by which the toxic dictionary beats the ordinary one on a word."""
        known = self._saved.get(word)
        if known is None:
            if len(self._saved) >= REMEMBERED:
                self._saved.clear()
            window = _window(word).encode()
            known = len(self._after_ordinary.compress(window)) - len(self._after_toxic.compress(window))
            self._saved[word] = known
        return known

    def features(self, text: str | None) -> np.ndarray:
        words = _WORD.findall(text.lower()) if text else []
        saved = np.fromiter(map(self.saved, words), dtype=np.int64, count=len(words))
        counts = [int((saved >= least).sum()) for least in SAVINGS]
        shares = [math.log1p(100 * n / max(len(words), 1)) for n in counts]
        return np.array([1.0, *(math.log1p(n) for n in counts), *shares])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.features(text) @ self.weights)))


def _logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the first column is the intercept."""
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (importance * (y - p)) - penalty @ weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + penalty
        weights += np.linalg.solve(curve, slope)
    return weights


def fit_judge(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> CompressionJudge:
    """Fit on at most about `most` labelled documents of each class outside the hold-out."""
    usable = labels.where(F.col("toxic").isin(0, 1) & may_learn_from(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    texts: dict[int, list[str]] = {}
    sizes: dict[int, int] = {}
    for toxic in (0, 1):
        ids = usable.where(F.col("toxic") == toxic)
        sizes[toxic] = ids.count()
        chosen = F.broadcast(bounded_sample(ids.select("doc_id"), "doc_id", most))
        found = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id", "left_semi")
        texts[toxic] = [row.text for row in found.select("text").distinct().collect()]
    if not texts[0] or not texts[1]:
        share = sizes[1] / max(sum(sizes.values()), 1)
        odds = math.log(max(share, 1e-9) / max(1 - share, 1e-9))
        return CompressionJudge(b"", b"", np.array([odds, *[0.0] * (2 * len(SAVINGS))]))
    contexts = {toxic: _contexts(texts[toxic]) for toxic in texts}
    toxic_words = _telling_words(contexts[1], len(texts[1]), contexts[0], len(texts[0]))
    ordinary_words = _telling_words(contexts[0], len(texts[0]), contexts[1], len(texts[1]))
    judge = CompressionJudge(toxic_words, ordinary_words, np.zeros(1 + 2 * len(SAVINGS)))
    x = np.array([judge.features(text) for toxic in (0, 1) for text in texts[toxic]])
    y = np.repeat([0.0, 1.0], [len(texts[0]), len(texts[1])])
    importance = np.repeat([sizes[0] / len(texts[0]), sizes[1] / len(texts[1])], [len(texts[0]), len(texts[1])])
    judge.weights = _logistic(x, y, importance / importance.mean())
    return judge


def score_toxicity(docs: DataFrame, judge: CompressionJudge) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: more likely toxic) and predicted (1 from TOXIC_FROM on)."""
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        judge = shared.value
        for batch in batches:
            scores = [judge.score(text) for text in batch["text"]]
            yield batch[["doc_id", "held_out"]].assign(score=scores, predicted=[int(s >= TOXIC_FROM) for s in scores])

    rows = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")
