"""Expected quality grade of documents by ordinal regression on graded ratings."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.storage import free_name
from wearline.llm.word_weights import FEATURES, Adam, Occurrences, WordWeights, labelled_sample

GRAM = 3
#: Stands for a word that repeats the one before it.
REPEAT = "\x04"
#: Words without weight that every text is given, so that a few words prove little.
CALM = 10
#: Labelled documents used to fit the model, at most.
MOST_ROWS = 4_000


def _tokens(text: str | None) -> list[str]:
    words = (text or "").split()
    return [REPEAT if word == last else word for word, last in zip(words, chain([None], words))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class OrdinalModel:
    """Cumulative-link model: P(grade >= k) = sigmoid(score - thresholds[k - 1]).

    One set of weights gives the score of a text, the mean over its words; ordered thresholds
    cut it into grades.
    """

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds, self._words = weights, thresholds, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": None}

    @classmethod
    def fit(cls, rated: list[tuple[str, int]], grades: int, rounds: int = 80) -> OrdinalModel:
        """Fit grades 0 to ``grades - 1``."""
        if not rated:
            return cls(np.zeros(FEATURES, np.float32), np.linspace(-1, 1, grades - 1) - 2)
        grade = np.array([g for _, g in rated])
        seen = Occurrences((_tokens(text) for text, _ in rated), np.arange(len(rated)), grade == 0, GRAM, both=True)
        above = grade[:, None] > np.arange(grades - 1)
        share = 1 / (seen.sizes + CALM)
        weights, first = np.zeros(len(seen.buckets)), np.array([-2.0])
        gaps = np.zeros(grades - 2)
        by_weight, by_cut = Adam(len(weights), 0.3), Adam(grades - 1, 0.1)
        for _ in range(rounds):
            cuts = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
            tail = _sigmoid((seen.sums(weights) * share)[:, None] - cuts)
            miss = (tail - above) / len(rated)
            weights += by_weight.step(seen.gradient(miss.sum(1) * share) + 1e-7 * weights)
            on_cut = -miss.sum(0)
            moved = by_cut.step(np.concatenate([[on_cut.sum()], np.cumsum(on_cut[:0:-1])[::-1] * np.exp(gaps)]))
            first, gaps = first + moved[:1], gaps + moved[1:]
        return cls(seen.spread(weights), np.concatenate([first, first + np.cumsum(np.exp(gaps))]))

    def tails(self, texts: Iterable[str | None]) -> np.ndarray:
        """P(grade >= k) for every text (row) and k from 1 (column)."""
        if self._words is None:
            self._words = WordWeights(self.weights, GRAM, {})
        weight = self._words.__getitem__
        scores = []
        for text in texts:
            tokens = _tokens(text)
            scores.append(sum(map(weight, tokens)) / (len(tokens) + CALM))
        return _sigmoid(np.array(scores).reshape(-1, 1) - self.thresholds)


def ratings(labels: DataFrame) -> DataFrame:
    """doc_id and label from ``labels`` (doc_id, quality, toxic): 0 junk, 1 abusive prose, 2 good prose."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when(F.col("quality") == 1, 2).alias("label"))


def grade_documents(docs: DataFrame, rated: DataFrame, grades: int = 3, wanted: int = 1,
                    most_rows: int = MOST_ROWS, examples: DataFrame | None = None) -> DataFrame:
    """``docs`` with a struct column ``grade``: expected (grade), tail (P(grade >= wanted)) and kept.

    The model is fitted to ``rated`` (doc_id, label from 0 to ``grades - 1``), of which at most
    ``most_rows`` are used, and scores whole texts. The texts of rated documents are those in
    ``examples`` (doc_id, text), by default ``docs``; if ``docs`` was filtered before, give the
    unfiltered table, or the model sees too little junk. A document is kept if its tail
    probability is 0.5 or more.

    NULL and empty texts get the grade of a text without evidence. Repeated rows are graded
    one by one, and an empty table gives none. Without ratings every grade is the same and all
    documents are kept. The new column is the last; an older one called ``grade`` keeps its name.
    """
    sample = labelled_sample(docs if examples is None else examples, rated, most_rows)
    model = docs.sparkSession.sparkContext.broadcast(OrdinalModel.fit(sample, grades))

    @F.arrow_udf("struct<expected:double,tail:double,kept:boolean>")
    def grade(texts: pa.Array) -> pa.Array:
        tails = model.value.tails(t.as_py() for t in texts)
        tail = tails[:, wanted - 1]
        return pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(tail), pa.array(tail >= 0.5)],
                                          names=["expected", "tail", "kept"])

    return docs.withColumn(free_name(docs, "grade"), grade("text"))


def keep_graded(docs: DataFrame, rated: DataFrame, grades: int = 3, wanted: int = 1,
                examples: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows that ``grade_documents`` does not keep."""
    graded = grade_documents(docs, rated, grades, wanted, examples=examples)
    return graded.where(F.col(graded.columns[-1])["kept"]).select(*docs.columns)
