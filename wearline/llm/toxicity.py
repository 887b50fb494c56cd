"""Toxic documents and the sentences that make them so, learned from document labels alone."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.storage import free_name
from wearline.llm.word_weights import FEATURES, Adam, Occurrences, WordWeights, features, labelled_sample

GRAM = 5
MARKS = string.punctuation
ENDS = ".!?"
#: Added to the remembered weight of a word that ends a sentence.
END = 2.0 ** 20
#: Labelled documents used to fit the model, at most.
MOST_ROWS = 6_000
SCORED = "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"
SCORED_ARROW = pa.struct([("score", pa.float64()), ("sentences", pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])


def _tokens(text: str | None) -> list[str]:
    """Lower-case words with their marks; a line break counts as a full stop."""
    return (text or "").lower().replace("\n", " . ").split()


def _word(token: str) -> str:
    return token.strip(MARKS)


def _sentences(tokens: list[str]) -> Iterator[list[str]]:
    words: list[str] = []
    for token in tokens:
        words.append(_word(token))
        if token[-1] in ENDS:
            yield words
            words = []
    if words:
        yield words


class TokenWeights(WordWeights):
    """Weights of words with their marks; ``END`` is added where a sentence ends."""

    def __missing__(self, token: str) -> float:
        word = _word(token)
        weight = float(sum(self.weights[k] for k in features(word, self.gram))) if word else 0.0
        weight += END * (token[-1] in ENDS)
        if len(self) < self.limit:
            self[token] = weight
        return weight


class SentenceModel:
    """Noisy-or over sentences: a document is toxic unless every sentence is harmless.

    A sentence is toxic with probability sigmoid(bias + weights of its words), and a document
    with 1 - product(1 - p) over its sentences. Only documents have labels; the weights are
    those that make the documents' probabilities fit them.
    """

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias, self._words = weights, bias, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": None}

    @classmethod
    def fit(cls, labelled: list[tuple[str, int]], rounds: int = 60) -> SentenceModel:
        sentences, of_doc = [], []
        for doc, (text, _) in enumerate(labelled):
            for words in _sentences(_tokens(text)):
                sentences.append(words)
                of_doc.append(doc)
        toxic = np.array([y for _, y in labelled], bool)
        if not sentences or toxic.all() or not toxic.any():
            return cls(np.zeros(FEATURES, np.float32), -6.0)
        docs = np.array(of_doc)
        seen = Occurrences(sentences, docs, toxic, GRAM, both=False)
        weights, bias = np.zeros(len(seen.buckets)), np.full(1, -6.0)
        by_weight, by_bias = Adam(len(weights), 0.1), Adam(1, 0.1)
        for _ in range(rounds):
            logit = np.clip(seen.sums(weights) + bias, -50, 50)
            hazard = np.bincount(docs, np.logaddexp(0, logit), len(labelled)) + 1e-9
            slope = np.where(toxic, -1 / np.expm1(np.minimum(hazard, 50)), 1.0) / len(labelled)
            on_sentence = slope[docs] / (1 + np.exp(-logit))
            weights += by_weight.step(seen.gradient(on_sentence) + 1e-6 * weights)
            bias += by_bias.step(np.array([on_sentence.sum()]))
        return cls(seen.spread(weights), float(bias[0]))

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Probability that ``text`` is toxic, and its toxic sentences with their places."""
        if self._words is None:
            self._words = TokenWeights(self.weights, GRAM, {})
        tokens = _tokens(text)
        if not tokens:
            return 0.0, []
        weights = np.fromiter(map(self._words.__getitem__, tokens), np.float64, len(tokens))
        ends = weights > END / 2
        starts = np.flatnonzero(np.concatenate([[True], ends[:-1]]))
        logit = np.add.reduceat(weights - END * ends, starts) + self.bias
        toxic = np.flatnonzero(logit >= 0)
        places = self._places(text, starts, toxic, logit) if len(toxic) else []
        return float(-np.expm1(-np.logaddexp(0, logit).sum())), places

    @staticmethod
    def _places(text: str, starts: np.ndarray, toxic: np.ndarray, logit: np.ndarray) -> list[dict]:
        """Characters from the first to the last word of the sentences ``toxic``."""
        spans = [m.span() for m in re.finditer(r"\n|\S+", text)]
        last = np.append(starts[1:], len(spans)) - 1
        return [{"start": spans[starts[k]][0], "end": spans[last[k]][1], "score": float(1 / (1 + np.exp(-logit[k])))}
                for k in toxic.tolist()]


def score_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``docs`` with a struct column ``toxicity``: score (0 to 1) and the offending sentences.

    ``labels`` (doc_id, label 0 or 1) are those to learn from, at most ``most_rows`` of them.
    Only texts are inputs of a score. Each sentence has its place in the text (characters
    start to end) and its own score, 0.5 or more.

    NULL and empty texts have no sentences and score 0. Repeated rows are scored one by one,
    and an empty table gives none. Labels of one kind only give every sentence the same low
    score. The new column is the last; an older one called ``toxicity`` keeps its name.
    """
    model = docs.sparkSession.sparkContext.broadcast(SentenceModel.fit(labelled_sample(docs, labels, most_rows)))

    @F.arrow_udf(SCORED)
    def score(texts: pa.Array) -> pa.Array:
        rows = (model.value.score(t.as_py()) for t in texts)
        return pa.array([{"score": total, "sentences": found} for total, found in rows], SCORED_ARROW)

    return docs.withColumn(free_name(docs, "toxicity"), score("text"))
