"""Linear text models whose weights are shared by the hashed character n-grams of words."""

from __future__ import annotations

from array import array
from collections.abc import Iterable
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets for character n-grams, the number of weights a model has.
FEATURES = 1 << 20
#: Standard errors by which an n-gram's documents must depart from the usual share of a label.
TELLING = 6


def features(word: str, gram: int) -> list[int]:
    """Buckets of a word and of its ``gram``-character parts, with marks at both ends."""
    marked = f"\x02{word}\x03"
    parts = {marked[i:i + gram] for i in range(len(marked) - gram + 1)}
    parts.add(marked)
    return [crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts]


class WordWeights(dict):
    """Sum of the weights of a word's features; the first ``limit`` words are remembered."""

    def __init__(self, weights: np.ndarray, gram: int, known: dict[str, float], limit: int = 600_000):
        super().__init__(known)
        self.weights, self.gram, self.limit = weights, gram, limit

    def __missing__(self, word: str) -> float:
        weight = float(sum(self.weights[k] for k in features(word, self.gram)))
        if len(self) < self.limit:
            self[word] = weight
        return weight


class Occurrences:
    """Words of a training sample as arrays, and sums of their weights forth and back.

    ``groups`` are lists of words, each of a document in ``docs``; ``marked`` says which
    documents have the label that matters. Only n-grams that occur in clearly more (or, with
    ``both``, fewer) marked documents than usual get weights, so none is learned by heart.
    """

    def __init__(self, groups: Iterable[Iterable[str]], docs: np.ndarray, marked: np.ndarray, gram: int, both: bool):
        ids: dict[str, int] = {}
        word, sizes = array("i"), array("i")
        for words in groups:
            before = len(word)
            word.extend([ids.setdefault(w, len(ids)) for w in words])
            sizes.append(len(word) - before)
        self.sizes = np.array(sizes, np.int32)
        all_words, group = np.array(word, np.int32), np.repeat(np.arange(len(sizes), dtype=np.int32), self.sizes)
        each = [np.array(features(w, gram), np.int32) for w in ids]
        telling = self._telling(all_words, docs[group], marked, each, both)
        self.buckets = np.flatnonzero(telling)
        kept = [x[telling[x]] for x in each]
        self.feature = np.searchsorted(self.buckets, np.concatenate([*kept, np.zeros(0, np.int32)]))
        counts = np.array([len(x) for x in kept], np.int64)
        held = counts[all_words] > 0
        words, self.word = np.unique(all_words[held], return_inverse=True)
        self.group, self.n_words = group[held], len(words)
        self.of_word = np.repeat(np.arange(len(words)), counts[words])

    @staticmethod
    def _telling(words: np.ndarray, doc: np.ndarray, marked: np.ndarray, each: list[np.ndarray], both: bool) -> np.ndarray:
        seen = np.zeros((2, FEATURES), np.int32)
        for some in np.split(np.arange(len(words)), np.flatnonzero(np.diff(doc)) + 1):
            if len(some):
                found = np.unique(np.concatenate([each[w] for w in np.unique(words[some])]))
                seen[int(marked[doc[some[0]]]), found] += 1
        total = seen.sum(0)
        usual = total * marked.mean()
        apart = (seen[1] - usual) / np.sqrt(usual * (1 - marked.mean()) + 1e-9)
        return (total > 2) & ((np.abs(apart) if both else apart) >= TELLING)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """For every group the weights of its words, added up; ``weights`` are those of ``buckets``."""
        by_word = np.bincount(self.of_word, weights[self.feature], self.n_words)
        return np.bincount(self.group, by_word[self.word], len(self.sizes))

    def gradient(self, by_group: np.ndarray) -> np.ndarray:
        """What each weight adds to a loss that grows by ``by_group`` with each group's sum."""
        by_word = np.bincount(self.word, by_group[self.group], self.n_words)
        return np.bincount(self.feature, by_word[self.of_word], len(self.buckets))

    def spread(self, weights: np.ndarray) -> np.ndarray:
        """``weights`` at their places among all ``FEATURES``."""
        out = np.zeros(FEATURES, np.float32)
        out[self.buckets] = weights
        return out


class Adam:
    """Steps along a gradient, scaled by its recent size."""

    def __init__(self, size: int, rate: float):
        self.rate, self.mean, self.square, self.steps = rate, np.zeros(size), np.zeros(size), 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient ** 2 - self.square)
        mean, square = self.mean / (1 - 0.9 ** self.steps), self.square / (1 - 0.99 ** self.steps)
        return -self.rate * mean / (np.sqrt(square) + 1e-8)


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int) -> list[tuple[str, int]]:
    """Texts of ``docs`` (doc_id, text) with their ``labels`` (doc_id, label), ``most_rows`` at most.

    Rows are drawn by a hash of doc_id, so the same tables give the same sample. Only the
    drawn ids go to the tasks, never the texts to a shuffle.
    """
    usable = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    drawn = F.broadcast(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rows = docs.select("doc_id", "text").join(drawn, "doc_id").orderBy("doc_id", "text").limit(most_rows)
    return [(text or "", int(label)) for _, text, label in rows.collect()]
