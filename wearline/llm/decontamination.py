"""Benchmark passages inside documents: SimHash windows, Hamming blocks and exact similarity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wearline.llm.storage import free_name

LEAKS = "array<struct<item_id:long,similarity:double,first_word:long,n_words:long>>"
LEAKS_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                                  ("first_word", pa.int64()), ("n_words", pa.int64())]))
#: Fingerprints this many bits apart are candidates; eight bytes then hold one with at most one differing bit.
RADIUS = 15
#: Windows are fingerprinted over stretches of so many words, so that memory doesn't follow a text's length.
STRETCH = 4096


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _bits(word: str) -> np.ndarray:
    """64 signs of a word, from the bits of its hash."""
    value = np.array([xxh64_intdigest(word.encode())], "<u8")
    return np.unpackbits(value.view(np.uint8)).astype(np.int32) * 2 - 1


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared shingle occurrences by all of both."""
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def shingle_keys(ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """64-bit keys of the runs of ``size`` word ids that begin at ``starts``."""
    key = np.zeros(len(starts), np.uint64)
    for k in range(size):
        key = (key ^ ids[starts + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key


class BenchmarkIndex:
    """Items of a benchmark, with their SimHash fingerprints in eight one-byte blocks."""

    def __init__(self, items: list[tuple[int, str | None]], shingle: int, least: float):
        self.shingle, self.least = shingle, least
        self.items = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        self.vocabulary = {w: k for k, w in enumerate(sorted({w for _, words in self.items for w in words}), 1)}
        self.signs = np.stack([np.zeros(64, np.int32), *map(_bits, self.vocabulary)])
        self.counts = [self._shingles(words) for _, words in self.items]
        self.sizes = np.array([len(words) for _, words in self.items], np.int64)
        keys = {}
        for k, (_, words) in enumerate(self.items):
            size = min(shingle, len(words))
            ids = np.array([self.vocabulary[w] for w in words])
            for key in shingle_keys(ids, np.arange(len(ids) - size + 1), size).tolist():
                keys.setdefault(key, set()).add(k)
        self.known = np.array(sorted(keys), np.uint64)
        self.lengths = [sorted({len(self.items[k][1]) for k in keys[key]}) for key in self.known.tolist()]
        self.prints = prints = np.stack([self._print(np.sum([_bits(w) for w in words], 0)) for _, words in self.items])
        near = np.array([0, *(1 << k for k in range(8))], np.uint8)
        self.blocks = np.zeros((8, 256, len(self.items)), bool)
        for block in range(8):
            for flip in near:
                self.blocks[block, prints[:, block] ^ flip, np.arange(len(self.items))] = True

    def _shingles(self, words: list[str]) -> Counter:
        return Counter(tuple(words[i:i + self.shingle]) for i in range(max(1, len(words) - self.shingle + 1)))

    @staticmethod
    def _print(sums: np.ndarray) -> np.ndarray:
        return np.packbits(sums > 0, axis=-1)

    def leaks(self, text: str | None) -> list[dict]:
        """The best window of ``text`` for every item at ``least`` or higher, by place in the text."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, iter(int, 1)), np.int64, len(words))
        found: dict[int, tuple[float, int]] = {}
        for length, starts in self._windows(ids):
            size = min(length, len(words))
            lo, hi = int(starts[0]), int(starts[-1]) + size
            signs = self.signs[ids[lo:hi]]
            for i in np.flatnonzero(ids[lo:hi] == 0):
                signs[i] = _bits(words[lo + i])
            sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(signs, 0, dtype=np.int32)])
            prints = self._print(sums[starts + size - lo] - sums[starts - lo])
            near = np.zeros((len(starts), len(self.items)), bool)
            for block in range(8):
                near |= self.blocks[block, prints[:, block]]
            window, item = np.nonzero(near & (self.sizes == length))
            apart = np.bitwise_count(prints[window] ^ self.prints[item]).sum(1)
            for w, k in zip(window[apart <= RADIUS].tolist(), item[apart <= RADIUS].tolist()):
                first = int(starts[w])
                alike = similarity(self.counts[k], self._shingles(words[first:first + size]))
                if alike >= self.least and (k not in found or alike > found[k][0]):
                    found[k] = (alike, first)
        rows = [{"item_id": self.items[k][0], "similarity": alike, "first_word": first,
                 "n_words": min(len(self.items[k][1]), len(words))}
                for k, (alike, first) in found.items()]
        return sorted(rows, key=lambda r: (r["first_word"], r["item_id"] is None, r["item_id"]))

    def _windows(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Starts of the windows of each item's size that share a shingle with an item of it.

        All others have similarity 0, so leaving them out loses nothing. A text shorter than an
        item is one window, unless it has too few shingles to be ``least`` similar.
        """
        runs: dict[int, list[np.ndarray]] = {}
        for size in {min(self.shingle, int(n)) for n in self.sizes}:
            if len(ids) < size:
                continue
            full = np.lib.stride_tricks.sliding_window_view(ids > 0, size).all(1)
            at = np.flatnonzero(full)
            if not len(at):
                continue
            keys = shingle_keys(ids, at, size)
            place = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
            for p, k in zip(at[self.known[place] == keys].tolist(), place[self.known[place] == keys].tolist()):
                for length in self.lengths[k]:
                    if min(self.shingle, length) == size and (len(ids) - size + 1) / (length - size + 1) >= self.least:
                        runs.setdefault(length, []).append((p + size - length, p))
        for length, spans in runs.items():
            starts = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in spans]))
            starts = starts[(starts >= 0) & (starts <= max(len(ids) - length, 0))]
            for part in np.split(starts, np.flatnonzero(np.diff(starts // STRETCH)) + 1):
                if len(part):
                    yield length, part


def load_items(benchmark: DataFrame, most_mb: int = 256) -> list[tuple[int, str | None]]:
    """The benchmark's (item_id, text) rows that have a word, which go to every task.

    Evaluation sets don't grow with the corpus; one of over ``most_mb`` is refused, and is to
    be split and searched in parts.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_mb << 20:
        raise ValueError(f"the benchmark has {size >> 20} MB of text; search it in parts of {most_mb} MB")
    rows = benchmark.select(F.col("item_id").cast("long"), "text").distinct().collect()
    return [(item_id, text) for item_id, text in rows if words_of(text)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """``docs`` with an array ``leaks``: the benchmark items (item_id, text) found in each text.

    Words are lower-cased and separated by white space. Every window with as many words as an
    item, or the whole of a shorter text, gets a SimHash fingerprint of its words. Fingerprints of eight one-byte blocks find
    all items within ``RADIUS`` bits: one block of such a pair differs in one bit at most. A
    candidate counts if the weighted Jaccard similarity of its ``shingle``-word shingles is
    ``least`` or more. Each leak names the item, its similarity, the first word and the size
    of its best window.

    NULL and empty texts have no leaks, and items without words are never found. Repeated
    rows are searched one by one. A column that is called ``leaks`` already keeps its name; the
    new one, always the last, then gets an underscore.
    """
    items = load_items(benchmark)
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(BenchmarkIndex(items, shingle, least)) if items else None

    @F.arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.leaks(t.as_py()) for t in texts], LEAKS_ARROW)

    found = search("text") if index else F.array().cast(LEAKS)
    return docs.withColumn(free_name(docs, "leaks"), found)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    searched = find_leaks(docs, benchmark, shingle, least)
    return searched.where(F.size(searched.columns[-1]) == 0).select(*docs.columns)
