"""Documents drawn by importance, so that their n-grams follow a target distribution.

The n-grams of a text are never built as strings. One scan of its words keeps the CRC-32 of
everything before each word's bounds; the CRC of any n-gram follows from the two values at its
ends, since the part before it can be shifted to its end and cancelled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.pieces import batches
from wearline.llm.storage import free_name, written

BUCKETS = 10_000
LONGEST = 3
#: Bytes of UTF-8 text as words see them: A-Z in small letters, all ASCII but letters and digits as blanks.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Rows ranked by one task.
RANKED_ROWS = 1_000_000


def _bytewise() -> np.ndarray:
    """The CRC-32 step for one zero byte, for each value of a register's last byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ 0xEDB88320, table >> 1).astype(np.uint32)
    return table


class Shift:
    """CRC-32 values moved over any number of zero bytes: a linear map over GF(2).

    ``near[n]`` holds that map for n below 256 as one table for each of the value's four
    bytes, and ``far[k]`` for 256 * 2**k.
    """

    def __init__(self):
        self.step = _bytewise()
        tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
        for _ in range(256):
            tables.append(self.step[tables[-1] & 255] ^ (tables[-1] >> 8))
        self.near, self.far = np.stack(tables[:256]), [tables[256]]
        for _ in range(32):
            self.far.append(self._through(self.far[-1][None], 0, self.far[-1]))

    @staticmethod
    def _through(tables: np.ndarray, which: np.ndarray | int, values: np.ndarray) -> np.ndarray:
        return (tables[which, 0, values & 255] ^ tables[which, 1, (values >> 8) & 255]
                ^ tables[which, 2, (values >> 16) & 255] ^ tables[which, 3, values >> 24])

    def __call__(self, values: np.ndarray, zeros: np.ndarray) -> np.ndarray:
        out = self._through(self.near, zeros & 255, values)
        for k in range(int(zeros.max(initial=0) >> 8).bit_length()):
            some = np.flatnonzero(zeros >> (8 + k) & 1)
            out[some] = self._through(self.far[k][None], 0, out[some])
        return out

    def after_blank(self, values: np.ndarray) -> np.ndarray:
        """CRCs of texts one blank longer than those of ``values``."""
        register = ~values
        return ~(self.step[(register ^ 32) & 255] ^ (register >> 8))


def _longer(crc: int, word: bytes) -> int:
    return crc32(word, crc32(b" ", crc))


def ngram_buckets(texts: list[bytes | None], shift: Shift, buckets: int = BUCKETS, longest: int = LONGEST) \
        -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and for each n up to ``longest`` the texts and buckets of all n-grams.

    A bucket is the CRC-32 of the n-gram's words, joined by one blank, modulo ``buckets``.
    """
    split = [(text or b"").translate(WORD_BYTES).split() for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    words = [word for some in split for word in some]
    prefixes = np.fromiter(accumulate(words, _longer, initial=0), np.uint32, len(words) + 1)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    text, ends = np.repeat(np.arange(len(texts)), counts), np.cumsum(sizes + 1)
    before, until = shift.after_blank(prefixes[:-1]), prefixes[1:]
    found = []
    for n in range(longest):
        first = np.flatnonzero(text[:len(text) - n] == text[n:]) if n else np.arange(len(text))
        length = ends[first + n] - ends[first] + sizes[first]
        found.append((text[first], (until[first + n] ^ shift(before[first], length)) % np.uint32(buckets)))
    return counts, found


def _binary(texts: pa.Array) -> Iterator[list[bytes | None]]:
    for at in range(0, len(texts), 1000):
        yield from batches(texts.slice(at, 1000).to_pylist())


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; each task sends one row per bucket."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift, total = Shift(), np.zeros(buckets, np.int64)
        for part in parts:
            for texts in _binary(part[0]):
                for _, found in ngram_buckets(texts, shift, buckets, longest)[1]:
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one n-gram of each bucket adds to a weight: 1000 times its log-likelihood ratio, rounded down."""
    size, all_raw, all_target = len(raw), int(raw.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_raw + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> DataFrame:
    """``docs`` (text, ...) with a struct column ``importance``: n_words, n_features and weight.

    Features are all runs of 1 to ``longest`` consecutive words, repeats counted. A text's
    weight is the log-likelihood ratio, in thousandths, of its features between the texts of
    ``target`` and those of ``docs``. Two bag-of-buckets models, each with one count added per
    bucket, are taken from all texts of both tables; they pass through Spark's driver as
    ``buckets`` numbers.

    NULL and empty texts have no features and weight 0, and are no evidence; repeated rows
    count every time. Without target texts all gains follow from the raw counts alone. The new
    column is the last; an older one called ``importance`` keeps its name.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(column: pa.Array) -> pa.Array:
        shift, parts = Shift(), [np.zeros((3, 0), np.int64)]
        for texts in _binary(column):
            words, found = ngram_buckets(texts, shift, buckets, longest)
            features = sum(np.maximum(words - n, 0) for n in range(longest))
            weight = sum(np.bincount(text, gains[bucket], len(texts)) for text, bucket in found)
            parts.append(np.stack([words, features, weight.astype(np.int64)]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, 1)],
                                          names=["n_words", "n_features", "weight"])

    return docs.withColumn(free_name(docs, "importance"), weigh(F.col("text").cast("binary")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of ``docs`` (doc_id, text) without replacement, by importance.

    Returns doc_id, n_features, weight, score and rank for every document. The score is the
    weight plus Gumbel noise from a hash of ``seed`` and doc_id, so the highest scores are a
    draw in proportion to exp(weight / 1000). Documents of at least ``least_words`` words take
    part; those drawn are ranked from 1, ties to the smaller doc_id, and the others have NULL.

    Odd texts are handled as in ``weigh_documents``. Rows without doc_id get noise as if it
    were empty and come first among ties; repeated rows are ranked one after another, and an
    empty table gives none. Other columns are ignored.
    """
    weighed = weigh_documents(docs.select("doc_id", "text"), target)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    score = F.col("importance.weight") + F.floor(-1000 * F.log(-F.log(draw)))
    scored = written(weighed.select("doc_id", "importance.n_features", "importance.weight", score.alias("score"),
                                    (F.col("importance.n_words") >= least_words).alias("eligible")), "scores")
    return rank_highest(scored, percent).drop("eligible")


def rank_highest(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` (doc_id, score, eligible, ...) with the ``rank`` of the ``percent`` highest scores, else NULL.

    Quantiles cut the highest scores into ranges that one task each can sort. The sizes of the
    ranges, one number for each, tell how many rows precede a range and which ranges are
    drawn at all; only those are sorted. All rows below the last cut are one more range, never
    reached unless the quantiles are far off.
    """
    able = scored.where("eligible")
    count = able.count()
    drawn = percent * count // 100
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")) + drawn // RANKED_ROWS
    shares = [max(0.0, 1 - k * percent / 100 / ranges) for k in range(1, ranges + 2)]
    cuts = sorted(set(able.agg(F.percentile_approx("score", shares, 1000 * ranges)).first()[0]), reverse=True)
    passed = F.aggregate(F.array(*map(F.lit, cuts)), F.lit(0), lambda n, cut: n + (F.col("score") < cut).cast("int"))
    placed = scored.withColumn("range", F.when(~F.col("eligible"), -1).when(F.col("score") < cuts[-1], len(cuts)).otherwise(passed))
    sizes = sorted(placed.where("range >= 0").groupBy("range").count().collect())
    before = dict(zip((k for k, _ in sizes), accumulate((n for _, n in sizes), initial=0)))
    reached = {k: n for k, n in before.items() if n < drawn}
    offset = F.create_map(*[F.lit(x) for pair in reached.items() for x in pair])[F.col("range")]
    rank = offset + F.row_number().over(Window.partitionBy("range").orderBy(F.desc("score"), "doc_id"))
    ranked = placed.where(F.col("range").isin(*reached)).withColumn("rank", rank.cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = placed.where(~F.col("range").isin(*reached)).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("range")
