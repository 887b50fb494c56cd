"""Rules that keep or reject every document: text statistics and a comparison with trusted text.

Everything here is built-in column functions, so whole texts stay inside Spark's executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.storage import free_name

#: Characters that clean prose rarely has.
SYMBOLS = "#*$%&|<>"
#: Buckets that hashed n-grams are counted in; n-grams are words and pairs of neighbouring words.
BUCKETS = 1 << 16
#: A document is kept if its n-grams are at least this likely under trusted text, as mean log ratio.
LEAST_RATIO = -0.35


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    blanks = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\v\f\r", F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(blanks, " "), "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return _let(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long"))


def repeated_words(tokens: Column) -> Column:
    """Words inside a window of three words that occurs twice or more in the text."""
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(at - seen["last"], F.lit(3))).alias("n"))
        return F.aggregate(places, start, step, lambda seen: seen["n"])

    def places(windows: Column) -> Column:
        """Positions, ascending, of windows that have an equal one; in order of hash these are neighbours."""
        same = lambda x, k: F.coalesce(F.get(windows, k - 1)["h"] == x["h"], F.lit(False)) \
            | F.coalesce(F.get(windows, k + 1)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(windows, same), lambda x: x["at"]))

    def counted(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")) \
            .otherwise(_let(placed, lambda windows: covered(places(windows))))

    hashes = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3),
                         lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return F.when(F.size(tokens) < 4, F.lit(0).cast("long")).otherwise(_let(hashes, counted))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (text, tokens) with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    plain = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SYMBOLS, text)
    return docs.withColumns({
        "n_words": F.size("tokens").cast("long"),
        "word_chars": F.length(F.array_join("tokens", "")).cast("long"),
        "n_symbols": (F.octet_length(text) - F.octet_length(plain)).cast("long"),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_words(F.col("tokens")),
    })


def bucket(*gram: Column) -> Column:
    return F.pmod(F.xxhash64(*gram), F.lit(BUCKETS)).cast("int")


def gram_buckets(tokens: Column) -> Column:
    """The bucket of every word and of every two neighbouring words, repeats included."""
    pairs = F.transform(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda w, i: bucket(F.get(tokens, i), w))
    return F.concat(F.transform(tokens, lambda w: bucket(w)), pairs)


def ngram_weights(docs: DataFrame, trusted: DataFrame) -> Column:
    """A constant array with the log ratio of every bucket's share in trusted and in all text.

    ``docs`` has doc_id and text, ``trusted`` the doc_id of trusted documents. All n-grams of
    all documents are counted; tasks add up their buckets before the shuffle. Trusted ids grow
    with the corpus, so they are joined by a merge at any size and never broadcast. The ``BUCKETS``
    ratios, as many at any size of the corpus, become part of the next query.

    Trusted counts are smoothed by ``BUCKETS`` more n-grams that are spread as in all text. Little
    trusted text then proves little: ratios are near 0, and all are 0 without any.
    """
    chosen = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(1))
    grams = (docs.select("doc_id", "text").join(chosen.hint("merge"), "doc_id", "left")
             .select(words(F.col("text")).alias("tokens"), F.coalesce("trusted", F.lit(0)).alias("trusted"))
             .select(F.explode(gram_buckets(F.col("tokens"))).alias("bucket"), "trusted"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("target"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").select("bucket", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("raw", "target")))
    table = filled.agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "target"))).alias("rows"),
                       F.sum("raw").alias("all_raw"), F.sum("target").alias("all_target"))
    ratio = lambda r: F.log((r["target"] * F.col("all_raw") / r["raw"] + BUCKETS) / (F.col("all_target") + BUCKETS))
    weights = F.transform("rows", lambda r: F.when(r["raw"] > 0, ratio(r)).otherwise(0.0))
    text = table.select(F.array_join(F.transform(weights, lambda w: F.round(w, 4).cast("string")), " ")).first()[0]
    return F.split(F.lit(text), " ").cast("array<double>")


def judge_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 50 words, or over half of them in repeated three-word windows), log_ratio (mean log
    likelihood ratio of the n-grams between trusted and all text) and kept (neither failed
    nor below ``LEAST_RATIO``).

    A NULL or empty text has zero counts and ratio and is rejected. Repeated rows each get a
    row, an empty table gives none, and other columns are ignored.
    """
    return _judged(docs.select("doc_id", "text"), ngram_weights(docs, trusted)).drop("text")


def _judged(docs: DataFrame, weights: Column) -> DataFrame:
    total = F.aggregate(gram_buckets(F.col("tokens")), F.lit(0.0), lambda s, b: s + F.get(weights, b))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (text_statistics(docs.withColumn("tokens", words(F.col("text"))))
            .withColumn("base_failed", failed)
            .withColumn("log_ratio", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)).otherwise(0.0))
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= LEAST_RATIO))
            .drop("tokens"))


def keep_good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``judge_documents`` rejects, columns as they were.

    Rejected rows go in an ``explode``: a filter would be moved below the statistics and
    compute them again for each place where the verdict needs them.
    """
    row = free_name(docs.select("text"), "row")
    packed = docs.select(F.struct("*").alias(row), "text")
    judged = _judged(packed, ngram_weights(docs, trusted))
    return judged.select(F.explode(F.when(F.col("kept"), F.array(row))).alias("row")).select("row.*")
