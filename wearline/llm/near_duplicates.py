"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wearline.llm.components import connected_components
from wearline.llm.storage import free_name, written

SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """64 bits, each set if over half of the text's shingle hashes have it set.

    Words are separated by ASCII white space; A-Z count as a-z. A text with fewer words than
    ``shingle`` is one shingle, one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    size = min(shingle, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), (starts[size:] - 1).tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with the fingerprint (64 bits as a signed long) of every whole text in place of ``text``."""
    keys = [c for c in docs.columns if c != "text"]
    names = [*keys, "fingerprint"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch[len(keys)]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], names=names)

    return docs.select(*keys, "text").mapInArrow(hashed, docs.select(*keys).schema.add("fingerprint", "long"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _shared_bytes(a: Column, b: Column) -> Column:
    """At how many of the eight byte positions two fingerprints agree."""
    return reduce(add, (F.when(a.bitwiseXOR(b).bitwiseAND(_signed(255 << 8 * k)) == 0, 1).otherwise(0) for k in range(8)))


def close_pairs(points: DataFrame, max_bits: int, crowded: int = 1000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at ``max_bits`` or fewer bits.

    ``max_bits`` differing bits touch at most as many of the eight bytes, so a close pair
    agrees at ``8 - max_bits`` byte positions at least. The inverted index posts every
    fingerprint under each choice of that many positions with their bytes: lists then stay
    short at any size, where lists of single bytes would grow with all fingerprints. Pairs
    that meet in a list are tallied, kept at the guaranteed number of shared bytes, and
    verified by their differing bits, all inside the join.

    Lists of over ``crowded`` fingerprints (near copies of one text) are linked without
    pairing: each of their fingerprints is posted under all values within half the distance,
    and those that meet there are close to each other by construction. This finds every link
    of such a list with work in proportion to its length. ``max_bits`` must be 2, 4 or 6 for it.

    Every fingerprint becomes dozens of postings, or thousands of near values, which Spark's
    estimate of a table's size leaves out. Their joins are therefore merges at any size: a
    broadcast would collect all of them in one place.
    """
    if max_bits not in (2, 4, 6):
        raise ValueError("max_bits must be 2, 4 or 6")
    guaranteed = 8 - max_bits
    masks = [_signed(sum(255 << 8 * k for k in chosen)) for chosen in combinations(range(8), guaranteed)]
    fp = F.col("fingerprint")
    posted = (points.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
              .select("fingerprint", F.xxhash64("mask", fp.bitwiseAND(F.col("mask"))).alias("list")))
    shared = posted.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    members = written(posted.join(shared.hint("merge"), "list"), "postings")

    short = members.where(F.col("n") <= crowded)
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    verified = ((F.col("a.list") == F.col("b.list")) & (a < b) & (_shared_bytes(a, b) >= guaranteed)
                & (F.bit_count(a.bitwiseXOR(b)) <= max_bits))
    pairs = short.alias("a").join(short.alias("b").hint("merge"), verified).select(a.alias("a"), b.alias("b"))

    flips = [_signed(sum(1 << k for k in chosen)) for size in range(max_bits // 2 + 1)
             for chosen in combinations(range(64), size)]
    near = (members.where(F.col("n") > crowded).select("fingerprint").distinct()
            .select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
            .select("fingerprint", fp.bitwiseXOR(F.col("flip")).alias("value")))
    centres = near.groupBy("value").agg(F.min("fingerprint").alias("first"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(centres.hint("merge"), "value").where("fingerprint > first").select(F.col("first").alias("a"),
                                                                            F.col("fingerprint").alias("b"))
    return pairs.union(stars).distinct()


def _rooted(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Every distinct fingerprint with its component and the smallest value of ``first`` among its rows."""
    points = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    linked = connected_components(close_pairs(points.select("fingerprint"), max_bits))
    return (points.join(linked.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
            .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of near copies in ``docs`` (doc_id, text): doc_id, fingerprint and component_id.

    Fingerprints at ``max_bits`` or fewer differing bits are linked, and a component holds
    all documents reachable over links; its id is its smallest doc_id. Equal fingerprints
    are one node, however many documents share them, so copies are never paired.

    NULL and empty texts have fingerprint 0 and link like any other. Repeated rows each get
    a row. A NULL doc_id takes no part in the minimum, and a component of such rows alone
    has a NULL id. An empty table gives an empty result; other columns are ignored.
    """
    prints = written(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle), "fingerprints")
    rooted = _rooted(prints, F.col("doc_id"), max_bits)
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    found = rooted.join(smallest, "component").select("fingerprint", "component_id")
    # Many copies make a small file of many rows, so file sizes must not choose this join.
    return prints.join(found.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of every component: that of its smallest doc_id, NULL being the largest.

    Of several texts with that doc_id the one with the smallest MD5 digest stays, and of equal
    rows any one. Different texts thus stay apart also where they share a doc_id or have none.
    """
    id_name, digest_name = free_name(docs, "kept_id"), free_name(docs, "kept_digest")
    digest = F.md5(F.coalesce("text", F.lit("")))
    keyed = docs.select("doc_id", digest.alias("digest"), "text")
    prints = written(fingerprints(keyed, shingle), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    kept = (_rooted(prints, order, max_bits).groupBy("component").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias(id_name), F.col("first.digest").alias(digest_name)))
    same = docs["doc_id"].eqNullSafe(kept[id_name]) & (digest == kept[digest_name])
    return docs.join(kept.hint("merge"), same).dropDuplicates([id_name, digest_name]).select(*docs.columns)
