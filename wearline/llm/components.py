"""Connected components of a link table, for graphs that fit on no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.session import checkpoint_dir


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component``, its smallest node.

    ``links`` has two columns of one orderable type. Self-links, repeated links and links
    with a NULL end count for nothing; nodes without a link do not appear.

    Every round turns each neighbourhood into a star around its smallest node, first towards
    larger neighbours, then towards smaller ones, until nothing changes. This takes a number
    of rounds that grows with the logarithm of the node count, also for long chains. Minima
    combine before the shuffle, and each round ends in a checkpoint.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a != b).alias("real"))
             .where("real").select("u", "v").distinct().checkpoint())
    before = _summary(stars)
    while before[0]:
        both = stars.union(stars.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        stars = (larger.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(smallest).distinct().checkpoint())
        after = _summary(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
