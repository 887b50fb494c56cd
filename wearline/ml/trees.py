"""Boosted trees grown level by level from histograms that Spark tasks add up.

Features are cut into bins once. Every task keeps its rows as small arrays, and for each level
of a tree it sums weights and residuals by node, feature and bin. These sums, whose size does not
depend on the number of rows, tell the best splits. Loss, splits and leaves are those of MLlib's
boosted trees, and the result is an MLlib model.
"""

from __future__ import annotations

import gc
import json
import math
import sys
import uuid
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.session import checkpoint_dir

# Executors unpickle these functions by value, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that the bins are cut from, about.
BINNED_SAMPLE = 20_000
#: Rows worth a task of their own, and rows of a task at most.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 250_000, 2_000_000
#: Sums that all tasks of a job send at most to split two levels of a tree at once.
MOST_SUMS = 4_000_000
#: Trees after which the rows' margins are computed from the start, so that their history stays short.
RENEWED = 50


def thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` cuts between distinct values, with about as many values in every bin."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    between = (distinct[1:] + distinct[:-1]) / 2
    if len(between) < bins:
        return between
    below = np.cumsum(counts)[:-1]
    wanted = np.arange(1, bins) * counts.sum() / bins
    return between[np.unique(np.clip(np.searchsorted(below, wanted), 0, len(between) - 1))]


def _node(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """The node at ``depth`` that each column of ``x`` comes to; node k has children 2k + 1 and 2k + 2."""
    at, rows = np.zeros(x.shape[1], np.int64), np.arange(x.shape[1])
    for _ in range(depth):
        at = 2 * at + 1 + (x[feature[at], rows] > cut[at])
    return at


def _residual(y: np.ndarray, margin: np.ndarray | None, classes: bool) -> np.ndarray:
    """What the next tree learns: the label at first, then the negative gradient of the loss."""
    if margin is None:
        return y
    return 4 * y / (1 + np.exp(np.minimum(2 * y * margin, 700))) if classes else 2 * (y - margin)


def _binned(rows: DataFrame, features: str, label: str, cuts: list[np.ndarray], classes: bool) -> RDD:
    """One element per task: its rows' bins by feature, their labels, and no margins yet."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xs, ys = [np.zeros((len(cuts), 0), np.uint8)], [np.zeros(0)]
        for batch in batches:
            x = batch[0].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(cuts))
            xs.append(np.stack([np.searchsorted(c, x[:, k]) for k, c in enumerate(cuts)]).astype(np.uint8))
            ys.append(batch[1].to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(xs, 1).tobytes()]), pa.array([np.concatenate(ys).tobytes()])],
                                         names=["x", "y"])

    def arrays(row) -> tuple:
        y = np.frombuffer(row["y"])
        return np.frombuffer(row["x"], np.uint8).reshape(len(cuts), -1), 2 * y - 1 if classes else y, None

    return rows.select(vector_to_array(F.col(features)), F.col(label).cast("double")) \
        .mapInArrow(packed, "x binary, y binary").rdd.map(arrays)


def _moved(rows: RDD, trees: list[tuple], depth: int) -> RDD:
    """``rows`` with the predictions of ``trees`` added to their margins."""
    def moved(part: tuple) -> tuple:
        x, y, margin = part
        for feature, cut, value, weight in trees:
            margin = (0 if margin is None else margin) + weight * value[_node(x, feature, cut, depth)]
        return x, y, margin

    return rows.map(moved).persist(StorageLevel.MEMORY_AND_DISK)


def _sums(x: np.ndarray, node: np.ndarray, nodes: int, bins: int, weights: tuple, pairs: bool) -> np.ndarray:
    """The sums of each of ``weights`` by feature, node and bin, or by pair of features, node and both bins."""
    if not pairs:
        start = node * bins
        return np.array([[np.bincount(place, w, nodes * bins) for w in weights] for place in (start + k for k in x)])
    start, out = node * bins ** 2, []
    for k, first in enumerate(x[:-1]):
        outer = start + first.astype(np.int64) * bins
        out += [[np.bincount(place, w, nodes * bins ** 2) for w in weights] for place in (outer + second for second in x[k + 1:])]
    return np.array(out)


def _split(tree: dict[str, np.ndarray], level: int, found: np.ndarray) -> None:
    """Splits the nodes of ``level`` where it gains most by ``found``, their sums by feature, kind, node and bin."""
    first, nodes, bins = 2 ** level - 1, 2 ** level, found.shape[3]
    weight, total = found[0].sum(2)
    low_weight, low = found[..., :-1].cumsum(3).transpose(1, 2, 0, 3).reshape(2, nodes, -1)
    high_weight, high = weight[:, None] - low_weight, total[:, None] - low
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = np.where(weight > 0, total / weight, 0.0)
        # Empty sides come out as rounding errors of the sums.
        real = (low_weight > 1e-9 * weight[:, None]) & (high_weight > 1e-9 * weight[:, None])
        gain = np.where(real, low ** 2 / low_weight + high ** 2 / high_weight - (total * mean)[:, None], 0.0)
    best, every = gain.argmax(1), np.arange(nodes)
    split = gain[every, best] > 1e-12 * np.maximum(weight, 1e-300)
    here, left = first + every, 2 * (first + every) + 1
    if level == 0:
        tree["value"][0], tree["weight"][0] = mean[0], weight[0]
    tree["feature"][here] = np.where(split, best // (bins - 1), 0)
    tree["cut"][here] = np.where(split, best % (bins - 1), 255)
    tree["gain"][here] = np.where(split, gain[every, best] / np.maximum(weight, 1e-300), 0.0)
    for child, w, s in ((left, low_weight, low), (left + 1, high_weight, high)):
        tree["weight"][child] = np.where(split, w[every, best], 0.0)
        tree["value"][child] = np.where(split, s[every, best] / np.where(split, w[every, best], 1.0), tree["value"][here])


def _children(joint: np.ndarray, found: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The sums by feature of the nodes' children, from the sums by pair of features and the nodes' splits."""
    features, kinds, nodes, bins = found.shape
    out = np.zeros((features, kinds, nodes, 2, bins))
    place = {pair: k for k, pair in enumerate(combinations(range(features), 2))}
    for node, (by, at) in enumerate(zip(feature, cut)):
        for f in range(features):
            if f == by:
                out[f, :, node, 0, :at + 1], out[f, :, node, 1, at + 1:] = found[f, :, node, :at + 1], found[f, :, node, at + 1:]
            else:
                both = joint[place[by, f]][:, node] if by < f else joint[place[f, by]][:, node].transpose(0, 2, 1)
                out[f, :, node, 0], out[f, :, node, 1] = both[:, :at + 1].sum(1), both[:, at + 1:].sum(1)
    return out.reshape(features, kinds, 2 * nodes, bins)


def _grown(rows: RDD, features: int, bins: int, depth: int, classes: bool, positive_weight: float) -> dict[str, np.ndarray]:
    """One regression tree for the residuals of ``rows``, as arrays by node.

    A node that gains nothing by a split stays a leaf: all its rows go on to the left, where
    its prediction is repeated. Sums by pair of features tell the splits of two levels at once,
    which saves a job; a level with too many of them for that is split alone.
    """
    size = 2 ** (depth + 1) - 1
    tree = {"feature": np.zeros(size, np.int64), "cut": np.full(size, 255), "value": np.zeros(size),
            "weight": np.zeros(size), "gain": np.zeros(size)}
    level, joined = 0, list(combinations(range(features), 2))
    while level < depth:
        first, nodes = 2 ** level - 1, 2 ** level
        feature, cut = tree["feature"][:first], tree["cut"][:first]
        pairs = level + 1 < depth and 0 < 2 * len(joined) * nodes * bins ** 2 * rows.getNumPartitions() <= MOST_SUMS

        def sums(part: tuple, level=level, first=first, nodes=nodes, feature=feature, cut=cut, pairs=pairs) -> np.ndarray:
            if not gc.get_freeze_count():
                gc.freeze()  # Workers collect garbage after every task; that need not look through all modules.
            x, y, margin = part
            weight = np.where(y > 0, positive_weight, 1.0) if classes else np.ones(len(y))
            weighted = weight * _residual(y, margin, classes)
            return _sums(x, _node(x, feature, cut, level) - first, nodes, bins, (weight, weighted), pairs)

        found = rows.map(sums).reduce(lambda a, b: a + b)
        if not pairs:
            _split(tree, level, found.reshape(features, 2, nodes, bins))
            level += 1
            continue
        joint = found.reshape(len(joined), 2, nodes, bins, bins)
        found = np.array([joint[0].sum(3), *(joint[k].sum(2) for k in range(features - 1))])
        _split(tree, level, found)
        here = slice(first, first + nodes)
        _split(tree, level + 1, _children(joint, found, tree["feature"][here], tree["cut"][here]))
        level += 2
    return tree


def _nodes(tree: dict[str, np.ndarray], cuts: list[np.ndarray]) -> list[tuple]:
    """The tree's nodes from the root down, left before right, as MLlib stores them; impurities are not kept."""
    out: list[tuple] = []

    def add(k: int) -> int:
        place, value, weight = len(out), float(tree["value"][k]), float(tree["weight"][k])
        stats = (value, 0.0, [weight, weight * value, 0.0], int(weight))
        out.append((place, *stats, -1.0, -1, -1, (-1, [], -1)))
        if tree["gain"][k] > 0:
            feature = int(tree["feature"][k])
            split = (feature, [float(cuts[feature][tree["cut"][k]])], -1)
            out[place] = (place, *stats, float(tree["gain"][k]), add(2 * k + 1), add(2 * k + 2), split)
        return place

    add(0)
    return out


def boosted(estimator, rows: DataFrame, total: int, positive_weight: float | None = None):
    """The model that ``estimator``, MLlib's boosted trees for classes or numbers, describes, fitted to ``rows``.

    ``total`` is about the number of rows. Rows of the positive class count ``positive_weight`` times.
    """
    spark, context = rows.sparkSession, rows.sparkSession.sparkContext
    classes = estimator.hasParam("probabilityCol")
    features, label, bins, depth = (estimator.getFeaturesCol(), estimator.getLabelCol(), estimator.getMaxBins(), estimator.getMaxDepth())
    tasks = max(1, math.ceil(total / MOST_TASK_ROWS), min(context.defaultParallelism, math.ceil(total / LEAST_TASK_ROWS)))
    rows = rows.select(features, label).repartition(tasks).persist()
    some = rows.sample(min(1.0, BINNED_SAMPLE / max(total, 1)), estimator.getSeed()) if total > BINNED_SAMPLE else rows
    sample = np.array([r[0] for r in some.select(vector_to_array(F.col(features))).collect()], float)
    if not len(sample):
        raise ValueError("no rows to learn from")
    cuts = [thresholds(column, bins) for column in sample.T]
    start = _binned(rows, features, label, cuts, classes).persist(StorageLevel.MEMORY_AND_DISK)
    state, before, grown, trees = start, None, [], []
    try:
        for k in range(estimator.getMaxIter()):
            tree = _grown(state, len(cuts), bins, depth, classes, positive_weight or 1.0)
            if k == 0:
                rows.unpersist()
            elif before is not start:
                before.unpersist()
            grown.append(tree)
            trees.append((tree["feature"], tree["cut"], tree["value"], 1.0 if k == 0 else estimator.getStepSize()))
            before = state
            state = _moved(start, trees, depth) if len(trees) % RENEWED == 0 else _moved(state, trees[-1:], depth)
    finally:
        for kept in (rows, start, before, state):
            if kept is not None:
                kept.unpersist()
    return _model(estimator, len(cuts), [_nodes(t, cuts) for t in grown], [t[3] for t in trees], spark)


def _model(estimator, features: int, trees: list[list[tuple]], weights: list[float], spark):
    """An MLlib model of given trees. MLlib has no constructor for one, so it is loaded from files in its format."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/boosted-{uuid.uuid4().hex}"
    two = spark.createDataFrame([(Vectors.dense([float(k)] * features), float(k)) for k in (0, 1)],
                                [estimator.getFeaturesCol(), estimator.getLabelCol()]).coalesce(1)
    small = estimator.copy({estimator.maxIter: 1, estimator.maxDepth: 1}).fit(two)
    small._set(maxIter=estimator.getMaxIter(), maxDepth=estimator.getMaxDepth())
    small.save(f"{folder}/small")
    about = json.loads(spark.read.text(f"{folder}/small/metadata").first()[0]) | {"numTrees": len(trees)}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{folder}/all/metadata")
    one = spark.read.parquet(f"{folder}/small/treesMetadata")
    _, described, _ = one.first()
    spark.createDataFrame([(k, described, w) for k, w in enumerate(weights)], one.schema) \
        .coalesce(1).write.parquet(f"{folder}/all/treesMetadata")
    schema = spark.read.parquet(f"{folder}/small/data").schema
    spark.createDataFrame([(k, node) for k, tree in enumerate(trees) for node in tree], schema) \
        .coalesce(1).write.parquet(f"{folder}/all/data")
    return type(small).load(f"{folder}/all")
