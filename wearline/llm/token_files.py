"""Token ids on disk: canonical Huffman codes of limited length, in blocks that decode on their own.

A token file is a folder with two Parquet tables. ``codebook`` holds the code length of every
id that occurs; canonical codes follow from the lengths. ``blocks`` holds one row per document
in ascending order of doc_id: its bits, and the bit offset of every 256th id, so that a reader
starts at any of these checkpoints and decodes all of them side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.pieces import piece_encoder
from wearline.llm.storage import written

MAX_BITS = 18
CHECKPOINT_IDS = 256
BLOCKS = "shard int, shard_start long, doc_id long, n_tokens long, bits binary, checkpoints binary"


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Lengths of the best prefix code in which no code has over ``max_bits`` bits (package-merge).

    ``counts`` are positive. Raises ValueError if so many symbols need longer codes.
    """
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols need codes of over {max_bits} bits")
    if n == 1:
        return np.ones(1, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    weights, kinds = leaves, []
    kinds.append(np.ones(n, bool))
    for _ in range(max_bits - 1):
        packages = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        weights = np.concatenate([leaves, packages])
        merged = np.argsort(weights, kind="stable")
        weights = weights[merged]
        kinds.append(merged < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(kinds):
        taken = int(leaf[:take].sum())
        lengths[:taken] += 1
        take = 2 * (take - taken)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then position, each the one before it plus one."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    sizes = lengths[order]
    top = int(sizes[-1])
    ends = np.cumsum(1 << (top - sizes))
    codes = np.empty(len(lengths), np.int64)
    codes[order] = np.concatenate([[0], ends[:-1]]) >> (top - sizes)
    return codes


class Codebook:
    """Arrays that encode ids and the table that decodes them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        by_id = np.argsort(ids)
        self.ids, self.lengths = ids[by_id].astype(np.int64), lengths[by_id].astype(np.int64)
        self.codes = canonical_codes(self.lengths) if len(ids) else self.lengths
        self.top = int(self.lengths.max(initial=1))

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        size = int(self.ids.max(initial=0)) + 1
        codes, lengths = np.zeros(size, np.int64), np.zeros(size, np.int64)
        codes[self.ids], lengths[self.ids] = self.codes, self.lengths
        return codes, lengths

    def table(self) -> np.ndarray:
        """For every value of the next ``top`` bits: id * 32 + code length."""
        order = np.argsort(self.codes << (self.top - self.lengths))
        entries = np.repeat((self.ids * 32 + self.lengths)[order], 1 << (self.top - self.lengths[order]))
        return np.pad(entries, (0, (1 << self.top) - len(entries)))

    def encode(self, ids: list[np.ndarray]) -> tuple[list[bytes], list[bytes]]:
        """Bits of each id array from a byte of its own on, and its checkpoints."""
        codes, lengths = self.encoder()
        counts = np.array([len(x) for x in ids])
        flat = np.concatenate(ids)
        size = lengths[flat]
        after = np.concatenate([[0], np.cumsum(size)])
        ends = np.cumsum(counts)
        first = after[ends - counts]
        used = (after[ends] - first + 7) // 8
        begin = np.concatenate([[0], np.cumsum(used)])
        at = after[:-1] + np.repeat(8 * begin[:-1] - first, counts)
        value = codes[flat] << (32 - size - (at & 7))
        out = np.zeros(begin[-1] + 4)
        for k in range(4):  # codes share no bit, so their sum sets each one's bits
            out += np.bincount((at >> 3) + k, (value >> (24 - 8 * k)) & 255, minlength=len(out))
        data = out.astype(np.uint8).tobytes()
        starts = ends - counts
        marks = [(at[s:e:CHECKPOINT_IDS] - 8 * b).astype("<u4").tobytes() for s, e, b in zip(starts, ends, begin)]
        return [data[a:b] for a, b in zip(begin[:-1], begin[1:])], marks

    def decode(self, table: np.ndarray, bits: list[bytes], marks: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Ids of all blocks one after another; every checkpoint is a lane of its own."""
        data = np.frombuffer(b"".join(bits) + bytes(8), np.uint8).astype(np.int64)
        word = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        begin = np.cumsum([0, *map(len, bits)])[:-1]
        lanes = (counts + CHECKPOINT_IDS - 1) // CHECKPOINT_IDS
        at = np.frombuffer(b"".join(marks), "<u4").astype(np.int64) + np.repeat(8 * begin, lanes)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        left = np.minimum(np.repeat(counts, lanes) - nth * CHECKPOINT_IDS, CHECKPOINT_IDS)
        to = np.cumsum(left) - left
        out = np.empty(int(counts.sum()), "<u4")
        by_length = np.argsort(-left, kind="stable")
        at, left, to = at[by_length], left[by_length], to[by_length]
        shift, mask = 32 - self.top, (1 << self.top) - 1
        for step in range(int(left.max(initial=0))):
            live = int(np.searchsorted(-left, -step))
            at, to = at[:live], to[:live]
            entry = table[(word[at >> 3] >> (shift - (at & 7))) & mask]
            out[to + step] = entry >> 5
            at = at + (entry & 31)
        return out


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and ids (little-endian, 16 or 32 bits as the vocabulary needs) with the end id."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            ids = pa.array([ids + end for ids in encoder.encode(batch[1].to_pylist())], pa.binary())
            width = pa.array([encoder.dtype.itemsize] * len(batch), pa.int32())
            yield pa.RecordBatch.from_arrays([batch[0], ids, width], names=["doc_id", "ids", "width"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, width int")


def _arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(ids, f"<u{width}") for ids, width in zip(batch["ids"].to_pylist(), batch["width"].to_pylist())]


def count_ids(tokens: DataFrame) -> DataFrame:
    """Occurrences of every id; each task sends one row per id it saw."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if len(batch):
                seen = np.bincount(np.concatenate(_arrays(batch)), minlength=len(total))
                seen[:len(total)] += total
                total = seen
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    return tokens.select("ids", "width").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, shards: int | None = None) -> None:
    """Encode every text of ``docs`` (doc_id, text), end each with ``end_id``, and write ``folder``.

    The texts are tokenized once. Code lengths come from the counts of all ids; these are at
    most as many as the vocabulary has, so they may pass through Spark's driver. Documents
    are dealt to ``shards`` by ranges of doc_id whose bounds are quantiles of all of them.

    NULL texts are empty, a NULL doc_id comes first, rows with one doc_id follow one another,
    and an empty table gives an empty folder of blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokens = written(token_ids(docs, tokenizer, end_id), "tokens")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = np.array(count_ids(tokens).collect(), np.int64).reshape(-1, 2)
    lengths = code_lengths(counts[:, 1], MAX_BITS) if len(counts) else counts[:, 1]
    book = Codebook(counts[:, 0], lengths)
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(book.ids, book.lengths)], "id long, bits int") \
        .coalesce(1).write.parquet(f"{folder}/codebook")
    parts = [k / shards for k in range(1, shards)]
    bounds = np.array(tokens.agg(F.percentile_approx("doc_id", parts, 100 * shards)).first()[0] or [], np.int64) \
        if parts else np.zeros(0, np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                ids = _arrays(batch)
                bits, marks = book.encode(ids)
                shard = np.searchsorted(bounds, batch["doc_id"].fill_null(-1 << 63).to_numpy(), side="left")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard, pa.int32()), pa.array([0] * len(ids), pa.int64()), batch["doc_id"],
                     pa.array([len(x) for x in ids], pa.int64()), pa.array(bits, pa.binary()), pa.array(marks, pa.binary())],
                    names=["shard", "shard_start", "doc_id", "n_tokens", "bits", "checkpoints"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sizes = batch["n_tokens"].to_numpy()
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield batch.set_column(1, "shard_start", pa.array(starts, pa.int64()))

    (tokens.mapInArrow(encode, BLOCKS).repartitionById(shards, F.col("shard"))
     .sortWithinPartitions("doc_id", "bits").mapInArrow(number, BLOCKS)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: doc_id, start (ids before it), n_tokens and ids.

    ids are little-endian unsigned 32-bit integers. ``start`` is the document's place in its
    shard plus the sizes of the shards before it, a table with one row per shard.
    """
    rows = np.array(spark.read.parquet(f"{folder}/codebook").select("id", "bits").collect(), np.int64).reshape(-1, 2)
    book = Codebook(rows[:, 0], rows[:, 1])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = book.table()
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                counts = batch["n_tokens"].to_numpy()
                ids = book.decode(table, batch["bits"].to_pylist(), batch["checkpoints"].to_pylist(), counts)
                data, ends = ids.tobytes(), 4 * np.cumsum(counts)
                each = [data[e - 4 * n:e] for e, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "shard", "shard_start", "n_tokens")),
                                                  pa.array(each, pa.binary())],
                                                 names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shards_before"))
    decoded = blocks.mapInArrow(decode, "doc_id long, shard int, shard_start long, n_tokens long, ids binary")
    return (decoded.join(F.broadcast(offsets), "shard")
            .select("doc_id", (F.col("shards_before") + F.col("shard_start")).alias("start"), "n_tokens", "ids"))
