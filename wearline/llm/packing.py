"""Training sequences that never cross documents: power-of-two pieces in buckets of equal length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.pieces import piece_encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first, none above ``longest``.

    >>> piece_lengths(2605, 1024)
    [1024, 1024, 512, 32, 8, 4, 1]
    """
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 1024) -> DataFrame:
    """Cut every document of ``docs`` (doc_id, text) into sequences whose lengths are powers of two.

    A document is its text's ids and ``end_id``. Its length in binary gives its pieces, as
    many of ``longest`` (itself a power of two) as fit first. Each piece is a sequence of its
    own, so no sequence holds two documents and none needs padding; sequences of one
    ``bucket`` have equal length and batch together. Every id lies in exactly one piece.

    Returns doc_id, start (the document's ids before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id (unique), offset (0: a piece opens its
    sequence) and bucket (its length's power of two). A NULL or empty text gives the one
    piece with ``end_id``; repeated rows are packed one by one, and an empty table gives none.
    Other columns are ignored. No row depends on another, so nothing is shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows: list[tuple] = []
                for doc_id, ids in zip(part[0].to_pylist(), encoder.encode(part[1].to_pylist())):
                    data = np.append(np.frombuffer(ids, encoder.dtype), end_id).astype("<u4").tobytes()
                    start, total = 0, len(data) // 4
                    for length in piece_lengths(total, longest):
                        rows.append((doc_id, start, length, data[4 * start:4 * (start + length)], total))
                        start += length
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"),
                               "bucket": F.log2("length").cast("int")})


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write packed sequences with one sub-folder per bucket, from which batches of equal length are read."""
    sequences.write.partitionBy("bucket").parquet(folder)
