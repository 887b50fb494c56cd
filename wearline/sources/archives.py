"""Zip archives of log exports, unpacked on the executors."""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors unpickle these functions by value, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_LINES_SCHEMA = "archive_id bigint, path string, member string, line_no bigint, line string, error string"
MEMBERS_SCHEMA = ("archive_id bigint, path string, member string, data binary, method int, size bigint, crc bigint, flags int, "
                  "header_offset bigint, error string")
LINE_COLUMNS, MEMBER_COLUMNS = ([c.split()[0] for c in schema.split(", ")] for schema in (MEMBER_LINES_SCHEMA, MEMBERS_SCHEMA))
#: What the zip and decompression libraries raise on damaged or unsupported input.
DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, OSError, ValueError, EOFError, RuntimeError, OverflowError)
BATCH_LINES = 20_000


def is_train_log(member: str) -> bool:
    """Train log members: base name starts with ``train_FD`` and ends with ``.txt``."""
    base = member.rsplit("/", 1)[-1]
    return base.startswith("train_FD") and base.endswith(".txt")


def _members(select: Callable[[str], bool]):
    """Cuts archives into members as they are stored, or an error row where that fails."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive_id, path, content in zip(batch["archive_id"], batch["path"], batch["content"]):
                data = bytes(content)
                try:
                    archive = zipfile.ZipFile(io.BytesIO(data))
                    infos = [i for i in archive.infolist() if not i.is_dir() and select(i.filename)]
                except DAMAGE as exc:
                    yield pd.DataFrame([(archive_id, path, None, *[None] * 6, f"cannot open: {exc}")], columns=MEMBER_COLUMNS)
                    continue
                for info in infos:
                    row = (archive_id, path, info.filename)
                    try:
                        archive.open(info).close()  # its header fits, and its compression is known
                        name, extra = struct.unpack_from("<HH", data, info.header_offset + 26)
                        start = info.header_offset + 30 + name + extra
                        row += (data[start:start + info.compress_size], info.compress_type, info.file_size, info.CRC, info.flag_bits,
                                info.header_offset, None)
                    except DAMAGE as exc:
                        row += (*[None] * 6, f"cannot read member: {exc or type(exc).__name__}")
                    yield pd.DataFrame([row], columns=MEMBER_COLUMNS)
    return run


def _opened(member) -> zipfile.ZipExtFile:
    info = zipfile.ZipInfo(member.member)
    info.compress_type, info.file_size, info.CRC = int(member.method), int(member.size), int(member.crc)
    info.compress_size, info.flag_bits = len(member.data), int(member.flags)
    return zipfile.ZipExtFile(io.BytesIO(bytes(member.data)), "r", info)


def _damage(member) -> str | None:
    """Why a member cannot be read to its end, found before any of its lines is emitted."""
    try:
        with _opened(member) as fh:
            while fh.read(1 << 20):
                pass
    except DAMAGE as exc:
        return str(exc) or type(exc).__name__
    return None


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of each member, split at each line feed; a final empty piece is not a line."""
    for batch in batches:
        for member in batch.itertuples(index=False):
            key = (member.archive_id, member.path, member.member)
            error = member.error
            if error is None and (damage := _damage(member)):
                error = f"cannot read member: {damage}"
            if error is not None:
                yield pd.DataFrame([(*key, None, None, error)], columns=LINE_COLUMNS)
                continue
            with _opened(member) as fh:
                numbered = enumerate(fh, start=1)
                while rows := [(*key, n, raw.removesuffix(b"\n").decode("utf-8", "replace"), None)
                               for n, raw in islice(numbered, BATCH_LINES)]:
                    yield pd.DataFrame(rows, columns=LINE_COLUMNS)


def unpack_archives(archives: DataFrame, select: Callable[[str], bool] = is_train_log) -> DataFrame:
    """One row per line of each selected member, plus one error row per unreadable archive or member.

    The task that holds an archive only cuts it into its members, still compressed. These are
    dealt out, so that the members of one archive are inflated side by side. Their number of
    tasks is fixed, since compressed sizes say little about the work.
    """
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = archives.select("archive_id", "path", "content").mapInPandas(_members(select), MEMBERS_SCHEMA)
    return members.repartition(tasks, "archive_id", "member", "header_offset").mapInPandas(_lines, MEMBER_LINES_SCHEMA)


def manifest(archives: DataFrame) -> DataFrame:
    """Archive id, path, file name and size in bytes, without opening anything."""
    return archives.select(
        "archive_id", "path",
        F.element_at(F.split(F.col("path"), "/", -1), -1).alias("file_name"),
        F.octet_length(F.col("content")).cast("bigint").alias("bytes"),
    )
