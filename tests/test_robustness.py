"""Damaged members, repeated batches and isolated points."""

import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F
from wearline.plans.facts import FACT_COLUMNS, merge_day
from wearline.session import workspace
from wearline.sources.archives import unpack_archives


@pytest.mark.parametrize("lines", [2_000, 60_000])
def test_a_damaged_member_gives_one_error_row(spark, lines):
    # Made up: one member's compressed bytes are deliberately corrupted.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in ("train_FD1.txt", "train_FD2.txt"):
            archive.writestr(f"export/{name}", "".join(f"{k} {k * k}\n" for k in range(lines)))
    data = bytearray(buffer.getvalue())
    at = zipfile.ZipFile(buffer).getinfo("export/train_FD2.txt").header_offset
    for k in range(at + 2_000, at + 2_040):
        data[k] ^= 0xFF
    archives = spark.createDataFrame([(1, "a.zip", bytes(data))], "archive_id long, path string, content binary")
    rows = unpack_archives(archives).collect()
    good = [r for r in rows if r.member == "export/train_FD1.txt"]
    bad = [r for r in rows if r.member == "export/train_FD2.txt"]
    assert len(good) == lines and len(bad) == 1 and bad[0].line is None and bad[0].error


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_any_damaged_byte_leaves_whole_members_or_errors(spark, method):
    # Made up: copies of one small archive, each with one byte deliberately changed.
    buffer, text = io.BytesIO(), {f"export/train_FD{k}.txt": f"{k} 1 0.5  \r\n\n{k} 2".encode() for k in range(2)}
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, lines in text.items():
            archive.writestr(name, lines)
    whole = buffer.getvalue()
    damaged = [whole] + [whole[:k] + bytes([whole[k] ^ bits]) + whole[k + 1:] for k in range(len(whole)) for bits in (1, 0x80)]
    rows = unpack_archives(spark.createDataFrame(list(enumerate(damaged)), "archive_id long, content binary")
                           .selectExpr("archive_id", "'a.zip' path", "content").repartition(8)).collect()
    for r in rows:
        assert r.error or r.archive_id or r.line == text[r.member].split(b"\n")[r.line_no - 1].decode()
    assert sum(r.archive_id == 0 for r in rows) == 6 and all((r.error is None) != (r.line is None) for r in rows)


def test_members_of_one_archive_are_read_by_several_tasks(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for k in range(40):
            archive.writestr(f"train_FD{k}.txt", "1 1\n" * 500)
    rows = unpack_archives(spark.createDataFrame([(1, "a.zip", buffer.getvalue())], "archive_id long, path string, content binary"))
    by_task = rows.groupBy(F.spark_partition_id()).count().collect()
    assert len(by_task) > 3 and sum(r["count"] for r in by_task) == 20_000


def test_two_batches_of_one_day_keep_all_readings(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/engine_cycles.parquet").dropDuplicates(["reading_id"]).limit(40).cache()
    first = feed.orderBy("reading_id").limit(25)
    path, day = f"{workspace(spark)}/merge-test", datetime.date(2026, 1, 5)
    assert merge_day(spark, path, first, day) == 25
    assert merge_day(spark, path, feed, day) == 15
    assert merge_day(spark, path, feed, day) == 0
    assert spark.read.parquet(path).select(*FACT_COLUMNS).count() == 40
