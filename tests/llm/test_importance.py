"""Bucket counts, weights and draws against n-grams built as strings."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from wearline.llm.importance import rank_highest, resample, weigh_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_force(docs, target, percent, least):
    raw, wanted = (Counter(crc32(g.encode()) % 10_000 for text in texts for g in grams(text)[1])
                   for texts in ([t for _, t in docs], target))
    size, goal = sum(raw.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        n, found = grams(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * size / ((raw[b] + 1) * goal)))
                     for b in (crc32(g.encode()) % 10_000 for g in found))
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n >= least))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:percent * len(able) // 100])}
    return {r[0]: (*r[1:4], rank.get(r[0])) for r in rows}


def test_draws_equal_brute_force(spark):
    stock = "Über den Fluß, a river-bank 12 GLOBE x tree stone É".split(" ")
    docs = [(k, " ".join(stock[(k * k + j * (k % 7 + 1)) % len(stock)] for j in range(k % 45))) for k in range(300)]
    docs += [(900, None), (901, ""), (902, "\x00--"), (903, "w" * 70_000 + " " + "v" * 300 + " end"), (904, docs[44][1])]
    target = ["a river-bank, a tree", None, "stone tree x"]
    found = resample(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, importance int"),
                     spark.createDataFrame([(t,) for t in target], "text string"), 30, 5).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute_force(docs, target, 30, 5)
    assert len(found) == len(docs)


def test_empty_tables_and_clashing_names(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (2, "a b", 1), (2, "a b", 1)], "doc_id long, text string, importance int")
    assert weigh_documents(docs, docs.limit(0)).columns == [*docs.columns, "importance_"]
    assert [r.rank for r in resample(docs, docs.limit(0), 50, 0).collect() if r.rank] == [1]
    assert resample(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("scores", [lambda k: k * 7919 % 1000, lambda k: k % 3, lambda k: 5])
def test_ranks_are_gapless_whatever_the_ties(spark, scores):
    rows = [(k, scores(k), k % 10 > 0) for k in range(3000)]
    found = rank_highest(spark.createDataFrame(rows, "doc_id long, score long, eligible boolean"), 20).collect()
    best = sorted((r for r in rows if r[2]), key=lambda r: (-r[1], r[0]))[:540]
    assert len(found) == 3000
    assert {r.doc_id: r["rank"] for r in found if r["rank"]} == {r[0]: k + 1 for k, r in enumerate(best)}
