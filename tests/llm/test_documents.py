"""Filters and groupings of documents against brute force and held-out labels."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpus_pipeline import quality_classifier
from wearline.llm.components import connected_components
from wearline.llm.decontamination import _bits, drop_leaking, find_leaks
from wearline.llm.near_duplicates import close_pairs, drop_near_duplicates, near_duplicates, simhash
from wearline.llm.quality_model import grade_documents, keep_graded, ratings
from wearline.llm.quality_rules import judge_documents, keep_good_documents
from wearline.llm.sharding import lookup_table, place_documents, write_shards
from wearline.llm.storage import written
from wearline.llm.toxicity import score_toxicity
from wearline.llm.url_filter import judge_urls

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("ran", "del", "vok", "sim", "por", "lat")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, None)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == groups([*range(61), *range(100, 130)], links[:-2])


@pytest.mark.parametrize("crowded", [1000, 3])
def test_close_pairs_connect_like_all_pairs(spark, crowded):
    draw = random.Random(1)
    points = set()
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(15):
            points.add(centre ^ sum(1 << k for k in draw.sample(range(64), draw.randint(0, 5))))
    signed = [p - (p >> 63 << 64) for p in points]
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    rows = close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4, crowded).collect()
    assert {tuple(r) for r in rows} <= set(close)
    assert groups(signed, map(tuple, rows)) == groups(signed, close)


def test_postings_are_never_broadcast(spark, monkeypatch, tmp_path):
    plans = []

    def noted(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, label)

    monkeypatch.setattr("wearline.llm.near_duplicates.written", noted)
    spark.range(500).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "points"))
    noted(close_pairs(spark.read.parquet(str(tmp_path / "points")), 4), "pairs")
    assert len(plans) == 2 and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans)


def test_documents_meet_their_groups_by_a_merge(spark):
    found = near_duplicates(spark.createDataFrame([(k, prose(k, 30)) for k in range(20)], "doc_id long, text string"))
    assert re.search(r"\w+Join", found._jdf.queryExecution().executedPlan().toString()).group() == "SortMergeJoin"


def test_groups_equal_brute_force(spark):
    def plain_print(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    draw, texts = random.Random(2), [None, "", "Ka LO", "ka lo"]
    for k in range(40):
        words = prose(k, draw.choice([3, 60, 400])).split()
        for _ in range(draw.randint(1, 5)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
            texts.append(" ".join(words))
    prints = [plain_print(text) for text in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in found} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in found} == groups(range(len(texts)), links)


def test_near_duplicates_keep_one_of_each_group(spark):
    base = prose(1, 300)
    rows = [(5, base, "a"), (2, base + " " + WORDS[0], "b"), (9, prose(2, 300), "c"), (9, prose(2, 300), "c"),
            (7, None, "d"), (8, "", "e"), (None, prose(3, 50), "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {5: 2, 2: 2, 9: 9, 7: 7, 8: 7, None: None}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and Counter(r.doc_id for r in kept.collect()) == Counter([2, 9, 7, None])
    assert near_duplicates(docs.limit(0)).count() == 0
    assert simhash("A b", 4) == simhash("a  B", 4)


def test_different_texts_stay_without_ids_of_their_own(spark):
    texts = [prose(k, 200) for k in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (None, texts[3]), (None, None), (4, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (4, "")])


def test_leaks_are_found_and_clean_texts_left(spark):
    item, near = prose(1, 40), prose(1, 40).split()
    near[-1] = "other"
    rows = [(1, f"{prose(2, 500)} {item.upper()}\n{prose(3, 90)}"), (2, f"{prose(4, 30)} {' '.join(near)}"), (3, prose(5, 4000)),
            (4, None), (5, ""), (6, " ".join(item.split()[:25]))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, leaks string")
    items = spark.createDataFrame([(10, item), (11, None), (12, prose(9, 3))], "item_id long, text string")
    searched = find_leaks(docs, items)
    found = {r[0]: r[-1] for r in searched.collect() if r[-1]}
    assert set(found) <= {1, 2, 3} and found[1][0].item_id == 10 and found[1][0].first_word == 500
    assert found[1][0].similarity == 1 and found[2][0].item_id == 10 and 0.8 <= found[2][0].similarity < 1
    kept = drop_leaking(docs, items.where("item_id = 10"))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6}
    assert drop_leaking(docs, items.limit(0)).count() == len(rows)


def test_leaks_of_truncated_items_are_found(spark):
    item = prose(1, 59).split()
    docs = spark.createDataFrame([(1, " ".join(item[:-5])), (2, " ".join(item[:30])), (3, " ".join(item[:3]))], "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: [tuple(leak) for leak in r.leaks] for r in find_leaks(docs, items).collect()}
    assert found == {1: [(10, 50 / 55, 0, 54)], 2: [], 3: []}


def test_all_bits_of_a_word_vary():
    halves = {tuple(bits[:32] * bits[32:]) for bits in map(_bits, (f"w{k:03d}" for k in range(500)))}
    assert len(halves) == 500


def statistics(text):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text or "")
    triples = list(zip(words, words[1:], words[2:]))
    seen = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if word.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_rules_match_plain_counts(spark):
    # Made up: clean prose, repetition, symbols, and texts without a word.
    texts = [prose(1, 90), "a b c a b c " * 30, "x*** y### " * 40, None, "", "\n\t \n", "one\none\n one\n\vtwo", prose(2, 20_000), "a a a a"]
    docs = spark.createDataFrame([(k, t, True) for k, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    trusted = spark.createDataFrame([(0,), (7,)], "doc_id long")
    rows = judge_documents(docs, trusted).collect()
    for r in rows:
        assert tuple(r)[1:6] == statistics(texts[r.doc_id])
    assert {r.doc_id for r in rows if r.kept} == {0}
    assert {r.doc_id for r in keep_good_documents(docs, trusted).collect()} == {0}
    assert judge_documents(docs.limit(0), trusted).count() == 0


def test_rules_compare_pairs_of_words(spark):
    docs = spark.createDataFrame([(1, "red fox runs " * 1000), (2, "runs fox red " * 1000), (3, "red")], "doc_id long, text string")
    found = {r.doc_id: r.log_ratio for r in judge_documents(docs, spark.createDataFrame([(1,)], "doc_id long")).collect()}
    assert found[1] > 0.02 > -0.02 > found[2] and abs(found[3]) < 0.02


@pytest.mark.parametrize("size, least_junk", [("sf0.001", 0), ("sf0.01", 0.8)])
def test_rules_keep_clean_text_without_a_label(spark, data_root, size, least_junk):
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/{size}/labels.parquet")
    held = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    rated = {r.doc_id: r for r in labels.withColumn("held", held).collect()}
    judged = judge_documents(docs, labels.where(~held & F.expr("quality = 1 and toxic = 0"))).collect()
    verdicts = [(rated[r.doc_id], r.kept) for r in judged if r.doc_id in rated and not r.base_failed]
    assert {kept for label, kept in verdicts if label.held and label.quality == 1 and label.toxic == 0} == {True}
    junk = [kept for label, kept in verdicts if label.quality == 0]
    assert junk.count(False) >= least_junk * len(junk)


def test_models_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = labels.where("crc32(cast(doc_id as string)) % 5 = 0")
    learn = labels.join(held, "doc_id", "left_anti")
    graded = grade_documents(docs, ratings(learn)).join(held, "doc_id")
    assert graded.agg(F.avg((F.col("grade.kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97
    scored = score_toxicity(docs, learn.withColumnRenamed("toxic", "label")).join(held, "doc_id")
    assert scored.agg(F.avg(((F.col("toxicity.score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0] > 0.97


def test_classifier_stage_learns_from_all_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rated = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    unknown = rated.select((-1 - F.col("doc_id")).alias("doc_id"), "text", "quality")
    count = lambda docs: {r.quality: r["count"] for r in docs.groupBy("quality").count().collect()}
    before, after = count(unknown), count(quality_classifier(spark, unknown, folder))
    assert after.get(0, 0) < 0.1 * before[0] and after[1] > 0.95 * before[1]


def test_models_take_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (2, "", 2), (None, "a. b", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert keep_graded(docs, labels).columns == docs.columns and keep_graded(docs, labels).count() == 4
    assert all(0 <= r.toxicity.score <= 1 for r in score_toxicity(docs, labels).collect())


def test_blocks_reach_aliases_and_allows_win(spark):
    page = lambda target: f'<link rel="canonical" href="{target}">'
    rows = [(1, "http://bad.net/x", ""), (2, "https://mirror.org/y?utm_a=1", page("http://bad.net/x/")), (3, "http://mirror.org/y", None),
            (4, "http://good.org/z", page("http://bad.net/q")), (5, "http://bad.net/q", ""), (6, "http://other.org/", page("http://good.org/z")),
            (7, None, None), (8, "no scheme", ""), (9, "HTTP://Sub.BAD.net/x#top", "")]
    pages = spark.createDataFrame([(*r, "v") for r in rows], "page_id long, url string, html string, verdict string")
    rules = [("bad.net/", "block"), ("good.org/z", "allow")]
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found[1] == ("bad.net/", "block") and found[2] == found[3] == (None, "block") and found[9][1] == "block"
    assert found[4] == ("good.org/z", "allow") and found[6] == found[7] == found[8] == (None, "allow")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_blocks_reach_relative_and_quoted_targets(spark):
    canonical = lambda target: f'<link rel="canonical" href="{target}">'
    refresh = lambda target: f'<meta http-equiv="refresh" content="0; url={target}">'
    rows = [(1, "http://bad.net/x", ""), (2, "https://a.org/1", canonical("//bad.net/x")), (3, "http://b.org/1", refresh("'http://bad.net/x'")),
            (4, "http://c.org/hub.html", canonical("http://bad.net/x")), (5, "http://c.org/d/e?n=1", canonical("../hub.html")),
            (6, "http://c.org", refresh("hub.html#top")), (7, "http://c.org/d/f", canonical("hub.html")), (8, "http://c.org/d/g?n=2", canonical("#top")),
            (9, "http://c.org/d/h", canonical("/d/../hub.html")), (10, "http://c.org/d/g", canonical("mailto:x"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id for r in judge_urls(pages, [("bad.net/", "block")]).collect() if r.verdict == "block"}
    assert found == {1, 2, 3, 4, 5, 6, 9}


def test_shards_are_even_and_stable(spark):
    names = [f"s{k}" for k in range(10)]
    before, after = lookup_table(names, 10_007), lookup_table(names[:-1], 10_007)
    shares = Counter(before).values()
    assert max(shares) - min(shares) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * len(before)
    docs = spark.createDataFrame([(k, 1) for k in [*range(500), 3, None]], "doc_id long, slot int")
    placed = place_documents(docs, names).collect()
    assert len(placed) == 502 and len({r.shard for r in placed if r.doc_id == 3}) == 1


def test_written_shards_hold_every_row_once(spark, tmp_path):
    names = [f"s{k}" for k in range(7)]
    rows = [(k, f"text {k}", "old") for k in range(300)] + [(None, "no id", "old"), (5, "text 5", "old"), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    assert write_shards(docs, names, str(tmp_path / "all"), files=2) == "shard_"
    back = spark.read.parquet(str(tmp_path / "all"))
    assert Counter(map(tuple, back.select(*docs.columns).collect())) == Counter(rows)
    place = {(r.doc_id, r.shard) for r in place_documents(docs, names).collect()}
    assert {(r.doc_id, r["shard_"]) for r in back.collect()} == place
    write_shards(docs.limit(0), names, str(tmp_path / "none"))


def test_a_blank_benchmark_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "some words here"), (2, None)], "doc_id long, text string")
    blank = spark.createDataFrame([(1, None), (2, ""), (None, " \n")], "item_id long, text string")
    assert drop_leaking(docs, blank).count() == 2


def test_urls_inside_urls_are_not_aliases(spark):
    rows = [(1, "https://share.org/go?u=http://bad.net/x", ""), (2, "http://archive.org/web/http://bad.net/x", ""), (3, "http://bad.net/x", ""),
            (4, "https://archive.org/web/http://bad.net/x/#top", '<link rel="canonical" href="http://bad.net/x">')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = lambda found: {r.page_id: r.verdict for r in found.collect()}
    rules = [("bad.net/", "block")]
    assert verdicts(judge_urls(pages.where("page_id < 4"), rules)) == {1: "allow", 2: "allow", 3: "block"}
    assert verdicts(judge_urls(pages, rules)) == {1: "allow", 2: "block", 3: "block", 4: "block"}


def test_verdicts_equal_brute_force_on_random_links(spark):
    draw = random.Random(11)
    hosts = ["bad.net", "www.bad.net", "good.org", "a.com", "b.com", "c.com", "d.io"]
    urls = [f"http://{draw.choice(hosts)}/p{k}" for k in range(120)]
    rows = [(k, url, f'<link rel="canonical" href="{draw.choice(urls)}">' if draw.random() < 0.5 else None) for k, url in enumerate(urls)]
    rules = [("bad.net/", "block"), ("good.org/", "allow")]
    joined = groups(urls, [(url, html.split('"')[3]) for _, url, html in rows if html])
    own = {url: "block" if "bad.net/" in url else "allow" if "good.org/" in url else None for url in urls}
    inside = {root: {own[url] for url in urls if joined[url] == root} for root in set(joined.values())}
    expected = {k: own[url] or ("block" if inside[joined[url]] >= {"block"} and "allow" not in inside[joined[url]] else "allow")
                for k, url, _ in rows}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()} == expected
