"""The whole corpus pipeline on a small folder, and benchmark leaks against brute force."""

import random
from collections import Counter, defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from test_documents import prose
from wearline.llm.decontamination import find_leaks
from wearline.llm.jobs import tokenizer_file

ITEM = prose("item", 40)


def invented_folder(spark, folder):
    """Made-up tables: clean prose, copies, a benchmark passage, repetitive junk and odd rows."""
    texts = {n: prose(n, 120 + n % 50) for n in range(150)}
    texts |= {200: texts[3], 201: texts[3].upper(), 202: f"{prose(202, 100)} {ITEM} {prose(203, 60)}",
              203: "buy now " * 90, 204: None, 205: "", 206: "too short"}
    docs = [(n, text, "xx", "made-up", len(text or "")) for n, text in texts.items()]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(n, int(n < 200), 0) for n in [*range(0, 100, 2), 203]], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM), (2, None), (3, " ")], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return texts


def test_clean_documents_are_packed_whole_and_the_others_left_out(spark, tmp_path):
    texts = invented_folder(spark, tmp_path)
    ids = defaultdict(dict)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        ids[r.doc_id][r.start] = [int.from_bytes(r.ids[k:k + 4], "little") for k in range(0, len(r.ids), 4)]
    assert set(ids) == set(range(150))
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for doc_id, parts in ids.items():
        packed = [i for start in sorted(parts) for i in parts[start]]
        assert packed == [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]


def shingles(words, size=5):
    return Counter(tuple(words[k:k + size]) for k in range(len(words) - size + 1))


def leaks_of(text, items, least=0.8):
    """Items of which some window of their length shares enough of its shingles, repeats counted."""
    words, found = text.split(), set()
    for item_id, item in items.items():
        n, own = len(item.split()), shingles(item.split())
        for at in range(max(1, len(words) - n + 1)):
            window = shingles(words[at:at + n])
            if (own & window).total() >= least * (own | window).total():
                found.add(item_id)
                break
    return found


def test_leaks_equal_brute_force(spark):
    draw = random.Random(11)
    items = {k: prose(f"item {k}", draw.randint(12, 60)) for k in range(12)}
    texts = {}
    for n in range(150):
        words = draw.choice(list(items.values())).split()
        for _ in range(draw.choice([0, 1, 1, 2, 4])):
            words[draw.choice([0, -1, draw.randrange(len(words))])] = "changed"
        texts[n] = f"{prose(n, draw.randint(0, 80))} {' '.join(words)} {prose(-n, draw.randint(0, 80))}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    got = {r[0]: {leak.item_id for leak in r[-1]} for r in found.collect()}
    want = {n: leaks_of(text, items) for n, text in texts.items()}
    assert 40 < sum(map(len, want.values())) < 150
    assert got == want
