"""The word-level language model on held-out made-up texts, mixed ones included."""

import random

import numpy as np

from wearline.llm import languages
from wearline.llm.languages import LanguageModel, forward_backward, identify_languages

#: Syllables of two invented languages.
SYLLABLES = {"aa": ("ka", "lo", "mir", "tan", "esh"), "bb": ("vu", "ki", "ost", "ena", "lur")}


def prose(lang, seed, n):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(n))


def examples(n=60):
    return [(prose(lang, seed, 60), lang) for seed in range(n) for lang in SYLLABLES]


def test_held_out_and_mixed_texts(spark):
    mixed = prose("aa", 900, 40) + ". " + prose("bb", 901, 25)
    rows = [(k, prose(lang, 1000 + k, 5 + k), lang) for k in range(40) for lang in SYLLABLES]
    odd = [(100, None, None), (101, "", None), (102, "12 -- _ 7", None), (103, mixed, "aa"), (104, prose("bb", 1, 30_000), "bb"), (105, "İ İKa", None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, language string")
    learned = spark.createDataFrame([*examples(), (None, "aa"), ("x", None)], "text string, lang string")
    result = identify_languages(docs, learned)
    assert result.columns == ["doc_id", "text", "language", "language_"]
    found = result.collect()
    right = [r["language_"].lang == r.language for r in found if r.doc_id < 40]
    assert len(right) == 80 and np.mean(right) > 0.97
    by_id = {r.doc_id: r["language_"] for r in found if r.doc_id >= 100}
    assert all(tuple(by_id[k]) == ("und", 0.0, []) for k in (100, 101, 102))
    assert [r.lang for r in by_id[103].runs] == ["aa", "bb"] and by_id[103].lang == "aa"
    assert abs(by_id[103].runs[1].start - mixed.index(". ") - 2) < 20 and by_id[103].runs[-1].end == len(mixed)
    assert by_id[104].lang == "bb" and by_id[104].score > 0.95 and 0 <= by_id[105].score <= 1
    assert identify_languages(docs.limit(0), learned).count() == 0
    assert {r["language_"].lang for r in identify_languages(docs, learned.limit(0)).collect()} == {"und"}


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(3)
    fit, change = draw.random((4, 1, 2)) + 0.1, draw.random((2, 2)) + 0.1
    total, each, pairs = 0.0, np.zeros((4, 2)), np.zeros((2, 2))
    for code in range(16):
        path = [code >> t & 1 for t in range(4)]
        weight = np.prod([fit[t, 0, path[t]] for t in range(4)]) * np.prod([change[a, b] for a, b in zip(path, path[1:])])
        total += weight
        for t in range(4):
            each[t, path[t]] += weight
        for a, b in zip(path, path[1:]):
            pairs[a, b] += weight
    guess, found = forward_backward(fit, change)
    assert np.allclose(guess[:, 0], each / total) and np.allclose(found, pairs / total)


def test_blocks_do_not_show(monkeypatch):
    model = LanguageModel.fit(examples(20))
    texts = [(prose("aa", 1, 700) + " " + prose("bb", 2, 900)).split(), ["ka"], prose("bb", 3, 1500).split()]
    in_blocks = model.label(texts)
    monkeypatch.setattr(languages, "BLOCK", 10_000)
    assert np.allclose(in_blocks, model.label(texts), atol=1e-9)
