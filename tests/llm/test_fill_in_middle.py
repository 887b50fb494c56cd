"""Fill-in-middle texts against a plain reading of the rules, and back to the original."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from wearline.llm import fill_in_middle as fim

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def expected(doc_id, text, seed=42):
    text = text or ""
    h = [int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
    units = UNIT.findall(text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_as_the_rules_say_and_restored(spark):
    texts = ["one two  three\nfour", " \t ", "", None, "é ü 😀 x ", "a <P> b", "<<S> x", "ends with < ", "x", "\x0b\x0cv\x1f w"]
    rows = [(k, texts[k % len(texts)], "old") for k in range(200)] + [(None, "no id here", "old"), (3, "a b c", "old"), (3, "a b c", "old")]
    made = fim.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, fim string"))
    assert made.columns == ["doc_id", "text", "fim", "fim_"]
    found = made.withColumn("back", fim.original_text(F.col("fim_.output"), F.col("fim_.form"))).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row["fim_"]) == expected(row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert {row["fim_"].form for row in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(made.select("doc_id", "text").limit(0)).count() == 0


def test_units_of_very_long_texts():
    text = " \n" * 3000 + "ab c\t" * 500_000 + "y" * 1_200_000 + " end  "
    assert fim.unit_ends(text) == [m.end() for m in UNIT.finditer(text)]
