"""Fill-in-middle training texts: a middle part moves behind the rest, between marker strings."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.storage import free_name

#: Strings before the prefix, the suffix and the middle of a changed text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"
#: A text as one repeated group: blanks with the word after them, or blanks at the end. The
#: possessive repeats never give anything back, so time and memory grow with the text only.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")


#: A unit always ends between a word and a blank.
UNIT_END = regex.compile(r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
#: The library can't remember many millions of repetitions, so longer texts are matched in parts.
PART_CHARS = 1_000_000


def unit_ends(text: str) -> list[int]:
    """Where each unit of a text ends, in code points; one match remembers every repetition.

    >>> unit_ends("One two ")
    [3, 7, 8]
    """
    if len(text) <= PART_CHARS:
        return UNITS.fullmatch(text).ends(1)
    bounds = [0]
    while found := UNIT_END.search(text, bounds[-1] + PART_CHARS):
        bounds.append(found.start())
    return [end for a, b in pairwise([*bounds, len(text)]) for end in UNITS.fullmatch(text, a, b).ends(1)]


def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    rows = []
    for text, a, b in zip(texts, one.to_pylist(), other.to_pylist()):
        ends = [0, *unit_ends(text.as_py())]
        a, b = a % len(ends), b % len(ends)
        rows.append((len(ends) - 1, ends[min(a, b)], ends[max(a, b)]))
    columns = zip(*rows) if rows else [[]] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 42, changed_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text, ...) with a struct column ``fim``.

    Its fields are n (units), form, prefix_chars and middle_chars (code points) and output. A
    text is cut at two unit bounds, drawn like its form from the SHA-256 of seed and doc_id.
    Form ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle; ``plain`` leaves
    the text as it is and has NULL lengths. ``original_text`` takes a change back.

    A NULL text is an empty one. Empty texts and texts that hold a marker string stay plain.
    Rows without doc_id draw as if it were empty; repeated rows change alike, and an empty
    table gives none. The new column is the last; an older one called ``fim`` keeps its name.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, k, 8), 16, 10).cast("long") for k in (1, 9, 17, 25)]
    text = F.coalesce("text", F.lit(""))
    name = free_name(docs, "fim")
    first, second = F.col(f"{name}.first"), F.col(f"{name}.second")
    form = (F.when((text == "") | text.rlike(MARKERS) | (draws[2] % 100 >= changed_percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substr(text, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, second + 1))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, first + 1, second - first))
    output = (F.when(form == "plain", text).when(form == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    cuts = F.arrow_udf(_cuts, "struct<n:long,first:long,second:long>")
    return docs.withColumn(name, cuts(text, draws[0], draws[1])).withColumn(name, F.struct(
        F.col(f"{name}.n"), form.alias("form"), F.when(form != "plain", first).alias("prefix_chars"),
        F.when(form != "plain", second - first).alias("middle_chars"), output.alias("output")))


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, MARKERS)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
