"""The language of every word by a linear-chain conditional random field, and that of a text from its words."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.pieces import batches
from wearline.llm.storage import free_name
from wearline.llm.word_weights import Adam

WORD = re.compile(r"[^\W\d_]+")
#: Hash buckets for the features of words.
FEATURES = 1 << 18
#: Words in a run of one language, on average, in the mixed texts used for training.
RUN_WORDS = 30
#: Words labelled at once, and the neighbours on either side that they are labelled with.
BLOCK, MARGIN = 1000, 100
#: What texts without a letter get.
UNKNOWN = "und"


def _hashed(*letters: np.ndarray) -> np.ndarray:
    value = np.full(len(letters[0]), len(letters), np.uint32)
    for letter in letters:
        value = (value ^ letter) * np.uint32(0x01000193)
    return (value ^ value >> np.uint32(15)) * np.uint32(0x85EBCA6B) % np.uint32(FEATURES)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the features of all words, one word after another, and where each word's begin.

    A word, in small letters and with a mark at either end, has as features itself, its two-
    and three-character parts, and its first and last four characters. With the marks these
    include its first and last one, two and three letters.
    """
    marked = [f"\x02{word.lower()}\x03" for word in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    text = np.frombuffer(("".join(marked) + "\0\0\0").encode("utf-32-le", "replace"), np.uint32)
    parts = [text[k:len(text) - 3 + k] for k in range(4)]
    ends = np.cumsum(sizes)
    starts, left = ends - sizes, np.repeat(ends, sizes) - np.arange(ends[-1])
    found = np.stack([_hashed(*parts[:2]), _hashed(*parts[:3]), _hashed(*parts), np.zeros_like(parts[0])], 1)
    real = np.stack([left > 1, left > 2, left == 4, left == 1], 1)
    real[starts, 2] |= sizes > 3
    found[ends - 1, 3] = [crc32(word.encode("utf-8", "replace")) % FEATURES for word in marked]
    counts = np.add.reduceat(real.sum(1), starts)
    return found[real], np.cumsum(counts) - counts


def _shares(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def forward_backward(fit: np.ndarray, change: np.ndarray, lengths: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place, and the expected number of each change of label.

    ``fit`` (step, sequence, label) says how well each label fits each word and ``change`` how
    well one label follows another, both as positive factors. ``lengths`` are those of the
    sequences, longest first; by default all are full.
    """
    steps, n, _ = fit.shape
    live = np.full(steps, n) if lengths is None else np.searchsorted(-lengths, -np.arange(steps), "left")
    ahead, back = np.zeros_like(fit), np.ones_like(fit)
    pairs = np.zeros_like(change)
    ahead[0] = _shares(fit[0])
    for t in range(1, steps):
        k = live[t]
        ahead[t, :k] = _shares((ahead[t - 1, :k] @ change) * fit[t, :k])
    for t in range(steps - 1, 0, -1):
        k = live[t]
        later = fit[t, :k] * back[t, :k]
        before = later @ change.T
        total = (ahead[t - 1, :k] * before).sum(1, keepdims=True)
        pairs += ahead[t - 1, :k].T @ (later / total)
        back[t - 1, :k] = _shares(before)
    return _shares(ahead * back + 1e-30), pairs * change


class LanguageModel:
    """Weights of features by language, and how readily each language follows another."""

    def __init__(self, labels: list[str], rows: np.ndarray, weights: np.ndarray, change: np.ndarray):
        self.labels, self.rows, self.weights, self.change, self._known = labels, rows, weights, change, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": None}

    @classmethod
    def fit(cls, examples: list[tuple[str, str]], rounds: int = 40, seed: int = 42) -> LanguageModel:
        """Fit to texts with their language.

        One text has one language, but code-switched text does not. So the texts are cut into
        runs of random length, and the runs are shuffled into mixed sequences, from which the
        field learns both features and changes.
        """
        labels = sorted({lang for _, lang in examples})
        ids: dict[str, int] = {}
        texts = [[ids.setdefault(w, len(ids)) for w in WORD.findall(text)] for text, _ in examples]
        sizes = np.array([len(t) for t in texts], np.int64)
        rows = np.zeros(FEATURES, np.int32)
        if not ids or len(labels) < 2:
            return cls(labels, rows, np.zeros((1, len(labels)), np.float32), np.ones((len(labels),) * 2))
        words = np.fromiter((w for t in texts for w in t), np.int64, int(sizes.sum()))
        truth = np.repeat([labels.index(lang) for _, lang in examples], sizes)
        draw = np.random.default_rng(seed)
        opens = draw.random(len(words)) < 1 / RUN_WORDS
        opens[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        run = np.cumsum(opens) - 1
        mixed = np.argsort(draw.permutation(run[-1] + 1)[run], kind="stable")
        steps = min(200, len(words))
        shape = -(-len(words) // steps), steps
        words, truth = (np.resize(x[mixed], shape).T for x in (words, truth))

        feature, first = word_features(list(ids))
        used, feature = np.unique(feature, return_inverse=True)
        rows[used] = np.arange(1, len(used) + 1)
        owner = np.repeat(np.arange(len(ids)), np.diff([*first, len(feature)]))
        n = len(labels)
        real = np.eye(n)[truth]
        changes = np.einsum("tni,tnj->ij", real[:-1], real[1:])
        weights, change = np.zeros((len(used), n)), np.zeros((n, n))
        by_weight, by_change = Adam(weights.shape, 0.1), Adam(change.shape, 0.1)
        for _ in range(rounds):
            score = np.add.reduceat(weights[feature], first)
            fit = np.exp(score - score.max(1, keepdims=True))[words]
            guess, pairs = forward_backward(fit, np.exp(change))
            miss = (guess - real).reshape(-1, n)
            by_word = np.stack([np.bincount(words.ravel(), miss[:, k], len(ids)) for k in range(n)], 1)
            gradient = np.stack([np.bincount(feature, by_word[owner, k], len(used)) for k in range(n)], 1)
            weights += by_weight.step(gradient / words.size + 1e-6 * weights)
            change += by_change.step((pairs - changes) / words.size)
        return cls(labels, rows, np.concatenate([np.zeros((1, n)), weights]).astype(np.float32), np.exp(change))

    def label(self, texts: list[list[str]]) -> np.ndarray:
        """P(language) for every word of all texts, one after another.

        Long texts are labelled in blocks. Each block sees more of its neighbours than a word's
        influence reaches, so the blocks don't show.
        """
        if self._known is None:
            self._known = KnownWords(self)
        fit = self._known.fits([word for text in texts for word in text])
        sizes = np.array([len(text) for text in texts], np.int64)
        blocks = -(-sizes // BLOCK)
        text_start = np.repeat(np.cumsum(sizes) - sizes, blocks)
        text_end = text_start + np.repeat(sizes, blocks)
        start = text_start + BLOCK * (np.arange(len(text_start)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        end = np.minimum(start + BLOCK, text_end)
        seen, until = np.maximum(start - MARGIN, text_start), np.minimum(end + MARGIN, text_end)
        out = np.empty_like(fit)
        order = np.argsort(seen - until, kind="stable")
        for some in np.array_split(order, max(1, len(order) // 500)):
            lengths = (until - seen)[some]
            if len(some):
                at = np.minimum(seen[some] + np.arange(lengths[0])[:, None], len(fit) - 1)
                guess, _ = forward_backward(fit[at], self.change, lengths)
                inside = (at >= start[some]) & (at < end[some]) & (np.arange(lengths[0])[:, None] < lengths)
                out[at[inside]] = guess[inside]
        return out


class KnownWords(dict):
    """How well each language fits a word, remembered for up to about ``limit`` words."""

    def __init__(self, model: LanguageModel, limit: int = 500_000):
        super().__init__()
        self.model, self.limit, self.new = model, limit, []
        self.table = np.zeros((0, len(model.labels)))

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place

    def fits(self, words: list[str]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
            self.table = self.table[:0]
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            feature, first = word_features(self.new)
            score = np.add.reduceat(self.model.weights[self.model.rows[feature]], first).astype(np.float64)
            self.table = np.concatenate([self.table, np.exp(np.maximum(score - score.max(1, keepdims=True), -30))])
            self.new = []
        return self.table[places]


def language_examples(docs: DataFrame, most_rows: int, most_chars: int, most_languages: int = 200) -> list[tuple[str, str]]:
    """About ``most_rows`` texts of ``docs`` (text, lang) with their language, as many of each language as of any other.

    Texts are drawn by their hash. Those over ``most_chars`` characters are not drawn, so the
    sample's size in bytes is bounded; nor are languages beyond the ``most_languages`` most frequent.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text") <= most_chars)).select("text", "lang")
    sizes = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, min(1.0, most_rows / len(sizes) / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    drawn = usable.where(draw < share[F.col("lang")]).orderBy(draw, "text", "lang").limit(2 * most_rows)
    return [tuple(row) for row in drawn.collect()]


def identify_languages(docs: DataFrame, examples: DataFrame, most_rows: int = 1_200, most_chars: int = 10_000) -> DataFrame:
    """``docs`` (text, ...) with a struct column ``language``: lang, score and runs.

    The model learns from ``examples`` (text, lang), of which it takes about ``most_rows`` texts
    of at most ``most_chars`` characters, and labels every word of whole texts. ``runs`` are
    the stretches of one language, each with lang, start and end (code points); they cover the
    text. ``lang`` is the language with the highest mean probability over all words and
    ``score`` that probability, so the score of mixed text is lower.

    Texts that are NULL or have no letter get ``und``, score 0 and no runs; so do all texts
    when there are no examples. Repeated rows are labelled one by one, and an empty table
    gives none. The new column is the last; an older one called ``language`` keeps its name.
    """
    sample = language_examples(examples, most_rows, most_chars)
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel.fit(sample))

    @F.arrow_udf("struct<lang:string,score:double,runs:array<struct<lang:string,start:int,end:int>>>")
    def identify(column: pa.Array) -> pa.Array:
        rows = [row for at in range(0, len(column), 1000) for some in batches(column.slice(at, 1000).to_pylist())
                for row in _identified(model.value, some)]
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("runs", pa.list_(pa.struct(
            [("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]))

    return docs.withColumn(free_name(docs, "language"), identify("text"))


def _identified(model: LanguageModel, texts: list[str | None]) -> list[dict]:
    split = [WORD.findall(text or "") if model.labels else [] for text in texts]
    rows = [{"lang": UNKNOWN, "score": 0.0, "runs": []} for _ in texts]
    filled = [k for k, words in enumerate(split) if words]
    if not filled:
        return rows
    guess = model.label([split[k] for k in filled])
    sizes = np.array([len(split[k]) for k in filled])
    first = np.cumsum(sizes) - sizes
    mean = np.add.reduceat(guess, first) / sizes[:, None]
    best = guess.argmax(1)
    opens = np.concatenate([[True], best[1:] != best[:-1]])
    opens[first] = True
    runs = np.split(np.flatnonzero(opens), np.cumsum(np.add.reduceat(opens, first, dtype=np.int64))[:-1])
    for k, at, run, share in zip(filled, first, runs, mean):
        starts = [0]
        if len(run) > 1:
            begin = [found.start() for found in WORD.finditer(texts[k])]
            starts += [begin[word] for word in (run[1:] - at).tolist()]
        names = [model.labels[label] for label in best[run].tolist()]
        top = int(share.argmax())
        rows[k] = {"lang": model.labels[top], "score": min(1.0, float(share[top])), "runs": [
            {"lang": name, "start": a, "end": b} for name, a, b in zip(names, starts, [*starts[1:], len(texts[k])])]}
    return rows
