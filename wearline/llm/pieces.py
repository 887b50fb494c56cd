"""Fast exact encoding of whole texts with files of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: White space as Unicode defines it; Python's ``\s`` also holds four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CROWDED = re.compile(f"[{SPACE}][{SPACE}]")
#: Marks that never share a token with a letter before them (an apostrophe can).
MARKS = ".,;:!?*#$%&|()"
#: Small letters that no normalizer changes, and words of them.
LETTERS = "abcdefghijklmnopqrstuvwxyz\u00df\u00e0\u00e1\u00e2\u00e3\u00e4\u00e5\u00e6\u00e7\u00e8\u00e9\u00ea\u00eb\u00ec" \
          "\u00ed\u00ee\u00ef\u00f0\u00f1\u00f2\u00f3\u00f4\u00f5\u00f6\u00f8\u00f9\u00fa\u00fb\u00fc\u00fd\u00fe\u00ff"
PLAIN = re.compile(f" ?[{LETTERS}]+")


def batches(texts: list[str | None], chars: int = 2_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``chars`` characters, so that memory stays small."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or "")
        if size >= chars:
            yield some
            some, size = [], 0
    yield some


def _keys(text: str | None) -> list[str | tuple[str]]:
    """The pieces of a text as keys: a word stands for itself after a blank, a tuple for its one string.

    A word after a line break begins with that break. Where white space stands side by side,
    a slower pattern finds the pieces.
    """
    if not text:
        return []
    if CROWDED.search(text):
        return [(piece,) for piece in PIECE.findall(text)]
    keys = text.replace("\n", " \n").split(" ")
    keys[0] = (keys[0],)
    return keys


def _piece(key: str | tuple[str]) -> str:
    return key[0] if isinstance(key, tuple) else key if key[:1] == "\n" else " " + key


def _key(piece: str) -> str | tuple[str]:
    return piece[1:] if piece[0] == " " and piece[1:2] not in ("", "\n") else piece if piece[0] == "\n" else (piece,)


def _alphabet(tokenizer: Tokenizer) -> dict[int, str] | None:
    """What the model reads for a blank before a word and for each of ``LETTERS``; None if it may split or change such words."""
    text = " " + LETTERS
    if tokenizer.pre_tokenizer is None or tokenizer.normalizer and tokenizer.normalizer.normalize_str(text) != text:
        return None
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    read = {letter: "".join(part for part, _ in split(letter)) for letter in LETTERS}
    letters, whole = "".join(read.values()), split(text)
    if len(whole) != 1 or not whole[0][0].endswith(letters) or [part for part, _ in split(LETTERS)] != [letters]:
        return None
    return str.maketrans(read | {" ": whole[0][0].removesuffix(letters)})


class PieceEncoder(dict):
    """Token ids of a text as bytes, from the ids of its pieces.

    The supported tokenizers split a text at white space before they merge characters, so a
    piece (a word with the blank before it, or a run of white space) has the same ids
    wherever it stands. Each piece is encoded by the library once and then looked up; up to
    ``limit`` pieces are remembered, later ones are encoded per batch. Texts that hold the
    string of a special token go to the library whole, which gives them that token's id.
    """

    def __init__(self, path: str, limit: int = 400_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.limit = limit
        capital, small = self.tokenizer.encode_batch(["A", "a"], add_special_tokens=False)
        self.any_case = capital.ids == small.ids
        self.model, self.alphabet = self.tokenizer.model, _alphabet(self.tokenizer)

    def _lowered(self, text: str | None) -> str | None:
        """The text in small letters if the tokenizer sees it so; a Greek sigma depends on its place."""
        return text.lower() if text and self.any_case and "\u03a3" not in text else text

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces. Plain words go to the model at once, since normalizing and splitting leaves them as they are."""
        plain = [self.alphabet is not None and PLAIN.fullmatch(piece) is not None for piece in pieces]
        others = iter(self.tokenizer.encode_batch_fast([piece for piece, is_plain in zip(pieces, plain) if not is_plain],
                                                       add_special_tokens=False))
        tokenize, alphabet = self.model.tokenize, self.alphabet
        ids = [[token.id for token in tokenize(piece.translate(alphabet))] if is_plain else next(others).ids
               for piece, is_plain in zip(pieces, plain)]
        data = np.array(list(chain.from_iterable(ids)), self.dtype).tobytes()
        ends = (np.cumsum([len(some) for some in ids], dtype=np.int64) * self.dtype.itemsize).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, keys: set[str | tuple[str]]) -> dict[str | tuple[str], bytes]:
        """Ids of new keys. Marks after a word are encoded apart, so the word may be known already."""
        marked = {}
        for key in keys:
            piece = _piece(key)
            if piece[-1:] in MARKS:
                stem = piece.rstrip(MARKS)
                if stem[-1:].isalpha():
                    marked[key] = _key(stem), (piece[len(stem):],)
        new = [part for part in (keys - marked.keys()).union(*marked.values()) if part not in self]
        learned = dict(zip(new, self._ids([_piece(part) for part in new])))
        for key, some in marked.items():
            learned[key] = b"".join([learned[part] if part in learned else self[part] for part in some])
        return learned

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian ids of ``dtype`` for each text; a NULL text is an empty one."""
        return [ids for some in batches(texts) for ids in self._encode_some(some)]

    def _encode_some(self, texts: list[str | None]) -> list[bytes]:
        whole = {k for k, text in enumerate(texts) if text and any(token in text for token in self.special)}
        split = [[] if k in whole else _keys(self._lowered(text)) for k, text in enumerate(texts)]
        found = [list(map(self.get, keys)) for keys in split]
        new = {key for keys, ids in zip(split, found) if None in ids for key, known in zip(keys, ids) if known is None}
        if new:
            learned = self._learn(new)
            found = [[learned[key] if known is None else known for key, known in zip(keys, ids)] if None in ids else ids
                     for keys, ids in zip(split, found)]
            if len(self) + len(learned) <= self.limit:
                self.update(learned)
        return [np.array(self.tokenizer.encode(texts[k], add_special_tokens=False).ids, self.dtype).tobytes() if k in whole
                else b"".join(ids) for k, ids in enumerate(found)]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, kept for its later tasks."""
    return PieceEncoder(path)
