"""Token ids of whole texts from a public tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

# White space as Unicode defines it. Python's own \s also holds the separators
# 1C to 1F, which the tokenizers treat as ordinary characters.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Marks that may end a word; an apostrophe is none of them, as it can open a contraction.
MARKS = "!\"#$%&()*+,-./:;=?@"
# How byte-level tokenizers spell bytes: printable characters stand for themselves, others follow from U+0100 on.
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
# Entries kept by a worker, about 200 bytes each.
CACHE_ENTRIES = 1_000_000
# Results are handed over for groups of texts of about this many characters, which bounds memory.
GROUP_CHARS = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Encodes texts to token ids, as little-endian unsigned 32-bit bytes.

    The ids equal ``Tokenizer.encode(text, add_special_tokens=False).ids`` with
    special tokens' strings taken as ordinary text. A text is cut where the
    tokenizer always cuts too (before a space that opens a word, and around
    other white space). The encoder is a dictionary from such pieces to their
    ids: a corpus repeats most of its words, so few pieces need the tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._folds_case = self._encode("A") == self._encode("a")
        keeps_space = bool(self._encode(" "))
        word = f"[^{WHITE}]+"
        self._pieces = re.compile(f" ?{word}|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+" if keeps_space else word).findall

    def _encode(self, piece: str) -> bytes:
        return array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(MARKS)
        if len(word) < len(piece) and word[-1:].lower()[-1:].isalpha():
            # A word and the marks behind it are separate tokens, unless its lower case ends in a mark.
            ids = self[word] + self[piece[len(word) :]]
        elif (letters := piece.removeprefix(" ")).isalpha() and max(letters) < "\u0100":
            # The steps before the model only fold the case of a Latin word and spell its bytes as characters.
            plain = piece.lower() if self._folds_case else piece
            symbols = plain.encode().decode("latin-1").translate(BYTE_SYMBOLS)
            ids = array("I", [t.id for t in self._model.tokenize(symbols)]).tobytes()
        else:
            ids = self._encode(piece)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        return b"".join(map(self.__getitem__, self._pieces(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one for each worker process."""
    return TextEncoder(path)


def grouped(keys: list, texts: list[str | None], chars: int = GROUP_CHARS) -> Iterator[tuple[list, list[str]]]:
    """The rows in groups of about ``chars`` characters; a null text counts as empty."""
    start = size = 0
    texts = [t or "" for t in texts]
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= chars or i == len(texts):
            yield keys[start:i], texts[start:i]
            start, size = i, 0
