"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

The tokenizers used here split a text into words before anything else, and a
word's ids do not depend on its neighbours.  So each worker process encodes a
word once with the library, remembers its ids, and joins them for every text
that holds the word: the same ids as encoding the whole text, several times
faster.  :func:`word_encoder` serves tokenizers that drop white space, lower-case
their input and split it into letter runs, single digits and symbol runs.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np

#: Words remembered per worker process before the memory is cleared.
REMEMBERED_WORDS = 600_000

_LETTER = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff"
_DIGIT = "0-9\xb2\xb3\xb9\xbc-\xbe"
_SPACE = "\t-\r \x85\xa0"
#: One word of a lower-cased Latin-1 text.  An apostrophe stays with the letters
#: after it, because the tokenizer treats endings such as 's as words.
_PIECE = re.compile(f"'?[{_LETTER}]+|[{_DIGIT}]|[^{_SPACE}{_LETTER}{_DIGIT}]+")


class WordEncoder:
    """Encodes texts word by word with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Ids of lower-cased Latin-1 words, and of words of other texts as they stand (UTF-8).
        self.plain: dict[bytes, bytes] = {}
        self.other: dict[bytes, bytes] = {}
        letters = [c for c in map(chr, range(256)) if re.fullmatch(f"[{_LETTER}]", c)]
        shown = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self.as_bytes = str.maketrans({c: s for c, s in shown.items() if c != s})

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; no ids for null."""
        if not text:
            return b""
        known, learn = self.plain, self._learn_plain
        try:
            words = text.lower().encode("latin-1").split() if "<|" not in text else None
        except UnicodeEncodeError:
            words = None
        if words is None:
            known, learn, words = self.other, self._learn_other, text.encode("utf-8", "replace").split()
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            learn(set(words).difference(known))
            return b"".join(map(known.__getitem__, words))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_other(self, words: set[bytes]) -> None:
        for word in words:
            self.other[word] = self._ids(word.decode("utf-8"))

    def _learn_plain(self, words: set[bytes]) -> None:
        """Letter runs go straight to the tokenizer's merges; the rest takes its whole way."""
        known, merge = self.plain, self.tokenizer.model.tokenize
        for word in words:
            ids = []
            for piece in _PIECE.findall(word.decode("latin-1")):
                key = piece.encode("latin-1")
                if key not in known:
                    if piece[-1].isalpha() and piece[0] != "'":
                        known[key] = pack("<%dI" % len(found := merge(piece.translate(self.as_bytes))), *[t.id for t in found])
                    else:
                        known[key] = self._ids(piece)
                ids.append(known[key])
            known[word] = b"".join(ids)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker process's encoder for a tokenizer file."""
    return WordEncoder(path)


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
