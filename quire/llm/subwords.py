"""Fast subword ids for a lower-casing BPE vocabulary with word ends.

Such a tokenizer never joins characters across white space, so each
space-separated word can be encoded alone and looked up when it comes again.
Words of Latin letters go straight to the BPE model, and the marks after them
are looked up apart; all others take the tokenizer's whole path. Either way the
ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import re
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

# Words that a worker process remembers. Frequent words come early, so once it
# is full, only rare words are encoded again.
REMEMBERED_WORDS = 400_000

# Letters up to U+00FF, then ASCII marks. An apostrophe may join letters, so it is none of these marks.
_PLAIN = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, int]:
    """The printable character by which byte-level vocabularies name each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class WordEncoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[bytes, bytes] = {}

    def _ids(self, word: bytes) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and plain[2]:
            found = b"".join([self.known.get(part) or self._ids(part) for part in plain.groups()])
        elif plain:
            letters = word.decode().lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self.letters)
            found = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        else:
            found = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        if len(self.known) < REMEMBERED_WORDS:
            self.known[word] = found
        return found

    def encode(self, text: bytes | None) -> np.ndarray:
        """The ids of a UTF-8 text."""
        known, text = self.known.get, text or b""
        # Control tokens such as <|end|> are told apart by case; nothing else is.
        words = text.split() if b"<|" in text else text.lower().split()
        return np.frombuffer(b"".join([known(w) or self._ids(w) for w in words]), np.uint32)


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, shared by all tasks of a worker process."""
    return WordEncoder(path)
