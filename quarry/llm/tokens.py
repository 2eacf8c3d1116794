"""Token ids of whole texts, for vocabularies that drop white space.

Such a tokenizer encodes each word alone, so a text's ids are its words' ids in
order. Words recur, and each worker process keeps the ids of those it has met.
"""

from __future__ import annotations

import os
from functools import lru_cache
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

#: Words a worker remembers; later ones are encoded each time they occur.
REMEMBERED = 300_000


class WordIds(dict):
    """Little-endian unsigned 32-bit ids of a word, worked out when first asked for."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if "<|" in word:  # may spell a special token
            ids = self._encode(word)
        elif stem != word and stem and stem[-1].lower().isalnum():  # a capital dotted I ends in a mark once lower-cased
            ids = self[stem] + self[word[len(stem):]]
        elif word.isascii() and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = self._encode(word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def text(self, text: str | None) -> bytes:
        """Ids of a whole text; none for a null or empty one."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """This process's word table for a tokenizer file."""
    return WordIds(tokenizer_file)


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
