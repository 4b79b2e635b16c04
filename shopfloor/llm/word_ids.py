"""Token ids of texts, word by word, for tokenizers that drop white space.

A tokenizer of this kind never joins characters across white space, so the ids
of a text are the ids of its words in a row. Words repeat, and each distinct
word is encoded by the tokenizers library only once in a Python worker.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
# Encoded words that one Python worker keeps; about 250 MB at this count.
MAX_WORDS = 1_000_000
PROBES = ["It's a Test, isn't it?", "x1 22 (ab)... \n\tÀé ñ é — ok!", "THE end."]
# Letters that the model takes as they are once in lower case; words of these skip the text rules.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# A word with letters before its closing punctuation.
CLOSED = re.compile("(.*[A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-@\\[-`{-~]+)", re.DOTALL)


def vocabulary_path(path: str | None, name: str) -> str:
    """``path`` itself, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str | None, name: str = WORD_VOCABULARY) -> str:
    """The vocabulary file's content, read once and sent to the tasks with their function."""
    with open(vocabulary_path(path, name), encoding="utf-8") as file:
        return file.read()


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, dtype="<u4").tobytes()


class WordIds(dict):
    """From a word, as UTF-8 bytes, to its packed token ids; filled on demand."""

    def __init__(self, tokenizer: Tokenizer, max_words: int = MAX_WORDS):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.max_words = max_words
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        pieces = {c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in LETTERS}
        self.as_piece = str.maketrans(pieces)
        for text in PROBES:
            if self.encode(text.encode()) != packed(tokenizer.encode(text, add_special_tokens=False).ids):
                raise ValueError("this tokenizer joins characters across white space or keeps letter case")

    def __missing__(self, word: bytes) -> bytes:
        ids = self._ids(word)
        if len(self) >= self.max_words:
            self.clear()
        self[word] = ids
        return ids

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        if not any(s in text for s in self.special):
            if PLAIN.fullmatch(text):
                low = text.lower()
                if low != text:
                    return self[low.encode()]
                return packed([t.id for t in self.model.tokenize(low.translate(self.as_piece))])
            if closed := CLOSED.fullmatch(text):
                return self[closed[1].encode()] + self[closed[2].encode()]
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: bytes) -> bytes:
        """The packed ids of a whole text, without special tokens at its ends."""
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids(vocabulary: str) -> WordIds:
    """The worker's own cache for a vocabulary, kept from task to task."""
    return WordIds(Tokenizer.from_str(vocabulary))
