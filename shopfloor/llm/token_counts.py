"""Exact token counts, with huge documents encoded in overlapping chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shopfloor.llm.texts import map_texts, texts_of
from shopfloor.llm.word_ids import read_vocabulary, word_ids

SPACES = " \t\n\r\x0b\x0c"


class Chunk:
    """The encoding of text[start:end], with the place in the text where each token begins."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.start, self.end, self.ids = start, end, encoding.ids
        self.places = np.array([a for a, _ in encoding.offsets], dtype=np.int64) + start


def common_boundary(text: str, left: Chunk, right: Chunk) -> int | None:
    """The last place in the overlap where both chunks begin a token after white space.

    The tokenizer never looks across white space, so what stands before such a
    place can't change the tokens after it, nor the other way round: the
    boundary is stable whatever surrounds the chunks.
    """
    both = np.intersect1d(left.places, right.places)
    for place in both[(both > right.start) & (both < left.end)][::-1].tolist():
        if text[place - 1] in SPACES and text[place] not in SPACES:
            return place
    return None


def spliced_ids(tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int) -> Iterator[list[int]]:
    """Token ids of a long text, chunk by chunk, equal to encoding it at once.

    Neighbouring chunks overlap and are spliced at a common boundary. Without
    one, the overlap doubles; once it takes up the chunk, the chunk doubles too,
    so a text without any white space ends up encoded whole.
    """
    left, begin = Chunk(tokenizer, text, 0, min(chunk_chars, len(text))), 0
    while left.end < len(text):
        overlap, place = overlap_chars, None
        while place is None and left.end < len(text):
            start = max(begin, left.end - overlap)
            right = Chunk(tokenizer, text, start, min(len(text), start + max(chunk_chars, 2 * overlap)))
            place = common_boundary(text, left, right)
            if place is None and start == begin:
                left = Chunk(tokenizer, text, begin, min(len(text), begin + 2 * (left.end - begin)))
            overlap *= 2
        if place is None:
            break
        yield left.ids[np.searchsorted(left.places, begin) : np.searchsorted(left.places, place)]
        left, begin = right, place
    yield left.ids[np.searchsorted(left.places, begin) :]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    limit: int = 2048,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes, n_tokens, over_limit.

    Texts longer than ``chunk_chars`` are encoded in overlapping chunks, so the
    library never holds the encoding of a huge document at once. Shorter texts
    take their words' ids from the worker's cache. No special tokens are added;
    strings of special tokens inside a text count as the library counts them.

    One row for each input row, repeated ones included; a null text counts as
    empty, a null doc_id stays null, other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer_file)

    def make():
        words = word_ids(vocabulary)

        def count(text: bytes | None):
            text = text or b""
            if len(text) > chunk_chars and len(whole := text.decode()) > chunk_chars:
                tokens = sum(map(len, spliced_ids(words.tokenizer, whole, chunk_chars, overlap_chars)))
            else:
                tokens = len(words.encode(text)) // 4
            yield len(text), tokens, tokens > limit

        return count

    return map_texts(texts_of(docs), [("n_bytes", "long"), ("n_tokens", "long"), ("over_limit", "boolean")], make)
