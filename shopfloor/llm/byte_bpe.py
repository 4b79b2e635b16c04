"""Byte-level BPE by dynamic programming over byte prefixes.

Of all tokens that end a byte prefix, exactly one is the last token of the
prefix's BPE encoding. It is the token whose neighbour before it, the last token
of the shorter prefix, would not have merged with it in another way. Storing
that one token per prefix is enough to read any prefix's encoding backwards, to
append bytes without touching what is there, and to encode only the
neighbourhood of an edit again.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from shopfloor.llm.texts import map_texts, texts_of
from shopfloor.llm.word_ids import packed, read_vocabulary

RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's published split pattern; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CACHED = 600_000
PAIR = 1 << 32
# Bytes up to which the prefixes of different strings are stored together.
SHORT = 64


class PrefixEncoder:
    """Encodes byte strings with a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.adjacent: dict[int, bool] = {}
        self.whole: dict[int, bool] = {}
        self.prefixes: dict[bytes, int] = {}

    def merged(self, data: bytes) -> list[int]:
        """BPE by its definition: merge the neighbours of the lowest rank until none merge."""
        rank = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [rank(a + b, PAIR) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == PAIR:
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def may_follow(self, pair: int) -> bool:
        """Whether a token can stand after another in an encoding; ``pair`` is left * PAIR + right."""
        if len(self.adjacent) >= 2 * MAX_CACHED:
            self.adjacent.clear()
        left, right = divmod(pair, PAIR)
        self.adjacent[pair] = fits = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        return fits

    def may_start(self, token: int) -> bool:
        """Whether merging the token's own bytes leads to it."""
        if token not in self.whole:
            self.whole[token] = self.merged(self.tokens[token]) == [token]
        return self.whole[token]

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The last token of the encoding of data[:end], given those of all shorter prefixes."""
        rank, known = self.ranks.get, self.adjacent.get
        for start in range(end - self.longest if end > self.longest else 0, end):
            token = rank(data[start:end])
            if token is not None:
                if start:
                    pair = last[start] * PAIR + token
                    fits = known(pair)
                    if fits is None:
                        fits = self.may_follow(pair)
                else:
                    fits = self.may_start(token)
                if fits:
                    return token
        raise ValueError("the ranks lack a single byte")

    def last_of(self, data: bytes) -> int:
        """The last token of a short byte string's encoding.

        Strings that begin alike share what is stored for their common prefixes,
        and only prefixes that a token could follow are looked at.
        """
        last = self.prefixes.get(data)
        if last is not None:
            return last
        rank, known = self.ranks.get, self.adjacent.get
        for start in range(len(data)):
            token = rank(data[start:])
            if token is not None:
                if start:
                    pair = self.last_of(data[:start]) * PAIR + token
                    fits = known(pair)
                    if fits is None:
                        fits = self.may_follow(pair)
                else:
                    fits = self.may_start(token)
                if fits:
                    self.prefixes[data] = token
                    return token
        raise ValueError("the ranks lack a single byte")

    def encode(self, data: bytes) -> list[int]:
        if len(data) > SHORT:
            return PrefixEncoding(self, data).ids()
        if len(self.prefixes) >= MAX_CACHED:
            self.prefixes.clear()
        ids = []
        while data:
            ids.append(self.last_of(data))
            data = data[: -len(self.tokens[ids[-1]])]
        return ids[::-1]


class PrefixEncoding:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data, self.last = encoder, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored for the earlier prefixes stays as it is."""
        self.data += data
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self.encoder.last_token(self.data, end, self.last))

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of the bytes from start to end.

        Last tokens depend only on the last tokens within the longest token's
        reach. Once that many in a row are as before, all later ones are too.
        """
        old = self.last[end + 1 :]
        self.data = self.data[:start] + data + self.data[end:]
        del self.last[start + 1 :]
        settled = 0
        for at in range(start + 1, len(self.data) + 1):
            self.last.append(self.encoder.last_token(self.data, at, self.last))
            after = at - start - len(data) - 1
            settled = settled + 1 if after >= 0 and self.last[-1] == old[after] else 0
            if settled >= self.encoder.longest:
                self.last += old[after + 1 :]
                break

    def ids(self) -> list[int]:
        """The encoding, read backwards from the last token of the whole."""
        ids, end = [], len(self.data)
        while end:
            ids.append(self.last[end])
            end -= len(self.encoder.tokens[self.last[end]])
        return ids[::-1]


class TextEncoder(dict):
    """Encodes texts by the split pattern; caches packed ids by what follows each single space."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encoder = PrefixEncoder(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.crowded = regex.compile(r"\s ").search
        self.pieces: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        known = self.pieces.get(piece)
        if known is None:
            data = piece.encode()
            token = self.encoder.ranks.get(data)
            if len(self.pieces) >= MAX_CACHED:
                self.pieces.clear()
            known = self.pieces[piece] = packed([token] if token is not None else self.encoder.encode(data))
        return known

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED:
            self.clear()
        ids = self[word] = b"".join(map(self.piece, self.split(" " + word)))
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text.

        A space after a character that isn't white space always begins a match
        of the pattern, so texts without crowded white space split there first.
        """
        if self.crowded(text):
            ids = b"".join(map(self.piece, self.split(text)))
        else:
            first, *words = text.split(" ")
            ids = b"".join(map(self.piece, self.split(first))) + b"".join(map(self.__getitem__, words))
        return np.frombuffer(ids, dtype="<u4")


def parse_ranks(content: str) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}


@lru_cache(maxsize=2)
def text_encoder(content: str) -> TextEncoder:
    """The worker's own encoder for a rank file, kept from task to task."""
    return TextEncoder(parse_ranks(content))


def encode_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit) and the bytes that these ids decode to.

    One row for each input row; a null text counts as empty, other columns are ignored.
    """
    return _encoded(docs, rank_file, [("ids", "binary"), ("decoded", "binary")], lambda ids, decoded: (ids.tobytes(), decoded))


def encoding_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """doc_id, n_tokens and SHA-256 of the ids in decimal, joined by a space, and of the decoded bytes.

    Rows are those of ``encode_texts``; the digests are taken where the ids are
    made, so that neither ids nor texts leave the Python worker.
    """

    def digests(ids: np.ndarray, decoded: bytes) -> tuple:
        decimal = " ".join(map(str, ids.tolist())).encode()
        return len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return _encoded(docs, rank_file, [("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string")], digests)


def _encoded(docs: DataFrame, rank_file: str | None, fields: list[tuple[str, str]], values) -> DataFrame:
    content = read_vocabulary(rank_file, RANK_FILE)

    def make():
        encoder = text_encoder(content)
        token = encoder.encoder.tokens.__getitem__

        def row(text: bytes | None):
            ids = encoder.encode((text or b"").decode())
            yield values(ids, b"".join(map(token, ids.tolist())))

        return row

    return map_texts(texts_of(docs), fields, make)
