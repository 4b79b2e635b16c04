"""Token counts, packing, token files and byte-level BPE against the tokenizer libraries."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shopfloor.llm import byte_bpe, packing, token_counts, token_files
from shopfloor.llm.word_ids import WordIds, packed, read_vocabulary
from tests.llm.samples import by_id, documents, sample_texts


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary(None))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_word_ids_equal_the_library(tokenizer):
    words, rng = WordIds(tokenizer, max_words=50), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("abS '.,é!İΣ1\ń ß<|") for _ in range(rng.randrange(15)))
        assert words.encode(text.encode()) == packed(ids_of(tokenizer, text)), repr(text)


@pytest.mark.parametrize("chunk,overlap", [(40, 3), (700, 8), (4096, 64)])
def test_spliced_chunks_equal_one_encoding(tokenizer, chunk, overlap):
    for text in [*filter(None, sample_texts()), "y" * 900 + " z " + "é" * 500]:
        spliced = [i for part in token_counts.spliced_ids(tokenizer, text, chunk, overlap) for i in part]
        assert spliced == ids_of(tokenizer, text)


def test_token_counts(spark, tokenizer):
    docs = documents(spark)
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    rows = by_id(token_counts.count_tokens(docs, limit=100, chunk_chars=1000, overlap_chars=16))
    assert rows.keys() == texts.keys()
    for doc, text in texts.items():
        count = len(ids_of(tokenizer, text))
        assert rows[doc][1:] == (len((text or "").encode()), count, count > 100)


def test_best_fit_takes_the_fullest_bin():
    bins = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert sorted(map(sorted, bins)) == [[0, 2], [1, 3, 4]]


def test_packing_places_every_token_once(spark, tokenizer):
    docs = documents(spark)
    rows = packing.packed_documents(docs, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled <= 256
    for row in docs.collect():
        ids = [*ids_of(tokenizer, row["text"]), 1]
        expected = [(at // 256, at, len(ids[at : at + 256]), checksum(ids[at : at + 256])) for at in range(0, len(ids), 256)]
        assert sorted((p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in pieces[row["doc_id"]]) == expected
    assert len(sequences) <= 1.03 * sum(row["length"] for row in rows) / 256 + 1


def test_packing_merges_underfull_bins_of_many_partitions(spark):
    items = spark.range(4000).selectExpr("id", "1 + id * 37 % 60 as length", "'x' as offset")
    packed_items = packing.pack(items, capacity=100, items_per_task=200).collect()
    assert sorted(row["id"] for row in packed_items) == list(range(4000))
    assert len({row["sequence_id"] for row in packed_items}) <= 1.02 * sum(row["length"] for row in packed_items) / 100 + 1
    with pytest.raises(Exception, match="length outside"):
        packing.pack(spark.sql("select 101 as length"), capacity=100).collect()


def test_token_files_keep_order_and_ids(spark, tokenizer, tmp_path):
    docs = documents(spark)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), files=4)
    rows = by_id(token_files.read_token_checksums(spark, str(tmp_path / "tokens")))
    starts = by_id(token_files.read_token_starts(spark, str(tmp_path / "tokens")))
    start = 0
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = [*ids_of(tokenizer, row["text"]), 1]
        assert rows[row["doc_id"]][1:] == (start, len(ids), checksum(ids))
        assert starts[row["doc_id"]][1:] == (start, len(ids))
        start += len(ids)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.parse_ranks(read_vocabulary(None, byte_bpe.RANK_FILE))


def test_byte_bpe_equals_the_library(ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = byte_bpe.TextEncoder(ranks), random.Random(4)
    odd = ["".join(rng.choice("ab \n 'sé1!　t́") for _ in range(rng.randrange(14))) for _ in range(3000)]
    for text in [*(t or "" for t in sample_texts()), *odd]:
        assert encoder.encode(text).tolist() == library.encode_ordinary(text), repr(text)


def test_edits_and_appends_equal_a_new_encoding(ranks):
    encoder, rng = byte_bpe.PrefixEncoder(ranks), random.Random(5)
    data = " ".join(filter(None, sample_texts()))[:600].encode()
    for _ in range(60):
        start = rng.randrange(len(data))
        end, new = min(len(data), start + rng.randrange(6)), rng.choice([b"", b"x", b" the ", b"qz"])
        edited = byte_bpe.PrefixEncoding(encoder, data)
        edited.replace(start, end, new)
        edited.append(b" more")
        whole = data[:start] + new + data[end:] + b" more"
        assert edited.ids() == encoder.merged(whole)
        assert edited.last == byte_bpe.PrefixEncoding(encoder, whole).last


def test_encoded_texts_decode_to_themselves(spark):
    docs = documents(spark)
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    rows = by_id(byte_bpe.encode_texts(docs))
    assert {doc: bytes(row["decoded"]).decode() for doc, row in rows.items()} == texts


def test_empty_tables(spark, tmp_path):
    none = documents(spark).limit(0)
    assert token_counts.count_tokens(none).count() == 0
    assert packing.packed_documents(none).count() == 0
    assert byte_bpe.encoding_digests(none).count() == 0
    token_files.write_token_files(none, str(tmp_path / "none"))
    assert token_files.read_token_checksums(spark, str(tmp_path / "none")).count() == 0
