"""The jobs over a folder of tables: digests and flags against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib

import pyarrow.parquet as pq
import pytest
import tiktoken

from shopfloor.llm import byte_bpe, jobs, token_files
from shopfloor.llm.word_ids import read_vocabulary
from tests.llm.samples import by_id, documents, sample_texts
from tests.llm.test_text_rules import plain_spans

WORD = r"[^\x20\x09-\x0D]+"
# Made-up addresses and numbers.
PERSONAL = ["é a.b@c-d.example.com, +1 (202) 555-0143", "4111 1111 1111 1111 and 10.0.0.255", "line\nline\n \nline \nother\nline"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, [*sample_texts(), *PERSONAL])
    docs.write.parquet(f"{root}/documents.parquet")
    return root, {row["doc_id"]: row["text"] or "" for row in docs.collect()}


def test_encoding_digests_equal_the_library(spark, corpus):
    root, texts = corpus
    ranks = byte_bpe.parse_ranks(read_vocabulary(None, byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = by_id(jobs.byte_encoding_digests(spark, root))
    assert rows.keys() == texts.keys()
    for doc, text in texts.items():
        ids = library.encode_ordinary(text)
        assert tuple(rows[doc][1:4]) == (len(ids), sha256(" ".join(map(str, ids))), sha256(text))


def test_personal_data_digests_equal_plain_patterns(spark, corpus):
    root, texts = corpus
    rows = by_id(jobs.personal_data_spans(spark, root))
    assert rows.keys() == texts.keys()
    for doc, text in texts.items():
        spans = plain_spans(text)
        assert rows[doc]["base_sha256"] == sha256(",".join(spans))
        assert set(spans) <= set(rows[doc]["spans"].split(",")) | {""}
        assert [rows[doc][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
            sum(span.startswith(f"{kind}:") for span in spans) for kind in ("email", "ip", "card", "phone")
        ]


def test_held_out_documents_follow_the_checksum_of_their_id(spark, corpus):
    root, texts = corpus
    rows = by_id(jobs.document_languages(spark, root))
    assert {doc: row["held_out"] for doc, row in rows.items()} == {doc: zlib.crc32(str(doc).encode()) % 4 == 2 for doc in texts}


def test_repeated_lines_and_words_equal_plain_counts(spark, corpus):
    root, texts = corpus
    rows = by_id(jobs.text_quality(spark, root))
    for doc, text in texts.items():
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert rows[doc]["n_dup_lines"] == len(lines) - len(set(lines))
        words = re.findall(WORD, text)
        places: dict = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i : i + 5]), []).append(i)
        assert rows[doc]["n_repeat_words"] == len({i + j for found in places.values() if len(found) > 1 for i in found for j in range(5)})
    assert max(row["n_dup_lines"] for row in rows.values()) == 2


def test_token_files_are_encoded_for_selective_reads(spark, corpus, tmp_path):
    root, _ = corpus
    token_files.write_token_files(jobs.documents(spark, root), f"{tmp_path}/tokens", files=2)
    files = list((tmp_path / "tokens").glob("*.parquet"))
    assert len(files) == 2
    for file in files:
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert "RLE_DICTIONARY" in columns["ids"].encodings or "PLAIN_DICTIONARY" in columns["ids"].encodings
        assert all(column.has_offset_index and column.has_column_index for column in columns.values())
