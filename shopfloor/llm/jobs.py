"""The jobs of this subpackage: each takes (spark, tables_folder) and returns a DataFrame.

They apply the operators to whole tables with the settings used in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import byte_bpe, collocations, fertility, language_codes, packing, repeated_passages, sanitise, shingle_join, source_mix, token_alignment, token_counts, token_files, vector_search
from shopfloor.session import new_work_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.count_tokens(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces packed into sequences of 4,096 tokens."""
    return packing.packed_documents(documents(spark, root)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's place and checksum."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, root), folder)
    return token_files.read_token_checksums(spark, folder)


def byte_encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again and return digests of both."""
    return byte_bpe.encoding_digests(documents(spark, root))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Cut every passage of 50 or more words that a document of smaller id already has."""
    cut = repeated_passages.without_repeats(documents(spark, root).select("doc_id", "text"))
    kept = F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256")
    return cut.select("row.doc_id", "n_words", "n_removed", kept)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return shingle_join.jaccard_components(documents(spark, root))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word and repetition counts of every document, and whether its vocabulary fit is usual for its language."""
    return fertility.judge_texts(documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, root)
    held_out = language_codes.held_out_rows()
    model = language_codes.learn(docs.where(~held_out))
    return language_codes.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the spans found by form, and all spans."""
    found = sanitise.find_personal_data(documents(spark, root))
    base = F.sha2(F.array_join("base", ","), 256).alias("base_sha256")
    spans = F.array_join(sanitise.all_spans(), ",").alias("spans")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", base, spans)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return vector_search.nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def tokenizer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Groups of tokens that two tokenizers cut alike in every document, and how usual the token pairs are."""
    return token_alignment.alignment_statistics(documents(spark, root))


def source_mix_copies(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2 and 3 in turn, takes of every document."""
    return source_mix.mixed_documents(documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most often rather than apart."""
    return collocations.collocations(documents(spark, root))
