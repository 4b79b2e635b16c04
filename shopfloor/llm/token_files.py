"""Token ids of a corpus as Parquet files that allow selective reads."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.texts import texts_of
from shopfloor.llm.word_ids import packed, read_vocabulary, word_ids

# Row groups of 32 MB and pages of 256 KB: a reader skips to the pages of the
# documents that it wants by the page index, which Parquet writes by default.
LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.writer.version": "PARQUET_2_0",
    "compression": "zstd",
}
FLUSH_TOKENS = 2_000_000


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 1, files: int | None = None
) -> None:
    """Write every document's ids and an end id, in ascending doc_id order over the files.

    Columns: doc_id, part (number of the file), start_in_part (ids before the
    document in its file), n_tokens, ids (list of int). Ids are dictionary
    encoded, the increasing numbers delta encoded. Rows with the same doc_id
    follow each other; null doc_ids come first. A null text counts as empty.
    ``files`` defaults to the session's shuffle partitions.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    end = packed([end_id])
    names = ["doc_id", "start_in_part", "n_tokens", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, start = word_ids(vocabulary), 0
        for batch in batches:
            ids, sizes, first, tokens = [], [], 0, 0
            for i, text in enumerate(batch.column(1)):
                ids.append(words.encode(text.as_py() or b"") + end)
                sizes.append(len(ids[-1]) // 4)
                tokens += sizes[-1]
                if len(ids) == 1000 or tokens >= FLUSH_TOKENS or i == batch.num_rows - 1:
                    ends = np.cumsum(sizes)
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                        pa.array(np.frombuffer(b"".join(ids), dtype="<i4")),
                    )
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first : i + 1], pa.array(start + ends - sizes), pa.array(np.array(sizes)), lists],
                        names=names,
                    )
                    start, first, ids, sizes, tokens = start + int(ends[-1]), i + 1, [], [], 0

    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts_of(docs).repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, "doc_id long, start_in_part long, n_tokens long, ids array<int>")
    encoded.withColumn("part", F.spark_partition_id()).write.options(**LAYOUT).parquet(folder)


def read_token_starts(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and n_tokens, without reading any ids."""
    return with_starts(spark.read.parquet(folder)).select("doc_id", "start", "n_tokens")


def with_starts(files: DataFrame) -> DataFrame:
    """Token files with each document's start in the whole corpus.

    The window runs over one row per file, and these few rows go to every task.
    """
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    return files.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("start_in_part"))


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids, all read from the files."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, bounds = lists.flatten().to_numpy().astype("<u4"), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, type=pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    files = with_starts(spark.read.parquet(folder)).select("doc_id", "start", "n_tokens", "ids")
    return files.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
