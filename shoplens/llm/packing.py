"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two
in n's binary form, with as many pieces of the maximum length as fit. Every
piece is a sequence of its own: no sequence crosses documents, and none is
padded, as sequences of one length are trained on together (``bucket``).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .wordwise import MEMO_CHARS, id_memo

MAX_LENGTH = 4096
END_ID = 2
#: Pieces leave a task in batches of about this many bytes.
BATCH_BYTES = 2 << 20


def piece_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """The lengths a document of ``tokens`` ids is cut into, longest first."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_file: str, longest: int = MAX_LENGTH, end_id: int = END_ID,
         memo_chars: int = MEMO_CHARS) -> DataFrame:
    """One row per sequence, from ``doc_id`` and ``text``; other columns are ignored.

    Columns: doc_id, start (the document's ids before the sequence), length,
    doc_tokens (ids of the document, its end id included), ids (binary, four
    little-endian bytes each), sequence_id (unique), offset (always 0) and
    bucket (sequences of equal length share it). A null or empty text is its
    end id alone. Repeated rows are packed once each. Rows are independent, so
    there is no shuffle, and a lost task repeats only its own part.

    ``memo_chars`` limits the words whose ids a worker keeps (see ``IdMemo``):
    fewer take less memory and more time, and give the same ids.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = end_id.to_bytes(4, "little")
    key = docs.schema["doc_id"].dataType.simpleString()
    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[key]
    fields = {"doc_id": kind, "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = id_memo(tokenizer_file, memo_chars)
        rows, held = [], 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), memo.of(batch.column(1))):
                ids += end
                total, start = len(ids) // 4, 0
                for length in piece_lengths(total, longest):
                    rows.append((doc, start, length, total, ids[4 * start:4 * (start + length)]))
                    start += length
                    held += 4 * length + 40
                    if held > BATCH_BYTES:
                        yield as_batch(rows)
                        rows, held = [], 0
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), fields.values())], list(fields))

    schema = f"doc_id {key}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return (docs.select("doc_id", "text").mapInArrow(cut, schema)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long"))
            .withColumn("bucket", F.col("length").cast("int")))


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences as Parquet with one subfolder per length, from which batches of equal length are read."""
    sequences.write.partitionBy("bucket").parquet(folder)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and describe every piece by its place and the checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
