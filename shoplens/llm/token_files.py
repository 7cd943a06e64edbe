"""Token ids as Arrow files of equal-length sequences.

Documents in ascending ``doc_id`` order form one stream of ids. It is stored
in Arrow's file format, one file per part, as record batches of two
fixed-size-list columns: ``ids`` (unsigned, 16-bit if the vocabulary fits, else
32-bit) and ``mask`` (one bit: true for an id, false for the padding at a file's
end). Sequence k of a file lies at a fixed
offset, so a memory-mapped file gives any of them without copying. A second
Arrow file per part says where each document begins.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_dir, write_and_read
from .wordwise import id_memo

END_ID = 2
SEQUENCE_LENGTH = 2048
#: Sequences in a record batch: about a million ids.
BATCH_SEQUENCES = 512
#: Documents whose places go into one record batch of the index.
INDEX_ROWS = 65536


def schema_for(length: int, largest_id: int) -> pa.Schema:
    kind = pa.uint16() if largest_id < 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(pa.field("item", kind, False), length)),
                      ("mask", pa.list_(pa.field("item", pa.bool_(), False), length))])


class SequenceWriter:
    """Writes a stream of ids (four bytes each) as sequences of equal length, one record batch at a time."""

    def __init__(self, sink, length: int, largest_id: int = (1 << 32) - 1):
        self.length, self.schema = length, schema_for(length, largest_id)
        self.kind = self.schema.field("ids").type.value_type.to_pandas_dtype()
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held = bytearray()
        self.written = 0

    def add(self, ids: bytes) -> None:
        self.held += ids
        self.written += len(ids) // 4
        size = 4 * self.length * BATCH_SEQUENCES
        whole = len(self.held) // size * size
        for at in range(0, whole, size):
            self._write(bytes(self.held[at:at + size]), size // 4)
        del self.held[:whole]

    def _write(self, ids: bytes, real: int) -> None:
        mask = np.zeros(len(ids) // 4, bool)
        mask[:real] = True
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), type=self.schema.field(i).type)
                 for i, x in enumerate((np.frombuffer(ids, "<u4").astype(self.kind, copy=False), mask))]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            real = len(self.held) // 4
            self._write(bytes(self.held) + bytes(-len(self.held) % (4 * self.length)), real)
        self.file.close()


class SequenceReader:
    """Random access to the sequences of one file, and to any range of its ids."""

    def __init__(self, source):
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.batch = (-1, None, None)

    def _arrays(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if self.batch[0] != number:
            found = self.file.get_batch(number)
            self.batch = (number, found.column(0).flatten().to_numpy(zero_copy_only=True), found.column(1).flatten())
        return self.batch[1:]

    def sequence(self, k: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of sequence k: views of the file's own memory."""
        ids, mask = self._arrays(k // BATCH_SEQUENCES)
        at = k % BATCH_SEQUENCES * self.length
        return ids[at:at + self.length], mask[at:at + self.length]

    def ranges(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, in views of one record batch each; padding never counts as an id."""
        size = self.length * BATCH_SEQUENCES
        while count > 0:
            ids, mask = self._arrays(start // size)
            at = start % size
            part = ids[at:at + count]
            if not mask[at + len(part) - 1].as_py():
                raise ValueError("the index points at padding")
            yield part
            start, count = start + len(part), count - len(part)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, length: int = SEQUENCE_LENGTH,
                      end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into Arrow files in ``folder``; return the list of files.

    ``folder`` is a path or URI that all machines share and Arrow can open
    (a mounted folder, hdfs://, s3://, gs://). Each document is its ids and the
    end id; a null or empty text is the end id alone. Rows with a null
    ``doc_id`` come first, repeated rows stay beside each other.

    The list has a row per part: part (ascending with doc_id), file, tokens and
    first (ids in all earlier parts). Every attempt of a task writes files of
    its own name, and only those of attempts that Spark committed are listed,
    so lost executors and repeated tasks leave no half-written or double part.
    """
    spark = docs.sparkSession
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, root = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
        memo = id_memo(tokenizer_file)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        index_schema = pa.schema([("doc_id", first.schema.field(0).type), ("start", pa.int64()), ("tokens", pa.int64())])
        with store.open_output_stream(f"{root}/{name}.arrow") as sink, \
                store.open_output_stream(f"{root}/{name}.index.arrow") as index_sink:
            ids, index, places = SequenceWriter(sink, length, max(memo.largest_id, end_id)), pa.ipc.new_file(index_sink, index_schema), []

            def flush() -> None:
                if places:
                    columns = [pa.array(x, f.type) for x, f in zip(zip(*places), index_schema)]
                    index.write_batch(pa.RecordBatch.from_arrays(columns, schema=index_schema))
                    places.clear()

            while first is not None:
                for doc, found in zip(first.column(0).to_pylist(), memo.of(first.column(1))):
                    found += end
                    places.append((doc, ids.written, len(found) // 4))
                    ids.add(found)
                    if len(places) >= INDEX_ROWS:
                        flush()
                first = next(batches, None)
            flush()
            ids.close()
            index.close()
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([name]), pa.array([ids.written])],
                                         ["part", "file", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = write_and_read(ordered.mapInArrow(write, "part bigint, file string, tokens bigint"), "token-file-list")
    # One row per file: the list is as long as the number of partitions.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame, folder: str, key_type: str = "bigint") -> DataFrame:
    """Read the files back: per document doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
        # Local files are mapped into memory; other stores are read by position.
        opened = (lambda path: pa.memory_map(path)) if isinstance(store, fs.LocalFileSystem) else store.open_input_file
        for batch in batches:
            for row in batch.to_pylist():
                with opened(f"{root}/{row['file']}.arrow") as source, \
                        opened(f"{root}/{row['file']}.index.arrow") as index_source:
                    ids, index = SequenceReader(source), pa.ipc.open_file(index_source)
                    for number in range(index.num_record_batches):
                        places = index.get_batch(number)
                        sums = []
                        for start, count in zip(places.column(1).to_pylist(), places.column(2).to_pylist()):
                            crc = 0
                            for part in ids.ranges(start, count):
                                crc = zlib.crc32(part.astype("<u4", copy=False), crc)
                            sums.append(crc)
                        starts = pa.array(places.column(1).to_numpy() + row["first"])
                        yield pa.RecordBatch.from_arrays([places.column(0), starts, places.column(2), pa.array(sums, "int64")],
                                                         ["doc_id", "start", "n_tokens", "ids_crc32"])

    count = max(1, files.count())
    # A fixed number of partitions: the rows are tiny, and Spark would else join them into one task.
    return files.repartitionByRange(count, "part").mapInArrow(read, f"doc_id {key_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to Arrow files in the shared folder and describe every document as read back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = shared_dir(spark, "token-files")
    files = write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_documents(files, folder, docs.schema["doc_id"].dataType.simpleString())
