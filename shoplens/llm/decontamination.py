"""Benchmark items inside documents, by MinHash containment search over size classes.

A short item inside a long document shares too small a part of it for MinHash.
So items are classed by size (powers of two), and for each class documents are
cut into blocks of that many shingles: an item that a document contains fills
a good part of one of two blocks. One equal minimum of 64 hash functions
makes a document and an item candidates; a block with half of an item in
it goes unseen about once in 100,000 times.

Benchmark items often share instructions, which many documents may quote. So an
equal minimum only makes a document a candidate for items of that size. To hold
four fifths of an item, it must also hold one of the fifth of its shingles that
fewest other items have; only such pairs are compared, by the exact share of the
item's distinct shingles that the document contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import write_and_read

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
HASHES = 64
#: Items of up to 4 shingles are one class, up to 8 the next, and so on. In larger blocks, an item of one shingle is easily missed.
SMALLEST = 4
WORD = re.compile(r"\w+")
#: Words whose hashes a task keeps (about 20 MB).
MEMO_WORDS = 150_000
#: Bits of the masks that tell tasks which values can't occur among the items. Their size is fixed.
MASK_BITS = 1 << 22
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype="u8") * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) > MEMO_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode())
        return value

    def shingles(self, text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
        """A 64-bit hash per run of ``size`` words; case and punctuation don't count. Fewer words give none."""
        words = WORD.findall(text.lower()) if text else []
        hashes = np.fromiter(map(self.__getitem__, words), "u8", len(words))
        count = len(hashes) - size + 1
        if count < 1:
            return np.zeros(0, "u8")
        mixed = np.zeros(count, "u8")
        for i in range(size):
            mixed = (mixed ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed


def item_shingles(items: DataFrame) -> DataFrame:
    """item_id, h (a distinct shingle), size (distinct shingles of the item) and words (of a shingle).

    An item of fewer than five words is one shingle.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                words = min(SHINGLE_WORDS, len(WORD.findall(text.lower())))
                own = np.unique(hashes.shingles(text, words)).view("i8") if words else np.zeros(0, "i8")
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(own), batch.schema.field(0).type), pa.array(own), pa.array(np.full(len(own), len(own))),
                                                  pa.array(np.full(len(own), words, "i4"))], ["item_id", "h", "size", "words"])

    key = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").filter("item_id IS NOT NULL").mapInArrow(split, f"item_id {key}, h bigint, size bigint, words int")


def size_class() -> Column:
    return F.greatest(F.lit(SMALLEST), F.pow(2.0, F.ceil(F.log2("size"))).cast("long")).alias("class")


def minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least value of every hash function in every block; one row per function."""
    return np.stack([np.minimum.reduceat(shingles * m, starts) for m in MULTIPLIERS])


def item_minima(shingles: DataFrame) -> DataFrame:
    """class (size limit of an item's class), fn and value: the MinHash signatures of all items."""
    unsigned = lambda column: F.col(column).bitwiseXOR(F.lit(-2**63))  # keeps the order of unsigned numbers
    tables = F.array(*(F.struct(F.lit(i).alias("fn"), F.lit(int(m.view("i8"))).alias("m")) for i, m in enumerate(MULTIPLIERS)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h, m = (batch.column(name).to_numpy().view("u8") for name in ("h", "m"))
            yield batch.append_column("value", pa.array((h * m).view("i8")))

    each = shingles.select("item_id", size_class(), "h", F.inline(tables))
    key = shingles.schema["item_id"].dataType.simpleString()
    values = each.mapInArrow(sign, f"item_id {key}, class bigint, h bigint, fn int, m bigint, value bigint")
    least = values.groupBy("item_id", "class", "fn").agg(F.min(unsigned("value")).bitwiseXOR(F.lit(-2**63)).alias("value"))
    return least.select("class", "fn", "value").distinct()


def bit_of(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(20)) % np.uint64(MASK_BITS)


def mask_of(values: DataFrame) -> np.ndarray:
    """Which of MASK_BITS bits are set by the column ``v``: at most 65,536 rows reach the driver."""
    bit = F.pmod(F.shiftrightunsigned("v", 20), F.lit(MASK_BITS))
    words = values.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits")).toArrow()
    mask = np.zeros(MASK_BITS // 64, "u8")
    mask[words["word"].to_numpy()] = words["bits"].to_numpy().view("u8")
    return np.unpackbits(mask.view("u1"), bitorder="little").view(bool)


def block_minima(docs: DataFrame, classes: list[int], mask: np.ndarray) -> DataFrame:
    """doc_id, class, fn and value for every block of every document, but for values that no item has."""
    base = min(classes, default=SMALLEST)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, ids, size = WordHashes(), [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                own = hashes.shingles(text.as_py())
                if len(own):
                    held.append(own)
                    ids.append(doc.as_py())
                    size += len(own)
                if size > 250_000:
                    yield from compare(held, ids)
                    held, ids, size = [], [], 0
        if held:
            yield from compare(held, ids)

    def compare(held: list[np.ndarray], ids: list) -> Iterator[pa.RecordBatch]:
        counts = np.array([-(-len(own) // base) for own in held])
        first = np.cumsum([0, *map(len, held)])[:-1]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        owner = np.repeat(np.arange(len(held)), counts)
        least = minima(np.concatenate(held), first[owner] + within * base)
        for size in classes:
            starts = np.flatnonzero(within % (size // base) == 0)
            blocks = np.minimum.reduceat(least, starts, axis=1)
            fn, at = np.nonzero(mask[bit_of(blocks)])
            if len(fn):
                documents = [ids[i] for i in owner[starts[at]]]
                yield pa.RecordBatch.from_arrays([pa.array(documents, kind), pa.array(np.full(len(fn), size)), pa.array(fn.astype("i4")),
                                                  pa.array(blocks[fn, at].view("i8"))], ["doc_id", "class", "fn", "value"])

    key = docs.schema["doc_id"].dataType.simpleString()
    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[key]
    return docs.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(
        sign, f"doc_id {key}, class bigint, fn int, value bigint")


def shared_shingles(docs: DataFrame, mask: np.ndarray, sizes: list[int]) -> DataFrame:
    """doc_id, words and h: distinct shingles of the given sizes in every document, but for those that no item has."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                for size in sizes:
                    own = np.unique(hashes.shingles(text.as_py(), size))
                    own = own[mask[bit_of(own)]].view("i8")
                    if len(own):
                        yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()] * len(own), doc.type), pa.array(np.full(len(own), size, "i4")),
                                                          pa.array(own)], ["doc_id", "words", "h"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(split, f"doc_id {key}, words int, h bigint")


def rarest(shingles: DataFrame, least: float) -> DataFrame:
    """item_id, class and h: of each item so many shingles that a document with ``least`` of the item has one, those of fewest items."""
    known = shingles.dropDuplicates(["item_id", "h"])
    items_each = known.groupBy("h").agg(F.count("*").alias("items"))
    order = Window.partitionBy("item_id").orderBy("items", "h")
    spare = F.col("size") - F.ceil(F.col("size") * F.lit(least) - 1e-9)
    return (known.join(items_each, "h").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= spare + 1).select("item_id", size_class(), "h"))


def find_items(docs: DataFrame, items: DataFrame, least: float = MIN_CONTAINMENT) -> DataFrame:
    """doc_id, item_id and containment of every document that holds at least ``least`` of an item's shingles.

    ``docs`` has doc_id and text, ``items`` item_id and text; rows without an id
    and texts without words match nothing. An item of fewer than five words is
    found where all of them stand in a row. Repeated rows of a doc_id or item_id
    count as one.
    """
    values = lambda rows, column: mask_of(rows.select(F.col(column).alias("v")))
    known = write_and_read(item_shingles(items), "item-shingles")
    short, shingles = known.filter(F.col("words") < SHINGLE_WORDS), known.filter(F.col("words") == SHINGLE_WORDS)

    signatures = write_and_read(item_minima(shingles), "item-minima")
    classes = sorted(n for (n,) in signatures.select("class").distinct().collect())  # one per power of two
    # All lists of items are files of known size: Spark sends a small one to all tasks and shuffles otherwise.
    blocks = block_minima(docs, classes, values(signatures, "value"))
    met = write_and_read(blocks.join(signatures, ["class", "fn", "value"]).select("doc_id", "class").distinct(), "candidate-documents")
    texts = docs.select("doc_id", "text").join(met.select("doc_id").distinct(), "doc_id", "left_semi")
    held = write_and_read(shared_shingles(texts, values(shingles, "h"), [SHINGLE_WORDS]).drop("words").distinct(), "candidate-shingles")
    pairs = held.join(write_and_read(rarest(shingles, least), "rarest-shingles"), "h").join(met, ["doc_id", "class"]).select("doc_id", "item_id").distinct()
    common = write_and_read(pairs, "candidates").join(shingles, "item_id").join(held, ["doc_id", "h"])
    shares = common.groupBy("doc_id", "item_id").agg((F.count_distinct("h") / F.max("size")).alias("containment"))
    found = shares.filter(F.col("containment") >= least)

    lengths = sorted(n for (n,) in short.select("words").distinct().collect())  # four at most
    if lengths:
        exact = shared_shingles(docs, values(short, "h"), lengths).join(short, ["words", "h"])
        found = found.unionByName(exact.select("doc_id", "item_id", F.lit(1.0).alias("containment")).distinct())
    return found


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leaked = write_and_read(find_items(docs, items).select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_items(docs, items)
