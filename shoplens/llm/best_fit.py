"""Packing documents into as few sequences as possible, by bin completion.

Documents are packed by length alone, so what has to be solved is a table with
the number of pieces of each length. It has no more rows than a sequence has
tokens, however large the corpus is. Spark counts the pieces; a search then decides
which lengths share a sequence and how often; and every task looks up the place of
its own pieces.

The search fills one sequence after another around the longest piece that is left.
It tries only fillings that no other one dominates (no piece that still fits could
take the place of one or two of theirs), those with least waste first. It gives up a
branch when the tokens wasted so far, and those that any packing of the rest must
waste, leave no room for a better result than the best one known. At first that is
the best-fit-decreasing packing. A filling is used as often as its pieces last.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import write_and_read
from .wordwise import id_memo

CAPACITY = 2048
END_ID = 0
#: The search ends after this many fillings, with the best packing found. For each longest piece, so many are compared.
TRIES, CHOICES = 8_000, 24
#: More pieces than any length has.
MOST_PIECES = 1 << 44
BATCH_BYTES = 8 << 20

#: Fillings, each with the number of sequences that have it.
Packing = list[tuple[tuple[int, ...], int]]


def best_fit(counts: list[int], capacity: int) -> Packing:
    """Longest pieces first, each where the least room is left that will do; equal sequences are filled together."""
    filled: dict[int, Packing] = {}
    rooms: list[int] = []

    def put(filling: tuple[int, ...], times: int) -> None:
        room = capacity - sum(filling)
        if times and room not in filled:
            rooms.insert(bisect_left(rooms, room), room)
        if times:
            filled.setdefault(room, []).append((filling, times))

    for length in range(capacity, 0, -1):
        left = counts[length]
        while left and rooms and rooms[-1] >= length:
            room = rooms[bisect_left(rooms, length)]
            filling, times = filled[room].pop()
            if not filled[room]:
                del filled[room]
                rooms.remove(room)
            used = min(times, left)
            put((*filling, length), used)
            put(filling, times - used)
            left -= used
        side_by_side = capacity // length
        put((length,) * side_by_side, left // side_by_side)
        put((length,) * (left % side_by_side), int(left % side_by_side > 0))
    return [group for groups in filled.values() for group in groups]


def fewest(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For every limit, pieces that leave less room than it need a sequence each, and
    so do those of over half a sequence; pieces from the limit to half a sequence
    go into the room that the latter leave, and into more sequences.
    """
    lengths = np.arange(capacity + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    half, limits = capacity // 2, np.arange(1, capacity // 2 + 1)
    alone = number[-1] - number[half]
    halves = number[capacity - limits] - number[half]
    room = halves * capacity - (tokens[capacity - limits] - tokens[half])
    small = tokens[half] - tokens[limits - 1]
    return int((alone + np.maximum(0, -((room - small) // capacity))).max())


class Lengths:
    """The pieces that are left: a count for every length, and the lengths in ascending order."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.sizes = np.flatnonzero(counts).tolist()

    def take(self, filling: tuple[int, ...], times: int) -> None:
        """Remove a filling's pieces; a negative number puts them back."""
        for length, n in Counter(filling).items():
            before = self.counts[length]
            self.counts[length] = now = before - n * times
            if now == 0:
                self.sizes.pop(bisect_left(self.sizes, length))
            elif before == 0:
                self.sizes.insert(bisect_left(self.sizes, length), length)

    def times(self, filling: tuple[int, ...]) -> int:
        return min(int(self.counts[length]) // n for length, n in Counter(filling).items())

    def longest_up_to(self, limit: int, used: tuple[int, ...]) -> int:
        """The longest piece of at most ``limit`` tokens that isn't among those used; 0 if there is none."""
        at = bisect_right(self.sizes, limit) - 1
        while at >= 0 and used.count(self.sizes[at]) >= self.counts[self.sizes[at]]:
            at -= 1
        return self.sizes[at] if at >= 0 else 0

    def fillings(self, room: int, used: tuple[int, ...], limit: int) -> Iterator[tuple[int, ...]]:
        """Sets of pieces for the room left beside ``used``, long pieces first, to which nothing can be added."""
        length = self.longest_up_to(min(room, limit), used)
        if not length:
            yield ()
        fits_beside = room - self.sizes[0] if self.sizes else 0
        first = True
        while length:
            for rest in self.fillings(room - length, (*used, length), length):
                yield (length, *rest)
            if length == room:
                return  # whatever else fits could take this piece's place
            # Of the pieces that leave no room for another, only the longest isn't dominated.
            length = self.longest_up_to(min(length - 1, fits_beside) if first else length - 1, used)
            first = False

    def dominated(self, filling: tuple[int, ...], head: int, room: int) -> bool:
        """Whether one piece that is left could take the place of one or two in the filling."""
        waste, used = room - sum(filling), (head, *filling)
        if waste and any(self.longest_up_to(x + waste, used) > x for x in set(filling)):
            return True
        pairs = {x + y for i, x in enumerate(filling[:8]) for y in filling[i + 1:8]}
        return any(self.longest_up_to(pair + waste, used) >= pair for pair in pairs)

    def choices(self, capacity: int) -> list[tuple[int, ...]]:
        """Undominated fillings around the longest piece, the least waste last."""
        head = self.sizes[-1]
        room, found = capacity - head, []
        for tried, filling in enumerate(self.fillings(room, (head,), room)):
            if not self.dominated(filling, head, room):
                found.append(filling)
            if len(found) >= CHOICES or found and tried > 8 * CHOICES:
                break
        found.sort(key=lambda filling: (sum(filling), filling))
        return [(head, *filling) for filling in found]


def complete(counts: np.ndarray, capacity: int, tries: int = TRIES) -> Packing:
    """A packing of all pieces, proven to be the smallest if it has ``fewest`` sequences."""
    best = best_fit(counts.tolist(), capacity)
    size, goal = sum(times for _, times in best), fewest(counts, capacity)
    left, taken, filled = Lengths(counts), [], 0
    waiting = [left.choices(capacity)] if left.sizes else []
    while waiting and size > goal and tries:
        if waiting[-1]:
            filling = waiting[-1].pop()
            times = left.times(filling)
            left.take(filling, times)
            taken.append((filling, times))
            filled += times
            tries -= 1
            if not left.sizes:
                if filled < size:
                    best, size = taken.copy(), filled
                waiting.append([])
            else:
                waiting.append(left.choices(capacity) if filled + fewest(left.counts, capacity) < size else [])
        else:
            waiting.pop()
            if taken:
                filling, times = taken.pop()
                left.take(filling, -times)
                filled -= times
    return best


def places_of(packing: Packing) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, in order of their number among those of that length.

    A row stands for ``each`` pieces side by side in every one of a number of
    sequences. Packings have at most a few thousand different fillings of up to 63
    different lengths, so this table stays small.
    """
    rows, met, sequence = [], Counter(), 0
    for filling, times in packing:
        offset = 0
        for length, each in Counter(filling).items():
            rows.append((length * MOST_PIECES + met[length], sequence, each, offset))
            met[length] += each * times
            offset += each * length
        sequence += times
    table = np.array(sorted(rows), "i8").reshape(-1, 4)
    return dict(zip(("key", "sequence", "each", "offset"), table.T))


def pieces_of(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """All pieces; ``nth`` counts those of one length in a partition of the input, ``part``."""
    end = end_id.to_bytes(4, "little")
    key = docs.schema["doc_id"].dataType.simpleString()
    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[key]
    fields = {"doc_id": kind, "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
              "part": pa.int32(), "nth": pa.int64()} | ({"ids": pa.binary()} if with_ids else {})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, part, met = id_memo(tokenizer_file), TaskContext.get().partitionId(), [0] * (capacity + 1)
        rows, held = [], 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), memo.of(batch.column(1))):
                ids += end
                total, start = len(ids) // 4, 0
                length = (total - 1) % capacity + 1
                for piece in range(-(-total // capacity)):
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((doc, piece, start, length, crc32(own), part, met[length], *([own] if with_ids else [])))
                    met[length] += 1
                    held += 100 + with_ids * len(own)
                    start, length = start + length, capacity
                if held > BATCH_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), fields.values())], list(fields))

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {key}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
                                                    + ", ids binary" * with_ids)


def pack_tightly(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece with its sequence, from ``doc_id`` and ``text``; other columns are ignored.

    Columns: doc_id, piece (from 0), start (the document's ids before it), length,
    ids_crc32, sequence_id, offset (the piece's place in the sequence) and, if
    asked for, ids (binary, four little-endian bytes each). Only documents longer than
    a sequence are cut; all their pieces but the first fill one. A null or empty text is
    its end id alone. Repeated rows are packed once each.
    """
    pieces = write_and_read(pieces_of(docs, tokenizer_file, capacity, end_id, with_ids), "pieces")
    counted = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, "i8")
    for length, n in counted.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        counts[length] = n
    places = places_of(complete(counts, capacity))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(name).to_numpy() for name in ("length", "nth"))
            key = length * MOST_PIECES + nth
            row = np.searchsorted(places["key"], key, "right") - 1
            sequence, beside = np.divmod(key - places["key"][row], places["each"][row])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places["sequence"][row] + sequence),
                                              pa.array(places["offset"][row] + beside * length)], [*batch.schema.names, "sequence_id", "offset"])

    found = pieces.join(before, ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before")).drop("before", "part")
    schema = T.StructType([*found.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return found.mapInArrow(locate, schema).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)


def tightly_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens."""
    return pack_tightly(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
