"""Near-duplicate documents by SimHash, with pigeonring filtering.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
a text's shingles. Documents whose fingerprints differ in few bits are
linked, and linked documents form components.

For a distance of t bits the fingerprint is cut into t + 1 segments laid in a
ring. If two fingerprints differ in at most t bits, then from some segment on,
every chain of k consecutive segments differs in less than k bits. So that first
segment is equal and the next has at most one differing bit, which leaves one
of its halves equal: fingerprints meet under a segment and half of the next.
Longer chains are then checked one after another before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain as chain_iterators
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import write_and_read
from .components import smallest_reachable

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints under one key that are compared in one go; more are split into blocks.
BLOCK = 32768
#: Up to this many are compared for many keys at once.
SHORT = 16


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: A-Z lower-cased, words between ASCII white space, shingles hashed by XXH64.

    A text with fewer words is one shingle; one with no words, or null, has fingerprint zero.
    """
    import xxhash

    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    count = max(1, len(words) - words_each + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each)))) if count > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    votes = np.zeros(64, "i8")
    for start in range(0, count, 65536):
        part = np.fromiter(hashes, "<u8", min(65536, count - start))
        votes += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fp, the fingerprint as a signed 64-bit number, of every row."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words_each) for text in batch.column(1)], "u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("i8"))], ["doc_id", "fp"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id {key}, fp bigint")


def segments(bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the bits + 1 segments of a fingerprint."""
    edges = [round(64 * i / (bits + 1)) for i in range(bits + 2)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _keys(bits: int) -> F.Column:
    """The keys of a fingerprint: each segment with either half of the one after it, in one number with its chain."""
    ring = segments(bits)
    cut = lambda low, width: F.shiftrightunsigned("fp", low).bitwiseAND((1 << width) - 1)
    keys = []
    for i, (low, width) in enumerate(ring):
        after, room = ring[(i + 1) % len(ring)]
        half = room // 2
        for which, part in enumerate((cut(after, half), cut(after + half, room - half))):
            tag = F.lit(2 * i + which)
            keys.append(F.struct(tag.alias("chain"), F.shiftleft(cut(low, width), room - half).bitwiseOR(part).alias("key")))
    return F.array(*keys)


@cache
def _chains(bits: int) -> np.ndarray:
    """Masks of the chains, by first segment and number of further segments."""
    ring = segments(bits)
    masks = np.zeros((len(ring), len(ring)), "u8")
    for i in range(len(ring)):
        for k in range(len(ring)):
            low, width = ring[(i + k) % len(ring)]
            masks[i, k] = masks[i, k - 1] | np.uint64(((1 << width) - 1) << low)
    return masks


def _near(one: np.ndarray, other: np.ndarray, chain: np.ndarray | int, bits: int) -> np.ndarray:
    """Positions at which the two differ in at most ``bits`` bits, after the checks of ever longer chains.

    The last chain is the whole ring, so its check is that of the full distance.
    """
    differ = one ^ other
    masks = np.broadcast_to(_chains(bits)[chain // 2], (len(differ), bits + 1))
    left = np.arange(len(differ))
    for k in range(1, bits + 1):
        left = left[np.bitwise_count(differ[left] & masks[left, k]) <= k]
    return left


def _forest(fps: np.ndarray, chain: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected among the fingerprints of one key: fewer than there are fingerprints."""
    open_, one, other = np.arange(len(fps)), [], []
    while len(open_):
        todo, open_ = [open_[0]], open_[1:]
        while todo and len(open_):
            at = todo.pop()
            near = _near(fps[open_], fps[at], chain, bits)
            if len(near):
                found = open_[near]
                one.append(np.full(len(found), at))
                other.append(found)
                todo.extend(found)
                open_ = np.delete(open_, near)
    empty = np.zeros(0, "i8")
    return np.concatenate([empty, *one]), np.concatenate([empty, *other])


def _link(keyed: DataFrame, keys: list[str], bits: int, block: int) -> DataFrame:
    """Links between the nodes that meet under a key and are near.

    Rows come sorted by key, so a task holds one key's rows at a time, and at
    most ``block`` of them. A key with more gives its rows back, with the number
    of their block, for comparison between blocks (``rest`` is then true).
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = None, 0

        def out(a, b, fps=None, chain=0, key=0, block_number=0):
            rest = fps is not None
            fill = lambda value: pa.array(np.full(len(a), value, "i8"))
            return pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b), pa.array(np.full(len(a), rest)), pa.array(fps) if rest else fill(0),
                 fill(chain), fill(key), fill(block_number)], ["a", "b", "rest", "fp", "chain", "key", "block"])

        def long_run(run: np.ndarray, more: bool):
            nonlocal number
            one, other = _forest(run[-2].view("u8"), int(run[0, 0]), bits)
            if len(one):
                yield out(run[-1][one], run[-1][other])
            if more or number:
                yield out(run[-1], run[-1], run[-2], run[0, 0], run[1, 0], number)
            number = number + 1 if more else 0

        def short_runs(rows: np.ndarray):
            for shift in range(1, SHORT):
                same = np.flatnonzero((rows[:-2, shift:] == rows[:-2, :-shift]).all(axis=0))
                if not len(same):
                    break
                fps = rows[-2].view("u8")
                near = same[_near(fps[same], fps[same + shift], rows[0][same], bits)]
                if len(near):
                    yield out(rows[-1][near], rows[-1][near + shift])

        for batch in chain_iterators(batches, [None]):
            if batch is not None:
                rows = np.array([column.to_numpy() for column in batch.columns])
                held = rows if held is None else np.concatenate([held, rows], axis=1)
            if held is None or not held.shape[1]:
                continue
            starts = np.flatnonzero(np.r_[True, (held[:-2, 1:] != held[:-2, :-1]).any(axis=0)])
            sizes = np.diff(np.r_[starts, held.shape[1]])
            done = len(starts) - (batch is not None)  # the last run may go on in the next batch
            long = sizes[:done] > SHORT
            long[:1] |= number > 0  # the first run's earlier blocks have been compared already
            for start, size in zip(starts[:done][long], sizes[:done][long]):
                for at in range(start, start + size, block):
                    yield from long_run(held[:, at:min(start + size, at + block)], at + block < start + size)
            yield from short_runs(held[:, :sizes[:done].sum()][:, np.repeat(~long, sizes[:done])])
            held = held[:, sizes[:done].sum():]
            while held.shape[1] > block:
                yield from long_run(held[:, :block], True)
                held = held[:, block:]

    rows = keyed.select(*keys, "fp", "node").repartition(*keys).sortWithinPartitions(*keys, "fp")
    schema = "a bigint, b bigint, rest boolean, fp bigint, chain bigint, key bigint, block bigint"
    return write_and_read(rows.mapInArrow(scan, schema), "simhash-links")


def near_links(nodes: DataFrame, bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between ``node``s whose ``fp`` differ in at most ``bits`` bits: enough to connect all that are connected."""
    if bits < 1:
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    keyed = nodes.select("fp", "node", F.inline(_keys(bits))).withColumn("chain", F.col("chain").cast("long"))
    found = _link(keyed, ["chain", "key"], bits, block)
    rest = found.filter("rest").select("chain", "key", "block", "fp", F.col("a").alias("node"))
    links = found.filter("not rest").select("a", "b")
    if rest.isEmpty():
        return links
    # Blocks of one key are compared two by two, each pair in a group of its own.
    sizes = rest.groupBy("chain", "key").agg((F.max("block") + 1).alias("blocks")).filter("blocks > 1")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = rest.join(sizes, ["chain", "key"]).select("*", other).filter("other <> block")
    pairs = pairs.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
    return links.unionByName(_link(pairs, ["chain", "key", "one", "two"], bits, 2 * block).select("a", "b"))


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, bits: int = MAX_BITS,
                    block: int = BLOCK) -> DataFrame:
    """doc_id, fp and component_id, the smallest doc_id that links lead to, of every row.

    Needs a whole-number ``doc_id`` and ``text``. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Equal fingerprints are one
    node of the graph, so copies cost nothing after the first aggregation. Repeated
    rows stay. A doc_id names a node: texts that share one may share a component.
    Rows without a doc_id link nothing; their component is that of an equal
    fingerprint, or null.
    """
    marked = write_and_read(with_fingerprints(docs, words_each).withColumn("doc_id", F.col("doc_id").cast("long")),
                            "fingerprints")
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("node"))
    nodes = write_and_read(nodes.filter("node is not null"), "distinct-fingerprints")
    reach = smallest_reachable(near_links(nodes, bits, block))
    groups = write_and_read(nodes.join(reach, "node", "left").select("fp", F.coalesce("smallest", "node").alias("component_id")),
                            "components")
    return marked.join(groups, "fp", "left").select("doc_id", "fp", "component_id")


def one_of_each(docs: DataFrame, words_each: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One row of every component, that with the smallest doc_id, with all its columns.

    Of the rows that repeat a doc_id one stays. Rows without a doc_id can't be told apart and all stay.
    """
    ids = near_duplicates(docs, words_each, bits).filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_or(F.col("component_id") == F.col("doc_id")).alias("first"), F.count("*").alias("rows"))
    # Written, as Spark then knows its size: it sends a short list to all tasks and shuffles for a long one.
    ids = write_and_read(ids.filter("NOT first OR rows > 1"), "repeated-documents")
    once = ids.filter("first")
    kept = docs.join(ids, "doc_id", "left_anti").select(*docs.columns)
    if once.isEmpty():
        return kept
    return kept.unionByName(docs.join(once, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and its component of near-duplicates."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
