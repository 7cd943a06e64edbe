"""A Merkle manifest of a dataset: one root hash, and for every row the proof that it belongs to it.

Each group of rows (a language) has a tree of fanout 8 over its rows in order of
their id, and the groups' roots, in order of the groups, have one more.

Every tree is cut into blocks of 8^4 rows. A task hashes the lowest levels of its
block on its own. Above them, blocks meet as in a butterfly network: in round j,
those whose numbers differ in the j-th octal digit only swap the hashes they have
and all compute the next one. So every block learns its whole way to the root
in one pass upwards, in groups of at most eight, and nothing is sent back down.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import write_and_read

FANOUT, BLOCK_LEVELS = 8, 4
POWERS = [FANOUT ** level for level in range(21)]
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])


def digest(*values: Column) -> Column:
    """SHA-256 of the values in a form that can't be read in two ways: length, colon and value, or a dash for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the row's position in its ``tree`` (from 0), and ``size``, the number of the tree's rows.

    Rows are sorted over all partitions; each partition then needs to know only how many rows precede it.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = write_and_read(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    stored = stored.withColumn("_part", F.shiftright("_at", 33))  # Spark puts the partition's number there
    tree = Window.partitionBy("tree")
    counts = stored.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return stored.join(starts, ["tree", "_part"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def levels_of(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The hashes of a block of ``height`` levels, level by level; a tree of ``size`` leaves may have fewer."""
    levels = [nodes]
    for power in POWERS[:height]:
        if power >= size:
            break
        runs = ("".join(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT))
        nodes = [sha256(run.encode()).hexdigest() for run in runs]
        levels.append(nodes)
    return levels


def block_root(height: int) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        node = levels_of(rows["leaf"].to_pylist(), size, height)[-1][0]
        blocks = -(-size // FANOUT ** height)
        return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "size": pa.array([blocks]), "node": [node]})
    return run


def exchange(nodes: DataFrame) -> DataFrame:
    """Swap hashes until all know their tree's root: tree, place, node (now the root) and path (one step a level, upwards).

    ``nodes`` has tree, place, size (places in the tree) and node. A tree's last
    groups may lack members; their parts are played by places past the end,
    fewer than there are real ones, which take part with no hash of their own.
    """
    powers = F.array(*map(F.lit, POWERS))
    unit = F.element_at(powers, F.greatest(F.lit(1), F.size(F.filter(powers, lambda p: p < F.col("size")))))
    full = F.ceil(F.col("size") / unit) * unit
    places = F.explode(F.filter(F.array(F.col("place"), F.col("place") + F.col("size")), lambda p: p < full))
    state = nodes.select("tree", "size", places.alias("place"), F.col("place").alias("_own"), "node")
    state = state.select("tree", "size", "place", F.when(F.col("place") == F.col("_own"), F.col("node")).alias("node"),
                         F.array().cast(T.ArrayType(STEP)).alias("path"))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    text = lambda run: F.array_join(F.transform(run, lambda x: x["node"]), "")
    for width in (power for power in POWERS if power < largest):
        digit = F.expr(f"place div {width} % {FANOUT}")
        group = Window.partitionBy("tree", F.expr(f"place div {width * FANOUT}"), F.expr(f"place % {width}"))
        known = F.when(F.col("node").isNotNull(), F.struct(digit.alias("digit"), "node"))
        state = state.withColumn("_run", F.sort_array(F.collect_list(known).over(group))).withColumn("_digit", digit)
        run, own = F.col("_run"), F.col("_digit")
        step = F.struct(text(F.filter(run, lambda x: x["digit"] < own)).alias("before"),
                        text(F.filter(run, lambda x: x["digit"] > own)).alias("after"))
        climbs = F.col("size") > width
        state = state.select("tree", "size", "place",
                             F.when(climbs, F.when(F.size(run) > 0, F.sha2(text(run), 256))).otherwise(F.col("node")).alias("node"),
                             F.when(climbs, F.concat("path", F.array(step))).otherwise(F.col("path")).alias("path"))
    return state.filter(F.col("place") < F.col("size")).select("tree", "place", "node", "path")


def with_paths(fields: list[str], height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add to each leaf of a block its path through the block, followed by the block's own."""
    def run(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = levels_of(rows["leaf"].to_pylist(), rows["size"][0].as_py(), height)
        upper = block["path"][0].as_py()
        before, after = [], []
        for leaf in range(len(rows)):
            at = leaf
            for nodes in levels[:-1]:
                first = at - at % FANOUT
                before.append("".join(nodes[first:at]))
                after.append("".join(nodes[at + 1:first + FANOUT]))
                at //= FANOUT
            before += [step["before"] for step in upper]
            after += [step["after"] for step in upper]
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        steps_each = len(levels) - 1 + len(upper)
        path = pa.ListArray.from_arrays(pa.array([steps_each * i for i in range(len(rows) + 1)], pa.int32()), steps)
        one = lambda name: pa.array([block[name][0].as_py()] * len(rows), pa.string())
        return pa.table([*(rows[name] for name in fields), path, one("subroot"), one("root")], [*fields, "path", "subroot", "root"])
    return run


def manifest(rows: DataFrame, columns: list[str] = COLUMNS, group: str = "lang", key: str = "doc_id",
             carry: dict[str, Column] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``key``, leaf, path, subroot and root of every row, with the columns ``carry`` names.

    leaf is the digest of ``columns``. path holds a step for each level: the
    hashes of the siblings before and after the row's own branch, joined. The rows of
    a group are ordered by ``key``, null first, and repeated keys by leaf; so the
    root depends on neither files nor partitions. A null group is one of its own. An
    empty table has no rows and no root.
    """
    carry = carry or {}
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")).alias("tree")  # null comes first
    leaves = numbered(rows.select(tree, F.col(key).alias("key"), digest(*map(F.col, columns)).alias("leaf"),
                                  *(value.alias(f"carried_{name}") for name, value in carry.items())), ["key", "leaf"])
    leaves = leaves.withColumn("block", F.expr(f"place div {FANOUT ** block_levels}"))
    roots = leaves.select("tree", "block", "place", "size", "leaf").groupBy("tree", "block").applyInArrow(
        block_root(block_levels), "tree string, place bigint, size bigint, node string")
    blocks = write_and_read(exchange(write_and_read(roots, "block-roots")), "block-paths")

    groups = blocks.filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node")
    groups = numbered(groups, ["of"])
    tops = groups.join(exchange(groups.select("tree", "place", "size", "node")).select("place", F.col("node").alias("root"), F.col("path").alias("top")), "place")
    blocks = blocks.join(tops.select(F.col("of").alias("tree"), F.col("node").alias("subroot"), "root", "top"), "tree")
    blocks = blocks.select("tree", F.col("place").alias("block"), F.concat("path", "top").alias("path"), "subroot", "root")

    fields = ["key", "leaf", *(f"carried_{name}" for name in carry)]
    schema = T.StructType([*(leaves.schema[name] for name in fields), T.StructField("path", T.ArrayType(STEP)),
                           T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType())])
    proven = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(with_paths(fields, block_levels), schema)
    return proven.withColumnsRenamed({"key": key} | {f"carried_{name}": name for name in carry})


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; any other than the manifest's shows a changed row."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def document_manifest(spark: SparkSession, data_dir: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The documents' manifest, and an audit: of every third document a copy in small letters is checked against it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, digest(*(small if name == "text" else F.col(name) for name in COLUMNS)))
    proven = manifest(docs, carry={"changed": changed}, block_levels=block_levels)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root")).withColumn(
                             "verified", F.col("folded_root") == F.col("root"))
