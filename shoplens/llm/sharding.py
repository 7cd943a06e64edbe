"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. They start in shards by hash, then move
in rounds: every part of a group goes to the shard that holds most of its
neighbours, as far as that shard has room. Rows beyond a shard's quota, single
documents first, then fill the gaps of others, so that shard sizes differ by
one row at most. Rounds work on one row per group and shard, not on documents.
"""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import write_and_read

SHARDS = 40
#: Rows are numbered within chunks of about this many, or more if that makes more than MOST_CHUNKS.
CHUNK_ROWS, MOST_CHUNKS = 100, 1_000_000


def numbers(values: list[int]) -> Column:
    """A short list as a constant array."""
    return F.array(*(F.lit(value).cast("long") for value in values))


def propagate(parts: DataFrame, shards: int, quota: int) -> DataFrame:
    """Move parts of groups together: ``parts`` has grp, home (first shard) and n rows; adds label, the shard in the end.

    In each round, a part moves to the shard with most rows of its group among
    those with room, if more are there than where it is. Parts of a group larger
    than a shard are dealt to as many of those shards as it needs. Of all that
    want to go to a shard, the share that fits is let in, chosen by hash. Rounds end
    when no part wants to move, or no fewer rows than in the round before.
    """
    state = write_and_read(parts.withColumn("label", F.col("home")), "shard-labels")
    waiting = None
    for turn in count():
        load = dict(state.groupBy("label").agg(F.sum("n")).collect())  # one number per shard
        room = numbers([max(0, quota - load.get(shard, 0)) for shard in range(shards)])
        held = state.groupBy("grp", "label").agg(F.sum("n").alias("held"))
        rank = F.struct("held", (-F.col("label")).alias("to"))
        # A group needs one shard, or as many as it could fill; at most one entry per shard is gathered.
        tops = held.groupBy("grp").agg(
            F.ceil(F.sum("held") / max(1, quota)).cast("int").alias("needs"),
            F.sort_array(F.collect_list(F.when(F.get(room, F.col("label")) > 0, rank)), asc=False).alias("open"))
        tops = tops.select("grp", F.slice("open", 1, F.greatest("needs", F.lit(1))).alias("tops")).filter("size(tops) > 0")
        pick = F.get("tops", F.pmod(F.xxhash64("grp", "home"), F.size("tops")).cast("int"))
        wish = (state.join(held, ["grp", "label"]).join(tops, "grp", "left")
                .withColumn("target", F.when(~F.array_contains("tops", rank) & (pick > rank), -pick["to"])))
        wish = write_and_read(wish.select("grp", "home", "n", "label", "target"), "shard-wishes")
        asked = dict(wish.filter("target IS NOT NULL").groupBy("target").agg(F.sum("n")).collect())
        if not asked or waiting is not None and sum(asked.values()) >= waiting:
            break
        waiting = sum(asked.values())
        fits = F.get(room, F.col("target")) / F.get(numbers([max(1, asked.get(shard, 1)) for shard in range(shards)]), F.col("target"))
        # Small groups move as a whole; one that asks for more than a shard's room is let in part by part.
        whole = F.pmod(F.xxhash64("grp", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        single = F.pmod(F.xxhash64("grp", "home", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        draw = F.when(F.col("n") * shards > quota, single).otherwise(whole)
        moved = F.when(F.col("target").isNotNull() & (draw < fits), F.col("target")).otherwise(F.col("label"))
        state = write_and_read(wish.select("grp", "home", "n", moved.alias("label")), "shard-labels")
    return state.select("grp", "home", "label", "n")


def even_places(rows: DataFrame, shards: int) -> DataFrame:
    """Give rows (grp, n, label, doc_id ...) a shard and a slot, gapless from 0, with equal numbers of rows per shard.

    Rows keep the shard they are labelled with up to its quota. Linked rows, whose
    ``n`` tells how many of their group began in the same shard, come first in it, so
    single ones make way. Groups stay in one chunk of their shard unless they are large.
    """
    total = rows.count()
    size = max(CHUNK_ROWS, total // MOST_CHUNKS)
    chunks = F.lit(1 + total // shards // size)
    linked = F.struct(F.lit(0).alias("single"), F.pmod(F.xxhash64("grp"), chunks).alias("group"),
                      F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / size)).alias("part"))
    single = F.struct(F.lit(1).alias("single"), F.pmod(F.xxhash64("doc_id"), chunks).alias("group"), F.lit(0).cast("long").alias("part"))
    rows = rows.withColumn("chunk", F.when(F.col("n").isNotNull(), linked).otherwise(single))
    sizes = rows.groupBy("label", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("label").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = write_and_read(sizes.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "shard-chunks")
    load = dict(sizes.groupBy("label").agg(F.sum("n")).collect())
    quota = [total // shards + (shard < total % shards) for shard in range(shards)]
    excess = [max(0, load.get(shard, 0) - quota[shard]) for shard in range(shards)]
    gaps = [max(0, quota[shard] - load.get(shard, 0)) for shard in range(shards)]
    within = Window.partitionBy("label", "chunk").orderBy("grp", "doc_id")
    placed = rows.withColumn("at", F.row_number().over(within)).join(sizes.drop("n"), ["label", "chunk"])
    place = F.col("first") + F.col("at") - 1
    label = F.col("label")
    over = place - F.get(numbers(quota), label)
    # Rows over a quota are numbered through all shards; so are the gaps. Each goes to the gap of its number.
    number = F.get(numbers([0, *accumulate(excess)]), label) + over
    ends = list(accumulate(gaps))
    gap = F.size(F.filter(numbers(ends), lambda end: end <= F.col("number")))
    slot = F.get(numbers([load.get(shard, 0) - (end - size) for shard, (end, size) in enumerate(zip(ends, gaps))]), gap)
    placed = placed.withColumn("place", place).withColumn("number", F.when(over >= 0, number))
    return placed.withColumn("shard", F.when(F.col("number").isNull(), label).otherwise(gap).cast("int")).withColumn(
        "slot", F.when(F.col("number").isNull(), F.col("place")).otherwise(F.col("number") + slot))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row.

    Needs doc_id and text; a null text is an empty one, and repeated rows each
    get a place. A group larger than a shard is spread over as few as have room.
    """
    text = F.coalesce("text", F.lit(""))
    rows = write_and_read(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("grp"), F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("home")), "shard-rows")
    parts = rows.groupBy("grp", "home").agg(F.count("*").alias("n"))
    linked = parts.groupBy("grp").agg(F.sum("n").alias("all")).filter("all > 1").select("grp")
    labels = propagate(parts.join(linked, "grp"), shards, rows.count() // shards)
    labelled = (rows.join(labels, ["grp", "home"], "left")
                .withColumn("label", F.coalesce("label", "home")))
    return even_places(labelled, shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of all documents with equal numbers of rows."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
