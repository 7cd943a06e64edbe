"""Items that users may like next, learned from what all users looked at and bought.

Items that many users viewed or bought shortly after one another on one day are
related. Each item is paired only with the next few that its user turned to, so
the pairs grow with the log, also for users who viewed a large part of the shop.

All related items count, but few need to be scored: an item's score is at most the
sum of all its links. Popular items therefore come first. Links among them
give every user ten good items, and only what may beat these is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import DAY, floor_div
from ..session import write_and_read
from .behavior import behavior_log

RECOMMENDED = 10
#: An item is paired with this many items that its user turned to next on the same day.
NEXT_ITEMS = 5
#: A purchase says as much as this many views.
PURCHASE_WEIGHT = 3
#: So many of the items with the most links are scored first, for every user.
HOT_ITEMS = 500
#: For users who aren't served by then, items follow in steps, down to one in so many of the links of the step before.
STEP = 4


def first_of(rows: DataFrame, key: str, order: list[Column], count: int) -> DataFrame:
    """The first ``count`` rows of each key, numbered by ``rank``. Spark cuts every key down before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= count)


def item_pairs(events: DataFrame) -> DataFrame:
    """one, other, from_one and from_other: how often items were viewed or bought close to each other, once per pair.

    ``from_one`` is how strongly ``one`` speaks for ``other``, by how often and how that was viewed or bought.
    """
    items = events.groupBy("user_id", floor_div("epoch_s", DAY).alias("day"), "item_id").agg(
        F.min("epoch_s").alias("at"), F.max(F.when(F.col("behavior") == "buy", PURCHASE_WEIGHT).otherwise(1)).alias("weight"))
    in_order = Window.partitionBy("user_id", "day").orderBy("at", "item_id")
    item = F.struct("item_id", "weight")
    following = F.array_compact(F.array(*(F.lead(item, n).over(in_order) for n in range(1, NEXT_ITEMS + 1))))
    pairs = items.select(item.alias("a"), following.alias("following")).select("a", F.explode("following").alias("b"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return (pairs.groupBy(F.col("a.item_id").alias("one"), F.col("b.item_id").alias("other"))
            .agg(F.sum("b.weight").alias("from_one"), F.sum("a.weight").alias("from_other")))


def both_ways(pairs: DataFrame) -> DataFrame:
    """item_id, other and weight: each pair as two links."""
    link = lambda item, other, weight: F.struct(F.col(item).alias("item_id"), F.col(other).alias("other"), F.col(weight).alias("weight"))
    return pairs.select(F.inline(F.array(link("one", "other", "from_one"), link("other", "one", "from_other"))))


def best_related(known: DataFrame, links: DataFrame, hot_items: int = HOT_ITEMS, step: int = STEP) -> DataFrame:
    """user_id, item_id, score and rank of the new items most closely related to all of a user's items.

    ``known`` has each user's items once. The ``hot_items`` with the most links are scored for every
    user. Others follow, as long as a user's tenth item scores less than they might.
    """
    spark = known.sparkSession
    known, links = known.dropna(), links.dropna()
    totals = write_and_read(links.groupBy("other").agg(F.sum("weight").alias("total")), "link-totals")
    *hot, after = [*totals.orderBy(F.desc("total"), "other").limit(hot_items + 1).collect(), None][:hot_items + 1]
    bound = after.total if after else 0
    places = F.broadcast(spark.createDataFrame([(row.other, place) for place, row in enumerate(hot)], "item_id long, place int"))
    others = F.broadcast(places.toDF("other", "hot"))
    to_hot = links.join(others, "other")

    users = write_and_read(close_items(known, links, places, others, [row.total for row in hot], bound), "close-items")
    # Links among hot items are in the scores already; those from a user's other items are added.
    added = (known.join(places, "item_id", "left_anti").join(users.select("user_id", "close"), "user_id")
             .join(to_hot.join(places, "item_id", "left_anti"), "item_id").filter(F.array_contains("close", F.col("hot")))
             .select("user_id", "hot", F.col("weight").alias("score")))
    scores = users.select("user_id", F.inline(F.arrays_zip(F.col("close").alias("hot"), F.col("scores").alias("score")))).unionByName(added)
    scores = scores.groupBy("user_id", "hot").agg(F.sum("score").alias("score")).filter(F.col("score") > 0)
    scores = scores.join(places.withColumnRenamed("place", "hot"), "hot").select("user_id", "item_id", "score")
    order = [F.desc("score"), F.col("item_id")]
    best = write_and_read(first_of(scores, "user_id", order, RECOMMENDED), "best-items")

    while bound:
        served = best.filter((F.col("rank") == RECOMMENDED) & (F.col("score") > bound))
        left = known.join(users.filter("unsure").join(served, "user_id", "left_anti").select("user_id"), "user_id", "left_semi")
        if left.isEmpty():
            break
        least = bound // step
        next_items = totals.filter((F.col("total") > least) & (F.col("total") <= bound)).join(others, "other", "left_anti")
        scores = (left.join(links.join(next_items, "other", "left_semi"), "item_id")
                  .groupBy("user_id", F.col("other").alias("item_id")).agg(F.sum("weight").alias("score"))
                  .join(left, ["user_id", "item_id"], "left_anti"))
        best = write_and_read(first_of(best.drop("rank").unionByName(scores), "user_id", order, RECOMMENDED), "best-items")
        bound = least
    return best


def close_items(known: DataFrame, links: DataFrame, places: DataFrame, others: DataFrame, totals: list[int], bound: int) -> DataFrame:
    """Per user the hot items that may be among the best ten (``close``), and ``scores`` from links among hot items.

    ``unsure`` says that an item which isn't hot may be among the best as well. Its links sum up to at most ``bound``.
    """
    among = links.join(places, "item_id").join(others, "other").select("place", "hot", "weight").toArrow()
    weights, totals = np.zeros((len(totals), len(totals)), np.int64), np.array(totals, np.int64)
    np.add.at(weights, (among["place"].to_numpy(), among["hot"].to_numpy()), among["weight"].to_numpy())

    # What an item adds to any other's score at most.
    is_hot = F.col("hot").isNotNull()
    strongest = links.join(others, "other", "left").groupBy("item_id").agg(
        F.max(F.when(is_hot, F.col("weight"))).alias("to_hot"), F.max(F.when(~is_hot, F.col("weight"))).alias("to_rest"))
    users = (known.join(places, "item_id", "left").join(strongest, "item_id", "left").groupBy("user_id")
             .agg(F.collect_list("place").alias("own"), F.sum(F.when(F.col("place").isNull(), F.col("to_hot"))).alias("to_hot"),
                  F.sum("to_rest").alias("to_rest")).fillna(0))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close, scores, unsure = [], [], []
            for own, to_hot, to_rest in zip(*(batch[name].to_pylist() for name in ("own", "to_hot", "to_rest"))):
                score = weights[own].sum(axis=0) if own else np.zeros(len(totals), np.int64)
                most = np.minimum(score + to_hot, totals)
                score[own] = most[own] = 0
                tenth = np.partition(score, -RECOMMENDED)[-RECOMMENDED] if len(score) >= RECOMMENDED else 0
                least = max(tenth, 1)
                near = np.flatnonzero(most >= least)
                close.append(near)
                scores.append(score[near])
                unsure.append(bool(min(to_rest, bound) >= least))
            yield pa.RecordBatch.from_arrays(
                [batch["user_id"], pa.array(close, pa.list_(pa.int32())), pa.array(scores, pa.list_(pa.int64())), pa.array(unsure, pa.bool_())],
                ["user_id", "close", "scores", "unsure"])

    return users.mapInArrow(choose, "user_id long, close array<int>, scores array<long>, unsure boolean")


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten items for every user that the user has neither viewed nor bought: user_id, rank, item_id, score.

    The score adds up how closely an item is related to each of the user's own.
    Where fewer than ten are related, the shop's most popular items follow,
    without a score. A user gets fewer only if the log holds no more new items.
    """
    log = behavior_log(spark, data_dir)
    events = log.filter(F.col("behavior").isin("pv", "buy")).select("user_id", "item_id", "epoch_s", "behavior")
    known = write_and_read(events.select("user_id", "item_id").distinct(), "known-items")
    links = both_ways(write_and_read(item_pairs(events), "item-pairs"))
    related = best_related(known, links)

    found = related.groupBy("user_id").agg(F.count("*").alias("found"))
    short = (log.select("user_id").distinct().join(known.groupBy("user_id").agg(F.count("*").alias("known")), "user_id", "left")
             .join(found, "user_id", "left").fillna(0, ["known", "found"]).filter(F.col("found") < RECOMMENDED))
    # Of so many popular items, at least ten are new to the user: as deep as the list ever needs to be.
    depth = short.agg(F.max("known")).first()[0]
    if depth is None:
        return related.select("user_id", "rank", "item_id", "score")
    popular = (known.groupBy("item_id").agg(F.count("*").alias("users")).orderBy(F.desc("users"), "item_id")
               .limit(depth + RECOMMENDED).withColumn("place", F.row_number().over(Window.orderBy(F.desc("users"), "item_id"))))
    # Related items already given may be popular too, hence the places for them.
    places = short.withColumn("place", F.explode(F.sequence(F.lit(1), (F.col("known") + RECOMMENDED).cast("int"))))
    new = (places.join(popular, "place").join(known, ["user_id", "item_id"], "left_anti")
           .join(related, ["user_id", "item_id"], "left_anti"))
    filled = (first_of(new, "user_id", [F.col("place")], RECOMMENDED).withColumn("rank", (F.col("rank") + F.col("found")).cast("int"))
              .filter(F.col("rank") <= RECOMMENDED).withColumn("score", F.lit(None).cast("long")))
    columns = ["user_id", "rank", "item_id", "score"]
    return related.select(columns).unionByName(filled.select(columns))
