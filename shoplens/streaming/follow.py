"""Following a log: what is new is taken into a table, once, and each row's lateness is known.

The log's files are read with Spark's file stream. Its checkpoint records which
files form each batch, and every batch writes to a folder named by its number,
replacing what an interrupted attempt left there. So nothing is lost or taken
twice, and a batch writes no more than it adds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import floor_div
from ..sources.schemas import LOGS
from ..sources.tables import path_exists, stream_log

SEQ_BLOCK = 1 << 16
#: About so many rows are put in order by one task.
TASK_ROWS = 500_000


def follow(spark: SparkSession, data_dir: str, log: str, root: str, keep: Callable[[DataFrame], DataFrame] | None = None,
           files_per_slice: int | None = None, then: Callable[[int], DataFrame] | None = None) -> DataFrame:
    """Take all input there is, and return all rows taken so far with ``batch``, the number of the run's batch.

    ``keep`` turns a batch's rows into what is stored. ``then`` computes more
    from a batch's number once it is stored; its rows are returned instead.
    With ``files_per_slice``, rows also have ``slice``: files are numbered in the order
    of their modification, so many to a slice. However many slices come at once, they
    are one batch.
    """
    stored, derived = f"{root}/{log}", f"{root}/{log}-derived"

    def take(rows: DataFrame, batch: int) -> None:
        if files_per_slice:
            rows = _in_slices(rows, f"{root}/{log}-slices", batch, files_per_slice)
        (keep(rows) if keep else rows).write.mode("overwrite").parquet(f"{stored}/batch={batch}")
        if then:
            then(batch).write.mode("overwrite").parquet(f"{derived}/batch={batch}")

    source = stream_log(spark, data_dir, log)
    if files_per_slice:
        source = source.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"))
    query = (source.writeStream.foreachBatch(take)
             .option("checkpointLocation", f"{root}/{log}-checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    out = derived if then else stored
    if not path_exists(spark, out):  # no input so far: the columns are those of an empty slice
        none = spark.createDataFrame([], LOGS[log])
        take(none.withColumns({"file": F.lit(""), "modified": F.current_timestamp()}) if files_per_slice else none, 0)
    return read_slices(spark, out)


def _in_slices(rows: DataFrame, folder: str, batch: int, files_per_slice: int) -> DataFrame:
    """Replace ``file`` and ``modified`` by ``slice``, which goes on from earlier batches. ``folder`` keeps the number of every file."""
    spark, first = rows.sparkSession, 0
    if batch and path_exists(spark, folder):
        last = read_slices(spark, folder).filter(F.col("batch") < batch).agg(F.max("slice")).first()[0]
        first = 0 if last is None else last + 1
    place = F.row_number().over(Window.orderBy("modified", "file")) - F.lit(1)  # one row per file
    files = rows.select("file", "modified").distinct().select("file", (floor_div(place, files_per_slice) + F.lit(first)).alias("slice"))
    files.write.mode("overwrite").parquet(f"{folder}/batch={batch}")
    numbers = spark.read.schema("file string, slice long").parquet(f"{folder}/batch={batch}")
    return rows.join(F.broadcast(numbers), "file").drop("file", "modified")


def read_slices(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).withColumn("batch", F.col("batch").cast("long"))


def arrival_marks(df: DataFrame, time_col: str, block: int = SEQ_BLOCK, once: bool = False) -> DataFrame:
    """Add ``m``: the largest ``time_col`` among rows of smaller ``seq``, null if there are none.

    A running maximum in three levels: over a block of rows, a block of blocks' maxima, and all of those.
    Tasks take several blocks each; a longer log has more tasks, not larger ones.
    With ``once``, equal rows become one, which their block's task can see to.
    """
    rows = df.withColumn("_blk", floor_div("seq", block))
    blocks = rows.groupBy("_blk").agg(F.max(time_col).alias("_max")).withColumn("_sup", floor_div("_blk", block))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    supers = blocks.groupBy("_sup").agg(F.max("_max").alias("_of_sup"))
    supers = supers.select("_sup", F.max("_of_sup").over(before().orderBy("_sup")).alias("_before_sup"))
    blocks = blocks.withColumn("_before", F.max("_max").over(before("_sup").orderBy("_blk"))).join(supers, "_sup")
    blocks = blocks.select("_blk", F.greatest("_before", "_before_sup").alias("_before"))
    tasks = df.count() // TASK_ROWS + 1
    more = tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "_blk") if more else rows.repartition("_blk")
    if once:
        rows = rows.distinct()
    inside = Window.partitionBy("_blk").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.join(F.broadcast(blocks), "_blk").withColumn("m", F.greatest("_before", F.max(time_col).over(inside)))
            .drop("_blk", "_before"))


def cut_index(m: Column, allowance: int, slide: int) -> Column:
    """First window-end index (end / slide) a row may count in, given its arrival mark."""
    return F.when(m.isNotNull(), floor_div(m - F.lit(allowance), slide) + F.lit(1))
