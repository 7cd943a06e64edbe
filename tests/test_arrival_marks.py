"""The newest time before each row of a log."""

import random

from pyspark.sql import functions as F

from shoplens.streaming import follow


def test_a_longer_log_has_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(follow, "TASK_ROWS", 100)
    rng = random.Random(2)
    times = [seq + rng.randrange(-50, 50) for seq in range(4000)]
    rows = [(seq, t) for seq, t in enumerate(times)]
    log = spark.createDataFrame(rows + rows[::7], "seq long, t long")  # every seventh row arrives twice
    marked = follow.arrival_marks(log, "t", block=20, once=True).withColumn("task", F.spark_partition_id()).collect()

    assert sorted((row.seq, row.t, row.m) for row in marked if row.seq) == [
        (seq, times[seq], newest) for seq, newest in enumerate((max(times[:n]) for n in range(1, 4000)), 1)]
    assert [row.m for row in marked if row.seq == 0] == [None]
    tasks = [row.task for row in marked]
    assert max(tasks.count(task) for task in set(tasks)) < 500
