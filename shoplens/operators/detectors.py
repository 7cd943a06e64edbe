"""Login-failure detectors over per-key event sequences in (time, seq) order.

``failure_pairs``: two neighbouring events of a key, both failures, the
second less than ``span`` after the first. Pairs overlap, and a
non-failure between two failures breaks the pair.

``failure_bursts``: with no burst open, a failure at ``t0`` opens one that
spans the following events with time <= ``t0 + span``. A non-failure in the
span cancels it; otherwise it closes holding every failure in the span,
and the next failure opens a new burst. A closed burst with at least
``min_count`` failures is an alert.

Bursts are computed without holding a key's events in one place. Events
are cut into runs: failures no more than ``span`` apart, and the
non-failure that ends them if it comes within the span too. No burst
reaches past a run. A run is reduced to one row per distinct time, and its
rows pass through Arrow batches in order, with no more in memory than the
start of the open burst, however long the run is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import HOUR
from . import sequences


def _collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct event with its number of copies ``_copies``.

    Copies tie in every order column, and separate window passes may break
    such ties differently; collapsing them makes the order total.
    """
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))


def failure_pairs(events: DataFrame, key: str, time_col: str, seq_col: str, is_failure: Column, span: int,
                  chunk_len: int = HOUR) -> DataFrame:
    """``key, first_time, second_time, first_seq, second_seq`` for each close failure pair.

    ``n`` copies of a failure are ``n`` neighbouring events: they pair with
    each other ``n - 1`` times, and the first copy pairs with the previous event.
    """
    rows = _collapse_copies(events.select(key, time_col, seq_col, is_failure.alias("_fail")))
    with_prev = sequences.previous_row(rows, [key], [time_col, seq_col], [time_col, seq_col, "_fail"], "_p",
                                       chunk_len)
    p = F.col("_p")
    cross = (with_prev.filter(F.col("_fail") & p["_fail"] & (F.col(time_col) - p[time_col] < F.lit(span)))
             .select(key, p[time_col].alias("first_time"), F.col(time_col).alias("second_time"),
                     p[seq_col].alias("first_seq"), F.col(seq_col).alias("second_seq")))
    within = (rows.filter(F.col("_fail") & (F.col("_copies") > 1) & F.lit(span > 0))
              .select(key, F.col(time_col).alias("first_time"), F.col(time_col).alias("second_time"),
                      F.col(seq_col).alias("first_seq"), F.col(seq_col).alias("second_seq"),
                      F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy"))
              .drop("_copy"))
    return cross.unionByName(within)


def _burst_starts(run: list[str], time_col: str, span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add ``_t0``, the start of the burst that holds the row, null if none does. Rows come sorted by run and time."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = t0 = None
        for batch in batches:
            starts = []
            ids = zip(*(batch.column(c).to_pylist() for c in run))
            for this, t, fail in zip(ids, batch.column(time_col).to_pylist(), batch.column("_fail").to_pylist()):
                if this != current:
                    current, t0 = this, None
                if fail and (t0 is None or t > t0 + span):
                    t0 = t
                starts.append(t0 if t0 is not None and t <= t0 + span else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts, pa.int64())], [*batch.schema.names, "_t0"])
    return assign


def failure_bursts(events: DataFrame, key: str, time_col: str, seq_col: str, is_failure: Column, span: int,
                   min_count: int = 2, extra_distinct: str | None = None, chunk_len: int = HOUR) -> DataFrame:
    """Alerts ``key, first_time, last_time, fail_count`` (plus ``distinct_<col>`` if asked).

    ``time_col`` must be an integer time (the span uses the same unit).
    """
    extra = [extra_distinct] if extra_distinct else []
    rows = _collapse_copies(events.select(key, time_col, seq_col, *extra, is_failure.alias("_fail")))
    rows = sequences.runs(rows, [key], [time_col, seq_col], ["_fail"],
                          lambda a, b: a["_fail"] & (b[time_col] - a[time_col] <= F.lit(span)), "_run", chunk_len)
    run = [key, "_run_time", "_run_seq"]
    times = (rows.withColumn("_run_time", F.col("_run")[time_col]).withColumn("_run_seq", F.col("_run")[seq_col])
             .groupBy(*run, time_col, "_fail", *extra).agg(F.sum("_copies").alias("_n")))
    # The non-failure is its run's last event, also among those of the same time.
    in_order = times.repartition(*run).sortWithinPartitions(*run, time_col, F.col("_fail").desc())
    schema = T.StructType([*times.schema.fields, T.StructField("_t0", T.LongType())])
    found = in_order.mapInArrow(_burst_starts(run, time_col, span), schema).filter(F.col("_t0").isNotNull())
    of_failures = lambda c: F.when(F.col("_fail"), F.col(c))
    bursts = found.groupBy(*run, F.col("_t0").alias("first_time")).agg(
        F.max(of_failures(time_col)).alias("last_time"), F.sum(of_failures("_n")).alias("fail_count"),
        F.bool_and("_fail").alias("_closed"), *[F.count_distinct(of_failures(c)).alias(f"distinct_{c}") for c in extra])
    return (bursts.filter(F.col("_closed") & (F.col("fail_count") >= F.lit(min_count)))
            .select(key, "first_time", "last_time", "fail_count", *[f"distinct_{c}" for c in extra]))
