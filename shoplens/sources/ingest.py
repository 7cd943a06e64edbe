"""Ingest jobs: typed event rows out, invalid rows set aside.

Each log has required columns. A valid row passes with its columns exactly
as stored plus ``ts``, its event time. An invalid row goes to a quarantine
output as it came, with the reason: the name of the first missing column. By default an invalid row fails the job, the safe choice
for a pipeline; ``on_error="quarantine"`` keeps the job running and returns
the rejected rows apart. Nothing is deduplicated: a repeated row stays
repeated, and valid plus quarantined rows equal the input rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import access
from ..functions.time import event_ts

FAIL = "fail"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Ingested:
    """The two outputs of an ingest job."""

    valid: DataFrame
    rejected: DataFrame

    def write(self, valid_path: str, rejected_path: str, mode: str = "append") -> None:
        """Write valid rows and quarantined rows to their tables."""
        self.valid.write.mode(mode).parquet(valid_path)
        self.rejected.write.mode(mode).parquet(rejected_path)


def _first_missing(required: list[str], extra: dict[str, Column] | None = None) -> Column:
    """Name of the first required column that is missing, null when none is."""
    reason = None
    for name in required:
        cond = F.col(name).isNull()
        if extra and name in extra:
            cond = extra[name]
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason


def _guard(df: DataFrame, reason: Column, what: str) -> DataFrame:
    """Fail the job at the first invalid row. A filter, so pruning cannot drop it."""
    message = F.concat(F.lit(f"invalid {what} row, seq="), F.coalesce(F.col("seq").cast("string"), F.lit("null")),
                       F.lit(": missing or bad "), reason)
    return df.filter(F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def validate(df: DataFrame, required: list[str], units_per_second: int, time_col: str, what: str,
             on_error: str = FAIL, bad: dict[str, Column] | None = None) -> Ingested:
    """Split rows into valid ones (with ``ts``) and quarantined ones (with ``reason``)."""
    if on_error not in (FAIL, QUARANTINE):
        raise ValueError(f"on_error must be {FAIL!r} or {QUARANTINE!r}")
    reason = _first_missing(required, bad)
    with_ts = df.withColumn("ts", event_ts(time_col, units_per_second))
    if on_error == FAIL:
        valid = _guard(with_ts, reason, what)
    else:
        valid = with_ts.filter(reason.isNull())
    rejected = df.filter(reason.isNotNull()).withColumn("reason", reason)
    return Ingested(valid, rejected)


def behavior(df: DataFrame, on_error: str = FAIL) -> Ingested:
    """Product behaviour log: ids, category and time are required; behavior is kept as is."""
    return validate(df, ["user_id", "item_id", "category_id", "epoch_s"], 1, "epoch_s", "behaviour", on_error)


def logins(df: DataFrame, on_error: str = FAIL) -> Ingested:
    return validate(df, ["user_id", "epoch_s"], 1, "epoch_s", "login", on_error)


def app_events(df: DataFrame, on_error: str = FAIL) -> Ingested:
    return validate(df, ["user_id", "behavior", "channel", "epoch_ms"], 1000, "epoch_ms", "app event", on_error)


def ad_clicks(df: DataFrame, on_error: str = FAIL) -> Ingested:
    return validate(df, ["user_id", "ad_id", "epoch_s"], 1, "epoch_s", "ad click", on_error)


def order_events(df: DataFrame, on_error: str = FAIL) -> Ingested:
    """Order events; an empty transaction id means none and becomes null."""
    out = validate(df, ["order_id", "event_type", "epoch_s"], 1, "epoch_s", "order event", on_error)
    cols = ["order_id", "event_type", F.when(F.col("tx_id") != "", F.col("tx_id")).alias("tx_id"), "epoch_s", "seq", "ts"]
    return Ingested(out.valid.select(*cols), out.rejected)


def receipts(df: DataFrame, on_error: str = FAIL) -> Ingested:
    """Provider receipts; the transaction id must be present and non-empty."""
    bad = {"tx_id": F.col("tx_id").isNull() | (F.col("tx_id") == "")}
    return validate(df, ["tx_id", "epoch_s"], 1, "epoch_s", "receipt", on_error, bad)


def access_lines(df: DataFrame, on_error: str = FAIL) -> Ingested:
    """Parse raw access lines into (ip, user_id, ts, method, url, seq).

    Rejected lines keep ``seq``, the ``line`` itself and the ``reason``.
    """
    parsed = access.parse_lines(df)
    reason = F.col("reason")
    cols = ["ip", "user_id", "ts", "method", "url", "seq"]
    if on_error == FAIL:
        valid = _guard(parsed, reason, "access line").select(*cols)
    elif on_error == QUARANTINE:
        valid = parsed.filter(reason.isNull()).select(*cols)
    else:
        raise ValueError(f"on_error must be {FAIL!r} or {QUARANTINE!r}")
    rejected = parsed.filter(reason.isNotNull()).select("seq", "line", "reason")
    return Ingested(valid, rejected)
