"""Delimited text logs: one record per line, fields by position, no quoting.

``read_lines`` reads text files (batch or stream) as ``line`` rows.
``ingest_delimited`` splits each line at a separator and casts the fields
by a fixed schema. A line with too few fields, or a field that does not
cast to its type, is invalid: by default it fails the job, and with
``on_error="quarantine"`` it goes to a rejected output with the line and
the reason. An empty field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ingest import FAIL, QUARANTINE, Ingested


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Text files as ``line`` rows."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).withColumnRenamed("value", "line")


def ingest_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",", on_error: str = FAIL,
                     keep: list[str] | None = None, required: list[str] | None = None) -> Ingested:
    """Typed rows from ``line`` by position.

    ``keep`` lists extra input columns to carry along, ``required`` the fields that must not be empty.
    """
    if on_error not in (FAIL, QUARANTINE):
        raise ValueError(f"on_error must be {FAIL!r} or {QUARANTINE!r}")
    keep = keep or []
    parts = lines.select("line", *keep, F.split(F.col("line"), sep, -1).alias("_f"))
    typed, reason = [], F.when(F.size("_f") < F.lit(len(schema.fields)),
                               F.lit(f"fewer than {len(schema.fields)} fields"))
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        value = F.when(raw != "", raw if isinstance(field.dataType, T.StringType)
                       else raw.try_cast(field.dataType))
        typed.append(value.alias(field.name))
        reason = reason.when((raw != "") & value.isNull(), F.lit(f"bad {field.name}"))
        if field.name in (required or []):
            reason = reason.when(value.isNull(), F.lit(f"no {field.name}"))
    parsed = parts.select("line", *keep, *typed, reason.alias("reason"))
    cols = [*schema.fieldNames(), *keep]
    if on_error == FAIL:
        message = F.concat(F.lit("invalid line: "), F.col("reason"))
        valid = parsed.filter(F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
    else:
        valid = parsed.filter(F.col("reason").isNull())
    return Ingested(valid.select(*cols), parsed.filter(F.col("reason").isNotNull()).select(*keep, "line", "reason"))


def write_delimited(df: DataFrame, path: str, columns: list[str], sep: str = ",", mode: str = "overwrite") -> None:
    """Write rows as delimited text lines (null as the empty field)."""
    from .messages import delimited
    delimited(df, columns, sep).write.mode(mode).text(path)
