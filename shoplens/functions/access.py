"""Parsing of raw web-server access lines.

A line is space separated with no quoting: ``ip user - time zone method url
[more]``. Two spaces give an empty field. The time field is
``dd/MM/yyyy:HH:mm:ss`` or ``dd/MM/yy:HH:mm:ss`` (a two-digit year means
20yy) and is read as UTC; the zone field is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_FIELDS = 7
# The two accepted layouts of the time field: day/month/year:hour:minute:second
# with a four- or two-digit year.
TIME_FIELD_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}|\d{2}):(\d{2}):(\d{2}):([0-5]\d)\z"


def fields(line: Column) -> Column:
    """Split at every single space, keeping empty fields."""
    return F.split(line, " ", -1)


def field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def parse_log_time(text: Column) -> Column:
    """A real date-time in one of the two layouts as a UTC timestamp, else null.

    One regular-expression check; the parts are then cut out by position.
    """
    four = F.length(text) == 19
    year = F.when(four, F.substring(text, 7, 4)).otherwise(F.concat(F.lit("20"), F.substring(text, 7, 2)))
    clock = F.when(four, F.substring(text, 12, 8)).otherwise(F.substring(text, 10, 8))
    stamp = F.try_make_timestamp(
        year.try_cast("int"), F.substring(text, 4, 2).try_cast("int"), F.substring(text, 1, 2).try_cast("int"),
        F.substring(clock, 1, 2).try_cast("int"), F.substring(clock, 4, 2).try_cast("int"),
        F.substring(clock, 7, 2).try_cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(text.rlike(TIME_FIELD_PATTERN), stamp)


def parse_lines(df: DataFrame, *others: str) -> DataFrame:
    """``line, seq`` rows to ``ip, user_id, ts, method, url, seq, line, reason`` and ``others``, columns kept as they are.

    The split and the parsed time are separate projections, so Spark computes
    each once per line instead of once per field that uses it.
    """
    parts = df.select("line", "seq", *others, fields(F.col("line")).alias("_f"))
    cols = parts.select("line", "seq", *others, field(F.col("_f"), 0).alias("ip"), field(F.col("_f"), 1).alias("user_id"),
                        field(F.col("_f"), 3).alias("_time"), field(F.col("_f"), 5).alias("method"),
                        field(F.col("_f"), 6).alias("url"), F.size("_f").alias("_n"))
    timed = cols.withColumn("ts", parse_log_time(F.col("_time")))
    line = F.col("line")
    reason = (F.when(line.isNull() | (line == ""), F.lit("empty line"))
              .when(F.col("_n") < MIN_FIELDS, F.lit("fewer than 7 fields"))
              .when(F.col("ts").isNull(), F.lit("bad time field")))
    return timed.select("ip", "user_id", "ts", "method", "url", "seq", "line", reason.alias("reason"), *others)
