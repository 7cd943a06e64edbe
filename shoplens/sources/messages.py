"""Rows as delimited text messages, and their publication to a message topic.

A message is the row's fields in schema order joined by single commas,
numbers in plain decimal, text as stored, null as the empty string, with no
quoting. Messages carry no key. Publishing is a distributed write: every
task writes its own partition, so there is no single loader process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEHAVIOR_FIELDS = ["user_id", "item_id", "category_id", "behavior", "epoch_s"]


def delimited(df: DataFrame, columns: list[str], sep: str = ",") -> DataFrame:
    """One ``value`` string per row."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def behavior_messages(df: DataFrame) -> DataFrame:
    return delimited(df, BEHAVIOR_FIELDS)


def publish(messages: DataFrame, topic: str, bootstrap_servers: str, options: dict | None = None) -> None:
    """Write ``value`` messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    writer = (messages.select("value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_stream(messages: DataFrame, topic: str, bootstrap_servers: str, checkpoint: str):
    """Streaming variant of :func:`publish`; returns the started query."""
    return (messages.select("value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
