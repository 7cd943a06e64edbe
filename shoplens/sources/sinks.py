"""Printing results for people: a labelled console view, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def console(df: DataFrame, label: str | None = None, rows: int = 20, checkpoint: str | None = None):
    """Show a batch result, or start a console sink for a streaming one (returns the query)."""
    out = df.select(F.lit(label).alias("label"), "*") if label else df
    if df.isStreaming:
        writer = out.writeStream.format("console").option("truncate", "false").outputMode("append")
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    out.show(rows, truncate=False)
    return None
