"""Show records under a label and pass them on unchanged.

On a stream the tap is a console sink of its own, with the label as the
first column. On a table it prints the first ``rows`` rows (a peek, so the
limit is the point) and returns the same DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tap(df: DataFrame, label: str | None = None, rows: int = 20) -> DataFrame:
    labelled = df.select(F.lit(label).alias("label"), "*") if label else df
    labelled.show(rows, truncate=False)
    return df


def start_tap(df: DataFrame, label: str | None = None, rows: int = 20, checkpoint: str | None = None):
    """Start a console sink for a streaming DataFrame; returns the query."""
    labelled = df.select(F.lit(label).alias("label"), "*") if label else df
    writer = (labelled.writeStream.format("console").option("truncate", "false")
              .option("numRows", str(rows)))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
