"""Saved load cursors: where an incremental load stopped.

A cursor log is an append-only table of ``(cursor, saved_at)`` rows. The saved
cursor is the greatest value in it. A load writes its rows first and appends
the new cursor only afterwards, so a load stopped in between is redone from the
old cursor; targets are written idempotently (by replacing the partition of
that load), so redoing it neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class CursorLog:
    """An append-only cursor log stored as a table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, kind: str = "bigint"):
        self.spark = spark
        self.path = path
        self.kind = kind
        self.schema = f"cursor {kind}, saved_at timestamp"
        spark.createDataFrame([], self.schema).write.mode("append").parquet(path)

    def saved(self, default=None):
        """The saved cursor, or ``default`` when nothing has been saved yet."""
        value = self.spark.read.schema(self.schema).parquet(self.path).agg(F.max("cursor")).first()[0]
        return default if value is None else value

    def save(self, value) -> None:
        """Append ``value`` as the new saved cursor."""
        row = [(value, _dt.datetime.now(_dt.timezone.utc))]
        self.spark.createDataFrame(row, self.schema).write.mode("append").parquet(self.path)
