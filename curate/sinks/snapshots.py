"""Versioned folders published through a commit log.

A writer puts a complete new version in a fresh folder and only then appends
one row naming it to the ``_commits`` log. Readers resolve the latest committed
version first and read only inside it, so they never see a half-written
version, and tables committed together (silver and gold of one run) are always
read as a pair. Older versions stay readable until removed by retention.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version string, committed_at timestamp, info string"


class SnapshotStore:
    """Versions of one or more tables under ``root``, published by commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"
        spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(self.log)

    def new_version(self) -> str:
        """A fresh version name; its folder is ``version_path(name)``."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"v-{stamp}-{uuid.uuid4().hex[:8]}"

    def version_path(self, version: str, table: str | None = None) -> str:
        base = f"{self.root}/{version}"
        return f"{base}/{table}" if table else base

    def commit(self, version: str, **info) -> None:
        """Publish ``version``: from now on readers resolve to it."""
        row = [(version, _dt.datetime.now(_dt.timezone.utc), json.dumps(info, default=str))]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log)

    def current(self) -> str | None:
        """The latest committed version, or None before the first commit."""
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log)
        latest = commits.orderBy(F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect()
        return latest[0]["version"] if latest else None

    def current_path(self, table: str | None = None) -> str | None:
        version = self.current()
        return self.version_path(version, table) if version else None
