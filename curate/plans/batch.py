"""The daily batch: cleanse a feed to silver, gate on quality, then publish or quarantine.

The silver batch is written once to a staging table under the shared work
folder and every later step reads that table. The rows checked by the gate are
therefore exactly the rows published (or quarantined), the source is scanned
once, and a lost executor recomputes from the staged files rather than from a
source that may have moved on.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curate.operators.cleanse import SILVER_COLUMNS, SILVER_SCHEMA, cleanse_orders
from curate.operators.marts import daily_revenue
from curate.operators.quality import REPORT_COLUMNS, REQUIRED_COLUMNS, quality_report
from curate.session import scratch_path
from curate.sinks.files import write_partitioned_parquet

OUTCOME_SCHEMA = (
    "total_rows bigint, missing_required_columns bigint, duplicate_key_groups bigint, "
    "invalid_amount_rows bigint, below_min_rows bigint, passed boolean, "
    "quarantined_rows bigint, published_days bigint"
)


class QualityGateFailed(ValueError):
    """Raised when a batch fails its quality gate; carries the report metrics."""

    def __init__(self, metrics: dict):
        super().__init__(f"quality gate failed: {metrics}")
        self.metrics = metrics


@dataclass
class BatchOutcome:
    """What one run did: the report, and how many rows and days it wrote where."""

    metrics: dict
    quarantined_rows: int
    published_days: int
    staged_silver: str = field(default="")

    @property
    def passed(self) -> bool:
        return bool(self.metrics["passed"])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = tuple(self.metrics[c] for c in REPORT_COLUMNS) + (
            self.quarantined_rows,
            self.published_days,
        )
        return spark.createDataFrame([row], OUTCOME_SCHEMA)


def stage_silver(spark: SparkSession, silver: DataFrame, path: str | None = None) -> DataFrame:
    """Write silver once to a staging table and return the staged rows."""
    path = path or scratch_path(spark, "silver-staging")
    silver.select(*SILVER_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.schema(SILVER_SCHEMA).parquet(path)


def publish_or_quarantine(
    spark: SparkSession,
    staged: DataFrame,
    *,
    silver_path: str,
    gold_path: str,
    quarantine_path: str | None,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    primary_key: str = "order_id",
    amount_min: float = 0,
    min_rows: int = 1,
    raise_on_failure: bool = True,
) -> BatchOutcome:
    """Gate the staged silver batch, then publish silver and gold or quarantine it.

    On a pass, silver and gold are written as Parquet partitioned by
    ``order_date``, each replacing its whole output path. On a failure the whole
    batch replaces the quarantine (when a path is given), silver and gold stay
    untouched, and :class:`QualityGateFailed` is raised unless
    ``raise_on_failure`` is false.
    """
    metrics = quality_report(
        staged, required_columns, primary_key, amount_min=amount_min, min_rows=min_rows
    ).first().asDict()
    if metrics["passed"]:
        write_partitioned_parquet(staged, silver_path, "order_date")
        published = Observation("published_days")
        gold = daily_revenue(staged).observe(published, F.count(F.lit(1)).alias("days"))
        write_partitioned_parquet(gold, gold_path, "order_date")
        return BatchOutcome(metrics, 0, int(published.get["days"]))
    quarantined = 0
    if quarantine_path:
        write_partitioned_parquet(staged, quarantine_path, "order_date")
        quarantined = int(metrics["total_rows"] or 0)
    outcome = BatchOutcome(metrics, quarantined, 0)
    if raise_on_failure:
        raise QualityGateFailed(metrics)
    return outcome


def run_batch(
    spark: SparkSession,
    raw: DataFrame,
    newest_first: Sequence[Column],
    *,
    source_system: str,
    run_ts: _dt.datetime,
    silver_path: str,
    gold_path: str,
    quarantine_path: str | None = None,
    keep: Sequence[str] = (),
    amount_min: float = 0,
    min_rows: int = 1,
    raise_on_failure: bool = True,
) -> BatchOutcome:
    """Source rows to published zones: stamp, cleanse, stage, gate, then publish or quarantine."""
    silver = cleanse_orders(raw, newest_first, source_system=source_system, run_ts=run_ts, keep=keep)
    staged_path = scratch_path(spark, "silver-staging")
    staged = stage_silver(spark, silver, staged_path)
    outcome = publish_or_quarantine(
        spark,
        staged,
        silver_path=silver_path,
        gold_path=gold_path,
        quarantine_path=quarantine_path,
        amount_min=amount_min,
        min_rows=min_rows,
        raise_on_failure=raise_on_failure,
    )
    outcome.staged_silver = staged_path
    return outcome
