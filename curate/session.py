"""Session-level helpers: the shared work folder and the run clock."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for staging tables and stream checkpoints.

    The folder is the one the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh folder of its own, so a
    job on a cluster never writes to a machine-local temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running curate jobs")
    root = tempfile.mkdtemp(prefix="curate-work-")
    if context is not None:
        context.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the work root for one run of one job."""
    return f"{work_root(spark)}/curate/{name}-{uuid.uuid4().hex[:12]}"


def run_timestamp() -> _dt.datetime:
    """One UTC instant, fixed for a whole run and stamped on every row it writes."""
    return _dt.datetime.now(_dt.timezone.utc)


def table_path(base_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
