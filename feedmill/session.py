"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import settings


def work_root(spark: SparkSession) -> str:
    """Shared folder for pinned batches, run state and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only when the session has
    none (a local session, as in tests) is a fresh local folder taken and set
    as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_context_checkpoint(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="feedmill-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def _ensure_context_checkpoint(spark: SparkSession, path: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the shared work folder."""
    return f"{work_root(spark)}/feedmill-runs/{label}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder.

    Later actions read the saved rows, so several writes of one batch see
    exactly the same rows even if the inputs change meanwhile, and a lost
    executor does not make Spark recompute the batch from its sources.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, bound: int | None, max_rows: int = settings.MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only when its row count is known to be small.

    ``bound`` is a proven upper limit on the rows of ``df`` (for example the
    number of configured feeds).  Without one, or above ``max_rows``, the
    frame is returned unhinted and the join shuffles as usual.
    """
    if bound is not None and bound <= max_rows:
        return F.broadcast(df)
    return df


_COUNTS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def count_bound(df: DataFrame) -> int:
    """Row count of a configuration table, used as a size proof.

    Counted once per DataFrame object: pass the same frame around to avoid
    recounting (a parquet count reads only file footers).
    """
    if df not in _COUNTS:
        _COUNTS[df] = df.count()
    return _COUNTS[df]
