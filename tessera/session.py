"""Session defaults and the shared work folder.

Jobs run in whatever session the caller passes; ``build_session`` is only a
convenience for command-line use and tests.  Jobs that write tables (clean and
quarantine tables, merged state, stream checkpoints, saved models) put them
under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC day and hour boundaries, Arrow batches for
# pandas exchange, adaptive re-planning for skewed keys and partition sizes.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.pythonUDF.arrow.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files go when the plan that reads them does.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the package defaults."""
    os.environ.setdefault("PYARROW_IGNORE_TIMEZONE", "1")
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.executorEnv.PYARROW_IGNORE_TIMEZONE", "1")
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    folder of its own, since on a cluster a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_WRITTEN_HERE: set[str] = set()


def save_mode(path: str) -> str:
    """The save mode for writing ``path``: never deletes what this run did not write.

    A folder this process wrote earlier in the same run (see ``mark_written``)
    may be overwritten; any other existing path makes the write fail instead
    of being replaced.
    """
    return "overwrite" if path.rstrip("/") in _WRITTEN_HERE else "errorifexists"


def mark_written(path: str) -> None:
    """Record that this run wrote ``path`` successfully, so a later rewrite may replace it."""
    _WRITTEN_HERE.add(path.rstrip("/"))


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder path for a job's output tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tessera-work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder as compressed Parquet and return a DataFrame reading it back.

    Like ``checkpointed`` this cuts the lineage, and it suits large tables: rows
    are computed once, take little space and are read by column.  The folder stays.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    This cuts the lineage (a lost executor recomputes from the checkpoint, not
    from the source).  The rows are persisted while the checkpoint is written,
    so they are computed once rather than once for the write and once more for
    the count.
    """
    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint(eager=True)
    held.unpersist()
    return out

