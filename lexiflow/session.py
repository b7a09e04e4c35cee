"""Session-level helpers: where jobs keep checkpoints and outputs, and how they cut lineage."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "spark.lexiflow.workDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Rows up to which a table counts as bounded, unless the caller names a limit.
BROADCAST_ROW_LIMIT = 2_000_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without the setting gets a private folder; on a cluster
    the setting is required, because a machine-local folder would not survive the
    loss of the machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints"
            )
        root = tempfile.mkdtemp(prefix="lexiflow-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables, model folders and stream state.

    ``spark.lexiflow.workDir`` wins; otherwise a folder inside the checkpoint root,
    scoped to this application so that separate runs never read each other's state.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        checkpoint_root(spark)
        return configured.rstrip("/")
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/lexiflow/{spark.sparkContext.applicationId}"


def work_path(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable output location for ``job`` over the given inputs (for example a data folder)."""
    tag = ""
    if keys:
        tag = "/" + hashlib.sha1("\0".join(keys).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{job}{tag}"


def fresh_path(spark: SparkSession, job: str, *keys: str) -> str:
    """A new location for one result of ``job``: earlier results keep theirs and stay readable."""
    return f"{work_path(spark, job, *keys)}/{uuid.uuid4().hex}"


def files_version(spark: SparkSession, path: str) -> str:
    """A key that changes whenever a file of the Parquet table at ``path`` is added, removed or replaced."""
    files = spark.read.parquet(path).select(
        *[f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]
    ).distinct()
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{found[0]}-{found[1]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet file that holds table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where later steps read values that must not change if a task is re-run
    (partition ids, row positions): a reliable checkpoint survives executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``limit`` rows (counted, not estimated)."""
    return df.count() <= limit
